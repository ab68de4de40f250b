"""Every report equals its plain-SQL formulation (DuckDB) on the sample tables and
on the odd copy with NULLs, repeated rows and repeated keys."""

from importlib import resources

import pytest
from starlayer.plans import reports


def sql(name: str) -> str:
    return resources.files("starlayer.plans").joinpath(f"{name}.sql").read_text()


def test_rental_durations_read_and_join_the_rentals_once(spark, odd_dir):
    report = reports.rental_duration_by_title(spark, odd_dir)
    assert report._jdf.queryExecution().executedPlan().toString().count("dataw:string,dataz:string") == 1

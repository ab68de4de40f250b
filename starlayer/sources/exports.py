"""Reading the raw export tables (one Parquet file per source table)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# The ten raw export tables of the rental store, as the loading jobs receive them.
SOURCE_TABLES = (
    "etlfilmy",
    "etlfil_kra",
    "etlfil_rodz",
    "etlkli",
    "etlkraje",
    "etlnosniki",
    "etlrezyserzy",
    "etlrodzaje",
    "etlwypo",
    "etlwypo_nos",
)


def read_export(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One export table from ``folder/<table>.parquet``.  Projections and filters
    applied later are pushed into the Parquet scan."""
    if table not in SOURCE_TABLES:
        raise KeyError(f"unknown source table: {table}")
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def read_exports(spark: SparkSession, folder: str, tables: Iterable[str] = SOURCE_TABLES) -> dict[str, DataFrame]:
    return {t: read_export(spark, folder, t) for t in tables}

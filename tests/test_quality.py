"""Data-quality reports against SQL, and approximate queries against exact answers."""

from importlib import resources

import pytest
from pyspark.sql import functions as F
from starlayer.plans import approx, reports
from tests.conftest import duck, rows_of


def sql(name: str) -> str:
    return resources.files("starlayer.plans").joinpath(f"{name}.sql").read_text()


def test_distinct_clients_by_title_within_five_percent(spark, odd_dir):
    est = dict(rows_of(approx.approx_distinct_clients_by_title(spark, odd_dir)))
    exact = dict(
        duck(
            """WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY idwypo ORDER BY file_time DESC,
                   file_name DESC) rn FROM etlwypo) WHERE rn = 1)
               SELECT translate(f.tytul, 'ąćęłńóśźżĄĆĘŁŃÓŚŹŻ', 'acelnoszzACELNOSZZ') AS title, count(DISTINCT c.idklient)
               FROM (SELECT DISTINCT idwypo, idnosnik FROM etlwypo_nos WHERE idnosnik IS NOT NULL) i
               JOIN cur c ON c.idwypo = i.idwypo JOIN etlnosniki n ON n.idnosnik = i.idnosnik
               JOIN etlfilmy f ON f.idfilm = n.idfilm WHERE c.idklient IS NOT NULL GROUP BY 1""",
            odd_dir,
        )
    )
    assert est.keys() == exact.keys()
    assert all(abs(est[t] - exact[t]) <= 0.05 * exact[t] for t in exact)


def test_amount_quantiles_rank_error(spark, odd_dir):
    amounts = sorted(
        float(a)
        for (a,) in duck(
            """SELECT CAST(replace(kwota, ',', '.') AS DOUBLE) FROM (SELECT *, row_number() OVER (PARTITION BY idwypo
               ORDER BY file_time DESC, file_name DESC) rn FROM etlwypo) WHERE rn = 1
               AND regexp_full_match(kwota, '-?[0-9]+[.,][0-9]{2}')""",
            odd_dir,
        )
    )
    n = len(amounts)
    for p, value in rows_of(approx.approx_amount_quantiles(spark, odd_dir)):
        target = -(-p * n // 1)
        ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (p, value)


def test_heavy_hitters_are_the_top_titles(spark, odd_dir):
    exact = rows_of(
        reports.items_per_film(
            spark.read.parquet(f"{odd_dir}/etlwypo_nos.parquet").select("idwypo", "idnosnik").where("idnosnik IS NOT NULL")
            .distinct().join(spark.read.parquet(f"{odd_dir}/etlwypo.parquet").select("idwypo"), "idwypo", "left_semi"),
            spark.read.parquet(f"{odd_dir}/etlnosniki.parquet").select("idnosnik", "idfilm"),
        )
        .join(reports.film_titles(spark, odd_dir), "idfilm")
        .groupBy("title")
        .agg(F.sum("items"))
    )
    counts = dict(exact)
    c20 = sorted(counts.values(), reverse=True)[19]
    got = dict(rows_of(approx.approx_heavy_hitter_titles(spark, odd_dir, tracked=2000)))
    assert len(got) <= 20
    assert all(abs(v - counts[t]) <= 0.02 * counts[t] for t, v in got.items())
    assert {t for t, c in counts.items() if c >= 1.05 * c20} <= got.keys()
    assert not {t for t in got if counts[t] < 0.95 * c20}


def test_heavy_hitters_of_a_sketch_that_is_too_small_are_counted_exactly(spark, odd_dir):
    exact = rows_of(approx.approx_heavy_hitter_titles(spark, odd_dir, k=2))
    assert rows_of(approx.approx_heavy_hitter_titles(spark, odd_dir, k=2, tracked=20)) == exact


def test_repeated_rentals_go_to_the_sketch_of_clients_as_they_are(spark, odd_dir):
    estimate = approx.approx_distinct_clients_by_title(spark, odd_dir)
    assert "Aggregate(keys=[idklient#" not in estimate._jdf.queryExecution().executedPlan().toString()

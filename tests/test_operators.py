"""Ranking and delivery picking against plain Python on hand-made rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from starlayer.operators.deliveries import distinct_items, first_delivery, landing_batches, latest_delivery
from starlayer.operators.ranking import global_rank, top_per_group


def test_global_rank_equals_a_sort(spark):
    rnd = random.Random(5)
    rows = [(f"t{i:04d}", rnd.randrange(0, 30)) for i in range(1500)]
    df = spark.createDataFrame(rows, "title string, n long").repartition(7)
    got = [(r["title"], r["n"], r["rank"]) for r in global_rank(df, [F.col("n").desc(), F.col("title")]).collect()]
    expected = [(t, n, i + 1) for i, (t, n) in enumerate(sorted(rows, key=lambda x: (-x[1], x[0])))]
    assert got == expected


def test_top_per_group_equals_a_sort(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice("abc"), f"t{i}", rnd.randrange(5)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, title string, n long")
    got = sorted(tuple(r) for r in top_per_group(df, ["g"], [F.col("n").desc(), F.col("title")], 4).collect())
    expected = []
    for g in "abc":
        ranked = sorted((r for r in rows if r[0] == g), key=lambda x: (-x[2], x[1]))[:4]
        expected += [(g, t, n, i + 1) for i, (_, t, n) in enumerate(ranked)]
    assert got == sorted(expected)


def test_latest_and_first_delivery_order_by_time_then_name(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [
        (1, "a", t1, "b.csv"), (1, "b", t2, "a.csv"), (1, "c", t2, "c.csv"),
        (2, "d", t1, "x.csv"), (2, "d", t1, "x.csv"),
        (None, "e", t2, "z.csv"),
    ]
    df = spark.createDataFrame(rows, "idwypo long, v string, file_time timestamp, file_name string")
    assert sorted((r["idwypo"], r["v"]) for r in latest_delivery(df).collect()) == [(1, "c"), (2, "d")]
    assert sorted((r["idwypo"], r["v"]) for r in first_delivery(df).collect()) == [(1, "a"), (2, "d")]


def test_landing_batches_cover_every_row_once(spark):
    df = spark.range(1000).withColumn("t", (F.col("id") % 37).cast("double"))
    batches = landing_batches(df, "t", 4)
    ids = [r["id"] for b in batches for r in b.select("id").collect()]
    assert sorted(ids) == list(range(1000))
    highs = [b.agg(F.max("t")).first()[0] for b in batches]
    lows = [b.agg(F.min("t")).first()[0] for b in batches]
    assert all(h is None or l is None or h < l for h, l in zip(highs, lows[1:]))


def test_rows_without_an_order_value_are_in_the_first_batch(spark):
    from starlayer.operators.deliveries import landing_batches

    rows = spark.createDataFrame([(i, float(i) if i % 3 else None) for i in range(10)], "id int, at double")
    batches = [[r.id for r in b.collect()] for b in landing_batches(rows, "at")]
    assert sorted(i for b in batches for i in b) == list(range(10))
    assert {0, 3, 6, 9} <= set(batches[0])


def test_deliveries_are_not_aggregated_before_the_shuffle(spark, tmp_path):
    rows = [(i, "a", dt.datetime(2021, 1, day), "x") for i in range(50) for day in (1, 2)]
    spark.createDataFrame(rows, "idwypo long, file_name string, file_time timestamp, kwota string").write.parquet(f"{tmp_path}/t")
    latest = latest_delivery(spark.read.parquet(f"{tmp_path}/t"))
    below = latest._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert len(below) == 2 and "Aggregate" not in below[1]
    assert latest.count() == 50 and {r.file_time.day for r in latest.collect()} == {2}


def test_distinct_items_are_spread_over_all_shuffle_partitions(spark):
    items = spark.range(1000).selectExpr("id % 500 as idwypo", "if(id < 10, null, id % 2) as idnosnik")
    pairs = distinct_items(items)
    assert pairs.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(tuple(row) for row in pairs.collect()) == [(i, i % 2) for i in range(500)]

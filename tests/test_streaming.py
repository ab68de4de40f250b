"""Streaming building blocks on small hand-made rows: append-only table streams,
bucketed merges, batch-keyed partials and first-seen dedupe."""

import datetime as dt
import os
import random
import tempfile

from starlayer.sources.lakehouse import Lakehouse
from starlayer.streaming import rentals as rs

SCHEMA = "idwypo long, idklient long, dataw string, dataz string, ile_nosnikow string, kwota string, file_name string, file_time timestamp"


def lake(spark, job):
    root = tempfile.mkdtemp(prefix=f"{job}-")
    return Lakehouse(spark, root, namespace=f"t{random.randrange(10**9)}_")


def delivery(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def row(i, day, name, dataz=None, client=1):
    return (i, client, f"2024-01-{day:02d}", dataz, "1", "10.00", name, dt.datetime(2024, 1, day, 20, 0))


def test_merge_latest_keeps_untouched_files_and_ignores_replays(spark):
    table = f"merge_{random.randrange(10**9)}"
    many = delivery(spark, [row(i, 1, "a.csv") for i in range(1, 201)])
    rs.merge_latest(spark, many, table, ids_per_partition=50)
    files = {f for f in spark.table(table).inputFiles() if "id_range=0/" not in f}
    assert len(files) >= 4
    later = delivery(spark, [row(5, 3, "c.csv", dataz="2024-01-04"), row(5, 2, "b.csv"), row(500, 3, "c.csv")])
    rs.merge_latest(spark, later, table, ids_per_partition=50)
    rs.merge_latest(spark, later, table, ids_per_partition=50)
    rs.merge_latest(spark, delivery(spark, [row(5, 2, "b.csv")]), table, ids_per_partition=50)
    current = {r["idwypo"]: r for r in rs.current_rentals(spark, table).collect()}
    assert len(current) == 201
    spark.catalog.refreshTable(table)
    assert files <= set(spark.table(table).inputFiles())
    assert current[5]["file_name"] == "c.csv" and current[5]["dataz"] == "2024-01-04"
    assert current[7]["file_name"] == "a.csv"


def test_batch_partitions_replace_only_their_batch(spark):
    table = f"partials_{random.randrange(10**9)}"
    part = lambda n, b: spark.createDataFrame([(n, b)], "n long, batch_id long")
    rs.write_batch_partition(spark, part(1, 0), table)
    rs.write_batch_partition(spark, part(2, 1), table)
    rs.write_batch_partition(spark, part(3, 1), table)
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [(1, 0), (3, 1)]


def test_dropping_a_layer_removes_tables_and_checkpoints(spark):
    lk = lake(spark, "drop")
    lk.write("gold", "t", spark.range(3))
    os.makedirs(lk.checkpoint("gold", "s").replace("file:", ""), exist_ok=True)
    assert lk.tables("gold") == ["t"] and dict(tuple(r) for r in lk.inventory("gold").collect()) == {"t": 3}
    lk.drop_layer("gold")
    assert lk.tables("gold") == [] and not os.path.exists(lk.folder("gold"))

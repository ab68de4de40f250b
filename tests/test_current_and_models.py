"""Current rentals, the partitioned export, households and recommendations."""

import os
import random
import tempfile
from importlib import resources
from pyspark.sql import functions as F

from starlayer.functions.text import address_key, phone_key
from starlayer.plans import clients, current
from tests.conftest import assert_same_rows, duck, rows_of


def test_upsert_replay_changes_nothing(spark, sample_dir):
    rows = spark.read.parquet(f"{sample_dir}/etlwypo.parquet")
    table = f"upsert_replay_{random.randrange(10**9)}"
    first = rows_of(current.upsert_deliveries(spark, rows, table, batches=2))
    again = rows_of(current.upsert_deliveries(spark, rows.where(F.col("file_time") < "2021-01-01"), table, batches=1))
    assert sorted(first) == sorted(again)


def test_export_counts_match_sql(spark, odd_dir):
    sql = resources.files("starlayer.plans").joinpath("fact_orders_partitioned_export.sql").read_text()
    assert_same_rows(rows_of(current.fact_orders_partitioned_export(spark, odd_dir)), duck(sql, odd_dir))


def test_export_replaces_only_written_months(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="export-test-"), "out")
    schema = "rental_id string, rentals_rental_date string"
    old = spark.createDataFrame([("1", "2020-01-05"), ("2", "2020-02-01")], schema)
    current.export_by_month(old, folder)
    new = spark.createDataFrame([("3", "05.02.2020"), ("4", "2020-02-30"), ("5", "2020-02-01, 2020-02-02")], schema)
    written = dict(rows_of(current.export_by_month(new, folder)))
    assert written == {"2020-02": 1, "unknown": 2}
    current.export_by_month(new, folder)
    stored = sorted(rows_of(spark.read.parquet(folder).select("rental_id", "month")))
    assert stored == [("1", "2020-01"), ("3", "2020-02"), ("4", "unknown"), ("5", "unknown")]


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_households_equal_union_find(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/etlkli.parquet")
    keyed = raw.select(
        "idklient", phone_key(F.col("telefon")).alias("p"), address_key(F.col("adres")).alias("a")
    ).collect()
    nodes = {r["idklient"] for r in keyed}
    first_by_key = {}
    pairs = []
    for r in keyed:
        for key in (("p", r["p"]), ("a", r["a"])):
            if key[1] is None:
                continue
            if key in first_by_key:
                pairs.append((first_by_key[key], r["idklient"]))
            else:
                first_by_key[key] = r["idklient"]
    root = _union_find(pairs, nodes)
    sizes = {}
    for n, c in root.items():
        sizes[c] = sizes.get(c, 0) + 1
    expected = [(n, c, sizes[c]) for n, c in root.items()]
    got = rows_of(clients.client_identity_clusters(spark, odd_dir))
    assert_same_rows(got, expected)
    assert any(size > 1 for _, _, size in got)


def test_chain_of_links_converges(spark):
    # Made-up clients linked in a chain: 5-4 share a phone, 4-3 an address, and so on.
    nodes = spark.createDataFrame([(i,) for i in range(1, 7)], "node long")
    links = spark.createDataFrame(
        [(5, "x"), (4, "x"), (4, "y"), (3, "y"), (3, "z"), (2, "z"), (2, "w"), (1, "w")], "node long, key string"
    )
    labels = dict(rows_of(clients.connected_components(nodes, links)))
    assert labels == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 6}


def test_household_activity_equals_per_client_rows(spark, odd_dir):
    households = {r["idklient"]: (r["cluster_id"], r["cluster_size"]) for r in clients.client_identity_clusters(spark, odd_dir).collect()}
    rentals = spark.read.parquet(f"{odd_dir}/etlwypo.parquet").select("idwypo", "idklient").where("idklient IS NOT NULL").distinct().collect()
    items = spark.read.parquet(f"{odd_dir}/etlwypo_nos.parquet").where("idnosnik IS NOT NULL").select("idwypo", "idnosnik").distinct().collect()
    per_rental = {}
    for r in items:
        per_rental[r["idwypo"]] = per_rental.get(r["idwypo"], 0) + 1
    by_household = {}
    for r in rentals:
        if r["idklient"] in households:
            by_household.setdefault(households[r["idklient"]][0], set()).add(r["idwypo"])
    expected = []
    for cid, size in set(households.values()):
        ids = by_household.get(cid, set())
        expected.append((cid, size, len(ids), sum(per_rental.get(i, 0) for i in ids)))
    assert_same_rows(rows_of(clients.rentals_by_household(spark, odd_dir)), expected)


def test_households_match_sql(spark, sample_dir, odd_dir):
    sql = resources.files("starlayer.plans").joinpath("client_identity_clusters.sql").read_text()
    for folder in (sample_dir, odd_dir):
        assert_same_rows(rows_of(clients.client_identity_clusters(spark, folder)), duck(sql, folder))


def test_household_activity_matches_sql(spark, odd_dir):
    sql = resources.files("starlayer.plans").joinpath("rentals_by_household.sql").read_text()
    assert_same_rows(rows_of(clients.rentals_by_household(spark, odd_dir)), duck(sql, odd_dir))

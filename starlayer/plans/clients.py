"""Client households: connected components over shared phones and addresses.

The links form a bipartite graph of clients and keys (a phone key or an
address key).  Linking every pair of clients that share a key would square
the size of a popular key's group, so labels propagate through the keys
instead: each key takes the smallest label of its clients, each client the
smallest label of its keys, until nothing changes.  Every round is two
aggregations with map-side partial minima; lineage is cut with a reliable
checkpoint each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.functions.text import address_key, phone_key
from starlayer.session import ensure_checkpoint_dir
from starlayer.sources.exports import read_export


def client_keys(clients: DataFrame) -> DataFrame:
    """(idklient, key) for every usable phone and address key of every client row."""
    phones = clients.select("idklient", F.concat(F.lit("p:"), phone_key(F.col("telefon"))).alias("key"))
    addresses = clients.select("idklient", F.concat(F.lit("a:"), address_key(F.col("adres"))).alias("key"))
    return phones.unionByName(addresses).where(F.col("key").isNotNull()).distinct()


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Smallest node id of each node's component, over node-key links.

    ``nodes`` has column ``node``; ``links`` has ``node`` and ``key``.  Runs until
    no label changes (at most the component diameter, in rounds).
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    links = links.checkpoint(eager=True)
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint(eager=True)
    while True:
        key_labels = links.join(labels, "node").groupBy("key").agg(F.min("label").alias("key_label"))
        offered = links.join(key_labels, "key").groupBy("node").agg(F.min("key_label").alias("offer"))
        updated = (
            labels.join(offered, "node", "left")
            .select("node", F.least("label", F.coalesce("offer", "label")).alias("label"), (F.col("offer") < F.col("label")).alias("moved"))
            .checkpoint(eager=True)
        )
        if updated.where(F.col("moved")).limit(1).count() == 0:
            return updated.select("node", "label")
        labels = updated.select("node", "label")


def client_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Households of client ids linked by a shared phone or address key."""
    clients = read_export(spark, folder, "etlkli")
    nodes = clients.select(F.col("idklient").alias("node")).distinct()
    links = client_keys(clients).withColumnRenamed("idklient", "node")
    labels = connected_components(nodes, links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("idklient"), F.col("label").alias("cluster_id"), "cluster_size"
    )


def rentals_by_household(spark: SparkSession, folder: str) -> DataFrame:
    """Per household (cluster of linked client ids): its clients, distinct rentals
    and distinct rented items.

    A rental belongs to every client named by any of its deliveries, so a
    rental named under two clients of one household counts once.  Households
    without rentals appear with zeros.
    """
    households = client_identity_clusters(spark, folder)
    rental_clients = (
        read_export(spark, folder, "etlwypo").select("idwypo", "idklient").where(F.col("idklient").isNotNull()).distinct()
    )
    household_rentals = (
        rental_clients.join(households.select("idklient", "cluster_id"), "idklient").select("cluster_id", "idwypo").distinct()
    )
    items = (
        read_export(spark, folder, "etlwypo_nos")
        .select("idwypo", "idnosnik")
        .where(F.col("idnosnik").isNotNull())
        .distinct()
        .groupBy("idwypo")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    activity = (
        household_rentals.join(items, "idwypo", "left")
        .groupBy("cluster_id")
        .agg(F.count(F.lit(1)).alias("rentals"), F.coalesce(F.sum("n"), F.lit(0)).alias("items"))
    )
    sizes = households.select("cluster_id", "cluster_size").distinct()
    return sizes.join(activity, "cluster_id", "left").select(
        "cluster_id",
        F.col("cluster_size").alias("clients"),
        F.coalesce(F.col("rentals"), F.lit(0)).alias("rentals"),
        F.coalesce(F.col("items"), F.lit(0)).alias("items"),
    )

"""Approximate answers for profiling at scale: sketches instead of exact counts.

Each estimate is a mergeable sketch (HLL for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles), built
per task and merged, so no value is shuffled and no group is materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.functions.parse import parse_amount
from starlayer.functions.sketch import distinct_estimate
from starlayer.operators.deliveries import distinct_items, film_of_items, latest_delivery
from starlayer.plans.reports import copy_films, film_titles, items_per_film, rental_tasks
from starlayer.sources.exports import read_export

# Quantiles reported for rental amounts.
AMOUNT_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_distinct_clients_by_title(spark: SparkSession, folder: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct clients per film title.

    A sketch counts a client once, however often it gets the client, so repeated rentals
    aren't dropped before it."""
    clients = (
        latest_delivery(read_export(spark, folder, "etlwypo"), columns=["idklient"], tasks=rental_tasks(spark, folder))
        .select("idwypo", "idklient")
        .where(F.col("idklient").isNotNull())
    )
    client_films = (
        distinct_items(read_export(spark, folder, "etlwypo_nos"), tasks=rental_tasks(spark, folder))
        .join(clients, "idwypo")
        .join(copy_films(spark, folder).where(F.col("idfilm").isNotNull()), "idnosnik")
        .select("idklient", "idfilm")
    )
    return (
        client_films.join(film_titles(spark, folder), "idfilm")
        .groupBy("title")
        .agg(distinct_estimate(F.col("idklient"), lg_k).alias("clients"))
    )


def approx_amount_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Quantiles of the current rental amounts; rank error at most ``1/accuracy`` of n."""
    amounts = latest_delivery(read_export(spark, folder, "etlwypo"), columns=["kwota"], tasks=rental_tasks(spark, folder)).select(
        parse_amount(F.col("kwota")).cast("double").alias("amount")
    )
    ps = list(AMOUNT_QUANTILES)
    one = amounts.agg(F.percentile_approx("amount", ps, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("q").alias("amount"))
    return one.select(F.explode(pairs).alias("e")).select(
        F.col("e.p").cast("double").alias("p"), F.col("e.amount").cast("double").alias("amount")
    )


#: Share of all items, times the entries tracked, by which a frequent-items sketch can be wrong.
SKETCH_ERROR = 3.5


def approx_heavy_hitter_titles(spark: SparkSession, folder: str, k: int = 20, tracked: int = 100_000) -> DataFrame:
    """The ``k`` titles with most rented items, without counting every title.

    A frequent-items sketch of ``tracked`` entries reads every item and proposes ten
    times ``k`` titles, which are then counted exactly.  How many items a title that it
    didn't propose can have follows from the sketch's error.  If that reaches the last
    title reported, as with very many titles of similar size, all titles are counted.
    """
    items = distinct_items(read_export(spark, folder, "etlwypo_nos"), read_export(spark, folder, "etlwypo"), tasks=rental_tasks(spark, folder))
    copies = copy_films(spark, folder)
    titles = film_titles(spark, folder)
    rented = film_of_items(items, copies).join(titles, "idfilm")
    top, total = rented.agg(F.expr(f"approx_top_k(title, {10 * k}, {tracked})"), F.count("*")).first()
    top = top or []
    unseen = max(SKETCH_ERROR * total / tracked, top[-1]["count"] if len(top) == 10 * k else 0)

    def ranked(titles: DataFrame) -> DataFrame:
        counts = items_per_film(items, copies).join(titles, "idfilm").groupBy("title").agg(F.sum("items").cast("double").alias("items"))
        return counts.orderBy(F.col("items").desc(), F.col("title")).limit(k)

    proposed = spark.createDataFrame([(row["item"],) for row in top], "title string")
    best = ranked(titles.join(F.broadcast(proposed), "title", "left_semi"))
    rows = best.collect()  # k rows at most
    if (rows[-1]["items"] if len(rows) == k else 1) > unseen:
        return spark.createDataFrame(rows, best.schema)
    return ranked(titles)

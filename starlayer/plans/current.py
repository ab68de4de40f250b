"""The current-rentals table and partitioned exports of the fact.

Merging deliveries keeps, per rental id, the row with the largest
(file_time, file_name).  That choice is associative and idempotent, so
consecutive deliveries can be merged together in landing order, and replaying
any of them changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.functions.parse import parse_date
from starlayer.operators.deliveries import landing_batches
from starlayer.plans.model import build_gold, gold_sources, silver_frames
from starlayer.session import ensure_checkpoint_dir
from starlayer.sources.exports import read_export
from starlayer.sources.lakehouse import Lakehouse
from starlayer.streaming.rentals import current_rentals, merge_latest


def upsert_deliveries(spark: SparkSession, deliveries: DataFrame, table: str, batches: int = 3) -> DataFrame:
    """Merge delivered rental rows into ``table`` in landing order, ``batches``
    consecutive groups of deliveries at a time; returns the current rentals."""
    for batch in landing_batches(deliveries, "file_time", batches):
        merge_latest(spark, batch, table)
    return current_rentals(spark, table)


def rentals_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The current-rentals table built by merging every delivery."""
    lake = Lakehouse.for_run(spark, "rentals_upsert")
    lake.create_layer("silver")
    return upsert_deliveries(spark, read_export(spark, folder, "etlwypo"), lake.table("silver", "current_rentals"))


def rental_month(date_text) -> F.Column:
    """'YYYY-MM' of a rental date text that is one real date, else 'unknown'."""
    return F.coalesce(F.date_format(parse_date(date_text), "yyyy-MM"), F.lit("unknown"))


def export_by_month(fact: DataFrame, path: str) -> DataFrame:
    """Write fact rows to ``path`` partitioned by rental month, replacing only the
    months present in ``fact``.  Returns month and rows per month written."""
    ensure_checkpoint_dir(fact.sparkSession)
    rows = fact.withColumn("month", rental_month(F.col("rentals_rental_date"))).checkpoint(eager=True)
    (
        rows.hint("rebalance", "month")  # large months are split over several tasks
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(path)
    )
    return rows.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))


def fact_orders_partitioned_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the rental fact as Parquet partitioned by rental month."""
    silver = silver_frames(spark, folder, gold_sources("f_orders"))
    target = f"{Lakehouse.for_run(spark, 'fact_orders_export').root}/exports/f_orders_by_month"
    return export_by_month(build_gold("f_orders", silver), target)

"""Streams over rental deliveries: running counts, landing windows, first-seen
dedupe, upserts into the current-rentals table and validation routing.

None of these drops late rows: there is no watermark, so windows stay open
until the stream ends and state holds one entry per key (rental, or rental and
day).  Counting streams write one partial aggregate per micro-batch, keyed by
batch id, so the work per batch follows the batch size and a retried batch
replaces its own partial; readers sum the partials.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starlayer.functions.parse import parse_date, utc_day
from starlayer.operators.deliveries import latest_delivery
from starlayer.plans.model import conform
from starlayer.plans.quality import summarize_reasons, tag_rentals
from starlayer.session import ensure_checkpoint_dir
from starlayer.sources.lakehouse import Lakehouse

RENTAL_COLUMNS = ("idwypo", "idklient", "dataw", "dataz", "ile_nosnikow", "kwota", "file_name", "file_time")


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    return query


def _partials_per_batch(stream: DataFrame, table: str, checkpoint: str, partial) -> StreamingQuery:
    """Append each micro-batch's partial aggregate to ``table`` under its batch id.

    A retried batch replaces its own partition; readers sum the partials.
    """
    spark = stream.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(spark, partial(batch).withColumn("batch_id", F.lit(batch_id)), table)

    return _run(
        stream.writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def daily_rentals(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Distinct rentals per valid rental date, late rows included.

    A streaming dropDuplicates on (date, rental) keeps one state entry per
    pair and passes on first sightings only; each micro-batch counts those per
    date into a partial keyed by batch id.  Work per batch is proportional to
    the batch, not to the state.  Read the result with :func:`daily_rentals_result`.
    """
    firsts = (
        stream.select(parse_date(F.col("dataw")).alias("rental_date"), "idwypo")
        .where(F.col("rental_date").isNotNull())
        .dropDuplicates(["rental_date", "idwypo"])
    )
    return _partials_per_batch(
        firsts, table, checkpoint, lambda b: b.groupBy("rental_date").agg(F.count(F.lit(1)).alias("rentals"))
    )


def daily_rentals_result(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).groupBy("rental_date").agg(F.sum("rentals").alias("rentals"))


def _suffixed(table: str, suffix: str) -> str:
    """``table`` with ``suffix`` added to its last name part, quoted or not."""
    return f"{table[:-1]}{suffix}`" if table.endswith("`") else f"{table}{suffix}"


def landing_day_windows(stream: DataFrame, table: str, checkpoint: str) -> list[StreamingQuery]:
    """Per UTC day of landing: rows, distinct rentals and rows more than a day late.

    Two streams feed partials keyed by batch id: one counts every row (and late
    rows) per window, the other counts first sightings of (window, rental) after
    a streaming dropDuplicates.  Windows stay open until the stream ends.  Read
    the result with :func:`landing_day_windows_result`.
    """
    windowed = stream.withColumn("w", F.window("file_time", "1 day"))
    late = F.coalesce(F.datediff(utc_day(F.col("w.start")), parse_date(F.col("dataw"))) > 1, F.lit(False))
    counted = _partials_per_batch(
        windowed.select("w", late.alias("late")),
        _suffixed(table, "_rows"),
        f"{checkpoint}_rows",
        lambda b: b.groupBy("w").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("late").cast("long")).alias("late_rows")),
    )
    firsts = windowed.select("w", "idwypo").dropDuplicates(["w", "idwypo"])
    distinct = _partials_per_batch(
        firsts, _suffixed(table, "_rentals"), f"{checkpoint}_rentals", lambda b: b.groupBy("w").agg(F.count(F.lit(1)).alias("rentals"))
    )
    return [counted, distinct]


def landing_day_windows_result(spark: SparkSession, table: str) -> DataFrame:
    rows = spark.table(_suffixed(table, "_rows")).groupBy("w").agg(F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows"))
    rentals = spark.table(_suffixed(table, "_rentals")).groupBy("w").agg(F.sum("rentals").alias("rentals"))
    return rows.join(rentals, "w", "left").select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "rows",
        F.coalesce(F.col("rentals"), F.lit(0)).alias("rentals"),
        "late_rows",
    )


def first_seen_rentals(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Emit each rental id once, as first delivered (smallest file_time, then file_name).

    A streaming aggregate keeps, per id, the smallest delivery seen so far and
    the timestamps of the micro-batches that first and last touched it.  In
    update mode each batch sees the ids it touched; an id is new exactly when
    both timestamps are this batch's.  New rows are written under their batch
    id, so a retried batch replaces its own output.  State is one row per id in
    the checkpointed state store; no Python runs.
    """
    spark = stream.sparkSession
    rows = stream.select(*RENTAL_COLUMNS).withColumn("__batch_ts", F.current_timestamp())
    others = [c for c in RENTAL_COLUMNS if c != "idwypo"]
    firsts = rows.groupBy("idwypo").agg(
        F.min_by(F.struct(*others), F.struct("file_time", "file_name")).alias("__row"),
        F.min("__batch_ts").alias("__first"),
        F.max("__batch_ts").alias("__last"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("__first") == F.col("__last")).select(
            "idwypo", *[F.col(f"__row.{c}").alias(c) for c in others]
        )
        write_batch_partition(spark, new.withColumn("batch_id", F.lit(batch_id)), table)

    return _run(
        firsts.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def first_seen_result(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*RENTAL_COLUMNS)


@contextmanager
def _dynamic_overwrite(spark: SparkSession):
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def replace_partitions(df: DataFrame, table: str) -> None:
    """Insert ``df`` into partitioned ``table``, replacing only the partitions it holds.

    Catalog inserts ignore a per-write overwrite mode, so the session setting is
    switched to dynamic for this write and restored afterwards."""
    spark = df.sparkSession
    with _dynamic_overwrite(spark):
        df.select(*spark.table(table).columns).write.mode("overwrite").insertInto(table)


def merge_latest(spark: SparkSession, batch: DataFrame, table: str, ids_per_partition: int = 1_000_000) -> None:
    """Merge rental rows into ``table`` by id; a row replaces the stored one only if
    its (file_time, file_name) is larger.

    The table is partitioned by ranges of ids.  Ids follow landing order, so a
    delivery touches few ranges, and a merge rewrites only those.  Replaying a
    batch changes nothing.
    """
    incoming = latest_delivery(batch.select(*RENTAL_COLUMNS)).withColumn(
        "id_range", F.floor(F.col("idwypo") / ids_per_partition)
    )
    if not spark.catalog.tableExists(table):
        incoming.hint("rebalance", "id_range").write.partitionBy("id_range").format("parquet").saveAsTable(table)
        return
    ensure_checkpoint_dir(spark)
    touched = incoming.select("id_range").distinct()
    stored = spark.table(table).join(touched, "id_range", "left_semi")
    merged = latest_delivery(stored.unionByName(incoming)).checkpoint(eager=True)
    replace_partitions(merged.hint("rebalance", "id_range"), table)


def upsert_stream(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Merge every micro-batch of deliveries into the current-rentals table."""
    spark = stream.sparkSession
    return _run(
        stream.writeStream.foreachBatch(lambda b, _id: merge_latest(spark, b, table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_rentals(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).drop("id_range")


def write_batch_partition(spark: SparkSession, df: DataFrame, table: str, column: str = "batch_id") -> None:
    """Write ``df`` as the ``column`` partition(s) of ``table``, replacing only those
    partitions, so a retried micro-batch overwrites its own earlier output."""
    if spark.catalog.tableExists(table):
        replace_partitions(df, table)
    else:
        df.write.partitionBy(column).format("parquet").saveAsTable(table)


def quarantine_stream(stream: DataFrame, clients: DataFrame, lake: Lakehouse, checkpoint: str) -> StreamingQuery:
    """Validate deliveries as they land: valid rows (conformed) to silver ``rentals``,
    invalid rows with their reason to ``quarantine.rentals``, and one line per
    (rental, file) to ``quarantine.rental_checks``.  Each write is keyed by batch
    id, so a retried batch replaces its own output."""
    spark = stream.sparkSession
    ensure_checkpoint_dir(spark)
    lake.create_layer("silver")
    lake.create_layer("quarantine")

    def route(batch: DataFrame, batch_id: int) -> None:
        tagged = tag_rentals(batch, clients).checkpoint(eager=True)
        tag = F.lit(batch_id)
        valid = conform(tagged.where(F.col("reason").isNull()).drop("reason"), "etlwypo")
        write_batch_partition(spark, valid.withColumn("batch_id", tag), lake.table("silver", "rentals"))
        write_batch_partition(
            spark, tagged.where(F.col("reason").isNotNull()).withColumn("batch_id", tag), lake.table("quarantine", "rentals")
        )
        write_batch_partition(
            spark, summarize_reasons(tagged).withColumn("batch_id", tag), lake.table("quarantine", "rental_checks")
        )

    return _run(
        stream.writeStream.foreachBatch(route)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )

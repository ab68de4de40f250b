"""Silver tables that grow with bronze.

Rows appended to a bronze table are conformed once, into the append log of its silver
table, which gold streams read.  A second stream copies the log into the table itself.
Both resume from their own checkpoints, so a crash anywhere, also between the two,
neither loses nor repeats a row.  The table is partitioned by load time: a retried
batch replaces its own rows, and a rebuild of the table leaves the log alone.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from starlayer.operators.conform import LOAD_TIME
from starlayer.plans.model import conform, silver_name
from starlayer.sources.exports import SOURCE_TABLES
from starlayer.sources.lakehouse import Lakehouse
from starlayer.streaming.ingest import append_log, appended_rows
from starlayer.streaming.rentals import write_batch_partition


def _started(lake: Lakehouse, checkpoint: str) -> bool:
    try:
        return not lake.spark.read.text(f"{checkpoint}/metadata").isEmpty()
    except AnalysisException:
        return False


def _append(lake: Lakehouse, source: str) -> None:
    spark, name = lake.spark, silver_name(source)
    table, into_log, into_table = lake.table("silver", name), lake.checkpoint("silver", f"{name}_appends"), lake.checkpoint("silver", name)
    if spark.catalog.tableExists(table) and not _started(lake, into_table):
        raise ValueError(f"{table} was not filled by appends: drop the silver layer first, or its rows would be repeated")
    new = conform(appended_rows(spark, lake.table("bronze", source)), source)
    new.writeStream.option("checkpointLocation", into_log).trigger(availableNow=True).toTable(append_log(table)).awaitTermination()

    def copy(batch: DataFrame, _: int) -> None:
        write_batch_partition(batch.sparkSession, batch, table, LOAD_TIME)

    log = spark.readStream.table(append_log(table)).writeStream.foreachBatch(copy)
    log.option("checkpointLocation", into_table).trigger(availableNow=True).start().awaitTermination()


def append_silver(lake: Lakehouse, sources: list[str] | tuple[str, ...] = SOURCE_TABLES, parallel: int = 4) -> None:
    """Append the bronze rows that are new since the last run to their silver tables.

    Bronze tables grow by :func:`starlayer.streaming.ingest.append_rows`.  A row that
    occurs several times is appended as often.  ``loaded_time`` is the time of the run.
    """
    lake.create_layer("silver")
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(lambda source: _append(lake, source), sources))


def rebuild_silver(lake: Lakehouse, sources: list[str] | tuple[str, ...] = SOURCE_TABLES) -> None:
    """Conform all bronze rows anew, for example after the rules have changed.

    New rows are appended first.  Gold streams get these, and none of the rewritten rows.
    """
    append_silver(lake, sources)
    for source in sources:
        rows = conform(lake.read("bronze", source), source)
        rows.write.mode("overwrite").partitionBy(LOAD_TIME).format("parquet").saveAsTable(lake.table("silver", silver_name(source)))

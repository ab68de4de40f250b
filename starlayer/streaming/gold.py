"""Gold tables maintained from silver roots read as append-only streams.

The lookup tables are static; only the root is a stream.  Because
``denormalize`` rolls the lookups up before joining, a streaming root needs no
aggregation of its own: each new distinct root row of a micro-batch is joined once
to the rolled-up lookups and appended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starlayer.operators.changes import affected_roots, changed_rows
from starlayer.operators.conform import LOAD_TIME
from starlayer.operators.denormalize import denormalize, join_order
from starlayer.plans.model import GOLD_TABLES, RELATIONSHIPS
from starlayer.sources.lakehouse import Lakehouse
from starlayer.streaming.ingest import appended_rows, start_append_log
from starlayer.streaming.rentals import replace_partitions

#: Root ids in one partition of a maintained set roll-up, and the column that names it.
ROOTS_PER_PART = 1_000_000
PART = "root_part"


def _lookups(lake: Lakehouse, names: list[str]) -> dict[str, DataFrame]:
    return {name: lake.read("silver", name) for name in names}


def _new_roots(lake: Lakehouse, root: str) -> DataFrame:
    """Rows appended to a silver table as a stream, whatever has replaced the table since."""
    table = lake.table("silver", root)
    start_append_log(lake.spark, table)
    return appended_rows(lake.spark, table)


def stream_gold_table(lake: Lakehouse, name: str) -> StreamingQuery:
    """Append the gold rows for silver root rows appended since the last run.

    Each micro-batch has a folder of its own in the table, so a retried one replaces its
    own rows.  Equal root rows of one micro-batch give one gold row; no row is remembered
    beyond its micro-batch, so a run costs the same however large the table has grown.
    """
    root, joined = GOLD_TABLES[name]
    spark, stream, lookups, table = lake.spark, _new_roots(lake, root), _lookups(lake, joined), lake.table("gold", name)

    def gold(roots: DataFrame) -> DataFrame:
        return denormalize(root, roots, lookups, RELATIONSHIPS) if joined else roots

    lake.create_layer("gold")
    none = gold(spark.createDataFrame([], stream.schema)).limit(0)
    none.write.mode("ignore").format("parquet").option("recursiveFileLookup", "true").saveAsTable(table)

    def publish(batch: DataFrame, batch_id: int) -> None:
        gold(batch).write.mode("overwrite").parquet(f"{lake.folder('gold')}/{name}/batch_{batch_id}")

    query = (
        stream.writeStream.foreachBatch(publish)
        .option("checkpointLocation", lake.checkpoint("gold", name))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    spark.catalog.refreshTable(table)
    return query


def refresh_gold_incrementally(lake: Lakehouse) -> DataFrame:
    """Run every gold stream once over what silver gained; returns table_name, row_count."""
    for name in GOLD_TABLES:
        stream_gold_table(lake, name)
    return lake.inventory("gold")


def _part(column: str) -> Column:
    """The partition of a root row: ranges of numeric ids, which follow landing order; others by hash."""
    number = F.col(column).try_cast("bigint")
    return F.coalesce(F.floor(number / ROOTS_PER_PART), -1 - F.pmod(F.xxhash64(column), F.lit(256))).alias(PART)


def _replace(rows: DataFrame, table: str, *partitions: str) -> None:
    """Replace the partitions of ``table`` that ``rows`` holds; the table is created on first use."""
    rows.limit(0).write.mode("ignore").partitionBy(*partitions).format("parquet").saveAsTable(table)
    replace_partitions(rows.hint("rebalance", PART), table)


def _lookup_changes(lake: Lakehouse, lookups: dict[str, DataFrame], target: str) -> dict[str, DataFrame]:
    """Rows of each lookup table that changed since ``target`` was last brought up to date."""
    seen = {name: f"{target}_seen_{name}" for name in lookups}
    return {
        name: changed_rows(lake.read("gold", seen[name]) if lake.exists("gold", seen[name]) else table.limit(0), table, [LOAD_TIME])
        for name, table in lookups.items()
    }


def stream_set_rollup(lake: Lakehouse, name: str = "d_movies", target: str = "d_movies_rollup") -> StreamingQuery:
    """Keep a denormalized table exact as root rows stream in and lookup rows change.

    Root rows are stored by partition beside the table.  First, lookup rows that differ
    from those of the last run are walked back to the root rows they affect.  Then the
    stream adds new root rows.  Both rewrite only the partitions of such rows, always
    from the stored roots, so a run that died at any point is made good by the next.
    Lookup rows that differ only in load time don't count as changed.

    Read the result with :func:`read_set_rollup`.  Tables with an inner join aren't
    supported, since a partition that loses its last row would stay as it was.
    """
    root, joined = GOLD_TABLES[name]
    if any(edge.how == "inner" for edge in join_order(root, joined, RELATIONSHIPS)):
        raise ValueError(f"{name} has an inner join: use stream_gold_table")
    spark, stream, lookups = lake.spark, _new_roots(lake, root), _lookups(lake, joined)
    lake.create_layer("gold")
    table, roots, key = lake.table("gold", target), lake.table("gold", f"{target}_roots"), stream.columns[0]

    def rebuild(touched: DataFrame) -> None:
        parts = [row[0] for row in touched.select(PART).distinct().collect()]  # names of partitions, which the catalog lists too
        if parts:
            stored = spark.table(roots).where(F.col(PART).isin(parts)).select(*stream.columns)
            _replace(denormalize(root, stored, lookups, RELATIONSHIPS).withColumn(PART, _part(key)), table, PART)

    if lake.exists("gold", f"{target}_roots"):
        rebuild(affected_roots(root, spark.table(roots), lookups, _lookup_changes(lake, lookups, target), RELATIONSHIPS))
    for lookup, rows in lookups.items():
        lake.write("gold", f"{target}_seen_{lookup}", rows)

    def publish(batch: DataFrame, batch_id: int) -> None:
        new = batch.distinct().select("*", _part(key), F.lit(batch_id).alias("batch_id"))
        _replace(new, roots, PART, "batch_id")
        spark.catalog.refreshTable(roots)
        rebuild(spark.table(roots).where(F.col("batch_id") == batch_id))

    query = (
        stream.writeStream.foreachBatch(publish)
        .option("checkpointLocation", lake.checkpoint("gold", target))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_set_rollup(lake: Lakehouse, target: str = "d_movies_rollup") -> DataFrame:
    """The table that :func:`stream_set_rollup` maintains, without its partition column."""
    return lake.read("gold", target).drop(PART)

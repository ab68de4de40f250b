"""Ranking without pulling a whole frame into one task.

A window with no partition key moves every row to a single task.  For a global
rank we sort with range partitioning instead (distributed), cut the lineage so
the partitioning is fixed, count rows per sorted partition, and add each
partition's offset: the offsets table has one row per partition, a size bound
known in advance, so broadcasting it is safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id(): partition index above bit 33, row index below


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position by ``order`` over the whole frame, in that order."""
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("__rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("__rid"), _ROW_BITS)
    sizes = ordered.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    ).fillna(0, ["__offset"])
    low = F.col("__rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        ordered.join(F.broadcast(offsets), part == F.col("__part"))
        .withColumn(name, (F.col("__offset") + low + 1).cast("int"))
        .drop("__rid", "__part", "__offset")
        .orderBy(name)
    )


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so a group holding a third of the rows sends at most ``k`` rows
    per task across the network.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)

"""Operators over delivered rental rows: latest and first delivery per rental,
and the distinct rented items.

A rental id can be delivered many times (re-deliveries, corrections, a row
written twice in its file).  Picking one version per id is an aggregate with
``max_by``/``min_by`` over the (file_time, file_name) order, so a group costs one
small state, however large it is.

Most rentals are delivered once.  Aggregating them before the shuffle would save little
and hold a whole file split in each task, so rows are first dealt out by rental id.  Over
large tables, ask for as many tasks as :func:`tasks_for` gives, for both sides of a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELIVERY_ORDER = ("file_time", "file_name")

#: Rows dealt out to one task, so that its memory doesn't grow with the table.
ROWS_PER_TASK = 500_000


def tasks_for(*tables: DataFrame) -> int:
    """Tasks to deal the rows of the largest of ``tables`` out to; at least the session's shuffle partitions.

    The tables are counted, which for Parquet reads no more than the footers."""
    rows = max(table.count() for table in tables)
    return max(int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def _pick(df: DataFrame, key: str, order: Sequence[str], latest: bool, columns: Sequence[str] | None, tasks: int | None) -> DataFrame:
    others = [c for c in (df.columns if columns is None else columns) if c != key]
    row = F.struct(*[F.col(c) for c in others])
    rank = F.struct(*[F.col(c) for c in order])
    chosen = F.max_by(row, rank) if latest else F.min_by(row, rank)
    needed = dict.fromkeys([key, *others, *order])
    return (
        df.where(F.col(key).isNotNull())
        .select(*needed)
        .repartition(*([key] if tasks is None else [tasks, key]))
        .groupBy(key)
        .agg(chosen.alias("__row"))
        .select(key, *[F.col(f"__row.{c}").alias(c) for c in others])
    )


def latest_delivery(
    df: DataFrame,
    key: str = "idwypo",
    order: Sequence[str] = DELIVERY_ORDER,
    columns: Sequence[str] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """One row per key: its row from the delivery with the largest (file_time, file_name).

    Only ``columns`` are kept, if named, so nothing else is read or shuffled."""
    return _pick(df, key, order, True, columns, tasks)


def first_delivery(
    df: DataFrame,
    key: str = "idwypo",
    order: Sequence[str] = DELIVERY_ORDER,
    columns: Sequence[str] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """One row per key: its row from the delivery with the smallest (file_time, file_name)."""
    return _pick(df, key, order, False, columns, tasks)


def distinct_items(items: DataFrame, rentals: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Distinct (idwypo, idnosnik) pairs with a carrier, optionally only those whose
    rental occurs in ``rentals`` (a semi join, so re-deliveries never multiply).

    Few items are repeated, so they are dealt out by rental first, over ``tasks`` or all of the
    session's shuffle partitions: asked for by number, these aren't merged into few large ones."""
    parts = tasks or int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = items.select("idwypo", "idnosnik").where(F.col("idnosnik").isNotNull()).repartition(parts, "idwypo").distinct()
    if rentals is not None:
        pairs = pairs.join(rentals.select("idwypo"), "idwypo", "left_semi")
    return pairs


def film_of_items(pairs: DataFrame, copies: DataFrame) -> DataFrame:
    """Attach each item's film (``idfilm`` of its copy); items without a copy vanish."""
    return pairs.join(copies.select("idnosnik", "idfilm").where(F.col("idfilm").isNotNull()), "idnosnik")


def landing_batches(df: DataFrame, order: str = "file_time", parts: int = 3) -> list[DataFrame]:
    """``df`` split into ``parts`` consecutive ranges of ``order`` (landing order).

    Cut points are approximate quantiles of ``order`` (a mergeable summary, not
    a sort); every row lands in exactly one batch, and equal values never
    straddle two batches.  Rows without an ``order`` value are in the first.  With
    fewer values than ``parts``, the last batches are empty.
    """
    if parts <= 1:
        return [df]
    cuts = df.select(F.col(order).cast("double").alias("o")).approxQuantile("o", [i / parts for i in range(1, parts)], 0.001)
    bounds = [None, *sorted(set(cuts)), None]
    batches = []
    for low, high in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if low is not None:
            cond = cond & (F.col(order).cast("double") > low)
        if high is not None:
            cond = cond & (F.col(order).cast("double") <= high)
        if low is None:
            cond = cond | F.col(order).isNull()
        batches.append(df.where(cond))
    return batches + [df.where(F.lit(False))] * (parts - len(batches))

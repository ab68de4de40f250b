"""Which root rows of a denormalized table depend on lookup rows that changed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.operators.denormalize import Relationship, Relationships, join_order


def changed_rows(before: DataFrame, after: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Distinct rows that only one of two versions of a table has, both old and new ones.

    Columns in ``ignore`` are left out, and so don't make rows differ.
    """
    columns = [F.col(f"`{c}`") for c in after.columns if c not in ignore]
    both = before.select(*columns, F.lit(0).alias("__side")).unionByName(after.select(*columns, F.lit(1).alias("__side")))
    sides = both.groupBy(*columns).agg(F.min("__side").alias("__first"), F.max("__side").alias("__last"))
    return sides.where("__first = __last").drop("__first", "__last")


def affected_roots(
    root_name: str,
    root: DataFrame,
    tables: Mapping[str, DataFrame],
    changed: Mapping[str, DataFrame],
    relationships: Relationships,
) -> DataFrame:
    """Root rows whose denormalized form can differ after lookup rows changed.

    ``tables`` are all joined tables as they are now, and ``changed`` maps some of them
    to their old and new rows (see :func:`changed_rows`).  Keys are walked from each
    changed table back to the root, along the joins of ``denormalize``; they compare as
    text, and NULL matches nothing.  Without changes no root row is returned.
    """
    plan = join_order(root_name, list(tables), relationships)

    def text(column: str) -> Column:
        return F.col(f"`{column}`").cast("string")

    def parents(source: str, rows: DataFrame) -> list[DataFrame]:
        """Rows of ``source`` above changed ones, one frame for each joined table below it."""
        keys = [(edge, changed_keys(edge)) for edge in plan if edge.source == source]
        return [rows.join(found, text(edge.key) == found["__changed"], "left_semi") for edge, found in keys if found is not None]

    def changed_keys(edge: Relationship) -> DataFrame | None:
        frames = parents(edge.target, tables[edge.target])
        frames += [changed[edge.target]] if edge.target in changed else []
        keys = [frame.select(text(edge.key).alias("__changed")) for frame in frames]
        return reduce(DataFrame.union, keys).distinct() if keys else None

    return reduce(DataFrame.union, parents(root_name, root), root.limit(0))

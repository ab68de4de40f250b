"""Sketch-based aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_estimate(col: Column, lg_k: int = 14) -> Column:
    """Distinct-count estimate from a DataSketches HLL sketch.

    About 0.8% relative error at ``lg_k=14``; small sets are kept as exact
    coupon lists, so tiny groups are not off by one.  Sketches merge, so the
    same aggregate works per partition, per day, or over everything.  Sketches
    skip the empty text, so it is counted apart.
    """
    empty = F.coalesce(F.max(F.when(col.cast("string") == "", 1)), F.lit(0))
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double") + empty

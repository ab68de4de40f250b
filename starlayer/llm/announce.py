"""Keep the rows of a wide table whose key may be in another table, without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys are announced by bucket, so no more than this many rows are ever broadcast.
BUCKETS = 1 << 20


def bucket(*key: str | Column) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(BUCKETS)).cast("int")


def possible(wide: DataFrame, keys: DataFrame, *key: str) -> DataFrame:
    """Rows of ``wide`` whose ``key`` shares a bucket with a row of ``keys``.

    Everything that matches is kept, with a few other rows; an exact join
    follows where it matters.  As the keys fill the buckets, more of the table
    passes, but the broadcast never grows beyond ``BUCKETS`` integers.
    """
    buckets = keys.select(bucket(*key).alias("_bucket")).distinct()
    return wide.join(F.broadcast(buckets), bucket(*key) == F.col("_bucket"), "left_semi")


def without(wide: DataFrame, keys: DataFrame, *key: str) -> DataFrame:
    """Rows of ``wide`` whose ``key`` isn't in ``keys``.

    Only rows whose bucket is announced are shuffled to be compared; the others
    can't match and pass at once.  Rows with a null key stay.
    """
    buckets = F.broadcast(keys.select(bucket(*key).alias("_bucket")).distinct())
    announced = bucket(*key) == F.col("_bucket")
    compared = wide.join(buckets, announced, "left_semi").join(keys, list(key), "left_anti")
    return wide.join(buckets, announced, "left_anti").unionByName(compared.select(*wide.columns))

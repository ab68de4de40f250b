"""Training rows for text classifiers: a bounded sample, apart from the held-out fifth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id: str | Column) -> Column:
    """Whether a document is kept from training, a fifth of all ids."""
    id = F.col(id) if isinstance(id, str) else id
    return F.coalesce(F.crc32(id.cast("string")) % 5 == 0, F.lit(False))


def training_rows(documents: DataFrame, labels: DataFrame, id: str, text: str, label: str, limit: int) -> DataFrame:
    """Rows (text, label) of at most ``limit`` labelled documents that aren't held out.

    The sample is drawn by a hash of the id, so it is the same on every run.  Its
    bound is what allows it to be broadcast.  Rows without a label are left out.
    """
    chosen = (
        labels.select(F.col(id).alias("id"), F.col(label).cast("int").alias("label"))
        .where(~held_out("id") & F.col("label").isin(0, 1) & F.col("id").isNotNull())
        .orderBy(F.xxhash64("id"), "id")
        .limit(limit)
    )
    texts = documents.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("text", "label")

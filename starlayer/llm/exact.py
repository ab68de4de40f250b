"""Find exact copies by reading as little as each step needs.

Texts are compared in three steps.  Lengths and a hash of the first characters
split documents into groups; groups of one end there.  Only members of groups that
remain have their whole text hashed.

Groups are counted with map-side aggregates, so thousands of copies of one text
cost one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm.announce import bucket, possible, without

#: Characters under the prefix hash.
PREFIX_CHARACTERS = 128


def one_spaced(text: str | Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_groups(documents: DataFrame, *, id: str = "doc_id", text: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """Per document row: which document of its group of equal texts stays.

    Returns the id, ``keep_id`` (the smallest id of the group), ``group_size``,
    ``kept`` and, if ``carry`` names columns, these as a struct ``carried``.  Texts
    are equal if they are after ``one_spaced``; null and empty texts are one group.
    Of rows that repeat both id and text, one is kept.  A missing id comes last.
    """
    carried = [F.struct(*carry).alias("carried")] if carry else []
    rows = documents.select(F.col(id).alias("id"), one_spaced(text).alias("text"), *carried)
    rows = rows.select("*", F.length("text").alias("size"), F.xxhash64(F.substring("text", 1, PREFIX_CHARACTERS)).alias("prefix"))
    by_size = rows.groupBy("size", "prefix").count()
    # Groups that go on are announced by bucket: a broadcast of bounded size.
    open_groups = by_size.where("count > 1").select(bucket("size", "prefix").alias("open")).distinct()
    hashed = (
        rows.join(F.broadcast(open_groups), bucket("size", "prefix") == F.col("open"), "left")
        .select("id", *(["carried"] if carry else []), F.when(F.col("open").isNotNull(), F.sha2("text", 256)).alias("digest"))
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row"))
    groups = hashed.where("digest is not null").groupBy("digest").agg(first.alias("first"), F.count("*").alias("members")).where("members > 1")
    # Rows that are alone meet nothing under their own number, and spread over all tasks.
    key = F.coalesce("digest", F.col("row").cast("string"))
    grouped = hashed.withColumn("key", key).join(groups.withColumnRenamed("digest", "key"), "key", "left")
    return grouped.select(
        F.col("id").alias(id),
        F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("members", F.lit(1)).cast("long").alias("group_size"),
        (F.col("first").isNull() | (F.col("first.row") == F.col("row"))).alias("kept"),
        *(["carried"] if carry else []),
    )


def drop_copies(documents: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents less all but the first of each group of equal texts.

    An id names one text here; rows that repeat an id are reduced to one if they
    are copies of each other.  Rows without an id can't be named, so they stay.
    """
    groups = exact_groups(documents, id=id, text=text).checkpoint()
    kept = groups.where("kept and group_size > 1").select(id)
    dropped = groups.where("not kept").select(id).distinct()
    twice = dropped.join(kept, id, "left_semi")
    once = without(documents, dropped, id)
    repeated = possible(documents, twice, id).join(twice, id, "left_semi").dropDuplicates([id])
    return once.unionByName(repeated.select(*documents.columns))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the copy that stays, the size of its group, and a digest of its text."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    documents = documents.select("doc_id", "text", F.sha2(one_spaced("text"), 256).alias("text_sha256"))
    groups = exact_groups(documents, carry=["text_sha256"])
    return groups.select("doc_id", "keep_id", "group_size", "kept", "carried.text_sha256")

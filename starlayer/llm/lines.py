"""Delete lines that a document shares with an earlier one, block by aligned block.

Lines are compared by hash.  A line that occurs once in each of several documents
is rare enough to anchor an alignment: it pairs every later document with the
first one that has it.  So a line that a third of all documents share costs about
one pair per document, not one per two documents.  Each pair is aligned by patience
diff, anchored at lines that are unique on both sides and grown over equal
neighbours, and the later document loses the aligned blocks.

The first holder may have a line in another order.  Lines that stay are paired with
a few more of their earlier holders, then with four times as many, until they are
aligned or no earlier holder is left.  Equal documents lose everything but the first,
also where each of their lines repeats.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def aligned(earlier: list[int | None], later: list[int | None]) -> list[int]:
    """Positions in ``later`` of the blocks that patience diff aligns with ``earlier``.

    ``None`` stands for a blank line, which never anchors but may lie in a block.
    """
    counts = Counter(earlier), Counter(later)
    place = {line: i for i, line in enumerate(earlier) if line is not None and counts[0][line] == 1}
    common = [(j, place[line]) for j, line in enumerate(later) if line in place and counts[1][line] == 1]
    # The longest run of anchors that come in the same order on both sides.
    tails: list[int] = []
    heads: list[int] = []
    before = [-1] * len(common)
    for k, (_, i) in enumerate(common):
        at = bisect_left(tails, i)
        before[k] = heads[at - 1] if at else -1
        tails[at : at + 1], heads[at : at + 1] = [i], [k]
    chain, k = [], heads[-1] if heads else -1
    while k >= 0:
        chain.append(common[k])
        k = before[k]
    chain.reverse()
    taken: set[int] = set()
    low_i = low_j = 0
    for n, (j, i) in enumerate(chain):
        if j in taken:
            continue
        high_j, high_i = chain[n + 1] if n + 1 < len(chain) else (len(later), len(earlier))
        start, end = 0, 1
        while i - start > low_i and j - start > low_j and earlier[i - start - 1] == later[j - start - 1]:
            start += 1
        while i + end < len(earlier) and j + end < len(later) and earlier[i + end] == later[j + end] and (i + end < high_i or j + end == high_j):
            end += 1
            if j + end > high_j and n + 1 < len(chain):
                break
        taken.update(range(j - start, j + end))
        low_i, low_j = i + end, j + end
    return sorted(taken)


def shared_lines(documents: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (id, removed): positions of the lines that a document shares with earlier ones.

    Documents that lose nothing have no row.  Blank lines between others go with
    the block around them.  Rows with equal ids count as one document, of which one
    text counts; rows without an id aren't compared.
    """
    hashed = (
        documents.where(F.col(id).isNotNull())
        .select(F.col(id).alias("id"), F.transform(_lines(text), lambda x: F.when(F.trim(x) != "", F.xxhash64(x))).alias("lines"))
        .groupBy("id")
        .agg(F.max("lines").alias("lines"))
        .checkpoint()
    )
    once = hashed.select("id", F.explode("lines").alias("line")).where("line is not null").groupBy("id", "line").count().where("count = 1")
    first = once.groupBy("line").agg(F.min("id").alias("first"), F.count("id").alias("holders")).where("holders > 1")
    shared = once.join(first, "line").select("id", "line", "first", F.ceil(F.log2("holders")).cast("int").alias("bits")).checkpoint()
    text_hashes = hashed.where(F.exists("lines", lambda line: line.isNotNull())).select("id", F.xxhash64("lines").alias("all"))
    copies = text_hashes.join(text_hashes.groupBy("all").agg(F.min("id").alias("first")), "all").select("first", "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, gone = [], []
            for row in range(batch.num_rows):
                earlier, later = batch.column("earlier")[row].as_py(), batch.column("lines")[row].as_py()
                removed.append(list(range(len(later))) if earlier == later else aligned(earlier, later))
                gone.append([later[at] for at in removed[-1]])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(removed, pa.list_(pa.int32())), pa.array(gone, pa.list_(pa.int64()))], ["id", "removed", "gone"])

    def align(pairs: DataFrame) -> DataFrame:
        """Rows (id, removed, gone): positions and hashes of the lines aligned in each pair (first, id)."""
        both = pairs.where("first < id").distinct().join(hashed, "id").join(hashed.toDF("first", "earlier"), "first").select("id", "lines", "earlier")
        return both.mapInArrow(run, f"id {dict(hashed.dtypes)['id']}, removed array<int>, gone array<long>").checkpoint()

    found = [align(shared.select("first", "id").unionByName(copies))]
    left, tries = shared.where("first < id"), 0
    while True:
        left = left.join(found[-1].select("id", F.explode("gone").alias("line")).distinct(), ["id", "line"], "left_anti").checkpoint()
        bits = left.agg(F.max("bits")).first()[0]
        if bits is None or (tries and bits <= 2 * tries):
            break  # every line is aligned, or all its earlier holders were tried
        tries += 1
        # Holders whose hash ends in enough zero bits: about 4 of a line, then 16, and at last all.
        holders = shared.select(F.col("id").alias("holder"), "line").join(left.select("line").distinct(), "line", "left_semi")
        zeros = "xxhash64(holder) & (shiftleft(1L, greatest(bits - {}, 0)) - 1) = 0"
        new = F.expr(zeros.format(2 * tries)) & (F.lit(tries == 1) | ~F.expr(zeros.format(2 * tries - 2)))
        found.append(align(left.join(holders, "line").where((F.col("holder") < F.col("id")) & (F.col("holder") != F.col("first")) & new).select(F.col("holder").alias("first"), "id")))
    # Of one document, at most its own lines are collected.
    every = reduce(DataFrame.unionByName, found)
    return every.select("id", F.explode("removed").alias("at")).groupBy("id").agg(F.collect_set("at").alias("removed"))


def without_shared_lines(documents: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document row: its id, ``n_lines``, ``n_removed`` and ``kept``, the text left.

    A null text counts as empty, which is one blank line.
    """
    rows = documents.select(F.col(id).alias("id"), _lines(text).alias("lines"))
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    kept = F.filter("lines", lambda line, at: ~F.array_contains(removed, at))
    return rows.join(shared_lines(documents, id=id, text=text), "id", "left").select(
        F.col("id").alias(id),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(kept)).alias("n_removed"),
        F.array_join(kept, "\n").alias("kept"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines, lines lost to earlier documents, and a digest of the text left."""
    result = without_shared_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return result.select("doc_id", "n_lines", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

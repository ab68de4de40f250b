"""Remove long passages that an earlier document already has.

Every run of ``window`` words is compared by hash with those of other documents.
The runs are grouped by prefix first, so that few of them are shuffled:

1. Neighbouring windows share one prefix of ``prefix_words`` words, the one with
   the smallest hash inside each of them.  The choice depends on the window's
   words alone, so equal windows meet under equal prefixes wherever they occur.
2. A prefix that always continues the same way stands for all windows along it.
   Most prefixes, copies included, end here.
3. Under a prefix that continues in several ways, each window is looked up by its
   own hash.

Groups hold the smallest document id in them, an aggregate that combines before
each shuffle, so a passage shared by a third of all documents costs one row per
task.  A window whose smallest id is below a document's own is a repeat that this
document loses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm import words
from starlayer.llm.announce import possible

WINDOW_WORDS = 50
PREFIX_WORDS = 16


def _leftmost_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The position of the first smallest value in each run of ``width`` values."""
    at, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        left, right = at[:-step], at[step:]
        at = np.where(values[left] <= values[right], left, right)
        span += step
    return at


def _prefixes(found: words.Words, window: int, prefix: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same prefix: document, first window, windows, prefix hash."""
    total = len(found.hashes)
    if total < window:
        return (np.zeros(0, int),) * 3 + (np.zeros(0, np.uint64),)
    grams = words.grams(found.hashes, prefix)
    chosen = _leftmost_minimum(grams, window - prefix + 1)
    document = found.document[: len(chosen)]
    inside = np.arange(len(chosen)) + window <= found.bounds[document + 1]
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (chosen[1:] != chosen[:-1]) | (document[1:] != document[:-1])
    starts = np.flatnonzero(first)
    breaks = np.union1d(starts, np.append(np.flatnonzero(~inside), len(chosen)))
    count = breaks[np.searchsorted(breaks, starts, "right")] - starts
    return document[starts], starts, count, grams[chosen[starts]]


def _edges(documents: DataFrame, window: int, prefix: int) -> DataFrame:
    """Rows (id, start, windows, prefix, path): a run of suffixes and the words along it."""
    kind = dict(documents.dtypes)["id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            found = words.split(batch.column("text"), words.AS_WRITTEN)
            document, starts, count, grams = _prefixes(found, window, prefix)
            path = words.runs(found.hashes, starts, starts + count + window - 1)
            columns = [
                batch.column("id").take(pa.array(document)),
                pa.array((starts - found.bounds[document]).astype(np.int32)),
                pa.array(count.astype(np.int32)),
                pa.array(words.signed(grams)),
                pa.array(words.signed(path)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "start", "windows", "prefix", "path"])

    return documents.mapInArrow(run, f"id {kind}, start int, windows int, prefix long, path long")


def _nodes(documents: DataFrame, window: int, prefix: int) -> DataFrame:
    """Rows (id, start, prefix, nodes): the full-depth node of each suffix of a run."""
    kind = dict(documents.dtypes)["id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            found = words.split(batch.column("text"), words.AS_WRITTEN)
            document, starts, count, grams = _prefixes(found, window, prefix)
            within = np.repeat(starts - np.concatenate([[0], np.cumsum(count)])[:-1], count) + np.arange(count.sum())
            nodes = words.signed(words.grams(found.hashes, window)[within])
            columns = [
                batch.column("id").take(pa.array(document)),
                pa.array((starts - found.bounds[document]).astype(np.int32)),
                pa.array(words.signed(grams)),
                words.lists(nodes, np.concatenate([[0], np.cumsum(count)]), pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "start", "prefix", "nodes"])

    return documents.mapInArrow(run, f"id {kind}, start int, prefix long, nodes array<long>")


def repeated_spans(
    documents: DataFrame,
    *,
    id: str = "doc_id",
    text: str = "text",
    window: int = WINDOW_WORDS,
    prefix_words: int = PREFIX_WORDS,
) -> DataFrame:
    """Rows (id, start, end): word ranges whose windows occur in a document with a smaller id.

    Ranges may overlap.  Words are runs of anything but ASCII white space, taken
    unchanged.  Null, empty and short texts have no window.  Rows with equal ids
    count as one document, and rows without an id aren't compared.
    """
    documents = documents.select(F.col(id).alias("id"), F.col(text).alias("text")).where("id is not null")
    edges = _edges(documents, window, prefix_words)
    prefixes = (
        edges.groupBy("prefix")
        .agg(
            F.min("id").alias("first"),
            (F.min("path") != F.max("path")).alias("branches"),
            F.max("id").alias("last"),
        )
        .where("first < last")
        .select("prefix", "first", "branches")
        .checkpoint()
    )
    single = (
        edges.join(prefixes.where("not branches"), "prefix")
        .where("first < id")
        .select("id", "start", (F.col("start") + F.col("windows") + (window - 1)).alias("end"))
    )
    branching = prefixes.where("branches")
    suffixes = (
        possible(_nodes(documents, window, prefix_words), branching, "prefix")
        .join(branching.select("prefix"), "prefix", "left_semi")
        .select("id", "start", F.posexplode("nodes").alias("at", "node"))
    )
    firsts = suffixes.groupBy("node").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    deep = (
        suffixes.join(firsts.where("first < last").select("node", "first"), "node")
        .where("first < id")
        .select("id", (F.col("start") + F.col("at")).alias("start"))
        .select("id", "start", (F.col("start") + window).alias("end"))
    )
    return single.unionByName(deep)


def expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenated ranges start, start + 1, ... of the given lengths."""
    return np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)])[:-1], lengths) + np.arange(lengths.sum())


def without_repeats(
    documents: DataFrame, *, id: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS, **sizes: int
) -> DataFrame:
    """Per document row: ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space.

    See ``repeated_spans`` for what is removed.
    """
    spans = repeated_spans(documents, id=id, text=text, window=window, **sizes)
    removed = spans.groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    rows = rows.join(removed, "id", "left").select("id", "text", "starts", "ends")
    kind = dict(rows.dtypes)["id"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            found = words.split(batch.column("text"), words.AS_WRITTEN)
            cover = np.zeros(len(found.hashes) + 1, np.int64)
            for name, step in (("starts", 1), ("ends", -1)):
                lists = batch.column(name)
                shift = np.repeat(found.bounds[:-1], lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                # An id given to several texts may name words that this text lacks.
                np.add.at(cover, np.minimum(lists.flatten().to_numpy() + shift, len(cover) - 1), step)
            keep = np.cumsum(cover[:-1]) == 0
            starts, lengths = found.starts[keep], found.ends[keep] - found.starts[keep] + 1
            kept = np.append(found.data, np.uint8(0x20))[expand(starts, lengths)]
            kept[np.cumsum(lengths) - 1] = 0x20
            count = np.concatenate([[0], np.cumsum(keep)])[found.bounds]
            size = np.concatenate([[0], np.cumsum(lengths)])[count]
            texts = [kept[a : max(a, b - 1)].tobytes() for a, b in zip(size[:-1], size[1:], strict=True)]
            total = found.counts
            columns = [batch.column("id"), pa.array(total), pa.array(total - np.diff(count)), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_removed", "kept"])

    result = rows.mapInArrow(cut, f"id {kind}, n_words long, n_removed long, kept string")
    return result.withColumnRenamed("id", id)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words lost to earlier documents, and a digest of the rest."""
    result = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return result.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

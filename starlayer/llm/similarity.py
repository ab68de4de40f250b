"""Link documents whose sets of word n-grams overlap by a Jaccard similarity, and group them.

The join treats sets by size:

* **Light sets** enumerate subsets.  Two sets of sizes n and m are similar just
  when they share a subset of a size that n and m determine, so equal subsets are
  links and need no check.
* **Heavy sets** are too large for that.  Each puts the rarest fifth of its
  n-grams into inverted lists; similar sets meet in at least one list.  The lists
  are scanned for candidates, whose texts are then compared.

The boundary is the size at which the estimated cost of both parts is least.

Groups of thousands of copies never become pairs.  Sets that are equal count
once; each list first links its members to one of them, and later scans only
pair members of different components.  Every pair that the lists bring together
is either inside one component by then or compared.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlayer.llm import words
from starlayer.llm.announce import possible, without
from starlayer.llm.components import components
from starlayer.session import new_run_folder

GRAM_WORDS = 5
PERCENT = 80
#: Work of one inverted-list entry, scan and comparison included, in rows of subsets.
LIST_COST = 20
#: Sets beyond this size are always heavy.
_MOST_LIGHT = 24
#: Buckets of n-gram frequencies; they only order n-grams from rare to common.
_BUCKETS = 1 << 20
#: Buckets per row in which tasks report their counts.
_BLOCK = 1 << 12
_GRAM_BITS = np.uint64(50)


def _common(n: int, m: int, percent: int) -> int:
    """The fewest n-grams that similar sets of sizes n and m have in common."""
    return -(-percent * (n + m) // (100 + percent))


def _partners(n: int, percent: int) -> range:
    """Sizes of sets that can be similar to one of size n."""
    return range(-(-percent * n // 100), 100 * n // percent + 1)


def _sets(found: words.Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of each document, as 50-bit hashes in order: grams, document, sizes."""
    grams = words.grams(found.hashes, size)
    document = found.document[: len(grams)]
    inside = np.arange(len(grams)) + size <= found.bounds[document + 1]
    short = np.flatnonzero((found.counts > 0) & (found.counts < size))
    whole = words.runs(found.hashes, found.bounds[short], found.bounds[short + 1])
    grams = np.concatenate([grams[inside], whole]) >> (np.uint64(64) - _GRAM_BITS)
    # Slices hold far fewer than 2**14 filled documents per 2**20 bytes of real text.
    document = np.concatenate([document[inside], short])
    if len(found.counts) < 1 << 14:
        both = np.sort((document.astype(np.uint64) << _GRAM_BITS) | grams)
        both = both[np.append(True, both[1:] != both[:-1])] if len(both) else both
        grams, document = both & ((np.uint64(1) << _GRAM_BITS) - np.uint64(1)), (both >> _GRAM_BITS).astype(int)
    else:
        order = np.lexsort((grams, document))
        grams, document = grams[order], document[order]
        new = np.append(True, (grams[1:] != grams[:-1]) | (document[1:] != document[:-1]))[: len(grams)]
        grams, document = grams[new], document[new]
    return grams, document, np.bincount(document, minlength=len(found.counts))


def _bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def _packed(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Rows (block, counts) of the blocks with any count; counts are mostly small, so they compress well."""
    filled = [block for block, counts in blocks.items() if counts.any()]
    counts = [zlib.compress(blocks[block].astype("<i8").tobytes(), 1) for block in filled]
    return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(counts, pa.binary())], ["block", "counts"])


def _unpacked(counts: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(counts), "<i8")


def _summaries(documents: DataFrame, size: int) -> DataFrame:
    """Rows (id, n, digest) per document, and rows (block, counts) of n-gram frequencies per task."""
    kind = dict(documents.dtypes)["id"]
    names = ["id", "n", "digest", "block", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, id_type = np.zeros(_BUCKETS, np.int64), None
        for batch in words.slices(batches, "text"):
            found = words.split(batch.column("text"), words.LOWER_CASE)
            grams, _, sizes = _sets(found, size)
            counts += np.bincount((grams % _BUCKETS).astype(int), minlength=_BUCKETS)
            bounds, id_type = _bounds(sizes), batch.column("id").type
            digest = words.signed(words.runs(grams, bounds[:-1], bounds[1:]))
            nothing = [pa.nulls(batch.num_rows, pa.int32()), pa.nulls(batch.num_rows, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes.astype(np.int32)), pa.array(digest), *nothing], names)
        if id_type is not None:
            blocks = _packed(dict(enumerate(counts.reshape(-1, _BLOCK))))
            rows = blocks.num_rows
            nothing = [pa.nulls(rows, id_type), pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.int64())]
            yield pa.RecordBatch.from_arrays([*nothing, *blocks.columns], names)

    return documents.mapInArrow(run, f"id {kind}, n int, digest long, block int, counts binary")


def _frequencies(summaries: DataFrame) -> np.ndarray:
    """How often n-grams of each bucket occur: a table of fixed size."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                total[block] = total.get(block, 0) + _unpacked(counts)
        yield _packed(total)

    parts = summaries.where("block is not null").select("block", "counts").repartition("block")
    counts = np.zeros(_BUCKETS, np.int64)
    for row in parts.mapInArrow(add, "block int, counts binary").collect():
        counts[row["block"] * _BLOCK : (row["block"] + 1) * _BLOCK] = _unpacked(row["counts"])
    return counts


def _boundary(sizes: dict[int, int], percent: int, list_cost: int) -> int:
    """The largest size that enumerates subsets, where the total estimated cost is least."""
    subsets = {n: sum(comb(n, min(n, _common(n, m, percent))) for m in _partners(n, percent)) for n in range(1, _MOST_LIGHT + 1)}
    listed = {n: list_cost * (n - -(-percent * n // 100) + 1) for n in subsets}
    cost = {
        most: sum(sizes.get(n, 0) * (subsets[n] if n <= most else listed[n]) for n in subsets)
        for most in range(_MOST_LIGHT + 1)
    }
    return min(cost, key=lambda most: (cost[most], most))


def _subset_links(documents: DataFrame, boundary: int, size: int, percent: int) -> DataFrame:
    """Links (a, b) between light sets: the sets of one size with a subset are all
    similar to those of the other size, so each is linked to the smallest id there."""
    kind = dict(documents.dtypes)["id"]
    choices = {
        n: [(m, np.array(list(combinations(range(n), _common(n, m, percent))))) for m in _partners(n, percent) if m <= boundary]
        for n in range(1, boundary + 1)
    }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            grams, _, sizes = _sets(words.split(batch.column("text"), words.LOWER_CASE), size)
            starts = _bounds(sizes)[:-1]
            rows, keys, sides = [np.zeros(0, int)], [np.zeros(0, np.uint64)], [np.zeros(0, int)]
            for n, parts in choices.items():
                own = np.flatnonzero(sizes == n)
                for m, subsets in parts if len(own) else ():
                    if subsets.size:
                        chosen = words.mix(grams[(starts[own][:, None, None] + subsets)] + np.uint64(min(n, m) * 64 + max(n, m)))
                        key = np.zeros(chosen.shape[:2], np.uint64)
                        for column in range(chosen.shape[2]):
                            key = words.mix(key * np.uint64(31) + chosen[:, :, column])
                        rows.append(np.repeat(own, key.shape[1]))
                        keys.append(key.ravel())
                        sides.append(np.full(key.size, np.sign(n - m)))
            owner, key, side = (np.concatenate(x) for x in (rows, keys, sides))
            columns = [batch.column("id").take(pa.array(owner)), pa.array(words.signed(key)), pa.array(side.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["b", "subset", "side"])

    subsets = documents.mapInArrow(run, f"b {kind}, subset long, side int")
    first = subsets.groupBy("subset", (-F.col("side")).alias("side")).agg(F.min("b").alias("a"))
    return subsets.join(first, ["subset", "side"]).where("a != b").select("a", "b").distinct()


def _listed(documents: DataFrame, frequencies: Broadcast, least: int, size: int, percent: int) -> DataFrame:
    """Rows (id, n, grams): the rarest n-grams of each set of at least ``least``."""
    kind = dict(documents.dtypes)["id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.minimum(frequencies.value, (1 << 20) - 1)
        for batch in words.slices(batches, "text"):
            grams, document, sizes = _sets(words.split(batch.column("text"), words.LOWER_CASE), size)
            # Common to all documents: by frequency, then by hash (the order they come in).
            rank = (document.astype(np.int64) << 20) | counts[(grams % _BUCKETS).astype(int)]
            order = np.argsort(rank, kind="stable")
            taken = np.where(sizes >= least, sizes - -(-percent * sizes // 100) + 1, 0)
            keep = np.arange(len(grams)) - np.repeat(_bounds(sizes)[:-1], sizes) < np.repeat(taken, sizes)
            lists = words.lists(grams[order[keep]].astype(np.int64), _bounds(taken), pa.int64())
            columns = [batch.column("id"), pa.array(sizes.astype(np.int32)), lists]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "grams"]).filter(pa.array(taken > 0))

    return documents.mapInArrow(run, f"id {kind}, n int, grams array<long>")


def _inverted_lists(listed: DataFrame) -> DataFrame:
    """Rows (gram, at, id, n, hub, hub_n) of the lists with several members; the hub has the smallest id."""
    members = Window.partitionBy("gram").orderBy("id")
    return (
        listed.select("id", "n", F.posexplode("grams").alias("at", "gram"))
        .select(
            "gram",
            "at",
            "id",
            "n",
            F.coalesce(F.lag("id").over(members), F.lead("id").over(members)).alias("neighbour"),
            F.first("id").over(members).alias("hub"),
            F.first("n").over(members).alias("hub_n"),
        )
        .where("neighbour is not null")
        .drop("neighbour")
    )


def _similar(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole texts are similar."""
    pairs = pairs.select("a", "b").checkpoint()
    one, other = possible(documents.toDF("a", "text"), pairs, "a"), possible(documents.toDF("b", "other"), pairs, "b")
    both = pairs.join(one, "a").join(other, "b").select("a", "b", "text", "other")
    kind = dict(pairs.dtypes)["a"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            one, other = (_sets(words.split(batch.column(name), words.LOWER_CASE), size) for name in ("text", "other"))
            rows = np.concatenate([one[1], other[1]])
            order = np.lexsort((np.concatenate([one[0], other[0]]), rows))
            grams, rows = np.concatenate([one[0], other[0]])[order], rows[order]
            twice = (grams[1:] == grams[:-1]) & (rows[1:] == rows[:-1])
            shared = np.bincount(rows[1:][twice], minlength=batch.num_rows)
            similar = 100 * shared >= percent * (one[2] + other[2] - shared)
            yield batch.select(["a", "b"]).filter(pa.array(similar & (shared > 0)))

    return both.mapInArrow(run, f"a {kind}, b {kind}")


def _fits(n: Column, m: Column, percent: int) -> Column:
    return (100 * F.least(n, m)) >= (percent * F.greatest(n, m))


def _needed(n: Column, m: Column, percent: int) -> Column:
    """The fewest n-grams that similar sets of sizes n and m have in common."""
    return F.ceil(percent * (n + m) / (100 + percent))


def _enough(n: Column, m: Column, shared: Column, percent: int) -> Column:
    """Whether sets can be similar that share so many of their listed n-grams.

    Of the set whose listed n-grams end first in the common order, those not
    shared are in no part of the other set.
    """

    def possible_for(size: Column) -> Column:
        return size - F.ceil(percent * size / 100) + 1 - shared <= size - _needed(n, m, percent)

    return possible_for(n) | possible_for(m)


def _list_links(lists: DataFrame, links: DataFrame, copies: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Links found in inverted lists (gram, at, id, n, hub, hub_n), added to those there are.

    ``copies`` (id) have the set of a smaller id, which stands for them.  A hub is none of them.
    """
    met = (
        lists.where("hub != id")
        .groupBy("id", "hub")
        .agg(F.count("*").alias("shared"), F.first("n").alias("n"), F.first("hub_n").alias("hub_n"))
        .join(copies, "id", "left_anti")
        .checkpoint()
    )
    # Only the best hubs are tried first; whatever this leaves is compared below.
    stars = met.where(_fits(F.col("n"), F.col("hub_n"), percent) & (F.col("shared") * 40 >= F.col("n")))
    links = links.unionByName(_similar(stars.select(F.col("hub").alias("a"), F.col("id").alias("b")), documents, size, percent)).checkpoint()
    known = components(links).checkpoint()
    own, hub = F.coalesce("component", "id"), F.coalesce("hub_component", "hub")
    apart = met.join(known.toDF("hub", "hub_component"), "hub", "left").join(known, "id", "left")
    apart = apart.where(own != hub).select("id", "hub", own.alias("other")).checkpoint()
    outside = (
        possible(lists, apart, "id", "hub")
        .join(apart, ["id", "hub"])
        .select("gram", F.col("at").alias("there"), F.col("id").alias("b"), F.col("n").alias("m"), "other")
        .checkpoint()
    )
    members = possible(lists.select("gram", "at", F.col("id").alias("a"), "n"), outside, "gram")
    members = members.join(copies.toDF("a"), "a", "left_anti").join(known.withColumnRenamed("id", "a"), "a", "left")
    members = members.withColumn("component", F.coalesce("component", "a"))
    n, m = F.col("n"), F.col("m")
    # Similar sets of these sizes share one of their first n-grams already.
    early = (F.col("at") <= n - _needed(n, m, percent)) & (F.col("there") <= m - _needed(n, m, percent))
    candidates = outside.join(members, "gram").where((F.col("component") != F.col("other")) & _fits(n, m, percent) & early)
    candidates = candidates.select("a", "b", "n", "m").distinct().checkpoint()
    # A set has few listed n-grams, a fifth of its size at most.
    ids = candidates.select(F.col("a").alias("id")).unionByName(candidates.select(F.col("b").alias("id")))
    listed = possible(lists, ids, "id").groupBy("id").agg(F.collect_set("gram").alias("grams"))
    shared = F.size(F.array_intersect("grams", "other_grams"))
    open_pairs = (
        candidates.join(listed.toDF("a", "grams"), "a")
        .join(listed.toDF("b", "other_grams"), "b")
        .where(_enough(n, m, shared, percent))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    return links.unionByName(_similar(open_pairs, documents, size, percent))


def similar_groups(
    documents: DataFrame,
    *,
    id: str = "doc_id",
    text: str = "text",
    gram_words: int = GRAM_WORDS,
    percent: int = PERCENT,
    list_cost: int = LIST_COST,
) -> DataFrame:
    """Per document row: the size of its set and the smallest id reachable by links.

    Returns the id, ``n_shingles`` and ``component_id``.  A set holds the distinct
    runs of ``gram_words`` words, A-Z in lower case; a text with fewer words is one
    run, and a null or empty text has none and links with nothing.  Two documents
    link when their sets overlap by at least ``percent`` of their union.  Rows with
    equal ids count as one document; rows without an id link with nothing.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    summaries = _summaries(documents, gram_words).checkpoint()
    sizes = summaries.where("block is null").select("id", "n", "digest")
    named = documents.where("id is not null")
    equal = sizes.where("n > 0 and id is not null").groupBy("n", "digest").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last")
    copies = sizes.join(equal, ["n", "digest"]).where("a < id").select("a", F.col("id").alias("b")).distinct().checkpoint()

    small = sizes.where(F.col("n").between(1, _MOST_LIGHT)).groupBy("n").count().collect()
    boundary = _boundary({row["n"]: row["count"] for row in small}, percent, list_cost)
    light = _subset_links(named, boundary, gram_words, percent)

    # Sets just below the boundary can be similar to heavy ones, so they are listed too.
    least = -(-percent * (boundary + 1) // 100)
    frequencies = spark.sparkContext.broadcast(_frequencies(summaries))
    # As a table, the lists take a third of a checkpoint's space.
    table = new_run_folder(spark, "inverted-lists")
    _inverted_lists(_listed(named, frequencies, least, gram_words, percent)).write.parquet(table)
    links = _list_links(spark.read.parquet(table), light, copies.select(F.col("b").alias("id")), named, gram_words, percent)
    links = links.unionByName(copies)
    groups = components(links)
    return sizes.join(groups, "id", "left").select(
        F.col("id").alias(id), F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def drop_similar(documents: DataFrame, *, id: str = "doc_id", text: str = "text", **sizes: int) -> DataFrame:
    """The documents less all but the one with the smallest id of each group; rows without an id stay."""
    groups = similar_groups(documents, id=id, text=text, **sizes)
    dropped = groups.where(F.col(id) != F.col("component_id")).select(id).distinct().checkpoint()
    return without(documents, dropped, id)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of distinct word 5-grams and the group of similar documents it is in."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))

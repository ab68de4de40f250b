"""Find benchmark passages in training documents with an FM-index per shard.

Each slice of documents is a shard.  Its words become symbols of the benchmark's
vocabulary; words that no benchmark item uses only separate the text, and a
stretch between them that is shorter than the shortest test phrase is left out,
as it can't hold one.  Over the rest stands an FM-index: a suffix array sampled
at every eighth position, and a wavelet matrix over the Burrows-Wheeler
transform.  All test phrases are searched backwards at once, occurrences are
located from the sampled positions, and the words they cover merge into spans.

The benchmark reaches the tasks in blocks of bounded size; every block is
searched in every shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm import words

#: Consecutive words of an item that make one test phrase.
PHRASE_WORDS = 10
#: Bytes of benchmark text sent to the tasks at once.
BLOCK_BYTES = 8 << 20
#: Bytes of text under one FM-index.
SHARD_BYTES = 2 << 20
_SAMPLE = 8


@dataclass(frozen=True)
class Phrases:
    """Distinct test phrases of a block of benchmark items.

    ``symbols`` has a phrase per row, aligned right and padded with -1; phrase
    ``p`` belongs to items ``owners[bounds[p]:bounds[p + 1]]`` of ``names``.
    """

    vocabulary: np.ndarray
    symbols: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray
    names: np.ndarray

    @property
    def shortest(self) -> int:
        return int((self.symbols >= 0).sum(1).min()) if len(self.symbols) else 0


def phrases(names: list[str | None], texts: list[str | None], size: int = PHRASE_WORDS) -> Phrases:
    """Cut items into phrases of ``size`` words; a shorter item is one phrase."""
    found = words.split(pa.array(texts, pa.string()), words.ALPHANUMERIC)
    vocabulary, symbols = np.unique(found.hashes, return_inverse=True)
    rows, owners = [], []
    for item, (start, end) in enumerate(zip(found.bounds[:-1], found.bounds[1:], strict=True)):
        own = symbols[start:end]
        if len(own) >= size:
            rows.append(np.lib.stride_tricks.sliding_window_view(own, size))
        elif len(own):
            rows.append(np.concatenate([np.full(size - len(own), -1), own])[None])
        owners += [item] * (len(rows[-1]) if len(own) else 0)
    table = np.concatenate(rows) if rows else np.zeros((0, size), int)
    distinct, phrase = np.unique(table, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([phrase.ravel(), np.array(owners, int)], 1), axis=0)
    bounds = np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1))
    return Phrases(vocabulary, distinct, bounds, pairs[:, 1], np.array(names, object))


def _suffix_array(text: np.ndarray, unique: np.ndarray) -> np.ndarray:
    """Suffix order by prefix doubling; entries flagged unique differ from all others."""
    order = np.where(unique, 0, text).astype(np.int64)
    order = order * (len(text) + 1) + np.where(unique, np.arange(len(text)), 0)
    rank = np.unique(order, return_inverse=True)[1].ravel()
    width = 1
    while True:
        after = np.zeros_like(rank)
        after[: len(rank) - width] = rank[width:] + 1
        key = rank * (len(rank) + 1) + after
        suffixes = np.argsort(key, kind="stable")
        ordered = key[suffixes]
        steps = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank = np.empty_like(rank)
        rank[suffixes] = steps
        width *= 2
        if steps[-1] == len(rank) - 1 or width >= len(rank):
            return suffixes


class FMIndex:
    """Backward search and location over a text of symbols 1 and up; 0 separates."""

    def __init__(self, text: np.ndarray) -> None:
        separators = text == 0
        suffixes = _suffix_array(text, separators)
        last = text[suffixes - 1]
        self._start = np.searchsorted(text[suffixes], np.arange(int(text.max(initial=0)) + 2))
        self._bits = max(1, int(text.max(initial=0)).bit_length())
        # Located positions never step over a separator: what follows one is sampled.
        sampled = (suffixes % _SAMPLE == 0) | (last == 0)
        self._sampled = np.concatenate([[0], np.cumsum(sampled)])
        self._positions = suffixes[sampled]
        self._ones, self._zeros, self._base = [], [], np.zeros(len(self._start), int)
        for level in reversed(range(self._bits)):
            ones = (last >> level) & 1
            self._ones.append(np.concatenate([[0], np.cumsum(ones)]))
            self._zeros.append(len(last) - int(ones.sum()))
            last = last[np.argsort(ones, kind="stable")]
        self._base = self._descend(np.arange(len(self._start)), np.zeros(len(self._start), int))

    def _descend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        for level, ones, zeros in zip(reversed(range(self._bits)), self._ones, self._zeros, strict=True):
            row = np.where((symbol >> level) & 1, zeros + ones[row], row - ones[row])
        return row

    def _before(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The row whose suffix starts with ``symbol`` followed by that of ``row``."""
        return self._start[symbol] + self._descend(symbol, row) - self._base[symbol]

    def _preceding(self, row: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(row)
        for ones, zeros in zip(self._ones, self._zeros, strict=True):
            bit = ones[row + 1] - ones[row]
            symbol = symbol * 2 + bit
            row = np.where(bit, zeros + ones[row], row - ones[row])
        return symbol

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Patterns that occur, with the range of suffixes that start with each.

        Patterns are rows of symbols, aligned right and padded with 0.
        """
        alive = np.arange(len(patterns))
        low, high = np.zeros(len(patterns), int), np.full(len(patterns), len(self._ones[0]) - 1)
        for column in reversed(range(patterns.shape[1])):
            symbol = patterns[alive, column]
            held = (symbol == 0) | (symbol >= len(self._start) - 1)
            known = np.where(held, 0, symbol)
            low = np.where(symbol == 0, low, np.where(held, 0, self._before(known, low)))
            high = np.where(symbol == 0, high, np.where(held, 0, self._before(known, high)))
            keep = high > low
            alive, low, high = alive[keep], low[keep], high[keep]
        return alive, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text position of the suffix in each row."""
        positions, steps, open_ = np.empty(len(rows), int), 0, np.arange(len(rows))
        while len(open_):
            hit = self._sampled[rows + 1] > self._sampled[rows]
            positions[open_[hit]] = self._positions[self._sampled[rows[hit]]] + steps
            open_, rows = open_[~hit], rows[~hit]
            rows = self._before(self._preceding(rows), rows)
            steps += 1
        return positions


def _expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenated ranges start, start + 1, ... of the given lengths."""
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
    return shift + np.arange(int(lengths.sum()))


def find(found: words.Words, tests: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Which words of a shard are hit, and the distinct (document, item) pairs."""
    hit, none = np.zeros(len(found.hashes) + 1, np.int64), np.zeros((0, 2), int)
    if not len(found.hashes) or not len(tests.symbols):
        return hit[:-1] > 0, none
    at = np.minimum(np.searchsorted(tests.vocabulary, found.hashes), len(tests.vocabulary) - 1)
    known = tests.vocabulary[at] == found.hashes
    starts = known.copy()
    starts[1:] &= ~known[:-1]
    heads = found.bounds[:-1][found.counts > 0]
    starts[heads] = known[heads]
    # A stretch ends where a word is unknown or the next document begins.
    stretch = np.flatnonzero(starts)
    breaks = np.union1d(np.flatnonzero(~known), np.append(heads, len(known)))
    lengths = breaks[np.searchsorted(breaks, stretch, "right")] - stretch
    stretch, lengths = stretch[lengths >= tests.shortest], lengths[lengths >= tests.shortest]
    if not len(stretch):
        return hit[:-1] > 0, none
    where = _expand(stretch, lengths + 1)
    text = np.zeros(len(where), np.int64)
    within = np.ones(len(where), bool)
    within[np.cumsum(lengths + 1) - 1] = False
    text[within] = at[where[within]] + 1
    index = FMIndex(text)
    phrase, low, high = index.search(tests.symbols + 1)
    times = high - low
    position = where[index.locate(_expand(low, times))]
    phrase = np.repeat(phrase, times)
    np.add.at(hit, position, 1)
    np.add.at(hit, position + (tests.symbols[phrase] >= 0).sum(1), -1)
    document = np.searchsorted(found.bounds, position, "right") - 1
    pairs = np.unique(np.stack([document, phrase], 1), axis=0)
    owned = tests.bounds[pairs[:, 1] + 1] - tests.bounds[pairs[:, 1]]
    items = tests.owners[_expand(tests.bounds[pairs[:, 1]], owned)]
    return np.cumsum(hit[:-1]) > 0, np.unique(np.stack([np.repeat(pairs[:, 0], owned), items], 1), axis=0)


def _blocks(benchmark: DataFrame, item: str, text: str, size: int, block_bytes: int) -> Iterator[Phrases]:
    names, texts, held = [], [], 0
    for name, passage in benchmark.select(F.col(item).cast("string"), text).toLocalIterator():
        if held and held + len(passage or "") > block_bytes:
            yield phrases(names, texts, size)
            names, texts, held = [], [], 0
        names.append(name)
        texts.append(passage)
        held += len(passage or "")
    yield phrases(names, texts, size)


_SPAN = pa.struct([(name, pa.int32()) for name in ("start", "end", "from", "to")])


def _spans(found: words.Words, hit: np.ndarray) -> pa.ListArray:
    """Runs of hit words in each document, as positions of words and of bytes."""
    edges = hit.copy()
    edges[1:] &= ~hit[:-1]
    heads = found.bounds[:-1][found.counts > 0]
    edges[heads] = hit[heads]
    starts = np.flatnonzero(edges)
    breaks = np.union1d(np.flatnonzero(~hit), np.append(heads, len(hit)))
    ends = breaks[np.searchsorted(breaks, starts, "right")]
    owner = np.searchsorted(found.bounds, starts, "right") - 1
    first, byte = found.bounds[owner], found.offsets[owner]
    columns = (starts - first, ends - first, found.starts[starts] - byte, found.ends[ends - 1] - byte)
    rows = pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in columns], fields=list(_SPAN))
    bounds = np.searchsorted(owner, np.arange(len(found.counts) + 1))
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), rows)


def _search(documents: DataFrame, tests: Broadcast, number: int, keep_text: bool) -> DataFrame:
    """Add what one block of the benchmark finds as columns of its own."""
    kept = [name for name in documents.columns if keep_text or name != "text"]
    types = dict(documents.dtypes)
    found_types = {"n_words": "long", "spans": "array<struct<start:int,end:int,from:int,to:int>>", "items": "array<string>"}
    added = {f"{name}_{number}": kind for name, kind in found_types.items()}
    schema = ", ".join(f"`{name}` {kind}" for name, kind in ({k: types[k] for k in kept} | added).items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = tests.value
        for batch in words.slices(batches, "text", SHARD_BYTES):
            found = words.split(batch.column("text"), words.ALPHANUMERIC)
            hit, pairs = find(found, block)
            names = block.names[pairs[:, 1]]
            items = words.lists(names, np.searchsorted(pairs[:, 0], np.arange(batch.num_rows + 1)), pa.string())
            out = [*(batch.column(name) for name in kept), pa.array(found.counts, pa.int64()), _spans(found, hit), items]
            yield pa.RecordBatch.from_arrays(out, [*kept, *added])

    return documents.mapInArrow(run, schema)


def contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    id: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    carry: Sequence[str] = (),
    phrase_words: int = PHRASE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Per document row: its words, the spans that test phrases cover, and their items.

    Returns the id, ``carried`` (a struct of the columns named in ``carry``),
    ``n_words``, ``spans`` (word positions ``start`` to ``end`` and byte positions
    ``from`` to ``to``, ends excluded, in order; spans of different blocks may
    overlap) and ``items`` (distinct item ids as text, sorted).  Words are runs of ASCII letters and
    digits and of characters beyond ASCII, A-Z in lower case.  A null or empty
    text has no words and no spans; a null or empty item is never found; an item
    without an id marks words but isn't listed.  Repeated document rows each get
    a row; an item id given twice is one item.
    """
    context = documents.sparkSession.sparkContext
    beside = [name for name in carry if name != text]  # the text is sent once, not in the struct too
    carried = [F.struct(*beside).alias("carried")] if beside else []
    found = documents.select(F.col(id).alias("id"), F.col(text).alias("text"), *carried)
    blocks = [context.broadcast(block) for block in _blocks(benchmark, item, item_text, phrase_words, block_bytes)]
    for number, block in enumerate(blocks):
        found = _search(found, block, number, keep_text=text in carry or number < len(blocks) - 1)

    def every(name: str) -> Column:
        return F.flatten(F.array(*(F.col(f"{name}_{i}") for i in range(len(blocks)))))

    return found.select(
        F.col("id").alias(id),
        *([F.struct(*(F.col("text").alias(c) if c == text else F.col("carried")[c] for c in carry)).alias("carried")] if carry else []),
        F.col("n_words_0").alias("n_words"),
        F.array_sort(every("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.array_compact(every("items")))).alias("items"),
    )


def hit_words(spans: Column) -> Column:
    """How many words the spans cover, each counted once."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("at"))

    def add(done: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["at"]))
        return F.struct((done["total"] + new).alias("total"), F.greatest(done["at"], span["end"]).alias("at"))

    return F.aggregate(spans, start, add, lambda done: done["total"])


def without_spans(text: Column, spans: Column) -> Column:
    """The text less the bytes that the spans cover."""
    data = text.cast("binary")
    start = F.struct(F.lit(b"").alias("kept"), F.lit(0).alias("at"))

    def cut(done: Column, span: Column) -> Column:
        between = F.substring(data, done["at"] + 1, F.greatest(F.lit(0), span["from"] - done["at"]))
        return F.struct(
            F.concat(done["kept"], between).alias("kept"), F.greatest(done["at"], span["to"]).alias("at")
        )

    def rest(done: Column) -> Column:
        return F.concat(done["kept"], F.substring(data, done["at"] + 1, F.length(data)))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, cut, rest).cast("string"))


def decontaminate(documents: DataFrame, benchmark: DataFrame, text: str = "text", **names: str) -> DataFrame:
    """Documents with every benchmark passage cut out of their text.

    Rows without a hit come back unchanged; a document of which nothing but
    white space or punctuation is left is dropped.
    """
    found = contaminated_spans(documents, benchmark, text=text, carry=documents.columns, **names)
    left = found.where((F.size("spans") == 0) | (hit_words(F.col("spans")) < F.col("n_words")))
    return left.select("carried.*", F.col("spans").alias("_spans")).select(
        *(
            without_spans(F.col(name), F.col("_spans")).alias(name) if name == text else name
            for name in documents.columns
        )
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items found."""
    found = contaminated_spans(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
    n_hit = hit_words(F.col("spans"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        "items",
    )

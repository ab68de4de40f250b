"""Encode documents into SentencePiece ids by a relational lattice, and decode them.

Frequent words are encoded as tables.  Each word explodes into its substrings of
bounded length, an equi-join with the piece table keeps those that are pieces,
and the pieces of a word, grouped again, are the edges of its lattice.  A Spark
``aggregate`` folds the lattice by merge rank: it joins the two neighbours whose
piece has the best score, the first of equals, until no two neighbours make a piece.
So every text gets the ids that the model's own encoder gives it.

The encoded words go to the tasks as one table of bounded size, which covers
nearly all of a corpus.  Words outside it are rare, and so many that joining them
would shuffle the whole corpus; tasks merge their characters themselves, once each.

Decoding restores every text exactly, characters without a piece included (they
become byte pieces).  So does a written word-start mark, which the model's encoder
takes for a space.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starlayer.llm import words
from starlayer.llm.substrings import expand

MODEL_FILE = "piece_bpe_32k.model"
#: Words encoded as tables and sent to the tasks, at most.
FREQUENT_WORDS = 1 << 16
#: Characters of a frequent word, at most; longer ones have large lattices and are left to the tasks.
WORD_CHARACTERS = 24

_SPACE = "▁"
_PAIRS = 1 << 20  # marks of character pairs


@dataclass(frozen=True)
class Pieces:
    """Pieces of a model, with a space for its word-start mark, and the 256 byte pieces.

    ``spelling`` has the bytes of every id.  ``inside`` marks the pairs of neighbouring
    characters that some piece has (see :func:`_pairs`); a few others share their marks.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    bytes_: list[int]
    spelling: list[bytes]
    longest: int
    inside: np.ndarray


def _pairs(text: str) -> np.ndarray:
    """The mark of each character with the next one."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    return (codes[:-1] * 40_503 + codes[1:]) & (_PAIRS - 1)


def read_pieces(model_file: str) -> Pieces:
    """The pieces of a merge (BPE) model with byte fallback."""
    model = SentencePieceProcessor(model_file=model_file)
    ids, scores, by_byte, spelling = {}, {}, [0] * 256, []
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i).replace(_SPACE, " ")
        if model.is_byte(i):
            by_byte[int(piece[1:-1], 16)] = i
            spelling.append(bytes([int(piece[1:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            spelling.append(b"")
        else:
            ids[piece], scores[piece] = i, model.get_score(i)
            spelling.append(piece.encode())
    inside = np.zeros(_PAIRS, bool)
    for piece in ids:
        inside[_pairs(piece)] = True
    return Pieces(ids, scores, by_byte, spelling, max(map(len, ids), default=1), inside)


def cut_words(texts: pa.Array, pieces: Pieces) -> words.Words:
    """Cut every text, a space before it, into words that leave nothing out.

    A cut lies only between characters that no piece has side by side, so no merge
    could cross it.  An empty text has no words.
    """
    texts = texts.fill_null("")
    data, offsets = words.text_bytes(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")))
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    start = np.zeros(len(data) + 1, bool)
    start[lead[1:]] = ~pieces.inside[_pairs(data.tobytes().decode())]
    start[offsets] = True
    starts = np.flatnonzero(start[:-1])
    ends = np.append(starts[1:], len(data))[: len(starts)]
    hashes = words.ranges(words.AS_WRITTEN, data, starts, ends)
    return words.Words(data, offsets, hashes, starts, ends, np.searchsorted(starts, offsets))


def _frequent(documents: DataFrame, most: int, pieces: Pieces) -> DataFrame:
    """The most frequent words (hash, word), at most ``most``: those above a count that few enough reach.

    A word counts where it recurs within a slice of texts; others aren't frequent.
    """
    shared = documents.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            found = cut_words(batch.column("text"), shared.value)
            hashes, first, count = np.unique(found.hashes, return_index=True, return_counts=True)
            hashes, first, count = (x[count > 1] for x in (hashes, first, count))
            texts = [found.data[a:b].tobytes() for a, b in zip(found.starts[first], found.ends[first], strict=True)]
            columns = [pa.array(words.signed(hashes)), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(count)]
            yield pa.RecordBatch.from_arrays(columns, ["hash", "word", "n"])

    recurring = documents.mapInArrow(run, "hash long, word string, n long").where(F.length("word") <= WORD_CHARACTERS)
    counted = recurring.groupBy("hash").agg(F.sum("n").alias("n"), F.min("word").alias("word"))
    counted = counted.checkpoint()
    level = F.floor(F.log2("n") * 4)
    reached, least = 0, None
    for row in counted.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        reached += row["count"]
        if reached > most:
            break
        least = row["level"]
    return counted.where(level >= least if least is not None else F.lit(False)).select("hash", "word")


def merged_lattices(vocabulary: DataFrame, pieces: Pieces) -> DataFrame:
    """Rows (hash, ids): the pieces that merging leaves of each word (hash, word)."""
    spark = vocabulary.sparkSession
    rows = [(piece, i, -pieces.scores[piece]) for piece, i in pieces.ids.items()]
    table = F.broadcast(spark.createDataFrame(rows, "piece string, id int, rank double"))  # as large as the model
    size = F.length("word")
    starts = vocabulary.select("hash", "word", F.explode(F.sequence(F.lit(0), size - 1)).alias("start"))
    spans = starts.select("*", F.explode(F.sequence(F.col("start") + 1, F.least(F.col("start") + pieces.longest, size))).alias("end"))
    # An edge knows how many borders between neighbours lie inside it, and the sum of their positions.
    borders = F.col("end") - F.col("start") - 1
    total = (borders * (F.col("start") + F.col("end")) / 2).cast("int")
    edge = F.struct(borders.alias("borders"), F.coalesce("rank", F.lit(0.0)).alias("rank"), "start", "end", total.alias("total"), "id", "piece")
    edges = (
        spans.withColumn("piece", F.substring("word", F.col("start") + 1, F.col("end") - F.col("start")))
        .join(table, "piece", "left")
        .where(F.col("id").isNotNull() | (F.col("end") == F.col("start") + 1))
        .groupBy("hash", "word")
        .agg(F.collect_list(edge).alias("edges"))
    )
    by_byte = F.lit(pieces.bytes_)

    def spelled(edge: Column) -> Column:
        """The ids of an edge; a character that is no piece is spelled in bytes."""
        code = F.hex(F.encode(edge["piece"], "UTF-8"))
        places = F.sequence(F.lit(1), F.length(code), F.lit(2))
        in_bytes = F.transform(places, lambda at: F.element_at(by_byte, F.conv(code.substr(at, F.lit(2)), 16, 10).cast("int") + 1))
        return F.when(edge["id"].isNull(), in_bytes).otherwise(F.array(edge["id"]))

    def without(edges: Column, border: Column) -> Column:
        """The edges left when the neighbours at a border are joined."""
        left = F.filter(edges, lambda e: (e["start"] != border) & (e["end"] != border))
        return F.transform(
            left,
            lambda e: F.when(
                (e["start"] < border) & (border < e["end"]),
                F.struct((e["borders"] - 1).alias("borders"), e["rank"].alias("rank"), e["start"].alias("start"), e["end"].alias("end"), (e["total"] - border).alias("total"), e["id"].alias("id"), e["piece"].alias("piece")),
            ).otherwise(e),
        )

    def join_best(edges: Column, _: Column) -> Column:
        """Join the two neighbours whose piece ranks first; an edge with one border inside joins two."""
        border = F.array_min(F.filter(edges, lambda e: e["borders"] == 1))["total"]
        # A list of one, so that the border is found once and not for every edge.
        return F.transform(F.array(border), lambda at: F.when(at.isNull(), edges).otherwise(without(edges, at)))[0]

    merged = F.aggregate(F.sequence(F.lit(1), size), F.col("edges"), join_best)
    left = F.array_sort(F.transform(F.filter(merged, lambda e: e["borders"] == 0), lambda e: F.struct(e["start"].alias("start"), spelled(e).alias("ids"))))
    return edges.select("hash", F.flatten(left["ids"]).alias("ids"))


def merge(word: str, pieces: Pieces) -> list[int]:
    """The ids that the same merges give one word, of any length."""
    scores, size = pieces.scores, len(word)
    ends, before = list(range(1, size + 1)), list(range(-1, size))  # by where a piece starts; 0: joined to the one before
    pairs = [(-scores[word[i : i + 2]], i, i + 2) for i in range(size - 1) if word[i : i + 2] in scores]
    heapify(pairs)
    while pairs:
        _, start, end = heappop(pairs)
        middle = ends[start]
        if not middle or middle == size or ends[middle] != end:
            continue  # one of the two has been joined to another
        ends[start], ends[middle], before[end] = end, 0, start
        for left in (before[start], start):
            if left >= 0 and ends[left] < size:
                to = ends[ends[left]]
                score = scores.get(word[left:to])
                if score is not None:
                    heappush(pairs, (-score, left, to))
    ids, start = [], 0
    while start < size:
        piece = word[start : ends[start]]
        if piece in pieces.ids:
            ids.append(pieces.ids[piece])
        else:
            ids += [pieces.bytes_[b] for b in piece.encode()]
        start = ends[start]
    return ids


@dataclass(frozen=True)
class Encoded:
    """Words and their ids: word ``w`` has ids[bounds[w]:bounds[w + 1]]; hashes ascend."""

    hashes: np.ndarray
    bounds: np.ndarray
    ids: np.ndarray

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash is, and whether it is there."""
        at = np.searchsorted(self.hashes, hashes)
        return at, np.append(self.hashes, 0)[at] == np.where(at < len(self.hashes), hashes, 1)

    def with_words(self, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> Encoded:
        every = np.concatenate([self.hashes, hashes])
        starts = np.concatenate([self.bounds[:-1], len(self.ids) + np.cumsum(sizes) - sizes])
        lengths = np.concatenate([np.diff(self.bounds), sizes])
        order = np.argsort(every, kind="stable")
        ids = np.concatenate([self.ids, ids])[expand(starts[order], lengths[order])]
        return Encoded(every[order], np.concatenate([[0], np.cumsum(lengths[order])]), ids)


def _table(paths: DataFrame) -> Encoded:
    rows = paths.toArrow().combine_chunks().sort_by("hash")
    lists = rows["ids"].combine_chunks() if rows.num_rows else pa.array([], pa.list_(pa.int32()))
    bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(int)
    return Encoded(rows["hash"].to_numpy(), bounds, lists.flatten().to_numpy())


def _encode(texts: pa.Array, table: Encoded, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, Encoded]:
    """The ids of all texts, the bounds of each text's, and the table with the words it lacked."""
    found = cut_words(texts, pieces)
    distinct, first, place = np.unique(words.signed(found.hashes), return_index=True, return_inverse=True)
    new = ~table.look_up(distinct)[1]
    data = found.data.tobytes()
    lists = [merge(data[a:b].decode(), pieces) for a, b in zip(found.starts[first[new]], found.ends[first[new]], strict=True)]
    table = table.with_words(distinct[new], np.fromiter(chain.from_iterable(lists), np.int32), np.array([len(ids) for ids in lists], int))
    at = table.look_up(distinct)[0][place]
    lengths = np.diff(table.bounds)[at]
    return table.ids[expand(table.bounds[at], lengths)], np.concatenate([[0], np.cumsum(lengths)])[found.bounds], table


def _spelling(pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = np.array([len(s) for s in pieces.spelling])
    return np.frombuffer(b"".join(pieces.spelling), np.uint8), np.cumsum(size) - size, size


def _decode(ids: np.ndarray, bounds: np.ndarray, pieces: Pieces) -> pa.Array:
    """The texts that id lists spell, without the space put before each."""
    data, starts, size = _spelling(pieces)
    lengths = size[ids]
    text = data[expand(starts[ids], lengths)].tobytes()
    at = np.concatenate([[0], np.cumsum(lengths)])[bounds]
    return pa.array([text[a + 1 : b] for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary()).cast(pa.string())


Batches = Iterator[pa.RecordBatch]


def _encoder(documents: DataFrame, model_file: str, frequent_words: int) -> Callable[[Batches], Batches]:
    """What a task does to turn rows (id, text) into (id, ids)."""
    pieces = read_pieces(model_file)
    context = documents.sparkSession.sparkContext
    shared = context.broadcast((_table(merged_lattices(_frequent(documents.select("text"), frequent_words, pieces), pieces)), pieces))

    def run(batches: Batches) -> Batches:
        frequent, pieces = shared.value
        table = frequent
        for batch in words.slices(batches, "text"):
            if len(table.hashes) > len(frequent.hashes) + 250_000:
                table = frequent
            ids, bounds, table = _encode(batch.column("text"), table, pieces)
            missing = batch.column("text").is_null()
            lists = pc.if_else(missing, pa.scalar(None, pa.list_(pa.int32())), words.lists(ids, bounds, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists], ["id", "ids"])

    return run


def _decoder(spark: SparkSession, model_file: str) -> Callable[[Batches], Batches]:
    """What a task does to turn rows (id, ids) into (id, ids, text)."""
    pieces = spark.sparkContext.broadcast(read_pieces(model_file))

    def run(batches: Batches) -> Batches:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                lists = batch.column("ids")
                sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                texts = _decode(lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)]), pieces.value)
                texts = pc.if_else(lists.is_null(), pa.scalar(None, pa.string()), texts)
                yield pa.RecordBatch.from_arrays([batch.column("id"), lists, texts], ["id", "ids", "text"])

    return run


def encode(documents: DataFrame, *, model_file: str, id: str = "doc_id", text: str = "text", frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Per document row: its id and ``ids``, the pieces of its text.

    A null text has null ids, an empty one none.  Repeated
    rows each get a row; very long texts are encoded whole.
    """
    documents = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    run = _encoder(documents, model_file, frequent_words)
    return documents.mapInArrow(run, f"id {dict(documents.dtypes)['id']}, ids array<int>").withColumnRenamed("id", id)


def decode(encoded: DataFrame, *, model_file: str, id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Rows (id, ids, text) of an encoded table; null ids give a null text."""
    encoded = encoded.select(F.col(id).alias("id"), F.col(ids).alias("ids"))
    run = _decoder(encoded.sparkSession, model_file)
    return encoded.mapInArrow(run, f"id {dict(encoded.dtypes)['id']}, ids array<int>, text string").withColumnRenamed("id", id)


def round_trip(documents: DataFrame, *, model_file: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (id, ids, text) with the text that the ids decode to, in one step per task."""
    documents = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    there, back = _encoder(documents, model_file, FREQUENT_WORDS), _decoder(documents.sparkSession, model_file)
    schema = f"id {dict(documents.dtypes)['id']}, ids array<int>, text string"
    return documents.mapInArrow(lambda batches: back(there(batches)), schema).withColumnRenamed("id", id)


def document_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Per document: its piece ids, their number, and a digest of the text they decode to."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    decoded = round_trip(spark.read.parquet(f"{folder}/documents.parquet"), model_file=model_file)
    return decoded.select("doc_id", F.size("ids").alias("n_pieces"), F.sha2("text", 256).alias("text_sha256"), "ids")

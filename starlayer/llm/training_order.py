"""Write token sequences in a random order that training can read from front to back.

Documents become token ids, an end mark after each, packed into sequences of equal
length.  A keyed permutation gives every sequence its slot: a Feistel network over
the next power of four, walked until it lands on an existing slot.  It needs no
sort by random numbers and no table, and a key always gives the same packed sequences
the same order.

Slots are dealt by range, so each shard holds consecutive slots, every record has
the same number of bytes, and a reader finds slot ``s`` of a shard at
``(s - first) * stride`` and can resume anywhere.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm import words
from starlayer.llm.token_counts import VOCABULARY, encoding, read_ranks
from starlayer.session import new_run_folder

SEQUENCE_TOKENS = 2048
#: Sequences in a shard.
SHARD_SEQUENCES = 4096
KEY = 20240607
# Bytes of the id before each record's tokens, the id that stands for null, and records cut out together.
_ID_BYTES, _NO_ID, _BLOCK = 8, -(2**63), 64


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slot of each index below ``size``: a permutation that ``key`` selects."""
    half = max(1, -(-max(size - 1, 1).bit_length() // 2))
    mask = np.uint64((1 << half) - 1)
    rounds = words.mix(np.arange(1, 7, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key))
    slots, open_ = np.array(index, np.uint64), np.arange(len(index))
    while len(open_):
        left, right = slots[open_] >> np.uint64(half), slots[open_] & mask
        for constant in rounds:
            left, right = right, left ^ (words.mix(right + constant) & mask)
        slots[open_] = (left << np.uint64(half)) | right
        open_ = open_[slots[open_] >= size]  # outside: walk on along the cycle
    return slots.astype(np.int64)


def token_sequences(documents: DataFrame, ranks: dict[bytes, int], *, id: str = "doc_id", text: str = "text", length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Rows (part, place, first_id, tokens): documents packed in order, ``length`` tokens a row.

    Tokens are little-endian 16-bit ids.  The end mark, one past the vocabulary,
    follows each document and fills the last row of a partition.  A null or empty
    text adds only its end mark.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    end = len(ranks)
    if end >= 1 << 16:
        raise ValueError("token ids must fit 16 bits")
    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoding(shared.value).encode_ordinary, TaskContext.get().partitionId()
        place, held, held_id, kind = 0, np.zeros(0, "<u2"), None, None

        def pack(tokens: np.ndarray, firsts: pa.Array) -> pa.RecordBatch:
            nonlocal place
            count = len(firsts)
            places = pa.array(np.arange(place, place + count))
            place += count
            data = pa.Array.from_buffers(pa.binary(length * 2), count, [None, pa.py_buffer(np.ascontiguousarray(tokens))])
            return pa.RecordBatch.from_arrays([pa.array(np.full(count, part, np.int32)), places, firsts, data.cast(pa.binary())], ["part", "place", "first_id", "tokens"])

        for batch in words.slices(batches, "text"):
            kind = batch.column("id").type
            lists = [np.array([*encode(text or ""), end], "<u2") for text in batch.column("text").to_pylist()]
            ids = pa.concat_arrays([pa.array([held_id], kind), batch.column("id")])
            starts = np.cumsum([0, len(held), *map(len, lists)])[:-1]
            tokens = np.concatenate([held, *lists])
            full = len(tokens) // length
            firsts = ids.take(pa.array(np.searchsorted(starts, np.arange(full + 1) * length, "right") - 1))
            held, held_id = tokens[full * length :], firsts[full].as_py()
            yield pack(tokens[: full * length], firsts.slice(0, full))
        if len(held):
            yield pack(np.append(held, np.full(length - len(held), end, "<u2")), pa.array([held_id], kind))

    return rows.mapInArrow(run, f"part int, place long, first_id {dict(rows.dtypes)['id']}, tokens binary")


def in_training_order(sequences: DataFrame, *, key: int = KEY, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Rows (shard, slot, first_id, tokens), dealt and sorted by slot.

    ``sequences`` must come from a written table, so that places don't change.
    """
    spark = sequences.sparkSession
    counts = sorted((row["part"], row["count"]) for row in sequences.groupBy("part").count().collect())  # one per task
    offsets, size = {}, 0
    for part, count in counts:
        offsets[part], size = size, size + count
    shared = spark.sparkContext.broadcast(offsets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index = batch.column("place").to_numpy() + np.array([shared.value[p] for p in batch.column("part").to_pylist()], np.int64)
            slot = permute(index, size, key)
            yield pa.RecordBatch.from_arrays(
                [pa.array((slot // shard_sequences).astype(np.int32)), pa.array(slot), batch.column("first_id"), batch.column("tokens")],
                ["shard", "slot", "first_id", "tokens"],
            )

    placed = sequences.mapInArrow(run, f"shard int, slot long, first_id {dict(sequences.dtypes)['first_id']}, tokens binary")
    return placed.repartitionByRange(max(1, -(-size // shard_sequences)), "shard").sortWithinPartitions("shard", "slot")


def _stride(length: int) -> int:
    return _ID_BYTES + length * 2 + 1


def write_shards(ordered: DataFrame, folder: str) -> None:
    """One file per shard, ``shard=<n>``: each record is the first document's id, the tokens and a line feed.

    Ids are integers in eight bytes, big-endian; a null id is the lowest of them.
    """
    id = F.unhex(F.lpad(F.hex(F.coalesce(F.col("first_id").cast("long"), F.lit(_NO_ID))), 2 * _ID_BYTES, "0"))
    lines = ordered.select("shard", F.concat(id, "tokens").cast("string").alias("value"))  # the bytes as they are
    lines.write.partitionBy("shard").text(folder)


def read_shards(spark: SparkSession, folder: str, length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Rows (shard, slot, first_id, tokens) of every written shard; the slots of a shard follow each other.

    A shard is first cut into blocks and these into records, since each cut copies what it is made from.
    """
    stride = _stride(length)
    shard = F.regexp_extract("path", r"/shard=(\d+)/[^/]*$", 1).cast("int")  # an empty corpus has no shard folders
    files = spark.read.format("binaryFile").load(folder).withColumn("shard", shard)
    starts = F.sequence(F.lit(0), (F.col("length") / stride).cast("int") - 1, F.lit(_BLOCK))
    cut = F.expr(f"transform(starts, at -> struct(shard * {shard_sequences}L + at AS slot, substring(content, at * {stride} + 1, {_BLOCK * stride}) AS block))")
    blocks = files.where("length > 0").withColumn("starts", starts).select("shard", F.inline(cut))
    places = F.sequence(F.lit(0), (F.length("block") / stride).cast("int") - 1)
    records = blocks.select("shard", "slot", "block", F.explode(places).alias("at"))
    start = f"at * {stride} + 1"
    id = F.expr(f"cast(conv(hex(substring(block, {start}, {_ID_BYTES})), 16, -10) as long)")
    tokens = F.expr(f"substring(block, {start} + {_ID_BYTES}, {length * 2})")
    return records.select("shard", (F.col("slot") + F.col("at")).alias("slot"), F.nullif(id, F.lit(_NO_ID)).alias("first_id"), tokens.alias("tokens"))


def write_training_sequences(
    documents: DataFrame, ranks: dict[bytes, int], folder: str, *, length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES
) -> DataFrame:
    """Write the shards of a corpus to ``folder``/shards; rows (shard, slot, first_id, tokens) as read back."""
    spark = documents.sparkSession
    token_sequences(documents, ranks, length=length).write.option("compression", "zstd").parquet(f"{folder}/packed")
    write_shards(in_training_order(spark.read.parquet(f"{folder}/packed"), shard_sequences=shard_sequences), f"{folder}/shards")
    return read_shards(spark, f"{folder}/shards", length, shard_sequences)


def training_sequences(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Every token sequence of the corpus with its shard and slot, read from the written shards."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], f"{VOCABULARY}.tiktoken")
    return write_training_sequences(spark.read.parquet(f"{folder}/documents.parquet"), read_ranks(path), new_run_folder(spark, "sequences"))

"""The permutation, and an exact round trip through written shards."""

import numpy as np
import pytest

from starlayer.llm import training_order as t
from starlayer.llm.token_counts import encoding

#: A vocabulary of single bytes and one pair, made up for the test.
RANKS = {bytes([b]): b for b in range(256)} | {b"ab": 256}


@pytest.mark.parametrize("size", [1, 2, 3, 5, 16, 17, 1000, 4097])
def test_every_index_has_a_slot_of_its_own(size):
    slots = t.permute(np.arange(size), size, 7)
    assert sorted(slots) == list(range(size))
    assert size < 16 or (slots != t.permute(np.arange(size), size, 8)).any()


def test_shards_hold_every_token_once_at_fixed_strides(spark, tmp_path):
    texts = ["abc" * 9, None, "", "x\ny", "é" * 40, "ab " * 200]
    documents = spark.createDataFrame([(i, x, 1) for i, x in enumerate(texts)], "doc_id long, text string, slot int")
    t.token_sequences(documents.coalesce(1), RANKS, length=16).write.parquet(f"{tmp_path}/packed")
    ordered = t.in_training_order(spark.read.parquet(f"{tmp_path}/packed"), shard_sequences=10).cache()
    rows = ordered.collect()
    assert [r.slot for r in rows] == list(range(len(rows)))
    t.write_shards(ordered, f"{tmp_path}/shards")
    assert t.read_shards(spark, f"{tmp_path}/shards", 16, 10).orderBy("slot").collect() == rows
    records = [bytes(r.tokens) for r in rows]
    index = t.permute(np.arange(len(rows)), len(rows), t.KEY)
    stream = np.concatenate([np.frombuffer(records[slot], "<u2") for slot in index])
    encode = encoding(RANKS).encode_ordinary
    expected = [token for text in texts for token in [*encode(text or ""), 257]]
    assert stream[: len(expected)].tolist() == expected and set(stream[len(expected) :].tolist()) <= {257}
    assert rows[int(index[0])].first_id == 0


def test_empty_table(spark, tmp_path):
    t.token_sequences(spark.createDataFrame([], "doc_id long, text string"), RANKS).write.parquet(f"{tmp_path}/packed")
    assert t.in_training_order(spark.read.schema("part int, place long, first_id long, tokens binary").parquet(f"{tmp_path}/packed")).count() == 0


def test_the_corpus_is_written_and_read_back_from_its_shards(spark, tmp_path):
    documents = spark.createDataFrame([(None if i == 50 else i - 30, "ab c" * i) for i in range(120)], "doc_id long, text string")
    rows = t.write_training_sequences(documents, RANKS, str(tmp_path), length=16, shard_sequences=150).orderBy("slot").collect()
    ordered = t.in_training_order(spark.read.parquet(f"{tmp_path}/packed"), shard_sequences=150).collect()
    assert len(rows) > 1000 and rows == ordered and {None, -10, 60} <= {r.first_id for r in rows}
    files = sorted(tmp_path.glob("shards/shard=*/part-*"))
    assert len(files) == -(-len(rows) // 150) and sum(f.stat().st_size for f in files) == (8 + 32 + 1) * len(rows)
    assert t.write_training_sequences(documents.where("false"), RANKS, f"{tmp_path}/none").count() == 0

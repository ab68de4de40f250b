"""Encoding against the model's own encoder, and exact round trips."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from starlayer.llm import sentencepiece

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), sentencepiece.MODEL_FILE)
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no tokenizer files")

TEXTS = [
    "Hello world, this is a test.", "", None, " ", "  two  spaces\n\n\tand tabs ", "naïve café №5 \U0001f600 日本語",
    "x" * 3000, "the the the", "▁mark", "Ünḯcode space", "a\x00b\r\n", "word " * 4000, "the the the",
]


def test_merged_words_have_the_ids_of_the_models_encoder(spark):
    pieces, model = sentencepiece.read_pieces(MODEL), SentencePieceProcessor(model_file=MODEL)
    draw = random.Random(3)
    samples = ["antidisestablishment", "日本語x", "  ", "été", "zzzzqqq", "in", "ß", "international", "understanding"]
    samples += ["".join(draw.choices("aethrsoinß日 ", k=draw.randrange(1, 15))) for _ in range(80)]
    expected = [model.encode(sample) for sample in samples]
    table = spark.createDataFrame([(i, " " + sample) for i, sample in enumerate(samples)], "hash long, word string")
    found = {row["hash"]: row.ids for row in sentencepiece.merged_lattices(table, pieces).collect()}
    assert [found[i] for i in range(len(samples))] == expected
    assert [sentencepiece.merge(" " + sample, pieces) for sample in samples] == expected


@pytest.mark.parametrize("frequent", [0, 1 << 20])
def test_texts_have_the_ids_of_the_models_encoder(spark, frequent):
    model = SentencePieceProcessor(model_file=MODEL)
    long_runs = ["0123456789abcdef" * 9, "internationalisation" * 8, "-" * 99, " " * 77 + "a" + " " * 40, "разработка" * 7, "the same words, the same words"]
    texts = [text for text in TEXTS if text != "▁mark"] + long_runs  # the encoder takes a written mark for a space
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.ids for r in sentencepiece.encode(table, model_file=MODEL, frequent_words=frequent).collect()}
    assert found == {i: None if text is None else model.encode(text) for i, text in enumerate(texts)}


@pytest.mark.parametrize("frequent", [0, 1 << 20])
def test_every_text_survives_the_round_trip(spark, frequent):
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int")
    encoded = sentencepiece.encode(table, model_file=MODEL, frequent_words=frequent)
    decoded = sentencepiece.decode(encoded, model_file=MODEL).collect()
    assert {r.doc_id: r.text for r in decoded} == dict(enumerate(TEXTS))
    assert {r.doc_id: r.text for r in sentencepiece.round_trip(table, model_file=MODEL).collect()} == dict(enumerate(TEXTS))
    assert sentencepiece.encode(table.where("false"), model_file=MODEL).count() == 0

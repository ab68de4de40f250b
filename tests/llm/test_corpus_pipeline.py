"""All five stages over a small made-up corpus."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from starlayer.llm import sentencepiece

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), sentencepiece.MODEL_FILE)
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no tokenizer files")

DRAW = random.Random(5)
WORDS = ["".join(DRAW.choices("abcdefghilmnoprstuw", k=DRAW.randrange(2, 9))) for _ in range(900)]
PASSAGE = "which of these seven rivers flows north through the old stone city"


def prose(words: int = 60) -> str:
    return " ".join(DRAW.choices(WORDS, k=words)).capitalize() + "."


def write(spark, folder, documents) -> str:
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    rows = [(id, None, "en", len(text or ""), text) for id, text in documents]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    labels = [(id, int(id < 100)) for id, _ in documents if id < 200]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", PASSAGE), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    good = [prose() for _ in range(40)]
    junk = [" ".join(DRAW.choices(["$$$", "!!!", "###", "WIN", "4U"], k=50)) for _ in range(40)]
    documents = [*enumerate(good), *enumerate(junk, 100), (2, good[2])]  # row 2 is given twice
    documents += [(200, good[0].replace(" ", " \n")), (201, good[1] + " More."), (202, f"{good[3][::-1]} {PASSAGE} {prose()}")]
    documents += [(203, PASSAGE), (204, None), (205, "")]
    found = corpus_pipeline.run(spark, write(spark, tmp_path, documents)).collect()
    model, ids = SentencePieceProcessor(model_file=MODEL), sorted(row.doc_id for row in found)
    assert [id for id in ids if id < 204] == [*range(40), 202]
    assert len([id for id in ids if id >= 204]) <= 1  # a null and an empty text are copies
    texts = {row.doc_id: model.decode(row.ids or []) for row in found}
    assert texts[5] == good[5] and "seven rivers" not in texts[202] and len(texts[202]) > len(good[3])


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [])).count() == 0

"""Exact copies against a dictionary of normalised texts."""

import hashlib
import re

from starlayer.llm import exact

#: Made-up rows: copies that differ in white space, a long shared beginning, odd values.
ROWS = [
    (5, "a  b\tc"), (2, "a b c"), (9, "a b\n\nc"), (3, "a b C"), (7, None), (8, ""), (10, " "), (11, "\t \n"),
    (12, "x" * 500 + "1"), (13, "x" * 500 + "2"), (14, "x" * 500 + "2"), (15, "a b c"), (16, "a b c"), (17, "alone " * 9000),
]


def _expected(rows):
    texts = {key: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for key, text in rows}
    groups = {}
    for key, text in texts.items():
        groups.setdefault(text, []).append(key)
    return {
        (key, min(groups[text]), len(groups[text]), key == min(groups[text]), hashlib.sha256(text.encode()).hexdigest())
        for key, text in texts.items()
    }


def test_groups_of_equal_texts(spark, tmp_path):
    spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert {tuple(r) for r in exact.exact_duplicates(spark, str(tmp_path)).collect()} == _expected(ROWS)


def test_one_document_of_each_group_stays(spark):
    rows = [(key, text, "row", key) for key, text in [*ROWS, (2, "a b c"), (17, "alone " * 9000), (None, "a b c"), (None, "b")]]
    table = spark.createDataFrame(rows, "doc_id long, text string, kept string, size long")
    kept = exact.drop_copies(table)
    assert kept.columns == table.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 2, 3, 7, 10, 12, 13, 15, 17]
    groups = exact.exact_groups(table).where("kept").groupBy("keep_id").count()
    assert groups.where("count > 1").count() == 0
    assert exact.drop_copies(table.where("false")).count() == 0

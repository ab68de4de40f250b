"""Benchmark passages against a brute-force scan over every window."""

import hashlib
import random
import re

import pytest

from starlayer.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _expected(documents, benchmark):
    out = []
    for key, text in documents:
        own, hit, items = _words(text), set(), set()
        for item, passage in benchmark:
            test = _words(passage)
            size = min(10, len(test))
            windows = {tuple(test[i : i + size]) for i in range(len(test) - size + 1)} if test else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    if item is not None:
                        items.add(str(item))
        out.append((key, len(own), len(hit), sorted(items)))
    return sorted(out, key=str)


def _tables():
    """Made-up texts from a tiny vocabulary, so that phrases overlap and repeat."""
    draw = random.Random(5)
    vocabulary = ["ab", "Cd", "é", "x1", "the", "of"]
    passage = lambda n: " ".join(draw.choices(vocabulary, k=n))
    benchmark = [(i, passage(n)) for i, n in enumerate([12, 30, 3, 10, 9, 1, 14])]
    benchmark += [(7, None), (8, "... !"), (None, passage(11)), (1, benchmark[1][1]), (9, "zeta unseen")]
    documents = [(i, passage(draw.choice([0, 1, 8, 40, 90]))) for i in range(30)]
    documents += [(40 + i, f"Alpha,beta {text}; GAMMA-delta") for i, (_, text) in enumerate(benchmark)]
    documents += [(60, None), (61, ""), (62, "\n ."), (63, "other " * 3000 + benchmark[0][1]), (63, "other")]
    return documents, benchmark


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_spans_match_a_scan_of_every_window(spark, block_bytes):
    documents, benchmark = _tables()
    # One-word items would hit nearly everything: leave them to half of the runs.
    benchmark = benchmark if block_bytes == 60 else [b for b in benchmark if len(_words(b[1])) != 1]
    found = decontamination.contaminated_spans(
        spark.createDataFrame(documents, "doc_id long, text string").repartition(3),
        spark.createDataFrame(benchmark, "item_id long, text string"),
        block_bytes=block_bytes,
    )
    rows = found.withColumn("n_hit", decontamination.hit_words(found.spans)).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in rows), key=str) == _expected(documents, benchmark)


def test_cut_text_holds_no_passage_and_clean_rows_stay(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    documents = [(1, f"Before, é {passage}. After!"), (2, "clean  text\n"), (3, passage), (4, None)]
    columns = "doc_id long, text string, spans int"  # a column whose name the operator also uses
    table = spark.createDataFrame([(*row, 5) for row in documents], columns)
    kept = decontamination.decontaminate(table, spark.createDataFrame([(0, passage)], "item_id long, text string"))
    assert kept.columns == table.columns
    assert {(r.doc_id, r.text, r.spans) for r in kept.collect()} == {
        (1, "Before, é . After!", 5), (2, "clean  text\n", 5), (4, None, 5)
    }


def test_query_columns_and_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert decontamination.benchmark_contamination(spark, str(tmp_path)).count() == 0
    spark.createDataFrame([(1, "a b")], "doc_id long, text string").write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    row = decontamination.benchmark_contamination(spark, str(tmp_path)).first()
    assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (2, 0, 0, False)
    assert row.items_sha256 == hashlib.sha256(b"").hexdigest()

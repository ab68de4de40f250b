"""Aligned lines on small texts, made up for the tests."""

import random

from starlayer.llm.lines import aligned, without_shared_lines


def test_blocks_grow_from_unique_lines():
    assert aligned([1, 2, 3], [1, 2, 3]) == [0, 1, 2]
    assert aligned([1, 7, 7, 2, 9], [5, 7, 7, 2, 6]) == [1, 2, 3]
    assert aligned([7, 7], [7, 7]) == []
    assert aligned([1, None, 2], [1, None, 2, None]) == [0, 1, 2]
    assert aligned([1, 2, 3, 4], [3, 4, 1]) == [0, 1]
    assert aligned([1, 2, 8, 3], [1, 2, 9, 3]) == [0, 1, 3]
    assert aligned([], [1]) == aligned([1], []) == []


def test_later_documents_lose_shared_blocks(spark):
    rows = [
        (1, "intro\nlicence text\nbody one\nend"), (2, "other\nlicence text\nbody two"), (5, "intro\nlicence text\nbody one\nend"),
        (6, "x\ny\nx\ny"), (7, None), (8, ""), (9, "new\n\nbody two\nlicence text"), (9, "new\n\nbody two\nlicence text"), (None, "intro"),
    ]
    table = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lines int")
    found = sorted(((r.doc_id or 0, r.n_lines, r.n_removed, r.kept) for r in without_shared_lines(table.repartition(3)).collect()))
    assert found == [
        (0, 1, 0, "intro"), (1, 4, 0, "intro\nlicence text\nbody one\nend"), (2, 3, 1, "other\nbody two"), (5, 4, 4, ""),
        (6, 4, 0, "x\ny\nx\ny"), (7, 1, 0, ""), (8, 1, 0, ""), (9, 4, 1, "new\n\nbody two"), (9, 4, 1, "new\n\nbody two"),  # a line out of order isn't aligned
    ]
    assert without_shared_lines(table.where("false")).count() == 0


def test_a_line_goes_if_any_earlier_document_aligns_with_it(spark):
    draw = random.Random(5)
    texts = [draw.sample("abcdefghijkl", draw.randrange(2, 8)) for _ in range(40)]
    table = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in enumerate(texts)], "doc_id long, text string")
    expected = {}
    for i, lines in enumerate(texts):
        gone = {at for earlier in texts[:i] for at in aligned(earlier, lines)}
        expected[i] = "\n".join(line for at, line in enumerate(lines) if at not in gone)
    first_only = {i: {at for c in lines for at in aligned(next(t for t in texts if c in t), lines)} for i, lines in enumerate(texts) if i}
    assert any(len(texts[i]) - len(gone) > len(expected[i].split()) for i, gone in first_only.items())
    assert {r.doc_id: r.kept for r in without_shared_lines(table).collect()} == expected


def test_copies_go_even_if_all_their_lines_repeat(spark):
    table = spark.createDataFrame([(1, "x\ny\nx\ny"), (2, "x\ny\nx\ny"), (3, "\n"), (4, "\n")], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in without_shared_lines(table).collect()} == {1: 0, 2: 4, 3: 0, 4: 0}

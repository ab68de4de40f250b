"""Repeated passages against a dictionary of every window."""

import random
import re

import pytest

from starlayer.llm import substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _expected(documents, window):
    first = {}
    for key, text in documents:
        own = WORD.findall(text or "") if key is not None else []
        for i in range(len(own) - window + 1):
            w = tuple(own[i : i + window])
            first[w] = min(first.get(w, key), key)
    out = []
    for key, text in documents:
        own, gone = WORD.findall(text or ""), set()
        for i in range(len(own) - window + 1):
            if key is not None and first[tuple(own[i : i + window])] < key:
                gone |= set(range(i, i + window))
        out.append((key, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return sorted(out, key=str)


def _documents(seed):
    """Made-up documents that copy ranges of each other, with few distinct words."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(draw.choice([1, 3, 500]))] + ["É", "the"]
    texts = [draw.choices(vocabulary, k=draw.choice([0, 5, 12, 80, 200])) for _ in range(20)]
    for _ in range(25):
        source = draw.choice(texts)
        at = draw.randrange(len(source) + 1)
        copy = source[at : at + draw.choice([8, 12, 40])]
        texts.append(draw.choices(vocabulary, k=draw.choice([0, 3, 30])) + copy + draw.choices(vocabulary, k=draw.choice([0, 7])))
    texts += [texts[3]] * 5
    ids = list(range(len(texts)))
    draw.shuffle(ids)
    return list(zip(ids, (draw.choice([" ", "\n", " \t"]).join(t) for t in texts), strict=True))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_removed_words_match_a_scan_of_every_window(spark, seed):
    documents = _documents(seed) + [(100, None), (101, ""), (102, " \n")]
    documents += [documents[5], documents[5], (None, documents[7][1]), (None, "x " * 30)]
    table = spark.createDataFrame([(*d, 1, "a") for d in documents], "doc_id long, text string, start int, prefix string")
    found = substrings.without_repeats(table.repartition(3), window=12, prefix_words=4)
    assert sorted((tuple(r) for r in found.collect()), key=str) == _expected(documents, 12)


def test_empty_table(spark):
    assert substrings.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0

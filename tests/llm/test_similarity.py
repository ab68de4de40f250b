"""Groups of similar documents against all pairs of shingle sets."""

import random
import re

import pytest

from starlayer.llm import similarity
from starlayer.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _shingles(text):
    own = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def _expected(documents):
    sets = {key: _shingles(text) for key, text in documents}
    group = {key: key for key in sets}

    def top(key):
        while group[key] != key:
            key = group[key]
        return key

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                one, other = sorted((top(a), top(b)))
                group[other] = one
    return sorted((key, len(sets[key]), top(key)) for key, _ in documents)


def _documents(seed):
    """Made-up texts of many sizes, each with copies that differ in a few words."""
    draw = random.Random(seed)
    word = lambda: f"w{draw.randrange(900)}"
    texts = []
    for size in [1, 2, 4, 5, 6, 7, 8, 9, 10, 12, 14, 17, 20, 26, 40, 90, 200]:
        base = [word() for _ in range(size)]
        for _ in range(9):
            copy = list(base)
            for _ in range(draw.randrange(1 + size // 14 + (size > 8))):
                copy[draw.choice([0, -1, draw.randrange(len(copy))])] = word()
            texts.append(copy + [word() for _ in range(draw.choice([0, 0, 1, 2]))])
        texts.append([w.upper() for w in base])
    texts += [["same"] * n for n in (3, 5, 6, 50)]
    ids = list(range(len(texts)))
    draw.shuffle(ids)
    return list(zip(ids, (draw.choice([" ", "\n"]).join(t) for t in texts), strict=True))


@pytest.mark.parametrize(("seed", "list_cost"), [(1, 20), (2, 0), (3, 10**9)])
def test_groups_match_all_pairs(spark, seed, list_cost):
    documents = _documents(seed) + [(1000, None), (1001, ""), (1002, " \t")]
    documents += [documents[7]] * 2
    table = spark.createDataFrame([(*d, 7, 8) for d in documents], "doc_id long, text string, n int, component string")
    found = similarity.similar_groups(table.repartition(3), list_cost=list_cost)
    assert sorted(tuple(r) for r in found.collect()) == _expected(documents)


def test_missing_ids_and_empty_table(spark):
    table = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "a b c")], "doc_id long, text string")
    assert sorted((r.n_shingles, r.component_id or -1) for r in similarity.similar_groups(table).collect()) == [(1, -1), (1, -1), (1, 4)]
    assert similarity.similar_groups(table.where("false")).count() == 0


def test_components_of_chains_rings_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    links = chain + [(1, 2), (2, 3), (3, 1), (3, 3), (50, 9), (9, 70), (None, 4), (2, 1)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(100, 141), 100) | {1: 1, 2: 1, 3: 1, 9: 9, 50: 9, 70: 9}

"""Spelling variants against a comparison of all pairs of words."""

import itertools
import random
import re
from collections import Counter

from starlayer.llm import spelling


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(texts):
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), run) for text in texts for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or "")]
    counts = {word: n for word, n in Counter(runs).items() if len(word) >= 6 and n >= 5}
    near = {word: [] for word in counts}
    for a, b in itertools.combinations(counts, 2):
        if _near(a, b):
            near[a].append(b)
            near[b].append(a)
    top = {word: min(found, key=lambda w: (-counts[w], w)) for word, found in near.items() if found}
    form = {word: best for word, best in top.items() if counts[best] >= 5 * counts[word]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


def _texts(seed):
    """Made-up words of few letters, so that many are near each other, with skewed counts."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcé", k=draw.choice([5, 6, 6, 7, 8]))) for _ in range(700)]
    found = [w for i, w in enumerate(words) for _ in range(draw.choice([3, 5, 6, 30, 200]) if i % 7 else 1200)]
    draw.shuffle(found)
    return [" ".join(found[i : i + 500]) for i in range(0, len(found), 500)]


def test_variants_equal_a_comparison_of_all_pairs(spark):
    odd = [None, "", "×÷×÷×÷ " * 5, "Ünwort-unwort Ünworts " * 6, "aaaaaa aaaaaaa aaaaaaaa " * 9, "x" * 200_000 + " short " + ("y" * 5000 + " ") * 5 + ("y" * 5001 + " ") * 30]
    texts = _texts(1) + odd + odd[3:5]
    table = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")
    found = spelling.spelling_variants(table.repartition(3))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _expected(texts)
    assert any(form != root for _, form, root, *_ in rows if form)
    assert spelling.spelling_variants(table.where("false")).count() == 0


def test_pivots_are_apart_and_rare():
    assert spelling.rarest_apart([0, 1, 2], [1, 1, 9]) == [0, 2]
    assert spelling.rarest_apart([0, 3, 4, 9], [5, 4, 1, 3]) == [4, 9]
    assert spelling.rarest_apart([0, 2, 4, 5], [5, 1, 9, 1], count=3) == [0, 2, 5]

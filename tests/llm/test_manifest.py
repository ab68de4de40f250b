"""The Merkle tree against a plain one built in memory."""

import hashlib
import random
import string

import pytest

from starlayer.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, leaf string, path long"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(values):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _climb(nodes):
    """The root of a list of digests, and the siblings (left, right) of each on every level."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for at in run:
                beside = "".join(nodes[i] for i in run if i < at), "".join(nodes[i] for i in run if i > at)
                for leaf in owners[at]:
                    paths[leaf].append(beside)
        owners = [[leaf for at in run for leaf in owners[at]] for run in runs]
        nodes = [_hash(*[nodes[i] for i in run]) for run in runs]
    return (nodes or [None])[0], paths


def _expected(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, _leaf(row[:5]), row))
    names = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    grown = {name: (sorted(trees[name], key=lambda r: r[:3]), *_climb([r[2] for r in sorted(trees[name], key=lambda r: r[:3])])) for name in names}
    root, above = _climb([grown[name][1] for name in names])
    found = []
    for name, upper in zip(names, above):
        leaves, subroot, paths = grown[name]
        for (_, _, leaf, row), path in zip(leaves, paths):
            node = _leaf((*row[:4], row[5]))
            for left, right in path + upper:
                node = _hash(left, node, right)
            found.append((row[0], leaf, subroot, root, _hash(*[side for beside in path + upper for side in beside]), node, node == root))
    return found


def _rows(count, langs, seed):
    """Made-up documents; some arrive with another text."""
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        text = draw.choice([None, "", "x", "Zażółć", "".join(draw.choices(string.ascii_letters, k=40))])
        rows.append((i * 3 - 50, draw.choice([None, "web"]), draw.choice(langs), draw.choice([None, i]), text, text if i % 3 else "changed", "x", 1))
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    "rows",
    [
        _rows(1, ["en"], 1),
        _rows(9, ["en"], 2),
        _rows(700, [None, "en", "é", "Z", ""], 3),
        _rows(300, [f"l{i}" for i in range(600)], 4),
        [*_rows(4200, ["en", "en", "en", None], 5), (None, None, "en", None, None, None, "x", 1), (None, None, "de", None, "y" * 3_000_000, "y", "x", 1)],
    ],
    ids=["one row", "one run and a rest", "odd languages", "many languages", "several blocks"],
)
def test_every_row_is_proven_against_the_root(spark, rows):
    found = manifest.verify_received(spark.createDataFrame(rows, SCHEMA).repartition(5), {"text": "received"})
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, _expected(rows)))


def test_repeated_rows_and_empty_tables(spark):
    rows = _rows(40, ["en", None], 6)
    rows += [*rows[:10], (rows[0][0], None, "en", None, "same id, other text", None, "x", 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(repr, map(tuple, manifest.verify_received(table, {"text": "received"}).collect()))) == sorted(map(repr, _expected(rows)))
    assert manifest.verify_received(table.where("false"), {"text": "received"}).collect() == []

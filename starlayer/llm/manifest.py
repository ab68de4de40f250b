"""A Merkle tree over a dataset, so that any document can be checked against one digest.

Every row is a leaf.  The leaves of a language, in order of their ids, are hashed in
runs of eight, these hashes again, and so on to one subroot; the subroots make the
root in the same way.  A row is proven by the hashes beside its path.

A level of the tree is one string: the hex digests of a block of neighbouring nodes,
end to end.  Blocks start at multiples of 512 nodes, so a run never crosses two
blocks, and both a run and what lies left and right of a node in it are substrings.
Each block shrinks to one node in three levels; the blocks' nodes are the leaves of
the next, much smaller step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.session import ensure_checkpoint_dir

#: Nodes hashed together, and levels that a block of nodes goes through in one step.
RUN, LEVELS = 8, 3
BLOCK = RUN**LEVELS
_HEX = 64  # characters of a digest
_ROW_BITS = 33  # monotonically_increasing_id(): partition above, row below

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf(values: Sequence[Column]) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text, ``-`` if null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(node: Column, path: Column) -> Column:
    """The root that ``node`` leads to when hashed level by level between its siblings."""
    return F.aggregate(path, node, lambda below, beside: F.sha2(F.concat(beside["left"], below, beside["right"]), 256))


def proof_digest(path: Column) -> Column:
    """The digest of all sibling hashes, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def _placed(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their ``place`` in their tree, from 0, and the ``size`` of the tree.

    Rows are sorted over all tasks by tree and key; each part of a tree then only
    needs to know how many rows come before it.
    """
    rows = nodes.repartitionByRange(F.col("tree").asc(), F.col("key").asc(), F.col("node").asc())
    rows = rows.sortWithinPartitions("tree", "key", "node").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rows = rows.withColumn("part", F.shiftright("row", _ROW_BITS))
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")  # one row per task and tree, also where one tree holds most rows
    starts = parts.select(
        F.col("tree").alias("of"),
        F.col("part").alias("in"),
        (F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"),
        F.sum("rows").over(tree).alias("size"),
    )
    found = rows.join(starts, (F.col("part") == F.col("in")) & F.col("tree").eqNullSafe(F.col("of")))
    return found.select("tree", "node", "carried", (F.col("row") + F.col("shift")).alias("place"), "size")


def _runs(level: Column) -> Column:
    """The runs of a level: substrings of eight digests, the last one shorter."""
    width = RUN * _HEX
    return F.transform(F.sequence(F.lit(0), ((F.length(level) - 1) / width).cast("int")), lambda i: F.substring(level, i * width + 1, F.lit(width)))


def _blocks(placed: DataFrame) -> DataFrame:
    """Rows (tree, block, size, members, runs_0.., node): blocks of nodes, hashed up to one node each.

    A tree that has one node left is finished: its further levels are null.
    """
    member = F.struct((F.col("place") % BLOCK).cast("int").alias("at"), "node", "carried")
    blocks = placed.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.max("size").alias("size"), F.sort_array(F.collect_list(member)).alias("members")
    )
    blocks = blocks.withColumn("level", F.array_join(F.col("members.node"), ""))
    for n in range(LEVELS):
        open_ = F.col("size") > RUN**n  # more than one node on this level of the tree
        blocks = blocks.withColumn(f"runs_{n}", F.when(open_, _runs(F.col("level"))))
        parents = F.array_join(F.transform(f"runs_{n}", lambda run: F.sha2(run, 256)), "")
        blocks = blocks.withColumn("level", F.coalesce(parents, "level"))
    return blocks.withColumnRenamed("level", "node")


def _siblings(at: Column) -> Column:
    """What lies left and right of a block's member on each level, where the tree has that level."""

    def beside(n: int) -> Column:
        here = F.floor(at / RUN**n).cast("int")
        run, inside = F.get(f"runs_{n}", F.floor(here / RUN).cast("int")), here % RUN
        pair = F.struct(F.substring(run, F.lit(1), inside * _HEX).alias("left"), F.substring(run, (inside + 1) * _HEX + 1, F.lit(RUN * _HEX)).alias("right"))
        return F.when(run.isNotNull(), pair)

    return F.array_compact(F.array(*[beside(n) for n in range(LEVELS)]))


def _grown(nodes: DataFrame) -> DataFrame:
    """Blocks with their ``root`` and the path ``above`` them, for rows (tree, key, node, carried)."""
    blocks = _blocks(_placed(nodes)).checkpoint()
    above = blocks.select("tree", F.col("block").alias("key"), "node", F.struct("block").alias("carried"))
    if blocks.where(F.col("size") > BLOCK).isEmpty():  # every tree is one block
        return blocks.select("*", F.col("node").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("above"))
    upper = _members(_grown(above)).select(F.col("tree").alias("of"), F.col("carried.block").alias("number"), "root", F.col("path").alias("above"))
    return blocks.join(upper, (F.col("block") == F.col("number")) & F.col("tree").eqNullSafe(F.col("of")))


def _members(blocks: DataFrame) -> DataFrame:
    """Rows (tree, root, node, carried, path): the nodes that the blocks of ``_grown`` began with."""
    member = F.transform(
        "members", lambda m: F.struct(m["node"].alias("node"), m["carried"].alias("carried"), F.concat(_siblings(m["at"]), F.col("above")).alias("path"))
    )
    return blocks.select("tree", "root", F.inline(member))


def manifest(documents: DataFrame, *, id: str = "doc_id", tree: str = "lang", fields: Sequence[str] = FIELDS, carry: Mapping[str, Column] | None = None) -> DataFrame:
    """Per row: its id, ``leaf``, ``subroot``, ``root``, and the ``path`` that leads there.

    ``path`` lists the siblings of each level, from the leaf up, as hex digests
    ``left`` and ``right`` of the row's ancestor.  ``fields`` are what a leaf
    covers.  ``carry`` adds columns computed from ``documents``.

    Rows without ``tree`` form a tree of their own, the first.  Null ids come first;
    rows that share an id are ordered by their leaves, so equal rows can't be told
    apart and need not be.  A single row is its own root; an empty table has none.
    Texts of any length are hashed whole and only their digests move on.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    carried = F.struct(F.col(id).alias("id"), *[value.alias(f"c_{name}") for name, value in (carry or {}).items()])
    leaves = documents.select(F.col(tree).alias("tree"), F.col(id).alias("key"), leaf([F.col(f) for f in fields]).alias("node"), carried.alias("carried"))
    grown = _grown(leaves)
    subroots = grown.select("tree", "root").distinct()
    top = _grown(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("key"), F.col("root").alias("node"), F.struct("tree").alias("carried")))
    top = _members(top).select(F.col("carried.tree").alias("of"), F.col("root").alias("top"), F.col("path").alias("above"))
    return _members(grown).join(top, F.col("tree").eqNullSafe(F.col("of"))).select(
        F.col("carried.id").alias(id),
        F.col("node").alias("leaf"),
        F.col("root").alias("subroot"),
        F.col("top").alias("root"),
        F.concat("path", "above").alias("path"),
        *[F.col(f"carried.c_{name}").alias(name) for name in carry or {}],
    )


def verify_received(documents: DataFrame, received: Mapping[str, str], *, id: str = "doc_id", tree: str = "lang", fields: Sequence[str] = FIELDS) -> DataFrame:
    """Check received values against the manifest of the originals in the same rows.

    ``received`` names, for each field that was sent, the column with what arrived.
    Returns the id, ``leaf``, ``subroot``, ``root`` and ``proof_sha256`` of the
    original, ``folded_root``, to which the received row leads, and ``verified``,
    whether that is the root.  See :func:`manifest` for nulls and repeated rows.
    """
    arrived = leaf([F.col(received.get(f, f)) for f in fields])
    rows = manifest(documents, id=id, tree=tree, fields=fields, carry={"arrived": arrived})
    rows = rows.withColumn("proof_sha256", proof_digest(F.col("path"))).withColumn("folded_root", fold(F.col("arrived"), F.col("path")))
    return rows.select(id, "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))

"""Relationship-driven denormalization with a set roll-up.

Given a root table and a set of related tables, ``denormalize`` attaches every
column of every related table to each distinct root row as text: the sorted,
distinct non-NULL values reachable from that row, joined with ``', '``.

How it runs: instead of joining the whole chain first (which multiplies rows
for every many-to-many branch, e.g. genres x countries per copy) and then
grouping by every root column, each joined table is rolled up bottom-up to the
key its parent joins on.  Every join is then many-to-one against a table with
one row per key, so no branch fans out and a hot root key never meets a hot
joined key.  The result equals the chain-then-group formulation because each
column is reduced to a set on its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.functions.text import render_set

_KEY = "__join_key"


@dataclass(frozen=True)
class Relationship:
    """A directed edge: ``source`` reaches ``target`` where ``source.key == target.key``."""

    source: str
    target: str
    key: str
    how: str = "left"

    def __post_init__(self) -> None:
        if self.how not in ("left", "inner"):
            raise ValueError(f"unsupported join type {self.how!r}; use 'left' or 'inner'")


class Relationships:
    """The declared edges between tables, looked up by (source, target)."""

    def __init__(self, edges: Iterable[Relationship]):
        self._edges: dict[tuple[str, str], Relationship] = {}
        for edge in edges:
            self._edges[(edge.source, edge.target)] = edge

    def edge(self, source: str, target: str) -> Relationship | None:
        return self._edges.get((source, target))

    def __iter__(self):
        return iter(self._edges.values())

    def __len__(self) -> int:
        return len(self._edges)


class UnreachableTablesError(ValueError):
    """Raised when requested tables cannot be connected to the root."""

    def __init__(self, tables: Sequence[str]):
        self.tables = list(tables)
        super().__init__(f"cannot connect tables to the root: {', '.join(self.tables)}")


def join_order(root: str, requested: Sequence[str], relationships: Relationships) -> list[Relationship]:
    """The edges that reach every requested table, breadth first from the root.

    Tables at the same distance come in request order, each through the first
    neighbour reached before.  Raises :class:`UnreachableTablesError` naming the
    tables that no path leads to.
    """
    if len(set(requested)) != len(requested) or root in requested:
        raise ValueError("requested tables must be distinct and must not include the root")
    reached: dict[str, Relationship | None] = {root: None}
    while waiting := [table for table in requested if table not in reached]:
        level = {table: [edge for near in reached if (edge := relationships.edge(near, table))] for table in waiting}
        level = {table: edges[0] for table, edges in level.items() if edges}
        if not level:
            raise UnreachableTablesError(waiting)
        reached |= level
    return [edge for edge in reached.values() if edge]


def _text(df: DataFrame, column: str) -> Column:
    return F.col(f"`{column}`").cast("string")


def denormalize(
    root_name: str,
    root: DataFrame,
    tables: Mapping[str, DataFrame],
    relationships: Relationships,
    drop_columns: Iterable[str] | None = None,
    strip_brackets: bool = True,
    deal_by: tuple[str, int] | None = None,
) -> DataFrame:
    """Join ``tables`` onto ``root`` along ``relationships`` and roll up to one row
    per distinct root row.

    Root columns keep their names and types.  Every column ``c`` of a joined
    table ``t`` becomes text column ``t_c``: the distinct non-NULL values
    reached from the root row, in code point order, joined with ``', '``, with
    ``[`` and ``]`` deleted unless ``strip_brackets`` is False; ``''`` when none.
    Keys compare as text and NULL matches nothing.  An inner edge drops the
    combinations that fail it, and a root row with none left disappears, just
    as it would in a chain of left and inner joins.  ``drop_columns`` removes
    ``t_c`` for every joined table having a column ``c``; root columns stay.

    ``deal_by`` names a join key of the root with few rows per value, and how many tasks to
    deal rows out to by it.  Root rows then move once, to be told apart and joined, and
    rows of the tables joined by that key move as they are, not as sets.
    """
    dealt_key, parts = deal_by or (None, 0)
    plan = join_order(root_name, list(tables), relationships)
    children: dict[str, list[Relationship]] = {}
    for edge in plan:
        children.setdefault(edge.source, []).append(edge)

    strict: dict[str, bool] = {}

    def is_strict(edge: Relationship) -> bool:
        # A branch must match when its own edge or any edge below it is inner:
        # a NULL-extended row would be removed by that inner join later on.
        if edge.target not in strict:
            strict[edge.target] = edge.how == "inner" or any(is_strict(e) for e in children.get(edge.target, []))
        return strict[edge.target]

    output_columns: list[str] = []
    for edge in plan:
        output_columns += [f"{edge.target}_{c}" for c in tables[edge.target].columns]
    clashes = sorted(set(root.columns) & set(output_columns))
    if clashes or len(set(output_columns)) != len(output_columns):
        raise ValueError(f"joined column names clash with other columns: {', '.join(clashes) or 'duplicates'}")

    def rolled(edge: Relationship) -> DataFrame:
        """One row per value of the target's join key: every column below it as a set."""
        name = edge.target
        df = tables[name]
        own = [f"{name}_{c}" for c in df.columns]
        frame = df.select(*[_text(df, c).alias(f"{name}_{c}") for c in df.columns])
        below: list[str] = []
        for child in children.get(name, []):
            sub = rolled(child)
            sub_cols = [c for c in sub.columns if c != _KEY]
            frame = frame.join(
                sub, F.col(f"`{name}_{child.key}`") == sub[_KEY], "inner" if is_strict(child) else "left"
            ).drop(_KEY)
            below += sub_cols
        key = F.col(f"`{name}_{edge.key}`")
        aggs = [F.collect_set(F.col(f"`{c}`")).alias(c) for c in own]
        aggs += [F.array_distinct(F.flatten(F.collect_set(F.col(f"`{c}`")))).alias(c) for c in below]
        frame = frame.where(key.isNotNull())
        if edge.source == root_name and edge.key == dealt_key:
            frame = frame.repartition(parts, key)
        return frame.groupBy(key.alias(_KEY)).agg(*aggs)

    # Distinct root rows first: the grain of the result, and fewer rows to join.
    if dealt_key:
        root = root.repartition(parts, _text(root, dealt_key))
    result = root.distinct()
    for edge in sorted(children.get(root_name, []), key=lambda edge: edge.key != dealt_key):
        sub = rolled(edge)
        result = result.join(
            sub, _text(result, edge.key) == sub[_KEY], "inner" if is_strict(edge) else "left"
        ).drop(_KEY)

    dropped = set()
    for column in drop_columns or ():
        for edge in plan:
            if column in tables[edge.target].columns:
                dropped.add(f"{edge.target}_{column}")
    return result.select(
        *[F.col(f"`{c}`") for c in root.columns],
        *[render_set(F.col(f"`{c}`"), strip_brackets).alias(c) for c in output_columns if c not in dropped],
    )


def drop_joined_columns(df: DataFrame, columns: Iterable[str], joined_tables: Iterable[str]) -> DataFrame:
    """Drop ``<table>_<column>`` for each joined table and listed column; root columns stay."""
    names = {f"{t}_{c}" for t in joined_tables for c in columns}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in names])

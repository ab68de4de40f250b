"""Column-level conforming: load time, renames, prefixes and text folding.

Each function is a single projection, so any number of them collapse into one
``Project`` node and stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starlayer.functions.text import blank_to_null, fold_polish

LOAD_TIME = "loaded_time"


def load_time(at: _dt.datetime | None = None) -> Column:
    """The load-time value: ``at`` if given (tests pin it), else the query's
    ``current_timestamp()``, one value for the whole query or micro-batch."""
    return F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()


def stamp_load_time(df: DataFrame, at: _dt.datetime | None = None, column: str = LOAD_TIME) -> DataFrame:
    """Add ``loaded_time`` (or replace it in place), one value for the whole query."""
    value = load_time(at)
    if column in df.columns:
        return df.select(*[value.alias(c) if c == column else F.col(c) for c in df.columns])
    return df.select(*[F.col(c) for c in df.columns], value.alias(column))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by a map, all at once (no chained renames).

    Names match case-insensitively; unmapped columns stay and mapped names the
    frame lacks are ignored.
    """
    lowered = {k.lower(): v for k, v in mapping.items()}
    out = [F.col(f"`{c}`").alias(lowered.get(c.lower(), c)) for c in df.columns]
    names = [lowered.get(c.lower(), c) for c in df.columns]
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"renaming would duplicate columns: {', '.join(clashes)}")
    return df.select(*out)


def prefix_columns(
    df: DataFrame, prefix: str, skip: Iterable[str] = (), sep: str = ""
) -> DataFrame:
    """Prepend ``prefix`` (and ``sep``) to every column not listed in ``skip``.

    Skipping a name the frame lacks is no error.  Types and rows are unchanged.
    """
    keep = set(skip)
    return df.select(
        *[F.col(f"`{c}`").alias(c if c in keep else f"{prefix}{sep}{c}") for c in df.columns]
    )


def fold_text_columns(df: DataFrame) -> DataFrame:
    """Fold the Polish letters of every string column; other columns untouched."""
    return df.select(
        *[
            fold_polish(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def as_text(df: DataFrame, keep: Iterable[str] = (LOAD_TIME,)) -> DataFrame:
    """Cast every column but ``keep`` to text, with empty text as NULL.

    This is the form a CSV export takes once read back: integers in decimal,
    an empty field NULL.
    """
    kept = set(keep)
    out = []
    for f in df.schema.fields:
        col = F.col(f"`{f.name}`")
        if f.name in kept:
            out.append(col)
        elif isinstance(f.dataType, StringType):
            out.append(blank_to_null(col).alias(f.name))
        else:
            # A number or timestamp never renders as empty text.
            out.append(col.cast("string").alias(f.name))
    return df.select(*out)

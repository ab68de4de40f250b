"""Generic DataFrame operators: conforming, denormalization, delivery picking, ranking."""

from starlayer.operators.conform import (
    as_text,
    fold_text_columns,
    prefix_columns,
    rename_columns,
    stamp_load_time,
)
from starlayer.operators.denormalize import (
    Relationship,
    Relationships,
    UnreachableTablesError,
    denormalize,
    drop_joined_columns,
    join_order,
)

__all__ = [
    "Relationship",
    "Relationships",
    "UnreachableTablesError",
    "as_text",
    "denormalize",
    "drop_joined_columns",
    "fold_text_columns",
    "join_order",
    "prefix_columns",
    "rename_columns",
    "stamp_load_time",
]

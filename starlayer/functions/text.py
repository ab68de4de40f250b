"""Text expressions.  All but :func:`nfc` are JVM built-ins and stay inside codegen."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The 18 Polish letters and the ASCII letters they fold to, position by position.
POLISH_LETTERS = "ąćęłńóśźżĄĆĘŁŃÓŚŹŻ"
ASCII_LETTERS = "acelnoszzACELNOSZZ"


def fold_polish(col: Column | str) -> Column:
    """Map the 18 precomposed Polish letters to ASCII; everything else is kept."""
    return F.translate(F.col(col) if isinstance(col, str) else col, POLISH_LETTERS, ASCII_LETTERS)


def blank_to_null(col: Column) -> Column:
    """An empty text becomes NULL, as a CSV reader reads an empty field."""
    return F.when(col != F.lit(""), col)


def render_set(values: Column, strip_brackets: bool = True) -> Column:
    """Render an array of strings as sorted ``a, b`` text; ``''`` when empty or NULL.

    Sorting is binary (code point) order.  By default every ``[`` and ``]`` is
    deleted afterwards, including brackets that were part of the values.
    """
    text = F.array_join(F.sort_array(values), ", ")
    if strip_brackets:
        text = F.translate(text, "[]", "")
    return F.coalesce(text, F.lit(""))


def squash_spaces(col: Column) -> Column:
    """Trim and turn every run of white space into one space."""
    return F.trim(F.regexp_replace(col, r"\s+", " "))


@F.pandas_udf(StringType())
def _nfc_batch(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(col: Column) -> Column:
    """Unicode NFC form.  Spark has no built-in for it, so an Arrow-batched pandas UDF
    runs it; callers apply it after pre-aggregating to distinct values."""
    return _nfc_batch(col)


def phone_key(col: Column) -> Column:
    """Nine-digit phone number: digits only, a leading 48 of an 11-digit number dropped."""
    digits = F.regexp_replace(col, r"[^0-9]", "")
    local = F.when((F.length(digits) == 11) & digits.startswith("48"), F.substring(digits, 3, 9)).otherwise(digits)
    return F.when(F.length(local) == 9, local)


def address_key(col: Column) -> Column:
    """Address compared for households: folded, lower-cased, trimmed, spaces squashed."""
    key = squash_spaces(F.lower(fold_polish(col)))
    return F.when(key != F.lit(""), key)

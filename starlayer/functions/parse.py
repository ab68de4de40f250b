"""Strict parsers for the text fields of the exports.  Invalid input gives NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
POLISH_DATE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"
SIGNED_AMOUNT = r"^-?[0-9]+[.,][0-9]{2}$"
PLAIN_AMOUNT = r"^[0-9]+[.,][0-9]{2}$"


def parse_date(col: Column) -> Column:
    """A real calendar date written ``YYYY-MM-DD`` or ``DD.MM.YYYY``; else NULL."""
    parsed = (
        F.when(col.rlike(ISO_DATE), F.try_to_date(col, "yyyy-MM-dd"))
        .when(col.rlike(POLISH_DATE), F.try_to_date(col, "dd.MM.yyyy"))
    )
    return F.when(F.year(parsed) >= 1, parsed)


def _amount(col: Column, pattern: str) -> Column:
    return F.when(col.rlike(pattern), F.regexp_replace(col, ",", ".").try_cast("decimal(18,2)"))


def parse_amount(col: Column) -> Column:
    """Money with an optional ``-``, digits, one ``.`` or ``,`` and two decimals."""
    return _amount(col, SIGNED_AMOUNT)


def strict_amount(col: Column) -> Column:
    """As :func:`parse_amount` but without a sign, as validation rules require."""
    return _amount(col, PLAIN_AMOUNT)


def parse_whole_number(col: Column, low: int | None = None, high: int | None = None) -> Column:
    """Trimmed digits as a number, optionally bounded; anything else NULL."""
    text = F.trim(col)
    value = F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))
    if low is not None:
        value = F.when(value >= low, value)
    if high is not None:
        value = F.when(value <= high, value)
    return value


DAY_MICROS = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """Calendar day (UTC) of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))

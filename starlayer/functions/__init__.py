"""Column expressions shared by the operators: text folding, set rendering, parsing."""

from starlayer.functions.parse import parse_amount, parse_date, parse_whole_number, strict_amount, utc_day
from starlayer.functions.text import (
    ASCII_LETTERS,
    POLISH_LETTERS,
    address_key,
    blank_to_null,
    fold_polish,
    nfc,
    phone_key,
    render_set,
    squash_spaces,
)

__all__ = [
    "ASCII_LETTERS",
    "POLISH_LETTERS",
    "address_key",
    "blank_to_null",
    "fold_polish",
    "nfc",
    "parse_amount",
    "parse_date",
    "parse_whole_number",
    "phone_key",
    "render_set",
    "squash_spaces",
    "strict_amount",
    "utc_day",
]

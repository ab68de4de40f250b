"""Column functions and conforming operators on small hand-made rows."""

import datetime as dt
import os
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starlayer.functions.parse import parse_amount, parse_date, parse_whole_number, strict_amount
from starlayer.functions.text import ASCII_LETTERS, POLISH_LETTERS, fold_polish, nfc, phone_key, render_set
from starlayer.operators.conform import prefix_columns, rename_columns, stamp_load_time
from starlayer.plans.model import conform, silver_name


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("out")).first()["out"]


def test_fold_maps_exactly_the_polish_letters(spark):
    df = spark.createDataFrame([("Zażółć gęślą jaźń",), ("éüč",), (None,), (POLISH_LETTERS,)], "v string")
    got = [r[0] for r in df.select(fold_polish("v")).collect()]
    assert got == ["Zazolc gesla jazn", "éüč", None, ASCII_LETTERS]


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet=st.sampled_from(list(POLISH_LETTERS + "abcXYZ [],́ ")), max_size=30))
def test_fold_is_idempotent_and_keeps_length(spark, text):
    once = one(spark, fold_polish, text)
    assert len(once) == len(text)
    assert one(spark, fold_polish, once) == once


def test_render_set_sorts_by_code_point_and_strips_brackets(spark):
    df = spark.createDataFrame([(["b", "a", "b"],), (["9", "10"],), ([],), (None,), (["Rejs [1970]"],)], "v array<string>")
    got = [r[0] for r in df.select(render_set(F.array_distinct("v"))).collect()]
    assert got == ["a, b", "10, 9", "", "", "Rejs 1970"]
    kept = df.select(render_set(F.col("v"), strip_brackets=False)).collect()[4][0]
    assert kept == "Rejs [1970]"


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2021-03-05", dt.date(2021, 3, 5)),
        ("05.03.2021", dt.date(2021, 3, 5)),
        ("2021-02-29", None),
        ("29.02.2020", dt.date(2020, 2, 29)),
        ("0000-00-00", None),
        ("2021-3-5", None),
        (" 2021-03-05", None),
        (None, None),
    ],
)
def test_parse_date(spark, text, expected):
    assert one(spark, parse_date, text) == expected


@pytest.mark.parametrize(
    "text,signed,plain",
    [("23.50", "23.50", "23.50"), ("23,50", "23.50", "23.50"), ("-4.00", "-4.00", None), ("5.5", None, None), ("", None, None), (None, None, None)],
)
def test_amounts(spark, text, signed, plain):
    as_text = lambda f: (lambda c: f(c).cast("string"))
    assert one(spark, as_text(parse_amount), text) == signed
    assert one(spark, as_text(strict_amount), text) == plain


def test_whole_numbers_and_phones(spark):
    assert one(spark, lambda c: parse_whole_number(c, 0, 130), " 42") == 42
    assert one(spark, lambda c: parse_whole_number(c, 0, 130), "brak") is None
    assert one(spark, lambda c: parse_whole_number(c, 0, 130), "131") is None
    # Made-up phone numbers in the three export formats.
    for raw in ("512345678", "+48 512 345 678", "512-345-678"):
        assert one(spark, phone_key, raw) == "512345678"
    assert one(spark, phone_key, "12345") is None


def test_nfc_joins_decomposed_letters(spark):
    decomposed = "do\u0301ste\u0328pny"
    assert one(spark, nfc, decomposed) == "d\u00f3st\u0119pny"
    assert one(spark, nfc, None) is None


def test_rename_is_simultaneous_and_ignores_missing(spark):
    df = spark.createDataFrame([(1, 2, 3)], "A int, B int, extra int")
    out = rename_columns(df, {"a": "B", "b": "C", "missing": "x"})
    assert out.columns == ["B", "C", "extra"]
    with pytest.raises(ValueError):
        rename_columns(df, {"a": "extra"})


def test_prefix_skips_listed_and_missing(spark):
    df = spark.createDataFrame([(1, 2)], "id int, v int")
    assert prefix_columns(df, "x_", skip=["id", "nope"]).columns == ["id", "x_v"]
    assert prefix_columns(df, "movies", sep="_").columns == ["movies_id", "movies_v"]


def test_load_time_replaced_in_place(spark):
    at = dt.datetime(2024, 5, 1, 12, 0)
    df = spark.createDataFrame([(1, dt.datetime(2000, 1, 1)), (2, None)], "id int, loaded_time timestamp")
    out = stamp_load_time(df, at)
    assert out.columns == ["id", "loaded_time"]
    assert {r["loaded_time"] for r in out.collect()} == {at}
    live = stamp_load_time(spark.range(50).repartition(5))
    assert live.select("loaded_time").distinct().count() == 1


def test_conform_names_and_values(spark):
    df = spark.createDataFrame(
        [(7, "Rejs [1970]", None, "", "Żółć", "T", "95 min", "x")],
        "idfilm long, tytul string, idrezyser long, cena string, opis string, kolor string, czas_trwania string, extra string",
    )
    row = conform(df, "etlfilmy").first().asDict()
    assert row["movie_id"] == "7" and row["title"] == "Rejs [1970]" and row["director_id"] is None
    assert row["price"] is None and row["description"] == "Zolc" and row["extra"] == "x"
    with pytest.raises(KeyError, match="etlnope"):
        conform(df, "etlnope")
    with pytest.raises(KeyError, match="etlnope"):
        silver_name("etlnope")

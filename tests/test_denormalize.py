"""Denormalization: edge cases on hand-made rows, and equality with the plain
join-everything-then-group formulation on the odd sample tables."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starlayer.functions.text import render_set
from starlayer.operators.denormalize import (
    Relationship,
    Relationships,
    UnreachableTablesError,
    denormalize,
    drop_joined_columns,
    join_order,
)
from starlayer.plans.model import RELATIONSHIPS, SOURCE_OF, build_gold, silver_frames
from tests.conftest import assert_same_rows, rows_of

T = "string"


def frame(spark, cols, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} {T}" for c in cols))


def chain_then_group(root_name, root, tables, relationships, drop=()):
    """Brute force: the whole join chain, then one group over every root column."""
    plan = join_order(root_name, list(tables), relationships)
    df = root
    added = []
    for e in plan:
        t = tables[e.target]
        t = t.select(*[F.col(c).cast("string").alias(f"{e.target}_{c}") for c in t.columns])
        left = e.key if e.source == root_name else f"{e.source}_{e.key}"
        df = df.join(t, F.col(left).cast("string") == t[f"{e.target}_{e.key}"], e.how)
        added += t.columns
    dropped = {f"{e.target}_{c}" for e in plan for c in drop}
    return df.groupBy(*root.columns).agg(
        *[render_set(F.collect_set(c)).alias(c) for c in added if c not in dropped]
    )


def without_times(df):
    return df.select(*[c for c in df.columns if not c.endswith("loaded_time")])


@pytest.mark.parametrize(
    "root,requested",
    [
        ("copies", ["directors", "movie_country", "movie_genre", "genres", "countries", "movies"]),
        ("rental_items", ["rentals"]),
        ("rentals", ["clients", "rental_items", "copies"]),
        ("movies", ["directors", "movie_country", "countries", "movie_genre", "genres"]),
        ("clients", ["rentals"]),
        ("directors", ["movies"]),
        ("rental_items", ["rentals", "copies"]),
    ],
)
def test_matches_chain_then_group(spark, odd_dir, root, requested):
    at = dt.datetime(2024, 1, 1)
    silver = silver_frames(spark, odd_dir, [SOURCE_OF[t] for t in [root, *requested]], at=at)
    tables = {t: silver[t] for t in requested}
    fast = denormalize(root, silver[root], tables, RELATIONSHIPS)
    slow = chain_then_group(root, silver[root], tables, RELATIONSHIPS)
    assert fast.columns == slow.columns
    assert_same_rows(rows_of(fast), rows_of(slow))


def test_pruned_movies_drop_only_joined_keys(spark, sample_dir):
    silver = silver_frames(spark, sample_dir, at=dt.datetime(2024, 1, 1))
    full = build_gold("d_movies", silver)
    pruned = build_gold("d_movies", silver, prune=True)
    assert len(full.columns) == 28 and len(pruned.columns) == 22
    assert "movie_id" in pruned.columns and "movies_movie_id" in pruned.columns
    gone = set(full.columns) - set(pruned.columns)
    assert gone == {
        "movies_director_id", "directors_director_id", "movie_country_country_id",
        "countries_country_id", "movie_genre_genre_id", "genres_genre_id",
    }
    assert_same_rows(rows_of(pruned), rows_of(full.select(*pruned.columns)))


EDGES = Relationships(
    [
        Relationship("copies", "movies", "movie_id"),
        Relationship("movies", "genres_of", "movie_id"),
        Relationship("movies", "countries_of", "movie_id"),
        Relationship("items", "rentals", "rental_id", "inner"),
    ]
)


def test_missing_match_gives_empty_text(spark):
    copies = frame(spark, ["carrier_id", "movie_id"], [("1", "10"), ("2", "99"), ("3", None)])
    movies = frame(spark, ["movie_id", "title"], [("10", "Rejs [1970]")])
    out = {r["carrier_id"]: r for r in denormalize("copies", copies, {"movies": movies}, EDGES).collect()}
    assert out["1"]["movies_title"] == "Rejs 1970"
    assert out["2"]["movies_title"] == "" and out["3"]["movies_movie_id"] == ""


def test_fan_out_collapses_per_column(spark):
    copies = frame(spark, ["carrier_id", "movie_id"], [("1", "10"), ("1", "10")])
    movies = frame(spark, ["movie_id", "title"], [("10", "b"), ("10", "a")])
    genres = frame(spark, ["movie_id", "g"], [("10", "9"), ("10", "10"), ("10", None)])
    countries = frame(spark, ["movie_id", "c"], [("10", "x"), ("10", "y"), ("10", "x")])
    out = denormalize(
        "copies", copies, {"movies": movies, "genres_of": genres, "countries_of": countries}, EDGES
    ).collect()
    assert len(out) == 1
    row = out[0]
    assert row["movies_title"] == "a, b"
    assert row["genres_of_g"] == "10, 9"  # code point order
    assert row["countries_of_c"] == "x, y"


def test_inner_edge_drops_unmatched_and_null_keys(spark):
    items = frame(spark, ["rental_id", "carrier_id"], [("1", "5"), ("01", "5"), (None, "6"), ("2", "7")])
    rentals = frame(spark, ["rental_id", "client_id"], [("1", "1"), ("1", "2"), ("3", "4")])
    out = denormalize("items", items, {"rentals": rentals}, EDGES).collect()
    assert [(r["rental_id"], r["rentals_client_id"]) for r in out] == [("1", "1, 2")]


def test_unreachable_tables_are_named(spark):
    copies = frame(spark, ["carrier_id", "movie_id"], [("1", "10")])
    genres = frame(spark, ["movie_id", "g"], [("10", "x")])
    with pytest.raises(UnreachableTablesError) as err:
        denormalize("copies", copies, {"genres_of": genres, "countries_of": genres}, EDGES)
    assert err.value.tables == ["genres_of", "countries_of"]
    with pytest.raises(UnreachableTablesError):
        denormalize("copies", copies, {"genres": genres, "countries": genres}, RELATIONSHIPS)


def test_join_order_is_breadth_first_in_request_order():
    plan = join_order("copies", ["directors", "movie_country", "movie_genre", "genres", "countries", "movies"], RELATIONSHIPS)
    assert [e.target for e in plan] == ["movies", "directors", "movie_country", "movie_genre", "genres", "countries"]
    plan = join_order("rental_items", ["rentals", "copies"], RELATIONSHIPS)
    assert [(e.target, e.how) for e in plan] == [("rentals", "inner"), ("copies", "inner")]


def test_drop_joined_columns_keeps_root(spark):
    df = frame(spark, ["movie_id", "movies_movie_id", "movies_title"], [("1", "1", "t")])
    assert drop_joined_columns(df, ["movie_id"], ["movies"]).columns == ["movie_id", "movies_title"]


def test_request_order_changes_column_order_only(spark, odd_dir):
    at = dt.datetime(2024, 1, 1)
    silver = silver_frames(spark, odd_dir, ["etlfilmy", "etlrezyserzy", "etlfil_kra", "etlkraje", "etlfil_rodz", "etlrodzaje"], at=at)
    names = ["directors", "movie_country", "countries", "movie_genre", "genres"]
    first = denormalize("movies", silver["movies"], {t: silver[t] for t in names}, RELATIONSHIPS)
    flipped = denormalize("movies", silver["movies"], {t: silver[t] for t in reversed(names)}, RELATIONSHIPS)
    assert first.columns != flipped.columns and sorted(first.columns) == sorted(flipped.columns)
    assert_same_rows(rows_of(first), rows_of(flipped.select(*first.columns)))


def test_left_edges_keep_one_row_per_distinct_root_row(spark, odd_dir):
    silver = silver_frames(spark, odd_dir, ["etlfilmy", "etlrezyserzy", "etlfil_kra", "etlkraje"], at=dt.datetime(2024, 1, 1))
    out = denormalize(
        "movies", silver["movies"], {t: silver[t] for t in ["directors", "movie_country", "countries"]}, RELATIONSHIPS
    )
    assert out.count() == silver["movies"].distinct().count()


KEYS = st.sampled_from(["1", "2", "3", "10", None])
VALUES = st.sampled_from(["a", "b", "[x]", "", None])


@settings(max_examples=12, deadline=None)
@given(
    roots=st.lists(st.tuples(KEYS, VALUES), min_size=1, max_size=6),
    mids=st.lists(st.tuples(KEYS, KEYS, VALUES), max_size=6),
    leaves=st.lists(st.tuples(KEYS, VALUES), max_size=5),
    inner=st.booleans(),
)
def test_random_tables_match_chain_then_group(spark, roots, mids, leaves, inner):
    edges = Relationships(
        [Relationship("root", "mid", "k"), Relationship("mid", "leaf", "j", "inner" if inner else "left")]
    )
    root = spark.createDataFrame(roots, "k string, v string")
    tables = {
        "mid": spark.createDataFrame(mids, "k string, j string, w string"),
        "leaf": spark.createDataFrame(leaves, "j string, u string"),
    }
    fast = denormalize("root", root, tables, edges)
    slow = chain_then_group("root", root, tables, edges)
    assert_same_rows(rows_of(fast), rows_of(slow))


def test_error_paths(spark):
    with pytest.raises(ValueError, match="join type"):
        Relationship("a", "b", "k", "right")
    with pytest.raises(ValueError, match="distinct"):
        join_order("copies", ["movies", "movies"], RELATIONSHIPS)
    with pytest.raises(ValueError, match="distinct"):
        join_order("copies", ["copies"], RELATIONSHIPS)
    copies = frame(spark, ["carrier_id", "movie_id", "movies_title"], [("1", "10", "x")])
    movies = frame(spark, ["movie_id", "title"], [("10", "t")])
    with pytest.raises(ValueError, match="movies_title"):
        denormalize("copies", copies, {"movies": movies}, EDGES)


def test_rows_dealt_out_by_a_join_key_give_the_same_result(spark):
    items = frame(spark, ["rental_id", "carrier_id"], [("1", "a"), ("1", "a"), ("1", "b"), ("2", None), (None, "a"), ("3", "c")])
    rentals = frame(spark, ["rental_id", "client_id"], [("1", "8"), ("1", "9"), ("2", None), (None, "7")])
    edges = Relationships([Relationship("items", "rentals", "rental_id")])
    dealt = denormalize("items", items, {"rentals": rentals}, edges, deal_by=("rental_id", 7))
    assert dealt._jdf.queryExecution().executedPlan().toString().count(", 7), REPARTITION_BY_NUM") == 2
    assert_same_rows(rows_of(dealt), rows_of(denormalize("items", items, {"rentals": rentals}, edges)))

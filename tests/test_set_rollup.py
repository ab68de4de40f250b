"""A movie dimension kept exact while copies arrive and lookup rows change."""

import pytest
from starlayer.streaming import gold
from tests.test_streaming import lake

LOOKUPS = {
    "movies": ("movie_id string, title string, director_id string", [("1", "Fog", "7"), ("2", "Ice", "8"), ("3", "Sea", None)]),
    "directors": ("director_id string, surname string", [("7", "Lis"), ("8", "Bak")]),
    "movie_genre": ("movie_id string, genre_id string", [("1", "4"), ("1", "5"), ("3", "5")]),
    "genres": ("genre_id string, film_genre string", [("4", "drama"), ("5", "crime")]),
    "movie_country": ("movie_id string, country_id string", [("2", "6")]),
    "countries": ("country_id string, production_country string", [("6", "Peru")]),
}


def test_tables_with_an_inner_join_are_refused(spark):
    with pytest.raises(ValueError, match="inner join"):
        gold.stream_set_rollup(lake(spark, "inner"), "f_orders")

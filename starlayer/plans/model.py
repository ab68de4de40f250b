"""The rental store's model: silver names, declared relationships and the three
gold tables, as configuration for the generic operators."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starlayer.functions.text import blank_to_null, fold_polish
from starlayer.operators.conform import LOAD_TIME, load_time
from starlayer.operators.deliveries import tasks_for
from starlayer.operators.denormalize import Relationship, Relationships, denormalize
from starlayer.sources.exports import SOURCE_TABLES, read_export

# Silver table name of each raw export table.
SILVER_TABLES = {
    "etlfilmy": "movies",
    "etlfil_kra": "movie_country",
    "etlfil_rodz": "movie_genre",
    "etlkli": "clients",
    "etlkraje": "countries",
    "etlnosniki": "copies",
    "etlrezyserzy": "directors",
    "etlrodzaje": "genres",
    "etlwypo": "rentals",
    "etlwypo_nos": "rental_items",
}

# English (silver) name of each raw column, per raw table.
SILVER_COLUMNS = {
    "etlkraje": {"idkraj": "country_id", "krajprod": "production_country"},
    "etlnosniki": {"idnosnik": "carrier_id", "idfilm": "movie_id", "status": "status"},
    "etlrezyserzy": {"idrezyser": "director_id", "nazwisko": "surname", "imie": "first_name"},
    "etlrodzaje": {"idrodzaj": "genre_id", "rodzajfil": "film_genre"},
    "etlwypo": {
        "idwypo": "rental_id",
        "idklient": "client_id",
        "dataw": "rental_date",
        "dataz": "return_date",
        "ile_nosnikow": "number_of_carriers",
        "kwota": "amount",
    },
    "etlwypo_nos": {"idwypo": "rental_id", "idnosnik": "carrier_id"},
    "etlfil_kra": {"idfilm": "movie_id", "idkraj": "country_id"},
    "etlfil_rodz": {"idfilm": "movie_id", "idrodzaj": "genre_id"},
    "etlfilmy": {
        "idfilm": "movie_id",
        "tytul": "title",
        "idrezyser": "director_id",
        "cena": "price",
        "kolor": "color",
        "czas_trwania": "duration",
        "opis": "description",
    },
    "etlkli": {
        "idklient": "client_id",
        "nazwisko": "surname",
        "imie": "first_name",
        "wiek": "age",
        "adres": "address",
        "telefon": "phone",
        "plec": "gender",
    },
}

# Delivery bookkeeping of the rental stream, not part of the rental record.
DELIVERY_COLUMNS = ("file_name", "file_time")


def _both_ways(a: str, b: str, key: str, a_to_b: str = "left", b_to_a: str = "left") -> list[Relationship]:
    return [Relationship(a, b, key, a_to_b), Relationship(b, a, key, b_to_a)]


# The store's relationships between silver tables: all left joins except the two
# leaving rental_items, which need a matching rental and copy.
RELATIONSHIPS = Relationships(
    _both_ways("copies", "movies", "movie_id")
    + _both_ways("movies", "directors", "director_id")
    + _both_ways("movies", "movie_country", "movie_id")
    + _both_ways("movie_country", "countries", "country_id")
    + _both_ways("movies", "movie_genre", "movie_id")
    + _both_ways("movie_genre", "genres", "genre_id")
    + _both_ways("rental_items", "rentals", "rental_id", a_to_b="inner")
    + _both_ways("rental_items", "copies", "carrier_id", a_to_b="inner")
    + _both_ways("rentals", "clients", "client_id")
)

# The gold tables: root silver table, joined tables in request order, drop list.
GOLD_TABLES = {
    "d_movies": ("copies", ["directors", "movie_country", "movie_genre", "genres", "countries", "movies"]),
    "d_customers": ("clients", []),
    "f_orders": ("rental_items", ["rentals"]),
}
D_MOVIES_DROP = ("director_id", "country_id", "genre_id")


def silver_name(source: str) -> str:
    try:
        return SILVER_TABLES[source]
    except KeyError:
        raise KeyError(f"unknown source table: {source}") from None


def conform(df: DataFrame, source: str, at: _dt.datetime | None = None) -> DataFrame:
    """Bronze or raw rows of ``source`` in silver form.

    Restamps the load time, folds Polish letters in every text column and
    renames columns to English.  Values become text as a CSV export reads back
    (integers in decimal, empty text NULL); the rental stream's delivery
    columns are left out.  Row count is unchanged.  This is the composition of
    ``fold_text_columns``, ``as_text``, ``stamp_load_time`` and
    ``rename_columns``, written as one projection so that the driver analyzes
    a single plan node per table.
    """
    mapping = SILVER_COLUMNS.get(source)
    if mapping is None:
        raise KeyError(f"unknown source table: {source}")
    columns = []
    for field in df.schema.fields:
        if field.name.lower() in DELIVERY_COLUMNS or field.name == LOAD_TIME:
            continue
        col = F.col(f"`{field.name}`")
        value = blank_to_null(fold_polish(col)) if isinstance(field.dataType, StringType) else col.cast("string")
        columns.append(value.alias(mapping.get(field.name.lower(), field.name)))
    names = [c for c in (mapping.get(f.name.lower(), f.name) for f in df.schema.fields)]
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"renaming would duplicate columns: {', '.join(clashes)}")
    return df.select(*columns, load_time(at).alias(LOAD_TIME))


def silver_frames(
    spark: SparkSession, folder: str, sources: Iterable[str] = SOURCE_TABLES, at: _dt.datetime | None = None
) -> dict[str, DataFrame]:
    """Silver-form frames keyed by silver name, computed lazily from the exports."""
    return {silver_name(s): conform(read_export(spark, folder, s), s, at) for s in sources}


def by_rental(root: str, silver: Mapping[str, DataFrame]) -> tuple[str, int] | None:
    """How to deal out the rows of a root that is joined by rental: to more tasks for more rows."""
    return ("rental_id", tasks_for(silver[root])) if root in ("rentals", "rental_items") else None


def build_gold(name: str, silver: Mapping[str, DataFrame], prune: bool = False) -> DataFrame:
    """One gold table from silver frames: ``d_movies``, ``d_customers`` or ``f_orders``.

    ``prune`` gives the narrow ``d_movies`` without the joined tables' key columns.
    """
    root, joined = GOLD_TABLES[name]
    if not joined:
        return silver[root]
    drop = D_MOVIES_DROP if (prune and name == "d_movies") else None
    return denormalize(root, silver[root], {t: silver[t] for t in joined}, RELATIONSHIPS, drop_columns=drop, deal_by=by_rental(root, silver))


# Tables each gold table reads, by silver name.
GOLD_INPUTS = {name: [root, *joined] for name, (root, joined) in GOLD_TABLES.items()}
SOURCE_OF = {v: k for k, v in SILVER_TABLES.items()}


def gold_sources(*names: str) -> list[str]:
    """Raw source tables needed to build the named gold tables."""
    out: list[str] = []
    for name in names:
        for t in GOLD_INPUTS[name]:
            if SOURCE_OF[t] not in out:
                out.append(SOURCE_OF[t])
    return out

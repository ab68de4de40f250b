"""Reports over rentals, items, copies and films, read straight from the exports.

Conventions shared by every report:

* an *item* is a distinct (idwypo, idnosnik) pair with a carrier;
* a rental's *current row* is its latest delivery (see ``latest_delivery``);
* a film's *titles* are its ``tytul`` values with the Polish letters folded.

Counting is pushed below the joins wherever the answer allows: items are first
counted per carrier, then per film, so the heavily rented copies and films
turn into single rows before anything is joined to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.functions.parse import parse_amount, parse_date, parse_whole_number, utc_day
from starlayer.functions.text import fold_polish, nfc
from starlayer.operators.deliveries import distinct_items, first_delivery, latest_delivery, tasks_for
from starlayer.operators.ranking import top_per_group
from starlayer.sources.exports import read_export


def _month(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM")


def rental_tasks(spark: SparkSession, folder: str) -> int:
    """Tasks to deal rentals and their items out to.  Both get as many, so that joining them by rental moves no row again."""
    return tasks_for(read_export(spark, folder, "etlwypo_nos"))


def _items(spark: SparkSession, folder: str, rental_present: bool = True) -> DataFrame:
    rentals = read_export(spark, folder, "etlwypo") if rental_present else None
    return distinct_items(read_export(spark, folder, "etlwypo_nos"), rentals, rental_tasks(spark, folder))


def _current(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return latest_delivery(read_export(spark, folder, "etlwypo"), columns=columns, tasks=rental_tasks(spark, folder))


def film_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (idfilm, title): every export row's title with Polish letters folded."""
    films = read_export(spark, folder, "etlfilmy")
    return films.select("idfilm", fold_polish("tytul").alias("title")).where(F.col("title").isNotNull()).distinct()


def copy_films(spark: SparkSession, folder: str) -> DataFrame:
    """(idnosnik, idfilm) of every physical copy."""
    return read_export(spark, folder, "etlnosniki").select("idnosnik", "idfilm")


def items_per_film(items: DataFrame, copies: DataFrame) -> DataFrame:
    """(idfilm, items): items counted per carrier first, then per film."""
    per_carrier = items.groupBy("idnosnik").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_carrier.join(copies.where(F.col("idfilm").isNotNull()), "idnosnik")
        .groupBy("idfilm")
        .agg(F.sum("n").alias("items"))
    )


def _items_per_film(spark: SparkSession, folder: str) -> DataFrame:
    return items_per_film(_items(spark, folder), copy_films(spark, folder))


def _items_per_rental(spark: SparkSession, folder: str) -> DataFrame:
    return _items(spark, folder, rental_present=False).groupBy("idwypo").agg(F.count(F.lit(1)).alias("n_items"))


def rentals_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Rented items per genre; an item counts once for each distinct genre of its film."""
    genres = read_export(spark, folder, "etlrodzaje")
    film_genres = read_export(spark, folder, "etlfil_rodz").select("idfilm", "idrodzaj").distinct()
    return (
        film_genres.join(_items_per_film(spark, folder), "idfilm")
        .groupBy("idrodzaj")
        .agg(F.sum("items").alias("items"))
        .join(genres, "idrodzaj")
        .select(F.col("idrodzaj").alias("genre_id"), fold_polish("rodzajfil").alias("film_genre"), "items")
    )


def rentals_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Rented items per production country; once per distinct country of the film."""
    countries = read_export(spark, folder, "etlkraje")
    film_countries = (
        read_export(spark, folder, "etlfil_kra").select("idfilm", "idkraj").where(F.col("idkraj").isNotNull()).distinct()
    )
    return (
        film_countries.join(_items_per_film(spark, folder), "idfilm")
        .groupBy("idkraj")
        .agg(F.sum("items").alias("items"))
        .join(countries, "idkraj")
        .select(F.col("idkraj").alias("country_id"), fold_polish("krajprod").alias("production_country"), "items")
    )


def rentals_by_director(spark: SparkSession, folder: str) -> DataFrame:
    """Rented items per director of the rented film (every known director of its rows)."""
    directors = read_export(spark, folder, "etlrezyserzy")
    film_directors = (
        read_export(spark, folder, "etlfilmy").select("idfilm", "idrezyser").where(F.col("idrezyser").isNotNull()).distinct()
    )
    return (
        film_directors.join(_items_per_film(spark, folder), "idfilm")
        .groupBy("idrezyser")
        .agg(F.sum("items").alias("items"))
        .join(directors, "idrezyser")
        .select(
            F.col("idrezyser").alias("director_id"),
            fold_polish("nazwisko").alias("surname"),
            fold_polish("imie").alias("first_name"),
            "items",
        )
    )


def rentals_by_client(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals and items per client id named by any delivery of a rental."""
    rental_clients = (
        read_export(spark, folder, "etlwypo").select("idwypo", "idklient").where(F.col("idklient").isNotNull()).distinct()
    )
    return (
        rental_clients.join(_items_per_rental(spark, folder), "idwypo", "left")
        .groupBy("idklient")
        .agg(F.count(F.lit(1)).alias("rentals"), F.coalesce(F.sum("n_items"), F.lit(0)).alias("items"))
        .select(F.col("idklient").alias("client_id"), "rentals", "items")
    )


def _dated_current(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    current = _current(spark, folder, "dataw", *columns)
    return current.withColumn("rental_day", parse_date(F.col("dataw")))


def rentals_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals and items per month of the current row's valid rental date."""
    dated = _dated_current(spark, folder).where(F.col("rental_day").isNotNull())
    return (
        dated.join(_items_per_rental(spark, folder), "idwypo", "left")
        .groupBy(_month(F.col("rental_day")).alias("month"))
        .agg(F.count(F.lit(1)).alias("rentals"), F.coalesce(F.sum("n_items"), F.lit(0)).alias("items"))
    )


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per month, each rental's current amount once (never per item)."""
    dated = _dated_current(spark, folder, "kwota").where(F.col("rental_day").isNotNull())
    return dated.groupBy(_month(F.col("rental_day")).alias("month")).agg(
        F.count(F.lit(1)).alias("rentals"),
        F.coalesce(F.sum(parse_amount(F.col("kwota"))), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
    )


def client_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per client of current rows: rentals, items, first and last date, total amount."""
    current = _dated_current(spark, folder, "idklient", "kwota").where(F.col("idklient").isNotNull())
    return (
        current.join(_items_per_rental(spark, folder), "idwypo", "left")
        .groupBy(F.col("idklient").alias("client_id"))
        .agg(
            F.count(F.lit(1)).alias("rentals"),
            F.coalesce(F.sum("n_items"), F.lit(0)).alias("items"),
            F.min("rental_day").alias("first_rental"),
            F.max("rental_day").alias("last_rental"),
            F.coalesce(F.sum(parse_amount(F.col("kwota"))), F.lit(0)).cast("decimal(18,2)").alias("amount"),
        )
    )


def open_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals whose latest delivery has no return date."""
    return _current(spark, folder, "idklient", "dataw", "dataz", "file_name").where(F.col("dataz").isNull()).select("idwypo", "idklient", "dataw", "file_name")


def rental_duration_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Mean days out per film title over returned rentals with valid dates."""
    current = _current(spark, folder, "dataw", "dataz")
    out_day, back_day = parse_date(F.col("dataw")), parse_date(F.col("dataz"))
    valid = current.select("idwypo", F.datediff(back_day, out_day).alias("days")).where(F.col("days") >= 0)
    # A rental's days go along with its items, so that rentals are read and joined once.
    rental_titles = (
        _items(spark, folder, rental_present=False)
        .join(valid, "idwypo")
        .join(copy_films(spark, folder).where(F.col("idfilm").isNotNull()), "idnosnik")
        .join(film_titles(spark, folder), "idfilm")
        .select("idwypo", "title", "days")
        .distinct()
    )
    return (
        rental_titles.groupBy("title")
        .agg(F.count(F.lit(1)).alias("rentals"), F.avg("days").cast("double").alias("avg_days"))
    )


def top_titles_per_genre(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most rented titles within each genre, ties by title."""
    genres = read_export(spark, folder, "etlrodzaje")
    film_genres = (
        read_export(spark, folder, "etlfil_rodz")
        .select("idfilm", "idrodzaj")
        .join(genres.select("idrodzaj"), "idrodzaj", "left_semi")
    )
    genre_titles = film_genres.join(film_titles(spark, folder), "idfilm").distinct()
    counts = (
        genre_titles.join(_items_per_film(spark, folder), "idfilm")
        .groupBy("idrodzaj", "title")
        .agg(F.sum("items").alias("items"))
    )
    top = top_per_group(counts, ["idrodzaj"], [F.col("items").desc(), F.col("title").asc()], k)
    return top.join(genres, "idrodzaj").select(
        F.col("idrodzaj").alias("genre_id"),
        fold_polish("rodzajfil").alias("film_genre"),
        F.col("rank").cast("int").alias("rank"),
        "title",
        "items",
    )


def monthly_top_titles(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` most rented titles in each month of the current rental date."""
    months = (
        _dated_current(spark, folder)
        .where(F.col("rental_day").isNotNull())
        .select("idwypo", _month(F.col("rental_day")).alias("month"))
    )
    per_carrier = (
        _items(spark, folder, rental_present=False)
        .join(months, "idwypo")
        .groupBy("month", "idnosnik")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_film = (
        per_carrier.join(copy_films(spark, folder).where(F.col("idfilm").isNotNull()), "idnosnik")
        .groupBy("month", "idfilm")
        .agg(F.sum("n").alias("n"))
    )
    counts = (
        per_film.join(film_titles(spark, folder), "idfilm").groupBy("month", "title").agg(F.sum("n").alias("items"))
    )
    top = top_per_group(counts, ["month"], [F.col("items").desc(), F.col("title").asc()], k)
    return top.select("month", F.col("rank").cast("int").alias("rank"), "title", "items")


def copy_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rentals per physical copy, zero included."""
    per_copy = _items(spark, folder).groupBy("idnosnik").agg(F.count(F.lit(1)).alias("rentals"))
    return (
        read_export(spark, folder, "etlnosniki")
        .select("idnosnik", "idfilm")
        .join(per_copy, "idnosnik", "left")
        .select("idnosnik", "idfilm", F.coalesce(F.col("rentals"), F.lit(0)).alias("rentals"))
    )


def never_rented_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Films none of whose copies was ever rented, with their number of copies."""
    copies = copy_films(spark, folder)
    rented_films = (
        _items(spark, folder).select("idnosnik").distinct().join(copies, "idnosnik").select("idfilm").distinct()
    )
    copy_counts = copies.groupBy("idfilm").agg(F.count(F.lit(1)).alias("copies"))
    return (
        read_export(spark, folder, "etlfilmy")
        .select("idfilm")
        .distinct()
        .join(rented_films, "idfilm", "left_anti")
        .join(copy_counts, "idfilm", "left")
        .select("idfilm", F.coalesce(F.col("copies"), F.lit(0)).alias("copies"))
    )


def repeat_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Clients who rented the same film in two or more rentals."""
    clients = _current(spark, folder, "idklient").select("idwypo", "idklient").where(F.col("idklient").isNotNull())
    rental_films = (
        _items(spark, folder, rental_present=False)
        .join(copy_films(spark, folder).where(F.col("idfilm").isNotNull()), "idnosnik")
        .select("idwypo", "idfilm")
        .distinct()
    )
    return (
        rental_films.join(clients, "idwypo")
        .groupBy(F.col("idklient").alias("client_id"), F.col("idfilm").alias("film_id"))
        .agg(F.count(F.lit(1)).alias("rentals"))
        .where(F.col("rentals") >= 2)
    )


def copies_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Copies and films per status, spelling variants (case, NFC, edge spaces) merged.

    Counts are taken per raw status first, so the Unicode normalization runs
    on one row per distinct (status, film) rather than on every copy.
    """
    raw = (
        read_export(spark, folder, "etlnosniki")
        .groupBy("status", "idfilm")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    normalized = F.lower(F.regexp_replace(nfc(F.col("status")), r"^\s+|\s+$", ""))
    return (
        raw.withColumn("status", normalized)
        .groupBy("status")
        .agg(F.sum("n").alias("copies"), F.countDistinct("idfilm").alias("films"))
    )


def items_count_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals whose declared carrier count differs from the carriers listed."""
    declared = _current(spark, folder, "ile_nosnikow").select(
        "idwypo", parse_whole_number(F.col("ile_nosnikow")).try_cast("int").alias("declared")
    )
    actual = _items_per_rental(spark, folder)
    return (
        declared.join(actual, "idwypo", "left")
        .select("idwypo", "declared", F.coalesce(F.col("n_items"), F.lit(0)).alias("actual"))
        .where(F.col("declared").isNull() | (F.col("declared") != F.col("actual")))
    )


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals bucketed by days from the rental date to the landing of the first delivery."""
    first = first_delivery(read_export(spark, folder, "etlwypo"), columns=["dataw", "file_time"], tasks=rental_tasks(spark, folder))
    delay = F.datediff(utc_day(F.col("file_time")), parse_date(F.col("dataw")))
    bucket = (
        F.when(delay.isNull(), "unknown")
        .when(delay <= 0, "0")
        .when(delay == 1, "1")
        .when(delay <= 7, "2-7")
        .when(delay <= 30, "8-30")
        .otherwise("31+")
    )
    return first.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rentals"))


def rentals_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch of the delivery file names: rows, files and rentals it holds current."""
    rows = read_export(spark, folder, "etlwypo")
    branch = F.regexp_extract(F.col("file_name"), r"_([^_]*)\.csv$", 1)
    with_branch = rows.withColumn("branch", F.when(F.col("file_name").rlike(r"_[^_]*\.csv$"), branch))
    delivered = with_branch.groupBy("branch").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("file_name").alias("files")
    )
    current = latest_delivery(with_branch.select("idwypo", "file_time", "file_name", "branch"), tasks=tasks_for(rows))
    held = current.groupBy("branch").agg(F.count(F.lit(1)).alias("rentals"))
    return (
        delivered.join(held, delivered["branch"].eqNullSafe(held["branch"]), "left")
        .select(delivered["branch"], "rows", "files", F.coalesce(F.col("rentals"), F.lit(0)).alias("rentals"))
    )


def client_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active clients per cohort (month of first rental) and months since."""
    dated = (
        _dated_current(spark, folder, "idklient")
        .where(F.col("idklient").isNotNull() & F.col("rental_day").isNotNull())
        .select("idklient", F.trunc("rental_day", "month").alias("active"))
        .distinct()
    )
    cohorts = dated.groupBy("idklient").agg(F.min("active").alias("cohort_month"))
    since = (
        (F.year("active") - F.year("cohort_month")) * 12 + (F.month("active") - F.month("cohort_month"))
    ).cast("int")
    return (
        dated.join(cohorts, "idklient")
        .groupBy(_month(F.col("cohort_month")).alias("cohort"), since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("clients"))
    )


def landing_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered rental file: its earliest landing time and its rows."""
    return (
        read_export(spark, folder, "etlwypo")
        .groupBy("file_name")
        .agg(F.min("file_time").alias("file_time"), F.count(F.lit(1)).alias("rows"))
    )


def client_bands(clients: DataFrame) -> DataFrame:
    """Distinct (idklient, gender, age_band) over every row of each client."""
    gender = F.upper(F.trim(F.col("plec")))
    age = parse_whole_number(F.col("wiek"))
    low = (F.floor(age / 10) * 10).cast("bigint")
    band = F.when(age.isNotNull(), F.concat(low.cast("string"), F.lit("-"), (low + 9).cast("string")))
    return clients.select(
        "idklient",
        F.when(gender.isin("K", "M"), gender).otherwise("unknown").alias("gender"),
        F.coalesce(band, F.lit("unknown")).alias("age_band"),
    ).distinct()


def rentals_by_gender_age(spark: SparkSession, folder: str) -> DataFrame:
    """Rented items by client gender and ten-year age band of the rental's client."""
    per_client = (
        _items_per_rental(spark, folder)
        .join(_current(spark, folder, "idklient").select("idwypo", "idklient").where(F.col("idklient").isNotNull()), "idwypo")
        .groupBy("idklient")
        .agg(F.sum("n_items").alias("items"))
    )
    return (
        per_client.join(client_bands(read_export(spark, folder, "etlkli")), "idklient")
        .groupBy("gender", "age_band")
        .agg(F.sum("items").alias("items"))
    )

"""Reports for decisions about clients, purchases and records.

A rental's current row is its latest delivery, and a loan or item is a distinct
(rental, carrier) pair.  Heavily rented carriers and films are summed up before
anything is joined to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlayer.functions.parse import parse_amount, parse_date
from starlayer.operators.deliveries import distinct_items, latest_delivery
from starlayer.operators.ranking import global_rank
from starlayer.plans.reports import rental_tasks
from starlayer.session import ensure_checkpoint_dir
from starlayer.sources.exports import read_export

RECORDED = ("idklient", "dataw", "dataz", "ile_nosnikow", "kwota")


def _score(clients: DataFrame, total: int, worst_first: Column, value: str, name: str) -> DataFrame:
    """Rows (value, score): 1 to 5 by the share of clients with a strictly worse value."""
    ranked = global_rank(clients.select(value), [worst_first], "position")
    worse = ranked.groupBy(value).agg((F.min("position") - 1).cast("long").alias("worse"))
    return worse.select(value, (1 + F.floor(5 * F.col("worse") / F.lit(max(total, 1)))).cast("int").alias(name))


def client_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Clients scored 1 to 5 by how recently, how often and for how much they rent.

    Rentals without a client or a real rental date are left out.  Clients with
    equal values have equal scores.
    """
    ensure_checkpoint_dir(spark)
    rentals = latest_delivery(read_export(spark, folder, "etlwypo"), columns=("idklient", "dataw", "kwota"), tasks=rental_tasks(spark, folder))
    rentals = rentals.withColumn("day", parse_date(F.col("dataw"))).where("idklient is not null and day is not null")
    clients = rentals.groupBy(F.col("idklient").alias("client_id")).agg(
        F.max("day").alias("last"),
        F.count(F.lit(1)).alias("rentals"),
        F.coalesce(F.sum(parse_amount(F.col("kwota"))), F.lit(0)).cast("decimal(18,2)").alias("amount"),
    )
    clients = clients.checkpoint()
    total, today = clients.agg(F.count(F.lit(1)), F.max("last")).first()
    clients = clients.withColumn("days_since", F.datediff(F.lit(today).cast("date"), "last"))
    for value, order, name in (
        ("days_since", F.desc("days_since"), "recency"),
        ("rentals", F.asc("rentals"), "frequency"),
        ("amount", F.asc("amount"), "monetary"),
    ):
        clients = clients.join(_score(clients.select(value), total, order, value, name), value)
    return clients.select("client_id", "days_since", "rentals", "amount", "recency", "frequency", "monetary")


def _film_of_carriers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows (idnosnik, idfilm) of the carriers whose film is known."""
    films = read_export(spark, folder, "etlfilmy").select("idfilm")
    return read_export(spark, folder, "etlnosniki").select("idnosnik", "idfilm").join(films, "idfilm", "left_semi")


def film_peak_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Per film: copies owned, the most loans that ever ran on one day, and the first such day.

    A loan covers its rental and return dates.  Loans with an invalid date, or
    returned before they began, are left out; open loans are still running.
    """
    start, end = parse_date(F.col("dataw")), parse_date(F.col("dataz"))
    rentals = latest_delivery(read_export(spark, folder, "etlwypo"), columns=("dataw", "dataz"), tasks=rental_tasks(spark, folder))
    rentals = rentals.select("idwypo", start.alias("start"), end.alias("end"), F.col("dataz").isNull().alias("open"))
    rentals = rentals.where("start is not null and (open or end >= start)")
    loans = distinct_items(read_export(spark, folder, "etlwypo_nos"), tasks=rental_tasks(spark, folder)).join(rentals, "idwypo")
    # No loan begins after the last day on record, so an open loan needs no end to find the peak.
    changes = F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("step")),
        F.struct(F.date_add("end", 1).alias("day"), F.lit(-1).alias("step")),
    )
    by_carrier = (
        loans.select("idnosnik", F.inline(changes)).where("day is not null").groupBy("idnosnik", "day").agg(F.sum("step").alias("step"))
    )
    carriers = _film_of_carriers(spark, folder)
    by_day = by_carrier.join(carriers, "idnosnik").groupBy("idfilm", "day").agg(F.sum("step").alias("step"))
    running = by_day.withColumn("running", F.sum("step").over(Window.partitionBy("idfilm").orderBy("day")))
    peaks = running.groupBy("idfilm").agg(
        F.max("running").alias("peak_loans"), F.max_by("day", F.struct("running", -F.unix_date("day"))).alias("peak_date")
    )
    copies = carriers.groupBy("idfilm").agg(F.count(F.lit(1)).alias("copies"))
    return peaks.join(copies, "idfilm").select(F.col("idfilm").alias("film_id"), "copies", "peak_loans", "peak_date")


def revenue_by_film(spark: SparkSession, folder: str) -> DataFrame:
    """Per film: rented items and the revenue they brought, to the cent.

    A rental's amount is split evenly over its items; cents left over go to the
    items with the smallest carrier ids.  What belongs to no known film is in
    the row without a film, so the revenue adds up to that of all rentals.
    """
    rentals = latest_delivery(read_export(spark, folder, "etlwypo"), columns=("kwota",), tasks=rental_tasks(spark, folder))
    cents = (F.coalesce(parse_amount(F.col("kwota")), F.lit(0).cast("decimal(18,2)")) * 100).cast("long")
    of_rental = Window.partitionBy("idwypo")
    items = distinct_items(read_export(spark, folder, "etlwypo_nos"), tasks=rental_tasks(spark, folder)).select(
        "idwypo",
        "idnosnik",
        F.count(F.lit(1)).over(of_rental).alias("n"),
        F.row_number().over(of_rental.orderBy("idnosnik")).alias("position"),
    )
    shared = rentals.select("idwypo", cents.alias("cents")).join(items, "idwypo", "left").fillna(1, ["n", "position"])
    share = F.expr("sign(cents) * (abs(cents) div n + if(position <= abs(cents) % n, 1, 0))").cast("long")
    by_carrier = shared.groupBy("idnosnik").agg(F.count("idnosnik").alias("items"), F.sum(share).alias("cents"))
    return (
        by_carrier.join(_film_of_carriers(spark, folder), "idnosnik", "left")
        .groupBy(F.col("idfilm").alias("film_id"))
        .agg(F.sum("items").alias("items"), (F.sum("cents").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("revenue"))
    )


def rentals_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every rental record, with the time it was on file and what changed.

    A delivery opens a version if a value differs from the delivery before it, so
    delivering a file twice changes nothing.
    """
    deliveries = read_export(spark, folder, "etlwypo").where("idwypo is not null").dropDuplicates(["idwypo", "file_time", "file_name"])
    landed = Window.partitionBy("idwypo").orderBy("file_time", "file_name")
    before = F.lag(F.struct(*RECORDED)).over(landed)
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in RECORDED]
    return (
        deliveries.withColumn("before", before)
        .withColumn("changed", F.when(F.col("before").isNull(), "").otherwise(F.concat_ws(",", *differs)))
        .where("before is null or changed != ''")
        .select(
            "idwypo",
            F.row_number().over(landed).alias("version"),
            *RECORDED,
            F.col("file_time").alias("valid_from"),
            F.lead("file_time").over(landed).alias("valid_to"),
            "changed",
        )
    )


def star_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rented items that the star misses or holds more than once, each with the reason.

    The number of items plus the sum of (star_rows - 1) is the star's row count.
    """
    items = read_export(spark, folder, "etlwypo_nos").select("idwypo", "idnosnik").distinct()
    clients = read_export(spark, folder, "etlkli").groupBy("idklient").agg(F.count(F.lit(1)).alias("client_rows"))
    rentals = read_export(spark, folder, "etlwypo").groupBy("idwypo").agg(F.min("idklient").alias("idklient"), F.max("idklient").alias("other"))
    rentals = rentals.join(clients, "idklient", "left").withColumn("rented", F.lit(True))
    carriers = read_export(spark, folder, "etlnosniki").select("idnosnik").distinct().withColumn("owned", F.lit(True))
    reason = (
        F.when(F.col("rented").isNull(), "no_rental")
        .when(F.col("owned").isNull(), "no_carrier")
        .when(F.col("idklient").isNull(), "no_client")
        .when(F.col("idklient") != F.col("other"), "several_clients")
        .when(F.col("client_rows").isNull(), "unknown_client")
        .when(F.col("client_rows") > 1, "repeated_client")
    )
    return (
        items.join(rentals, "idwypo", "left")
        .join(carriers, "idnosnik", "left")
        .withColumn("reason", reason)
        .where("reason is not null")
        .select(
            F.col("idwypo").alias("rental_id"),
            F.col("idnosnik").alias("carrier_id"),
            F.when(F.col("reason") == "repeated_client", F.col("client_rows")).otherwise(F.lit(0)).cast("long").alias("star_rows"),
            "reason",
        )
    )

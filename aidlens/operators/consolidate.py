"""One row per grant out of many deliveries, and what was known at any month.

Donors report a grant again when a figure changes, and deliveries overlap, so
the same ``row_id`` arrives several times.  The row reported last counts.  If
differing rows share that moment, the greatest one wins, comparing the declared
columns in order, null below any value, so the choice never depends on the order
in which files arrive or are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidlens.functions.numeric import MONEY_DECIMAL, money
from aidlens.operators.cleaning import add_year_fields, time_series_filter
from aidlens.operators.reports import row_fingerprint
from aidlens.sources.grants import GRANT_COLUMNS, GRANTS_SCHEMA

AMOUNT = "usd_disbursements_defl"
FINGERPRINT = ("_fp64", "_fp32", "_nulls")

# The declared columns that decide, after the time of the report, which row's year and
# amount count.  Columns after the amount can only decide between rows that agree in both.
_UP_TO_AMOUNT = GRANT_COLUMNS[: GRANT_COLUMNS.index(AMOUNT) + 1]


def report_rank(columns: tuple[str, ...] = GRANT_COLUMNS) -> Column:
    """A struct that is greatest for the row that counts; holds every one of ``columns``."""
    return F.struct(F.col("reported_at").alias("_at"), *columns)


def latest_reports(rows: DataFrame) -> DataFrame:
    """The row that counts of every ``row_id``; rows without one are left out."""
    best = rows.where(F.col("row_id").isNotNull()).groupBy("row_id").agg(F.max(report_rank()).alias("_best"))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in GRANT_COLUMNS])


def distinct_reports(rows: DataFrame) -> DataFrame:
    """``row_id``, ``reported_at`` and fingerprint of every distinct row: a few bytes each, however long the texts are."""
    return rows.where(F.col("row_id").isNotNull()).select("row_id", "reported_at", *row_fingerprint(GRANT_COLUMNS)).distinct()


def changed_grants(fresh: DataFrame) -> DataFrame:
    """Each grant among new distinct reports: how many it has (``versions``) and the time of the last (``latest``)."""
    return fresh.groupBy("row_id").agg(F.count(F.lit(1)).alias("versions"), F.max("reported_at").alias("latest"))


def merge_reports(current: DataFrame, delivery: DataFrame, changed: DataFrame) -> DataFrame:
    """The current table, where each of the ``changed`` grants has its row that counts and all its versions.

    Every step works by ``row_id``, so a row with its texts is shuffled once at most.  If
    ``changed`` is small enough to be broadcast, other grants aren't shuffled at all.
    """
    # Both joins below start from the same rows, which lets Spark shuffle them once for both.
    current = current.where(F.col("row_id").isNotNull())
    # An earlier report can't count.  Not an equality, which Spark would make a key of the join and shuffle by.
    last = F.coalesce(F.col("reported_at") >= F.col("latest"), F.col("latest").isNull())
    arrived = delivery.join(changed, "row_id").where(last).groupBy("row_id").agg(
        F.max(report_rank()).alias("_new"), F.max("versions").alias("_more"))
    replaced = current.join(changed, "row_id", "left_semi").select("row_id", report_rank().alias("_old"), F.col("versions").alias("_before"))
    merged = arrived.join(replaced, "row_id", "left").select(
        F.greatest("_new", "_old").alias("_best"), (F.col("_more") + F.coalesce("_before", F.lit(0))).alias("versions"))
    return current.join(changed, "row_id", "left_anti").unionByName(
        merged.select(*[F.col(f"_best.{c}").alias(c) for c in GRANT_COLUMNS], "versions"))


def report_month() -> Column:
    """The UTC month of ``reported_at`` as ``YYYY-MM``, whatever the session's time zone."""
    return F.date_format(F.to_utc_timestamp("reported_at", F.current_timezone()), "yyyy-MM")


def funding_vintages(rows: DataFrame) -> DataFrame:
    """Each year's total as it stood at the end of every month of reporting.

    A grant is reduced to the row that counts of each month in which it was
    reported.  Such a version adds its amount to its year from its month on and
    takes it back in the month of the next one, so a grant costs two small
    changes per report and is never repeated for the months between.  Running
    sums over the changes, one row per year and month, give the totals.
    """
    reported = rows.where(F.col("row_id").isNotNull() & F.col("reported_at").isNotNull()).withColumn("_month", report_month())
    monthly = reported.groupBy("row_id", "_month").agg(F.max(report_rank(_UP_TO_AMOUNT)).alias("_best"))
    versions = add_year_fields(monthly.select("row_id", "_month", "_best.year", f"_best.{AMOUNT}")).withColumn(
        "_next", F.lead("_month").over(Window.partitionBy("row_id").orderBy("_month")))
    amount = F.coalesce(money(AMOUNT), F.lit(0).cast(MONEY_DECIMAL))
    changes = versions.where(time_series_filter()).select("year_clean", F.explode(F.array(
        F.struct(F.col("_month").alias("as_of_month"), amount.alias("amount"), F.lit(1).alias("grants")),
        F.struct(F.col("_next").alias("as_of_month"), (-amount).alias("amount"), F.lit(-1).alias("grants")),
    )).alias("_c")).select("year_clean", "_c.*").where(F.col("as_of_month").isNotNull())
    cells = changes.groupBy("year_clean", "as_of_month").agg(F.sum("amount").alias("_amount"), F.sum("grants").alias("_grants"))

    months = rows.where(F.col("reported_at").isNotNull()).select(report_month().alias("m")).agg(F.collect_set("m")).scalar()
    later = cells.groupBy("year_clean").agg(F.min("as_of_month").alias("_first")).select(
        "year_clean", "_first", F.explode(months).alias("as_of_month")).where(F.col("as_of_month") >= F.col("_first"))
    by_year = Window.partitionBy("year_clean")
    so_far = by_year.orderBy("as_of_month")
    totals = later.join(cells, ["year_clean", "as_of_month"], "left").select(
        "year_clean", "as_of_month",
        F.sum("_amount").over(so_far).cast("double").alias("funding"),
        F.sum("_grants").over(so_far).alias("grants"))
    final = F.max_by("funding", "as_of_month").over(by_year)
    return totals.withColumn("known_share", F.try_divide(F.col("funding"), final))


def grant_revisions(rows: DataFrame) -> DataFrame:
    """What changed from each report of a grant to the next, one row per changed column.

    Reports of one moment are first reduced to the one that counts.  The delivery's own
    columns (``reported_at``, ``reporting_batch``) always change and are left out.  Equal
    means identical, padding and case included; null equals null.
    """
    versions = rows.where(F.col("row_id").isNotNull()).groupBy("row_id", "reported_at").agg(F.max(report_rank()).alias("_new"))
    pairs = versions.withColumn("_old", F.lag("_new").over(Window.partitionBy("row_id").orderBy("reported_at"))).where(F.col("_old").isNotNull())

    def change(field: T.StructField) -> Column:
        old, new = F.col(f"_old.{field.name}"), F.col(f"_new.{field.name}")
        text, number = (old, new), (F.lit(None).cast("double"),) * 2
        if not isinstance(field.dataType, T.StringType):
            text, number = (F.lit(None).cast("string"),) * 2, text
        row = F.struct(F.lit(field.name).alias("column_name"), text[0].alias("old_text"), text[1].alias("new_text"),
                       number[0].alias("old_number"), number[1].alias("new_number"))
        return F.when(~old.eqNullSafe(new), row)

    compared = [f for f in GRANTS_SCHEMA.fields if f.name not in ("row_id", "reporting_batch", "reported_at")]
    changes = F.explode(F.array_compact(F.array(*map(change, compared)))).alias("_c")
    return pairs.select("row_id", "reported_at", changes).select("row_id", "reported_at", "_c.*")

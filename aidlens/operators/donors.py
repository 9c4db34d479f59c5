"""Donor views: profiles, breakdowns, flows and concentration.

The donor is the cleaned ``organization_name``.  One donor may hold a large
share of all rows; every query here aggregates with map-side partial
aggregation first, so a hot donor becomes a handful of partial rows before
any shuffle, and windows only ever run over already aggregated cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidlens.functions.numeric import money
from aidlens.operators.cleaning import time_series_filter
from aidlens.operators.dashboard import funding_aggs

DONOR = "organization_name"


def donor_profiles(main: DataFrame) -> DataFrame:
    return main.where(F.col(DONOR).isNotNull()).groupBy(DONOR).agg(
        *funding_aggs(),
        F.count_distinct("country_iso3").alias("countries"),
        F.count_distinct("sector_description").alias("sectors"),
        F.min("year_clean").alias("first_year"),
        F.max("year_clean").alias("last_year"),
        F.count_distinct("year_clean").alias("active_years"),
    )


def donor_search(main: DataFrame, search: str = "trust") -> DataFrame:
    """Profiles of donors whose lower-cased name contains the lower-cased text."""
    matching = main.where(F.lower(F.col(DONOR)).contains(search.lower()))
    return donor_profiles(matching)


def _with_share(cells: DataFrame) -> DataFrame:
    """Share of each cell in its donor's total; cells hold exact ``_exact`` sums."""
    total = F.sum("_exact").over(Window.partitionBy(DONOR))
    return cells.withColumn("_total", total).withColumn(
        "share", F.try_divide(F.col("_exact").cast("double"), F.col("_total").cast("double"))
    )


def donor_sector_breakdown(main: DataFrame) -> DataFrame:
    cells = main.where(F.col(DONOR).isNotNull()).groupBy(DONOR, "sector_description").agg(
        F.sum(money("usd_disbursements_defl")).alias("_exact"), F.count(F.lit(1)).alias("grants")
    )
    return _with_share(cells).select(
        DONOR, "sector_description", F.col("_exact").cast("double").alias("funding"), "grants", "share"
    )


def donor_year_trend(main: DataFrame) -> DataFrame:
    rows = main.where(time_series_filter() & F.col(DONOR).isNotNull())
    return rows.groupBy(DONOR, "year_clean").agg(*funding_aggs())


def donor_flows(main: DataFrame) -> DataFrame:
    rows = main.where(F.col(DONOR).isNotNull() & F.col("country").isNotNull())
    return rows.groupBy(DONOR, "Donor_country", "country").agg(*funding_aggs())


# Goal number standing for "all of the donor's rows" in the alignment pass.
_ALL_ROWS = 0


def donor_goal_alignment(main: DataFrame) -> DataFrame:
    """Funding per donor and goal, as a share of the donor's whole funding.

    The donor totals include untagged grants.  Each row is exploded to its
    goals plus one extra entry for the total, so totals and goal cells come
    out of the same aggregation in one pass; a window over the aggregated
    cells of each donor then puts the total beside every goal.
    """
    rows = main.where(F.col(DONOR).isNotNull()).select(
        DONOR, F.explode(F.concat("goals", F.array(F.lit(_ALL_ROWS)))).alias("sdg_goal"), "usd_disbursements_defl"
    )
    cells = rows.groupBy(DONOR, "sdg_goal").agg(
        F.sum(money("usd_disbursements_defl")).alias("_exact"), F.count(F.lit(1)).alias("grants")
    )
    total = F.max(F.when(F.col("sdg_goal") == _ALL_ROWS, F.col("_exact"))).over(Window.partitionBy(DONOR))
    out = cells.withColumn("_total", total).where(F.col("sdg_goal") != _ALL_ROWS)
    return out.select(
        DONOR,
        "sdg_goal",
        F.col("_exact").cast("double").alias("funding"),
        "grants",
        F.try_divide(F.col("_exact").cast("double"), F.col("_total").cast("double")).alias("share"),
    )


def donor_concentration_by_country(main: DataFrame) -> DataFrame:
    """Donor count, Herfindahl index and top donor per recipient country code.

    ``hhi`` sums the squares of donor totals in double precision, which holds
    totals of any size, and divides by the squared country total.
    """
    rows = main.where(F.col("country_iso3").isNotNull() & F.col(DONOR).isNotNull())
    cells = rows.groupBy("country_iso3", DONOR).agg(
        F.sum(money("usd_disbursements_defl")).alias("_f")
    )
    per_country = cells.groupBy("country_iso3").agg(
        F.count(F.lit(1)).alias("donors"),
        F.sum("_f").alias("_total"),
        F.sum(F.pow(F.col("_f").cast("double"), 2)).alias("_sq"),
        F.min_by(DONOR, F.struct(-F.col("_f"), F.col(DONOR))).alias("top_donor"),
        F.max("_f").alias("_top"),
    )
    total = F.col("_total").cast("double")
    positive = F.col("_total") > 0
    return per_country.select(
        "country_iso3",
        "donors",
        total.alias("funding"),
        F.when(positive, F.col("_sq") / (total * total)).alias("hhi"),
        "top_donor",
        F.when(positive, F.col("_top").cast("double") / total).alias("top_share"),
    )


def donor_country_funding(main: DataFrame) -> DataFrame:
    return main.groupBy("Donor_country", "region_macro").agg(
        F.count_distinct(DONOR).alias("donors"), *funding_aggs()
    )


def donor_retention(main: DataFrame) -> DataFrame:
    """Per year: donors active in it and how many fund again in the following year.

    Active means at least one time-series grant.  Distinct (donor, year)
    pairs are formed first, so the window over each donor holds one row per
    year, whatever the donor's volume.  What follows the last year is not
    known yet, so ``retained`` and ``retention_rate`` are null there.
    """
    active = main.where(time_series_filter() & F.col(DONOR).isNotNull()).select(DONOR, "year_clean").distinct()
    following = F.lead("year_clean").over(Window.partitionBy(DONOR).orderBy("year_clean"))
    flagged = active.withColumn("_retained", F.coalesce(following == F.col("year_clean") + 1, F.lit(False)))
    per_year = flagged.groupBy("year_clean").agg(
        F.count(F.lit(1)).alias("donors"), F.count_if("_retained").alias("retained")
    )
    # One row per year is left, so this window is small.
    known = F.col("year_clean") < F.max("year_clean").over(Window.partitionBy())
    return per_year.withColumn("retained", F.when(known, F.col("retained"))).withColumn(
        "retention_rate", F.try_divide(F.col("retained").cast("double"), F.col("donors").cast("double"))
    )

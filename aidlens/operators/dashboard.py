"""Queries behind the dashboard views.

All of them read the main table (cleaned labels, ``year_clean``,
``is_nda_aggregate``, ``country_iso3`` and the goal set).  Funding is the sum
of disbursements, grants the number of rows; repeated rows count each time.
Time series leave out multi-year totals and rows without a clean year; other
totals include them.  Goal views count a grant in full under each goal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidlens.functions.numeric import money, money_sum
from aidlens.functions.parsing import GOAL_COUNT
from aidlens.operators.cleaning import time_series_filter
from aidlens.operators.tagging import explode_goals


def funding_aggs(funding: str = "funding", grants: str = "grants") -> list[F.Column]:
    return [money_sum("usd_disbursements_defl").alias(funding), F.count(F.lit(1)).alias(grants)]


def slice_grants(
    main: DataFrame,
    years: Sequence[int] | None = None,
    regions: Sequence[str] | None = None,
    sectors: Sequence[str] | None = None,
    donors: Sequence[str] | None = None,
) -> DataFrame:
    """The four dashboard filters; an omitted one keeps every row, nulls included."""
    out = main
    for col, values in (("year_clean", years), ("region_macro", regions), ("sector_description", sectors),
                        ("organization_name", donors)):
        if values is not None:
            out = out.where(F.col(col).isin(list(values)))
    return out


def funding_kpis(main: DataFrame) -> DataFrame:
    """Headline row: funding, grants, distinct countries and donors, year range."""
    return main.agg(
        *funding_aggs(),
        F.count_distinct("country_iso3").alias("countries"),
        F.count_distinct("organization_name").alias("donors"),
        F.min("year_clean").alias("first_year"),
        F.max("year_clean").alias("last_year"),
    )


FILTERS = ("year_clean", "region_macro", "sector_description", "organization_name")


def filter_cube(main: DataFrame) -> DataFrame:
    """The headline row of :func:`funding_kpis` for every choice of the four filters.

    A filter is off (null) or set to one value; rows without a value match only while
    that filter is off.  Grants are first added up to cells of equal filter values and
    country, so the sixteen groupings go over the cells and read the grants once.  One
    empty cell keeps the row with all filters off when there are no grants.
    """
    cells = main.groupBy(*FILTERS, "country_iso3").agg(
        F.sum(money("usd_disbursements_defl")).alias("_funding"), F.count(F.lit(1)).alias("_grants"))
    nothing = main.sparkSession.createDataFrame([(0,)], "_grants bigint")
    cells = cells.unionByName(nothing, allowMissingColumns=True)
    # Grouping empties the filter columns, so the figures come from copies.
    cells = cells.withColumns({"_year": F.col("year_clean"), "_donor": F.col("organization_name")})
    cube = cells.cube(*FILTERS).agg(
        F.sum("_funding").cast("double").alias("funding"),
        F.sum("_grants").alias("grants"),
        F.count_distinct("country_iso3").alias("countries"),
        F.count_distinct("_donor").alias("donors"),
        F.min("_year").alias("first_year"),
        F.max("_year").alias("last_year"),
        *[F.grouping(c).alias(f"_off_{c}") for c in FILTERS],
    )
    for c in FILTERS:
        cube = cube.where((F.col(f"_off_{c}") == 1) | F.col(c).isNotNull())
    return cube.drop(*[f"_off_{c}" for c in FILTERS])


def funding_by_country(main: DataFrame) -> DataFrame:
    return main.where(F.col("country_iso3").isNotNull()).groupBy("country_iso3").agg(*funding_aggs())


def sector_trend(main: DataFrame) -> DataFrame:
    return main.where(time_series_filter()).groupBy("year_clean", "sector_description").agg(*funding_aggs())


def top_donors(main: DataFrame, n: int = 10) -> DataFrame:
    """The n largest donors by funding, ties by name; ranked 1..n.

    The top n are taken with a distributed top-k before numbering, so only
    n rows meet in the single numbering task.
    """
    totals = main.where(F.col("organization_name").isNotNull()).groupBy("organization_name").agg(
        F.sum(money("usd_disbursements_defl")).alias("_exact"), F.count(F.lit(1)).alias("grants")
    )
    top = totals.orderBy(F.desc("_exact"), "organization_name").limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("_exact"), "organization_name")))
    return ranked.select(
        F.col("rank").cast("int"), "organization_name", F.col("_exact").cast("double").alias("funding"), "grants"
    )


def annotated_timeline(main: DataFrame, events: DataFrame) -> DataFrame:
    """Yearly funding with the events of each year; event-only years kept."""
    yearly = main.where(time_series_filter()).groupBy(F.col("year_clean").alias("_year")).agg(*funding_aggs())
    ev = events.select(F.col("year").cast("int").alias("_ev_year"), "event_label", "event_category")
    joined = yearly.join(ev, F.col("_year") == F.col("_ev_year"), "full")
    return joined.select(
        F.coalesce("_year", "_ev_year").alias("year"),
        "funding",
        F.coalesce(F.col("grants"), F.lit(0)).cast("bigint").alias("grants"),
        "event_label",
        "event_category",
    )


def country_goal_funding(main: DataFrame) -> DataFrame:
    rows = main.where(F.col("country_iso3").isNotNull()).select("country_iso3", "goals", "usd_disbursements_defl")
    return explode_goals(rows).groupBy("country_iso3", "sdg_goal").agg(*funding_aggs())


def previous_year_value(value: str, partition: list[str], year: str = "year_clean") -> F.Column:
    """``value`` of the same partition in year - 1, or null when that year has no row.

    A lag over the partition ordered by year, kept only when the previous
    row is exactly one year earlier; no self-join, so the input is read once.
    """
    w = Window.partitionBy(*partition).orderBy(year)
    return F.when(F.lag(year).over(w) == F.col(year) - 1, F.lag(value).over(w))


def sector_year_growth(main: DataFrame) -> DataFrame:
    """Funding per sector and year against the same sector's previous year."""
    cur = main.where(time_series_filter()).groupBy("sector_description", "year_clean").agg(
        money_sum("usd_disbursements_defl").alias("funding")
    )
    with_prev = cur.withColumn("prev_funding", previous_year_value("funding", ["sector_description"]))
    growth = F.when(F.col("prev_funding") != 0, (F.col("funding") - F.col("prev_funding")) / F.col("prev_funding"))
    return with_prev.select("sector_description", "year_clean", "funding", "prev_funding", growth.alias("growth"))


def unmapped_funding(main: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Funding of rows without a code, by the label that blocks them.

    ``known_label`` tells whether the label is a key of the lookup (a
    regional or unspecified label).  Rows are aggregated first, so the
    lookup is joined to one row per label, not to every grant.
    """
    per_label = main.where(F.col("country_iso3").isNull()).groupBy("country").agg(*funding_aggs())
    keys = country_codes.select(F.col("country").alias("_key")).distinct()
    joined = per_label.join(keys, F.col("country") == F.col("_key"), "left")
    return joined.select("country", F.col("_key").isNotNull().alias("known_label"), "funding", "grants")


def goal_funding(main: DataFrame, goal_names: DataFrame) -> DataFrame:
    """Funding and grants per goal of ``goal_names``, zero for untagged goals."""
    per_goal = explode_goals(main.select("goals", "usd_disbursements_defl")).groupBy("sdg_goal").agg(
        *funding_aggs("_funding", "_grants")
    )
    names = goal_names.select(F.col("goal_id").cast("int").alias("_goal_id"), F.col("goal_name").alias("sdg_goal_name"))
    joined = names.join(per_goal, F.col("_goal_id") == F.col("sdg_goal"), "left")
    return joined.select(
        F.col("_goal_id").alias("sdg_goal"),
        "sdg_goal_name",
        F.coalesce("_funding", F.lit(0.0)).alias("funding"),
        F.coalesce("_grants", F.lit(0)).cast("bigint").alias("grant_count"),
    )


def goal_funding_by(main: DataFrame, by: str) -> DataFrame:
    rows = explode_goals(main.select("goals", by, "usd_disbursements_defl"))
    return rows.groupBy("sdg_goal", by).agg(*funding_aggs("funding", "grant_count"))


def goal_sector_matrix(main: DataFrame, sector: str = "sector_description") -> DataFrame:
    """One row per sector, one funding column per goal (pivot on fixed values)."""
    rows = explode_goals(main.select("goals", sector, "usd_disbursements_defl"))
    wide = rows.groupBy(sector).pivot("sdg_goal", list(range(1, GOAL_COUNT + 1))).agg(
        money_sum("usd_disbursements_defl")
    )
    return wide.select(sector, *[F.col(str(i)).alias(f"goal_{i}") for i in range(1, GOAL_COUNT + 1)])


def goal_pairs(goals: str = "goals") -> F.Column:
    """All pairs a < b of a grant's goal set (at most 136 for 17 goals)."""
    g = F.col(goals)
    return F.flatten(
        F.transform(g, lambda a: F.transform(F.filter(g, lambda b: b > a), lambda b: F.struct(a.alias("goal_a"), b.alias("goal_b"))))
    )


def goal_cooccurrence(main: DataFrame) -> DataFrame:
    pairs = main.select(F.explode(goal_pairs()).alias("_p"), "usd_disbursements_defl").select(
        "_p.goal_a", "_p.goal_b", "usd_disbursements_defl"
    )
    return pairs.groupBy("goal_a", "goal_b").agg(
        F.count(F.lit(1)).alias("grant_count"), money_sum("usd_disbursements_defl").alias("funding")
    )

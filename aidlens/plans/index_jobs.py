"""Adequacy index jobs: cells, totals, the index and the views built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidlens.functions import sqltext as q
from aidlens.operators import index as idx
from aidlens.operators.cleaning import add_year_fields, clean_labels
from aidlens.operators.tagging import explode_goals
from aidlens.plans.dataset import Dataset
from aidlens.sources.store import stored

_CELL_SQL = q.WITH_ELIGIBLE + ", " + q.index_sql("elig", "sector_description")


def cell_funding(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    cells = idx.cell_funding(idx.eligible_rows(ds.for_index), ds.lookups.country_codes)
    return cells.select("year_clean", "country", "country_iso3", "sector_description",
                        F.col("cs_funding").cast("double").alias("cs_funding"), "grant_count")


CELL_FUNDING_SQL = f"""{_CELL_SQL}
SELECT year_clean, country, country_iso3, sector_description, cs_funding, grant_count FROM marg"""


def marginal_totals(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    cells = idx.with_marginal_totals(idx.cell_funding(idx.eligible_rows(ds.for_index), ds.lookups.country_codes))
    return idx.money_to_double(cells).select(
        "year_clean", "country", "country_iso3", "sector_description", "cs_funding", "c_funding", "s_funding",
        "g_funding",
    )


MARGINAL_TOTALS_SQL = f"""{_CELL_SQL}
SELECT year_clean, country, country_iso3, sector_description, cs_funding, c_funding, s_funding, g_funding FROM marg"""


def adequacy_index(spark: SparkSession, root: str) -> DataFrame:
    """The index for every coded country, sector and year, ordered."""
    ds = Dataset(spark, root)
    return idx.adequacy_index(ds.for_index, ds.lookups.country_codes)


ADEQUACY_INDEX_SQL = f"""{q.WITH_INDEX}
SELECT * FROM idx ORDER BY year_clean, country, sector_description"""


def funding_shortfall(spark: SparkSession, root: str) -> DataFrame:
    """Where the next dollar should go: countries and sectors by what they lack to a proportional share."""
    ds = Dataset(spark, root)
    return idx.funding_shortfall(ds.for_index, ds.lookups.country_codes)


FUNDING_SHORTFALL_SQL = f"""{q.WITH_ELIGIBLE},
coded AS (SELECT elig.*, country_iso3 AS iso FROM elig LEFT JOIN country_codes USING (country)),
cs AS (SELECT year_clean AS y, iso, sector_description AS sd, {q.money_sum('usd_disbursements_defl')} AS v FROM coded GROUP BY ALL),
c AS (SELECT year_clean AS y, iso, {q.money_sum('usd_disbursements_defl')} AS v FROM coded WHERE iso IS NOT NULL GROUP BY ALL),
s AS (SELECT year_clean AS y, sector_description AS sd, {q.money_sum('usd_disbursements_defl')} AS v FROM coded GROUP BY ALL),
g AS (SELECT year_clean AS y, {q.money_sum('usd_disbursements_defl')} AS v FROM coded GROUP BY ALL),
t AS (SELECT y AS year_clean, c.iso AS country_iso3, s.sd AS sector_description, coalesce(cs.v, 0) AS cs_funding,
  c.v * s.v / g.v AS expected_funding, round(c.v * s.v / g.v - coalesce(cs.v, 0), 6) AS shortfall
  FROM c JOIN s USING (y) JOIN g USING (y) LEFT JOIN cs USING (y, iso, sd) WHERE c.v > 0 AND s.v > 0 AND g.v > 0)
SELECT *, CAST(row_number() OVER (PARTITION BY year_clean ORDER BY shortfall DESC, country_iso3, sector_description) AS INTEGER)
  AS priority FROM t"""


def allocate_budget(spark: SparkSession, root: str, budget: float = 10.0, year: int | None = None) -> DataFrame:
    """How to spread new money (millions) so that the worst-served countries and sectors rise first."""
    return idx.allocate_budget(stored(funding_shortfall(spark, root), "shortfall"), budget, year)


ALLOCATE_BUDGET_SQL = f"""WITH f AS ({FUNDING_SHORTFALL_SQL}),
y AS (SELECT *, cs_funding / expected_funding AS served FROM f WHERE year_clean = (SELECT max(year_clean) FROM f)),
l AS (SELECT min(reached) AS level FROM (SELECT (10 + sum(b.cs_funding)) / sum(b.expected_funding) AS reached
  FROM (SELECT DISTINCT served FROM y) a JOIN y b ON b.served <= a.served GROUP BY a.served))
SELECT country_iso3, sector_description, cs_funding, expected_funding,
  round(greatest(level * expected_funding - cs_funding, 0), 6) AS extra_funding, greatest(level, served) AS adequacy_after FROM y, l"""


def adequacy_summary(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    ds = Dataset(spark, root)
    return idx.index_summary(idx.adequacy_index(ds.for_index, ds.lookups.country_codes, ordered=False), threshold)


ADEQUACY_SUMMARY_SQL = f"""{q.WITH_INDEX}
SELECT CAST(count(*) AS BIGINT) AS cells, CAST(count_if(fai_score IS NULL) AS BIGINT) AS null_fai,
  CAST(count_if(fai_score <= 0.5) AS BIGINT) AS under_served, CAST(count_if(fai_score > 1) AS BIGINT) AS over_served,
  median(fai_score) AS median_fai FROM idx"""


def highest_burden(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    ds = Dataset(spark, root)
    return idx.highest_burden(idx.adequacy_index(ds.for_index, ds.lookups.country_codes, ordered=False), n)


HIGHEST_BURDEN_SQL = f"""{q.WITH_INDEX}
SELECT year_clean, country, sector_description, burden_score FROM idx WHERE burden_score IS NOT NULL
ORDER BY burden_score DESC, year_clean, country, sector_description LIMIT 1"""


def adequacy_view(spark: SparkSession, root: str, year: int | None = None, sector: str | None = None) -> DataFrame:
    """Scored cells for the adequacy map, optionally for one year and sector."""
    ds = Dataset(spark, root)
    index = idx.adequacy_index(ds.for_index, ds.lookups.country_codes, ordered=False)
    rows = index.where(F.col("fai_score").isNotNull())
    if year is not None:
        rows = rows.where(F.col("year_clean") == year)
    if sector is not None:
        rows = rows.where(F.col("sector_description") == sector)
    return rows.select("year_clean", "country", "country_iso3", "sector_description", "fai_score", "burden_score",
                       "cs_funding", "grant_count")


ADEQUACY_VIEW_SQL = f"""{q.WITH_INDEX}
SELECT year_clean, country, country_iso3, sector_description, fai_score, burden_score, cs_funding, grant_count
FROM idx WHERE fai_score IS NOT NULL"""


def goal_adequacy_index(spark: SparkSession, root: str) -> DataFrame:
    """The index with goals in place of sectors; a grant counts once per goal."""
    ds = Dataset(spark, root)
    rows = clean_labels(add_year_fields(ds.tagged.select(
        "row_id", "year", "country", "sector_description", "usd_disbursements_defl", "goals")),
        ("country", "sector_description"))
    per_goal = explode_goals(idx.eligible_rows(rows))
    return idx.adequacy_index(per_goal, ds.lookups.country_codes, sector="sdg_goal").select(
        "year_clean", "country", "country_iso3", "sdg_goal", "cs_funding", "c_funding", "s_funding", "g_funding",
        "country_sector_share", "country_total_share", "fai_score", "burden_score", "grant_count",
    )


GOAL_ADEQUACY_INDEX_SQL = (
    q.WITH_ROUTED + ", " + q.eligible_sql("assigned", ", goals")
    + ", eg AS (SELECT *, unnest(goals) AS sdg_goal FROM elig), " + q.index_sql("eg", "sdg_goal")
    + "\nSELECT * FROM idx"
)


def adequacy_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each cell's index against the same country and sector a year earlier."""
    from aidlens.operators.dashboard import previous_year_value

    ds = Dataset(spark, root)
    index = idx.adequacy_index(ds.for_index, ds.lookups.country_codes, ordered=False).select(
        "year_clean", "country", "sector_description", "fai_score")
    with_prev = index.withColumn("prev_fai", previous_year_value("fai_score", ["country", "sector_description"]))
    return with_prev.select("year_clean", "country", "sector_description", "fai_score", "prev_fai",
                            (F.col("fai_score") - F.col("prev_fai")).alias("fai_change"))


ADEQUACY_TREND_SQL = f"""{q.WITH_INDEX}
SELECT a.year_clean, a.country, a.sector_description, a.fai_score, p.fai_score AS prev_fai,
  a.fai_score - p.fai_score AS fai_change
FROM idx a LEFT JOIN idx p ON p.country = a.country AND p.sector_description = a.sector_description
  AND p.year_clean = a.year_clean - 1"""


def burden_rank_in_sector(spark: SparkSession, root: str) -> DataFrame:
    """Countries ranked by burden within each sector and year (ties share a rank)."""
    ds = Dataset(spark, root)
    index = idx.adequacy_index(ds.for_index, ds.lookups.country_codes, ordered=False)
    rows = index.where(F.col("burden_score").isNotNull())
    w = Window.partitionBy("year_clean", "sector_description").orderBy(F.desc("burden_score"))
    return rows.select("year_clean", "sector_description", "country", "country_iso3", "burden_score",
                       F.rank().over(w).cast("int").alias("burden_rank"))


BURDEN_RANK_IN_SECTOR_SQL = f"""{q.WITH_INDEX}
SELECT year_clean, sector_description, country, country_iso3, burden_score,
  CAST(rank() OVER (PARTITION BY year_clean, sector_description ORDER BY burden_score DESC) AS INTEGER) AS burden_rank
FROM idx WHERE burden_score IS NOT NULL"""


def underserved_sectors_by_country(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    ds = Dataset(spark, root)
    index = idx.adequacy_index(ds.for_index, ds.lookups.country_codes, ordered=False)
    rows = index.where(F.col("fai_score") <= threshold)
    return rows.groupBy("year_clean", "country").agg(
        F.min("country_iso3").alias("country_iso3"),
        F.count(F.lit(1)).alias("sector_count"),
        F.array_sort(F.collect_set("sector_description")).alias("sectors"),
    )


UNDERSERVED_SECTORS_BY_COUNTRY_SQL = f"""{q.WITH_INDEX}
SELECT year_clean, country, min(country_iso3) AS country_iso3, CAST(count(*) AS BIGINT) AS sector_count,
  list_sort(list_distinct(list(sector_description))) AS sectors
FROM idx WHERE fai_score <= 0.5 GROUP BY year_clean, country"""


def regional_adequacy_index(spark: SparkSession, root: str) -> DataFrame:
    """Which macro-regions are under-funded in which sectors each year."""
    ds = Dataset(spark, root)
    rows = clean_labels(add_year_fields(ds.raw.select(
        "year", "region_macro", "sector_description", "usd_disbursements_defl")), ("region_macro", "sector_description"))
    return idx.regional_adequacy_index(rows)


REGIONAL_ADEQUACY_INDEX_SQL = (
    q.WITH_LOADED + ", reg AS (SELECT yc AS year_clean, rm AS region_macro, sd AS sector_description, "
    "usd_disbursements_defl FROM (SELECT *, " + q.year_clean("year") + " AS yc, " + q.clean("region_macro")
    + " AS rm, " + q.clean("sector_description") + " AS sd, " + q.is_aggregate("year") + " AS agg FROM loaded) "
    "WHERE NOT agg AND yc IS NOT NULL AND rm IS NOT NULL AND sd IS NOT NULL AND usd_disbursements_defl IS NOT NULL), "
    + q.index_sql("reg", "sector_description", place="region_macro", coded=False)
    + "\nSELECT * FROM idx ORDER BY year_clean, region_macro, sector_description"
)

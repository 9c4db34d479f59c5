"""Data-quality report jobs over the grants, with reference SQL for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.functions import sqltext as q
from aidlens.functions.numeric import int_code, num
from aidlens.functions.parsing import duration_years as duration_expr
from aidlens.functions.text import clean_label, strip
from aidlens.operators import reports
from aidlens.operators.cleaning import LABEL_COLUMNS, add_thematic_score, add_year_fields, clean_labels
from aidlens.operators.enrich import add_country_iso3
from aidlens.operators.tagging import add_assigned_goals
from aidlens.plans.dataset import Dataset
from aidlens.sources.grants import GRANT_COLUMNS


def goal_coverage(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    routed = add_assigned_goals(ds.raw, ds.lookups.subsector_goals, ds.lookups.sector_goals, keep_routes=True)
    return reports.goal_coverage(routed)


def _pct(e: str) -> str:
    return f"100.0 * ({e}) / nullif(count(*), 0)"


GOAL_COVERAGE_SQL = f"""{q.WITH_ROUTED}
SELECT CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(sdg_focus) AS BIGINT) AS with_focus,
  CAST(count(*) - count(sdg_focus) AS BIGINT) AS without_focus,
  CAST(count_if(sdg_focus IS NULL AND len(inferred_goals) > 0) AS BIGINT) AS inferred,
  CAST(count(*) - count(sdg_focus) - count_if(sdg_focus IS NULL AND len(inferred_goals) > 0) AS BIGINT) AS unassignable,
  CAST(count(sdg_focus) + count_if(sdg_focus IS NULL AND len(inferred_goals) > 0) AS BIGINT) AS covered,
  CAST(count_if(len(goals) > 0) AS BIGINT) AS rows_with_goals,
  {_pct('count(sdg_focus)')} AS pct_with_focus,
  {_pct('count_if(sdg_focus IS NULL AND len(inferred_goals) > 0)')} AS pct_inferred,
  {_pct('count(*) - count(sdg_focus) - count_if(sdg_focus IS NULL AND len(inferred_goals) > 0)')} AS pct_unassignable,
  {_pct('count(sdg_focus) + count_if(sdg_focus IS NULL AND len(inferred_goals) > 0)')} AS pct_covered
FROM assigned"""


def goal_distribution(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    return reports.goal_distribution(ds.tagged, ds.lookups.goal_names)


GOAL_DISTRIBUTION_SQL = f"""{q.WITH_ROUTED},
tot AS (SELECT count(*) AS n FROM assigned),
per AS (SELECT g AS sdg_goal, count(*) AS c FROM (SELECT unnest(goals) AS g FROM assigned) GROUP BY g)
SELECT gn.goal_id AS sdg_goal, gn.goal_name AS sdg_goal_name, CAST(coalesce(per.c, 0) AS BIGINT) AS grant_count,
  100.0 * coalesce(per.c, 0) / nullif((SELECT n FROM tot), 0) AS pct_of_grants
FROM goal_names gn LEFT JOIN per ON per.sdg_goal = gn.goal_id"""


def column_completeness(spark: SparkSession, root: str) -> DataFrame:
    raw = Dataset(spark, root).raw
    cols = raw.select(
        num("usd_commitment_defl").alias("usd_commitment_defl"),
        "usd_disbursements_defl",
        duration_expr("expected_duration").alias("duration_years"),
    )
    return reports.column_completeness(cols, ["usd_commitment_defl", "usd_disbursements_defl", "duration_years"])


COLUMN_COMPLETENESS_SQL = f"""{q.WITH_LOADED},
c AS (SELECT {q.num('usd_commitment_defl')} AS cm, usd_disbursements_defl AS d, {q.duration('expected_duration')} AS du FROM loaded)
SELECT 'usd_commitment_defl' AS column_name, CAST(count(cm) AS BIGINT) AS non_null, {_pct('count(cm)')} AS pct_non_null FROM c
UNION ALL SELECT 'usd_disbursements_defl', CAST(count(d) AS BIGINT), {_pct('count(d)')} FROM c
UNION ALL SELECT 'duration_years', CAST(count(du) AS BIGINT), {_pct('count(du)')} FROM c"""


def duration_histogram(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    raw = Dataset(spark, root).raw
    return reports.duration_histogram(raw.select(duration_expr("expected_duration").alias("duration_years")), n)


DURATION_HISTOGRAM_SQL = f"""{q.WITH_LOADED},
d AS (SELECT {q.duration('expected_duration')} AS duration_years FROM loaded)
SELECT duration_years, CAST(count(*) AS BIGINT) AS rows FROM d WHERE duration_years IS NOT NULL
GROUP BY duration_years ORDER BY duration_years LIMIT 15"""


def year_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.year_summary(add_year_fields(Dataset(spark, root).raw.select("year")))


YEAR_SUMMARY_SQL = f"""{q.WITH_LOADED},
y AS (SELECT {q.is_aggregate('year')} AS agg, {q.year_clean('year')} AS yc FROM loaded)
SELECT CAST(count_if(agg) AS BIGINT) AS aggregate_rows, CAST(count_if(NOT agg) AS BIGINT) AS other_rows,
  min(yc) AS min_year, max(yc) AS max_year FROM y"""


def label_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return reports.label_cardinality(Dataset(spark, root).raw, LABEL_COLUMNS)


LABEL_CARDINALITY_SQL = f"""{q.WITH_LOADED}
""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_raw, "
    f"CAST(count(DISTINCT {q.clean(c)}) AS BIGINT) AS distinct_clean FROM loaded"
    for c in LABEL_COLUMNS
)


def iso_coverage(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    cleaned = clean_labels(ds.raw.select("country"), ("country",))
    return reports.iso_coverage(add_country_iso3(cleaned, ds.lookups.country_codes))


ISO_COVERAGE_SQL = f"""{q.WITH_LOADED},
cc AS (SELECT country AS cc_name, min(country_iso3) AS iso FROM country_codes GROUP BY country),
c AS (SELECT cc.iso FROM loaded LEFT JOIN cc ON cc.cc_name = {q.clean('loaded.country')})
SELECT CAST(count(iso) AS BIGINT) AS with_iso, CAST(count(*) - count(iso) AS BIGINT) AS without_iso,
  {_pct('count(iso)')} AS pct_with_iso, {_pct('count(*) - count(iso)')} AS pct_without_iso FROM c"""


def thematic_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.thematic_summary(add_thematic_score(Dataset(spark, root).raw))


THEMATIC_SUMMARY_SQL = f"""{q.WITH_LOADED},
t AS (SELECT {q.thematic()} AS s FROM loaded)
SELECT CAST(count(s) AS BIGINT) AS scored, CAST(count(*) - count(s) AS BIGINT) AS unscreened,
  CAST(count_if(s = 0) AS BIGINT) AS score_zero, CAST(count_if(s = 1) AS BIGINT) AS score_one,
  CAST(sum(CAST(s AS DECIMAL(20,4))) AS DOUBLE) / nullif(count(s), 0) AS mean_score FROM t"""


def gap_summary(spark: SparkSession, root: str) -> DataFrame:
    raw = Dataset(spark, root).raw
    gaps = raw.select((num("usd_commitment_defl") - F.col("usd_disbursements_defl")).alias("commitment_gap"))
    return reports.gap_summary(gaps)


GAP_SUMMARY_SQL = f"""{q.WITH_LOADED},
g AS (SELECT {q.num('usd_commitment_defl')} - usd_disbursements_defl AS gap FROM loaded)
SELECT CAST(count(gap) AS BIGINT) AS with_gap, CAST(count_if(gap > 0) AS BIGINT) AS under_delivered,
  CAST(count_if(gap < 0) AS BIGINT) AS over_delivered, CAST(count_if(gap = 0) AS BIGINT) AS exact FROM g"""


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    raw = Dataset(spark, root).raw
    return reports.duplicate_rows_report(raw, list(GRANT_COLUMNS))


_ALL = ", ".join(GRANT_COLUMNS)
DUPLICATE_ROWS_REPORT_SQL = f"""{q.WITH_LOADED},
v AS (SELECT {_ALL}, count(*) AS n FROM loaded GROUP BY ALL),
i AS (SELECT row_id, sum(n) AS rows, count(*) AS variants FROM v GROUP BY row_id)
SELECT CAST(coalesce(sum(rows), 0) AS BIGINT) AS total_rows, CAST(coalesce(sum(variants), 0) AS BIGINT) AS distinct_rows,
  CAST(coalesce(sum(rows), 0) - coalesce(sum(variants), 0) AS BIGINT) AS exact_copies,
  CAST(count_if(rows > 1) AS BIGINT) AS repeated_ids,
  CAST(coalesce(sum(CASE WHEN rows > 1 THEN rows END), 0) AS BIGINT) AS rows_with_repeated_id,
  CAST(count_if(variants > 1) AS BIGINT) AS changed_ids FROM i"""


def thematic_by_sector(spark: SparkSession, root: str) -> DataFrame:
    raw = Dataset(spark, root).raw
    rows = add_thematic_score(clean_labels(raw, ("sector_description",)))
    return reports.thematic_by_sector(rows)


THEMATIC_BY_SECTOR_SQL = f"""{q.WITH_LOADED},
t AS (SELECT {q.clean('sector_description')} AS sector_description, {q.thematic()} AS s, usd_disbursements_defl FROM loaded)
SELECT sector_description, CAST(count(*) AS BIGINT) AS grants, CAST(count(s) AS BIGINT) AS scored,
  CAST(sum(CAST(s AS DECIMAL(20,4))) AS DOUBLE) / nullif(count(s), 0) AS mean_score,
  {q.money_sum('usd_disbursements_defl')} AS funding FROM t GROUP BY sector_description"""


def commitment_delivery_by_donor(spark: SparkSession, root: str) -> DataFrame:
    raw = Dataset(spark, root).raw
    rows = raw.select(
        clean_label("organization_name").alias("organization_name"),
        num("usd_commitment_defl").alias("usd_commitment_defl"),
        "usd_disbursements_defl",
    ).withColumn("commitment_gap", F.col("usd_commitment_defl") - F.col("usd_disbursements_defl"))
    return reports.commitment_delivery_by_donor(rows)


COMMITMENT_DELIVERY_BY_DONOR_SQL = f"""{q.WITH_LOADED},
r AS (SELECT {q.clean('organization_name')} AS organization_name, {q.num('usd_commitment_defl')} AS cm,
  usd_disbursements_defl AS d FROM loaded),
s AS (SELECT organization_name, count(*) AS rows, sum(CAST(cm AS DECIMAL(24,6))) AS c, sum(CAST(d AS DECIMAL(24,6))) AS dd
  FROM r WHERE cm - d IS NOT NULL GROUP BY organization_name)
SELECT organization_name, CAST(rows AS BIGINT) AS rows, CAST(c AS DOUBLE) AS committed, CAST(dd AS DOUBLE) AS disbursed,
  CAST(c - dd AS DOUBLE) AS gap, CAST(dd AS DOUBLE) / nullif(CAST(c AS DOUBLE), 0) AS delivery_ratio FROM s"""


INVALID_CHECKS = ("year", "usd_commitment_defl", "expected_duration", "subsector", "Sector", "sdg_focus", "country")


def invalid_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per raw column: non-null values and those the cleaning rules turn into null."""
    ds = Dataset(spark, root)
    raw = add_assigned_goals(ds.raw, ds.lookups.subsector_goals, ds.lookups.sector_goals, source=None,
                             keep_routes=True)
    raw = add_country_iso3(raw.withColumn("_country", clean_label("country")), ds.lookups.country_codes,
                           country="_country", known="_known")
    raw = add_year_fields(raw)
    invalid = {
        "year": ~F.col("is_nda_aggregate") & F.col("year_clean").isNull(),
        "usd_commitment_defl": num("usd_commitment_defl").isNull(),
        "expected_duration": duration_expr("expected_duration").isNull(),
        "subsector": int_code("subsector").isNull(),
        "Sector": int_code("Sector").isNull(),
        "sdg_focus": (strip("sdg_focus") != "") & (F.size("parsed_goals") == 0),
        "country": F.col("country_iso3").isNull() & ~F.col("_known"),
    }
    checks = raw.select(
        *[F.col(c).isNotNull().alias(f"{c}__present") for c in INVALID_CHECKS],
        *[(F.col(c).isNotNull() & invalid[c]).alias(f"{c}__invalid") for c in INVALID_CHECKS],
    )
    return reports.invalid_value_counts(checks, INVALID_CHECKS)


_INVALID_SQL_RULES = {
    "year": f"NOT {q.is_aggregate('year')} AND {q.year_clean('year')} IS NULL",
    "usd_commitment_defl": f"{q.num('usd_commitment_defl')} IS NULL",
    "expected_duration": f"{q.duration('expected_duration')} IS NULL",
    "subsector": f"{q.int_code('subsector')} IS NULL",
    "Sector": f"{q.int_code('Sector')} IS NULL",
    "sdg_focus": f"{q.strip('sdg_focus')} <> '' AND len(parsed_goals) = 0",
    "country": "known IS NULL",
}
INVALID_VALUE_COUNTS_SQL = f"""{q.WITH_ROUTED},
keys AS (SELECT DISTINCT country AS k FROM country_codes),
r AS (SELECT a.*, keys.k AS known FROM assigned a LEFT JOIN keys ON keys.k = {q.clean('a.country')})
""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS non_null, "
    f"CAST(count_if({c} IS NOT NULL AND ({rule})) AS BIGINT) AS invalid, "
    f"count_if({c} IS NOT NULL AND ({rule})) / nullif(count(*), 0) AS invalid_share FROM r"
    for c, rule in _INVALID_SQL_RULES.items()
)

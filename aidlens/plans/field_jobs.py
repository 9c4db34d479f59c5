"""Per-row jobs: each returns one row per grant with one derived field.

These expose the individual cleaning and tagging rules as tables, keyed by
``row_id``, so each rule can be inspected on its own.  Each job has a
reference SQL text stating the same result independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidlens.functions import sqltext as q
from aidlens.operators.cleaning import (
    LABEL_COLUMNS,
    add_commitment_gap,
    add_commitment_value,
    add_duration_years,
    add_thematic_score,
    add_year_fields,
    clean_labels,
)
from aidlens.operators.enrich import add_country_iso3, unmatched_countries
from aidlens.operators.enrich import suggest_country_codes as code_suggestions
from aidlens.operators.index import eligible_rows
from aidlens.operators.tagging import add_assigned_goals, add_inferred_goals, add_parsed_goals
from aidlens.operators.tagging import suggest_goal_mappings as mapping_suggestions
from aidlens.plans.dataset import Dataset


def parse_commitments(spark: SparkSession, root: str) -> DataFrame:
    """Commitment text to a number; junk becomes null."""
    raw = Dataset(spark, root).raw
    return add_commitment_value(raw).select("row_id", "usd_commitment_defl", "usd_commitment_value")


PARSE_COMMITMENTS_SQL = f"""{q.WITH_LOADED}
SELECT row_id, usd_commitment_defl, {q.num('usd_commitment_defl')} AS usd_commitment_value FROM loaded"""


def duration_years(spark: SparkSession, root: str) -> DataFrame:
    """Free-text expected duration to whole years."""
    raw = Dataset(spark, root).raw
    return add_duration_years(raw).select("row_id", "expected_duration", "duration_years")


DURATION_YEARS_SQL = f"""{q.WITH_LOADED}
SELECT row_id, expected_duration, {q.duration('expected_duration')} AS duration_years FROM loaded"""


def year_fields(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate-row flag and numeric year."""
    raw = Dataset(spark, root).raw
    return add_year_fields(raw).select("row_id", "year", "is_nda_aggregate", "year_clean")


YEAR_FIELDS_SQL = f"""{q.WITH_LOADED}
SELECT row_id, year, {q.is_aggregate('year')} AS is_nda_aggregate, {q.year_clean('year')} AS year_clean FROM loaded"""


def clean_label_columns(spark: SparkSession, root: str) -> DataFrame:
    """The eight label columns stripped and normalised."""
    raw = Dataset(spark, root).raw
    return clean_labels(raw).select("row_id", *LABEL_COLUMNS)


CLEAN_LABELS_SQL = f"""{q.WITH_LOADED}
SELECT row_id, {', '.join(f'{q.clean(c)} AS {c}' for c in LABEL_COLUMNS)} FROM loaded"""


def thematic_score(spark: SparkSession, root: str) -> DataFrame:
    """Policy-marker intensity per grant."""
    raw = Dataset(spark, root).raw
    return add_thematic_score(raw).select("row_id", "thematic_score")


THEMATIC_SCORE_SQL = f"""{q.WITH_LOADED}
SELECT row_id, {q.thematic()} AS thematic_score FROM loaded"""


def commitment_gap(spark: SparkSession, root: str) -> DataFrame:
    """Commitment minus disbursement per grant."""
    raw = Dataset(spark, root).raw
    out = add_commitment_gap(add_commitment_value(raw), commitment="usd_commitment_value")
    return out.select("row_id", "usd_commitment_value", "usd_disbursements_defl", "commitment_gap")


COMMITMENT_GAP_SQL = f"""{q.WITH_LOADED}
SELECT row_id, {q.num('usd_commitment_defl')} AS usd_commitment_value, usd_disbursements_defl,
       {q.num('usd_commitment_defl')} - usd_disbursements_defl AS commitment_gap FROM loaded"""


def index_eligible_grants(spark: SparkSession, root: str) -> DataFrame:
    """Single-country, single-year grants that feed the index."""
    ds = Dataset(spark, root)
    return eligible_rows(ds.for_index).select(
        "row_id", "year_clean", "country", "sector_description", "usd_disbursements_defl"
    )


INDEX_ELIGIBLE_GRANTS_SQL = f"""{q.WITH_ELIGIBLE}
SELECT row_id, year_clean, country, sector_description, usd_disbursements_defl FROM elig"""


def country_iso3(spark: SparkSession, root: str) -> DataFrame:
    """ISO code per grant by exact lookup of the cleaned name."""
    ds = Dataset(spark, root)
    cleaned = clean_labels(ds.raw.select("row_id", "country"), ("country",))
    return add_country_iso3(cleaned, ds.lookups.country_codes).select("row_id", "country", "country_iso3")


COUNTRY_ISO3_SQL = f"""{q.WITH_LOADED},
cc AS (SELECT country AS cc_name, min(country_iso3) AS country_iso3 FROM country_codes GROUP BY country),
c AS (SELECT row_id, {q.clean('country')} AS country FROM loaded)
SELECT c.row_id, c.country, cc.country_iso3 FROM c LEFT JOIN cc ON cc.cc_name = c.country"""


def unmatched_country_names(spark: SparkSession, root: str) -> DataFrame:
    """Recipient names the country lookup does not know."""
    ds = Dataset(spark, root)
    cleaned = clean_labels(ds.raw.select("country"), ("country",))
    return unmatched_countries(cleaned, ds.lookups.country_codes)


UNMATCHED_COUNTRIES_SQL = f"""{q.WITH_LOADED},
c AS (SELECT DISTINCT {q.clean('country')} AS country FROM loaded)
SELECT country FROM c WHERE country IS NOT NULL AND NOT contains(country, ';')
  AND country NOT IN (SELECT country FROM country_codes WHERE country IS NOT NULL)
ORDER BY country"""


def suggest_country_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes for recipient names that only differ in spelling from a known one, with the funding at stake."""
    ds = Dataset(spark, root)
    cleaned = clean_labels(ds.raw.select("country", "usd_disbursements_defl"), ("country",))
    return code_suggestions(cleaned, ds.lookups.country_codes)


# Compares every name with every key, letter by letter.  Removing accents from Hangul and the like is not covered.
SUGGEST_COUNTRY_CODES_SQL = f"""{q.WITH_LOADED},
n AS (SELECT {q.clean('country')} AS country, {q.money_sum('usd_disbursements_defl')} AS funding, CAST(count(*) AS BIGINT) AS grants
  FROM loaded GROUP BY 1),
u AS (SELECT *, string_split(lower(strip_accents(country)), '') AS f FROM n WHERE country IS NOT NULL AND NOT contains(country, ';')
  AND country NOT IN (SELECT country FROM country_codes WHERE country IS NOT NULL)),
k AS (SELECT country_iso3 AS code, string_split(lower(strip_accents(country)), '') AS f FROM country_codes WHERE country_iso3 IS NOT NULL),
m AS (SELECT country, count(DISTINCT code) AS candidates, min(code) AS code FROM u JOIN k ON len(u.f) = len(k.f)
  AND len(list_filter(list_zip(u.f, k.f), lambda p: p[1] <> p[2] AND p[1] <> '?' AND p[2] <> '?')) = 0 GROUP BY country)
SELECT country, coalesce(candidates, 0) AS candidates, CASE WHEN candidates = 1 THEN code END AS suggested_iso3, funding, grants
FROM u LEFT JOIN m USING (country)"""



def parse_goals(spark: SparkSession, root: str) -> DataFrame:
    """Stated targets to a sorted set of goal numbers."""
    raw = Dataset(spark, root).raw
    return add_parsed_goals(raw).select("row_id", "sdg_focus", "parsed_goals")


PARSE_GOALS_SQL = f"""{q.WITH_LOADED}
SELECT row_id, sdg_focus, {q.parsed_goals('sdg_focus')} AS parsed_goals FROM loaded"""


def infer_goals(spark: SparkSession, root: str) -> DataFrame:
    """Goals inferred from purpose codes, whatever the stated targets."""
    ds = Dataset(spark, root)
    out = add_inferred_goals(ds.raw, ds.lookups.subsector_goals, ds.lookups.sector_goals)
    return out.select("row_id", "subsector", "Sector", "inferred_goals")


INFER_GOALS_SQL = f"""{q.WITH_ROUTED}
SELECT row_id, subsector, Sector, inferred_goals FROM routed"""


def assign_goals(spark: SparkSession, root: str) -> DataFrame:
    """Each grant's goal set and the route that gave it."""
    ds = Dataset(spark, root)
    out = add_assigned_goals(ds.raw, ds.lookups.subsector_goals, ds.lookups.sector_goals)
    return out.select("row_id", "goals", "goal_source")


ASSIGN_GOALS_SQL = f"""{q.WITH_ROUTED}
SELECT row_id, goals, CASE WHEN len(goals) = 0 THEN 'none' WHEN stated THEN 'parsed' ELSE 'inferred' END AS goal_source
FROM assigned"""


def suggest_goal_mappings(spark: SparkSession, root: str, min_share: float = 0.25) -> DataFrame:
    """Goals for purpose codes, proposed from the grants that state their targets."""
    ds = Dataset(spark, root)
    return mapping_suggestions(ds.raw, ds.lookups.subsector_goals, min_share)


SUGGEST_GOAL_MAPPINGS_SQL = f"""{q.WITH_ROUTED},
r AS (SELECT {q.int_code('subsector')} AS code, * FROM routed WHERE code BETWEEN 10000 AND 99999),
c AS (SELECT code, count_if(len(parsed_goals) > 0) AS stating, count_if(NOT stated) AS waiting,
  coalesce({q.money_sum('CASE WHEN NOT stated THEN usd_disbursements_defl END')}, 0) AS funding FROM r GROUP BY code),
g AS (SELECT code, goal, count(*) AS n FROM (SELECT code, unnest(parsed_goals) AS goal FROM r) GROUP BY code, goal
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, goal) <= 3),
s AS (SELECT code, list(goal ORDER BY goal) AS goals FROM g JOIN c USING (code) WHERE n >= 0.25 * stating GROUP BY code)
SELECT c.code AS subsector_code, list_sort(sub.goals) AS mapped_goals, stating AS stating_grants, coalesce(s.goals, []) AS suggested_goals,
  waiting AS waiting_grants, funding AS waiting_funding FROM c LEFT JOIN s USING (code) LEFT JOIN sub ON sub.code = c.code"""

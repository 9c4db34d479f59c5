"""Dashboard and donor jobs over the main table, with reference SQL for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidlens.functions import sqltext as q
from aidlens.operators import dashboard, donors
from aidlens.operators.cleaning import clean_labels
from aidlens.operators.medians import unusual_amounts as far_from_median
from aidlens.operators.similarity import similar_donors as most_alike
from aidlens.plans.dataset import Dataset
from aidlens.plans.stage_jobs import dashboard_main
from aidlens.session import shared_dir
from aidlens.sources.store import TableStore

# Default view of the sliced dashboard: the two most recent grant years.
DEFAULT_SLICE_YEARS = (2022, 2023)

_M = q.WITH_MAIN
_FUND = f"{q.money_sum('usd_disbursements_defl')} AS funding, CAST(count(*) AS BIGINT) AS grants"
_TS = "NOT is_nda_aggregate AND year_clean IS NOT NULL"


def slice_grants(spark: SparkSession, root: str, years=DEFAULT_SLICE_YEARS, regions=None, sectors=None,
                 donors_=None) -> DataFrame:
    """The published main table's rows under the dashboard's filters."""
    main = dashboard_main(Dataset(spark, root))
    return dashboard.slice_grants(main, years, regions, sectors, donors_)


SLICE_GRANTS_SQL = f"""{_M}
SELECT {q.MAIN_COLUMNS} FROM main_g WHERE year_clean IN (2022, 2023)"""


def funding_kpis(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.funding_kpis(Dataset(spark, root).main)


_KPI_SELECT = (f"SELECT {q.money_sum('usd_disbursements_defl')} AS funding, CAST(count(*) AS BIGINT) AS grants, "
               "CAST(count(DISTINCT country_iso3) AS BIGINT) AS countries, "
               "CAST(count(DISTINCT organization_name) AS BIGINT) AS donors, "
               "min(year_clean) AS first_year, max(year_clean) AS last_year FROM main_g")
FUNDING_KPIS_SQL = f"""{_M}
{_KPI_SELECT}"""


def kpis_for_slice(spark: SparkSession, root: str, years=DEFAULT_SLICE_YEARS, regions=None, sectors=None,
                   donors_=None) -> DataFrame:
    main = dashboard_main(Dataset(spark, root))
    return dashboard.funding_kpis(dashboard.slice_grants(main, years, regions, sectors, donors_))


KPIS_FOR_SLICE_SQL = f"""{_M}
{_KPI_SELECT} WHERE year_clean IN (2022, 2023)"""


def filter_cube(spark: SparkSession, root: str) -> DataFrame:
    """Publish the headline figures for every choice of the dashboard's filters."""
    store = TableStore(spark, f"{shared_dir(spark)}/aidlens/filter_cube")
    published = store.publish({"cube": dashboard.filter_cube(Dataset(spark, root).main)}, count_rows=False)
    return store.read("cube", version=published.version)


_CUBE_FILTERS = ", ".join(dashboard.FILTERS)
FILTER_CUBE_SQL = f"""{_M},
t AS (SELECT {_CUBE_FILTERS}, {', '.join(f'grouping({c}) AS off_{c}' for c in dashboard.FILTERS)}, {_FUND},
  CAST(count(DISTINCT country_iso3) AS BIGINT) AS countries, CAST(count(DISTINCT donor) AS BIGINT) AS donors,
  min(yc) AS first_year, max(yc) AS last_year
  FROM (SELECT *, organization_name AS donor, year_clean AS yc FROM main_g) GROUP BY CUBE ({_CUBE_FILTERS}))
SELECT * EXCLUDE ({', '.join(f'off_{c}' for c in dashboard.FILTERS)}) FROM t
WHERE {' AND '.join(f'(off_{c} = 1 OR {c} IS NOT NULL)' for c in dashboard.FILTERS)}"""


def funding_by_country(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.funding_by_country(Dataset(spark, root).main)


FUNDING_BY_COUNTRY_SQL = f"""{_M}
SELECT country_iso3, {_FUND} FROM main_g WHERE country_iso3 IS NOT NULL GROUP BY country_iso3"""


def sector_trend(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.sector_trend(Dataset(spark, root).main)


SECTOR_TREND_SQL = f"""{_M}
SELECT year_clean, sector_description, {_FUND} FROM main_g WHERE {_TS} GROUP BY year_clean, sector_description"""


def top_donors(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return dashboard.top_donors(Dataset(spark, root).main, n)


TOP_DONORS_SQL = f"""{_M},
t AS (SELECT organization_name, sum(CAST(usd_disbursements_defl AS DECIMAL(24,6))) AS f, CAST(count(*) AS BIGINT) AS grants
  FROM main_g WHERE organization_name IS NOT NULL GROUP BY organization_name)
SELECT CAST(row_number() OVER (ORDER BY f DESC, organization_name) AS INTEGER) AS rank, organization_name,
  CAST(f AS DOUBLE) AS funding, grants FROM t ORDER BY f DESC, organization_name LIMIT 10"""


def annotated_timeline(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    return dashboard.annotated_timeline(ds.main, ds.lookups.timeline_events)


ANNOTATED_TIMELINE_SQL = f"""{_M},
y AS (SELECT year_clean AS year, {_FUND} FROM main_g WHERE {_TS} GROUP BY year_clean)
SELECT coalesce(y.year, e.year) AS year, y.funding, CAST(coalesce(y.grants, 0) AS BIGINT) AS grants,
  e.event_label, e.event_category
FROM y FULL OUTER JOIN timeline_events e ON e.year = y.year"""


def country_goal_funding(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.country_goal_funding(Dataset(spark, root).main)


_LONG = "lg AS (SELECT *, unnest(goals) AS sdg_goal FROM main_g)"
COUNTRY_GOAL_FUNDING_SQL = f"""{_M}, {_LONG}
SELECT country_iso3, sdg_goal, {_FUND} FROM lg WHERE country_iso3 IS NOT NULL GROUP BY country_iso3, sdg_goal"""


def sector_year_growth(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.sector_year_growth(Dataset(spark, root).main)


SECTOR_YEAR_GROWTH_SQL = f"""{_M},
c AS (SELECT sector_description, year_clean, {q.money_sum('usd_disbursements_defl')} AS funding
  FROM main_g WHERE {_TS} GROUP BY sector_description, year_clean)
SELECT c.sector_description, c.year_clean, c.funding, p.funding AS prev_funding,
  CASE WHEN p.funding <> 0 THEN (c.funding - p.funding) / p.funding END AS growth
FROM c LEFT JOIN c p ON p.sector_description IS NOT DISTINCT FROM c.sector_description AND p.year_clean = c.year_clean - 1"""


def unmapped_funding(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    return dashboard.unmapped_funding(ds.main, ds.lookups.country_codes)


UNMAPPED_FUNDING_SQL = f"""{_M}
SELECT country, bool_or(known_label) AS known_label, {_FUND} FROM main_g WHERE country_iso3 IS NULL GROUP BY country"""


def goal_funding(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    return dashboard.goal_funding(ds.main, ds.lookups.goal_names)


GOAL_FUNDING_SQL = f"""{q.WITH_ROUTED},
per AS (SELECT g, {q.money_sum('usd_disbursements_defl')} AS f, count(*) AS n
  FROM (SELECT unnest(goals) AS g, usd_disbursements_defl FROM assigned) GROUP BY g)
SELECT gn.goal_id AS sdg_goal, gn.goal_name AS sdg_goal_name, coalesce(per.f, 0.0) AS funding,
  CAST(coalesce(per.n, 0) AS BIGINT) AS grant_count FROM goal_names gn LEFT JOIN per ON per.g = gn.goal_id"""


def goal_funding_by_sector(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.goal_funding_by(Dataset(spark, root).main, "sector_description")


_GFB = f"{q.money_sum('usd_disbursements_defl')} AS funding, CAST(count(*) AS BIGINT) AS grant_count"
GOAL_FUNDING_BY_SECTOR_SQL = f"""{_M}, {_LONG}
SELECT sdg_goal, sector_description, {_GFB} FROM lg GROUP BY sdg_goal, sector_description"""


def goal_funding_by_region(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.goal_funding_by(Dataset(spark, root).main, "region_macro")


GOAL_FUNDING_BY_REGION_SQL = f"""{_M}, {_LONG}
SELECT sdg_goal, region_macro, {_GFB} FROM lg GROUP BY sdg_goal, region_macro"""


def goal_sector_matrix(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.goal_sector_matrix(Dataset(spark, root).main)


GOAL_SECTOR_MATRIX_SQL = f"""{_M}, {_LONG}
SELECT sector_description, """ + ", ".join(
    f"CAST(sum(CASE WHEN sdg_goal = {i} THEN CAST(usd_disbursements_defl AS DECIMAL(24,6)) END) AS DOUBLE) AS goal_{i}"
    for i in range(1, 18)
) + " FROM lg GROUP BY sector_description"


def goal_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.goal_cooccurrence(Dataset(spark, root).main)


GOAL_COOCCURRENCE_SQL = f"""{q.WITH_ROUTED},
s AS (SELECT row_number() OVER () AS rid, usd_disbursements_defl AS amt, goals FROM assigned),
e AS (SELECT rid, amt, unnest(goals) AS g FROM s),
p AS (SELECT a.g AS goal_a, b.g AS goal_b, a.amt FROM e a JOIN e b ON a.rid = b.rid AND a.g < b.g)
SELECT goal_a, goal_b, CAST(count(*) AS BIGINT) AS grant_count, {q.money_sum('amt')} AS funding
FROM p GROUP BY goal_a, goal_b"""


# Donor views ---------------------------------------------------------------

def donor_profiles(spark: SparkSession, root: str) -> DataFrame:
    return donors.donor_profiles(Dataset(spark, root).main)


_PROFILE = f"""SELECT organization_name, {_FUND},
  CAST(count(DISTINCT country_iso3) AS BIGINT) AS countries, CAST(count(DISTINCT sector_description) AS BIGINT) AS sectors,
  min(year_clean) AS first_year, max(year_clean) AS last_year, CAST(count(DISTINCT year_clean) AS BIGINT) AS active_years
FROM main_g WHERE organization_name IS NOT NULL"""
DONOR_PROFILES_SQL = f"""{_M}
{_PROFILE} GROUP BY organization_name"""

# Default text of the donor search box.
DEFAULT_DONOR_SEARCH = "trust"


def donor_search(spark: SparkSession, root: str, search: str = DEFAULT_DONOR_SEARCH) -> DataFrame:
    return donors.donor_search(Dataset(spark, root).main, search)


DONOR_SEARCH_SQL = f"""{_M}
{_PROFILE} AND contains(lower(organization_name), 'trust') GROUP BY organization_name"""


def donor_sector_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return donors.donor_sector_breakdown(Dataset(spark, root).main)


DONOR_SECTOR_BREAKDOWN_SQL = f"""{_M},
c AS (SELECT organization_name, sector_description, sum(CAST(usd_disbursements_defl AS DECIMAL(24,6))) AS f,
  CAST(count(*) AS BIGINT) AS grants FROM main_g WHERE organization_name IS NOT NULL GROUP BY ALL),
t AS (SELECT organization_name, sum(f) AS tot FROM c GROUP BY ALL)
SELECT organization_name, sector_description, CAST(f AS DOUBLE) AS funding, grants,
  CAST(f AS DOUBLE) / nullif(CAST(tot AS DOUBLE), 0) AS share FROM c JOIN t USING (organization_name)"""


def donor_year_trend(spark: SparkSession, root: str) -> DataFrame:
    return donors.donor_year_trend(Dataset(spark, root).main)


DONOR_YEAR_TREND_SQL = f"""{_M}
SELECT organization_name, year_clean, {_FUND} FROM main_g WHERE {_TS} AND organization_name IS NOT NULL
GROUP BY organization_name, year_clean"""


def donor_flows(spark: SparkSession, root: str) -> DataFrame:
    return donors.donor_flows(Dataset(spark, root).main)


DONOR_FLOWS_SQL = f"""{_M}
SELECT organization_name, Donor_country, country, {_FUND} FROM main_g
WHERE organization_name IS NOT NULL AND country IS NOT NULL GROUP BY organization_name, Donor_country, country"""


def donor_goal_alignment(spark: SparkSession, root: str) -> DataFrame:
    return donors.donor_goal_alignment(Dataset(spark, root).main)


DONOR_GOAL_ALIGNMENT_SQL = f"""{_M}, {_LONG},
t AS (SELECT organization_name, sum(CAST(usd_disbursements_defl AS DECIMAL(24,6))) AS tot FROM main_g
  WHERE organization_name IS NOT NULL GROUP BY ALL),
c AS (SELECT organization_name, sdg_goal, sum(CAST(usd_disbursements_defl AS DECIMAL(24,6))) AS f,
  CAST(count(*) AS BIGINT) AS grants FROM lg WHERE organization_name IS NOT NULL GROUP BY ALL)
SELECT organization_name, sdg_goal, CAST(f AS DOUBLE) AS funding, grants,
  CAST(f AS DOUBLE) / nullif(CAST(tot AS DOUBLE), 0) AS share FROM c JOIN t USING (organization_name)"""


def donor_concentration_by_country(spark: SparkSession, root: str) -> DataFrame:
    return donors.donor_concentration_by_country(Dataset(spark, root).main)


DONOR_CONCENTRATION_BY_COUNTRY_SQL = f"""{_M},
c AS (SELECT country_iso3, organization_name, CAST(sum(CAST(usd_disbursements_defl AS DECIMAL(24,6))) AS DECIMAL(18,6)) AS f
  FROM main_g WHERE country_iso3 IS NOT NULL AND organization_name IS NOT NULL GROUP BY ALL),
p AS (SELECT country_iso3, CAST(count(*) AS BIGINT) AS donors, sum(f) AS tot, sum(f * f) AS sq,
  arg_min(organization_name, (-f, organization_name)) AS top_donor, max(f) AS top FROM c GROUP BY country_iso3)
SELECT country_iso3, donors, CAST(tot AS DOUBLE) AS funding,
  CASE WHEN tot > 0 THEN CAST(sq AS DOUBLE) / (CAST(tot AS DOUBLE) * CAST(tot AS DOUBLE)) END AS hhi,
  top_donor, CASE WHEN tot > 0 THEN CAST(top AS DOUBLE) / CAST(tot AS DOUBLE) END AS top_share FROM p"""


def donor_country_funding(spark: SparkSession, root: str) -> DataFrame:
    return donors.donor_country_funding(Dataset(spark, root).main)


DONOR_COUNTRY_FUNDING_SQL = f"""{_M}
SELECT Donor_country, region_macro, CAST(count(DISTINCT organization_name) AS BIGINT) AS donors, {_FUND}
FROM main_g GROUP BY Donor_country, region_macro"""


def donor_retention(spark: SparkSession, root: str) -> DataFrame:
    """Donors active each year and the share of them that fund again the next year."""
    return donors.donor_retention(Dataset(spark, root).main)


DONOR_RETENTION_SQL = f"""{_M},
a AS (SELECT DISTINCT organization_name, year_clean FROM main_g WHERE {_TS} AND organization_name IS NOT NULL)
SELECT a.year_clean, CAST(count(*) AS BIGINT) AS donors,
  CASE WHEN a.year_clean < (SELECT max(year_clean) FROM a) THEN CAST(count(b.organization_name) AS BIGINT) END AS retained,
  CASE WHEN a.year_clean < (SELECT max(year_clean) FROM a) THEN count(b.organization_name) / count(*) END AS retention_rate
FROM a LEFT JOIN a b ON b.organization_name = a.organization_name AND b.year_clean = a.year_clean + 1
GROUP BY a.year_clean"""


def similar_donors(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Candidates for co-funding: the donors whose portfolios are most alike."""
    return most_alike(Dataset(spark, root).main, n)


SIMILAR_DONORS_SQL = f"""{_M},
c AS (SELECT organization_name AS o, country_iso3 AS i, sector_description AS s, {q.money_sum('usd_disbursements_defl')} AS f
  FROM main_g WHERE o IS NOT NULL AND i IS NOT NULL AND s IS NOT NULL GROUP BY ALL),
l AS (SELECT o, sqrt(sum(f * f)) AS len FROM c GROUP BY o),
p AS (SELECT a.o, b.o AS peer, sum(a.f * b.f) AS dot FROM c a JOIN c b ON a.i = b.i AND a.s = b.s AND a.o <> b.o GROUP BY ALL),
t AS (SELECT p.o, peer, round(least(dot / (a.len * b.len), 1), 6) AS similarity
  FROM p JOIN l a ON a.o = p.o JOIN l b ON b.o = peer WHERE a.len > 0 AND b.len > 0)
SELECT o AS organization_name, CAST(row_number() OVER w AS INTEGER) AS peer_rank, peer AS peer_name, similarity
FROM t WHERE similarity > 0 WINDOW w AS (PARTITION BY o ORDER BY similarity DESC, peer) QUALIFY peer_rank <= 5"""


def unusual_amounts(spark: SparkSession, root: str, factor: float = 100.0) -> DataFrame:
    """Grants far out of line with their donor's usual amount, often reported in the wrong unit."""
    grants = Dataset(spark, root).raw.select("row_id", "organization_name", "usd_disbursements_defl")
    return far_from_median(clean_labels(grants, ("organization_name",)), factor)


UNUSUAL_AMOUNTS_SQL = f"""{q.WITH_LOADED},
c AS (SELECT row_id, {q.clean('organization_name')} AS organization_name, usd_disbursements_defl FROM loaded
  WHERE usd_disbursements_defl > 0),
m AS (SELECT *, median(usd_disbursements_defl) OVER (PARTITION BY organization_name) AS donor_median FROM c)
SELECT *, usd_disbursements_defl / donor_median AS ratio FROM m WHERE ratio >= 100 OR ratio <= 1 / 100"""

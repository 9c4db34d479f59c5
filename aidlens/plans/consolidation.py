"""The stored table of current grants, kept up to date delivery by delivery.

The store holds three tables, always published together:

``current``       one row per ``row_id``: its latest report and ``versions``, the number of differing reports
``seen``          fingerprints of all reports merged so far, which make a repeated merge harmless
``unidentified``  rows that arrived without ``row_id`` and so can't be matched
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidlens.functions import sqltext as q
from aidlens.operators import consolidate
from aidlens.operators.consolidate import FINGERPRINT, changed_grants, distinct_reports, latest_reports, merge_reports
from aidlens.operators.reports import row_fingerprint
from aidlens.operators.search import search_grants as search
from aidlens.plans.dataset import Dataset
from aidlens.session import run_folder
from aidlens.sources.grants import GRANT_COLUMNS, GRANTS_SCHEMA
from aidlens.sources.store import TableStore, stored

CURRENT, SEEN, UNIDENTIFIED = "current", "seen", "unidentified"

CURRENT_SCHEMA = T.StructType(GRANTS_SCHEMA.fields + [T.StructField("versions", T.LongType())])
SEEN_SCHEMA = T.StructType([
    T.StructField("row_id", T.StringType()), T.StructField("_fp64", T.LongType()),
    T.StructField("_fp32", T.IntegerType()), T.StructField("_nulls", T.LongType())])
SCHEMAS = {CURRENT: CURRENT_SCHEMA, SEEN: SEEN_SCHEMA, UNIDENTIFIED: GRANTS_SCHEMA}


def _null_safe_anti(left: DataFrame, right: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return left.alias("l").join(right.alias("r"), [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys], "left_anti")


def merge_delivery(store: TableStore, delivery: DataFrame) -> DataFrame:
    """Merge loaded grants into the store and return the new current table.

    Deliveries may come in any order and more than once: an older report never
    replaces a newer one, and merging rows again changes nothing.

    Only grants with a report that the store hasn't seen are compared again.  Their
    identifiers are written first, so Spark knows how few they are and can broadcast
    them: the rest of the current table is then copied without being shuffled.
    """
    version = store.current_version()
    before = {name: store.read(name, schema, version=version) if version else store.spark.createDataFrame([], schema)
              for name, schema in SCHEMAS.items()}
    delivery = delivery.select(*GRANT_COLUMNS)

    fresh = stored(_null_safe_anti(distinct_reports(delivery), before[SEEN], ("row_id", *FINGERPRINT)), "fresh-reports")
    changed = stored(changed_grants(fresh), "changed-grants")

    nameless = delivery.where(F.col("row_id").isNull()).unionByName(before[UNIDENTIFIED])
    nameless = nameless.withColumns(dict(zip(FINGERPRINT, row_fingerprint(GRANT_COLUMNS)))).dropDuplicates(list(FINGERPRINT))
    published = store.publish({
        CURRENT: merge_reports(before[CURRENT], delivery, changed),
        SEEN: before[SEEN].unionByName(fresh.select(*SEEN_SCHEMA.names)),
        UNIDENTIFIED: nameless.select(*GRANT_COLUMNS),
    }, count_rows=False)
    return store.read(CURRENT, CURRENT_SCHEMA, version=published.version)


def consolidate_grants(spark: SparkSession, root: str) -> DataFrame:
    """A new current table from all deliveries in the dataset folder."""
    return merge_delivery(TableStore(spark, run_folder(spark, "current_grants")), Dataset(spark, root).raw)


_RANK = "reported_at DESC NULLS LAST, " + ", ".join(f"{c} DESC NULLS LAST" for c in GRANT_COLUMNS)
CONSOLIDATE_GRANTS_SQL = f"""{q.WITH_LOADED},
d AS (SELECT DISTINCT * FROM loaded WHERE row_id IS NOT NULL)
SELECT *, CAST(count(*) OVER (PARTITION BY row_id) AS BIGINT) AS versions FROM d
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY {_RANK}) = 1"""


def funding_vintages(spark: SparkSession, root: str) -> DataFrame:
    """How each year's funding total grew and was revised as deliveries came in."""
    return consolidate.funding_vintages(Dataset(spark, root).raw)


FUNDING_VINTAGES_SQL = f"""{q.WITH_LOADED},
r AS (SELECT *, strftime(reported_at, '%Y-%m') AS m FROM loaded),
months AS (SELECT DISTINCT m AS as_of_month FROM r),
known AS (SELECT as_of_month, {q.year_clean('year')} AS year_clean, {q.is_aggregate('year')} AS agg, usd_disbursements_defl
  FROM r JOIN months ON m <= as_of_month WHERE row_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY as_of_month, row_id ORDER BY {_RANK}) = 1),
t AS (SELECT year_clean, as_of_month, {q.money_sum('usd_disbursements_defl')} AS funding, CAST(count(*) AS BIGINT) AS grants
  FROM known WHERE NOT agg AND year_clean IS NOT NULL GROUP BY ALL),
y AS (SELECT year_clean, min(as_of_month) AS first_month FROM t GROUP BY year_clean),
f AS (SELECT year_clean, as_of_month, coalesce(funding, 0) AS funding, coalesce(grants, 0) AS grants
  FROM y JOIN months ON as_of_month >= first_month LEFT JOIN t USING (year_clean, as_of_month))
SELECT *, funding / nullif(max_by(funding, as_of_month) OVER (PARTITION BY year_clean), 0) AS known_share FROM f"""


def grant_revisions(spark: SparkSession, root: str) -> DataFrame:
    """What donors changed in each re-report of a grant, column by column."""
    return consolidate.grant_revisions(Dataset(spark, root).raw)


def _revision_sql(column: T.StructField) -> str:
    name = column.name
    kinds = ("{0}", "NULL::DOUBLE") if isinstance(column.dataType, T.StringType) else ("NULL::VARCHAR", "{0}")
    values = ", ".join(kind.format(f"{side}.{name}") for kind in kinds for side in ("o", "n"))
    return f"""SELECT n.row_id, n.reported_at, '{name}' AS column_name, {values} FROM v n JOIN v o
  ON o.row_id = n.row_id AND o.place = n.place - 1 WHERE o.{name} IS DISTINCT FROM n.{name}"""


_COMPARED = [f for f in GRANTS_SCHEMA.fields if f.name not in ("row_id", "reporting_batch", "reported_at")]
GRANT_REVISIONS_SQL = f"""{q.WITH_LOADED},
one AS (SELECT * FROM loaded WHERE row_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY row_id, reported_at ORDER BY {_RANK}) = 1),
v AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY reported_at) AS place FROM one)
{" UNION ALL ".join(map(_revision_sql, _COMPARED))}"""


def search_grants(spark: SparkSession, root: str, query: str = "water clinics", n: int = 20) -> DataFrame:
    """The current grants whose title and description best match a few words."""
    return search(latest_reports(Dataset(spark, root).raw), query, n)


# Finds "water clinics".  Accents are removed by strip_accents, which covers Latin letters.
SEARCH_GRANTS_SQL = f"""{CONSOLIDATE_GRANTS_SQL.replace("SELECT *, CAST", ", c AS (SELECT *, CAST")}),
w AS (SELECT row_id, grant_title, regexp_extract_all(lower(strip_accents(concat(grant_title, ' ', grant_description))), '[\\p{{L}}\\p{{Nd}}]+') AS words FROM c),
t AS (SELECT *, len(words) AS len, len(list_filter(words, lambda x: x = 'water')) AS a, len(list_filter(words, lambda x: x = 'clinics')) AS b FROM w),
g AS (SELECT count(*) AS n, avg(len) AS mean, count_if(a > 0) AS da, count_if(b > 0) AS db FROM t),
s AS (SELECT row_id, grant_title, round(ln(1 + (n - da + 0.5) / (da + 0.5)) * 2.2 * a / (a + 1.2 * (0.25 + 0.75 * len / mean))
  + ln(1 + (n - db + 0.5) / (db + 0.5)) * 2.2 * b / (b + 1.2 * (0.25 + 0.75 * len / mean)), 6) AS score FROM t, g WHERE a + b > 0)
SELECT CAST(row_number() OVER (ORDER BY score DESC, row_id) AS INTEGER) AS rank, row_id, grant_title, score FROM s QUALIFY rank <= 20"""

"""The pipeline stages as publishing jobs, and the refresh entry point.

Each job writes its table(s) through a :class:`TableStore`, so earlier output
is replaced all at once, and returns what it wrote, read back.  The reports
on a stage are made from the table as written and published with it, in the
same version.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidlens.functions import sqltext as q
from aidlens.functions.parsing import goals_from_flags
from aidlens.operators import reports
from aidlens.operators.cleaning import LABEL_COLUMNS
from aidlens.operators.enrich import unmatched_countries
from aidlens.operators.index import adequacy_index as index_of
from aidlens.operators.index import highest_burden, index_summary
from aidlens.plans import stages
from aidlens.plans.dataset import Dataset
from aidlens.session import run_folder, shared_dir
from aidlens.sources.extracts import CSV_OPTIONS, read_csv_extract, write_csv_extract
from aidlens.sources.grants import load_grants
from aidlens.sources.store import TableStore, stored

MAIN_COLUMNS = tuple(c.strip() for c in q.MAIN_COLUMNS.split(","))
TAGGED_TABLE, MAIN_TABLE, LONG_TABLE, INDEX_TABLE, TIMELINE_TABLE = "tagged", "main", "goal_long", "index", "timeline"
INPUTS_TABLE = "inputs"


def default_store(spark: SparkSession, job: str) -> TableStore:
    """The job's store under the cluster's shared folder."""
    return TableStore(spark, f"{shared_dir(spark)}/aidlens/{job}")


def read_all(store: TableStore, version: str, *tables: str) -> list[DataFrame]:
    return [store.read(t, version=version) for t in tables]


def load_grants_job(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Raw grants in the declared 32 columns (see :func:`load_grants`)."""
    return load_grants(spark, f"{root.rstrip('/')}/grants.{fmt}", fmt)


# Stage one -------------------------------------------------------------------

@dataclass(frozen=True)
class TaggingRun:
    tagged: DataFrame
    coverage: DataFrame
    distribution: DataFrame


def run_tagging(ds: Dataset, store: TableStore) -> TaggingRun:
    """Publish the tagged table with the reports on its goals."""

    def report(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
        with_goals = written[TAGGED_TABLE].withColumn("goals", goals_from_flags())
        # Without stated targets the assigned set is the inferred one.
        routed = with_goals.withColumn(
            "inferred_goals",
            F.when(F.col("sdg_focus").isNull(), F.col("goals")).otherwise(F.array().cast("array<int>")),
        )
        return {
            "coverage": reports.goal_coverage(routed),
            "distribution": reports.goal_distribution(with_goals, ds.lookups.goal_names),
        }

    published = store.publish({TAGGED_TABLE: stages.tag(ds.raw, ds.lookups)}, count_rows=False, reports=report)
    return TaggingRun(*read_all(store, published.version, TAGGED_TABLE, "coverage", "distribution"))


def tag_grants(spark: SparkSession, root: str) -> DataFrame:
    """Stage one: the raw grants with seventeen goal flags, as written."""
    return run_tagging(Dataset(spark, root), default_store(spark, "tag_grants")).tagged


TAG_GRANTS_SQL = f"""{q.WITH_TAGGED}
SELECT * EXCLUDE (goals) FROM tagged"""


# Stage two -------------------------------------------------------------------

@dataclass(frozen=True)
class CleaningRun:
    main: DataFrame
    completeness: DataFrame
    years: DataFrame
    labels: DataFrame
    durations: DataFrame


def run_cleaning(tagged: DataFrame, store: TableStore) -> CleaningRun:
    """Publish the first main table, made from the tagged one, with its reports."""

    def report(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
        main = written[MAIN_TABLE]
        return {
            "completeness": reports.column_completeness(
                main, ["usd_commitment_defl", "usd_disbursements_defl", "duration_years"]),
            "years": reports.year_summary(main),
            "labels": reports.label_cardinality(tagged, LABEL_COLUMNS),
            "durations": reports.duration_histogram(main),
        }

    published = store.publish({MAIN_TABLE: stages.clean(tagged)}, count_rows=False, reports=report)
    return CleaningRun(*read_all(store, published.version, MAIN_TABLE, "completeness", "years", "labels", "durations"))


def clean_grants(spark: SparkSession, root: str) -> DataFrame:
    """Stage two: the tagged grants cleaned into the first main table, as written."""
    ds = Dataset(spark, root)
    tagged = run_tagging(ds, default_store(spark, "tag_grants")).tagged
    return run_cleaning(tagged, default_store(spark, "clean_grants")).main


CLEAN_GRANTS_SQL = f"""{q.WITH_MAIN}
SELECT * EXCLUDE (goals, _row_id, country_iso3, thematic_score, commitment_gap, known_label) FROM main_g"""


# Stage three -----------------------------------------------------------------

@dataclass(frozen=True)
class EnrichmentRun:
    main: DataFrame
    timeline: DataFrame
    unmatched: DataFrame
    iso: DataFrame
    thematic: DataFrame
    gaps: DataFrame


def run_enrichment(cleaned: DataFrame, ds: Dataset, store: TableStore) -> EnrichmentRun:
    """Publish the enriched main table (a new version, never over its input), the timeline and the reports."""

    def report(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
        main = written[MAIN_TABLE]
        return {
            "unmatched": unmatched_countries(main, ds.lookups.country_codes),
            "iso": reports.iso_coverage(main),
            "thematic": reports.thematic_summary(main),
            "gaps": reports.gap_summary(main),
        }

    enriched = stages.enrich(cleaned, ds.lookups).select(*MAIN_COLUMNS)
    published = store.publish({MAIN_TABLE: enriched, TIMELINE_TABLE: ds.lookups.timeline_events}, count_rows=False, reports=report)
    return EnrichmentRun(*read_all(store, published.version, MAIN_TABLE, TIMELINE_TABLE, "unmatched", "iso", "thematic", "gaps"))


def enrich_grants(spark: SparkSession, root: str) -> DataFrame:
    """Stage three: the 50-column main table, as written."""
    ds = Dataset(spark, root)
    return run_enrichment(stages.clean(stages.tag(ds.raw, ds.lookups)), ds, default_store(spark, "enrich_grants")).main


ENRICH_GRANTS_SQL = f"""{q.WITH_MAIN}
SELECT {q.MAIN_COLUMNS} FROM main_g"""


# Goal long table ---------------------------------------------------------------

def goal_long_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per grant and goal.  The table is written in goal, macro-region order; reading it keeps no order."""
    ds = Dataset(spark, root)
    store = default_store(spark, "goal_long_table")
    published = store.publish(
        {LONG_TABLE: stages.sorted_goal_long(stages.goal_long(ds.tagged, ds.lookups.goal_names))}, count_rows=False)
    return store.read(LONG_TABLE, version=published.version)


GOAL_LONG_TABLE_SQL = f"""{q.WITH_ROUTED},
lg AS (SELECT unnest(goals) AS sdg_goal, * FROM assigned)
SELECT lg.sdg_goal, gn.goal_name AS sdg_goal_name, row_id, {q.year_clean('year')} AS year_clean,
  {q.is_aggregate('year')} AS is_nda_aggregate, {', '.join(f'{q.clean(c)} AS {c}' for c in stages.LONG_LABELS)},
  usd_disbursements_defl, type_of_flow
FROM lg LEFT JOIN goal_names gn ON gn.goal_id = lg.sdg_goal
ORDER BY lg.sdg_goal, region_macro NULLS LAST"""


# Stage four --------------------------------------------------------------------

@dataclass(frozen=True)
class IndexRun:
    index: DataFrame
    summary: DataFrame
    top_burden: DataFrame


def run_index(ds: Dataset, store: TableStore) -> IndexRun:
    """Publish the index table with its summary and the highest burdens."""
    published = store.publish(
        {INDEX_TABLE: index_of(ds.for_index, ds.lookups.country_codes)}, count_rows=False,
        reports=lambda written: {"summary": index_summary(written[INDEX_TABLE]), "top_burden": highest_burden(written[INDEX_TABLE])})
    return IndexRun(*read_all(store, published.version, INDEX_TABLE, "summary", "top_burden"))


def adequacy_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage four: the index, written for the dashboard and read back in order."""
    run = run_index(Dataset(spark, root), default_store(spark, "adequacy_index"))
    return run.index.orderBy("year_clean", "country", "sector_description")


# Refresh entry point ---------------------------------------------------------------

MANIFEST_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])


def refresh_tables(ds: Dataset, store: TableStore) -> DataFrame:
    """Publish main, goal-long, index and timeline together; return the row counts.

    Raw grants are read once: the enriched rows (with goals and identifiers)
    are written once to the shared folder, and each table reads only the
    columns that it needs from there.  All four tables form one version,
    committed after the last is written.  The main table is partitioned by year,
    the filter that nearly every view uses.
    """
    inputs = ds.spark.createDataFrame([(ds.fingerprint,)], "fingerprint string")
    wide = stages.enrich(stages.clean(ds.tagged, keep_row_id=True), ds.lookups)
    wide = stored(wide, "wide-grants")
    main = wide.select(*MAIN_COLUMNS)
    long = stages.sorted_goal_long(stages.goal_long_from_main(wide, ds.lookups.goal_names))
    index = index_of(wide, ds.lookups.country_codes)
    published = store.publish(
        {MAIN_TABLE: main, LONG_TABLE: long, INDEX_TABLE: index, TIMELINE_TABLE: ds.lookups.timeline_events, INPUTS_TABLE: inputs},
        partitions={MAIN_TABLE: "year_clean"})
    rows = [(name, published.row_counts[name]) for name in (MAIN_TABLE, LONG_TABLE, INDEX_TABLE, TIMELINE_TABLE)]
    return ds.spark.createDataFrame(rows, MANIFEST_SCHEMA)


def dashboard_store(ds: Dataset) -> TableStore:
    """The store of the dataset's dashboard tables."""
    return default_store(ds.spark, f"dashboard/{hashlib.sha256(ds.root.encode()).hexdigest()[:32]}")


def refresh_dashboard_tables(spark: SparkSession, root: str) -> DataFrame:
    """Entry point: publish the four dashboard tables and return a row-count manifest."""
    ds = Dataset(spark, root)
    return refresh_tables(ds, dashboard_store(ds))


def dashboard_main(ds: Dataset) -> DataFrame:
    """The published main table, refreshed first if the dataset has changed since.

    Views that filter by year read only the years they show.
    """
    store = dashboard_store(ds)
    version = store.current_version()
    if version is None or store.read(INPUTS_TABLE, version=version).first()["fingerprint"] != ds.fingerprint:
        refresh_tables(ds, store)
        version = store.current_version()
    return store.read(MAIN_TABLE, ds.main_published.select(*MAIN_COLUMNS).schema, version=version).select(*MAIN_COLUMNS)


REFRESH_DASHBOARD_TABLES_SQL = f"""{q.WITH_MAIN},
lg AS (SELECT unnest(goals) AS g FROM main_g),
{q.eligible_sql()}, {q.index_sql('elig', 'sector_description')}
SELECT 'main' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM main_g
UNION ALL SELECT 'goal_long', CAST(count(*) AS BIGINT) FROM lg
UNION ALL SELECT 'index', CAST(count(*) AS BIGINT) FROM idx
UNION ALL SELECT 'timeline', CAST(count(*) AS BIGINT) FROM timeline_events"""


# CSV extract -------------------------------------------------------------------------

def csv_extract(table: DataFrame, job: str) -> DataFrame:
    """Write a table as a headed CSV extract and read it back with the same schema."""
    path = run_folder(table.sparkSession, job)
    write_csv_extract(table, path)
    return read_csv_extract(table.sparkSession, path, table.schema, as_written=True)


def export_main_csv(spark: SparkSession, root: str) -> DataFrame:
    """The main table as a CSV extract."""
    return csv_extract(Dataset(spark, root).main_published, "main_csv")


EXPORT_MAIN_CSV_SQL = ENRICH_GRANTS_SQL


def export_goal_long_csv(spark: SparkSession, root: str) -> DataFrame:
    """The table of grants by goal as a CSV extract."""
    ds = Dataset(spark, root)
    return csv_extract(stages.sorted_goal_long(stages.goal_long(ds.tagged, ds.lookups.goal_names)), "goal_long_csv")


def export_index_csv(spark: SparkSession, root: str) -> DataFrame:
    """The adequacy index as a CSV extract."""
    ds = Dataset(spark, root)
    return csv_extract(index_of(ds.for_index, ds.lookups.country_codes), "index_csv")


def dashboard_tables(ds: Dataset) -> dict[str, DataFrame]:
    """The four dashboard tables in export order."""
    return {
        MAIN_TABLE: ds.main_published.select(*MAIN_COLUMNS),
        LONG_TABLE: stages.sorted_goal_long(stages.goal_long(ds.tagged, ds.lookups.goal_names)),
        INDEX_TABLE: index_of(ds.for_index, ds.lookups.country_codes),
        TIMELINE_TABLE: ds.lookups.timeline_events,
    }


def export_dashboard_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Publish the four dashboard tables together as CSV extracts and describe each column as read back."""
    tables = dashboard_tables(Dataset(spark, root))
    published = default_store(spark, "dashboard_csv").publish(tables, "csv", CSV_OPTIONS, count_rows=False)
    extracts = [reports.column_contents(read_csv_extract(spark, published.paths[name], table.schema, as_written=True), name) for name, table in tables.items()]
    return reduce(DataFrame.unionByName, extracts)


LOAD_GRANTS_SQL = f"""{q.WITH_LOADED}
SELECT * FROM loaded"""

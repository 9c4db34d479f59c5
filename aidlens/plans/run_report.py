"""One table of every figure that the four stages report about a run.

Each stage publishes its tables and its reports as one version, so a figure always
describes the table beside it.  Here all of them are put in one form, a row per
figure, which a dashboard can chart over runs without knowing the reports' columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidlens.plans import field_jobs, index_jobs, report_jobs, stage_jobs
from aidlens.plans.dataset import Dataset

# The columns that name a report's rows; reports of one row have none.
REPORT_KEYS = {
    "goal_distribution": ("sdg_goal",),
    "column_completeness": ("column_name",),
    "duration_histogram": ("duration_years",),
    "label_cardinality": ("column_name",),
    "unmatched_countries": ("country",),
    "highest_burden": ("year_clean", "country", "sector_description"),
}


def figures(report: DataFrame, stage: str, name: str) -> DataFrame:
    """A report in long form: one row per row and numeric column outside the key.

    A report that only lists names gives each of them the measure ``unmatched`` with value 1.
    """
    keys = REPORT_KEYS.get(name, ())
    numeric = [f.name for f in report.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in keys]
    values = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numeric]
    values = values or [F.struct(F.lit("unmatched").alias("measure"), F.lit(1.0).alias("value"))]
    item = F.concat_ws(" / ", *[F.col(k).cast("string") for k in keys])
    return report.select(F.lit(stage).alias("stage"), F.lit(name).alias("report"), item.alias("item"),
                         F.explode(F.array(*values)).alias("_v")).select("stage", "report", "item", "_v.*")


def publish_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the four stages on one input, publish their tables and reports, and all figures as one table."""
    ds = Dataset(spark, root)
    store = lambda stage: stage_jobs.default_store(spark, f"run_report/{stage}")
    tagging = stage_jobs.run_tagging(ds, store("tag_grants"))
    cleaning = stage_jobs.run_cleaning(tagging.tagged, store("clean_grants"))
    enrichment = stage_jobs.run_enrichment(cleaning.main, ds, store("enrich_grants"))
    index = stage_jobs.run_index(ds, store("adequacy_index"))
    reports = {
        "tag_grants": {"goal_coverage": tagging.coverage, "goal_distribution": tagging.distribution},
        "clean_grants": {"column_completeness": cleaning.completeness, "duration_histogram": cleaning.durations,
                         "year_summary": cleaning.years, "label_cardinality": cleaning.labels},
        "enrich_grants": {"iso_coverage": enrichment.iso, "unmatched_countries": enrichment.unmatched,
                          "thematic_summary": enrichment.thematic, "gap_summary": enrichment.gaps},
        "adequacy_index": {"adequacy_summary": index.summary, "highest_burden": index.top_burden},
    }
    rows = reduce(DataFrame.unionByName, [figures(df, stage, name) for stage, found in reports.items() for name, df in found.items()])
    published = store("report").publish({"figures": rows}, count_rows=False)
    return store("report").read("figures", version=published.version)


def _figures_sql(sql: str, stage: str, name: str) -> str:
    """A report's own reference SQL, turned into long form."""
    keys = REPORT_KEYS.get(name, ())
    item = f"concat_ws(' / ', {', '.join(keys)})" if keys else "''"
    head = f"SELECT '{stage}' AS stage, '{name}' AS report, item, "
    if name == "unmatched_countries":
        return f"{head}'unmatched' AS measure, 1.0::DOUBLE AS value FROM (SELECT {item} AS item FROM ({sql}))"
    text = (*keys, "sdg_goal_name") if name == "goal_distribution" else keys
    figures_of = f"SELECT {item} AS item, COLUMNS(*{f' EXCLUDE ({", ".join(text)})' if text else ''})::DOUBLE FROM ({sql})"
    return f"{head}measure, value FROM (UNPIVOT ({figures_of}) ON COLUMNS(* EXCLUDE (item)) INTO NAME measure VALUE value)"


PUBLISH_RUN_REPORT_SQL = "\nUNION ALL ".join(_figures_sql(*r) for r in (
    (report_jobs.GOAL_COVERAGE_SQL, "tag_grants", "goal_coverage"),
    (report_jobs.GOAL_DISTRIBUTION_SQL, "tag_grants", "goal_distribution"),
    (report_jobs.COLUMN_COMPLETENESS_SQL, "clean_grants", "column_completeness"),
    (report_jobs.DURATION_HISTOGRAM_SQL, "clean_grants", "duration_histogram"),
    (report_jobs.YEAR_SUMMARY_SQL, "clean_grants", "year_summary"),
    (report_jobs.LABEL_CARDINALITY_SQL, "clean_grants", "label_cardinality"),
    (report_jobs.ISO_COVERAGE_SQL, "enrich_grants", "iso_coverage"),
    (field_jobs.UNMATCHED_COUNTRIES_SQL, "enrich_grants", "unmatched_countries"),
    (report_jobs.THEMATIC_SUMMARY_SQL, "enrich_grants", "thematic_summary"),
    (report_jobs.GAP_SUMMARY_SQL, "enrich_grants", "gap_summary"),
    (index_jobs.ADEQUACY_SUMMARY_SQL, "adequacy_index", "adequacy_summary"),
    (index_jobs.HIGHEST_BURDEN_SQL, "adequacy_index", "highest_burden"),
))

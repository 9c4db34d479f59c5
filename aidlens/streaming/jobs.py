"""Streaming jobs over grant deliveries.

Grant files arrive in a folder, one or more per delivery batch.  Each job
reads them with Structured Streaming, applies the same operators as the
batch jobs (lookups are stream-static joins) and keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off:

* tagging appends to a Parquet file sink, whose commit log makes every
  input row land exactly once;
* running totals are streaming aggregations without a watermark (late rows
  always count; state is one entry per group), published after every
  micro-batch as a complete snapshot through a :class:`TableStore`, so a
  replayed micro-batch only republishes the same totals;
* the batch-quality report streams a narrow per-row ledger to a file sink;
  the report is an aggregation of that ledger, which also sees identifiers
  repeated across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aidlens.functions.numeric import money, num
from aidlens.functions.text import clean_label, is_blank
from aidlens.operators.cleaning import add_year_fields, time_series_filter
from aidlens.operators.enrich import add_country_iso3
from aidlens.operators.tagging import add_assigned_goals, explode_goals
from aidlens.plans import stages
from aidlens.sources.grants import GRANTS_SCHEMA, Lookups, conform_grants, grant_files
from aidlens.sources.store import TableStore

TOTALS_TABLE = "totals"


def grant_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Grant files of a folder as a stream, conformed like :func:`load_grants`.

    A micro-batch takes all files that have arrived, unless ``files_per_trigger`` limits it.
    Files already there must hold all required columns; otherwise the job fails before it
    starts, with an error that names the file.  Later ones are looked at on the next start.
    """
    grant_files(spark, source)
    reader = spark.readStream.schema(GRANTS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return conform_grants(reader.parquet(source))


def _run(writer, available_now: bool) -> StreamingQuery:
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()
    if available_now:
        query.awaitTermination()
    return query


def tag_stream(stream: DataFrame, lookups: Lookups, sink: str, checkpoint: str,
               available_now: bool = True) -> StreamingQuery:
    """Append tagged grants (raw columns and goal flags) to a Parquet table."""
    tagged = stages.tag(stream, lookups)
    writer = tagged.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return _run(writer.outputMode("append"), available_now)


def _publish_snapshots(store: TableStore):
    def publish(batch: DataFrame, batch_id: int) -> None:
        store.publish({TOTALS_TABLE: batch}, count_rows=False)

    return publish


def running_totals(rows: DataFrame, keys: list[str], store: TableStore, checkpoint: str,
                   funding: str = "funding", count: str = "grant_count", available_now: bool = True) -> StreamingQuery:
    """Keep funding and row count per key; publish the full totals after each micro-batch."""
    totals = rows.groupBy(*keys).agg(
        F.sum(money("usd_disbursements_defl")).alias("_exact"), F.count(F.lit(1)).alias(count)
    )
    out = totals.select(*keys, F.col("_exact").cast("double").alias(funding), count)
    writer = (out.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_publish_snapshots(store)))
    return _run(writer, available_now)


def goal_year_rows(stream: DataFrame, lookups: Lookups) -> DataFrame:
    """One row per arriving grant and goal, with its clean year."""
    tagged = add_assigned_goals(stream, lookups.subsector_goals, lookups.sector_goals, source=None)
    return explode_goals(add_year_fields(tagged).select("goals", "year_clean", "usd_disbursements_defl"))


def country_year_rows(stream: DataFrame, lookups: Lookups) -> DataFrame:
    """Arriving time-series grants with a country code."""
    rows = add_year_fields(stream.withColumn("country", clean_label("country")))
    rows = add_country_iso3(rows, lookups.country_codes)
    return rows.where(time_series_filter() & F.col("country_iso3").isNotNull())


def quality_ledger(stream: DataFrame, lookups: Lookups) -> DataFrame:
    """One narrow row per arriving grant: its batch, identifier and problem flags."""
    rows = add_year_fields(stream.withColumn("_country", clean_label("country")))
    rows = add_country_iso3(rows, lookups.country_codes, country="_country")
    return rows.select(
        "reporting_batch",
        "row_id",
        is_blank("sdg_focus").alias("no_goal_text"),
        (F.col("year_clean").isNull() & ~F.col("is_nda_aggregate")).alias("bad_year"),
        (F.col("usd_commitment_defl").isNotNull() & num("usd_commitment_defl").isNull()).alias("bad_commitment"),
        F.col("country_iso3").isNull().alias("no_iso"),
    )


def ledger_stream(stream: DataFrame, lookups: Lookups, sink: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    writer = (quality_ledger(stream, lookups).writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now)


def batch_quality_report(ledger: DataFrame) -> DataFrame:
    """Per delivery batch: rows and problem counts, with identifiers repeated anywhere.

    The ledger is first aggregated per (batch, identifier), with map-side
    partial aggregation, so an identifier becomes at most one row per batch;
    a window over those rows gives each identifier's total, and a second
    aggregation sums per batch.  No step joins or gathers the raw ledger by
    identifier, so a heavily repeated identifier costs no more than others.
    """
    flags = ("no_goal_text", "bad_year", "bad_commitment", "no_iso")
    per_id = ledger.groupBy("reporting_batch", "row_id").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(f).alias(f) for f in flags]
    )
    total = F.sum("_n").over(Window.partitionBy("row_id"))
    marked = per_id.withColumn("_repeated", F.when(total > 1, F.col("_n")).otherwise(F.lit(0)))
    return marked.groupBy("reporting_batch").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        *[F.sum(f).cast("bigint").alias(f) for f in flags],
        F.sum("_repeated").cast("bigint").alias("repeated_row_id"),
    )

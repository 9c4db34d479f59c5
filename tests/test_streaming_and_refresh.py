"""Streaming jobs survive a restart; incremental refresh equals a full rebuild."""

import os

from pyspark.sql import functions as F

from aidlens.operators.index import adequacy_index
from aidlens.plans.dataset import Dataset
from aidlens.plans.incremental import merge_batch
from aidlens.plans.stages import prepare_for_index, tag
from aidlens.sources.grants import GRANT_COLUMNS, table_path
from aidlens.sources.store import TableStore
from aidlens.streaming import jobs
from oracle import compare, rows_of_spark


def split_by_delivery(spark, root, folder, parts=3):
    """Write the grants as delivery files in `parts` waves; return a writer per wave."""
    grants = spark.read.parquet(table_path(root, "grants")).select(*GRANT_COLUMNS)
    stamps = F.unix_micros("reported_at")
    qs = grants.agg(F.percentile_approx(stamps, [i / parts for i in range(1, parts)]).alias("q")).collect()[0]["q"]
    bounds = [None, *qs, None]
    waves = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (stamps >= lo)
        if hi is not None:
            cond = cond & (stamps < hi)
        waves.append(grants.where(cond).repartitionByRange(4, "reported_at"))
    return [lambda w=w: w.write.mode("append").parquet(folder) for w in waves]


def test_tag_stream_exactly_once_across_restarts(spark, sf001, scratch_dir):
    ds = Dataset(spark, sf001)
    source, sink, ckpt = (os.path.join(scratch_dir, n) for n in ("in", "out", "ckpt"))
    for write_wave in split_by_delivery(spark, sf001, source):
        write_wave()
        jobs.tag_stream(jobs.grant_stream(spark, source, files_per_trigger=2), ds.lookups, sink, ckpt)
    # A restart with nothing new must not add rows.
    jobs.tag_stream(jobs.grant_stream(spark, source), ds.lookups, sink, ckpt)
    got = spark.read.parquet(sink)
    assert not compare(rows_of_spark(got), rows_of_spark(tag(ds.raw, ds.lookups)))


def test_running_totals_equal_batch(spark, sf001, scratch_dir):
    ds = Dataset(spark, sf001)
    source, ckpt = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "ckpt")
    store = TableStore(spark, os.path.join(scratch_dir, "totals"))
    for write_wave in split_by_delivery(spark, sf001, source):
        write_wave()
        rows = jobs.goal_year_rows(jobs.grant_stream(spark, source), ds.lookups)
        jobs.running_totals(rows, ["sdg_goal", "year_clean"], store, ckpt)
    batch = jobs.goal_year_rows(ds.raw, ds.lookups).groupBy("sdg_goal", "year_clean").agg(
        F.sum(F.col("usd_disbursements_defl").cast("decimal(28,10)")).cast("double").alias("funding"),
        F.count(F.lit(1)).alias("grant_count"))
    assert not compare(rows_of_spark(store.read(jobs.TOTALS_TABLE)), rows_of_spark(batch))


def test_quality_ledger_counts_repeats_across_batches(spark, sf001, scratch_dir):
    ds = Dataset(spark, sf001)
    source, sink, ckpt = (os.path.join(scratch_dir, n) for n in ("in", "ledger", "ckpt"))
    for write_wave in split_by_delivery(spark, sf001, source, parts=2):
        write_wave()
        jobs.ledger_stream(jobs.grant_stream(spark, source), ds.lookups, sink, ckpt)
    report = jobs.batch_quality_report(spark.read.parquet(sink))
    whole = jobs.batch_quality_report(jobs.quality_ledger(ds.raw, ds.lookups))
    assert not compare(rows_of_spark(report), rows_of_spark(whole))
    total = report.agg(F.sum("rows"), F.sum("repeated_row_id")).collect()[0]
    repeated = ds.raw.groupBy("row_id").count().where("count > 1").agg(F.sum("count")).collect()[0][0]
    assert total[0] == ds.raw.count() and total[1] == repeated


def test_incremental_refresh_equals_full_index(spark, sf001, scratch_dir):
    ds = Dataset(spark, sf001)
    stamps = F.unix_micros("reported_at")
    for q in (0.5, 0.97):
        cutoff = ds.raw.agg(F.percentile_approx(stamps, q)).collect()[0][0]
        store = TableStore(spark, os.path.join(scratch_dir, f"store{q}"))
        merge_batch(store, ds.raw.where(stamps < cutoff), "earlier", ds.lookups.country_codes)
        new = ds.raw.where(stamps >= cutoff)
        first = rows_of_spark(merge_batch(store, new, "later", ds.lookups.country_codes))
        again = rows_of_spark(merge_batch(store, new, "later", ds.lookups.country_codes))
        full = rows_of_spark(adequacy_index(prepare_for_index(ds.raw), ds.lookups.country_codes))
        assert not compare(first, full, ordered=True)
        assert not compare(again, full, ordered=True)


def test_a_corrected_batch_replaces_its_earlier_version(spark, sf001, scratch_dir):
    ds = Dataset(spark, sf001)
    store = TableStore(spark, os.path.join(scratch_dir, "corrected"))
    merge_batch(store, ds.raw, "only", ds.lookups.country_codes)
    later_years = ds.raw.where("year != '2021'")
    corrected = rows_of_spark(merge_batch(store, later_years, "only", ds.lookups.country_codes))
    assert not compare(corrected, rows_of_spark(adequacy_index(prepare_for_index(later_years), ds.lookups.country_codes)), ordered=True)

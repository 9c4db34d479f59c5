"""Physical plans: no Python in the hot path, no cartesian products, pruned scans."""

import pytest

from aidlens.plans import dashboard_jobs as dash
from aidlens.plans import index_jobs as ix
from aidlens.plans import report_jobs as rep


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [ix.adequacy_index, ix.goal_adequacy_index, dash.goal_funding, dash.donor_profiles,
                                 rep.goal_coverage, dash.goal_cooccurrence, rep.duplicate_rows_report])
def test_no_python_or_cartesian(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_index_scans_grants_once_with_pruned_columns(spark, sf001):
    df = ix.adequacy_index(spark, sf001)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scans = [line for line in text.splitlines() if "grants.parquet" in line]
    assert len(scans) == 1
    assert "grant_description" not in scans[0]


def test_a_slice_of_two_years_reads_two_years(spark, sf001):
    df = dash.kpis_for_slice(spark, sf001)
    assert df.first()["first_year"] == 2022
    scans = [line for line in plan_text(df).split("== Initial Plan ==")[0].splitlines() if "FileScan" in line]
    assert len(scans) == 1 and "grants.parquet" not in scans[0]
    assert "PartitionFilters: [year_clean#" in scans[0] and "IN (2022,2023)" in scans[0]


def test_the_published_main_table_follows_its_input(spark, scratch_dir, sf001):
    import os

    from aidlens.plans.dataset import Dataset
    from aidlens.plans.stage_jobs import dashboard_store
    from aidlens.sources.grants import LOOKUP_TABLES, table_path

    for name in LOOKUP_TABLES:
        spark.read.parquet(table_path(sf001, name)).write.parquet(table_path(scratch_dir, name))
    grants = spark.read.parquet(table_path(sf001, "grants")).limit(50)
    counts, versions = [], set()
    for _ in range(2):
        grants.write.mode("append").parquet(table_path(scratch_dir, "grants"))
        for _ in range(2):
            counts.append(dash.slice_grants(spark, scratch_dir, years=None).count())
            versions.add(dashboard_store(Dataset(spark, scratch_dir)).current_version())
    assert counts == [50, 50, 100, 100] and len(versions) == 2


def test_lookups_are_broadcast(spark, sf001):
    df = dash.goal_funding(spark, sf001)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_long_table_sort_splits_a_hot_goal(spark, sf001):
    from aidlens.plans import stages
    from aidlens.plans.dataset import Dataset

    ds = Dataset(spark, sf001)
    long = stages.sorted_goal_long(stages.goal_long(ds.tagged, ds.lookups.goal_names))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keep the sort's partitions visible
    try:
        sizes = long.rdd.glom().map(len).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) > 1 and max(sizes) < 0.5 * sum(sizes)
    rows = long.select("sdg_goal", "region_macro").collect()
    keys = [(r[0], r[1] is None, r[1] or "") for r in rows]
    assert keys == sorted(keys)

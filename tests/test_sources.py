"""Loading grants, CSV extracts and the all-or-nothing table store."""

import datetime
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidlens.plans.stage_jobs import csv_extract
from aidlens.sources.extracts import ROWS_PER_FILE, read_csv_extract, write_csv_extract
from aidlens.sources.grants import GRANT_COLUMNS, MissingColumnError, conform_grants, load_grants
from aidlens.sources.store import TableStore


def test_missing_required_column_is_named(spark):
    df = spark.createDataFrame([("2021", "Kenya")], "year string, country string")
    with pytest.raises(MissingColumnError, match="sdg_focus"):
        conform_grants(df)


def test_optional_columns_added_and_extras_kept(spark):
    df = spark.createDataFrame(
        [("NA", " Kenya ", "3.1", 1.5, "Health", "x")],
        "year string, country string, sdg_focus string, usd_disbursements_defl double, "
        "sector_description string, extra string")
    out = conform_grants(df)
    assert tuple(out.columns) == GRANT_COLUMNS + ("extra",)
    row = out.collect()[0]
    assert row.year is None and row.country == " Kenya " and row.row_id is None and row.extra == "x"


def test_csv_grants_keep_padding_and_parse_numbers(spark, scratch_dir):
    path = os.path.join(scratch_dir, "grants.csv")
    # Made-up rows for the test: quoted commas, an embedded newline, padding and junk numbers.
    with open(path, "w", encoding="utf-8") as f:
        f.write("year,country,sdg_focus,usd_disbursements_defl,sector_description,gender_marker,grant_title\n")
        f.write('2021," Kenya, north ",3.1,12.5,Health,2,"two\nlines"\n')
        f.write("n/a,NULL,,abc,nan,x,\n")
    rows = load_grants(spark, path, "csv").orderBy(F.col("usd_disbursements_defl").asc_nulls_last()).collect()
    assert rows[0].country == " Kenya, north " and rows[0].usd_disbursements_defl == 12.5
    assert rows[0].gender_marker == 2.0 and rows[0].grant_title == "two\nlines"
    assert rows[1].year is None and rows[1].country is None and rows[1].usd_disbursements_defl is None
    assert rows[1].sector_description is None and rows[1].gender_marker is None


def test_csv_extract_round_trip(spark, scratch_dir):
    schema = T.StructType([
        T.StructField("s", T.StringType()), T.StructField("d", T.DoubleType()), T.StructField("b", T.BooleanType()),
        T.StructField("i", T.IntegerType()), T.StructField("t", T.TimestampType()),
    ])
    # Made-up values that CSV tends to lose.
    rows = [
        ("", 0.1 + 0.2, True, 1, datetime.datetime(2021, 4, 22, 2, 40, 49, 764738)),
        (None, None, None, None, None),
        ('  a, "quoted"\nline  ', -0.0, False, -7, None),
        ("Türkiye T?rkiye \t", 1e-300, None, 0, None),
        ("nan", 1.7976931348623157e308, None, None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch_dir, "extract")
    write_csv_extract(df, path)
    back = read_csv_extract(spark, path, schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    with open([os.path.join(path, p) for p in sorted(os.listdir(path)) if p.startswith("part")][0]) as f:
        assert f.readline().strip() == "s,d,b,i,t"


def test_store_publishes_all_or_nothing(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    a = spark.range(3)
    first = store.publish({"x": a, "y": a})
    assert store.read("x").count() == 3 and first.row_counts == {"x": 3, "y": 3}
    # A publish that stops after writing its data but before its commit.
    spark.range(10).write.parquet(os.path.join(scratch_dir, "store", "versions", "unfinished", "x"))
    assert store.read("x").count() == 3
    store.publish({"x": spark.range(5), "y": spark.range(5)})
    assert store.read("x").count() == 5 and store.read("y").count() == 5


def test_fingerprinted_duplicates_equal_exact(spark, sf001, odd_dir):
    from aidlens.operators.reports import duplicate_rows_report
    from aidlens.plans.dataset import Dataset

    for root in (sf001, odd_dir):
        raw = Dataset(spark, root).raw
        fast = duplicate_rows_report(raw, list(GRANT_COLUMNS)).collect()
        exact = duplicate_rows_report(raw, list(GRANT_COLUMNS), exact=True).collect()
        assert fast == exact


def test_duplicate_report_on_made_up_rows(spark):
    from aidlens.operators.reports import duplicate_rows_report

    # Made-up rows: an exact copy, a re-report with a changed amount, nulls in both copies.
    rows = [("1", "a", 1.0), ("1", "a", 1.0), ("2", None, 2.0), ("2", None, 3.0), ("3", None, None),
            ("3", None, None), ("4", "b", 4.0)]
    df = spark.createDataFrame(rows, "row_id string, x string, amount double")
    r = duplicate_rows_report(df, ["row_id", "x", "amount"]).collect()[0]
    assert tuple(r) == (7, 5, 2, 3, 6, 1)


def test_read_extract_nulls_tokens_and_junk(spark, scratch_dir):
    from aidlens.sources.extracts import read_extract

    path = os.path.join(scratch_dir, "stage.csv")
    # Made-up stage output with null-like cells and a junk number.
    with open(path, "w", encoding="utf-8") as f:
        f.write("label,amount,flag\nHealth,1.5,true\nNA,abc,\n,\"2,5\",false\n")
    schema = T.StructType([T.StructField("label", T.StringType()), T.StructField("amount", T.DoubleType()),
                           T.StructField("flag", T.BooleanType())])
    rows = sorted(read_extract(spark, path, schema).collect(), key=repr)
    assert [tuple(r) for r in rows] == sorted([("Health", 1.5, True), (None, None, None), (None, None, False)], key=repr)


def test_csv_grants_load_like_parquet(spark, odd_dir, scratch_dir):
    from aidlens.plans.dataset import Dataset

    raw = Dataset(spark, odd_dir).raw
    path = os.path.join(scratch_dir, "grants_csv")
    write_csv_extract(spark.read.parquet(os.path.join(odd_dir, "grants.parquet")), path)
    from_csv = load_grants(spark, path, "csv")
    assert from_csv.schema == raw.schema
    a = sorted(map(repr, raw.collect()))
    b = sorted(map(repr, from_csv.collect()))
    assert a == b


def test_stage_runs_publish_and_report(spark, sf001, scratch_dir):
    from aidlens.plans import stage_jobs
    from aidlens.plans.dataset import Dataset

    ds = Dataset(spark, sf001)
    tag_run = stage_jobs.run_tagging(ds, TableStore(spark, os.path.join(scratch_dir, "tag")))
    assert tag_run.tagged.count() == ds.raw.count()
    cov = tag_run.coverage.collect()[0]
    assert cov.total_rows == ds.raw.count() and cov.covered == cov.with_focus + cov.inferred
    assert tag_run.distribution.count() == 17
    from aidlens.plans import report_jobs

    assert tag_run.coverage.collect() == report_jobs.goal_coverage(spark, sf001).collect()
    assert sorted(tag_run.distribution.collect()) == sorted(report_jobs.goal_distribution(spark, sf001).collect())
    clean_run = stage_jobs.run_cleaning(tag_run.tagged, TableStore(spark, os.path.join(scratch_dir, "clean")))
    assert clean_run.years.count() == 1 and clean_run.labels.count() == 8
    idx_run = stage_jobs.run_index(ds, TableStore(spark, os.path.join(scratch_dir, "index")))
    assert idx_run.summary.collect()[0].cells == idx_run.index.count()
    assert idx_run.top_burden.count() == 1


def test_csv_columns_are_matched_by_name(spark, scratch_dir):
    from aidlens.sources.extracts import read_extract

    folder = os.path.join(scratch_dir, "mixed_csv")
    os.makedirs(folder)
    # Made-up deliveries whose columns differ in order; one lacks the nutrition marker.
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write("country,year,sdg_focus,usd_disbursements_defl,sector_description,nutrition\nIndia,2021,3.1,1.5,Health,2\n")
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8") as f:
        f.write("year,country,sector_description,sdg_focus,usd_disbursements_defl\n2022,Kenya,Water,6.1,2.5\n")
    got = load_grants(spark, folder, "csv").select("country", "year", "usd_disbursements_defl", "nutrition").collect()
    assert sorted(map(tuple, got)) == [("India", "2021", 1.5, 2.0), ("Kenya", "2022", 2.5, None)]
    schema = T.StructType([T.StructField("country", T.StringType()), T.StructField("year", T.IntegerType())])
    assert sorted(map(tuple, read_extract(spark, folder, schema).collect())) == [("India", 2021), ("Kenya", 2022)]
    with open(os.path.join(folder, "c.csv"), "w", encoding="utf-8") as f:
        f.write("year,country\n2022,Kenya\n")
    with pytest.raises(MissingColumnError, match="sdg_focus"):
        load_grants(spark, folder, "csv")


def test_parquet_files_may_lack_optional_columns(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "mixed_parquet")
    # Made-up deliveries; the older one lacks the nutrition marker.
    names = "country string, year string, sdg_focus string, usd_disbursements_defl double, sector_description string"
    spark.createDataFrame([("India", "2021", "3.1", 1.5, "Health")], names).write.parquet(folder)
    spark.createDataFrame([("Kenya", "2022", "6.1", 2.5, "Water", 2.0)], names + ", nutrition double").write.mode("append").parquet(folder)
    got = load_grants(spark, folder).select("country", "nutrition").collect()
    assert sorted(map(tuple, got)) == [("India", None), ("Kenya", 2.0)]


NAMES = "country string, year string, sdg_focus string, usd_disbursements_defl double, sector_description string"


def test_parquet_files_may_store_a_column_in_different_types(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "typed_parquet")
    # Made-up deliveries: the marker as a fraction, as a whole number and as text.
    for country, kind, value in (("India", "double", 1.0), ("Kenya", "long", 2), ("Peru", "string", "2"), ("Togo", "string", "n.a.")):
        row = spark.createDataFrame([(country, "2021", "3.1", 1.5, "Health", value)], f"{NAMES}, nutrition {kind}")
        row.write.mode("append").parquet(folder)
    got = load_grants(spark, folder)
    assert got.schema["nutrition"].dataType == T.DoubleType()
    assert sorted(map(tuple, got.select("country", "nutrition").collect())) == [("India", 1.0), ("Kenya", 2.0), ("Peru", 2.0), ("Togo", None)]


def test_a_file_without_a_required_column_is_named(spark, scratch_dir):
    from aidlens.streaming.jobs import grant_stream

    folder = os.path.join(scratch_dir, "lacking_parquet")
    whole = spark.createDataFrame([("India", "2021", "3.1", 1.5, "Health")], NAMES)
    whole.write.parquet(folder)
    whole.drop("country").write.mode("append").parquet(folder)
    for load in (load_grants, grant_stream):
        with pytest.raises(MissingColumnError, match=r"part-.*parquet lacks required column\(s\): country"):
            load(spark, folder)


def test_files_are_opened_once(spark, scratch_dir):
    from aidlens.sources.layouts import files_by_layout

    folder, opened = os.path.join(scratch_dir, "known"), []

    def describe(path):
        opened.append(path)
        return os.path.basename(path)[:1]

    os.makedirs(folder)
    for name in ("a1", "a2", "b1"):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("x")
    groups = files_by_layout(spark, folder, "initial", describe)
    assert {k: [os.path.basename(f) for f in v] for k, v in groups.items()} == {"a": ["a1", "a2"], "b": ["b1"]}
    with open(os.path.join(folder, "b1"), "w", encoding="utf-8") as f:
        f.write("changed")
    files_by_layout(spark, folder, "initial", describe)
    assert sorted(map(os.path.basename, opened)) == ["a1", "a2", "b1", "b1"]


def test_dashboard_extracts_keep_every_value(spark, odd_dir):
    from aidlens.operators.reports import column_contents
    from aidlens.plans import stage_jobs
    from aidlens.plans.dataset import Dataset

    found = {(r.table_name, r.column_name): r for r in stage_jobs.export_dashboard_extracts(spark, odd_dir).collect()}
    for name, table in stage_jobs.dashboard_tables(Dataset(spark, odd_dir)).items():
        for want in column_contents(table, name).collect():
            got = found.pop((name, want.column_name))
            assert got[:-1] == want[:-1]
            assert got.total == pytest.approx(want.total)
    assert not found


def test_csv_files_stay_short_enough_for_one_task(spark, scratch_dir):
    df = spark.range(0, 2 * ROWS_PER_FILE + 1, 1, 1)
    write_csv_extract(df, scratch_dir + "/long")
    back = read_csv_extract(spark, scratch_dir + "/long", df.schema, as_written=True)
    assert back.distinct().count() == 2 * ROWS_PER_FILE + 1
    lengths = spark.read.text(scratch_dir + "/long").groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in lengths) == ROWS_PER_FILE + 1  # and the header


def test_partitioned_tables_are_written_without_a_shuffle(spark, scratch_dir):
    rows = spark.range(0, 900, 1, 3).select("id", F.spark_partition_id().alias("task"), (F.col("id") % 4).cast("int").alias("year"))
    store = TableStore(spark, scratch_dir)
    store.publish({"t": rows}, count_rows=False, partitions={"t": "year"})
    back = store.read("t")
    assert sorted(tuple(r) for r in back.select("id", "year").collect()) == [(i, i % 4) for i in range(900)]
    files = back.groupBy(F.input_file_name()).agg(F.count_distinct("task").alias("tasks")).collect()
    assert len(files) == 12 and {r["tasks"] for r in files} == {1}


def test_an_exported_table_is_read_by_several_tasks_even_if_one_wrote_it(spark):
    exported = csv_extract(spark.range(0, ROWS_PER_FILE + 1, 1, 1), "long_csv")
    assert len(exported.inputFiles()) == 2
    assert exported.distinct().count() == ROWS_PER_FILE + 1

"""Merging deliveries into current grants, and totals as they stood at the end of a month."""

from datetime import datetime

import pytest

from aidlens.operators.consolidate import changed_grants, distinct_reports, funding_vintages, grant_revisions, merge_reports
from aidlens.operators.search import search_grants
from aidlens.plans.consolidation import CURRENT, CURRENT_SCHEMA, UNIDENTIFIED, merge_delivery
from aidlens.sources.grants import GRANT_COLUMNS, GRANTS_SCHEMA
from aidlens.sources.store import TableStore


def grant(row_id, day, amount=1.0, **other):
    values = {"row_id": row_id, "reported_at": datetime.fromisoformat(day), "usd_disbursements_defl": amount, "year": "2021", **other}
    return tuple(values.get(c) for c in GRANT_COLUMNS)


# Invented grants: two re-reports, an exact copy, a tie at one moment and rows without an identifier.
DELIVERIES = [
    [grant("1", "2021-01-05"), grant("1", "2021-01-05"), grant("2", "2021-01-07", 2.0), grant(None, "2021-01-08", 9.0)],
    [grant("1", "2021-03-01", 1.5), grant("3", "2021-03-02", 3.0, country="Peru"), grant("3", "2021-03-02", 4.0)],
    [grant("2", "2021-02-01", 2.5), grant(None, "2021-01-08", 9.0), grant(None, "2021-01-08", 8.0)],
]
EXPECTED = {"1": (1.5, 2), "2": (2.5, 2), "3": (3.0, 2)}


def current(table):
    return {r["row_id"]: (r["usd_disbursements_defl"], r["versions"]) for r in table.collect()}


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 0, 0, 2, 1)])
def test_order_and_repetition_of_deliveries_do_not_matter(spark, scratch_dir, order):
    store = TableStore(spark, scratch_dir)
    for i in order:
        table = merge_delivery(store, spark.createDataFrame(DELIVERIES[i], GRANTS_SCHEMA))
    assert current(table) == EXPECTED
    aside = store.read(UNIDENTIFIED).select("usd_disbursements_defl").collect()
    assert sorted(r[0] for r in aside) == [8.0, 9.0]


def test_consolidating_the_current_table_again_keeps_its_rows(spark, scratch_dir):
    rows = [r for d in DELIVERIES for r in d]
    table = merge_delivery(TableStore(spark, scratch_dir + "/a"), spark.createDataFrame(rows, GRANTS_SCHEMA))
    again = merge_delivery(TableStore(spark, scratch_dir + "/b"), table)
    assert current(again) == {k: (amount, 1) for k, (amount, _) in EXPECTED.items()}


def test_an_empty_delivery_leaves_an_empty_table(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    assert merge_delivery(store, spark.createDataFrame([], GRANTS_SCHEMA)).count() == 0
    assert store.read(CURRENT).columns[-1] == "versions"


@pytest.mark.parametrize("broadcast_limit, shuffles", [("-1", 2), ("10MB", 1)])
def test_a_merge_shuffles_each_text_once_at_most(spark, scratch_dir, broadcast_limit, shuffles):
    first = [grant(str(i), "2021-01-05", grant_title="first") for i in range(40)]
    again = [grant(str(i), "2021-02-05", grant_title="again") for i in range(20, 60)]
    spark.createDataFrame([(*r, 1) for r in first], CURRENT_SCHEMA).write.parquet(f"{scratch_dir}/current")
    spark.createDataFrame(again, GRANTS_SCHEMA).write.parquet(f"{scratch_dir}/delivery")
    delivery = spark.read.parquet(f"{scratch_dir}/delivery")
    changed_grants(distinct_reports(delivery)).write.parquet(f"{scratch_dir}/changed")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    try:
        merged = merge_reports(spark.read.parquet(f"{scratch_dir}/current"), delivery, spark.read.parquet(f"{scratch_dir}/changed"))
        found = {r["row_id"]: (r["grant_title"], r["versions"]) for r in merged.collect()}
        plan = merged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found == {str(i): ("first" if i < 20 else "again", 2 if 20 <= i < 40 else 1) for i in range(60)}
    # The rest of the shuffles carry changed grants: identifiers, numbers and times.
    changed = 2 if broadcast_limit == "-1" else 0
    assert plan.count(" Exchange hashpartitioning(") - plan.count("], Exchange hashpartitioning(") == shuffles + changed, plan


def vintages(spark, rows):
    found = funding_vintages(spark.createDataFrame(rows, GRANTS_SCHEMA)).collect()
    return {(r["year_clean"], r["as_of_month"]): (r["funding"], r["grants"], r["known_share"]) for r in found}


def test_a_report_replaces_the_amount_from_its_month_on(spark):
    rows = [grant("1", "2021-01-05", 1.0), grant("2", "2021-02-05", 3.0), grant("1", "2021-04-05", 5.0)]
    assert vintages(spark, rows) == {
        (2021, "2021-01"): (1.0, 1, 0.125), (2021, "2021-02"): (4.0, 2, 0.5), (2021, "2021-04"): (8.0, 2, 1.0)}


def test_a_report_that_changes_the_year_moves_the_amount(spark):
    rows = [grant("1", "2021-01-05", 2.0), grant("1", "2021-03-05", 2.0, year="2022")]
    assert vintages(spark, rows) == {
        (2021, "2021-01"): (2.0, 1, None), (2021, "2021-03"): (0.0, 0, None), (2022, "2021-03"): (2.0, 1, 1.0)}


def test_vintages_ignore_period_totals_and_rows_without_identifier(spark):
    rows = [grant("1", "2021-01-05", 2.0, year="2020-2023"), grant(None, "2021-03-05", 2.0), grant("2", "2021-02-28", 1.0)]
    assert vintages(spark, rows) == {(2021, "2021-02"): (1.0, 1, 1.0), (2021, "2021-03"): (1.0, 1, 1.0)}


def test_revisions_list_each_changed_column(spark):
    rows = [grant("1", "2021-01-05", 1.0, country="Peru"), grant("1", "2021-03-05", 2.0, country="Peru "), grant("1", "2021-03-05", 2.0, country="Peru "),
            grant("1", "2021-05-05", 1.0, country=None), grant("2", "2021-01-05"), grant(None, "2021-01-06"), grant(None, "2021-01-07", 2.0)]
    found = grant_revisions(spark.createDataFrame(rows, GRANTS_SCHEMA)).orderBy("reported_at", "column_name").collect()
    assert [(r["reported_at"].month, *tuple(r)[2:]) for r in found] == [
        (3, "country", "Peru", "Peru ", None, None), (3, "usd_disbursements_defl", None, None, 1.0, 2.0),
        (5, "country", "Peru ", None, None, None), (5, "usd_disbursements_defl", None, None, 2.0, 1.0)]


def test_search_ignores_case_accents_and_order(spark):
    texts = [("1", "Clínicas de água", None), ("2", "Water", "for clinics: WATER!"), ("3", None, "water-borne"), ("4", None, None), ("5", "Élan x2", "")]
    grants = spark.createDataFrame(texts, "row_id string, grant_title string, grant_description string")
    find = lambda query, n=20: [tuple(r)[:2] for r in search_grants(grants, query, n).collect()]
    assert find("water clinics") == find("CLINICS, wáter water") == [(1, "2"), (2, "3")]
    assert find("AGUA") == [(1, "1")] and find("elan") == find("X2") == [(1, "5")]
    assert find("water", 1) == [(1, "2")] and find("nothing") == find("?!") == []
    assert search_grants(grants.limit(0), "water").count() == 0

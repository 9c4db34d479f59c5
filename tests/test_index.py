"""The adequacy index on a hand-worked example (values derived by hand)."""

import pytest

from aidlens.operators.index import adequacy_index, highest_burden, index_summary
from aidlens.plans.stages import prepare_for_index

# (year, country, sector, amount): each amount is one grant.
GRANTS = [
    ("2021", "Kenya", "Health", 10.0), ("2021", "Kenya", "Health", 20.0), ("2021", "Kenya", "Education", 10.0),
    ("2021", "India", "Health", 20.0), ("2021", "India", "Education", 40.0),
    ("2021", "Africa, regional", "Health", 500.0), ("2020-2023", "Kenya", "Health", 900.0),
    ("2022", "Kenya", "Health", 10.0), ("2022", "Kenya", "Education", 0.0), ("2022", "Nepal", "Health", 0.0),
    ("2022", "Atlantis", "Health", 10.0), ("2022", "Atlantis", "Education", 20.0),
    ("2023", "Kenya", "Health", 30.0), ("2023", "Kenya", "Education", -10.0), ("2023", "India", "Education", 5.0),
]
CODES = [("Kenya", "KEN"), ("India", "IND"), ("Nepal", "NPL"), ("Africa, regional", None)]

# (year, country, sector) -> (C, S, G, fai, burden, grant_count)
EXPECTED = {
    (2021, "Kenya", "Health"): (40, 50, 100, 1.5, 0.6667, 2),
    (2021, "Kenya", "Education"): (40, 50, 100, 0.5, 2.0, 1),
    (2021, "India", "Health"): (60, 50, 100, 0.6667, 1.5, 1),
    (2021, "India", "Education"): (60, 50, 100, 1.3333, 0.75, 1),
    (2022, "Kenya", "Health"): (10, 20, 40, 2.0, 0.5, 1),
    (2022, "Kenya", "Education"): (10, 20, 40, 0.0, None, 1),
    (2022, "Nepal", "Health"): (0, 20, 40, None, None, 1),
    (2023, "Kenya", "Health"): (20, 30, 25, 1.25, 0.8, 1),
    (2023, "Kenya", "Education"): (20, -5, 25, None, None, 1),
    (2023, "India", "Education"): (5, -5, 25, None, None, 1),
}


@pytest.fixture()
def index(spark):
    grants = spark.createDataFrame(
        [(str(i), y, c, s, a) for i, (y, c, s, a) in enumerate(GRANTS)],
        "row_id string, year string, country string, sector_description string, usd_disbursements_defl double")
    codes = spark.createDataFrame(CODES, "country string, country_iso3 string")
    return adequacy_index(prepare_for_index(grants), codes)


def test_hand_worked_index(index):
    rows = index.collect()
    got = {(r.year_clean, r.country, r.sector_description):
           (r.c_funding, r.s_funding, r.g_funding, r.fai_score, r.burden_score, r.grant_count) for r in rows}
    assert got == EXPECTED
    keys = [(r.year_clean, r.country, r.sector_description) for r in rows]
    assert keys == sorted(keys)


def test_summary_and_highest_burden(index):
    s = index_summary(index).collect()[0]
    assert (s.cells, s.null_fai, s.under_served, s.over_served, s.median_fai) == (10, 3, 2, 4, 1.25)
    top = highest_burden(index).collect()
    assert [(r.year_clean, r.country, r.sector_description, r.burden_score) for r in top] == [
        (2021, "Kenya", "Education", 2.0)]


def test_scaling_amounts_keeps_scores(spark, index):
    grants = spark.createDataFrame(
        [(str(i), y, c, s, a * 1000) for i, (y, c, s, a) in enumerate(GRANTS)],
        "row_id string, year string, country string, sector_description string, usd_disbursements_defl double")
    codes = spark.createDataFrame(CODES, "country string, country_iso3 string")
    scaled = adequacy_index(prepare_for_index(grants), codes)
    assert [r.fai_score for r in scaled.collect()] == [r.fai_score for r in index.collect()]


def test_no_burden_gives_no_rows(spark):
    grants = spark.createDataFrame([("1", "2021", "Kenya", "Health", -1.0)],
                                   "row_id string, year string, country string, sector_description string, "
                                   "usd_disbursements_defl double")
    codes = spark.createDataFrame(CODES, "country string, country_iso3 string")
    assert highest_burden(adequacy_index(prepare_for_index(grants), codes)).count() == 0

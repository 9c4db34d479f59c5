"""Similar donors, unusual amounts, the filter cube, code suggestions and the funding shortfall."""

import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from aidlens.operators import dashboard, medians, similarity
from aidlens.operators.enrich import suggest_country_codes
from aidlens.operators.index import allocate_budget, funding_shortfall
from aidlens.operators.tagging import suggest_goal_mappings

PAID = "organization_name string, country_iso3 string, sector_description string, usd_disbursements_defl double"


def test_similar_donors_do_not_depend_on_the_blocks(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(f"donor {i % 40:02}", f"C{rng.integers(6)}", f"sector {rng.integers(4)}", float(rng.integers(-2, 9))) for i in range(400)]
    main = spark.createDataFrame(rows, PAID)
    whole = similarity.similar_donors(main, 7).collect()
    monkeypatch.setattr(similarity, "BLOCK_DONORS", 6)
    assert sorted(similarity.similar_donors(main, 7).collect()) == sorted(whole)
    assert len(whole) > 200


def test_blocks_are_compared_in_slices_of_their_dimensions():
    rng = np.random.default_rng(1)
    rows = pd.DataFrame({"organization_name": [f"d{i % 9}" for i in range(90)], "country_iso3": [f"C{i // 9}" for i in range(90)],
                         "sector_description": "s", "share": rng.normal(size=90), "_a": 0, "_b": 0, "side": 0})
    pd.testing.assert_frame_equal(similarity.compare_blocks(rows, 4, 3), similarity.compare_blocks(rows, 4))


def test_similarity_ignores_scale_and_needs_a_positive_overlap(spark):
    rows = [("a", "PER", "health", 1.0), ("a", "KEN", "health", 2.0), ("b", "PER", "health", 10.0), ("b", "KEN", "health", 20.0),
            ("c", "PER", "health", -1.0), ("d", "UGA", "health", 1.0), ("e", "PER", "health", 1.0), ("e", "PER", "health", -1.0),
            (None, "PER", "health", 1.0)]
    found = similarity.similar_donors(spark.createDataFrame(rows, PAID)).collect()
    assert sorted(tuple(r) for r in found) == [("a", 1, "b", 1.0), ("b", 1, "a", 1.0)]


def test_medians_equal_the_sorted_middle(spark):
    rng = np.random.default_rng(2)
    rows = [(None if i % 3 == 0 else f"g{int(rng.integers(9))}", float(rng.integers(1, 60))) for i in range(1501)] + [("one", 4.0), ("none", None)]
    expected = {}
    for g, v in rows:
        if v is not None:
            expected.setdefault(g, []).append(v)
    found = medians.exact_medians(spark.createDataFrame(rows, "g string, v double"), "g", "v").collect()
    assert {r["g"]: r["median"] for r in found} == {g: statistics.median(v) for g, v in expected.items()}


def test_unusual_amounts_keep_repeats_and_rows_without_donor(spark):
    rows = [("1", None, 1.0), ("2", None, 1.0), ("3", None, 100.0), ("3", None, 100.0), ("4", None, 1.0), ("5", "x", 0.0), ("6", "x", 5.0)]
    found = medians.unusual_amounts(spark.createDataFrame(rows, "row_id string, organization_name string, usd_disbursements_defl double"))
    assert [tuple(r) for r in found.collect()] == [("3", None, 100.0, 1.0, 100.0)] * 2


MAIN = "year_clean int, region_macro string, sector_description string, organization_name string, country_iso3 string, usd_disbursements_defl double"


def test_each_cube_row_equals_the_figures_of_its_slice(spark):
    rows = [(2021, "Asia", "health", "a", "NPL", 1.0), (2021, "Asia", None, "b", "NPL", 2.0), (2022, None, "health", "a", None, 4.0),
            (None, "Asia", "health", None, "IND", 8.0), (2022, "Asia", "health", "a", "IND", 16.0)]
    main = spark.createDataFrame(rows, MAIN)
    cube = dashboard.filter_cube(main).collect()
    for r in cube:
        chosen = [None if r[c] is None else [r[c]] for c in dashboard.FILTERS]
        assert tuple(r)[4:] == tuple(dashboard.funding_kpis(dashboard.slice_grants(main, *chosen)).first())
    choices = {(y if a else None, g if b else None, s if c else None, d if e else None)
               for y, g, s, d, _, _ in rows for a in (0, 1) for b in (0, 1) for c in (0, 1) for e in (0, 1)
               if (not a or y) and (not b or g) and (not c or s) and (not e or d)}
    assert {tuple(r)[:4] for r in cube} == choices and len(cube) == len(choices)


def test_cube_of_no_grants_has_the_row_without_filters(spark):
    cube = dashboard.filter_cube(spark.createDataFrame([], MAIN)).collect()
    assert [tuple(r) for r in cube] == [(None, None, None, None, None, 0, 0, 0, None, None)]


CODES = [("Côte d'Ivoire", "CIV"), ("C?te d'Ivoire", "CIV"), ("Mali", "MLI"), ("Malé", "MDV"), ("Asia", None), ("Türkiye", "TUR")]


@pytest.mark.parametrize("name, candidates, code", [
    ("COTE D'IVOIRE", 1, "CIV"), ("T?rkiye", 1, "TUR"), ("mal?", 2, None), ("MALE", 1, "MDV"), ("Atlantis", 0, None), ("asia", 0, None),
])
def test_suggested_codes(spark, name, candidates, code):
    main = spark.createDataFrame([(name, 1.5), (name, 2.0), ("Mali", 1.0), ("Mali; Togo", 1.0), (None, 1.0)],
                                 "country string, usd_disbursements_defl double")
    found = suggest_country_codes(main, spark.createDataFrame(CODES, "country string, country_iso3 string")).collect()
    assert [tuple(r) for r in found] == [(name, candidates, code, 3.5, 2)]


def test_unfunded_sectors_lack_their_whole_expected_amount(spark):
    rows = [(2021, "Mali", "health", 6.0), (2021, "MALI", "health", 2.0), (2021, "Togo", "water", 6.0), (2021, "Nowhere", "water", 2.0)]
    grants = spark.createDataFrame(rows, "year_clean int, country string, sector_description string, usd_disbursements_defl double")
    codes = spark.createDataFrame([("Mali", "MLI"), ("MALI", "MLI"), ("Togo", "TGO")], "country string, country_iso3 string")
    found = funding_shortfall(grants.withColumn("is_nda_aggregate", F.lit(False)), codes).orderBy("priority").collect()
    assert [tuple(r)[1:] for r in found] == [
        ("MLI", "water", 0.0, 4.0, 4.0, 1), ("TGO", "health", 0.0, 3.0, 3.0, 2),
        ("TGO", "water", 6.0, 3.0, -3.0, 3), ("MLI", "health", 8.0, 4.0, -4.0, 4)]


def test_a_budget_lifts_the_worst_served_to_one_level(spark):
    rows = [(2022, "MLI", "health", 0.0, 4.0), (2022, "TGO", "health", 2.0, 4.0), (2022, "TGO", "water", 9.0, 3.0), (2021, "MLI", "water", 0.0, 9.0)]
    shortfall = spark.createDataFrame(rows, "year_clean int, country_iso3 string, sector_description string, cs_funding double, expected_funding double")
    given = {tuple(r)[:2]: (r["extra_funding"], r["adequacy_after"]) for r in allocate_budget(shortfall, 4.0).collect()}
    assert given == {("MLI", "health"): (3.0, 0.75), ("TGO", "health"): (1.0, 0.75), ("TGO", "water"): (0.0, 3.0)}
    little = {tuple(r)[:2]: r["extra_funding"] for r in allocate_budget(shortfall, 1.0, 2022).collect()}
    assert little == {("MLI", "health"): 1.0, ("TGO", "health"): 0.0, ("TGO", "water"): 0.0}
    with pytest.raises(ValueError):
        allocate_budget(shortfall, 0)


def test_goals_are_suggested_by_the_share_of_stating_grants(spark):
    rows = [("11220.7", "3.1;4.1", 1.0)] * 3 + [("11220", "3;5;6;7", 1.0), ("11220", "  ", 2.0), ("11220", None, 4.0), ("11220", "junk", 8.0), ("110", "3", 1.0), (None, "3", 1.0)]
    grants = spark.createDataFrame(rows, "subsector string, sdg_focus string, usd_disbursements_defl double")
    lookup = spark.createDataFrame([(11220, [4])], "subsector_code int, goals array<int>")
    assert [tuple(r) for r in suggest_goal_mappings(grants, lookup).collect()] == [(11220, [4], 4, [3, 4, 5], 2, 6.0)]
    assert suggest_goal_mappings(grants, lookup, 0.5).first()["suggested_goals"] == [3, 4]

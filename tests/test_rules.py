"""Hand-derived cases for each cleaning, tagging and scoring rule."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidlens.functions.numeric import int_code, num, round4
from aidlens.functions.parsing import clean_year, duration_years, is_period_aggregate, parse_goal_targets
from aidlens.functions.text import WHITESPACE, clean_label
from aidlens.operators.cleaning import thematic_score
from aidlens.operators.enrich import add_country_iso3, unmatched_countries
from aidlens.operators.tagging import add_assigned_goals
from aidlens.sources.grants import MARKERS


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", T.StringType() if typ == "string" else typ)]))


def apply(spark, values, expr):
    df = one_col(spark, values).withColumn("_i", F.monotonically_increasing_id())
    return [r[0] for r in df.orderBy("_i").select(expr(F.col("v"))).collect()]


def test_whitespace_set_covers_unicode_spaces():
    for ch in ["\t", "\n", " ", " ", "　", " ", "\x1c"]:
        assert ch in WHITESPACE
    assert len(WHITESPACE) == 29


@pytest.mark.parametrize(
    "text,goals",
    [
        ("3.1;5.6;15.2", [3, 5, 15]),
        ("3.1;3.8;3", [3]),
        (" 4.1 ; ;17.19;", [4, 17]),
        ("3.b;5.6", [5]),
        ("3.b", []),
        ("0.9;18;-3;3d;nan;inf;1_0;0x1p3", []),
        ("17.99;1", [1, 17]),
        ("　 13.2\t", [13]),
        ("1e1", [10]),
        (None, []),
        ("", []),
    ],
)
def test_parse_goal_targets(spark, text, goals):
    assert apply(spark, [text], parse_goal_targets) == [goals]


def test_lenient_numbers(spark):
    values = ["  0.5 ", "1.2E-2", "n.a.", "tbd", "-", "1,250.00", "inf", "NaN", "0x1p3", "1_0", "3d", None, "1e400", "+7"]
    assert apply(spark, values, num) == [0.5, 0.012, None, None, None, None, None, None, None, None, None, None, None, 7.0]


def test_integer_codes_truncate(spark):
    assert apply(spark, ["11220.0", "11220.7", "n.a.", " 13020 ", "", None], int_code) == [11220, 11220, None, 13020, None, None]


@pytest.mark.parametrize(
    "text,years",
    [
        ("2021-2024", 3), ("2019 – 2023", 4), ("2022 - 2025 (extended)", 3), ("2021-2021", 0), ("2024-2021", None),
        ("5 YEARS", 5), ("1Year", 1), ("2 years and 6 months", 2), ("2022", 1), ("2021-24", None),
        ("2021.0", None), ("1.5 years", None), ("18 months", None), ("about 3 years", None), ("ongoing", None),
        (None, None), (" 2020–2023\t", 3),
    ],
)
def test_duration_years(spark, text, years):
    assert apply(spark, [text], duration_years) == [years]


def test_year_fields(spark):
    values = ["2021", "2021.0", " 2022", " 2020-2023 ", "2019-2022", "n.a.", "", None]
    assert apply(spark, values, is_period_aggregate) == [False, False, False, True, False, False, False, False]
    assert apply(spark, values, clean_year) == [2021, 2021, 2022, None, None, None, None, None]


def test_clean_label(spark):
    values = ["\tHealth ", "nan", " ", "　", "Kenya ", "kenya", "N/A", "T?rkiye", None]
    assert apply(spark, values, clean_label) == ["Health", None, None, None, "Kenya", "kenya", None, "T?rkiye", None]
    # idempotent
    assert apply(spark, values, lambda c: clean_label(clean_label(c))) == apply(spark, values, clean_label)


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.03125,), (1.00005,), (0.16666666,), (-2.5e-5,)], ["x"])
    # NumPy-style: scale, round half to even, unscale (1.00005 * 1e4 lies just above the tie)
    assert [r[0] for r in df.select(round4("x")).collect()] == [0.0312, 1.0001, 0.1667, -0.0]


def test_thematic_score(spark):
    rows = [
        (2.0, 2.0, 2.0, None, None, None, None),
        (0.0, 0.0, None, None, None, None, None),
        (1.0, 0.0, 0.0, None, None, None, None),
        (2.0, 1.0, None, None, None, None, None),
        (None,) * 7,
        (3.0, None, None, None, None, None, None),
    ]
    schema = T.StructType([T.StructField(m, T.DoubleType()) for m in MARKERS])
    df = spark.createDataFrame(rows, schema).withColumn("_i", F.monotonically_increasing_id())
    got = [r[0] for r in df.orderBy("_i").select(thematic_score()).collect()]
    assert got == [1.0, 0.0, 0.1667, 0.75, None, 1.5]


@pytest.fixture()
def crosswalks(spark):
    goals = T.ArrayType(T.IntegerType())
    sub = spark.createDataFrame(
        [(11220, [4]), (11250, [2, 4]), (13020, [3, 5]), (99810, [])],
        T.StructType([T.StructField("subsector_code", T.IntegerType()), T.StructField("goals", goals)]))
    sec = spark.createDataFrame(
        [(110, [4]), (310, [2, 15]), (430, [1, 10, 17]), (720, [1, 13])],
        T.StructType([T.StructField("sector_code", T.IntegerType()), T.StructField("goals", goals)]))
    return sub, sec


@pytest.mark.parametrize(
    "focus,subsector,sector,goals,source",
    [
        ("3.1;5.6;15.2", "11220", "110", [3, 5, 15], "parsed"),
        ("3.b", "11220", "110", [], "none"),
        (" ", "13020", "130", [3, 5], "inferred"),
        (None, "11250.0", "110", [2, 4], "inferred"),
        (None, "31999", "310", [2, 15], "inferred"),
        (None, "n.a.", "430", [1, 10, 17], "inferred"),
        (None, "99810", "720", [], "none"),
        (None, None, "999", [], "none"),
        (None, "11220.7", None, [4], "inferred"),
    ],
)
def test_goal_assignment(spark, crosswalks, focus, subsector, sector, goals, source):
    sub, sec = crosswalks
    df = spark.createDataFrame([(focus, subsector, sector)], "sdg_focus string, subsector string, Sector string")
    row = add_assigned_goals(df, sub, sec).collect()[0]
    assert (row["goals"], row["goal_source"]) == (goals, source)


def test_duplicate_crosswalk_key_does_not_multiply_grants(spark, crosswalks):
    sub, sec = crosswalks
    sub2 = sub.unionByName(sub)
    df = spark.createDataFrame([(None, "11220", "110")] * 3, "sdg_focus string, subsector string, Sector string")
    assert add_assigned_goals(df, sub2, sec).count() == 3


@pytest.fixture()
def codes(spark):
    return spark.createDataFrame(
        [("Kenya", "KEN"), ("T?rkiye", "TUR"), ("Türkiye", "TUR"), ("Micronesia", "FSM"),
         ("Micronesia, regional", None), ("Africa, regional", None)],
        "country string, country_iso3 string")


def test_country_iso3(spark, codes):
    names = ["Kenya", "T?rkiye", "Micronesia", "Micronesia, regional", "kenya", "Kenya; Uganda", None]
    df = spark.createDataFrame([(n,) for n in names], "country string").withColumn("_i", F.monotonically_increasing_id())
    got = [r["country_iso3"] for r in add_country_iso3(df, codes).orderBy("_i").collect()]
    assert got == ["KEN", "TUR", "FSM", None, None, None, None]


def test_unmatched_countries(spark, codes):
    names = ["Kenya", "Africa, regional", "Kenya; Uganda", "Atlantis", None, "Atlantis", "kenya"]
    df = spark.createDataFrame([(n,) for n in names], "country string")
    assert [r[0] for r in unmatched_countries(df, codes).collect()] == ["Atlantis", "kenya"]


def test_donor_retention_counts_next_year_only(spark):
    from aidlens.operators.donors import donor_retention

    # Made-up donors: A funds in 2021 and 2022, B in 2021 and 2023 (a gap), C only in 2022.
    rows = [("A", 2021), ("A", 2021), ("A", 2022), ("B", 2021), ("B", 2023), ("C", 2022), (None, 2022)]
    df = spark.createDataFrame(rows, "organization_name string, year_clean int").withColumn(
        "is_nda_aggregate", F.lit(False))
    got = {r.year_clean: (r.donors, r.retained, r.retention_rate) for r in donor_retention(df).collect()}
    assert got == {2021: (2, 1, 0.5), 2022: (2, 0, 0.0), 2023: (1, None, None)}


def test_small_amounts_and_years_with_control_characters(spark):
    from aidlens.functions.numeric import money_sum
    from aidlens.functions.parsing import clean_year

    assert spark.createDataFrame([(4e-7,)] * 10, "a double").agg(money_sum("a")).collect()[0][0] == 4e-6
    # Made-up years, two of them damaged by control characters.
    texts = ["\x012021", "2021\x7f", " 2021 ", "2021.0", "2021.5", "+2021", "", None]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, y string").select("i", clean_year("y")).collect()
    assert [r[1] for r in sorted(got)] == [None, None, 2021, 2021, None, 2021, None, None]

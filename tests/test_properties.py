"""Properties: parsers against plain-Python statements of the rules; pipeline invariants."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aidlens.functions.numeric import num
from aidlens.functions.parsing import duration_years, parse_goal_targets
from aidlens.functions.text import WHITESPACE
from aidlens.plans import stages
from aidlens.plans.dataset import Dataset
from aidlens.operators.index import adequacy_index

NUMBER = re.compile(r"[+-]?[0-9.]+([eE][+-]?[0-9]+)?")


def py_num(text):
    if text is None:
        return None
    s = text.strip(WHITESPACE)
    if not NUMBER.fullmatch(s):
        return None
    try:
        v = float(s)
    except ValueError:
        return None
    return v if math.isfinite(v) else None


def py_goals(text):
    out = set()
    for tok in (text or "").split(";"):
        v = py_num(tok)
        if v is not None and 1 <= v < 18:
            out.add(math.floor(v))
    return sorted(out)


def py_duration(text):
    if text is None:
        return None
    s = text.strip(WHITESPACE)
    ws = "[" + re.escape(WHITESPACE) + "]*"
    m = re.match(rf"([0-9]{{4}}){ws}[-–]{ws}([0-9]{{4}})", s, re.ASCII)
    if m:
        d = int(m.group(2)) - int(m.group(1))
        return d if d >= 0 else None
    m = re.match(rf"([0-9]+){ws}year", s, re.ASCII | re.IGNORECASE)
    if m:
        v = int(m.group(1))
        return v if v < 2**31 else None
    if re.fullmatch(r"[0-9]{4}", s, re.ASCII):
        return 1
    return None


def run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


PIECES = ["3", "3.1", "17.19", "18", "0.9", "-3", "+4", "3.b", "1e1", "1.2.3", "nan", "inf", "1_0", "", " ", "\t",
          "　", "\xa0", "13", "5.", ".5", "2e-1", "1E1"]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=5).map(lambda xs: ";".join(
    "".join(x) for x in xs)), min_size=50, max_size=50))
def test_goal_parsing_matches_rule(spark, texts):
    assert run(spark, texts, parse_goal_targets) == [py_goals(t) for t in texts]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.eE+-x \t　,", max_size=8)),
                min_size=50, max_size=50))
def test_lenient_number_matches_rule(spark, texts):
    assert run(spark, texts, num) == [py_num(t) for t in texts]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789- –yearYEAR s\t", max_size=14)),
                min_size=50, max_size=50))
def test_duration_matches_rule(spark, texts):
    assert run(spark, texts, duration_years) == [py_duration(t) for t in texts]


def test_pipeline_invariants(spark, sf001):
    ds = Dataset(spark, sf001)
    main = ds.main
    assert main.count() == ds.raw.count()
    flags = main.agg(*[F.sum(f"sdg_goal_{i}") for i in range(1, 18)]).collect()[0]
    long = stages.goal_long(ds.tagged, ds.lookups.goal_names)
    assert long.count() == sum(flags)
    per_goal = dict(long.groupBy("sdg_goal").count().collect())
    assert per_goal == {i: flags[i - 1] for i in range(1, 18) if flags[i - 1]}


def test_index_does_not_depend_on_partitioning(spark, sf001):
    ds = Dataset(spark, sf001)
    a = adequacy_index(ds.for_index, ds.lookups.country_codes).collect()
    b = adequacy_index(ds.for_index.repartition(13, "row_id"), ds.lookups.country_codes).collect()
    assert a == b


def test_weighted_index_sums_to_one_with_positive_amounts(spark, sf001):
    ds = Dataset(spark, sf001)
    positive = ds.for_index.where(F.col("usd_disbursements_defl") > 0)
    codes = ds.lookups.country_codes.withColumn("country_iso3", F.coalesce("country_iso3", F.lit("XXX")))
    idx = adequacy_index(positive, codes, ordered=False)
    # Sum over a country's sectors of fai * S / G is C / G / (C / G) = 1 (before rounding).
    sums = idx.groupBy("year_clean", "country").agg(
        F.sum(F.col("country_sector_share") / F.col("country_total_share") * F.col("s_funding") / F.col("g_funding"))
        .alias("w")).collect()
    assert sums and all(abs(r.w - 1) < 1e-9 for r in sums)

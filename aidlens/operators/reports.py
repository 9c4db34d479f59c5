"""Data-quality reports.

Each report is a single aggregation over the grants (one pass, partial
aggregation before any shuffle) shaped into a small result.  Percentages are
of all input rows and null on empty input.  Sums of amounts and of scores
accumulate in exact decimals, so a report does not change with partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidlens.functions.numeric import money, money_sum
from aidlens.functions.parsing import GOAL_COUNT
from aidlens.functions.text import clean_label

SCORE_DECIMAL = "decimal(20,4)"


def pct(count: F.Column, total: F.Column) -> F.Column:
    """100 x count / total, null when total is 0."""
    return F.try_divide(count.cast("double") * F.lit(100.0), total.cast("double"))


def exact_mean(c: str, decimal_type: str) -> F.Column:
    """Mean of non-null values, summed exactly; null when there are none."""
    return F.try_divide(F.sum(F.col(c).cast(decimal_type)).cast("double"), F.count(c).cast("double"))


def goal_coverage(routed: DataFrame, focus: str = "sdg_focus") -> DataFrame:
    """How grants got goals: stated, inferred or not at all.

    ``routed`` carries the raw targets, ``inferred_goals`` and the assigned
    ``goals``.  ``with_focus`` counts any non-null target text, blank
    included; ``rows_with_goals`` counts grants whose assigned set is not
    empty, the true coverage.
    """
    has_focus = F.col(focus).isNotNull()
    inferred = ~has_focus & (F.size("inferred_goals") > 0)
    counts = routed.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(has_focus).alias("with_focus"),
        F.count_if(~has_focus).alias("without_focus"),
        F.count_if(inferred).alias("inferred"),
        F.count_if(F.size("goals") > 0).alias("rows_with_goals"),
    )
    total = F.col("total_rows")
    return counts.select(
        "total_rows",
        "with_focus",
        "without_focus",
        "inferred",
        (F.col("without_focus") - F.col("inferred")).alias("unassignable"),
        (F.col("with_focus") + F.col("inferred")).alias("covered"),
        "rows_with_goals",
        pct(F.col("with_focus"), total).alias("pct_with_focus"),
        pct(F.col("inferred"), total).alias("pct_inferred"),
        pct(F.col("without_focus") - F.col("inferred"), total).alias("pct_unassignable"),
        pct(F.col("with_focus") + F.col("inferred"), total).alias("pct_covered"),
    )


def goal_distribution(tagged: DataFrame, goal_names: DataFrame, goals: str = "goals") -> DataFrame:
    """Grants tagged with each goal of ``goal_names`` (zero included).

    One aggregation computes the total and all seventeen counts together;
    the single result row is then unpivoted to one row per goal.
    """
    counts = tagged.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.array_contains(goals, i)).alias(f"g{i}") for i in range(1, GOAL_COUNT + 1)],
    )
    long = counts.unpivot("_total", [f"g{i}" for i in range(1, GOAL_COUNT + 1)], "_slot", "grant_count")
    long = long.withColumn("_goal", F.substring("_slot", 2, 3).cast("int"))
    names = goal_names.select(F.col("goal_id").cast("int").alias("sdg_goal"), F.col("goal_name").alias("sdg_goal_name"))
    joined = names.join(long, F.col("sdg_goal") == F.col("_goal"), "left")
    n = F.coalesce(F.col("grant_count"), F.lit(0)).cast("bigint")
    return joined.select(
        "sdg_goal",
        "sdg_goal_name",
        n.alias("grant_count"),
        pct(n, F.col("_total")).alias("pct_of_grants"),
    )


def column_completeness(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-null count and percentage for each named column (one row each)."""
    counts = df.agg(F.count(F.lit(1)).alias("_total"), *[F.count(c).alias(c) for c in cols])
    long = counts.unpivot("_total", list(cols), "column_name", "non_null")
    return long.select("column_name", "non_null", pct(F.col("non_null"), F.col("_total")).alias("pct_non_null"))


def column_contents(df: DataFrame, table_name: str) -> DataFrame:
    """What each column of a table holds: rows, filled values, characters of text and total of numbers.

    All columns are counted in one pass; the single result row is then turned into one row per column.
    """
    entries = []
    for place, field in enumerate(df.schema.fields, 1):
        c = F.col(f"`{field.name}`")
        text, number = isinstance(field.dataType, T.StringType), isinstance(field.dataType, T.NumericType)
        entries.append(F.struct(
            F.lit(place).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count(c).alias("filled"),
            (F.coalesce(F.sum(F.length(c)), F.lit(0)) if text else F.lit(None)).cast("bigint").alias("characters"),
            (F.sum(c) if number else F.lit(None)).cast("double").alias("total"),
        ))
    counts = df.agg(F.array(*entries).alias("_columns"))
    return counts.select(F.lit(table_name).alias("table_name"), F.explode("_columns").alias("_c")).select("table_name", "_c.*")


def duration_histogram(df: DataFrame, n: int = 15, col: str = "duration_years") -> DataFrame:
    """Row counts of the n smallest distinct durations (not the most frequent)."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(col)
        .limit(n)
    )


def year_summary(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count_if(F.col("is_nda_aggregate")).alias("aggregate_rows"),
        F.count_if(~F.col("is_nda_aggregate")).alias("other_rows"),
        F.min("year_clean").alias("min_year"),
        F.max("year_clean").alias("max_year"),
    )


def label_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct raw and cleaned values per label column.

    Values are made distinct first, so that each is cleaned once however
    many grants carry it.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in columns]))
    values = df.select(pairs.alias("_p")).select("_p.*").distinct()
    return values.withColumn("clean", clean_label("raw")).groupBy("column_name").agg(
        F.count("raw").alias("distinct_raw"),
        F.count_distinct("clean").alias("distinct_clean"),
    )


def iso_coverage(df: DataFrame) -> DataFrame:
    with_iso = F.count_if(F.col("country_iso3").isNotNull())
    total = F.count(F.lit(1))
    return df.agg(with_iso.alias("with_iso"), (total - with_iso).alias("without_iso"), total.alias("_total")).select(
        "with_iso",
        "without_iso",
        pct(F.col("with_iso"), F.col("_total")).alias("pct_with_iso"),
        pct(F.col("without_iso"), F.col("_total")).alias("pct_without_iso"),
    )


def thematic_summary(df: DataFrame, score: str = "thematic_score") -> DataFrame:
    s = F.col(score)
    return df.agg(
        F.count(s).alias("scored"),
        F.count_if(s.isNull()).alias("unscreened"),
        F.count_if(s == 0).alias("score_zero"),
        F.count_if(s == 1).alias("score_one"),
        exact_mean(score, SCORE_DECIMAL).alias("mean_score"),
    )


def gap_summary(df: DataFrame, gap: str = "commitment_gap") -> DataFrame:
    g = F.col(gap)
    return df.agg(
        F.count(g).alias("with_gap"),
        F.count_if(g > 0).alias("under_delivered"),
        F.count_if(g < 0).alias("over_delivered"),
        F.count_if(g == 0).alias("exact"),
    )


def row_fingerprint(columns: Sequence[str]) -> list[F.Column]:
    """A whole-row fingerprint: two independent hashes (64 + 32 bits) and the null pattern.

    Spark's row hashes skip nulls, so the positions of the nulls are kept as
    a bit mask beside them; rows that differ only in where a value sits do
    not share a fingerprint.
    """
    cols = [F.col(c) for c in columns]
    mask = sum((F.when(c.isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(cols)), F.lit(0))
    return [F.xxhash64(*cols).alias("_fp64"), F.hash(*cols).alias("_fp32"), mask.cast("long").alias("_nulls")]


def duplicate_rows_report(raw: DataFrame, columns: Sequence[str], row_id: str = "row_id",
                          exact: bool = False) -> DataFrame:
    """Exact copies and reused identifiers, without removing anything.

    Rows are first collapsed to distinct variants per identifier with their
    multiplicity, then variants are grouped by identifier.  Neither step
    gathers a group's rows in one task, and map-side partial aggregation
    absorbs exact copies.

    By default a variant is an identifier plus a 96-bit fingerprint of the
    whole row, so the shuffle carries a few bytes per row instead of the
    row itself (descriptions can be tens of kilobytes).  Two different rows
    would have to share an identifier and both hashes to be taken for copies.
    ``exact=True`` groups on all columns instead.
    """
    keys = list(columns) if exact else [row_id, *row_fingerprint(columns)]
    variants = raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    per_id = variants.groupBy(row_id).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
    return per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("_variants"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.coalesce(F.sum("_variants"), F.lit(0))).cast("bigint").alias("exact_copies"),
        F.count_if(F.col("_rows") > 1).alias("repeated_ids"),
        F.coalesce(F.sum(F.when(F.col("_rows") > 1, F.col("_rows"))), F.lit(0)).cast("bigint").alias("rows_with_repeated_id"),
        F.count_if(F.col("_variants") > 1).alias("changed_ids"),
    )


def thematic_by_sector(df: DataFrame, sector: str = "sector_description") -> DataFrame:
    return df.groupBy(sector).agg(
        F.count(F.lit(1)).alias("grants"),
        F.count("thematic_score").alias("scored"),
        exact_mean("thematic_score", SCORE_DECIMAL).alias("mean_score"),
        money_sum("usd_disbursements_defl").alias("funding"),
    )


def commitment_delivery_by_donor(df: DataFrame, donor: str = "organization_name") -> DataFrame:
    """Committed against disbursed per donor, over grants reporting both."""
    rows = df.where(F.col("commitment_gap").isNotNull())
    sums = rows.groupBy(donor).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(money("usd_commitment_defl")).alias("_c"),
        F.sum(money("usd_disbursements_defl")).alias("_d"),
    )
    committed = F.col("_c").cast("double")
    disbursed = F.col("_d").cast("double")
    return sums.select(
        donor,
        "rows",
        committed.alias("committed"),
        disbursed.alias("disbursed"),
        (F.col("_c") - F.col("_d")).cast("double").alias("gap"),
        F.try_divide(disbursed, committed).alias("delivery_ratio"),
    )


def invalid_value_counts(checks: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per check: non-null raw values and those the cleaning rules reject.

    ``checks`` has, for each name, a boolean ``<name>__present`` and
    ``<name>__invalid`` column.
    """
    counts = checks.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(f"{n}__present")).alias(f"{n}__present") for n in names],
        *[F.count_if(F.col(f"{n}__invalid")).alias(f"{n}__invalid") for n in names],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"{n}__present").alias("non_null"),
                           F.col(f"{n}__invalid").alias("invalid")) for n in names])
    )
    long = counts.select("_total", stacked.alias("_c")).select("_total", "_c.*")
    return long.select(
        "column_name", "non_null", "invalid",
        F.try_divide(F.col("invalid").cast("double"), F.col("_total").cast("double")).alias("invalid_share"),
    )

"""Row-level cleaning of grants: amounts, durations, years, labels, scores.

Every operator here is a narrow projection: it keeps the row count, needs no
shuffle and stays inside whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.functions.numeric import num, round4
from aidlens.functions.parsing import (
    AGGREGATE_YEAR_LABEL,
    clean_year,
    duration_years,
    is_period_aggregate,
)
from aidlens.functions.text import clean_label
from aidlens.sources.grants import MARKERS

LABEL_COLUMNS = (
    "organization_name",
    "Donor_country",
    "region_macro",
    "region",
    "country",
    "sector_description",
    "subsector_description",
    "channel_name",
)

EXPORT_DROPPED = ("row_id", "additional_info", "channel_code", "Sector", "subsector")

# Recipient labels that name several countries or none in particular.
NON_COUNTRY_TERMS = ("regional", "unspecified", "global", "bilateral", "ex-yugoslavia", ";")


def coerce_numeric(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace each column by its lenient numeric value (junk becomes null)."""
    return df.withColumns({c: num(F.col(c).cast("string")) for c in cols})


def add_commitment_value(df: DataFrame, col: str = "usd_commitment_defl", out: str = "usd_commitment_value") -> DataFrame:
    return df.withColumn(out, num(col))


def add_duration_years(df: DataFrame, col: str = "expected_duration", out: str = "duration_years") -> DataFrame:
    return df.withColumn(out, duration_years(col))


def add_year_fields(df: DataFrame, col: str = "year", label: str = AGGREGATE_YEAR_LABEL) -> DataFrame:
    """Append ``is_nda_aggregate`` (never null) and the numeric ``year_clean``."""
    return df.withColumns({"is_nda_aggregate": is_period_aggregate(col, label), "year_clean": clean_year(col)})


def clean_labels(df: DataFrame, cols: Iterable[str] = LABEL_COLUMNS) -> DataFrame:
    """Strip Unicode white space from label columns; empty and null-like text becomes null."""
    return df.withColumns({c: clean_label(c) for c in cols if c in df.columns})


def drop_export_columns(df: DataFrame, cols: Iterable[str] = EXPORT_DROPPED) -> DataFrame:
    return df.drop(*[c for c in cols if c in df.columns])


def thematic_score(markers: Iterable[str] = MARKERS):
    """Mean marker intensity on a 0..1 scale over screened (non-null) markers."""
    markers = list(markers)
    total = sum((F.coalesce(F.col(m), F.lit(0.0)) for m in markers), F.lit(0.0))
    screened = sum((F.col(m).isNotNull().cast("int") for m in markers), F.lit(0))
    return round4(F.try_divide(total, screened * F.lit(2.0)))


def add_thematic_score(df: DataFrame, markers: Iterable[str] = MARKERS, out: str = "thematic_score") -> DataFrame:
    return df.withColumn(out, thematic_score(markers))


def add_commitment_gap(
    df: DataFrame, commitment: str = "usd_commitment_defl", disbursement: str = "usd_disbursements_defl",
    out: str = "commitment_gap",
) -> DataFrame:
    """Commitment minus disbursement: positive means under-delivered."""
    return df.withColumn(out, F.col(commitment) - F.col(disbursement))


def is_single_country(country: str = "country"):
    """False for regional, unspecified and multi-country labels (case-insensitive)."""
    pattern = "|".join(re.escape(t) for t in NON_COUNTRY_TERMS)
    return ~F.lower(F.col(country)).rlike(pattern)


def time_series_filter() -> F.Column:
    """Rows usable in a time series: not a multi-year total, with a clean year."""
    return ~F.col("is_nda_aggregate") & F.col("year_clean").isNotNull()

"""Country codes for recipient names.

The lookup maps exact, case-sensitive names to ISO 3166 alpha-3 codes.
Several spellings may share a code, and regional or unspecified labels are
keys with a null code ("known, but not a country").  The join is on the
cleaned name, so it must run after :func:`clean_labels`.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidlens.functions.numeric import money_sum


def country_lookup(country_codes: DataFrame) -> DataFrame:
    """One row per known name: ``_cc_name``, ``country_iso3``, ``_cc_known``."""
    return (
        country_codes.where(F.col("country").isNotNull())
        .groupBy(F.col("country").alias("_cc_name"))
        .agg(F.min("country_iso3").alias("country_iso3"))
        .withColumn("_cc_known", F.lit(True))
    )


def add_country_iso3(
    df: DataFrame, country_codes: DataFrame, country: str = "country", known: str | None = None
) -> DataFrame:
    """Append ``country_iso3`` by exact lookup of the cleaned name.

    With ``known`` set, also append a non-null flag telling whether the name
    is a key of the lookup (a regional label is known but has no code).
    """
    out = df.join(country_lookup(country_codes), F.col(country) == F.col("_cc_name"), "left")
    if known:
        out = out.withColumn(known, F.coalesce(F.col("_cc_known"), F.lit(False)))
    return out.drop("_cc_name", "_cc_known")


def unmatched_countries(df: DataFrame, country_codes: DataFrame, country: str = "country") -> DataFrame:
    """Distinct cleaned names that are not lookup keys, skipping nulls and ';' lists."""
    names = (
        df.select(F.col(country).alias("country"))
        .where(F.col("country").isNotNull() & ~F.col("country").contains(";"))
        .distinct()
    )
    keys = country_codes.select(F.col("country").alias("_cc_name"))
    return names.join(keys, F.col("country") == F.col("_cc_name"), "left_anti").orderBy("country")


@F.pandas_udf(T.StringType())
def folded(names: pd.Series) -> pd.Series:
    """Names in lower case without combining marks, after canonical decomposition."""
    def fold(name: str | None) -> str | None:
        if name is None:
            return None
        return "".join(ch for ch in unicodedata.normalize("NFD", name) if unicodedata.category(ch)[0] != "M").lower()

    return names.map(fold, na_action="ignore")


WILDCARD = "?"


def _with_mask(names: DataFrame, name: str, prefix: str) -> DataFrame:
    """Append the folded name and its mask, which keeps only the places of the wildcards."""
    return names.withColumn(f"_{prefix}", folded(name)).withColumn(f"_{prefix}_mask", F.regexp_replace(f"_{prefix}", r"(?s)[^?]", "."))


def _masked(name: str, mask: str) -> Column:
    """``name`` with a wildcard wherever ``mask`` has one; both have equally many characters."""
    hide = lambda ch, m: F.when(m == WILDCARD, m).otherwise(ch)
    return F.array_join(F.zip_with(F.split(name, ""), F.split(mask, ""), hide), "")


def suggest_country_codes(main: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Codes for names that the lookup misses by case, accents or garbled letters only.

    ``?`` stands for any one character, in names and in lookup keys.  Names are not
    compared pair by pair: for every combination of wildcard places that occurs among
    names and keys of a length, both sides hide the places of either and are then
    joined on what is left.  A name that fits several codes gets no suggestion.
    """
    totals = main.where(F.col("country").isNotNull() & ~F.col("country").contains(";")).groupBy("country").agg(
        money_sum("usd_disbursements_defl").alias("funding"), F.count(F.lit(1)).alias("grants"))
    known = country_codes.select("country").distinct()
    names = _with_mask(totals.join(known, "country", "left_anti"), "country", "n")
    keys = _with_mask(country_codes.where(F.col("country_iso3").isNotNull()), "country", "k").select("_k", "_k_mask", "country_iso3")

    masks = names.select("_n_mask").distinct().join(keys.select("_k_mask").distinct(), F.length("_n_mask") == F.length("_k_mask"))
    hidden_names = names.join(masks, "_n_mask").select("country", "_n_mask", "_k_mask", _masked("_n", "_k_mask").alias("_hidden"))
    hidden_keys = keys.join(masks, "_k_mask").select("country_iso3", "_n_mask", "_k_mask", _masked("_k", "_n_mask").alias("_hidden"))
    fits = hidden_names.join(hidden_keys, ["_n_mask", "_k_mask", "_hidden"]).groupBy("country").agg(
        F.count_distinct("country_iso3").alias("_codes"), F.min("country_iso3").alias("_code"))
    return names.join(fits, "country", "left").select(
        "country", F.coalesce("_codes", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("_codes") == 1, F.col("_code")).alias("suggested_iso3"), "funding", "grants")

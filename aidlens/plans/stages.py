"""The four pipeline stages as lazy DataFrame transformations.

raw grants -> tagged (goal flags) -> cleaned main -> enriched main -> index

Each stage is a pure function of DataFrames.  Composed, they form one lazy
plan: Catalyst prunes whatever a downstream query does not use, so a report
that needs three columns does not pay for the other forty-seven.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.operators.cleaning import (
    LABEL_COLUMNS,
    add_commitment_gap,
    add_duration_years,
    add_thematic_score,
    add_year_fields,
    clean_labels,
    coerce_numeric,
    drop_export_columns,
)
from aidlens.operators.enrich import add_country_iso3
from aidlens.operators.tagging import GOAL_FLAGS, add_assigned_goals, add_goal_flags, add_goal_names, explode_goals
from aidlens.sources.grants import Lookups

CLEAN_ADDED = ("duration_years", "is_nda_aggregate", "year_clean")
ENRICH_ADDED = ("country_iso3", "thematic_score", "commitment_gap")


def tag(raw: DataFrame, lookups: Lookups, keep_goals: bool = False) -> DataFrame:
    """Stage one: the raw columns unchanged, then the seventeen goal flags.

    With ``keep_goals`` the goal array and its route stay as ``goals`` and
    ``goal_source`` at the end, for jobs that explode or report on them.
    """
    with_goals = add_assigned_goals(raw, lookups.subsector_goals, lookups.sector_goals)
    flagged = add_goal_flags(with_goals)
    extra = ["goals", "goal_source"] if keep_goals else []
    passthrough = [c for c in raw.columns]
    return flagged.select(*passthrough, *GOAL_FLAGS, *extra)


def clean(tagged: DataFrame, keep_row_id: bool = False) -> DataFrame:
    """Stage two: coerce commitments, parse durations and years, strip labels, drop five columns.

    With ``keep_row_id`` the identifier stays as a trailing helper column.
    """
    if keep_row_id:
        tagged = tagged.withColumn("_row_id", F.col("row_id"))
    out = add_duration_years(coerce_numeric(tagged, ("usd_commitment_defl",)))
    out = add_year_fields(out)
    out = clean_labels(out, LABEL_COLUMNS)
    out = drop_export_columns(out)
    helpers = ("goals", "goal_source", "_row_id")
    body = [c for c in out.columns if c not in CLEAN_ADDED and c not in helpers]
    tail = [c for c in helpers if c in out.columns]
    return out.select(*body, *CLEAN_ADDED, *tail)


def enrich(cleaned: DataFrame, lookups: Lookups) -> DataFrame:
    """Stage three: ISO code, thematic score and commitment gap."""
    out = add_country_iso3(cleaned, lookups.country_codes)
    out = add_thematic_score(out)
    out = add_commitment_gap(out)
    helpers = ("goals", "goal_source", "_row_id")
    body = [c for c in cleaned.columns if c not in helpers]
    tail = [c for c in helpers if c in cleaned.columns]
    return out.select(*body, *ENRICH_ADDED, *tail)


def prepare_for_index(raw: DataFrame) -> DataFrame:
    """The few cleaned columns the index needs, without tagging."""
    return clean_labels(
        add_year_fields(raw.select("row_id", "year", "country", "sector_description", "usd_disbursements_defl",
                                   *([c for c in ("reported_at",) if c in raw.columns]))),
        ("country", "sector_description"),
    )


LONG_LABELS = ("region_macro", "region", "country", "sector_description", "subsector_description",
               "organization_name", "Donor_country")
LONG_COLUMNS = ("sdg_goal", "sdg_goal_name", "row_id", "year_clean", "is_nda_aggregate", *LONG_LABELS,
                "usd_disbursements_defl", "type_of_flow")


def goal_long(tagged_with_goals: DataFrame, goal_names: DataFrame) -> DataFrame:
    """One row per grant and goal, with goal name, year fields and cleaned labels."""
    base = clean_labels(add_year_fields(tagged_with_goals), LONG_LABELS)
    return goal_long_from_main(base, goal_names)


def goal_long_from_main(main: DataFrame, goal_names: DataFrame) -> DataFrame:
    """The long table from rows that already hold cleaned labels, year fields and goals.

    Takes ``row_id`` from ``_row_id`` when the main table kept it that way.
    """
    if "_row_id" in main.columns:
        main = main.withColumn("row_id", F.col("_row_id"))
    rows = main.select("goals", "row_id", "year_clean", "is_nda_aggregate", *LONG_LABELS,
                       "usd_disbursements_defl", "type_of_flow")
    return add_goal_names(explode_goals(rows), goal_names).select(*LONG_COLUMNS)


def sorted_goal_long(long: DataFrame) -> DataFrame:
    """The export order of the long table: by goal, then macro-region with nulls last.

    The two keys have few distinct values and one goal can hold a third of
    the rows; ``row_id`` is added as a tie-break (order within a goal and
    region is free) so that the range partitioning of the sort can split a
    hot goal over many tasks.
    """
    return long.orderBy(F.col("sdg_goal").asc(), F.col("region_macro").asc_nulls_last(), F.col("row_id").asc())



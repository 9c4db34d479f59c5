"""Goal tagging: stated targets, crosswalk inference and the goal flags.

A grant's goal set comes from its stated targets when ``sdg_focus`` is not
blank (with no fallback, even when nothing parses), otherwise from its
purpose codes through two crosswalks: the 5-digit subsector code first, the
3-digit sector code second.  A subsector hit with an empty goal list still
wins over the sector.

Crosswalks are tiny, fixed-size tables.  The joins carry no broadcast hint:
Spark broadcasts them because their measured size is far below
``spark.sql.autoBroadcastJoinThreshold``, and falls back to a shuffled join
by itself if a crosswalk were ever large.  Either way no grant row moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.functions.numeric import int_code, money_sum
from aidlens.functions.parsing import GOAL_COUNT, parse_goal_targets
from aidlens.functions.text import is_blank

GOAL_FLAGS = tuple(f"sdg_goal_{i}" for i in range(1, GOAL_COUNT + 1))



def _crosswalk(table: DataFrame, key: str, alias: str) -> DataFrame:
    # One row per code; a repeated code would otherwise multiply grants.
    return (
        table.select(F.col(key).cast("int").alias(f"_{alias}_code"), F.col("goals").alias(f"_{alias}_goals"))
        .groupBy(f"_{alias}_code")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(f"_{alias}_goals")))).alias(f"_{alias}_goals"))
        .withColumn(f"_{alias}_hit", F.lit(True))
    )


def add_parsed_goals(df: DataFrame, focus: str = "sdg_focus", out: str = "parsed_goals") -> DataFrame:
    """Append the sorted goal numbers stated in the targets column."""
    return df.withColumn(out, parse_goal_targets(focus))


def add_inferred_goals(
    df: DataFrame,
    subsector_goals: DataFrame,
    sector_goals: DataFrame,
    subsector: str = "subsector",
    sector: str = "Sector",
    out: str = "inferred_goals",
) -> DataFrame:
    """Append goals looked up from the purpose codes; never null."""
    sub = _crosswalk(subsector_goals, "subsector_code", "sub")
    sec = _crosswalk(sector_goals, "sector_code", "sec")
    joined = (
        df.withColumn("_sub_key", int_code(subsector))
        .withColumn("_sec_key", int_code(sector))
        .join(sub, F.col("_sub_key") == F.col("_sub_code"), "left")
        .join(sec, F.col("_sec_key") == F.col("_sec_code"), "left")
    )
    goals = (
        F.when(F.col("_sub_hit"), F.col("_sub_goals"))
        .when(F.col("_sec_hit"), F.col("_sec_goals"))
        .otherwise(F.array().cast("array<int>"))
    )
    return joined.withColumn(out, goals).drop(
        "_sub_key", "_sec_key", "_sub_code", "_sec_code", "_sub_goals", "_sec_goals", "_sub_hit", "_sec_hit"
    )


def add_assigned_goals(
    df: DataFrame,
    subsector_goals: DataFrame,
    sector_goals: DataFrame,
    focus: str = "sdg_focus",
    out: str = "goals",
    source: str | None = "goal_source",
    keep_routes: bool = False,
) -> DataFrame:
    """Append each grant's goal set and, optionally, the route that gave it.

    ``goal_source`` is ``parsed`` or ``inferred`` by route, and ``none`` when
    the set is empty.
    """
    routed = add_inferred_goals(add_parsed_goals(df, focus), subsector_goals, sector_goals)
    stated = ~is_blank(focus)
    routed = routed.withColumn(out, F.when(stated, F.col("parsed_goals")).otherwise(F.col("inferred_goals")))
    if source:
        routed = routed.withColumn(
            source,
            F.when(F.size(out) == 0, F.lit("none")).when(stated, F.lit("parsed")).otherwise(F.lit("inferred")),
        )
    if not keep_routes:
        routed = routed.drop("parsed_goals", "inferred_goals")
    return routed


def add_goal_flags(df: DataFrame, goals: str = "goals", n: int = GOAL_COUNT) -> DataFrame:
    """Append ``sdg_goal_1`` .. ``sdg_goal_n`` as 0/1 integers."""
    return df.withColumns(
        {f"sdg_goal_{i}": F.expr(f"CAST(array_contains(`{goals}`, {i}) AS INT)") for i in range(1, n + 1)}
    )


def explode_goals(df: DataFrame, goals: str = "goals", out: str = "sdg_goal") -> DataFrame:
    """One row per grant and goal of its set; untagged grants give no row.

    Each row carries the grant's full amount: goal totals overlap and are
    not meant to add up to total funding.
    """
    return df.withColumn(out, F.explode(goals))


def add_goal_names(df: DataFrame, goal_names: DataFrame, goal: str = "sdg_goal") -> DataFrame:
    """Attach ``sdg_goal_name`` by goal number (left join on a 17-row table)."""
    names = goal_names.select(F.col("goal_id").alias("_goal_id"), F.col("goal_name").alias("sdg_goal_name"))
    return df.join(names, F.col(goal) == F.col("_goal_id"), "left").drop("_goal_id")


MOST_GOALS = 3  # that the lookup gives a code


def suggest_goal_mappings(grants: DataFrame, subsector_goals: DataFrame, min_share: float = 0.25) -> DataFrame:
    """Goals for each five-digit purpose code, learned from the grants that state their targets.

    A goal is suggested if at least ``min_share`` of a code's stating grants name it, the three
    most frequent at most.  ``waiting_grants`` state nothing and depend on the lookup.
    """
    blank = is_blank("sdg_focus")
    rows = grants.select(int_code("subsector").alias("_code"), parse_goal_targets("sdg_focus").alias("_goals"), blank.alias("_waits"),
                         "usd_disbursements_defl").where(F.col("_code").between(10000, 99999))
    named = [F.struct((-F.count_if(F.array_contains("_goals", g))).alias("n"), F.lit(g).alias("goal")) for g in range(1, GOAL_COUNT + 1)]
    codes = rows.groupBy("_code").agg(
        F.count_if(F.size("_goals") > 0).alias("stating_grants"), F.array_sort(F.array(*named)).alias("_named"),
        F.count_if("_waits").alias("waiting_grants"), money_sum(F.when(F.col("_waits"), F.col("usd_disbursements_defl"))).alias("_funding"))
    often = F.filter(F.slice("_named", 1, MOST_GOALS), lambda g: (g["n"] < 0) & (-g["n"] >= F.col("stating_grants") * min_share))
    mapped = subsector_goals.select(F.col("subsector_code").alias("_known"), F.array_sort("goals").alias("mapped_goals"))
    return codes.join(mapped, F.col("_code") == F.col("_known"), "left").select(
        F.col("_code").alias("subsector_code"), "mapped_goals", "stating_grants", F.array_sort(F.transform(often, lambda g: g["goal"])).alias("suggested_goals"),
        "waiting_grants", F.coalesce("_funding", F.lit(0.0)).alias("waiting_funding"))

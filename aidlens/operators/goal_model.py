"""A goal tagger learned from grants that state their targets.

Grants without stated targets are normally tagged through the purpose-code
crosswalks.  This model learns the crosswalk from the data instead: for each
feature value (the subsector code, the sector code, the sector label) it
keeps the goals stated by at least ``threshold`` of the training grants
carrying that value.  A grant is tagged from its most specific feature value
seen in at least ``min_support`` training grants.

Training is one pass: every labelled grant is exploded to (feature, value,
goal) entries plus one support entry per feature, and a single aggregation
counts them.  The model, one small row per feature value, is then
written to the shared folder, which shows Spark that it is small enough to
broadcast, and joined to the grants to tag.  Nothing is random, so the same input gives the same
model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.functions.numeric import int_code
from aidlens.functions.text import clean_label
from aidlens.sources.store import stored

# Feature columns, most specific first.
FEATURES = ("sub", "sec", "label")


def add_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "sub": int_code("subsector").cast("string"),
            "sec": int_code("Sector").cast("string"),
            "label": clean_label("sector_description"),
        }
    )


# Goal number standing for "the grant itself" when counting a value's support.
_SUPPORT = 0


@dataclass(frozen=True)
class GoalModel:
    """Per feature value: training support and the goals kept for it."""

    table: DataFrame  # feature, value, support, goals
    min_support: int

    def predict(self, df: DataFrame, out: str = "predicted_goals") -> DataFrame:
        """Append the predicted sorted goal set (possibly empty) to every row."""
        rows = add_features(df)
        choice = None
        for feat in FEATURES:
            t = self.table.where(F.col("feature") == feat).select(
                F.col("value").alias(f"_{feat}_v"), F.col("support").alias(f"_{feat}_n"),
                F.col("goals").alias(f"_{feat}_g"),
            )
            rows = rows.join(t, F.col(feat) == F.col(f"_{feat}_v"), "left")
            ok = F.col(f"_{feat}_n") >= self.min_support
            choice = F.when(ok, F.col(f"_{feat}_g")) if choice is None else choice.when(ok, F.col(f"_{feat}_g"))
        rows = rows.withColumn(out, choice.otherwise(F.array().cast("array<int>")))
        helpers = [c for feat in FEATURES for c in (f"_{feat}_v", f"_{feat}_n", f"_{feat}_g")]
        return rows.drop(*helpers, *FEATURES)


def train(labelled: DataFrame, goals: str = "parsed_goals", threshold: float = 0.4,
          min_support: int = 2) -> GoalModel:
    """Learn per-feature goal sets from rows with a non-empty goal column."""
    entries = add_features(labelled).select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES])).alias("_f"),
        F.explode(F.concat(F.col(goals), F.array(F.lit(_SUPPORT)))).alias("goal"),
    ).select("_f.feature", "_f.value", "goal").where(F.col("value").isNotNull())
    counts = entries.groupBy("feature", "value", "goal").agg(F.count(F.lit(1)).alias("hits"))
    per_value = counts.groupBy("feature", "value").agg(
        F.max(F.when(F.col("goal") == _SUPPORT, F.col("hits"))).alias("support"),
        F.collect_list(F.when(F.col("goal") != _SUPPORT, F.struct("goal", "hits"))).alias("_cand"),
    )
    table = per_value.select(
        "feature", "value", "support",
        F.array_sort(F.transform(
            F.filter("_cand", lambda c: c["hits"] >= F.col("support") * threshold), lambda c: c["goal"]
        )).alias("goals"),
    )
    return GoalModel(stored(table, "goal-model"), min_support)


def micro_f1(df: DataFrame, predicted: str, gold: str) -> F.Column:
    """Micro-averaged F1 of two set-valued columns, as an aggregate expression."""
    tp = F.sum(F.size(F.array_intersect(predicted, gold)))
    fp = F.sum(F.size(F.array_except(predicted, gold)))
    fn = F.sum(F.size(F.array_except(gold, predicted)))
    return F.try_divide((tp * 2).cast("double"), (tp * 2 + fp + fn).cast("double"))

"""Exact medians per group, and the amounts far away from them.

One donor may hold a large share of all rows, and so may the rows without a
donor, so no group is ever sorted in one task.  Equal amounts are counted first
and the counts dealt into ranges of (group, amount).  Running totals over the
ranges of a group tell which one or two of them hold its middle rows, and only
the amounts of those ranges are looked at one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidlens.sources.store import stored


def exact_medians(rows: DataFrame, group: str, value: str, out: str = "median") -> DataFrame:
    """The median of ``value`` per ``group``, null being a group of its own.

    The mean of the two middle values where their number is even; null values are
    skipped.  The counted amounts are written to the shared folder in their ranges, so
    that all later steps see the same ranges even if an executor is lost.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    dealt = counts.repartitionByRange(group, value).withColumn("_range", F.spark_partition_id())
    counts = stored(dealt, "value-counts")

    before = Window.partitionBy(group).orderBy("_range")
    ranges = counts.groupBy(group, "_range").agg(F.sum("_n").alias("_size")).withColumns({
        "_until": F.sum("_size").over(before), "_total": F.sum("_size").over(Window.partitionBy(group))})
    lower, upper = F.expr("(_total + 1) div 2"), F.expr("_total div 2 + 1")
    start = F.col("_until") - F.col("_size")
    middle = ranges.where((start < upper) & (F.col("_until") >= lower)).select(
        F.col(group).alias("_group"), F.col("_range").alias("_r"), start.alias("_start"), lower.alias("_lower"), upper.alias("_upper"))

    within = Window.partitionBy(group, "_range").orderBy(value)
    ranked = counts.join(middle, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_r"))).withColumn(
        "_until", F.col("_start") + F.sum("_n").over(within))
    first = F.col("_until") - F.col("_n") + 1
    return ranked.groupBy(group).agg((
        F.max(F.when((first <= F.col("_lower")) & (F.col("_until") >= F.col("_lower")), F.col(value))) / 2
        + F.max(F.when((first <= F.col("_upper")) & (F.col("_until") >= F.col("_upper")), F.col(value))) / 2
    ).alias(out))


def unusual_amounts(grants: DataFrame, factor: float = 100.0, donor: str = "organization_name",
                    amount: str = "usd_disbursements_defl") -> DataFrame:
    """Grants at least ``factor`` times above or below their donor's median amount.

    Only finite amounts above 0 count.  Repeated rows count and appear each time.
    """
    paid = grants.where((F.col(amount) > 0) & (F.col(amount) < float("inf")))
    medians = exact_medians(paid, donor, amount, "donor_median").withColumnRenamed(donor, "_donor")
    ratio = F.col(amount) / F.col("donor_median")
    return paid.join(medians, F.col(donor).eqNullSafe(F.col("_donor"))).withColumn("ratio", ratio).where(
        (F.col("ratio") >= factor) | (F.col("ratio") <= 1 / factor)).select("row_id", donor, amount, "donor_median", "ratio")

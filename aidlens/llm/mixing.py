"""Mixing sources to target weights, with DataFrame operations only.

Every document gets a hash-random key.  Within its source, documents are ranked
by that key in ranges of bounded size: word counts are summed per range, range
sums are prefix-summed, and a window inside each range completes the running
total.  No task ever holds a whole source, however large.  The source's exact
budget then cuts the running total: whole epochs first, then the documents in
front of the cut once more.  Reruns agree, since keys are hashes of the ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidlens.llm.tables import corpus_table, stored

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
RANGE_ROWS = 20_000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame) -> DataFrame:
    """Give sources, in code-point order with null last, the weights 1, 2, 3, 1, 2, 3, ..."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((place - 1) % 3 + 1).cast("double"))


def fill_targets(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Share the total size among ``sources`` (source, source_size, weight) by weight.

    A target stops at ``max_epochs`` times the source's size; what it leaves is
    reshared by weight until no target is above its limit.  With sources sorted
    by limit per weight, the final share per unit of weight is the largest of
    the shares that arise when the first 0, 1, 2, ... sources are at their limit.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    shares = sources.withColumn("_share", left / weight_left)
    return shares.withColumn("target", F.least(cap, F.col("weight") * F.max("_share").over(everything))).drop("_share")


def plan_mix(docs: DataFrame, weights=cycling_weights, max_epochs: float = MAX_EPOCHS, id_col: str = "doc_id",
             source_col: str = "source", text_col: str = "text", seed: int = 1) -> DataFrame:
    """How many words of each document the mix takes.

    ``weights`` adds a positive column ``weight`` to the table of sources
    (source, source_size).  Returns per document: id, source, key, size,
    source_size, target, taken, and copies (epochs that use it, the last one
    perhaps in part).  The documents' ``taken`` sum to the source's rounded
    target.  Null sources form one source; null texts have size 0 and add nothing.
    """
    sized = stored(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                    F.xxhash64(F.lit(seed), F.col(id_col)).alias("key")),
        "mix-sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"))
    targets = stored(
        fill_targets(weights(sources), max_epochs)
        .withColumn("_ranges", F.ceil(F.col("_rows") / RANGE_ROWS))
        .withColumn("_epochs", F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0))
        .withColumn("_rest", F.round("target").cast("long") - F.col("_epochs") * F.col("source_size"))
        .withColumnRenamed("source", "_source"),
        "mix-targets",
    )
    # The top 31 bits of the key, scaled to the source's number of ranges.
    place = F.shiftrightunsigned(F.col("key").bitwiseXOR(F.lit(-(2**63))), 33)
    rows = sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_range", F.shiftright(place * F.col("_ranges"), 31))
    ranges = rows.groupBy("_source", "_range").agg(F.sum("size").alias("_in_range"))
    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = stored(ranges.select(F.col("_source").alias("_s"), F.col("_range").alias("_r"),
                                  F.coalesce(F.sum("_in_range").over(earlier), F.lit(0)).alias("_before_range")), "mix-ranges")
    inside = Window.partitionBy("_source", "_range").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.col("_before_range") + F.sum("size").over(inside) - F.col("size")
    partly = F.greatest(F.lit(0), F.least(F.col("size"), F.col("_rest") - before))
    return (
        rows.join(ranges, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
        .withColumn("_partly", partly)
        .select("id", "source", "key", "size", "source_size", "target",
                (F.col("_epochs") * F.col("size") + F.col("_partly")).cast("long").alias("taken"),
                (F.col("_epochs") + (F.col("_partly") > 0).cast("long")).alias("copies"))
    )


def mix_documents(docs: DataFrame, weights=cycling_weights, max_epochs: float = MAX_EPOCHS, id_col: str = "doc_id",
                  source_col: str = "source", text_col: str = "text", seed: int = 1) -> DataFrame:
    """The mixed corpus: each document once per epoch that uses it, columns unchanged.

    Texts stay whole, so a source exceeds its target by at most the rest of the
    document on the cut.  Only each source's cut point is joined to the
    documents, never the plan for every document.  Documents without words are
    in no budget and stay once.
    """
    plan = plan_mix(docs, weights, max_epochs, id_col, source_col, text_col, seed)
    base = F.floor(F.round("target") / F.col("source_size"))
    cuts = stored(
        plan.where("size > 0").groupBy(F.col("source").alias("_source")).agg(
            F.max(base).alias("_epochs"),
            F.max(F.when(F.col("copies") > base, F.struct("key", "id"))).alias("_cut")),
        "mix-cuts",
    )
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}  # own names, whatever the columns are called
    rows = docs.select(*[docs[c].alias(n) for c, n in names.items()])
    here = F.struct(F.xxhash64(F.lit(seed), F.col(names[id_col])).alias("key"), F.col(names[id_col]).alias("id"))
    copies = F.when(word_count(F.col(names[text_col])) == 0, 1).otherwise(
        F.col("_epochs") + F.coalesce((here <= F.col("_cut")).cast("long"), F.lit(0)))
    return (
        rows.join(cuts, F.col(names[source_col]).eqNullSafe(F.col("_source")), "left")
        .withColumn("_copies", copies.cast("int"))
        .where("_copies > 0")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*[F.col(n).alias(c) for c, n in names.items()])
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes from each, sources weighted 1, 2, 3 in turn and repeated three times at most."""
    plan = plan_mix(corpus_table(spark, folder, "documents"))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source", "copies")

"""Exact deduplication by distributed most-significant-digit radix partitioning.

Texts are compared by their own bytes, from the front.  Every level takes the
next run of bytes as a digit and splits each group by it; a document leaves as
soon as it is alone in its group or its text has ended.  The first level uses
the text's length and a short digit, so that most documents leave without their
text being compared; later digits grow, so that even very long copies end after
a few levels.  Equality needs no digest.

A level counts its groups with map-side partial aggregation and joins the
counts back to the rows.  A group that holds a third of all rows is one row on
the counted side, and adaptive execution splits the other side.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.llm.tables import corpus_table, stored

FIRST_DIGIT = 16
NEXT_DIGIT = 4096
GROWTH = 16


def fold_ascii_case(text: Column) -> Column:
    """Lower-case A-Z only; null becomes the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def mark_copies(docs: DataFrame, payload: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group rows whose texts are equal but for the case of A-Z.

    Returns one row per row of ``docs``: ``payload`` as given, ``keep_id`` (the
    largest id of the group), ``group_size`` and ``kept`` (true for exactly one
    row of each group: that with the largest id, or one of them if the id
    repeats).  A null text counts as empty; null ids sort below all others.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), payload.alias("payload"), body.alias("body"), F.octet_length(body).alias("size"),
        F.substring(F.encode(fold_ascii_case(F.substring(body, 1, FIRST_DIGIT)), "UTF-8"), 1, FIRST_DIGIT).alias("digit"),
    )
    shared = stored(rows.groupBy("size", "digit").count().where("count > 1").drop("count").withColumn("open", F.lit(True)),
                    "copies-first-digits")
    # Rows that are alone need their text no longer.
    state = stored(
        rows.join(shared, ["size", "digit"], "left").select(
            F.struct("id", F.monotonically_increasing_id().alias("row")).alias("key"), "payload", "size",
            F.coalesce("open", F.lit(False)).alias("open"), F.lit(0).cast("long").alias("grp"),
            F.when(F.col("open"), F.encode(fold_ascii_case(F.col("body")), "UTF-8")).alias("rest"),
        ),
        "copies-level",
    )
    done = [state.where(~F.col("open")).select("payload", F.col("key.id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                                               F.lit(True).alias("kept"))]
    longest = state.where("open").agg(F.max("size")).first()[0]
    level, offset, width = state.where("open"), 0, NEXT_DIGIT
    while longest is not None and (offset == 0 or offset < longest):
        split = level.withColumn("digit", F.substring("rest", 1, width)).withColumn("rest", F.expr(f"substring(rest, {width + 1})"))
        keys = ["grp", "size", "digit"]
        groups = split.groupBy(*keys).agg(F.count("*").alias("n"), F.max("key").alias("top"))
        ended = (F.col("n") == 1) | (F.col("size") <= offset + width)
        state = stored(
            split.join(groups, keys).select(
                "key", "payload", "size", "n", "top", ended.alias("ended"),
                F.when(~ended, F.col("rest")).alias("rest"),
            ),
            "copies-level",
        )
        done.append(state.where("ended").select("payload", F.col("top.id").alias("keep_id"), F.col("n").alias("group_size"),
                                                (F.col("key") == F.col("top")).alias("kept")))
        # The row number of a group's largest row names the group at the next level.
        level = state.where(~F.col("ended")).select("key", "payload", "size", F.col("top.row").alias("grp"), "rest")
        offset, width = offset + width, width * GROWTH
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged."""
    marked = mark_copies(docs, F.struct(*[docs[c] for c in docs.columns]), id_col, text_col)
    return marked.where("kept").select("payload.*")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the row that stays of its group of equal texts, with the group's size and the text's SHA-256."""
    docs = corpus_table(spark, folder, "documents")
    digest = F.sha2(F.encode(fold_ascii_case(F.col("text")), "UTF-8"), 256)
    marked = mark_copies(docs, F.struct("doc_id", digest.alias("text_sha256")))
    return marked.select("payload.doc_id", "keep_id", "group_size", "kept", "payload.text_sha256")


EXACT_COPIES_SQL = """
with folded as (
    select doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as body
    from documents
)
select doc_id, max(doc_id) over same as keep_id, count(*) over same as group_size,
       doc_id = max(doc_id) over same as kept, sha256(body) as text_sha256
from folded
window same as (partition by body)
"""

"""Near-duplicate embeddings through a pivot-permutation index.

Reference vectors (pivots) are a sample that grows with the square root of the table.
Every vector is described by its nearest pivots in order; inverted lists, one for each
two pivots that a vector has among its nearest, retrieve all vectors that share at least
two of them.  Since there are about as many lists as vectors, lists stay short as the
table grows.  What they retrieve is verified by cosine, and every gathered component is
compared in full, so that links are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.llm.linking import compare_in_groups, linked_rows
from aidlens.llm.tables import corpus_table, stored

LEAST_PIVOTS = 256
#: Pivots for each square root of a distinct vector: 256 for 10,000 vectors, 25,600 for 100 million.
PIVOT_RATE = 2.56
NEAREST = 6
#: Distances to pivots that a worker holds at once.
DISTANCES_AT_ONCE = 2_000_000
LEAST_COSINE = 0.9


def unit(vectors, width: int) -> np.ndarray:
    """The vectors at length one, in rows of ``width`` numbers; shorter ones end in zeros."""
    found = np.zeros((len(vectors), width))
    for row, vector in zip(found, vectors, strict=True):
        row[: len(vector)] = vector
    found /= np.abs(found).max(1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = LEAST_COSINE,
                 pivots: int | None = None, nearest: int = NEAREST) -> DataFrame:
    """(id, n_links, component) for every vector; equal vectors count as linked.

    Vectors that are null, zero or hold null or non-finite components link with nothing,
    and vectors of different lengths don't link with each other.  ``pivots`` is the number of reference
    vectors; by default it follows the size of the table.
    """
    values = F.col(vector_col).cast("array<double>")
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = values.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(values, lambda x: x != 0)
    rows = stored(vectors.select(F.col(id_col).alias("id"), F.when(usable, values).alias("payload")), "vectors")
    same = stored(rows.where("payload is not null").groupBy("payload").agg(F.min("id").alias("id"), F.count("*").alias("weight")), "vectors")
    pivots = pivots or max(LEAST_PIVOTS, round(PIVOT_RATE * same.count() ** 0.5))
    sample = [r[0] for r in same.orderBy(F.xxhash64("id"), "id").select("payload").limit(pivots).collect()]

    def cosines(one, two) -> np.ndarray:
        return unit(one, width := max(map(len, [*one, *two]))) @ unit(two, width).T

    def lists(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one, two = np.triu_indices(min(nearest, len(sample)), 1)
        rows = max(1, DISTANCES_AT_ONCE // max(1, len(sample)))
        for batch in batches:
            found = [] if len(one) else [[0]] * len(batch)  # a single pivot makes a single list
            for at in range(0, len(batch) if len(one) else 0, rows):
                far = -cosines(batch[at : at + rows], sample)
                order = np.sort(np.argpartition(far, min(nearest, len(sample)) - 1, axis=1)[:, :nearest], axis=1)
                found.extend(order[:, one] * len(sample) + order[:, two])
            yield pd.Series(found)

    def close(a: list, b: list) -> np.ndarray:
        lengths = [np.array([len(v) for v in side]) for side in (a, b)]
        return (cosines(a, b) >= least) & (lengths[0][:, None] == lengths[1])

    lists.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    postings = same.select(F.explode(F.pandas_udf(lists, "array<long>")("payload")).alias("grp"), "id", "weight", "payload")
    found = linked_rows(same.select("id", "weight"), compare_in_groups(stored(postings, "pivot-lists"), close), same.select("id", "payload"), close)
    members = rows.join(same.select("payload", F.col("id").alias("_first")), "payload", "left")
    return members.join(found.select(F.col("id").alias("_f"), "n_links", "component"), F.col("_first") == F.col("_f"), "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every embedding, how many others are near it and the smallest id that links reach."""
    found = near_vectors(corpus_table(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))

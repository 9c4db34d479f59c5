"""Near-duplicate texts by a chosen-path join on their word shingles.

Texts become sets of five-word shingles, embedded as MinHash values.  A run splits
the documents by sampled values: documents that share a value go down the same
path, and a bucket that is still large is split again by further values, sampled
anew for every bucket.  Small buckets are compared by brute force on compressed
values; buckets that stay large are dealt over many tasks, never cut.  Runs are
repeated until a pair at the threshold is found with the target recall.

What the buckets link is then gathered and compared exactly, on all shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.llm.linking import compare_in_groups, linked_rows
from aidlens.llm.tables import corpus_table, stored

WORDS = 5
LEAST_SIMILARITY = 0.8
VALUES = 128
SMALL_BUCKET = 64
DEPTH = 3
TARGET_RECALL = 0.99
#: Estimates from the compressed values stray by about 0.04; this far below the threshold is still gathered.
SLACK = 0.15
ODD = np.random.default_rng(1).integers(1, 2**63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
SALT = np.random.default_rng(2).integers(0, 2**63, VALUES, np.uint64)
SHORT_ODD, SHORT_SALT = ODD.astype(np.uint32)[:, None], SALT.astype(np.uint32)[:, None]
SIGNED = "n int, first long, second long, paths array<long>, payload binary"


def runs_needed(depth: int = DEPTH, recall: float = TARGET_RECALL) -> int:
    """Runs after which a pair at the threshold has shared a path of ``depth`` values with probability ``recall``."""
    survives = 1.0
    for _ in range(depth):
        survives = 1 - math.exp(-survives)
    return math.ceil(math.log(1 - recall) / math.log(1 - survives))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of five words in a row, lower-cased; a shorter text is one shingle, an empty one has none."""
    words = pd.util.hash_array(np.array((text or "").lower().split(), object), categorize=False)
    span = min(WORDS, len(words))
    if not span:
        return words
    found = np.zeros(len(words) - span + 1, np.uint64)
    for i in range(span):
        found = (found ^ (found >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - span + 1 + i]
    found = np.sort(found ^ (found >> np.uint64(32)))
    return found[np.append(True, found[1:] != found[:-1])]


@lru_cache(maxsize=100_000)
def sampled_places(bucket: int) -> list[int]:
    """Which values a bucket splits by: each is sampled with chance 1 / (threshold x values)."""
    chance = (np.uint64(bucket & (2**64 - 1)) ^ SALT) * ODD
    return np.flatnonzero((chance ^ (chance >> np.uint64(31))) * ODD[::-1] < np.uint64(2**64 / (LEAST_SIMILARITY * VALUES))).tolist()


def sampled(bucket: int, values: np.ndarray) -> list[int]:
    """The paths on which a document leaves a bucket, one for each value that the bucket splits by."""
    return [xxhash.xxh64_intdigest(b"%d %d %d" % (bucket, j, values[j])) - 2**63 for j in sampled_places(bucket)]


def smallest_hashes(found: np.ndarray) -> np.ndarray:
    """The MinHash values of a shingle set; long texts need no more memory than short ones."""
    values = np.full(VALUES, 2**32 - 1, np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 512):
        mixed = SHORT_ODD * short[at : at + 512]
        mixed ^= SHORT_SALT
        np.minimum(values, mixed.min(1), out=values)
    return values


def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    runs = runs_needed()
    for texts in batches:
        rows = []
        for text in texts:
            found = shingles(text)
            if not len(found):
                rows.append((0, 0, 0, [], b""))
                continue
            values = smallest_hashes(found)
            sums = [int(x) for x in np.array([found.sum(dtype=np.uint64), np.bitwise_xor.reduce(found * ODD[0])]).view(np.int64)]
            paths = [p for run in range(runs) for p in sampled(run * 7919 + 1, values)]
            rows.append((len(found), *sums, paths, (values * SHORT_ODD[0] >> np.uint32(24)).astype(np.uint8).tobytes()))
        yield pd.DataFrame(rows, columns=["n", "first", "second", "paths", "payload"])


sign.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}


def descend(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for buckets, values in batches:
        yield pd.Series([sampled(b, np.frombuffer(v, np.uint8)) for b, v in zip(buckets, values, strict=True)])


descend.__annotations__ = {"batches": Iterator[tuple[pd.Series, pd.Series]], "return": Iterator[pd.Series]}


def pack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([shingles(t).tobytes() for t in texts])


pack.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}


def packed(rows: DataFrame) -> DataFrame:
    """``rows`` with their texts as packed shingle sets; a repeated row once, since its weight counts the others."""
    return rows.withColumn("payload", F.pandas_udf(pack, "binary")("payload")).dropDuplicates(["id"])


def looks_close(a: list, b: list) -> np.ndarray:
    one, two = (np.frombuffer(b"".join(x), np.uint8).reshape(len(x), VALUES) for x in (a, b))
    return np.stack([(row == two).mean(1) for row in one]) >= LEAST_SIMILARITY - SLACK


def is_close(a: list, b: list) -> np.ndarray:
    """Jaccard similarity of packed shingle sets, from products of their incidence matrices."""
    sets = [np.frombuffer(x, np.uint64) for x in [*a, *b]]
    sizes = np.array([len(s) for s in sets])
    row, (_, column) = np.repeat(np.arange(len(sets)), sizes), np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.zeros((len(a), len(b)))
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 8192
    for at in range(0, int(column[-1]) + 1, width):
        part = slice(*np.searchsorted(column, (at, at + width)))
        held = np.zeros((len(sets), min(width, int(column[-1]) + 1 - at)), np.float32)
        held[row[part], column[part] - at] = 1
        shared += held[: len(a)] @ held[len(a) :].T
    return shared >= LEAST_SIMILARITY * (sizes[: len(a), None] + sizes[None, len(a) :] - shared) - 1e-9


def near_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_links, component) per document: how many others have a similarity of 0.8 or more, and the smallest id that links reach.

    Equal shingle sets are joined once, by their first id.  Null and empty texts link with nothing, and neither do
    rows without an id.  Repeated rows count as further documents, linked to each other; one id has one text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("payload"))
    signed = stored(rows.select("id", F.pandas_udf(sign, SIGNED)("payload").alias("s")).select("id", "s.*"), "shingle-signatures")
    same = ["n", "first", "second"]
    sets = stored(signed.where("n > 0 and id is not null").groupBy(*same).agg(F.min(F.struct("id", "paths", "payload")).alias("s"), F.count("*").alias("weight"))
                  .select(*same, "s.*", "weight"), "shingle-sets")
    level, leaves = sets.select(F.explode("paths").alias("grp"), "id"), []
    values = sets.select(F.col("id").alias("_id"), "weight", "payload")
    for depth in range(1, DEPTH + 1):
        sizes = level.groupBy(F.col("grp").alias("_grp")).count().where("count > 1")
        met = stored(level.join(sizes, F.col("grp") == F.col("_grp")).select("grp", "id", "count")
                     .join(values, F.col("id") == F.col("_id")).select("grp", "id", "weight", "payload", "count"), "shingle-buckets")
        small = F.col("count") <= SMALL_BUCKET if depth < DEPTH else F.lit(True)
        leaves.append(met.where(small).drop("count"))
        level = met.where(~small).select(F.explode(F.pandas_udf(descend, "array<long>")("grp", "payload")).alias("grp"), "id")
    candidates = compare_in_groups(leaves[0], looks_close)
    for more in leaves[1:]:
        candidates = candidates.unionByName(compare_in_groups(more, looks_close))
    found = linked_rows(sets.select("id", "weight"), candidates, rows, is_close, packed)
    firsts = sets.select(*[F.col(c).alias(f"_{c}") for c in same], F.col("id").alias("_id")).join(
        found.select(F.col("id").alias("_f"), "n_links", "component"), F.col("_id") == F.col("_f")).where("n_links > 0")
    return signed.join(stored(firsts, "shingle-links"), [F.col("id").isNotNull(), *[F.col(c) == F.col(f"_{c}") for c in same]], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies, that with the smallest id."""
    found = near_texts(docs, id_col, text_col)
    dropped = stored(found.where("id <> component").select(F.col("id").alias("_dropped")), "near-copies")
    return docs.join(dropped, docs[id_col] == F.col("_dropped"), "left_anti")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its group of near copies, how many documents it is linked to, and whether it stays."""
    found = near_texts(corpus_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("component").alias("group_id"), "n_links", (F.col("id") == F.col("component")).alias("kept"))

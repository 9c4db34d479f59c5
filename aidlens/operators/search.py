"""Full-text search over grants, ranked by how telling the matching words are (BM25)."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidlens.sources.store import stored

SATURATION, LENGTH_WEIGHT = 1.2, 0.75


class _Letters(dict):
    """For ``str.translate``: letters and decimal digits stay, anything else becomes a space."""

    def __missing__(self, point: int) -> int:
        kind = unicodedata.category(chr(point))
        self[point] = point if kind[0] == "L" or kind == "Nd" else 32
        return self[point]


class _Marks(dict):
    """For ``str.translate``: combining marks go, anything else stays."""

    def __missing__(self, point: int) -> int | None:
        self[point] = None if unicodedata.category(chr(point))[0] == "M" else point
        return self[point]


_LETTERS, _MARKS = _Letters(), _Marks()


def words_of(text: str) -> list[str]:
    """Runs of letters and digits, in lower case and without accents."""
    return unicodedata.normalize("NFD", text).translate(_MARKS).lower().translate(_LETTERS).split()


def search_grants(grants: DataFrame, query: str, n: int = 20) -> DataFrame:
    """The ``n`` grants whose title and description fit the query best, one row per grant expected.

    Each text is read once and reduced to its length and its count of every query word.
    Only these figures are kept to find how rare the words are and to rank the grants.
    """
    wanted = list(dict.fromkeys(words_of(query)))

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [words_of(t) for t in texts]
            yield pd.DataFrame({"length": [len(words) for words in found], "uses": [[words.count(w) for w in wanted] for words in found]})

    count.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    text = F.concat(F.coalesce("grant_title", F.lit("")), F.lit(" "), F.coalesce("grant_description", F.lit("")))
    counted = stored(grants.select("row_id", "grant_title", F.pandas_udf(count, "length long, uses array<long>")(text).alias("_c"))
                     .select("row_id", "grant_title", "_c.*"), "word-counts")

    uses = [F.col("uses")[i] for i in range(len(wanted))]
    total = counted.agg(F.count(F.lit(1)).alias("grants"), F.avg("length").alias("length"), *[F.count_if(u > 0).alias(f"with_{i}") for i, u in enumerate(uses)]).first()
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.try_divide("length", F.lit(total["length"] or 0.0))
    score = [F.log(F.lit(1 + (total["grants"] - total[f"with_{i}"] + 0.5) / (total[f"with_{i}"] + 0.5)))
             * (SATURATION + 1) * u / (u + SATURATION * length) for i, u in enumerate(uses)]
    fits = counted.where(F.exists("uses", lambda u: u > 0)).withColumn("score", F.round(reduce(lambda a, b: a + b, score, F.lit(0.0)), 6))
    best = fits.orderBy(F.desc("score"), "row_id").limit(n)
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("score"), "row_id"))  # of n rows
    return best.select(place.cast("int").alias("rank"), "row_id", "grant_title", "score")

"""Severity of toxic language by cumulative-link ordinal regression.

One weight per word is shared by all thresholds: the chance that a text's grade
is above k is the logistic function of (weights of its words - threshold k).
The model is fitted on a bounded sample of labelled documents; every document is
then scored over its whole text where it is read, without a shuffle.

Labels only say toxic or not.  Grades are made from them: 0 for clean texts, and
for toxic ones 1 or 2, by whether the share of telling words is above its median.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.llm.tables import corpus_table

SAMPLE_PER_CLASS = 3_000
STEM = 5
MAX_WORDS = 2_000
LEAST_DOCS = 5
LEAST_SHARE = 0.01  # of the toxic sample, that must hold a word
LEAST_LIFT = 20  # how much more often toxic texts must hold a word
WORDS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[str, float]
    thresholds: tuple[float, ...]


def features(text: str | None) -> list[str]:
    """The lower-cased words of a text, and the stems of longer ones, which inflected forms share."""
    words = WORDS.findall((text or "").lower())
    return words + [w[:STEM] + "*" for w in words if len(w) > STEM]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit_ordinal(rows: list[list[int]], grades: np.ndarray, n_words: int, n_grades: int, steps: int = 400,
                rate: float = 0.1, ridge: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds that minimise the ordinal loss, by Adam on the whole sample."""
    doc = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    word = np.concatenate([np.asarray(r, int) for r in rows]) if len(doc) else np.zeros(0, int)
    above = (grades[:, None] > np.arange(n_grades - 1)).astype(float)
    # Clean and toxic texts weigh the same in total, however rare either is in the sample.
    sides = np.bincount(np.minimum(grades, 1), minlength=2)
    share = (0.5 / np.maximum(sides, 1))[np.minimum(grades, 1)][:, None]
    values = np.concatenate([np.zeros(n_words), np.linspace(0.5, 1.5, n_grades - 1)])
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        score = np.bincount(doc, values[word], len(rows))
        error = share * (sigmoid(score[:, None] - values[n_words:]) - above)
        slope = np.concatenate([np.bincount(word, error.sum(1)[doc], n_words) + ridge * values[:n_words], -error.sum(0)])
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        values -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        values[:n_words] = np.maximum(values[:n_words], 0)  # a telling word never makes a text milder
    return values[:n_words], np.sort(values[n_words:])


def fit_severity(texts: list[str], toxic: list[int]) -> SeverityModel:
    """Fit the model on labelled texts; without toxic examples it finds nothing toxic."""
    unique = {t: y for t, y in zip(texts, toxic, strict=True)}  # copies would make chance words look telling
    bags = [Counter(features(t)) for t in unique]
    is_toxic = np.array(list(unique.values()), int)
    if not is_toxic.any():
        return SeverityModel({}, (np.inf, np.inf))
    counts = [Counter(w for bag, y in zip(bags, is_toxic) if y == side for w in bag) for side in (0, 1)]
    least = min(max(LEAST_DOCS, LEAST_SHARE * is_toxic.sum()), is_toxic.sum())
    sizes = [max(1, int((is_toxic == side).sum())) for side in (0, 1)]
    rate = {w: (n / sizes[1], counts[0][w] / sizes[0]) for w, n in counts[1].items() if n >= least}
    telling = sorted((w for w, (bad, clean) in rate.items() if bad > LEAST_LIFT * clean), key=lambda w: (-rate[w][0], w))[:MAX_WORDS]
    density = np.array([sum(bag[w] for w in bag.keys() & set(telling)) / max(1, sum(bag.values())) for bag in bags])
    grades = is_toxic + is_toxic * (density > np.median(density[is_toxic == 1]))
    place = {w: i for i, w in enumerate(telling)}
    weights, thresholds = fit_ordinal([[place[w] for w in bag if w in place] for bag in bags], grades, len(telling), 3)
    return SeverityModel({w: float(weights[i]) for w, i in place.items()}, tuple(map(float, thresholds)))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``per_class`` documents of either class, chosen by a hash of their ids."""
    ids = [labels.where(F.col("toxic") == side).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
           for side in (0, 1)]
    chosen = F.broadcast(ids[0].unionByName(ids[1]))  # bounded by per_class
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").orderBy("doc_id").toPandas()
    return rows["text"].fillna("").tolist(), rows["toxic"].tolist()


def severity(text: Column, model: SeverityModel) -> Column:
    """Expected grade of each text: the sum over thresholds of the chance to be above them. Null counts as empty."""
    weights, thresholds = model.weights, np.array(model.thresholds)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            sums = np.array([sum([weights[w] for w in weights.keys() & set(features(t))]) for t in texts], float)
            yield pd.Series(sigmoid(sums.reshape(-1, 1) - thresholds).sum(1))

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(score, "double")(text)


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, and whether it counts as toxic."""
    docs = corpus_table(spark, folder, "documents")
    model = fit_severity(*labelled_sample(docs, corpus_table(spark, folder, "labels")))
    scored = docs.select("doc_id", severity(F.col("text"), model).alias("severity"))
    return scored.withColumn("toxic", F.col("severity") >= 0.5)


def drop_toxic(docs: DataFrame, labelled_docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """``docs`` without those whose expected severity reaches ``limit``, columns unchanged."""
    model = fit_severity(*labelled_sample(labelled_docs, labels))
    return docs.where(severity(docs["text"], model) < limit)

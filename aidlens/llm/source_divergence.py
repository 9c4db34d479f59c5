"""How the sources of a language differ in their words, exactly and at any size.

A term's share in a group is a whole number of parts per billion, smoothed by five
counts, so all figures are exact.  The audit has two parts: the distance between any
two sources of a language, and the terms that a source uses more than its language.

Shares depend on counts alone, so terms are grouped into cells of equal counts and a
cell is evaluated once for all its terms.  The cells with the largest excess are taken
until they hold as many terms as wanted, and only those are expanded into terms.

Null texts, languages and sources count as empty.  Terms are runs of letters, all
characters outside ASCII included, with only A-Z lower-cased.  A language keeps the
terms in at least ``LEAST_DOCUMENTS`` of its documents; repeated rows count each time.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidlens.llm.tables import corpus_table, stored

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
PARTS = 1_000_000_000
COUNTERS_AT_ONCE = 300_000

# Byte by byte: A-Z become lower case, other ASCII characters that are no letters become spaces.
_LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def count_terms(batches: Iterator[pd.DataFrame], at_once: int = COUNTERS_AT_ONCE) -> Iterator[pd.DataFrame]:
    """Occurrences and documents per language, source and term, added up within the task.

    Every group also gives a row with an empty term, so that it is known even without
    terms.  Memory is bounded: counters are handed on whenever they get too many.
    """
    uses, docs = defaultdict(Counter), defaultdict(Counter)

    def flush() -> pd.DataFrame:
        rows = [(lang, source, term.decode(), n, docs[lang, source][term])
                for (lang, source), found in uses.items() for term, n in found.items()]
        uses.clear(), docs.clear()
        return pd.DataFrame(rows, columns=["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            terms = text.translate(_LETTERS).split()
            uses[lang, source][b""] += 0
            uses[lang, source].update(terms)
            docs[lang, source].update(set(terms))
        if sum(map(len, uses.values())) > at_once:
            yield flush()
    yield flush()


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(PARTS x (count + 5) / (total + 5 x terms)), exact; null where there are no terms."""
    exact = lambda c: c.cast("decimal(20,0)")
    scaled = exact(count + SMOOTHING) * F.lit(PARTS)
    return F.call_function("div", scaled, exact(total + terms * SMOOTHING)) + 1


def term_table(docs: DataFrame, counters_at_once: int = COUNTERS_AT_ONCE) -> DataFrame:
    """Kept terms of each language: ``n`` uses, and the uses by source as a map.

    The empty term stands for the language itself and lists all its sources.
    """
    filled = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")],
                         F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = filled.mapInPandas(lambda rows: count_terms(rows, counters_at_once), "lang string, source string, term string, n long, docs long")
    # Dealt by language and term once; both groupings find their rows together.
    by_source = found.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source"))
    return terms.where((F.col("docs") >= LEAST_DOCUMENTS) | (F.col("term") == "")).drop("docs")


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def source_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """For each source every other one of its language, by the summed difference of all shares."""
    sources = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("all"), F.max("terms").alias("terms"))

    def pairs(df: DataFrame, *keep: str) -> DataFrame:
        """Two different sources of a row's language, the smaller first."""
        a = df.select(*keep, "all", "terms", F.explode("all").alias("a"))
        return a.select(*keep, "terms", "a", F.explode("all").alias("b")).where(F.col("a.source") < F.col("b.source"))

    used = lambda side: F.coalesce(F.element_at("by_source", F.col(f"{side}.source")), F.lit(0))
    cells = pairs(terms.where(F.col("term") != "").join(sources, "lang"), "lang", "by_source").groupBy(
        "lang", "terms", "a", "b", used("a").alias("in_a"), used("b").alias("in_b")).agg(F.count(F.lit(1)).alias("size"))
    apart = F.abs(share(F.col("in_a"), F.col("a.total"), F.col("terms")) - share(F.col("in_b"), F.col("b.total"), F.col("terms")))
    sums = cells.groupBy("lang", F.col("a.source").alias("source"), F.col("b.source").alias("item")).agg(F.sum(apart * F.col("size")).alias("value"))
    every = pairs(sources, "lang").select("lang", F.col("a.source").alias("source"), F.col("b.source").alias("item"))
    half = every.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"])
    return _ranked(half.unionByName(half.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")))


def telling_terms(terms: DataFrame, groups: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """The ``top`` terms of each source by how far their share exceeds the language's."""
    group = ["lang", "source"]
    uses = terms.where(F.col("term") != "").select("lang", "term", F.col("n").alias("in_lang"), F.explode("by_source").alias("source", "in_source"))
    sizes = uses.groupBy(*group, "in_source", "in_lang").agg(F.count(F.lit(1)).alias("size"))
    excess = share(F.col("in_source"), F.col("total"), F.col("terms")) - share(F.col("in_lang"), F.col("lang_total"), F.col("terms"))
    cells = sizes.join(groups, group).withColumn("value", excess).where(F.col("value") > 0)

    # Every value stands for a term at least, so no more than ``top`` values are ever needed.
    best = Window.partitionBy(*group).orderBy(F.desc("value"))
    values = cells.groupBy(*group, "value").agg(F.sum("size").alias("size")).withColumn("place", F.row_number().over(best)).where(F.col("place") <= top)
    until = values.withColumn("until", F.sum("size").over(best)).where(F.col("until") - F.col("size") < top)
    chosen = cells.join(until.select(*group, "value"), [*group, "value"]).select(*group, "in_source", "in_lang", "value")
    expanded = uses.join(chosen, [*group, "in_source", "in_lang"]).select(*group, F.col("term").alias("item"), "value")
    return _ranked(expanded).where(F.col("rank") <= top)


def audit_sources(docs: DataFrame, top: int = TOP_TERMS, counters_at_once: int = COUNTERS_AT_ONCE) -> DataFrame:
    """Both parts of the audit: language, source, part, item, value and rank."""
    terms = stored(term_table(docs, counters_at_once), "terms")
    kept = terms.where(F.col("term") != "")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    totals = terms.select("lang", F.explode("by_source").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(totals.join(langs, "lang", "left").fillna(0), "sources")
    parts = {"pair": source_distances(terms, groups), "term": telling_terms(terms, groups, top)}
    pair, term = (df.select("lang", "source", F.lit(part).alias("part"), "item", F.col("value").cast("long"), F.col("rank").cast("int"))
                  for part, df in parts.items())
    return pair.unionByName(term)


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Distances and telling terms of every source in the documents."""
    return audit_sources(corpus_table(spark, folder, "documents"))

"""Finding and removing benchmark texts in training documents, with DataFrame operations only.

A benchmark item is cut into windows of ten words, a shorter one is a single window.
The windows of all items form a hash set that is broadcast, and so do their seeds, the
runs of half a window.  Of ten words in a row, one run of five starts at every sixth
place of the document, so only those are looked up; around a known seed the windows
themselves are, and a hit counts only if all words are the same.  A set beyond
``BROADCAST_WINDOWS`` is broadcast in parts, one scan of the documents for each, so
neither its size nor the number of documents ever meets in one place.

Words are runs of letters and digits, all characters outside ASCII included, with
only A-Z lower-cased.  Null texts have no words.  Documents are told apart by id and
text, so repeated rows get the same result and an id used for two texts does no harm.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.llm.tables import corpus_table, stored

WINDOW = 10
BROADCAST_WINDOWS = 200_000

WORD_GAPS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
GAP_CHARACTERS = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def words_of(text: Column) -> Column:
    """The text's words in order.  Replacing characters and splitting at one is far faster than a regular expression."""
    plain = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase + GAP_CHARACTERS,
                        string.ascii_lowercase + " " * len(GAP_CHARACTERS))
    return F.array_remove(F.split(plain, " "), "")


def seed_length(window: int) -> int:
    return (window + 1) // 2


def seeds_of(words: Column, window: int) -> Column:
    """(place, size, hash) of the runs that between them touch every window of ``window`` words."""
    length = seed_length(window)
    places = F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1)), F.lit(window - length + 1))
    return F.transform(places, lambda i: F.struct(
        i.alias("place"), F.lit(window).alias("size"), F.xxhash64(F.slice(words, i, length)).alias("seed")))


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """One row per distinct item and window: ``item``, ``hash`` and the window's ``words``."""
    cut = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), words_of(F.col(text_col)).alias("all"))
    size = F.least(F.size("all"), F.lit(WINDOW))
    starts = F.sequence(F.lit(1), F.size("all") - size + 1)
    rows = cut.where(F.size("all") > 0).select("item", F.explode(F.transform(starts, lambda i: F.slice("all", i, size))).alias("words"))
    return rows.distinct().withColumn("hash", F.xxhash64("words"))


def document_key(id_col: str, text_col: str) -> Column:
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that hold a window of some item: ``key``, ``spans`` and ``items``.

    ``spans`` are (first, size) in words, in order; they may overlap.  ``items`` are the
    ids of all items with a window in the document, as strings in order.
    """
    owned = stored(item_windows(items), "item-windows")
    distinct = stored(owned.select("hash", F.col("words").alias("wanted")).distinct(), "windows")
    sizes = [r[0] for r in distinct.select(F.size("wanted")).distinct().collect()]
    parts = -(-distinct.count() // BROADCAST_WINDOWS)

    empty = F.expr("cast(array() as array<struct<first:int,size:int,hash:bigint>>)")
    seeds = F.array(*[F.struct(F.lit(k).alias("size"), F.lit(seed_length(k)).alias("length")) for k in sizes or [WINDOW]])
    texts = docs.select(document_key(id_col, text_col).alias("key"), words_of(F.col(text_col)).alias("words"))
    looked_up = texts.select("key", "words", F.explode(F.concat(*[seeds_of(F.col("words"), k) for k in sizes or [WINDOW]])).alias("s"))

    def hits_in(part: DataFrame) -> DataFrame:
        """Windows of ``part`` in the documents; each is met from exactly one seed."""
        length = F.element_at(F.filter(seeds, lambda s: s["size"] == F.size("wanted")), 1)["length"]
        runs = F.transform(F.sequence(F.lit(1), F.size("wanted") - length + 1), lambda i: F.xxhash64(F.slice("wanted", i, length)))
        known = part.select(F.size("wanted").alias("size"), length.alias("length"), F.explode(runs).alias("seed")).distinct()
        near = looked_up.join(F.broadcast(known), (F.col("s.seed") == F.col("seed")) & (F.col("s.size") == F.col("size")))
        last = F.least(F.col("s.place"), F.size("words") - F.col("size") + 1)
        first = F.greatest(F.col("s.place") - F.col("size") + F.col("length"), F.lit(1))
        windows = near.where(F.size("words") >= F.col("size")).select("key", "words", "size", F.explode(F.sequence(first, last)).alias("first"))
        run = F.slice("words", F.col("first"), F.col("size"))
        return windows.withColumn("run", run).join(F.broadcast(part), (F.xxhash64("run") == F.col("hash")) & (F.col("run") == F.col("wanted")))

    found = [hits_in(distinct.where(F.pmod("hash", F.lit(max(parts, 1))) == part)) for part in range(max(parts, 1))]
    hits = reduce(DataFrame.unionByName, [f.select("key", "first", "size", "hash") for f in found])
    per_doc = stored(hits.groupBy("key").agg(
        F.array_sort(F.collect_set(F.struct("first", "size"))).alias("spans"), F.collect_set("hash").alias("hashes")), "contaminated")
    named = per_doc.select("key", F.explode("hashes").alias("hash")).join(owned.select("hash", "item"), "hash")
    # Written, so that Spark knows the size when it joins the findings to the documents.
    return stored(per_doc.select("key", "spans").join(
        named.groupBy("key").agg(F.array_sort(F.collect_set("item")).alias("items")), "key"), "findings")


def words_in(spans: Column) -> Column:
    """The number of words that ordered spans cover, each counted once."""
    def add(state: Column, span: Column) -> Column:
        end = span["first"] + span["size"]
        new = F.greatest(end - F.greatest(span["first"], state["end"]), F.lit(0))
        return F.struct((state["n"] + new).alias("n"), F.greatest(end, state["end"]).alias("end"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), add, lambda state: state["n"])


def _with_findings(docs: DataFrame, found: DataFrame, key: Column) -> DataFrame:
    """Every document with its findings in ``_found``, null if there are none."""
    named = found.select(F.col("key").alias("_found_key"), F.struct("spans", "items").alias("_found"))
    return docs.join(named, key.eqNullSafe(F.col("_found_key")), "left").drop("_found_key")


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without any window of an item, in their own columns."""
    found = find_items(docs, items, id_col, text_col)
    return _with_findings(docs, found, document_key(id_col, text_col)).where(F.col("_found").isNull()).drop("_found")


def cut_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents, with the words of items taken out of their texts.

    A word goes together with what separates it from the next one; the rest stays as it is.
    """
    whole = _with_findings(docs, find_items(docs, items, id_col, text_col), document_key(id_col, text_col))
    text = F.col(text_col)
    lead = F.regexp_extract(text, f"^[{WORD_GAPS}]*", 0)
    pieces = F.regexp_extract_all(text, F.lit(f"[^{WORD_GAPS}]+[{WORD_GAPS}]*"), F.lit(0))
    hit = F.array_distinct(F.flatten(F.transform("_found.spans", lambda s: F.sequence(s["first"], s["first"] + s["size"] - 1))))
    kept = F.array_except(F.sequence(F.lit(1), F.size(pieces)), hit)
    rest = F.concat(lead, F.array_join(F.transform(kept, lambda i: F.element_at(pieces, i)), ""))
    return whole.withColumn(text_col, F.when(F.col("_found").isNull(), text).otherwise(rest)).drop("_found")


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in benchmark items, and in which."""
    docs = corpus_table(spark, folder, "documents")
    found = find_items(docs, corpus_table(spark, folder, "benchmark"))
    # Texts are reduced to their word count before the join, so that none is ever shuffled.
    n_words = F.size(words_of(F.col("text"))).cast("long")
    counted = docs.select("doc_id", n_words.alias("n_words"), document_key("doc_id", "text").alias("_key"))
    rows = _with_findings(counted, found, F.col("_key"))
    items = F.coalesce("_found.items", F.expr("cast(array() as array<string>)"))
    n_hit = F.coalesce(words_in(F.col("_found.spans")), F.lit(0)).cast("long")
    return rows.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                       F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))

"""Finding secrets through a trigram inverted index, with DataFrame operations only.

A rule is a regular expression.  The literal parts that every match must hold
give a Boolean query of trigrams.  One pass over the texts writes an index: for
each trigram that some rule asks for, the list of documents that hold it, cut into
blocks of documents so that no list outgrows a task.  Intersecting and uniting
lists answers each rule's query, and only the documents found are searched with the
rule itself.  Rules without a mandatory trigram, such as long hexadecimal strings,
search all texts.
"""

from __future__ import annotations

import re
from functools import reduce
from re import _parser as regex_tree
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.llm.tables import corpus_table, stored

MOST_ALTERNATIVES = 16
BLOCK_DOCS = 4_096


class Rule(NamedTuple):
    kind: str
    pattern: str
    group: int  # the group whose length counts
    least: int  # its least length


ASSIGN = Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", 0, 18)
HEX = Rule("hex", r"[0-9a-f]{16,}", 0, 16)
BASE_RULES = (ASSIGN, ACCESS, HEX)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 15),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 20),
)


def mandatory_strings(pattern: str) -> list[set[str]]:
    """Lower-case strings that each match holds: of every returned set, at least one."""
    required: list[set[str]] = []

    def exact(op: object, value: object) -> set[str] | None:
        """All texts that one part of the pattern can match, if they are few."""
        name = str(op)
        if name == "LITERAL":
            return {chr(value).lower()}
        if name == "IN" and len(value) <= 5 and all(str(o) == "LITERAL" for o, _ in value):
            return {chr(v).lower() for _, v in value}
        if name == "SUBPATTERN":
            return joined(value[3])
        if name == "BRANCH":
            branches = [joined(b) for b in value[1]]
            return None if None in branches else set().union(*branches)
        if name == "MAX_REPEAT" and value[:2] == (0, 1) and (once := joined(value[2])) is not None:
            return once | {""}
        return None

    def joined(parts) -> set[str] | None:
        out = {""}
        for part in parts:
            ends = exact(*part)
            if ends is None or len(out) * len(ends) > MOST_ALTERNATIVES:
                return None
            out = {a + b for a in out for b in ends}
        return out

    run = {""}
    for part in [*regex_tree.parse(pattern), ("END", None)]:
        ends = exact(*part)
        if ends is not None and len(run) * len(ends) <= MOST_ALTERNATIVES:
            run = {a + b for a in run for b in ends}
            continue
        if min(map(len, run)) >= 3:
            required.append(run)
        run = ends or {""}
    return required


def trigrams(text: str) -> list[str]:
    return [text[i : i + 3] for i in range(len(text) - 2)]


def posting_lists(docs: DataFrame, grams: list[str], block_docs: int = BLOCK_DOCS) -> DataFrame:
    """The inverted index of ``docs`` (doc long, text): for each block of documents and each of ``grams`` in it, the documents that hold it."""
    blocks = max(1, docs.count() // block_docs)
    low = docs.select("doc", F.pmod("doc", F.lit(blocks)).alias("block"), F.lower("text").alias("low"))
    present = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(g)), F.lit(g)) for g in grams]))
    return low.select("block", "doc", F.explode(present).alias("gram")).groupBy("block", "gram").agg(F.collect_set("doc").alias("docs"))


def documents_to_search(rule: Rule, lists: Column) -> Column | None:
    """The rule's Boolean query on a block's map from trigram to documents; None if it has no mandatory trigram."""
    holding = lambda gram: F.coalesce(lists[gram], F.expr("cast(array() as array<bigint>)"))
    query = [reduce(F.array_union, [reduce(F.array_intersect, map(holding, sorted(set(trigrams(text))))) for text in sorted(strings)])
             for strings in mandatory_strings(rule.pattern)]
    return reduce(F.array_intersect, query) if query else None


def matches(text: Column, rule: Rule, place: int) -> Column:
    """Spans (start, place, kind, end) in code points of the rule's non-overlapping matches, from the left.

    The text between matches gives their positions.
    """
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), lambda s: F.length(s)).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda s: F.length(s)).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda s: F.length(s)).alias("counted"),
    )
    none = "cast(array() as array<struct<start:int,place:int,kind:string,end:int>>)"

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.coalesce(piece["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(piece["counted"] >= rule.least, F.concat(state["found"], F.array(span)))
                        .otherwise(state["found"]).alias("found"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), F.expr(none).alias("found")), step, lambda state: state["found"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Spans of every rule in every row's whole text: (id, spans), ordered by start and then by rule.

    Null texts count as empty.  Rows that repeat an id are searched each for itself.
    """
    text, doc = F.coalesce(F.col(text_col), F.lit("")), F.xxhash64(id_col)  # ids that share a hash are only searched more often
    queries = {r.kind: query for r in rules if (query := documents_to_search(r, F.col("lists"))) is not None}
    wanted = sorted({g for r in rules for strings in mandatory_strings(r.pattern) for s in strings for g in trigrams(s)})
    index = stored(posting_lists(docs.select(doc.alias("doc"), text.alias("text")), wanted), "secret-postings")
    blocks = index.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("gram", "docs"))).alias("lists"))
    answers = blocks.select(F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), q.alias("docs")) for k, q in queries.items()])).alias("a"))
    found = answers.select("a.kind", F.explode("a.docs").alias("_doc"))
    candidates = stored(found.groupBy("_doc").agg(F.collect_set("kind").alias("_kinds")), "secret-candidates")
    rows = docs.select(F.col(id_col).alias("id"), doc.alias("_key"), text.alias("text")).join(candidates, F.col("_key") == F.col("_doc"), "left")
    nothing = F.expr("cast(array() as array<struct<start:int,place:int,kind:string,end:int>>)")
    spans = [F.when(F.array_contains("_kinds", r.kind) if r.kind in queries else F.col("text").rlike(r.pattern),
                    matches(F.col("text"), r, i)).otherwise(nothing) for i, r in enumerate(rules)]
    return rows.select("id", F.array_sort(F.concat(*spans)).alias("spans"))


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the three base kinds, their digest, and all spans."""
    found = find_secrets(corpus_table(spark, folder, "documents"))
    count = lambda rule: F.size(F.filter("spans", lambda s: s["kind"] == rule.kind)).cast("long")
    base = F.filter("spans", lambda s: s["place"] < len(BASE_RULES))
    return found.select(F.col("id").alias("doc_id"), count(ASSIGN).alias("n_assign"), count(ACCESS).alias("n_access"),
                        count(HEX).alias("n_hex"), F.sha2(joined_spans(base), 256).alias("base_sha256"),
                        joined_spans(F.col("spans")).alias("spans"))

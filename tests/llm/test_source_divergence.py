"""The audit of sources against sums over all terms in plain integers."""

import random
import re
from collections import Counter, defaultdict

import pytest

from aidlens.llm import source_divergence

DOCS = "doc_id long, lang string, source string, text string, n long, total string"


def expected(docs, least, top):
    in_docs, uses, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in docs:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        sources[lang].add(source)
        in_docs[lang].update(set(terms))
        uses[lang, source].update(terms)
        uses[lang, None].update(terms)
    rows = []
    for lang in sources:
        kept = [t for t, n in in_docs[lang].items() if n >= least]
        share = {s: {t: 1 + 10**9 * (uses[lang, s][t] + 5) // (sum(uses[lang, s][k] for k in kept) + 5 * len(kept)) for t in kept}
                 for s in [*sources[lang], None]}
        for s in sources[lang]:
            pairs = [(sum(abs(share[s][t] - share[o][t]) for t in kept), o) for o in sources[lang] - {s}]
            terms = [(share[s][t] - share[None][t], t) for t in kept if uses[lang, s][t] and share[s][t] > share[None][t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda f: (-f[0], f[1].encode()))
                rows += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found[:most])]
    return sorted(rows)


@pytest.mark.parametrize("counters, top", [(300_000, 50), (5, 50), (300_000, 3)])
def test_audit_equals_plain_sums(spark, monkeypatch, counters, top):
    """Made-up texts with ties, repeated rows, nulls, capitals outside ASCII and a language whose terms are all too rare."""
    rng = random.Random(7)
    words = ["a", "B", "É", "é", "don't", "x9y", "ﬁ", "𝒳", "tie", "Tie", "_low_", "rare"]
    rows = [(i, rng.choice(["en", "en", "fr", None]), rng.choice(["s", "t", "", None, "ü"]), " ".join(rng.choices(words, k=rng.randrange(9))), 1, "x")
            for i in range(150)]
    rows += [(200, "de", "s", "once", 1, "x"), (201, "de", "t", None, 1, "x"), (202, "it", "s", "", 1, "x"), rows[0], rows[0],
             (203, "en", "s", "many " * 50_000, None, None)]
    monkeypatch.setattr(source_divergence, "LEAST_DOCUMENTS", 3)
    found = source_divergence.audit_sources(spark.createDataFrame(rows, DOCS), top, counters)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(tuple(r) for r in found.collect()) == expected([r[1:4] for r in rows], 3, top)


def test_no_documents_give_no_rows(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], DOCS)).count() == 0

"""Benchmark passages in documents, against a plain search of every window."""

import hashlib
import re
import string

import pytest

from aidlens.llm import decontamination

DOCS = "doc_id long, text string, key string, words int"


def words(text):
    low = (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def expected(text, items):
    """Hit words and item ids by comparing every window of the text with every window of every item."""
    found, hit, ids = words(text), set(), set()
    for item, passage in items:
        passage = words(passage)
        size = min(10, len(passage))
        for a in range(len(passage) - size + 1 if size else 0):
            for b in range(len(found) - size + 1):
                if found[b:b + size] == passage[a:a + size]:
                    hit.update(range(b, b + size))
                    ids.add("" if item is None else str(item))
    return len(found), len(hit), sorted(ids)


PASSAGE = " ".join(f"w{i}" for i in range(14))
ITEMS = [(1, PASSAGE), (1, PASSAGE), (2, "Ärger; short ITEM"), (10, PASSAGE + " more"), (3, None), (4, "..."), (None, "no id here")]
TEXTS = [
    PASSAGE, "start, " + PASSAGE.upper() + "! end", " ".join(PASSAGE.split()[:9]), "x " + PASSAGE[5:] + " y " + PASSAGE, "Ärger short item short item",
    "ärger short item", "", None, "?!", "No id, here", " ".join(["filler"] * 20000) + " " + PASSAGE, PASSAGE,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts, a repeated row, an id that is used twice and columns whose names clash."""
    rows = [(i, t, "k", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[0], (0, "clean", "k", 1), (None, PASSAGE, None, None)], DOCS)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


@pytest.mark.parametrize("broadcast", [200_000, 3])
def test_findings_equal_a_plain_search(spark, docs, items, tmp_path, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", broadcast)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    found = [tuple(r) for r in decontamination.contamination(spark, str(tmp_path)).collect()]
    want = []
    for r in docs.collect():
        n, hit, ids = expected(r.text, ITEMS)
        want.append((r.doc_id, n, hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), hit > 0))
    order = lambda r: (r[0] is None, r[0] or 0, r[2])
    assert sorted(found, key=order) == sorted(want, key=order)


def test_contaminated_documents_are_dropped(docs, items):
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [
        (0, "clean"), (2, TEXTS[2]), (5, "ärger short item"), (6, ""), (7, None), (8, "?!")]


def test_only_the_words_of_items_are_cut(spark, items):
    rows = [(1, f"- Before, {PASSAGE}! After.", "k", 1), (2, "Left - as it is.", "k", 1), (3, None, "k", 1), (4, PASSAGE, "k", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    cut = decontamination.cut_contaminated(docs, items)
    assert cut.columns == docs.columns
    assert {r.doc_id: r.text for r in cut.collect()} == {1: "- Before, After.", 2: "Left - as it is.", 3: None, 4: ""}


def test_empty_tables(docs, items):
    assert decontamination.drop_contaminated(docs.limit(0), items).count() == 0
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == docs.count()

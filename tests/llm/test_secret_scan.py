"""Secrets found through the index against a plain search of every text.  All credentials are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from aidlens.llm import secret_scan

SCHEMA = "doc_id long, text string, kind string, block long"
PARTS = ["password", "PassWd = ", "secret", "Token", "api_key", "apikey: ", "=", ": ", "'", '"', " ", "é", "AKIA", "ABCDEFGH12345678", "abcdefghijklmno", "0123456789abcdef",
         "ghp_" + "a1B2" * 9, "xoxb-1234567890-ab", "eyJhbGci.eyJzdWIi.c2ln", "-----BEGIN RSA PRIVATE KEY-----", "pass word", "\n"]


def plain_search(text, rules):
    return sorted((m.start(), at, rule.kind, m.end()) for at, rule in enumerate(rules) for m in re.finditer(rule.pattern, text or "") if len(m[rule.group]) >= rule.least)


def made_rows(count):
    chance = random.Random(3)
    rows = [(i, "".join(chance.choices(PARTS, k=chance.randrange(12))), None, i) for i in range(count)]
    return [*rows, (None, "token=abcdefghijklmnop", "a", 0), (5_000, None, "a", 0), (5_001, "", "a", 0), (5_002, "word " * 50_000 + "secret=abcdefghijklmnop", "a", 0),
            (5_003, "token=abcdefghijklmnop", "a", 0), (5_003, "nothing here", "a", 0), (5_003, "nothing here", "a", 0)]


def test_indexed_search_equals_plain_search(spark):
    rows, rules = made_rows(1_500), secret_scan.BASE_RULES + secret_scan.MORE_RULES
    found = secret_scan.find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(((r.id, [tuple(s) for s in r.spans]) for r in found), key=key) == sorted(((r[0], plain_search(r[1], rules)) for r in rows), key=key)
    assert {s.kind for r in found for s in r.spans} == {rule.kind for rule in rules}


def test_lists_name_exactly_the_documents_that_hold_a_trigram(spark):
    texts = {i: f"{'token' if i % 2 else 'toke'} {'ken' if i % 3 else ''}" for i in range(100)}
    index = secret_scan.posting_lists(spark.createDataFrame(list(texts.items()), "doc long, text string"), ["tok", "ken", "xyz"], block_docs=10).collect()
    assert len({r.block for r in index}) == 10 and max(len(r.docs) for r in index) == 10
    for gram in ("tok", "ken", "xyz"):
        assert sorted(d for r in index if r.gram == gram for d in r.docs) == [i for i, t in texts.items() if gram in t]


def test_query_counts_and_digest(spark, scratch_dir):
    text = "token=abcdefghijkl AKIAABCDEFGHIJKLMN 0123456789abcdef"
    spark.createDataFrame([(1, text, "a", 0), (2, None, "a", 0)], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    one, two = secret_scan.secrets(spark, scratch_dir).orderBy("doc_id").collect()
    assert (one.n_assign, one.n_access, one.n_hex) == (1, 1, 1) and one.spans == "assign:0:18,access:19:37,hex:38:54"
    assert one.base_sha256 == hashlib.sha256(one.spans.encode()).hexdigest()
    assert tuple(two) == (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
    assert secret_scan.find_secrets(spark.createDataFrame([], SCHEMA)).where(F.size("spans") > 0).count() == 0

"""The prefix tree of conversations against one kept in a dictionary."""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aidlens.llm import conversation_trie

TURNS = "conv_id long, turn int, role string, text string, path string, words int"


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=60))
def test_closes_match_those_of_a_stack(climbs):
    opening, depth = [], 0
    for i, n in enumerate(climbs):  # climb some levels, then go back some
        opening += [True] * (n + 1)
        depth += n + 1
        back = min(depth, climbs[-i - 1] + 1)
        opening += [False] * back
        depth -= back
    opening += [False] * depth
    stack, want = [], {}
    for i, up in enumerate(opening):
        if up:
            stack.append(i)
        else:
            want[stack.pop()] = i
    assert conversation_trie.matching_closes(np.array(opening)).tolist() == [want[i] for i in sorted(want)]


def expected(convs):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[:d - 1]].add(turns[:d])
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[c] for c in children[p]) or 1
        saved[p] = sum(saved[c] for c in children[p]) + (len(members[p]) - 1) * (len(p[-1][1].split()) if p else 0)
    digest = lambda p, m: hashlib.sha256(",".join(str(c) for c in sorted(m) if len(convs[c]) == len(p)).encode()).hexdigest()
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p], digest(p, m))
                  for p, m in members.items())


@pytest.mark.parametrize("shard_turns, tasks", [(200_000, 1), (200_000, 7), (12, 3), (1, 2)])
def test_tree_equals_one_kept_in_memory(spark, shard_turns, tasks):
    """Made-up turns: many equal conversations, shared openings, a very long one, nulls and columns with clashing names."""
    rng = random.Random(3)
    convs = {c: tuple((rng.choice(["user", ""]), rng.choice(["a b", "c", ""])) for _ in range(rng.randrange(6))) for c in range(120)}
    convs |= {c: (("user", "same again"), ("bot", "yes")) for c in range(200, 260)}
    convs |= {300: tuple(("user", f"t {i}") for i in range(700)), 301: tuple(("user", f"t {i}") for i in range(650))}
    convs = {c: turns for c, turns in convs.items() if turns}
    rows = [(c, None if i == 0 else i, role or None, text or None, "p", 1) for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    try:
        rows = spark.createDataFrame([*rows, (None, 1, "user", "lost", "p", 1)], TURNS)
        tree = conversation_trie.prefix_tree(conversation_trie.digested(rows), shard_turns).fillna(-1, ["parent_conv_id"])
        assert sorted(tuple(r) for r in tree.collect()) == expected(convs)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)


def test_openings_come_from_the_first_of_twenty(spark):
    rows = spark.createDataFrame([(c, t, "user", f"{c}.{t}", "p", 1) for c in (20, 21, 22, 45) for t in range(4)], TURNS)
    turns = conversation_trie.digested(rows)
    text = {r.digest: r.text for r in rows.select("text", F.unhex(F.substring(F.sha2(F.concat_ws(":", F.lit(4), "role", "text"), 256), 1, 32)).alias("digest")).collect()}
    found = {r.conv_id: [text[t.digest] for t in r.turns] for r in conversation_trie.with_shared_openings(turns).collect()}
    own = lambda c, n: [f"{c}.{t}" for t in range(n, 4)]
    shared = {c: zlib.crc32(str(c).encode()) % 4 for c in (20, 21, 22, 45)}
    assert found == {20: own(20, 0), 21: own(20, 0)[:shared[21]] + own(21, shared[21]),
                     22: own(20, 0)[:shared[22]] + own(22, shared[22]), 45: own(45, shared[45])}


def test_no_conversations_have_no_prefixes(spark):
    assert conversation_trie.prefix_tree(conversation_trie.digested(spark.createDataFrame([], TURNS))).count() == 0

"""Prefixes that conversations share, and the words saved by storing each of them once.

Conversations are sorted by their turns, so that those with a common beginning stand
side by side, and cut into shards.  A shard's prefix tree is written as balanced
parentheses, one pair per distinct prefix.  The matching closing parenthesis, found
through the least excess of blocks, ends a prefix's subtree; ranks and running sums at
its two ends then give members, leaves and savings without walking the tree.

A prefix may go on in the next shard.  That can only happen to prefixes of a shard's
first and last conversation, so just these spines are passed on and added up, less what
both sides of a seam counted.  No shard depends on how many conversations are equal or
begin alike, and texts are replaced by digests before anything is moved.

Turns are ordered by number, null first, and turns of equal number by digest.  Null roles
and texts count as empty.  Rows without a conversation id belong to no conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidlens.llm.tables import corpus_table, stored

SHARD_TURNS = 200_000
BLOCK = 64
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SHARD_SCHEMA = (", ".join(f"{c} {'string' if c == 'ends_sha256' else 'long'}" for c in NODE)
                + ", key binary, parent_key binary, part int, shard int, ends string, first boolean, path array<binary>, words array<long>")


def matching_closes(opening: np.ndarray) -> np.ndarray:
    """The position of the closing parenthesis for every opening one, in their order.

    It is the first later position with an excess one lower.  Those within the same block
    are found by looking ahead; the others by a tree over the least excess of each block.
    """
    excess = np.cumsum(np.where(opening, 1, -1))
    leaves = 1 << max(-(-len(excess) // BLOCK) - 1, 0).bit_length()
    padded = np.full(leaves * BLOCK, len(excess))
    padded[:len(excess)] = excess
    least = np.empty(2 * leaves, np.int64)
    least[leaves:] = padded.reshape(leaves, BLOCK).min(axis=1)
    for i in range(leaves.bit_length() - 2, -1, -1):
        least[1 << i:2 << i] = np.minimum(least[2 << i:4 << i:2], least[(2 << i) + 1:4 << i:2])

    at = np.flatnonzero(opening)
    wanted = excess[at] - 1
    at = at + 1

    def look_ahead(todo: np.ndarray) -> np.ndarray:
        """Move on to the wanted excess or to the next block, whichever comes first; returns those not yet there."""
        beyond = []
        while len(todo):
            todo = todo[padded[at[todo]] != wanted[todo]]
            at[todo] += 1
            ended = at[todo] % BLOCK == 0
            beyond.append(todo[ended])
            todo = todo[~ended]
        return np.concatenate([np.empty(0, np.int64), *beyond])

    starts = at % BLOCK == 0
    far = np.concatenate([look_ahead(np.flatnonzero(~starts)), np.flatnonzero(starts)])
    node = at[far] // BLOCK + leaves
    while len(up := np.flatnonzero(least[node] > wanted[far])):
        while len(right := up[node[up] % 2 == 1]):
            node[right] //= 2
        node[up] += 1
    while len(down := np.flatnonzero(node < leaves)):
        node[down] *= 2
        node[down] += least[node[down]] > wanted[far[down]]
    at[far] = (node - leaves) * BLOCK
    look_ahead(far)
    return at


def shared_length(a, b) -> int:
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def prefix_keys(path) -> list[bytes]:
    """A key for every prefix of a path, the empty one first."""
    keys = [b""]
    for turn in path:
        keys.append(hashlib.blake2b(keys[-1] + turn, digest_size=16).digest())
    return keys


def encode_shard(ids: np.ndarray, paths: list, words: list) -> tuple[pd.DataFrame, list[int], list[int]]:
    """All prefixes of sorted conversations, as far as this shard knows them.

    Also returns the rows of the first and of the last conversation's prefixes.
    """
    opening, own, parent, depth, ends_at, stack = [True], [0], [-1], [0], [], [0]
    previous = ()
    for path, counts in zip(paths, words):
        common = shared_length(previous, path)
        opening += [False] * (len(previous) - common) + [True] * (len(path) - common)
        del stack[common + 1:]
        for d in range(common, len(path)):
            own.append(int(counts[d]))
            parent.append(stack[-1])
            depth.append(d + 1)
            stack.append(len(own) - 1)
        ends_at.append(stack[-1])
        previous = path
    opening = np.array(opening + [False] * len(stack))
    own, parent, depth, ends_at = (np.array(x, np.int64) for x in (own, parent, depth, ends_at))

    at = np.flatnonzero(opening)
    close = matching_closes(opening)
    running = lambda values: np.concatenate([[0], np.cumsum(values)])
    nodes_until, leaves_until = running(opening), running(opening[:-1] & ~opening[1:])
    node, beyond = np.arange(len(at)), nodes_until[close]
    first, last = np.searchsorted(ends_at, node), np.searchsorted(ends_at, beyond)
    members = last - first

    whole = own.copy()  # words from the root to the end of each prefix
    for i in range(1, len(whole)):
        whole[i] += whole[parent[i]]
    read = running(whole[ends_at])
    kept = running(own)
    saved = read[last] - read[first] - members * (whole - own) - (kept[beyond] - kept[node])
    smallest = np.minimum.reduceat(np.append(ids, ids[-1]), np.column_stack([first, last]).ravel())[::2]
    children = np.bincount(parent[1:], minlength=len(at))
    table = pd.DataFrame({"conv_id": smallest, "depth": depth, "parent": parent, "n_convs": members, "n_children": children,
                          "n_leaves": leaves_until[close] - leaves_until[at], "saved_tokens": saved})
    here = np.searchsorted(ends_at, node, "right")
    table["ends"] = [",".join(map(str, ids[a:b].tolist())) if b > a else None for a, b in zip(first, here)]
    return table, list(range(len(paths[0]) + 1)), stack


def seam(last_path, last_words, next_path) -> pd.DataFrame:
    """What two neighbouring shards both counted, for every prefix that goes on from one to the other."""
    common = shared_length(last_path, next_path)
    keys = prefix_keys(last_path[:common])
    counts = np.array(last_words[:common], np.int64)
    twice = np.append(np.cumsum(counts[::-1])[::-1], 0)  # words of the shared prefixes from each depth on
    return pd.DataFrame({
        "key": keys, "n_convs": 0, "n_children": [-1] * common + [0], "n_leaves": -int(common == len(last_path)),
        "saved_tokens": [int(twice[max(d - 1, 0)]) for d in range(common + 1)]})


def encode_shards(batches: Iterator[pd.DataFrame], shard_turns: int = SHARD_TURNS) -> Iterator[pd.DataFrame]:
    """Finished prefixes, partial ones on the spines, and the outermost conversations of a sorted partition."""
    columns = [c.split()[0] for c in SHARD_SCHEMA.split(", ")]
    ids, paths, words, turns, shard, before = [], [], [], 0, 0, None

    def shaped(table: pd.DataFrame) -> pd.DataFrame:
        table = table.reindex(columns=columns).astype({c: "Int64" for c in NODE[:-1] + ["part", "shard"]}).astype({"first": "boolean"})
        others = ["ends_sha256", "key", "parent_key", "ends", "path", "words"]
        table[others] = table[others].astype(object).where(table[others].notna(), None)
        return table

    def finish() -> Iterator[pd.DataFrame]:
        nonlocal shard, before
        table, left, right = encode_shard(np.array(ids, np.int64), paths, words)
        keys = dict(zip(left, prefix_keys(paths[0]))) | dict(zip(right, prefix_keys(paths[-1])))
        on_spine = np.zeros(len(table), bool)
        on_spine[list(keys)] = True
        table["key"] = pd.Series(keys, dtype=object)
        parent = table.pop("parent").to_numpy()
        table["parent_key"] = [keys.get(p) for p in parent]
        table["parent_conv_id"] = table["conv_id"].take(np.maximum(parent, 0)).set_axis(table.index).where(~on_spine[parent])
        table["part"], table["shard"] = part, shard
        done = table[~on_spine].copy()
        done["ends_sha256"] = [hashlib.sha256(e.encode()).hexdigest() if e else NO_ENDS for e in done["ends"]]
        yield shaped(done.drop(columns="ends"))
        yield shaped(table[on_spine])
        if before:
            yield shaped(seam(*before, paths[0]))
        else:
            yield shaped(pd.DataFrame({"part": [part], "first": [True], "path": [list(paths[0])], "words": [list(words[0])]}))
        before = (paths[-1], words[-1])
        shard += 1
        ids.clear(), paths.clear(), words.clear()

    for batch in batches:
        for part, conv, path, counts in zip(batch["part"], batch["conv_id"], batch["path"], batch["words"]):
            ids.append(conv), paths.append(path), words.append(counts)
            turns += len(path) + 1
            if turns >= shard_turns:
                yield from finish()
                turns = 0
    if ids:
        yield from finish()
    if before:
        yield shaped(pd.DataFrame({"part": [part], "first": [False], "path": [list(before[0])], "words": [list(before[1])]}))


def seams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, words, following in zip(batch["path"], batch["words"], batch["next"]):
            yield seam(path, words, following)


def hash_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The digest of each key's ids, read in order and never held together."""
    key, digest = None, None
    for batch in batches:
        for k, ends in zip(batch["key"], batch["ends"]):
            if k != key:
                if digest:
                    yield pd.DataFrame({"key": [key], "ends_sha256": [digest.hexdigest()]})
                key, digest = k, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
    if digest:
        yield pd.DataFrame({"key": [key], "ends_sha256": [digest.hexdigest()]})


def digested(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``turns`` in order, each with a digest of role and text and the text's words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 32))
    spaced = F.translate(text, "\t\n\x0b\x0c\r", " " * 5)
    turn = F.struct("turn", digest.alias("digest"), F.size(F.array_remove(F.split(spaced, " "), "")).cast("long").alias("words"))
    return conversations.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def prefix_tree(convs: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct prefix of the conversations' ``turns``, the empty one included.

    Without conversations there are no prefixes.
    """
    part_of = lambda field: F.transform("turns", lambda t: t[field])
    rows = convs.select("conv_id", part_of("digest").alias("path"), part_of("words").alias("words"))
    ordered = rows.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").withColumn("part", F.spark_partition_id())
    found = stored(ordered.mapInPandas(lambda rows: encode_shards(rows, shard_turns), SHARD_SCHEMA), "prefix-shards")

    # One small row for either end of a partition: what follows a partition's last conversation is the next one's first.
    edges = found.where(F.col("first").isNotNull()).select("part", "first", "path", "words")
    order = Window.partitionBy(F.lit(0)).orderBy("part", F.desc("first"))
    joints = edges.withColumn("next", F.lead("path").over(order)).where(~F.col("first") & F.col("next").isNotNull())
    twice = joints.select("path", "words", "next").mapInPandas(seams, "key binary, n_convs long, n_children long, n_leaves long, saved_tokens long")

    spines = found.where(F.col("key").isNotNull())
    ends = spines.where(F.col("ends").isNotNull()).select("key", "part", "shard", "ends").repartition("key").sortWithinPartitions(
        "key", "part", "shard").mapInPandas(hash_ends, "key binary, ends_sha256 string")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = spines.drop("ends_sha256").unionByName(twice, allowMissingColumns=True).groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_key").alias("parent_key"), *sums)
    merged = stored(merged.join(ends, "key", "left").fillna(NO_ENDS, ["ends_sha256"]), "prefix-spines")

    done = found.where(F.col("key").isNull() & F.col("depth").isNotNull()).select("parent_key", *NODE)
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_conv"))
    whole = done.unionByName(merged.drop("key"), allowMissingColumns=True).join(parents, "parent_key", "left")
    return whole.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_conv")).select(*NODE)


def with_shared_openings(convs: DataFrame) -> DataFrame:
    """Conversations in which up to three opening turns come from the first one of their twenty.

    How many is fixed by the conversation's id.  It stands for assistants that start many
    conversations from few system prompts.
    """
    opening = convs.where(F.pmod("conv_id", F.lit(20)) == 0).select(F.col("conv_id").alias("_base"), F.slice("turns", 1, 3).alias("_opening"))
    n = (F.crc32(F.col("conv_id").cast("string")) % 4).cast("int")
    own = F.slice("turns", n + 1, F.greatest(F.size("turns"), F.lit(1)))
    joined = convs.join(opening, F.col("conv_id") - F.pmod("conv_id", F.lit(20)) == F.col("_base"), "left")
    return joined.select("conv_id", F.concat(F.coalesce(F.slice("_opening", F.lit(1), n), F.slice("turns", 1, 0)), own).alias("turns"))


def shared_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix tree of the folder's conversations, rebuilt with shared openings."""
    return prefix_tree(with_shared_openings(digested(corpus_table(spark, folder, "conversations"))))

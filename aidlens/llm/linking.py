"""Comparing rows inside groups of any size, and joining links to components."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.llm.tables import stored

BLOCK = 256
BUNDLE_ROWS = 4_000
BUNDLE_BYTES = 16_000_000


def smallest_reached(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row and column of a Boolean matrix, the smallest id that its links reach over any number of steps."""
    none = np.iinfo(np.int64).max
    while True:
        found = np.minimum(columns, np.where(linked, rows[:, None], none).min(0))
        moved = np.minimum(rows, np.where(linked, found, none).min(1))
        if (moved == rows).all():
            return moved, found
        rows, columns = moved, found


def compare_in_groups(rows: DataFrame, linked: Callable[[list, list], np.ndarray], block: int = BLOCK) -> DataFrame:
    """Compare all rows of each group with each other, without emitting the pairs.

    ``rows`` has grp (long), id (long), weight (long) and payload; ``linked`` takes
    two lists of payloads and returns their Boolean matrix.  A large group is dealt
    into parts, and every two parts meet in a task of their own, so no task grows
    with a group.  Returns (id, other, n): ``n`` is the weight of the rows that
    ``id`` is linked to in one such meeting, ``other`` the smallest id that links
    reach from it there, so that what is connected in a meeting stays connected.
    """
    sizes = rows.groupBy("grp").count().where("count > 1").select(F.col("grp").alias("_grp"), F.ceil(F.col("count") / block).alias("_parts"))
    dealt = rows.join(sizes, F.col("grp") == F.col("_grp")).withColumn("_part", F.pmod(F.xxhash64("id"), "_parts"))
    meetings = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))).withColumn(
        "_meeting", F.xxhash64("grp", F.least("_part", "_other"), F.greatest("_part", "_other")))
    meetings = meetings.withColumn("_alone", F.col("_part") == F.col("_other")).select("_meeting", "_part", "_alone", "id", "weight", "payload")
    size = F.octet_length("payload") if dict(dealt.dtypes)["payload"] in ("string", "binary") else F.size("payload") * 8
    total = dealt.agg(F.sum("_parts").alias("rows"), F.sum(F.col("_parts") * size).alias("bytes")).first()

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["_meeting", "_part"], kind="stable")
        key, part, alone = (frame[c].to_numpy() for c in ("_meeting", "_part", "_alone"))
        ids, weights, payloads = frame["id"].to_numpy(), frame["weight"].to_numpy(), frame["payload"].to_numpy()
        cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
        out = []
        for a, b in zip(cuts, cuts[1:]):
            middle = b if alone[a] else a + int(np.searchsorted(part[a:b], part[a], "right"))
            sides = [(slice(a, b), slice(a, b))] if alone[a] else [(slice(a, middle), slice(middle, b))]
            for left, right in sides:
                if b - a < 2 or left.start == left.stop or right.start == right.stop:
                    continue
                found = linked(payloads[left], payloads[right])
                if alone[a]:
                    found = found | found.T  # rounding may differ between the two halves
                    np.fill_diagonal(found, False)
                if not found.any():
                    continue
                ends = smallest_reached(found, ids[left], ids[right])
                for own, others, matrix, reached in ((left, right, found, ends[0]), *(() if alone[a] else ((right, left, found.T, ends[1]),))):
                    some = matrix.any(1)
                    out.append(pd.DataFrame({"id": ids[own][some], "other": reached[some], "n": matrix[some] @ weights[others]}))
        return pd.concat(out) if out else pd.DataFrame({"id": [], "other": [], "n": []}, dtype="int64")

    bundles = max(1, (total["rows"] or 0) // BUNDLE_ROWS, (total["bytes"] or 0) // BUNDLE_BYTES)
    return meetings.groupBy(F.pmod("_meeting", F.lit(bundles)).alias("_bundle")).applyInPandas(compare, "id long, other long, n long")


def unfinished(links: DataFrame) -> bool:
    """Whether any id points to more than one other, or is itself pointed to."""
    ends = links.select("id", F.lit(1).alias("points"), F.lit(0).alias("pointed")).unionByName(
        links.select(F.col("other").alias("id"), F.lit(0).alias("points"), F.lit(1).alias("pointed")))
    ends = ends.groupBy("id").agg(F.sum("points").alias("points"), F.max("pointed").alias("pointed"))
    return not ends.where((F.col("points") > 1) | ((F.col("points") == 1) & (F.col("pointed") == 1))).isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (id, other): the smallest id that links reach from it.

    Every round points all neighbours of a row to the smallest one, until each row
    points straight to the smallest of its component.
    """
    links = stored(links.select(F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other")).where("id > other").distinct(), "links")
    while unfinished(links):
        both = links.unionByName(links.select(F.col("other").alias("id"), F.col("id").alias("other")))
        smallest = both.groupBy("id").agg(F.min("other").alias("_m")).select(F.col("id").alias("_id"), F.least("_id", "_m").alias("root"))
        moved = both.join(smallest, F.col("id") == F.col("_id"))
        # The neighbours, and the row itself, now point to the smallest row among them.
        links = stored(moved.select(F.col("other").alias("id"), F.col("root").alias("other"))
                       .unionByName(smallest.select(F.col("_id").alias("id"), F.col("root").alias("other")))
                       .where("id > other").distinct(), "links")
    roots = links.select(F.col("other").alias("id"), F.col("other").alias("component")).distinct()
    return links.select("id", F.col("other").alias("component")).unionByName(roots)


def linked_rows(nodes: DataFrame, candidates: DataFrame, payloads: DataFrame, linked: Callable[[list, list], np.ndarray],
                prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Exact links of ``nodes`` (id, weight) given ``candidates`` (id, other): (id, n_links, component).

    Candidates only say which rows to gather; inside each gathered component every
    two rows are compared by ``linked`` on ``payloads`` (id, payload), which ``prepare``
    turns into what it needs, one row for each id, once only the gathered rows are left.  A row of weight w stands for
    w equal ones, which are linked to each other.
    """
    gathered = stored(components(candidates).withColumnRenamed("id", "_id"), "gathered")
    rows = nodes.join(gathered, F.col("id") == F.col("_id")).select(F.col("id").alias("_id"), "weight", F.col("component").alias("grp"))
    rows = payloads.join(stored(rows, "gathered"), F.col("id") == F.col("_id")).select("grp", "id", "weight", "payload")
    exact = stored(compare_in_groups(stored(prepare(rows), "gathered"), linked), "exact-links")
    counts = exact.groupBy(F.col("id").alias("_c")).agg(F.sum("n").alias("n"))
    parts = components(exact).withColumnRenamed("id", "_p")
    return nodes.join(counts, F.col("id") == F.col("_c"), "left").join(parts, F.col("id") == F.col("_p"), "left").select(
        "id", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))

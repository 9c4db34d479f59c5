"""Donors that spend alike.

A donor's portfolio is its funding per country and sector.  Every donor is
compared with every other, as the most similar ones of all are wanted, but no
pair of country and sector is ever expanded into the pairs of its donors.  The
donors are dealt into blocks; one task compares two blocks by a matrix product
and keeps the best few of each donor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidlens.functions.numeric import money_sum
from aidlens.sources.store import stored

DONOR = "organization_name"
BLOCK_DONORS = 512
DIMENSIONS_AT_ONCE = 4096


def portfolios(main: DataFrame) -> DataFrame:
    """Funding per donor, country code and sector, with the donor's Euclidean length.

    Donors whose amounts cancel out everywhere have no direction and are left out.
    """
    known = main.where(F.col(DONOR).isNotNull() & F.col("country_iso3").isNotNull() & F.col("sector_description").isNotNull())
    cells = known.groupBy(DONOR, "country_iso3", "sector_description").agg(money_sum("usd_disbursements_defl").alias("funding"))
    # Scaled by the largest amount first, so that squares neither overflow nor vanish.
    donor = Window.partitionBy(DONOR)
    scaled = cells.withColumn("share", F.try_divide("funding", F.max(F.abs("funding")).over(donor))).where(F.col("share") != 0)
    return scaled.withColumn("share", F.col("share") / F.sqrt(F.sum(F.col("share") * F.col("share")).over(donor))).drop("funding")


def _dense(block: pd.DataFrame, dims: dict) -> tuple[np.ndarray, np.ndarray]:
    """Donor names in code-point order, and their portfolios as rows over ``dims``."""
    names, row = np.unique(block[DONOR].to_numpy(dtype=object), return_inverse=True)
    cols = np.fromiter((dims.get(d, -1) for d in zip(block["country_iso3"], block["sector_description"])), np.int64, len(block))
    out = np.zeros((len(names), len(dims)))
    shared = cols >= 0
    out[row[shared], cols[shared]] = block["share"].to_numpy()[shared]
    return names, out


def _best(names: np.ndarray, peers: np.ndarray, similar: np.ndarray, n: int) -> Iterator[tuple[str, str, float]]:
    """The n best peers of each row; ``peers`` are in name order, so a stable sort settles ties."""
    for name, row in zip(names, similar):
        for j in np.argsort(-row, kind="stable")[:n]:
            if row[j] > 0:
                yield name, peers[j], float(row[j])


def compare_blocks(rows: pd.DataFrame, n: int, dimensions: int = DIMENSIONS_AT_ONCE) -> pd.DataFrame:
    """Both directions of the best matches between the two blocks of a task."""
    left, right = rows[rows["side"] == 0], rows[rows["side"] == 1]
    same = rows["_a"].iloc[0] == rows["_b"].iloc[0]
    right = left if same else right
    shared = set(zip(left["country_iso3"], left["sector_description"])) & set(zip(right["country_iso3"], right["sector_description"]))
    shared = sorted(shared)
    similar = None
    for start in range(0, max(len(shared), 1), dimensions):
        dims = {d: i for i, d in enumerate(shared[start:start + dimensions])}
        (a_names, a), (b_names, b) = _dense(left, dims), _dense(right, dims)
        similar = a @ b.T if similar is None else similar + a @ b.T
    similar = np.minimum(np.round(similar, 6), 1.0)
    if same:
        np.fill_diagonal(similar, 0.0)
    found = list(_best(a_names, b_names, similar, n))
    if not same:
        found += _best(b_names, a_names, similar.T, n)
    return pd.DataFrame(found, columns=[DONOR, "peer_name", "similarity"])


def similar_donors(main: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` donors most similar to each donor, by the cosine of their portfolios.

    Only similarities above 0 count; ties go to the smaller name.  The result is exact.
    A donor's portfolio is sent once per block of donors, and a task holds two blocks.
    """
    cells = stored(portfolios(main), "portfolios")
    donors = cells.agg(F.count_distinct(DONOR)).collect()[0][0]
    blocks = -(-donors // BLOCK_DONORS) or 1
    own = F.pmod(F.xxhash64(DONOR), F.lit(blocks)).cast("int")
    # Block b meets every block: on side 0 those from b on, on side 1 those before it.
    dealt = cells.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        DONOR, "country_iso3", "sector_description", "share",
        F.least("_own", "_other").alias("_a"), F.greatest("_own", "_other").alias("_b"),
        (F.col("_own") > F.col("_other")).cast("int").alias("side"))
    found = dealt.groupBy("_a", "_b").applyInPandas(
        lambda rows: compare_blocks(rows, n), f"{DONOR} string, peer_name string, similarity double")
    ranked = found.withColumn("peer_rank", F.row_number().over(Window.partitionBy(DONOR).orderBy(F.desc("similarity"), "peer_name")))
    return ranked.where(F.col("peer_rank") <= n).select(DONOR, F.col("peer_rank").cast("int"), "peer_name", "similarity")

"""A dataset folder and the lazily built tables every job starts from.

A dataset folder holds ``grants.parquet`` and the five lookup tables.  The
properties below only build lazy plans; nothing is read until a job acts.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.plans import stages
from aidlens.sources.grants import LOOKUP_TABLES, Lookups, load_grants, load_lookups, table_path


class Dataset:
    def __init__(self, spark: SparkSession, root: str, grants_format: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.grants_format = grants_format

    @cached_property
    def raw(self) -> DataFrame:
        """Grants as loaded (declared schema, null tokens nulled)."""
        return load_grants(self.spark, table_path(self.root, "grants"), self.grants_format)

    @cached_property
    def lookups(self) -> Lookups:
        return load_lookups(self.spark, self.root)

    @cached_property
    def fingerprint(self) -> str:
        """Changes whenever a file of the dataset is added, removed or written anew.  Reads no file."""
        paths = [table_path(self.root, name) for name in ("grants", *LOOKUP_TABLES)]
        files = self.spark.read.format("binaryFile").load(paths).select("path", F.unix_micros("modificationTime"), "length")
        return hashlib.sha256(repr(sorted(tuple(r) for r in files.collect())).encode()).hexdigest()

    @cached_property
    def tagged(self) -> DataFrame:
        """Stage one output plus the ``goals`` array and ``goal_source``."""
        return stages.tag(self.raw, self.lookups, keep_goals=True)

    @cached_property
    def main(self) -> DataFrame:
        """The 50-column main table, plus ``goals`` and ``goal_source`` at the end."""
        return stages.enrich(stages.clean(self.tagged), self.lookups)

    @cached_property
    def main_published(self) -> DataFrame:
        """The main table exactly as published (50 columns)."""
        return self.main.drop("goals", "goal_source")

    @cached_property
    def for_index(self) -> DataFrame:
        return stages.prepare_for_index(self.raw)

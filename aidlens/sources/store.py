"""Published tables with all-or-nothing replacement.

A store is a folder::

    <root>/versions/<version>/<table>/     data of one publish, never rewritten
    <root>/commits/commit=<stamp>/         one small record per finished publish

A publish writes every table of a new version first and its commit record
last.  Readers follow the newest commit, so a publish stopped midway leaves
the previous tables in place, never a mix of old and new, and running it
again simply produces a newer complete version.  Nothing is deleted: old
versions stay readable until an operator expires them.

Only Spark's own writers are used (their output committer makes each table
appear whole), so the layout works on any file system Spark can write to.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidlens.session import run_folder

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)
# Reading the commits folder: the folder name supplies ``commit`` as text.
COMMITS_READ_SCHEMA = T.StructType(COMMIT_SCHEMA.fields + [T.StructField("commit", T.StringType())])

# Values of a partitioned table for which one task writes at the same time.  Rows with
# further values are sorted first.
OPEN_FILES = 64


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Partitioned tables are written in one pass, with a file open for each value, instead of sorted first."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared folder and read it back.

    Cuts the lineage (a lost executor costs no recomputation of what is
    written), and shows Spark the table's true size when it plans joins.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Published:
    version: str
    paths: dict[str, str]
    row_counts: dict[str, int]


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _version_path(self, version: str, table: str) -> str:
        return f"{self.root}/versions/{version}/{table}"

    def publish(self, tables: Mapping[str, DataFrame], fmt: str = "parquet",
                writer_options: Mapping[str, str] | None = None, count_rows: bool = True,
                partitions: Mapping[str, str] | None = None,
                reports: Callable[[dict[str, DataFrame]], Mapping[str, DataFrame]] | None = None) -> Published:
        """Write all tables as one new version, then commit it.

        ``reports`` makes further tables of the same version from the ones just
        written, which it gets by name.

        ``partitions`` names the column whose values get folders of their own, by table.
        Each task writes its rows straight to them: no row is shuffled or sorted, and a
        value gets one file from each task that has it.  Read back, that column comes
        last, and filters on it skip the folders of other values.

        With ``count_rows`` the commit record carries each table's row count,
        read back from the written files.
        """
        stamp = f"{time.time_ns():020d}"
        version = f"{stamp}-{uuid.uuid4().hex[:12]}"
        paths, counts = {}, {}

        def write(name: str, df: DataFrame) -> None:
            path = self._version_path(version, name)
            by = (partitions or {}).get(name)
            w = (df.write.partitionBy(by) if by else df.write).mode("errorifexists").format(fmt)
            for k, v in (writer_options or {}).items():
                w = w.option(k, v)
            with unsorted_partitions(self.spark):
                w.save(path)
            paths[name] = path
            counts[name] = self._count(path, fmt, df.schema, writer_options) if count_rows else None

        for name, df in tables.items():
            write(name, df)
        if reports:
            written = {name: self.read(name, df.schema, fmt, writer_options, version) for name, df in tables.items()}
            for name, df in reports(written).items():
                write(name, df)
        record = self.spark.createDataFrame(
            [(version, name, fmt, counts[name]) for name in paths], COMMIT_SCHEMA
        )
        record.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/commits/commit={version}")
        return Published(version, paths, counts)

    def _count(self, path: str, fmt: str, schema: T.StructType, options: Mapping[str, str] | None) -> int:
        reader = self.spark.read.format(fmt)
        if fmt != "parquet":
            reader = reader.schema(schema)
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load(path).count()

    def current_version(self) -> str | None:
        """The newest committed version (commit folders are named by version)."""
        try:
            commits = self.spark.read.schema(COMMITS_READ_SCHEMA).parquet(f"{self.root}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return commits.agg(F.max("commit")).collect()[0][0]

    def read(self, table: str, schema: T.StructType | None = None, fmt: str = "parquet",
             reader_options: Mapping[str, str] | None = None, version: str | None = None) -> DataFrame:
        """A table of the newest committed version, or of ``version`` when given."""
        version = version or self.current_version()
        if version is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        reader = self.spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        for k, v in (reader_options or {}).items():
            reader = reader.option(k, v)
        return reader.load(self._version_path(version, table))

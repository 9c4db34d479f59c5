"""Headed CSV extracts for the dashboard tool, written and read back losslessly.

Spark's CSV defaults lose information: they trim padding, write timestamps
to the millisecond and read a quoted empty string back as null.  The options
below keep padding, quotes, embedded newlines and microseconds.  A file with
embedded newlines can't be split between tasks, so files stay short.  Null is an
unquoted empty field and the empty string a quoted one; on reading, a quoted
empty field comes back as a marker character that is then turned into the
empty string again, so null and empty stay distinct.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidlens.functions.numeric import num
from aidlens.functions.text import NULL_TOKENS, null_tokens
from aidlens.sources.layouts import files_by_layout

# Stands in for a quoted empty field while reading (the NUL character).
EMPTY_MARKER = "\u0000"

# One task reads a whole file: about 45 MB of grants, however large the table is.
ROWS_PER_FILE = 50_000

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "maxRecordsPerFile": str(ROWS_PER_FILE),
}


class MissingColumnError(ValueError):
    """A required column is absent from the input."""


def read_by_header(spark: SparkSession, path: str, types: Mapping[str, T.DataType] | None = None,
                   required: Sequence[str] = (), options: Mapping[str, str] | None = None,
                   header: Sequence[str] | None = None) -> DataFrame:
    """Headed CSV files of a folder, with columns matched by name in every file.

    Files may order their columns differently or lack some; a column that a file
    lacks is null for that file's rows, unless it is ``required``.  Columns are
    text unless ``types`` names another type.  Files with the same header are
    read together.  Where all files are known to have one ``header``, none is
    opened to look for it.
    """
    options, types = {**CSV_OPTIONS, **(options or {})}, types or {}

    def read(names: Sequence[str], files: str | list[str]) -> DataFrame:
        schema = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in names])
        return spark.read.schema(schema).options(**options).csv(files)

    if header is not None:
        return read(header, path)
    headers = files_by_layout(spark, path, "csv header", lambda file: json.dumps(spark.read.options(**options).csv(file).columns))
    parts = []
    for found, files in headers.items():
        names = json.loads(found)
        if not names:
            continue
        if missing := [c for c in required if c not in names]:
            raise MissingColumnError(f"{files[0]} lacks required column(s): {', '.join(missing)}")
        parts.append(read(names, files))
    if not parts:
        return spark.createDataFrame([], T.StructType([]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def write_csv_extract(df: DataFrame, path: str) -> None:
    """Write a headed CSV extract (no index column) to a new folder."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv_extract(spark: SparkSession, path: str, schema: T.StructType, required: Sequence[str] = (),
                     as_written: bool = False) -> DataFrame:
    """Read an extract written by :func:`write_csv_extract` with its schema, by header.

    ``as_written`` says that all files have the schema's columns in order, so no header is looked up.
    A column that a file lacks is null for its rows; one of ``required`` raises :class:`MissingColumnError`.
    """
    raw = read_by_header(spark, path, {f.name: f.dataType for f in schema.fields}, required,
                         {"emptyValue": EMPTY_MARKER}, schema.names if as_written else None)

    def value(f: T.StructField) -> Column:
        if f.name not in raw.columns:
            return F.lit(None).cast(f.dataType)
        if isinstance(f.dataType, T.StringType):
            return F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name))
        return F.col(f.name)

    return raw.select(*[value(f).alias(f.name) for f in schema.fields])


def read_extract(spark: SparkSession, path: str, schema: T.StructType,
                 tokens: tuple[str, ...] | None = None) -> DataFrame:
    """Read any headed CSV extract with a declared schema, by header; null-token text becomes null.

    Numbers and booleans are read as text and converted by rule, so a junk
    cell becomes null instead of failing the read.
    """
    tokens = NULL_TOKENS if tokens is None else tokens
    raw = read_by_header(spark, path)
    raw = raw.withColumns({f.name: F.lit(None).cast("string") for f in schema.fields if f.name not in raw.columns})
    cols = []
    for f in schema.fields:
        value = null_tokens(f.name, tokens)
        if isinstance(f.dataType, T.StringType):
            cols.append(value.alias(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(num(value).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.TimestampType):
            cols.append(F.try_to_timestamp(value).alias(f.name))
        else:
            cols.append(value.try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)

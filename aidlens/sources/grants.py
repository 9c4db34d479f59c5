"""Reading raw grant deliveries and the lookup tables.

Grants are read with a declared schema, never inferred.  Every later job
reads grants through :func:`load_grants`, so the same rules apply everywhere:
a string cell exactly equal to a null token becomes null, numeric columns
that arrive as text go through the lenient number rule, required columns
must be present and absent optional columns are added as nulls.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidlens.functions.numeric import num
from aidlens.functions.text import NULL_TOKENS, null_tokens, null_tokens_sql
from aidlens.sources.extracts import MissingColumnError, read_by_header
from aidlens.sources.layouts import files_by_layout

MARKERS = (
    "gender_marker",
    "climate_change_mitigation",
    "climate_change_adaptation",
    "environment",
    "biodiversity",
    "desertification",
    "nutrition",
)

_STRING_BEFORE = (
    "row_id", "year", "organization_name", "Donor_country", "region_macro", "region",
    "country", "Sector", "subsector", "sector_description", "subsector_description",
    "sdg_focus",
)
_STRING_AFTER = (
    "usd_commitment_defl", "expected_duration", "type_of_flow", "channel_name",
    "channel_code", "additional_info",
)
_STRING_TAIL = (
    "grant_title", "grant_description", "recipient_institution", "grant_modality",
    "reporting_batch",
)

GRANTS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in _STRING_BEFORE]
    + [T.StructField("usd_disbursements_defl", T.DoubleType())]
    + [T.StructField(c, T.StringType()) for c in _STRING_AFTER]
    + [T.StructField(c, T.DoubleType()) for c in MARKERS]
    + [T.StructField(c, T.StringType()) for c in _STRING_TAIL]
    + [T.StructField("reported_at", T.TimestampType())]
)

GRANT_COLUMNS = tuple(f.name for f in GRANTS_SCHEMA.fields)

REQUIRED_COLUMNS = ("sdg_focus", "country", "year", "usd_disbursements_defl", "sector_description")


def _coerce(df: DataFrame, field: T.StructField, present: dict[str, T.DataType]) -> F.Column:
    name = field.name
    if name not in present:
        return F.lit(None).cast(field.dataType).alias(name)
    src = F.col(f"`{name}`")
    have = present[name]
    if isinstance(field.dataType, T.StringType):
        if isinstance(have, T.StringType):
            return null_tokens_sql(name).alias(name)
        return null_tokens(src.cast("string")).alias(name)
    if isinstance(field.dataType, T.DoubleType):
        if isinstance(have, T.StringType):
            return num(null_tokens(src)).alias(name)
        return src.cast("double").alias(name)
    if isinstance(field.dataType, T.TimestampType):
        if isinstance(have, T.StringType):
            return F.try_to_timestamp(null_tokens(src)).alias(name)
        return src.cast("timestamp").alias(name)
    return src.cast(field.dataType).alias(name)


def conform_grants(df: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Bring any grant DataFrame to the declared 32 columns, extras after them."""
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in REQUIRED_COLUMNS if c not in present]
    if missing:
        raise MissingColumnError(f"grant input lacks required column(s): {', '.join(missing)}")
    declared = [_coerce(df, f, present) for f in GRANTS_SCHEMA.fields]
    extras = [F.col(f"`{c}`") for c in df.columns if c not in GRANT_COLUMNS]
    return df.select(*declared, *extras)


def grant_files(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Parquet grant files by their schema (JSON); raises an error that names a file without a required column."""
    # Sorted by name, so that files that only order their columns differently are read together.
    def schema_of(file: str) -> str:
        return T.StructType(sorted(spark.read.parquet(file).schema.fields, key=lambda f: f.name)).json()

    groups = files_by_layout(spark, path, "parquet schema", schema_of)
    for schema, files in groups.items():
        names = [f["name"] for f in json.loads(schema)["fields"]]
        if missing := [c for c in REQUIRED_COLUMNS if c not in names]:
            raise MissingColumnError(f"{files[0]} lacks required column(s): {', '.join(missing)}")
    return groups


def load_grants(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read raw grant files (Parquet, or CSV with a header) into the declared schema.

    Columns are matched by name in every file, so deliveries may order them
    differently or lack optional ones.  CSV is read with every column as text,
    quoted fields and embedded newlines allowed, and padding kept.  Files of one
    schema are read together and brought to the declared types by rule, so a
    column may be stored as whole numbers in one file and as text in another.
    """
    if fmt == "csv":
        return conform_grants(read_by_header(spark, path, required=REQUIRED_COLUMNS))
    one = spark.read.format(fmt).load(path)
    if fmt != "parquet" or len(one.inputFiles()) == 1:
        return conform_grants(one)
    # A folder stays the base of its files, so that columns given by the names of subfolders are still found.
    base = {} if set(path) & set("*?[{") else {"basePath": path}
    parts = [conform_grants(spark.read.schema(T.StructType.fromJson(json.loads(schema))).options(**base).parquet(*files))
             for schema, files in grant_files(spark, path).items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


@dataclass(frozen=True)
class Lookups:
    """The five small lookup tables used by the jobs."""

    subsector_goals: DataFrame
    sector_goals: DataFrame
    country_codes: DataFrame
    goal_names: DataFrame
    timeline_events: DataFrame


LOOKUP_TABLES = ("subsector_goals", "sector_goals", "country_codes", "goal_names", "timeline_events")

_GOALS = T.ArrayType(T.IntegerType())
LOOKUP_SCHEMAS = {
    "subsector_goals": T.StructType([T.StructField("subsector_code", T.IntegerType()), T.StructField("goals", _GOALS)]),
    "sector_goals": T.StructType([T.StructField("sector_code", T.IntegerType()), T.StructField("goals", _GOALS)]),
    "country_codes": T.StructType([T.StructField("country", T.StringType()),
                                   T.StructField("country_iso3", T.StringType())]),
    "goal_names": T.StructType([T.StructField("goal_id", T.IntegerType()), T.StructField("goal_name", T.StringType())]),
    "timeline_events": T.StructType([T.StructField("year", T.IntegerType()), T.StructField("event_label", T.StringType()),
                                     T.StructField("event_category", T.StringType())]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_lookups(spark: SparkSession, root: str) -> Lookups:
    """Read the lookup tables stored as ``<root>/<name>.parquet`` with their declared schemas."""
    return Lookups(*(spark.read.schema(LOOKUP_SCHEMAS[n]).parquet(table_path(root, n)) for n in LOOKUP_TABLES))

"""Incremental upkeep of the stored adequacy index.

When a delivery batch arrives, only the years it touches can change: every
index value of a year depends on that year's rows alone.  All that the index needs
of those rows are their sums per country and sector, so the store keeps these cells,
batch by batch, and no grant of an earlier batch is ever read again.

Index and cells are published as one version, so readers never see a half-merged
index.  Merging a batch again replaces its own cells and yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidlens.operators.enrich import add_country_iso3
from aidlens.operators.index import INDEX_COLUMNS, cell_sums, eligible_rows, index_of_cells
from aidlens.plans.stages import prepare_for_index
from aidlens.sources.store import TableStore, stored

INDEX_TABLE, CELLS_TABLE = "index", "cells"

CELLS_SCHEMA = T.StructType([
    T.StructField("year_clean", T.IntegerType()), T.StructField("country", T.StringType()),
    T.StructField("sector_description", T.StringType()), T.StructField("cs_funding", T.DecimalType(38, 10)),
    T.StructField("grant_count", T.LongType()), T.StructField("batch", T.StringType())])


def merge_batch(store: TableStore, raw: DataFrame, batch: str, country_codes: DataFrame) -> DataFrame:
    """Merge the loaded grants of one batch into the store's index and return the index.

    Only years with cells of this batch, or of its earlier version, are computed again;
    the others stay as stored.  The first batch builds the index.
    """
    version = store.current_version()
    before = store.read(CELLS_TABLE, CELLS_SCHEMA, version=version) if version else store.spark.createDataFrame([], CELLS_SCHEMA)
    arrived = stored(cell_sums(eligible_rows(prepare_for_index(raw))).withColumn("batch", F.lit(batch)).select(
        *[F.col(f.name).cast(f.dataType) for f in CELLS_SCHEMA.fields]), "batch-cells")
    replaced = before.where(F.col("batch") == batch)
    cells = before.where(F.col("batch") != batch).unionByName(arrived)

    years = stored(arrived.unionByName(replaced).select("year_clean").distinct(), "touched-years")
    sums = cells.join(years, "year_clean", "left_semi").groupBy("year_clean", "country", "sector_description").agg(
        F.sum("cs_funding").alias("cs_funding"), F.sum("grant_count").alias("grant_count"))
    index = index_of_cells(add_country_iso3(sums, country_codes))
    if version:
        kept = store.read(INDEX_TABLE, version=version).join(years, "year_clean", "left_anti")
        index = kept.select(*INDEX_COLUMNS).unionByName(index)
    published = store.publish({INDEX_TABLE: index, CELLS_TABLE: cells}, count_rows=False)
    return store.read(INDEX_TABLE, version=published.version).orderBy("year_clean", "country", "sector_description")

"""The Funding Adequacy Index (a location quotient).

Within a year, with CS a country's funding in a sector, C the country's
total, S the sector's total and G the grand total over eligible grants::

    fai = (CS / S) / (C / G)          burden = 1 / fai

A score below 1 means the country gets a smaller share of the sector than of
funding overall.

Plan: the eligible grants are aggregated once to cells (partial aggregation
before the shuffle, so a hot country or sector costs nothing extra).  The
three marginal totals are window sums over the cells, all partitioned by
year, so they share one exchange.  Cells are bounded by countries x sectors
x years, not by grant volume.  Country codes are attached to the cells, not
to the grants.  Cells of names without a code count in S and G and are only
dropped at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidlens.functions.numeric import MONEY_DECIMAL, money, round4
from aidlens.operators.cleaning import is_single_country
from aidlens.operators.enrich import add_country_iso3

INDEX_COLUMNS = (
    "year_clean", "country", "country_iso3", "sector_description", "cs_funding", "c_funding",
    "s_funding", "g_funding", "country_sector_share", "country_total_share", "fai_score",
    "burden_score", "grant_count",
)


def time_series_rows(df: DataFrame) -> DataFrame:
    """Non-aggregate rows with a clean year, country, sector and amount."""
    return df.where(
        ~F.col("is_nda_aggregate")
        & F.col("year_clean").isNotNull()
        & F.col("country").isNotNull()
        & F.col("sector_description").isNotNull()
        & F.col("usd_disbursements_defl").isNotNull()
    )


def single_country_rows(df: DataFrame) -> DataFrame:
    """Rows whose recipient is one country, not a region, list or unspecified label."""
    return df.where(is_single_country("country"))


def eligible_rows(df: DataFrame) -> DataFrame:
    """Single-country, single-year rows with country, sector and amount present.

    Expects cleaned labels and the year fields.  Zero and negative amounts stay.
    """
    return single_country_rows(time_series_rows(df))


def cell_sums(eligible: DataFrame, sector: str = "sector_description") -> DataFrame:
    """CS and grant count per (year, country, sector) cell.

    ``cs_funding`` is kept as an exact decimal so that the marginal totals
    can be summed from it without rounding drift; callers cast to double.
    """
    return eligible.groupBy("year_clean", "country", sector).agg(
        F.sum(money("usd_disbursements_defl")).alias("cs_funding"),
        F.count(F.lit(1)).alias("grant_count"),
    )


def cell_funding(eligible: DataFrame, country_codes: DataFrame, sector: str = "sector_description") -> DataFrame:
    """:func:`cell_sums` with the country's code."""
    return add_country_iso3(cell_sums(eligible, sector), country_codes)


def with_marginal_totals(cells: DataFrame, sector: str = "sector_description", place: str = "country") -> DataFrame:
    """Attach C, S and G of the same year to every cell (null-code cells included).

    The three windows are clustered on the year, so one hash exchange of the
    cells serves all of them and the grants are scanned once.  A window
    partition holds one year's cells: at most countries x sectors rows,
    however many grants there are.  (Computing G as a separate aggregate and
    joining it back makes Spark aggregate, and scan, the grants twice.)
    """
    by_year = Window.partitionBy("year_clean")
    return cells.withColumns(
        {
            "c_funding": F.sum("cs_funding").over(Window.partitionBy("year_clean", place)),
            "s_funding": F.sum("cs_funding").over(Window.partitionBy("year_clean", sector)),
            "g_funding": F.sum("cs_funding").over(by_year),
        }
    )


def money_to_double(df: DataFrame, cols=("cs_funding", "c_funding", "s_funding", "g_funding")) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in cols})


def funding_shares(cells: DataFrame) -> DataFrame:
    """CS / S and C / G, unrounded; null when the divisor is 0."""
    return cells.withColumns(
        {
            "country_sector_share": F.try_divide(F.col("cs_funding"), F.col("s_funding")),
            "country_total_share": F.try_divide(F.col("c_funding"), F.col("g_funding")),
        }
    )


def adequacy_scores(cells: DataFrame) -> DataFrame:
    """Shares, the rounded index and the rounded burden (from the unrounded index).

    The index exists when C > 0, S > 0 and G is not 0; the burden when the
    index is positive.
    """
    shared = funding_shares(cells)
    c, s, g = (F.col(n) for n in ("c_funding", "s_funding", "g_funding"))
    fai = F.when((c > 0) & (s > 0) & (g != 0),
                 F.try_divide(F.col("country_sector_share"), F.col("country_total_share")))
    burden = F.when(fai > 0, F.lit(1.0) / fai)
    return shared.withColumns({"fai_score": round4(fai), "burden_score": round4(burden)})


def adequacy_index(
    grants_clean: DataFrame, country_codes: DataFrame, sector: str = "sector_description", ordered: bool = True
) -> DataFrame:
    """The index table: one row per coded cell, 13 columns.

    ``grants_clean`` needs cleaned labels and the year fields (see
    :func:`aidlens.plans.stages.prepare_for_index`).
    """
    out = index_of_cells(cell_funding(eligible_rows(grants_clean), country_codes, sector), sector)
    return out.orderBy("year_clean", "country", sector) if ordered else out


def index_of_cells(cells: DataFrame, sector: str = "sector_description") -> DataFrame:
    """The index from cells with country codes; all cells of a year must be there."""
    scored = adequacy_scores(money_to_double(with_marginal_totals(cells, sector))).where(F.col("country_iso3").isNotNull())
    return scored.select(*[sector if c == "sector_description" else c for c in INDEX_COLUMNS])


def funding_shortfall(grants_clean: DataFrame, country_codes: DataFrame) -> DataFrame:
    """What each country lacks in each sector to its proportional share, most urgent first.

    The expected amount ``C x S / G`` is the one at which the index is 1.  The index
    only has cells that got funding; here every country with funding meets every funded
    sector of its year, so a sector that got nothing shows its whole expected amount.
    Names that share a code are one country; names without one count in S and G only.
    """
    cells = cell_funding(eligible_rows(grants_clean), country_codes).groupBy(
        "year_clean", "country_iso3", "sector_description").agg(F.sum("cs_funding").alias("_cs"))
    countries = cells.where(F.col("country_iso3").isNotNull()).groupBy("year_clean", "country_iso3").agg(F.sum("_cs").alias("_c"))
    sectors = cells.groupBy("year_clean", "sector_description").agg(F.sum("_cs").alias("_s")).withColumn(
        "_g", F.sum("_s").over(Window.partitionBy("year_clean")))
    funded = sectors.where((F.col("_s") > 0) & (F.col("_g") > 0))
    places = countries.where(F.col("_c") > 0).join(funded, "year_clean").join(
        cells, ["year_clean", "country_iso3", "sector_description"], "left")
    c, s, g = (F.col(n).cast("double") for n in ("_c", "_s", "_g"))
    out = places.select("year_clean", "country_iso3", "sector_description",
                        F.coalesce(F.col("_cs").cast("double"), F.lit(0.0)).alias("cs_funding"), (c * s / g).alias("expected_funding"))
    out = out.withColumn("shortfall", F.round(F.col("expected_funding") - F.col("cs_funding"), 6))
    order = Window.partitionBy("year_clean").orderBy(F.desc("shortfall"), "country_iso3", "sector_description")
    return out.withColumn("priority", F.row_number().over(order).cast("int"))


def allocate_budget(shortfall: DataFrame, budget: float, year: int | None = None) -> DataFrame:
    """Spread ``budget`` (millions) over one year's countries and sectors so that the worst-served rise first.

    ``shortfall`` is the result of :func:`funding_shortfall`; the year is its latest by default.
    All that get money end at one level of adequacy.  For the worst-served k places, the level
    that the budget alone would lift them to is (budget + their funding) / their expected
    funding; the smallest of these over all k is the level sought.
    """
    if budget <= 0:
        raise ValueError("the budget must be above 0")
    wanted = F.lit(year) if year is not None else shortfall.agg(F.max("year_clean")).scalar()
    rows = shortfall.where(F.col("year_clean") == wanted).withColumn("_served", F.col("cs_funding") / F.col("expected_funding"))
    worst = Window.partitionBy("year_clean").orderBy("_served")
    reached = (F.lit(float(budget)) + F.sum("cs_funding").over(worst)) / F.sum("expected_funding").over(worst)
    levelled = rows.withColumn("_reached", reached).withColumn("_level", F.min("_reached").over(Window.partitionBy("year_clean")))
    extra = F.greatest(F.col("_level") * F.col("expected_funding") - F.col("cs_funding"), F.lit(0.0))
    return levelled.select("country_iso3", "sector_description", "cs_funding", "expected_funding", F.round(extra, 6).alias("extra_funding"),
                           ((F.col("cs_funding") + extra) / F.col("expected_funding")).alias("adequacy_after"))


REGIONAL_COLUMNS = (
    "year_clean", "region_macro", "sector_description", "cs_funding", "c_funding", "s_funding", "g_funding",
    "country_sector_share", "country_total_share", "fai_score", "burden_score", "grant_count",
)


def regional_rows(df: DataFrame) -> DataFrame:
    """Non-aggregate rows with a clean year, macro-region, sector and amount.

    Regional and multi-country grants count here: they lie within one
    macro-region even when they name no single country.
    """
    return df.where(
        ~F.col("is_nda_aggregate")
        & F.col("year_clean").isNotNull()
        & F.col("region_macro").isNotNull()
        & F.col("sector_description").isNotNull()
        & F.col("usd_disbursements_defl").isNotNull()
    )


def regional_adequacy_index(grants_clean: DataFrame, ordered: bool = True) -> DataFrame:
    """The index with macro-regions in place of countries (C is the region's total)."""
    cells = regional_rows(grants_clean).groupBy("year_clean", "region_macro", "sector_description").agg(
        F.sum(money("usd_disbursements_defl")).alias("cs_funding"),
        F.count(F.lit(1)).alias("grant_count"),
    )
    scored = adequacy_scores(money_to_double(with_marginal_totals(cells, place="region_macro")))
    out = scored.select(*REGIONAL_COLUMNS)
    return out.orderBy("year_clean", "region_macro", "sector_description") if ordered else out


def index_summary(index: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Cells, null scores, under-served (<= threshold), over-served (> 1), exact median."""
    fai = F.col("fai_score")
    return index.agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(fai.isNull()).alias("null_fai"),
        F.count_if(fai <= threshold).alias("under_served"),
        F.count_if(fai > 1).alias("over_served"),
        F.median(fai).alias("median_fai"),
    )


def highest_burden(index: DataFrame, n: int = 1, sector: str = "sector_description") -> DataFrame:
    """The n cells with the largest burden; ties by year, country, sector."""
    return (
        index.where(F.col("burden_score").isNotNull())
        .orderBy(F.desc("burden_score"), "year_clean", "country", sector)
        .limit(n)
        .select("year_clean", "country", sector, "burden_score")
    )


__all__ = [
    "INDEX_COLUMNS", "MONEY_DECIMAL", "adequacy_index", "adequacy_scores", "cell_funding", "eligible_rows",
    "funding_shares", "highest_burden", "index_summary", "money_to_double", "single_country_rows",
    "time_series_rows", "with_marginal_totals",
]

"""The cleaning rules written as portable SQL text (DuckDB dialect).

These fragments state, independently of the DataFrame code, what each job
returns; the reference SQL beside each job is built from them and the tests
compare the two.  They expect the tables registered as views under their
own names (``grants``, ``subsector_goals`` ...).
"""

from __future__ import annotations

from aidlens.functions.numeric import NUMBER_PATTERN
from aidlens.functions.text import NULL_TOKENS, WHITESPACE
from aidlens.sources.grants import GRANTS_SCHEMA, MARKERS

WS_LITERAL = "'" + WHITESPACE + "'"
RE2_WS = "[" + "".join(f"\\x{{{ord(ch):04x}}}" for ch in WHITESPACE) + "]"
TOKENS_LIST = ", ".join("'" + t + "'" for t in NULL_TOKENS)
LABELS = ("organization_name", "Donor_country", "region_macro", "region", "country", "sector_description",
          "subsector_description", "channel_name")


def strip(e: str) -> str:
    return f"trim({e}, {WS_LITERAL})"


def nulltok(e: str) -> str:
    return f"CASE WHEN {e} IN ({TOKENS_LIST}) THEN NULL ELSE {e} END"


def clean(e: str) -> str:
    return nulltok(strip(e))


def num(e: str) -> str:
    s = strip(e)
    v = f"TRY_CAST({s} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({s}, '{NUMBER_PATTERN[1:-1]}') AND isfinite({v}) THEN {v} END)"


def int_code(e: str) -> str:
    return f"TRY_CAST(trunc({num(e)}) AS INTEGER)"


def parsed_goals(e: str) -> str:
    return (
        "list_sort(list_distinct(list_transform(list_filter(list_transform("
        f"string_split(coalesce({e}, ''), ';'), lambda t: {num('t')}), lambda v: v >= 1 AND v < 18), "
        "lambda v: CAST(floor(v) AS INTEGER))))"
    )


def duration(e: str) -> str:
    s = strip(e)
    rng = f"^([0-9]{{4}}){RE2_WS}*[-–]{RE2_WS}*([0-9]{{4}})"
    yrs = f"^([0-9]+){RE2_WS}*(?i:year)"
    span = (f"(TRY_CAST(regexp_extract({s}, '{rng}', 2) AS INTEGER) - "
            f"TRY_CAST(regexp_extract({s}, '{rng}', 1) AS INTEGER))")
    return (
        f"(CASE WHEN regexp_matches({s}, '{rng}') THEN (CASE WHEN {span} >= 0 THEN {span} END) "
        f"WHEN regexp_matches({s}, '{yrs}') THEN TRY_CAST(regexp_extract({s}, '{yrs}', 1) AS INTEGER) "
        f"WHEN regexp_full_match({s}, '[0-9]{{4}}') THEN 1 END)"
    )


def year_clean(e: str) -> str:
    v = num(e)
    return f"(CASE WHEN {v} = floor({v}) THEN TRY_CAST({v} AS INTEGER) END)"


def is_aggregate(e: str) -> str:
    return f"coalesce({strip(e)} = '2020-2023', false)"


def round4(e: str) -> str:
    return f"(round_even(({e}) * 10000.0, 0) / 10000.0)"


def money_sum(e: str) -> str:
    return f"CAST(sum(CAST({e} AS DECIMAL(28,10))) AS DOUBLE)"


def thematic(prefix: str = "") -> str:
    total = " + ".join(f"coalesce({prefix}{m}, 0.0)" for m in MARKERS)
    count = " + ".join(f"CAST({prefix}{m} IS NOT NULL AS INTEGER)" for m in MARKERS)
    return round4(f"({total}) / nullif(2.0 * ({count}), 0)")


def single_country(e: str) -> str:
    low = f"lower({e})"
    terms = ("regional", "unspecified", "global", "bilateral", "ex-yugoslavia", ";")
    return "NOT (" + " OR ".join(f"contains({low}, '{t}')" for t in terms) + ")"


# Grants as loaded: exact null tokens become null in every string column.
LOADED = "loaded AS (SELECT " + ", ".join(
    nulltok(f.name) + f" AS {f.name}" if f.dataType.typeName() == "string" else f.name
    for f in GRANTS_SCHEMA.fields
) + " FROM grants)"

_CROSSWALKS = (
    "sub AS (SELECT subsector_code AS code, goals FROM subsector_goals), "
    "sec AS (SELECT sector_code AS code, goals FROM sector_goals)"
)

# Goal routes per loaded row: parsed, inferred and the assigned set.
ROUTED = (
    _CROSSWALKS + ", routed AS (SELECT l.*, "
    f"{parsed_goals('l.sdg_focus')} AS parsed_goals, "
    "CASE WHEN sub.code IS NOT NULL THEN list_sort(sub.goals) WHEN sec.code IS NOT NULL THEN list_sort(sec.goals) "
    "ELSE []::INTEGER[] END AS inferred_goals, "
    f"coalesce({strip('l.sdg_focus')} <> '', false) AS stated "
    f"FROM loaded l LEFT JOIN sub ON sub.code = {int_code('l.subsector')} "
    f"LEFT JOIN sec ON sec.code = {int_code('l.Sector')}), "
    "assigned AS (SELECT *, CASE WHEN stated THEN parsed_goals ELSE inferred_goals END AS goals FROM routed)"
)

_FLAGS = ", ".join(f"CAST(list_contains(goals, {i}) AS INTEGER) AS sdg_goal_{i}" for i in range(1, 18))
_RAW_COLS = ", ".join(f.name for f in GRANTS_SCHEMA.fields)
TAGGED = f"tagged AS (SELECT {_RAW_COLS}, {_FLAGS}, goals FROM assigned)"

_CLEAN_COLS = []
for _f in GRANTS_SCHEMA.fields:
    _n = _f.name
    if _n in ("row_id", "additional_info", "channel_code", "Sector", "subsector"):
        continue
    if _n in LABELS:
        _CLEAN_COLS.append(f"{clean(_n)} AS {_n}")
    elif _n == "usd_commitment_defl":
        _CLEAN_COLS.append(f"{num(_n)} AS {_n}")
    else:
        _CLEAN_COLS.append(_n)
_CLEAN_COLS += [f"sdg_goal_{i}" for i in range(1, 18)]
_CLEAN_COLS += [f"{duration('expected_duration')} AS duration_years", f"{is_aggregate('year')} AS is_nda_aggregate",
                f"{year_clean('year')} AS year_clean", "goals", "row_id AS _row_id"]
CLEANED = "cleaned AS (SELECT " + ", ".join(_CLEAN_COLS) + " FROM tagged)"

_CC = "cc AS (SELECT country AS cc_name, min(country_iso3) AS country_iso3 FROM country_codes GROUP BY country)"
MAIN = (
    _CC + ", main_g AS (SELECT c.*, cc.country_iso3, "
    f"{thematic('c.')} AS thematic_score, c.usd_commitment_defl - c.usd_disbursements_defl AS commitment_gap, "
    "cc.cc_name IS NOT NULL AS known_label "
    "FROM cleaned c LEFT JOIN cc ON cc.cc_name = c.country)"
)

MAIN_COLUMNS = ", ".join(
    [c.split(" AS ")[-1] for c in _CLEAN_COLS if c not in ("goals", "row_id AS _row_id")]
    + ["country_iso3", "thematic_score", "commitment_gap"]
)

# WITH-clause bodies, innermost first.
WITH_LOADED = "WITH " + LOADED
WITH_ROUTED = WITH_LOADED + ", " + ROUTED
WITH_TAGGED = WITH_ROUTED + ", " + TAGGED
WITH_MAIN = WITH_TAGGED + ", " + CLEANED + ", " + MAIN



def eligible_sql(source: str = "loaded", extra: str = "") -> str:
    """CTE ``elig``: single-country, single-year rows of ``source`` with the index columns."""
    return (
        f"elig AS (SELECT row_id, yc AS year_clean, ct AS country, sd AS sector_description, usd_disbursements_defl{extra} "
        f"FROM (SELECT *, {year_clean('year')} AS yc, {clean('country')} AS ct, {clean('sector_description')} AS sd, "
        f"{is_aggregate('year')} AS agg FROM {source}) "
        f"WHERE NOT agg AND yc IS NOT NULL AND ct IS NOT NULL AND sd IS NOT NULL AND usd_disbursements_defl IS NOT NULL "
        f"AND {single_country('ct')})"
    )


ELIGIBLE = eligible_sql()
WITH_ELIGIBLE = WITH_LOADED + ", " + ELIGIBLE


def index_sql(source: str, sector: str, place: str = "country", coded: bool = True) -> str:
    """CTE text computing the index from a CTE ``source`` with year_clean, country, <sector>, amount.

    Written with group-bys and joins, independent of the window plan.
    """
    code_join = "LEFT JOIN cc2 ON cc2.cc_name = cells.country" if coded else ""
    code_col = "cc2.country_iso3, " if coded else ""
    code_filter = "WHERE country_iso3 IS NOT NULL" if coded else ""
    code_out = "country_iso3, " if coded else ""
    return (
        f"cells AS (SELECT year_clean, {place}, {sector}, sum(CAST(usd_disbursements_defl AS DECIMAL(28,10))) AS cs, "
        f"CAST(count(*) AS BIGINT) AS grant_count FROM {source} GROUP BY ALL), "
        f"ct AS (SELECT year_clean, {place}, sum(cs) AS c FROM cells GROUP BY ALL), "
        f"st AS (SELECT year_clean, {sector}, sum(cs) AS s FROM cells GROUP BY ALL), "
        "gt AS (SELECT year_clean, sum(cs) AS g FROM cells GROUP BY ALL), "
        "cc2 AS (SELECT country AS cc_name, min(country_iso3) AS country_iso3 FROM country_codes GROUP BY country), "
        f"marg AS (SELECT cells.year_clean, cells.{place}, {code_col}cells.{sector}, "
        "CAST(cs AS DOUBLE) AS cs_funding, CAST(c AS DOUBLE) AS c_funding, CAST(s AS DOUBLE) AS s_funding, "
        "CAST(g AS DOUBLE) AS g_funding, grant_count FROM cells "
        f"JOIN ct USING (year_clean, {place}) "
        f"JOIN st USING (year_clean, {sector}) JOIN gt USING (year_clean) {code_join}), "
        "shares AS (SELECT *, cs_funding / nullif(s_funding, 0) AS country_sector_share, "
        "c_funding / nullif(g_funding, 0) AS country_total_share FROM marg), "
        "fai AS (SELECT *, CASE WHEN c_funding > 0 AND s_funding > 0 AND g_funding <> 0 "
        "THEN country_sector_share / nullif(country_total_share, 0) END AS fai_raw FROM shares), "
        f"idx AS (SELECT year_clean, {place}, {code_out}{sector}, cs_funding, c_funding, s_funding, g_funding, "
        f"country_sector_share, country_total_share, {round4('fai_raw')} AS fai_score, "
        f"{round4('CASE WHEN fai_raw > 0 THEN 1.0 / fai_raw END')} AS burden_score, grant_count "
        f"FROM fai {code_filter})"
    )


WITH_INDEX = WITH_ELIGIBLE + ", " + index_sql("elig", "sector_description")

"""Column expressions for the free-text fields: goal targets, durations, years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aidlens.functions.numeric import num
from aidlens.functions.text import WS_CLASS, _col, strip

GOAL_COUNT = 17

# Year label under which multi-year totals are reported.
AGGREGATE_YEAR_LABEL = "2020-2023"

_RANGE = rf"^[0-9]{{4}}{WS_CLASS}*[-–]{WS_CLASS}*[0-9]{{4}}"
_YEARS = rf"^[0-9]+{WS_CLASS}*(?i:year)"
_LONE_YEAR = r"^[0-9]{4}$"


# A ';'-separated token that is a plain number, padding allowed; group 1 is the number.
_GOAL_TOKEN = rf"(?:^|;){WS_CLASS}*([+-]?[0-9.]+(?:[eE][+-]?[0-9]+)?){WS_CLASS}*(?=;|$)"


def parse_goal_targets(c: Column | str) -> Column:
    """Goal numbers stated in ';'-separated targets, as a sorted distinct array.

    Each token must be a plain number; its floor is kept when it lies in
    [1, 18).  Lettered targets such as ``3.b`` and junk are skipped.  Null or
    blank text gives an empty array.  One regular expression picks the
    well-formed tokens and a single array cast converts them; malformed
    numbers such as ``1.2.3`` cast to null and drop out with the range test.
    """
    tokens = F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(_GOAL_TOKEN), 1)
    values = tokens.try_cast("array<double>")
    kept = F.filter(values, lambda v: (v >= F.lit(1.0)) & (v < F.lit(18.0)))
    return F.array_sort(F.array_distinct(F.transform(kept, lambda v: F.floor(v).cast("int"))))


def goals_from_flags(prefix: str = "sdg_goal_", n: int = GOAL_COUNT) -> Column:
    """Rebuild the sorted goal array from the seventeen 0/1 flag columns."""
    slots = F.array(*[F.when(F.col(f"{prefix}{i}") == 1, F.lit(i)) for i in range(1, n + 1)])
    return F.filter(slots, lambda x: x.isNotNull())


def duration_years(c: Column | str) -> Column:
    """Whole years from a free-text duration.

    A ``YYYY-YYYY`` prefix (hyphen or en dash) gives end minus start, null
    when negative; an ``N year`` prefix gives N; a lone four-digit year gives
    1.  The three forms exclude each other, so the first non-null wins.
    """
    s = strip(c)
    # regexp_substr gives null when a form does not match, so casts only see digits.
    rng = F.regexp_substr(s, F.lit(_RANGE))
    span = F.right(rng, F.lit(4)).cast("int") - F.left(rng, F.lit(4)).cast("int")
    years = F.regexp_substr(F.regexp_substr(s, F.lit(_YEARS)), F.lit("^[0-9]+"))
    return F.coalesce(
        F.when(span >= 0, span),
        years.try_cast("int"),
        F.when(s.rlike(_LONE_YEAR), F.lit(1)),
    ).cast("int")


def is_period_aggregate(c: Column | str, label: str = AGGREGATE_YEAR_LABEL) -> Column:
    """True when the stripped year equals the multi-year label; never null."""
    return strip(c).eqNullSafe(F.lit(label))


def clean_year(c: Column | str) -> Column:
    """Integer year for text holding a finite whole number, else null.

    Text of digits only (nearly every row) is cast directly; anything else
    goes through the lenient number rule and must be whole.
    """
    v = num(c)
    s = strip(c)
    digits = F.when(F.translate(s, "0123456789", "") == F.lit(""), s)
    return F.coalesce(digits.try_cast("int"), F.when(v == F.floor(v), v).try_cast("int"))

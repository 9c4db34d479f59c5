"""Lenient number parsing and rounding.

Delivered amounts, codes and goal targets are text of uneven quality.  A value
is accepted only if, once stripped, it is a plain decimal number: digits and
dots with an optional exponent.  This refuses forms that Spark's cast would
otherwise accept (``3d``, ``0x1p3``, ``inf``, ``NaN``, ``1_0``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aidlens.functions.text import _col, strip

# Full-match pattern for an accepted number.
NUMBER_PATTERN = r"^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$"

# Money is in millions of US dollars; ten decimals hold fractions of a cent.
# Sums accumulate in this exact decimal type so that totals do not depend on the
# order in which partitions are added up.
MONEY_DECIMAL = "decimal(28,10)"


_MAX_DOUBLE = 1.7976931348623157e308


def num(c: Column | str) -> Column:
    """Parse text to a finite double, or null.

    Equivalent to a full match of :data:`NUMBER_PATTERN` followed by a cast,
    but cheaper per row: text made only of digits, dots, ``e``/``E`` and
    signs is cast (the cast rejects malformed ones such as ``1.2.3``), so
    suffixed, hexadecimal, ``nan``/``inf`` and other forms that Spark's cast
    would accept never reach it.  Only an overflowing exponent can give an
    infinite value, which the range check removes.
    """
    s = strip(c)
    plain = (F.translate(s, "0123456789.eE+-", "") == F.lit("")) & (s != F.lit(""))
    v = F.when(plain, s).try_cast("double")
    return F.when(F.abs(v) <= F.lit(_MAX_DOUBLE), v)


def int_code(c: Column | str) -> Column:
    """Integer part of a numeric code: ``'11220.7'`` gives 11220."""
    return num(c).try_cast("int")


def round4(c: Column | str) -> Column:
    """Round half to even at four decimals (scale, round to even, unscale)."""
    return F.rint(_col(c) * F.lit(10000.0)) / F.lit(10000.0)


def money(c: Column | str) -> Column:
    """An amount as an exact decimal, ready to be summed."""
    return _col(c).cast(MONEY_DECIMAL)


def money_sum(c: Column | str) -> Column:
    """Order-independent sum of amounts, returned as a double."""
    return F.sum(money(c)).cast("double")

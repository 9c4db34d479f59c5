"""Text clean-up expressions shared by every job.

Labels arrive padded with all kinds of Unicode white space (tabs, no-break,
em and ideographic spaces) and sometimes hold null-like words.  Spark's own
``trim`` only removes the ASCII space, so stripping passes an explicit
character set to ``btrim``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's str.isspace() accepts: the Unicode white
# space set that a "strip" must remove.  Derived by rule, not typed out.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# Cell values that mean "missing" in delivered extracts, compared exactly.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "<NA>", "#N/A")



def _ranges(chars: str) -> list[tuple[int, int]]:
    points = sorted(map(ord, chars))
    out: list[tuple[int, int]] = []
    for p in points:
        if out and p == out[-1][1] + 1:
            out[-1] = (out[-1][0], p)
        else:
            out.append((p, p))
    return out


# Java regex character class matching any of WHITESPACE, written as ranges
# (a short class is tested faster than one alternative per character).
WS_CLASS = "[" + "".join(
    f"\\u{a:04x}" if a == b else f"\\u{a:04x}-\\u{b:04x}" for a, b in _ranges(WHITESPACE)
) + "]"


_SHARED: dict[tuple[int, str], Column] = {}


def shared_literal(key: str, make: Callable[[], Column]) -> Column:
    """A literal column built once per Spark context and reused in every expression.

    Expression trees are immutable, so sharing a literal subtree is safe; it
    saves rebuilding the same literal for each of dozens of columns.
    """
    k = (id(SparkContext._active_spark_context), key)
    if k not in _SHARED:
        _SHARED[k] = make()
    return _SHARED[k]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(_col(c), shared_literal("whitespace", lambda: F.lit(WHITESPACE)))


def null_tokens(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Turn a value exactly equal to a null token into null.

    Written so that the input appears once in the expression: cleaning rules
    nest, and an input repeated at every level would multiply the generated
    code (and Catalyst inlines it again wherever a filter is pushed down).
    """
    key = "tokens:" + "\x1f".join(tokens)
    listed = shared_literal(key, lambda: F.array(*[F.lit(t) for t in tokens]))
    longest = max((len(t.encode()) for t in tokens), default=0)
    if isinstance(c, str):
        # A plain column may appear twice at no cost; this form compiles to a short scan.
        col = F.col(c)
        return F.when((F.octet_length(col) > longest) | ~F.array_contains(listed, col), col)
    # Values longer than every token skip the set test; the rest go through a
    # form in which the input appears once.
    return F.when(F.octet_length(c) > longest, c).otherwise(
        F.try_element_at(F.array_except(F.array(c), listed), F.lit(1)))


def null_tokens_sql(name: str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """:func:`null_tokens` for a plain column, as one SQL expression.

    Equivalent to the Column form; built in a single call because loading
    applies it to every text column of a wide table.
    """
    listed = ", ".join("'" + t.replace("'", "''") + "'" for t in tokens)
    longest = max((len(t.encode()) for t in tokens), default=0)
    return F.expr(
        f"CASE WHEN octet_length(`{name}`) <= {longest} AND `{name}` IN ({listed}) THEN NULL ELSE `{name}` END")


def clean_label(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Strip white space, then null an empty or null-like result."""
    return null_tokens(strip(c), tokens)


def is_blank(c: Column | str) -> Column:
    """True for null text or text that is empty after stripping."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))

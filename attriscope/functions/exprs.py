"""Scalar column expressions used across the operators.

All helpers return native Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\v\f\r"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c, digits: int) -> Column:
    """Round half to even on the binary value: rint(x * 10^d) / 10^d."""
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def nan_to_null(c) -> Column:
    """NaN becomes SQL NULL; other values pass through."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def parse_day(c) -> Column:
    """Parse date text written yyyy-MM-dd or dd/MM/yyyy; anything else is null."""
    t = strip_ws(c)
    # Text that doesn't fit a format costs far more than text that does, so each is parsed once.
    return F.when(t.contains("/"), F.try_to_date(t, "dd/MM/yyyy")).otherwise(F.try_to_date(t, "yyyy-MM-dd"))


def clip(c, lo, hi) -> Column:
    """Null-safe clip: null stays null (greatest/least would skip it)."""
    c = col(c)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def hash_draw_base(seed: int, tag: str, *keys) -> Column:
    """Unsigned integer of the first 8 hex digits of MD5('seed|tag|key1|key2...').

    Used for draws that must repeat across runs and across partitionings, which
    rand(seed) does not guarantee.
    """
    parts = [F.lit(str(seed)), F.lit(tag)] + [col(k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def draw(seed: int, tag: str, lo: int, hi: int, *keys) -> Column:
    """Repeatable integer in [lo, hi): lo + h mod (hi - lo)."""
    return (F.lit(lo) + F.pmod(hash_draw_base(seed, tag, *keys), F.lit(hi - lo))).cast("int")


def first_true(*pairs, otherwise=None) -> Column:
    """when(c1, v1).when(c2, v2)...otherwise(default) from (condition, value) pairs."""
    expr = None
    for cond, value in pairs:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(otherwise) if otherwise is not None else expr


def pct(part, whole) -> Column:
    """part / whole * 100 in double precision, null when whole is 0."""
    return F.try_divide(col(part).cast("double"), col(whole).cast("double")) * F.lit(100.0)


def start_label(days, now_text: str) -> Column:
    """'<now_text>' when days <= 0, else 'Start in N days'."""
    d = col(days)
    return F.when(d <= 0, F.lit(now_text)).otherwise(F.format_string("Start in %d days", d))


def exact_mean_rounded(c, value_digits: int, out_digits: int) -> Column:
    """Aggregate: mean of values that carry `value_digits` decimals, rounded half to
    even to `out_digits`. Values are summed as integers of their last decimal, so
    the sum is exact and a mean that falls on a rounding midpoint rounds the same
    way whatever order the rows are added in."""
    units = F.rint(col(c) * F.lit(float(10 ** value_digits)))
    scale = float(10 ** value_digits) / float(10 ** out_digits)
    return F.rint(F.sum(units) / (F.count(units) * F.lit(scale))) / F.lit(float(10 ** out_digits))

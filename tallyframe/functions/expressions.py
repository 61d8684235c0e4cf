"""Column expressions shared by every job.

Percentages are computed exactly in integer arithmetic and rounded half away from zero, so a
result never depends on floating-point error or on the order in which rows were summed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Below this magnitude 20000 * n still fits in a signed 64-bit long; larger values take the
# decimal path, which is exact but slower.
_LONG_SAFE = 400_000_000_000_000

# Tokens that a feed file uses for a missing cell, besides the empty string.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

# A decimal number: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Leading or trailing white space in the Unicode sense (tabs, no-break spaces and the like).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _idiv(a: Column, b: Column) -> Column:
    """Integral division of two non-negative whole numbers."""
    return F.call_function("div", a, b)


def round_ratio(num: Column | str, den: Column | str, scale: int = 1) -> Column:
    """``scale * num / den`` rounded half away from zero to a whole number (bigint).

    NULL when either input is NULL or ``den`` is 0. Exact for any 64-bit inputs.
    """
    n = _as_col(num).cast("long")
    d = _as_col(den).cast("long")
    an, ad = F.abs(n), F.abs(d)
    fast = _idiv(an * (2 * scale) + ad, ad * 2)
    wide = _idiv(an.cast("decimal(38,0)") * (2 * scale) + ad.cast("decimal(38,0)"),
                 ad.cast("decimal(38,0)") * 2)
    magnitude = F.when((an < _LONG_SAFE // scale) & (ad < _LONG_SAFE), fast).otherwise(wide)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, sign * magnitude)


def pct_hundredths(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den`` in whole hundredths, rounded half away from zero (bigint)."""
    return round_ratio(num, den, 10000)


def pct(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den`` rounded half away from zero to two decimals (double).

    NULL when either input is NULL or the denominator is 0.
    """
    return pct_hundredths(num, den) / 100


def hundredths(rate: Column | str) -> Column:
    """The whole number of hundredths in a two-decimal rate produced by :func:`pct`."""
    return F.rint(_as_col(rate) * 100).cast("long")


def mean_of_rates(rate: Column | str) -> Column:
    """Aggregate: exact mean of two-decimal rates, NULL when all are NULL.

    The hundredths are summed as integers, so the mean does not depend on row order.
    """
    h = hundredths(rate)
    return F.sum(h) / (F.count(h) * 100)


def rounded_mean(values: Column | str, decimals: int = 0) -> Column:
    """Aggregate: mean of whole numbers rounded half away from zero to ``decimals`` places."""
    v = _as_col(values).cast("long")
    scale = 10 ** decimals
    return round_ratio(F.sum(v), F.count(v), scale) / scale


def strip_edges(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(_as_col(c), _EDGE_SPACE, "")


def province_key(c: Column | str = "province_state") -> Column:
    """Province as a join key: NULL and the empty string are the same location."""
    return F.coalesce(_as_col(c), F.lit(""))


def is_missing_token(c: Column | str) -> Column:
    """True for a cell a feed file leaves empty or marks as not available."""
    c = _as_col(c)
    return c.isNull() | (c == "") | c.isin(*MISSING_TOKENS)


def is_number_token(c: Column | str) -> Column:
    """True when the cell is written as a decimal number."""
    return _as_col(c).rlike(NUMBER_PATTERN)


def header_day(c: Column | str) -> Column:
    """Date named by a ``M/D/YY`` header, with or without leading zeros.

    Two-digit years 69-99 are 1969-1999 and 00-68 are 2000-2068. NULL when the text is not of
    that form or names no real day.
    """
    c = _as_col(c)
    pattern = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"
    yy = F.regexp_extract(c, pattern, 3)
    year = F.when(yy.cast("int") >= 69, yy.cast("int") + 1900).otherwise(yy.cast("int") + 2000)
    text = F.concat_ws("-", year.cast("string"), F.regexp_extract(c, pattern, 1),
                       F.regexp_extract(c, pattern, 2))
    return F.when(c.rlike(pattern), F.call_function("try_to_date", text, F.lit("yyyy-M-d")))


_SNAPSHOT_NAME = r"^(.*)_(\d{8})\.csv$"


def snapshot_feed(file_name: Column | str) -> Column:
    """Feed of a dated snapshot name ``<feed>_YYYYMMDD.csv``: the text before the last underscore."""
    c = _as_col(file_name)
    return F.when(snapshot_date(c).isNotNull(), F.regexp_extract(c, _SNAPSHOT_NAME, 1))


def snapshot_date(file_name: Column | str) -> Column:
    """Date of a snapshot name ``<feed>_YYYYMMDD.csv``; NULL unless it is a real calendar day."""
    c = _as_col(file_name)
    digits = F.regexp_extract(c, _SNAPSHOT_NAME, 2)
    return F.when(c.rlike(_SNAPSHOT_NAME),
                  F.call_function("try_to_date", digits, F.lit("yyyyMMdd")))


def snapshot_name(feed: Column | str, day: Column | str) -> Column:
    """Name of the snapshot of ``feed`` taken on ``day``."""
    return F.concat(_as_col(feed), F.lit("_"), F.date_format(_as_col(day), "yyyyMMdd"),
                    F.lit(".csv"))


def older_than(as_of: Column, day: Column | str, days: int) -> Column:
    """True when ``as_of`` lies strictly more than ``days`` days after ``day`` at 00:00:00."""
    midnight = _as_col(day).cast("timestamp_ntz")
    return as_of.cast("timestamp_ntz") > midnight + F.make_dt_interval(F.lit(days))


def pct_sql(num: str, den: str) -> str:
    """Spark SQL text of :func:`pct` for two integral expressions, for use in SQL views."""
    n = f"CAST(abs({num}) AS DECIMAL(38,0))"
    d = f"CAST(abs({den}) AS DECIMAL(38,0))"
    sign = f"(CASE WHEN (({num}) < 0) <> (({den}) < 0) THEN -1 ELSE 1 END)"
    return (f"(CASE WHEN ({den}) <> 0 THEN {sign} * (({n} * 20000 + {d}) div ({d} * 2)) / 100 "
            f"END)")


def round_ratio_sql(num: str, den: str, scale: int = 1) -> str:
    """Spark SQL text of :func:`round_ratio`: ``scale * num / den`` rounded half away from zero."""
    n = f"CAST(abs({num}) AS DECIMAL(38,0))"
    d = f"CAST(abs({den}) AS DECIMAL(38,0))"
    sign = f"(CASE WHEN (({num}) < 0) <> (({den}) < 0) THEN -1 ELSE 1 END)"
    return f"(CASE WHEN ({den}) <> 0 THEN {sign} * (({n} * {2 * scale} + {d}) div ({d} * 2)) END)"

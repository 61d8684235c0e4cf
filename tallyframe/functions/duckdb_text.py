"""DuckDB spellings of the shared expressions, for the SQL statements that state what a job
returns. They mirror :mod:`tallyframe.functions.expressions` exactly."""

from __future__ import annotations


def d_round_ratio(num: str, den: str, scale: int = 1) -> str:
    """``scale * num / den`` rounded half away from zero, as a whole number."""
    sign = f"(CASE WHEN (({num}) < 0) <> (({den}) < 0) THEN -1 ELSE 1 END)"
    return (f"(CASE WHEN ({den}) <> 0 THEN CAST({sign} * ((abs({num})::HUGEINT * {2 * scale} "
            f"+ abs({den})::HUGEINT) // (abs({den})::HUGEINT * 2)) AS BIGINT) END)")


def d_pct(num: str, den: str) -> str:
    """``100 * num / den`` rounded half away from zero to two decimals, as a double."""
    return f"({d_round_ratio(num, den, 10000)} / 100.0)::DOUBLE"


def d_hundredths(rate: str) -> str:
    return f"CAST(round(({rate}) * 100) AS BIGINT)"


def d_mean_rate(rate: str) -> str:
    """Aggregate: exact mean of two-decimal rates."""
    return (f"(SUM({d_hundredths(rate)})::DOUBLE / (COUNT({rate}) * 100))")


# The Unicode White_Space characters, as an RE2 character class.
_WS = r"[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def d_trim(c: str) -> str:
    """Strip leading and trailing Unicode white space."""
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"

"""Exact arithmetic for money, minutes and rounded means.

Floating-point sums depend on row order, and rounding a rounded quotient can
flip a half.  Money is therefore summed as a decimal, and rounded means are
computed from the exact integer sum and count, so results do not change with
partitioning or cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60000
# Wide enough for any sum of per-row USD amounts with ten decimal places.
MONEY = "decimal(28,10)"
WHOLE = "decimal(38,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(revenue: str | Column) -> Column:
    """An amount as an exact decimal; NULL if it does not fit (10^18 or more, infinite or NaN)."""
    return _col(revenue).try_cast(MONEY)


def money_sum(revenue: str | Column) -> Column:
    """Exact sum of the amounts that fit the exact type; NULL when there are none."""
    return F.sum(money(revenue))


def money_rest(revenue: str | Column) -> Column:
    """Sum, as a double, of the amounts that do not fit the exact type; NULL when there are none."""
    return F.sum(F.when(money(revenue).isNull(), _col(revenue)))


def money_total(exact: Column, rest: Column) -> Column:
    """An exact sum and its rest together, as a double."""
    return F.when(rest.isNull(), exact.cast("double")).otherwise(F.coalesce(exact.cast("double"), F.lit(0.0)) + rest)


def money_sum_double(revenue: str | Column) -> Column:
    """Sum of all non-NULL amounts, exact where they fit, returned as a double and not rounded."""
    return money_total(money_sum(revenue), money_rest(revenue))


def money_sum_cents(revenue: str | Column) -> Column:
    """Sum of all non-NULL amounts rounded half-up to cents, returned as a double."""
    return money_total(F.round(money_sum(revenue), 2), money_rest(revenue))


def _trunc_div(num: Column, den: Column) -> Column:
    # Exact integer quotient truncated toward zero: the remainder is removed
    # first, so the decimal division has nothing to round.
    return ((num - num % den) / den).cast(WHOLE)


def round_half_up_div(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero, exactly; NULL if either is NULL or den is 0."""
    n = num.cast(WHOLE)
    d = F.nullif(den.cast(WHOLE), F.lit(0).cast(WHOLE))
    magnitude = _trunc_div(F.abs(n) * 2 + d, d * 2)
    return F.when(n < 0, -magnitude).otherwise(magnitude).cast("bigint")


def ceil_div(num: Column, den: Column) -> Column:
    """Ceiling of num / den, exactly; NULL if either is NULL or den is 0."""
    n = num.cast(WHOLE)
    d = F.nullif(den.cast(WHOLE), F.lit(0).cast(WHOLE))
    q = _trunc_div(n, d)
    return (q + F.when(n % d > 0, 1).otherwise(0)).cast("bigint")


def avg_minutes_rounded(playtime_ms: str | Column) -> Column:
    """Mean of non-NULL playtime in minutes, rounded half-up to a whole number."""
    p = _col(playtime_ms)
    return round_half_up_div(F.sum(p), F.count(p) * MS_PER_MINUTE)


def total_minutes_rounded(playtime_ms: str | Column) -> Column:
    """Sum of non-NULL playtime in minutes, rounded half-up to a whole number."""
    return round_half_up_div(F.sum(_col(playtime_ms)), F.lit(MS_PER_MINUTE))


def avg_rounded_up(values: str | Column) -> Column:
    """Mean of non-NULL values rounded up to a whole number."""
    v = _col(values)
    return ceil_div(F.sum(v), F.count(v))


def mean_minutes(playtime_ms: str | Column) -> Column:
    """Unrounded mean of non-NULL playtime in minutes."""
    return F.avg(_col(playtime_ms)) / MS_PER_MINUTE


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    day = F.lit(86_400_000_000)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))

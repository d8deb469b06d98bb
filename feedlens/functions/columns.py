"""Column expressions used across the operators.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two valid feed actions, compared exactly: 'View' or ' like' are not actions.
VIEW = "view"
LIKE = "like"

# Age and views bands, as (inclusive upper edge, label) pairs plus the label
# above the last edge.  Labels are kept as the reports print them.
ETL_AGE_BANDS = ((25, "0-25"), (55, "26-55")), "55+"
RETENTION_AGE_BANDS = ((16, "0-15"), (30, "16-30"), (55, "30-55")), "55+"
EXPERIMENT_AGE_BANDS = ((16, "0-16"), (55, "17-55")), "55+"
VIEWS_BANDS = ((50, "0-50"), (150, "51-150")), "150+"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_view(action: str | Column = "action") -> Column:
    return col(action) == F.lit(VIEW)


def is_like(action: str | Column = "action") -> Column:
    return col(action) == F.lit(LIKE)


def views(action: str | Column = "action") -> Column:
    """Rows whose action is exactly 'view' (an aggregate)."""
    return F.count_if(is_view(action))


def likes(action: str | Column = "action") -> Column:
    """Rows whose action is exactly 'like' (an aggregate)."""
    return F.count_if(is_like(action))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def percent(num: str | Column, den: str | Column) -> Column:
    """100 * num / den, null when den is 0."""
    return F.try_divide(col(num).cast("double") * F.lit(100.0), col(den).cast("double"))


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, ties to even (scale, rint, unscale)."""
    scale = float(10**digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def band(c: str | Column, bands) -> Column:
    """Label a number by inclusive upper edges; null stays null."""
    edges, top = bands
    x = col(c)
    expr = None
    for edge, label in edges:
        expr = F.when(x <= edge, F.lit(label)) if expr is None else expr.when(x <= edge, F.lit(label))
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(top)))


def utc_date(c: str | Column = "time") -> Column:
    """The UTC date of a timestamp (the session runs in UTC)."""
    return F.to_date(col(c))


def bucket_start(c: str | Column, seconds: int) -> Column:
    """Start of the half-open ``seconds``-wide clock bucket holding a timestamp."""
    micros = F.unix_micros(col(c))
    width = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def hour_start(c: str | Column = "time") -> Column:
    return F.date_trunc("hour", col(c))


def week_start(c: str | Column) -> Column:
    """The Sunday starting the week of a date (weeks start on Sunday)."""
    d = col(c)
    return F.date_sub(d, F.dayofweek(d) - F.lit(1))


def lit_ts(value: str | dt.datetime) -> Column:
    """A UTC timestamp literal."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(" ")
    return F.to_timestamp(F.lit(value))


def lit_date(value: str | dt.date) -> Column:
    return F.to_date(F.lit(str(value)))


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def as_timestamp(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(value)


def time_range(c: str | Column, start: dt.datetime, end: dt.datetime) -> Column:
    """start <= c < end on timestamps; Catalyst pushes it into the Parquet scan."""
    return (col(c) >= lit_ts(start)) & (col(c) < lit_ts(end))


def day_range(c: str | Column, first: dt.date, last: dt.date) -> Column:
    """Rows whose UTC date lies from ``first`` to ``last`` inclusive, as a timestamp range."""
    start = dt.datetime.combine(as_date(first), dt.time())
    end = dt.datetime.combine(as_date(last) + dt.timedelta(days=1), dt.time())
    return time_range(c, start, end)


def md5_mod(text: Column, n: int) -> Column:
    """MD5 of ``text`` read as an unsigned 128-bit big-endian integer, modulo ``n``.

    The digest is folded 32 bits at a time, acc = (acc * 2**32 + chunk) mod n,
    which stays inside a signed 64-bit integer for n < 2**31.
    """
    if not 0 < n < 2**31:
        raise ValueError("n must be between 1 and 2**31 - 1")
    digest = F.md5(text)
    acc = F.lit(0).cast("long")
    for i in range(4):
        chunk = F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
        acc = F.pmod(acc * F.lit(2**32) + chunk, F.lit(n).cast("long"))
    return acc.cast("int")


def hash_uniform(*cols: Column) -> Column:
    """A deterministic pseudo-random number in [0, 1) from the given columns."""
    h = F.xxhash64(*cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2**53))


def poisson1_cdf(kmax: int = 16) -> list[float]:
    """Cumulative probabilities P(X <= k) of a Poisson(1) variable, k = 0..kmax."""
    out, term, total = [], math.exp(-1.0), 0.0
    for k in range(kmax + 1):
        if k:
            term /= k
        total += term
        out.append(total)
    return out


def poisson1(u: Column, kmax: int = 16) -> Column:
    """A Poisson(1) draw from a uniform number by inverting the CDF."""
    draw = F.lit(0)
    for p in poisson1_cdf(kmax):
        draw = draw + F.when(u >= F.lit(p), 1).otherwise(0)
    return draw

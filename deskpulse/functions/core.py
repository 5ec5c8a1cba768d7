"""Column expressions shared by the staging, mart and report jobs.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation and need no Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part of a surrogate key, so that keys built
# from partly missing values stay distinct from each other and non-NULL.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals, in doubles.

    ``sign(x) * floor(|x| * 10^n + 0.5 + 1e-9) / 10^n``.  The small epsilon
    makes values such as 2.675, which binary floating point stores just
    below the half, round the way a person reading the decimal expects; it
    also makes results independent of the engine's own rounding rules.
    """
    x = _col(c).cast("double")
    scale = float(10 ** digits)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5 + 1e-9)) / F.lit(scale)


def safe_ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def rate_pct(count, total, digits: int = 1) -> Column:
    """Percentage ``100 * count / total`` rounded half up; NULL on an empty total."""
    return round_half_up(F.lit(100.0) * safe_ratio(count, total), digits)


def week_label(d) -> Column:
    """``YYYY-WW`` with a Monday-based week number 00-53.

    Days before the first Monday of the year are week 00, the first Monday
    starts week 01.  This is not the ISO week: 2024-12-31 is ``2024-53`` and
    2025-01-01 is ``2025-00``.
    """
    d = _col(d)
    week = F.floor((F.dayofyear(d) + F.lit(6) - F.weekday(d)) / F.lit(7)).cast("int")
    return F.format_string("%04d-%02d", F.year(d), week)


def month_label(d) -> Column:
    """``YYYY-MM`` of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def months_crossed(later, earlier) -> Column:
    """Calendar-month boundaries crossed from ``earlier`` to ``later``.

    From Jan 31 to Feb 1 this is 1, unlike ``months_between``.
    """
    later, earlier = _col(later), _col(earlier)
    return (F.lit(12) * (F.year(later) - F.year(earlier)) + F.month(later) - F.month(earlier)).cast("long")


def surrogate_key(*cols) -> Column:
    """Lower-case hex MD5 of the values as text joined by ``-``.

    A NULL part is written as a fixed marker, so the key itself is never
    NULL and ``(NULL, 'x')`` differs from ``('x', NULL)``.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def hours_between(start, end) -> Column:
    """Hours from ``start`` to ``end`` (microseconds / 3.6e9), unrounded."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / F.lit(3.6e9)


def count_true(c) -> Column:
    """Rows where the boolean expression is true (NULL and false do not count)."""
    return F.count_if(F.coalesce(_col(c), F.lit(False)))


def lookup(c, mapping: dict) -> Column:
    """Exact-match lookup of ``c`` in a literal map; NULL for anything not listed."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), _col(c))

"""Column expressions shared by the reports.

All rates and means are computed exactly and rounded half away from zero
(the usual "half up" for money and percentages), staying in integer or
decimal arithmetic so that 23 of 160 gives 14.38 and never 14.37.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: "Column | str") -> Column:
    return F.col(c) if isinstance(c, str) else c


def integral_div(a: Column, b: Column) -> Column:
    """``a div b``: the exact quotient truncated to a long (no intermediate rounding)."""
    return F.call_function("div", a, b)


def rounded_ratio(
    num: "Column | str", den: "Column | str", scale: int, factor: int = 1, num_scale: int = 0
) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` places.

    ``num`` is an exact number with at most ``num_scale`` fractional digits
    (a count, a sum of days, a decimal sum); ``den`` is a positive count.  The
    result is ``decimal(38, scale)``, null when ``den`` is null or zero.
    """
    n = col_of(num).cast(f"decimal(38,{num_scale})")
    d = col_of(den).cast("decimal(38,0)")
    # Move the numerator to whole units of 10^-num_scale, then
    # q = floor((2 * |n| * factor * 10^scale + d) / (2 * d)) is the rounded magnitude.
    whole = (F.abs(n) * F.lit(10 ** num_scale)).cast("decimal(38,0)")
    top = whole * F.lit(2 * factor * 10 ** scale) + d * F.lit(10 ** num_scale)
    bottom = d * F.lit(2 * 10 ** num_scale)
    q = integral_div(top.cast("decimal(38,0)"), bottom.cast("decimal(38,0)"))
    signed = F.when(n < 0, -q).otherwise(q)
    value = (signed.cast("decimal(38,0)") / F.lit(10 ** scale)).cast(f"decimal(38,{scale})")
    return F.when(d > 0, value)


def pct(num: "Column | str", den: "Column | str") -> Column:
    """Percentage ``num / den * 100`` exactly rounded half up to 2 places; null for an empty base."""
    return rounded_ratio(num, den, 2, factor=100)


def length_of_stay(admission: "Column | str" = "admission_date", discharge: "Column | str" = "discharge_date") -> Column:
    """Whole days from admission to discharge; null for an open stay, negative kept."""
    return F.datediff(col_of(discharge), col_of(admission))


def person_name(first: "Column | str" = "first_name", last: "Column | str" = "last_name") -> Column:
    """``first last``; null when either part is null."""
    return F.concat(col_of(first), F.lit(" "), col_of(last))


def _yyyymmdd(d: Column) -> Column:
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def age_on(birth: "Column | str", as_of: "str | _dt.date") -> Column:
    """Completed years between ``birth`` and ``as_of``.

    Uses calendar arithmetic on yyyymmdd numbers, so a 29 February birthday is
    reached on 1 March in years without one.
    """
    ref = F.lit(as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of)))
    return integral_div(_yyyymmdd(ref) - _yyyymmdd(col_of(birth)), F.lit(10000)).cast("int")


def strip(c: "Column | str") -> Column:
    """Remove all leading and trailing white space: Unicode spaces, tabs, line breaks and separators."""
    return F.regexp_replace(col_of(c), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def month_start(d: "Column | str") -> Column:
    """First day of the calendar month of ``d``, as a date."""
    return F.trunc(col_of(d), "month")


def flag_count(c: "Column | str" = "readmission_flag") -> Column:
    """Number of rows where the boolean ``c`` is true (0 on empty input)."""
    return F.count_if(col_of(c))


def to_date_param(value: "str | _dt.date") -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(str(value))

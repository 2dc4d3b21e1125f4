"""Parsers for the raw text extracts, as native column expressions.

Each function maps a text column to a typed column without leaving the JVM,
so cleaning a table is one projection inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.exprs import col_of, strip
from carelake.schemas import (
    DATE_LAYOUTS,
    GENDER_SPELLINGS,
    ICD10_PATTERN,
    NUMBER_PATTERN,
    RANGE_PATTERN,
    TRUE_TOKENS,
)


def parse_date(c: "Column | str", layouts: list[tuple[str, str]] | None = None) -> Column:
    """First layout that parses the stripped text, else null.

    Inner runs of white space count as one space.  Each layout is guarded by
    its shape pattern (four-digit years, one- or two-digit days and months)
    and years before 1 are refused.  Month-first wins over day-first for
    slashed dates, as in the layout order.
    """
    text = F.regexp_replace(strip(c), r"\s+", " ")
    candidates = []
    for shape, pattern in layouts or DATE_LAYOUTS:
        parsed = F.try_to_date(text, pattern)
        candidates.append(F.when(text.rlike(shape) & (F.year(parsed) >= 1), parsed))
    return F.coalesce(*candidates)


def normalize_gender(c: "Column | str") -> Column:
    """M, F or O from the usual spellings (any case, padded); anything else null."""
    key = F.lower(strip(c))
    out = None
    for code in ("M", "F", "O"):
        spellings = [k for k, v in GENDER_SPELLINGS.items() if v == code]
        cond = key.isin(spellings)
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out


def parse_flag(c: "Column | str") -> Column:
    """True only for true, 1, yes, y or t in any case; everything else, null included, false."""
    return F.coalesce(F.lower(strip(c)).isin(TRUE_TOKENS), F.lit(False))


def restrict_domain(c: "Column | str", allowed: list[str], default: "str | None" = None) -> Column:
    """The stripped value when it is exactly one of ``allowed`` (case-sensitive), else ``default``."""
    s = strip(c)
    return F.when(s.isin(allowed), s).otherwise(F.lit(default))


def nullify_tokens(c: "Column | str", tokens: list[str]) -> Column:
    """The stripped value, or null when it is one of ``tokens``."""
    s = strip(c)
    return F.when(~s.isin(tokens), s)


def parse_number(c: "Column | str") -> Column:
    """A finite double from plain decimal text (sign, digits, fraction, exponent), else null."""
    s = strip(c)
    v = s.try_cast("double")
    finite = ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
    return F.when(s.rlike(NUMBER_PATTERN) & finite, v)


def parse_day_count(c: "Column | str") -> Column:
    """A day count: number truncated toward zero; negative or unparseable gives null."""
    v = parse_number(c).try_cast("int")
    return F.when(v >= 0, v)


def parse_reference_range(c: "Column | str") -> tuple[Column, Column]:
    """(min, max) from the first ``a - b`` / ``a to b`` match; both null when absent or malformed."""
    raw = col_of(c)
    lo = F.regexp_extract(raw, RANGE_PATTERN, 1).try_cast("double")
    hi = F.regexp_extract(raw, RANGE_PATTERN, 2).try_cast("double")
    ok = lo.isNotNull() & hi.isNotNull()
    return F.when(ok, lo), F.when(ok, hi)


def is_abnormal(value: "Column | str", lo: "Column | str", hi: "Column | str") -> Column:
    """True when the value lies outside [lo, hi]; bounds are normal; missing value or range gives false."""
    v, a, b = col_of(value), col_of(lo), col_of(hi)
    return F.coalesce((v < a) | (v > b), F.lit(False))


def normalize_code(c: "Column | str") -> Column:
    """Stripped, upper-cased diagnosis code."""
    return F.upper(strip(c))


def valid_icd10(code: "Column | str") -> Column:
    """True when the (normalised) code is a letter, two digits and an optional dot with 1-4 letters or digits."""
    return F.coalesce(col_of(code).rlike(ICD10_PATTERN), F.lit(False))


def blank(c: "Column | str") -> Column:
    """True for null or all-white-space text."""
    return F.coalesce(strip(c) == "", F.lit(True))

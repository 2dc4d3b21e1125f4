"""A plain-Python statement of the load rules, used to check the Spark load row by row."""

from __future__ import annotations
from decimal import ROUND_HALF_UP, Decimal


def _s(v):
    return None if v is None else v.strip()


def _dec(v):
    if v is None:
        return None
    q = Decimal(repr(v)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal("10000000") else None


CONTENT = ["admission_id", "test_name", "test_date", "result_value", "result_unit", "reference_min",
           "reference_max"]

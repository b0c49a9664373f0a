"""Row-set comparison with a tolerance for floating-point columns."""

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((v is None, str(v) if not isinstance(v, (int, float)) else "", v if isinstance(v, (int, float)) else 0)
                 for v in row)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isnan(a) and math.isnan(b):
                return True
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def same_rows(actual, expected):
    """(ok, message) for two lists of tuples compared as multisets."""
    a = sorted([tuple(_norm(v) for v in r) for r in actual], key=_key)
    e = sorted([tuple(_norm(v) for v in r) for r in expected], key=_key)
    if len(a) != len(e):
        return False, f"row counts differ: {len(a)} vs {len(e)}"
    for i, (ra, re) in enumerate(zip(a, e)):
        if len(ra) != len(re) or not all(_close(x, y) for x, y in zip(ra, re)):
            return False, f"row {i} differs: {ra} vs {re}"
    return True, ""

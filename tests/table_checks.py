"""Folders of the test tables and comparison of rows."""

from __future__ import annotations

import math
import os
from collections import Counter


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def rows_as_multiset(rows, digits: int = 9) -> Counter:
    """Rows as a multiset of tuples, floats rounded to ``digits`` significant
    digits so independent engines compare equal."""
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(actual, expected, digits: int = 9):
    a, e = rows_as_multiset(actual, digits), rows_as_multiset(expected, digits)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"rows differ: {sum(a.values())} vs {sum(e.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )

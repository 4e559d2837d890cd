"""Comparison helpers for the tests."""

from __future__ import annotations

import math
from collections import Counter


def _norm(v, places: int = 6):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    return v


def as_multiset(rows, places: int = 6) -> Counter:
    """Rows as a multiset of normalised tuples (doubles rounded, NaN comparable)."""
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def same_rows(got, want, rounded=frozenset()) -> bool:
    """Multisets equal, doubles up to their last digits.

    ``rounded`` holds the positions of values rounded to two places: at a tie they may differ by 0.01.
    """
    a, b = as_multiset(got), as_multiset(want)
    if a == b:
        return True
    left = list((a - b).elements())
    right = list((b - a).elements())

    def close(x, y) -> bool:
        for i, (u, v) in enumerate(zip(x, y, strict=True)):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-9, abs_tol=0.01 + 1e-9 if i in rounded else 2e-6):
                    return False
            elif u != v:
                return False
        return True

    for row in left:
        match = next((i for i, r in enumerate(right) if close(row, r)), None)
        if match is None:
            return False
        right.pop(match)
    return not right

"""Comparison of a job's DataFrame with reference rows from another engine, up to row order and float rounding."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    return value


def normalise(frame: pd.DataFrame, columns: list[str], digits: int = 9) -> Counter:
    """Multiset of rows with floats rounded to ``digits`` significant digits and NaN as None."""
    rows = frame[columns].astype(object).where(frame[columns].notna(), None).itertuples(index=False, name=None)
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def frames_match(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 9, rtol: float = 1e-7) -> tuple[bool, str]:
    """True when both frames hold the same rows over the expected columns.

    Rows are paired after sorting on the non-float columns (then on floats rounded to ``digits`` significant
    digits); paired floats must agree within ``rtol`` (relative) or 1e-9 (absolute).
    """
    cols = list(expected.columns)
    missing = [c for c in cols if c not in actual.columns]
    if missing:
        return False, f"missing columns {missing}"
    if len(actual) != len(expected):
        return False, f"{len(actual)} vs {len(expected)} rows"

    def rows(frame):
        out = [tuple(_norm(v, 17) for v in r) for r in frame[cols].astype(object).where(frame[cols].notna(), None).itertuples(index=False, name=None)]

        def key(r):
            return tuple(
                (0, "") if v is None else ((1, _norm(v, digits)) if isinstance(v, float) else (2, str(v))) for v in r
            )

        return sorted(out, key=key)

    for a, e in zip(rows(actual), rows(expected)):
        for x, y, c in zip(a, e, cols):
            if x is None or y is None:
                if x is not y and not (x is None and y is None):
                    return False, f"column {c}: {x!r} vs {y!r} in {a} / {e}"
            elif isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rtol, abs_tol=1e-9):
                    return False, f"column {c}: {x!r} vs {y!r} in {a} / {e}"
            elif x != y:
                return False, f"column {c}: {x!r} vs {y!r} in {a} / {e}"
    return True, "ok"

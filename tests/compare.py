"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime
import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    """Empty when both are equal as multisets, else a short description."""
    a, b = normalize(spark_rows), normalize(duck_rows)
    if a == b:
        return ""
    only_a, only_b = list((a - b).elements()), list((b - a).elements())
    return (f"{sum(a.values())} vs {sum(b.values())} rows; only in spark {len(only_a)}: "
            f"{only_a[:limit]}; only in duckdb {len(only_b)}: {only_b[:limit]}")

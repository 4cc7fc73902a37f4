"""Feedback iteration as a loop of DataFrame steps.

Spark plans are acyclic, so the feedback edge becomes a driver-side loop over
DataFrames: each iteration applies ``step`` to the unfinished rows only and sets
aside the rows that are done. The loop stops when no row is unfinished; it never
drops rows. Each iteration's unfinished rows are checkpointed to the shared
checkpoint folder, which cuts the lineage so plans stay small over many iterations
and a lost executor recomputes one iteration, not all of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.session import shared_dir


def iterate_until(df: DataFrame, step: Callable[[DataFrame], DataFrame],
                  done: Callable[[], Column], max_iter: int = 1000,
                  counter: str = "iterations", checkpoint_every: int = 1) -> DataFrame:
    """Apply ``step`` to rows where ``done()`` is false until none is left.

    Adds ``counter``: the number of times ``step`` was applied to the row.
    Raises ``RuntimeError`` if rows are still unfinished after ``max_iter`` iterations.
    """
    shared_dir(df.sparkSession)
    pending = df.withColumn(counter, F.lit(0))
    finished: list[DataFrame] = []
    for i in range(max_iter + 1):
        finished.append(pending.filter(done()))
        pending = pending.filter(~done())
        if pending.isEmpty():
            return _union_all(finished)
        if i == max_iter:
            break
        pending = step(pending).withColumn(counter, F.col(counter) + 1)
        if checkpoint_every and (i + 1) % checkpoint_every == 0:
            pending = pending.checkpoint(eager=True)
    raise RuntimeError(f"rows still unfinished after {max_iter} iterations")


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Per-key marker counts over a stream, as a processor with state."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkit.functions.text import normalize
from streamkit.streaming.functions import KeyedProcessor, run_processor


class MarkerCountProcessor(KeyedProcessor):
    """Per key: at each marker word, the number of non-marker rows since the previous one.

    State is a single count of open (not yet reported) rows, like a reducing state.
    """

    state_schema = "open long"

    def __init__(self, key_cols: list[str]):
        self.key_cols = key_cols
        self.output_schema = ", ".join([f"{k} string" for k in key_cols]
                                       + ["marker_seq long", "total long"])

    def initial_state(self) -> tuple:
        return (0,)

    def process(self, key, rows, state):
        marker = rows["is_marker"].to_numpy(dtype=bool)
        before = np.cumsum(~marker)  # non-marker rows up to each row
        at = np.flatnonzero(marker)
        open_rows = int(state[0])
        if len(at) == 0:
            return pd.DataFrame(columns=[*self.key_cols, "marker_seq", "total"]), (open_rows + int(before[-1]),)
        reached = before[at]
        totals = np.diff(np.concatenate([[0], reached]))
        totals[0] += open_rows
        out = pd.DataFrame({"marker_seq": rows["seq"].to_numpy()[at], "total": totals.astype("int64")})
        for i, k in enumerate(self.key_cols):
            out.insert(i, k, key[i])
        return out, (int(before[-1] - reached[-1]),)


def stream_marker_total_count(stream: DataFrame, keys: list[str], work: str,
                              value: str = "value", seq: str = "seq", marker: str = "print") -> DataFrame:
    """Run ``stream`` until it is drained: per key, the words between markers."""
    words = stream.filter(F.col(value).isNotNull()).select(
        *keys, F.col(seq).alias("seq"), (normalize(value) == marker).alias("is_marker"))
    return run_processor(words, keys, "seq", MarkerCountProcessor(keys), work)

"""User-function entry points reproduce their built-in counterparts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from streamkit.operators.udf import cogroup_apply, keyed_running_reduce, udf_map_filter, window_apply
from streamkit.plans import courses, work

from .compare import diff
from .conftest import data_dir
from .tables import at, utc


def test_cogroup_function_equals_grouped_ratio(spark):
    base = data_dir("sf0.01")
    udf = work.cogroup_apply_udf(spark, base)
    built_in = work.productivity_cogroup_ratio(spark, base).drop("window_end")
    assert diff(udf.collect(), built_in.select(*udf.columns).collect()) == ""


def test_raw_cogroups_hold_the_same_rows_as_frames(spark):
    """Null keys, groups with one side only, missing numbers, and rows that come twice."""
    left = spark.createDataFrame([("a", 1.5, at(1)), ("a", 1.5, at(1)), ("a", None, at(40)), (None, 2.0, at(2))],
                                 "name string, x double, ts timestamp")
    right = spark.createDataFrame([("a", 7, at(3)), (None, 2 ** 53 + 1, at(4)), ("b", 9, at(5))],
                                  "name string, n bigint, ts timestamp")
    given = (left, right, ["name"], "ts", "30 seconds")
    schema = "name string, start timestamp, x double, n array<bigint>, times array<string>"

    def of_frames(key, a, b):
        return pd.DataFrame({"name": [key[0]], "start": [key[1]], "x": [a["x"].sum(skipna=False)],
                             "n": [b["n"].tolist()], "times": [a["ts"].dt.strftime("%H:%M:%S").tolist()]})

    def of_arrays(key, a, b):
        assert all(isinstance(column, np.ndarray) for side in (a, b) for column in side.values())
        return [(*key, a["x"].sum(), b["n"].tolist(), [str(time)[11:19] for time in a["ts"]])]

    found = cogroup_apply(*given, of_arrays, schema, raw=True).collect()
    assert len(found) == 4 and (None, utc(0), 2.0, [2 ** 53 + 1], ["08:00:02"]) in found
    assert diff(found, cogroup_apply(*given, of_frames, schema).collect()) == ""
    assert cogroup_apply(*given, lambda *group: [], schema, raw=True).collect() == []


def test_raw_windows_hold_the_same_rows_as_frames(spark):
    """Null keys and texts, windows in order, and functions with and without the key."""
    rows = spark.createDataFrame([(k, "ab"[k % 2] if k % 5 else None, None if k % 7 == 3 else f"w{k}") for k in range(40)],
                                 "id bigint, name string, word string")
    schema = "name string, ids array<bigint>, words array<string>"

    def of_frame(window):
        return pd.DataFrame({"name": [window["name"].iloc[0]], "ids": [window["id"].tolist()],
                             "words": [window["word"].tolist()]})

    def of_arrays(key, window):
        return [(key[0], window["id"].tolist(), window["word"].tolist())]

    found = window_apply(rows, ["name"], [], of_arrays, schema, order=["id"], raw=True).collect()
    assert len(found) == 3 and all(row.ids == sorted(row.ids) for row in found)
    assert diff(found, window_apply(rows, ["name"], [], of_frame, schema, order=["id"]).collect()) == ""
    assert diff(found, window_apply(rows, ["name"], [], lambda window: of_arrays(window["name"], window), schema,
                                    order=["id"], raw=True).collect()) == ""


def test_sequential_and_split_running_reduce_agree(spark):
    base = data_dir("sf0.01")
    rows = courses.valid_courses(spark, base).select(
        "area", "seq", "length", F.lit(1).cast("long").alias("one"))
    args = (["area"], ["seq"], ["length", "one"], courses.add_sum_count, "length_sum double, rows long")
    sequential = keyed_running_reduce(rows, *args).collect()
    split = keyed_running_reduce(rows, *args, associative=True, rows_per_bucket=97).collect()
    assert diff(sequential, split) == ""


def test_map_filter_and_key_share_one_python_step(spark):
    """Each Python step has a worker of its own in every task, and so its own memory."""
    big = 2 ** 53 + 1
    rows = spark.createDataFrame([(1, big), (2, None), (3, 5), (4, big + 2)], "id long, x long").coalesce(1)
    found = udf_map_filter(rows, "id", map_fn=lambda s: s + big, map_type="bigint", filter_fn=lambda s: s != 2,
                           key_fn=lambda s: s % 10, key_type="int")
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    assert sum("ArrowEvalPython" in line for line in plan) == 1
    assert found.columns == ["id", "x", "mapped", "key"]
    assert sorted((r.id, r.mapped, r.key) for r in found.collect()) == [(k, k + big, (k + big) % 10) for k in (1, 3, 4)]
    assert udf_map_filter(rows, "id", filter_fn=lambda s: s > 9).collect() == []

"""Stream jobs: resume from checkpoints, survive a failed batch, equal the batch jobs."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from streamkit.plans import chat, counts, courses
from streamkit.sinks.files import idempotent_batch_writer

from .compare import diff
from .conftest import data_dir


def copy_in_chunks(spark, src_base: str, dst_base: str, name: str, chunks: int, upto: int | None = None):
    """Copy table ``name`` as ``chunks`` files in arrival order (one append each, so file
    times follow ``seq``); write only the first ``upto`` chunks when given."""
    df = spark.read.parquet(f"{src_base}/{name}.parquet")
    lo, hi = df.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // chunks + 1
    for i in range(chunks if upto is None else upto):
        part = df.filter((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        part.coalesce(1).write.mode("append").parquet(f"{dst_base}/{name}.parquet")
        time.sleep(0.05)


def test_running_avg_resumes_without_loss_or_repeats(spark, scratch):
    src, feed, work = data_dir("sf0.01"), f"{scratch}/feed", f"{scratch}/job"
    copy_in_chunks(spark, src, feed, "course_lines", 3, upto=1)
    first = courses.resumable_running_avg_course_length(spark, feed, work=work).count()
    copy_in_chunks(spark, src, f"{scratch}/rest", "course_lines", 3)  # staging copy
    rest = spark.read.parquet(f"{scratch}/rest/course_lines.parquet")
    seen = spark.read.parquet(f"{feed}/course_lines.parquet").agg(F.max("seq")).first()[0]
    rest.filter(F.col("seq") > seen).coalesce(1).write.mode("append").parquet(f"{feed}/course_lines.parquet")
    resumed = courses.resumable_running_avg_course_length(spark, feed, work=work).collect()
    again = courses.resumable_running_avg_course_length(spark, feed, work=work).collect()
    batch = courses.running_avg_course_length(spark, src).collect()
    assert 0 < first < len(resumed)
    assert diff(resumed, batch) == ""
    assert diff(again, batch) == ""


def test_line_stream_once_resumes(spark, scratch):
    src, feed, work = data_dir("sf0.01"), f"{scratch}/feed", f"{scratch}/job"
    copy_in_chunks(spark, src, feed, "text_lines", 4, upto=2)
    chat.line_stream_once(spark, feed, work=work)
    all_rows = spark.read.parquet(f"{src}/text_lines.parquet")
    seen = spark.read.parquet(f"{feed}/text_lines.parquet").agg(F.max("seq")).first()[0]
    all_rows.filter(F.col("seq") > seen).coalesce(1).write.mode("append").parquet(f"{feed}/text_lines.parquet")
    out = chat.line_stream_once(spark, feed, work=work).collect()
    again = chat.line_stream_once(spark, feed, work=work).collect()
    want = all_rows.select("seq", "arrived", "value").collect()
    assert diff(out, want) == "" and diff(again, want) == ""


def test_marker_count_survives_a_failed_batch(spark, scratch):
    src, feed, work = data_dir("sf0.01"), f"{scratch}/feed", f"{scratch}/job"
    copy_in_chunks(spark, src, feed, "text_lines", 4, upto=2)
    write = idempotent_batch_writer(f"{work}/out")
    chat.resumable_marker_count(spark, feed, work=work, sink=write)
    rows = spark.read.parquet(f"{src}/text_lines.parquet")
    seen = spark.read.parquet(f"{feed}/text_lines.parquet").agg(F.max("seq")).first()[0]
    rows.filter(F.col("seq") > seen).coalesce(1).write.mode("append").parquet(f"{feed}/text_lines.parquet")
    failures = []

    def flaky(batch, batch_id):
        write(batch, batch_id)
        if batch_id == 1 and not failures:
            failures.append(batch_id)
            raise RuntimeError("injected sink failure after writing batch 1")

    out = chat.resumable_marker_count(spark, feed, work=work, sink=flaky, delay_seconds=0.1).collect()
    assert failures == [1]
    assert diff(out, chat.marker_total_count(spark, src).collect()) == ""


def test_fanout_delivers_each_row_once_per_sink(spark, scratch):
    src, feed, work = data_dir("sf0.01"), f"{scratch}/feed", f"{scratch}/job"
    copy_in_chunks(spark, src, feed, "text_lines", 3, upto=2)
    chat.routed_lines_fanout(spark, feed, work=work)
    all_rows = spark.read.parquet(f"{src}/text_lines.parquet")
    seen = spark.read.parquet(f"{feed}/text_lines.parquet").agg(F.max("seq")).first()[0]
    all_rows.filter(F.col("seq") > seen).coalesce(1).write.mode("append").parquet(f"{feed}/text_lines.parquet")
    out = chat.routed_lines_fanout(spark, feed, work=work)
    route = F.when(F.col("value").startswith("a"), "Awords").otherwise("Others")
    want = all_rows.select(F.lit("log").alias("sink"), "seq", "value").unionByName(
        all_rows.select(route.alias("sink"), "seq", "value"))
    assert diff(out.collect(), want.collect()) == ""


def test_stream_windows_rerun_adds_nothing(spark, scratch):
    base, work = data_dir("sf0.01"), f"{scratch}/job"
    first = counts.stream_tumbling_sum_by_course(spark, base, work=work).collect()
    again = counts.stream_tumbling_sum_by_course(spark, base, work=work).collect()
    assert diff(first, counts.tumbling_count_sum_by_course(spark, base).collect()) == ""
    assert diff(again, first) == ""


def test_native_event_time_keeps_at_least_the_exact_rows(spark, scratch):
    base = data_dir("sf0.01")
    native = counts.stream_event_time_window_sum_native(spark, base, work=f"{scratch}/job")
    exact = counts.late_row_report(spark, base)
    joined = exact.join(native, ["course", "window_start"], "left").select(
        "kept_rows", "late_rows", F.coalesce("rows", F.lit(0)).alias("rows"))
    bad = joined.filter((F.col("rows") < F.col("kept_rows"))
                        | (F.col("rows") > F.col("kept_rows") + F.col("late_rows")))
    assert bad.count() == 0
    assert native.join(exact, ["course", "window_start"], "left_anti").count() == 0


def test_rolling_files_hold_every_rendered_line_once(spark, scratch):
    base = data_dir("sf0.01")
    lines = chat.word_tokens_rolling_files(spark, base, work=f"{scratch}/job").collect()
    want = chat.word_tokens(chat.chat_lines(spark, base)).select("rendered").collect()
    assert diff(lines, want) == ""


def test_stateful_processor_equals_batch_marker_totals(spark, scratch):
    base = data_dir("sf0.01")
    out = chat.stateful_flat_map_udf(spark, base, work=f"{scratch}/job").collect()
    assert diff(out, chat.marker_total_count_by_channel(spark, base).collect()) == ""


def test_carried_marker_state_per_channel_across_batches(spark, scratch):
    from streamkit.sinks.files import read_batches
    from streamkit.sources.tables import stream_table
    from streamkit.streaming.carried import marker_count_step, run_carried

    src, feed, work = data_dir("sf0.01"), f"{scratch}/feed", f"{scratch}/job"
    copy_in_chunks(spark, src, feed, "text_lines", 5)
    stream = stream_table(spark, feed, "text_lines", max_files_per_trigger=1).select("seq", "channel", "value")
    run_carried(stream, marker_count_step(["channel"]), f"{work}/out", f"{work}/state", f"{work}/ckpt")
    got = read_batches(spark, f"{work}/out").select("channel", "marker_seq", "total").collect()
    assert diff(got, chat.marker_total_count_by_channel(spark, src).collect()) == ""


def test_stream_forms_equal_batch_jobs(spark, scratch):
    from streamkit.operators.iterate import iterate_until
    from streamkit.operators.parsing import COUNT_LINE, LAP_LINE, SIGNUP_LINE, parse_delimited
    from streamkit.operators.text import valid_number_lines
    from streamkit.plans import counts, laps, numbers, signups
    from streamkit.sinks.files import read_batches
    from streamkit.sources.tables import stream_table
    from streamkit.streaming.carried import count_window_step, run_carried, running_step
    from streamkit.streaming.runner import available_now, run_until_drained
    from streamkit.streaming.windows import iterate_stream, stream_session_sum, stream_window_join

    src, feed = data_dir("sf0.01"), f"{scratch}/feed"
    for name in ["lap_lines", "count_lines", "signup_lines", "number_lines"]:
        copy_in_chunks(spark, src, feed, name, 4)

    def carried(name, parsed, step):
        work = f"{scratch}/{name}"
        run_carried(parsed, step, f"{work}/out", f"{work}/state", f"{work}/ckpt")
        return read_batches(spark, f"{work}/out")

    def stream(name):
        return stream_table(spark, feed, name, max_files_per_trigger=1)

    best = carried("laps", parse_delimited(stream("lap_lines").select("seq", "value"), LAP_LINE),
                   running_step(["runner"], ["seq"], {"best_minutes": ("min", "minutes")}))
    assert diff(best.select("seq", "runner", "best_minutes").collect(),
                laps.running_best_lap(spark, src).collect()) == ""

    count_rows = parse_delimited(stream("count_lines").select("seq", "arrived", "value"), COUNT_LINE)
    blocks = carried("blocks", count_rows.select("seq", "course", "n"), count_window_step(
        ["course"], "seq", 3, ["n"], [F.sum(F.col("n").cast("long")).alias("total")]))
    assert diff(blocks.select("course", "window_no", "total").collect(),
                counts.count_window_sum_by_course(spark, src).collect()) == ""

    hits = F.collect_list(F.when(F.col("country") == "US", F.col("course"))).alias("_hits")
    hist = carried("hist", parse_delimited(stream("signup_lines").select("seq", "value"), SIGNUP_LINE),
                   count_window_step([], "seq", 5, ["course", "country"], [hits]))
    counted = hist.select("window_no", F.map_from_entries(F.transform(
        F.array_distinct("_hits"), lambda k: F.struct(k, F.size(F.filter("_hits", lambda x: x == k)).cast("long")))))
    assert diff(counted.collect(), signups.us_signup_count_window_histogram(spark, src).collect()) == ""

    sessions = stream_session_sum(count_rows.withWatermark("arrived", "1 minute"), ["course"], "n",
                                  "arrived", "3 seconds")
    writer = sessions.writeStream.format("parquet").option("path", f"{scratch}/sessions")
    run_until_drained(available_now(writer, f"{scratch}/sessions_ckpt"))
    open_at_end = spark.read.parquet(f"{scratch}/sessions")
    batch_sessions = counts.session_count_sum_by_course(spark, src)
    # Sessions still open when the input ends stay unemitted; every emitted one is exact.
    assert open_at_end.count() > 0
    assert open_at_end.join(batch_sessions, ["course", "window_start", "window_end", "total"], "left_anti").count() == 0

    nums = valid_number_lines(stream("number_lines")).withWatermark("arrived", "1 minute")
    joined = stream_window_join(nums.select("arrived", F.col("value").alias("line"), "sum"),
                                nums.select("arrived", F.col("value").alias("line"), "product"),
                                ["line"], "arrived", "10 seconds", ["sum"], ["product"])
    writer = joined.writeStream.format("parquet").option("path", f"{scratch}/join")
    run_until_drained(available_now(writer, f"{scratch}/join_ckpt"))
    got = spark.read.parquet(f"{scratch}/join").select("window_start", "line", "sum", "product")
    want = numbers.window_join_line_sum_product(spark, src)
    assert got.count() and got.subtract(want).count() == 0

    ints = stream("number_lines").select("seq", F.col("value").try_cast("int").alias("start")).filter("start is not null")
    iterate_stream(ints.withColumn("result", F.col("start").cast("long")), numbers.decrement,
                   numbers.multiple_of_four, f"{scratch}/iter", f"{scratch}/iter_ckpt")
    looped = read_batches(spark, f"{scratch}/iter").select("seq", "start", "result", "iterations")
    batch_loop = iterate_until(spark.read.parquet(f"{src}/number_lines.parquet").select(
        "seq", F.col("value").try_cast("int").alias("start")).filter("start is not null")
        .withColumn("result", F.col("start").cast("long")), numbers.decrement, numbers.multiple_of_four)
    assert diff(looped.collect(), batch_loop.select("seq", "start", "result", "iterations").collect()) == ""


def test_rolling_files_respect_the_size_cap(spark, scratch):
    import glob
    import os

    from streamkit.sinks.files import rolling_text_files
    from streamkit.sources.tables import stream_table

    base = data_dir("sf0.01")
    stream = chat.word_tokens(stream_table(spark, base, "text_lines"))
    cap = 65536
    rolling_text_files(stream, "rendered", f"{scratch}/out", f"{scratch}/ckpt", max_bytes=cap)
    files = [f for f in glob.glob(f"{scratch}/out/batch_id=*/file=*/part-*") if os.path.getsize(f) > 0]
    longest = max(len(line.encode()) for f in files for line in open(f, encoding="utf-8"))
    # A file exceeds the cap only when a single line does.
    assert len(files) > 1 and max(os.path.getsize(f) for f in files) <= max(cap, longest)
    lines = spark.read.text(f"{scratch}/out").select("value").collect()
    want = chat.word_tokens(chat.chat_lines(spark, base)).select("rendered").collect()
    assert diff(lines, want) == ""


def test_one_long_line_does_not_multiply_the_files(spark, scratch):
    import glob
    import os

    from streamkit.sinks.files import rolling_text_files

    lines = [("x" * 1_000_000 if k == 500 else f"line {k}",) for k in range(1000)]
    spark.createDataFrame(lines, "value string").coalesce(1).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema("value string").parquet(f"{scratch}/in")
    rolling_text_files(stream, "value", f"{scratch}/out", f"{scratch}/ckpt", max_bytes=4000)
    sizes = [os.path.getsize(f) for f in glob.glob(f"{scratch}/out/*/*/part-*")]
    assert len(sizes) == 5 and sorted(sizes)[-2] <= 4000
    assert sorted(spark.read.text(f"{scratch}/out").select("value").collect()) == sorted(lines)


def test_a_running_sink_can_be_watched_and_stopped(spark, scratch):
    from streamkit.sinks.files import rolling_text_files

    spark.createDataFrame([("a",)], "value string").write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema("value string").parquet(f"{scratch}/in")
    query = rolling_text_files(stream, "value", f"{scratch}/out", f"{scratch}/ckpt", once=False)
    query.processAllAvailable()
    assert query.isActive and spark.read.text(f"{scratch}/out").count() == 1
    query.stop()

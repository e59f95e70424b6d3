"""Streaming forms: stop and restart part-way and compare with the batch jobs."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rivulet.plans import text, visits
from rivulet.streaming import jobs
from tests.compare import multiset, rows_of


def _stage(df, order, parts):
    """Write ``df`` as numbered files in ``order``; returns the file folders."""
    staged = tempfile.mkdtemp(prefix="rivulet-stage-")
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{staged}/part{i}")
    return staged


def _feed(spark, staged, source, upto):
    for i in range(1, upto + 1):
        src = f"{staged}/part{i}"
        for name in sorted(os.listdir(src)):
            if name.endswith(".parquet"):
                dst = f"{source}/part{i}-{name}"
                if not os.path.exists(dst):
                    os.link(f"{src}/{name}", dst)


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="rivulet-stream-")


def test_unique_visitors_survive_restart(spark, data_root, workdir):
    data_dir = os.path.join(data_root, "odd")
    staged = _stage(visits.visits(spark, data_dir), ["arrival_ms", "visit_id"], 3)
    source, store, ckpt = f"{workdir}/in", f"{workdir}/store", f"{workdir}/ckpt"
    os.makedirs(source)
    _feed(spark, staged, source, 2)
    jobs.run_unique_visitors(spark, source, store, ckpt)
    _feed(spark, staged, source, 3)
    jobs.run_unique_visitors(spark, source, store, ckpt)
    jobs.run_unique_visitors(spark, source, store, ckpt)
    got = jobs.store_state(spark, store, ["visit_key"]).select("visit_key", "visit_date", "page_id", "uv")
    assert multiset(rows_of(got)) == multiset(rows_of(visits.daily_unique_visitors(spark, data_dir)))


def test_visit_history_exactly_once(spark, data_root, workdir):
    data_dir = os.path.join(data_root, "odd")
    staged = _stage(visits.visits(spark, data_dir), ["arrival_ms", "visit_id"], 2)
    source, table, ckpt = f"{workdir}/in", f"{workdir}/table", f"{workdir}/ckpt"
    os.makedirs(source)
    _feed(spark, staged, source, 1)
    jobs.run_visit_history(spark, source, table, ckpt)
    _feed(spark, staged, source, 2)
    jobs.run_visit_history(spark, source, table, ckpt)
    jobs.run_visit_history(spark, source, table, ckpt)
    got = visits.read_history(spark, table, visits.visits(spark, data_dir).schema)
    assert multiset(rows_of(got)) == multiset(rows_of(visits.visits(spark, data_dir)))


def test_word_counts_do_not_depend_on_batching(spark, data_root, workdir):
    data_dir = os.path.join(data_root, "sf0.01")
    staged = _stage(text.text_lines(spark, data_dir), ["ts_ms", "line_id"], 3)
    source, store, ckpt = f"{workdir}/in", f"{workdir}/store", f"{workdir}/ckpt"
    os.makedirs(source)
    for upto in (1, 3):
        _feed(spark, staged, source, upto)
        jobs.run_word_counts(spark, source, store, ckpt)
    got = jobs.store_state(spark, store, ["word"]).select("word", "count")
    assert multiset(rows_of(got)) == multiset(rows_of(text.rolling_word_count(spark, data_dir)))


def test_windowed_streams_match_batch(spark, data_root, workdir):
    from rivulet.plans import metrics

    data_dir = os.path.join(data_root, "odd")
    staged = _stage(visits.visits(spark, data_dir), ["arrival_ms", "visit_id"], 2)
    source, store, ckpt = f"{workdir}/in", f"{workdir}/store", f"{workdir}/ckpt"
    os.makedirs(source)
    for upto in (1, 2):
        _feed(spark, staged, source, upto)
        jobs.run_hourly_page_views(spark, source, store, ckpt)
    got = jobs.store_state(spark, store, ["window_start", "page_id"]).select(
        "window_start", "window_end", "page_id", "views")
    assert multiset(rows_of(got)) == multiset(rows_of(visits.hourly_page_views(spark, data_dir)))

    mstaged = _stage(metrics.metric_points(spark, data_dir), ["ts_ms"], 2)
    msource, mstore, mckpt = f"{workdir}/min", f"{workdir}/mstore", f"{workdir}/mckpt"
    os.makedirs(msource)
    for upto in (1, 2):
        _feed(spark, mstaged, msource, upto)
        jobs.run_host_usage_per_minute(spark, msource, mstore, mckpt)
    got = jobs.store_state(spark, mstore, ["host_ip", "window_start"]).select(
        "host_ip", "window_start", "points", "avg_pct", "max_pct")
    assert multiset(rows_of(got)) == multiset(rows_of(metrics.host_usage_per_minute(spark, data_dir)))


def test_event_time_stream_drops_only_late_rows(spark, data_root, workdir):
    data_dir = os.path.join(data_root, "sf0.01")
    staged = _stage(visits.visits(spark, data_dir), ["arrival_ms", "visit_id"], 2)
    source, out, ckpt = f"{workdir}/in", f"{workdir}/out", f"{workdir}/ckpt"
    os.makedirs(source)
    for upto in (1, 2):
        _feed(spark, staged, source, upto)
        jobs.run_event_time_windows(spark, source, out, ckpt)
    written = spark.read.parquet(out)
    raw = (visits.visits(spark, data_dir)
           .groupBy("app_id", F.timestamp_millis(F.floor(F.col("event_ms") / 60000).cast("bigint") * 60000)
                    .alias("window_start"))
           .agg(F.count(F.lit(1)).alias("rows")))
    assert written.count() > 0
    joined = written.alias("w").join(
        raw.alias("r"), F.col("w.app_id").eqNullSafe(F.col("r.app_id"))
        & (F.col("w.window_start") == F.col("r.window_start")), "left")
    # every streamed window exists in the table and counts at most its rows
    assert joined.where(F.col("rows").isNull() | (F.col("views") > F.col("rows"))).count() == 0
    assert written.select(F.sum("views")).first()[0] <= visits.visits(spark, data_dir).count()

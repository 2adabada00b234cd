"""Streams equal their batch queries, across several micro-batches and a restart."""

import time
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sluice.plans import catalog
from sluice.sources.log import read_log, read_log_stream
from sluice.streaming import jobs as stream


@pytest.fixture(scope="module")
def split_log(spark, sf001, tmp_path_factory):
    """The change log copied into six files in arrival order, so a stream sees several batches.

    Records arrive by offset within each broker partition; file ``i`` holds the
    ``i``-th sixth of every partition's offsets and is written after file ``i-1``.
    """
    folder = str(tmp_path_factory.mktemp("log") / "records")
    log = read_log(spark, f"{sf001}/change_log.parquet")
    w = Window.partitionBy("topic", "partition").orderBy("offset")
    sliced = log.withColumn("_slice", F.ntile(6).over(w)).cache()
    for i in range(1, 7):
        sliced.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(folder)
    sliced.unpersist()
    return folder


def _newest_first(spark, path, folder):
    """A log as one file per broker partition and half, the later half first: each batch reaches far back in time."""
    log = read_log(spark, path)
    half = F.ntile(2).over(Window.partitionBy("partition").orderBy(F.desc("timestamp"), "offset"))
    rows = log.withColumn("_half", half).cache()
    for h in (1, 2):
        for p in sorted(r.partition for r in log.select("partition").distinct().collect()):
            rows.filter((F.col("_half") == h) & (F.col("partition") == p)).drop("_half").coalesce(1).write.mode(
                "append").parquet(folder)
    rows.unpersist()
    return folder


def test_state_stream_keeps_events_that_arrive_late(spark, sf001, tmp_path):
    folder = _newest_first(spark, f"{sf001}/change_log.parquet", str(tmp_path / "log"))
    table, cp = str(tmp_path / "state"), str(tmp_path / "cp")
    stream.facility_state_stream(read_log_stream(spark, folder, max_files_per_trigger=1), table, cp)
    expect = catalog.latest_facility_state(spark, sf001).select(*stream.STATE_COLUMNS)
    got = stream.read_facility_state(spark, table)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in expect.collect())


def test_dead_letter_stream_keeps_records_that_arrive_late(spark, sf001, tmp_path):
    folder, base = _newest_first(spark, f"{sf001}/dead_letters.parquet", str(tmp_path / "log")), str(tmp_path)
    for _ in range(2):  # the second run finds nothing new
        s = read_log_stream(spark, folder, max_files_per_trigger=1)
        stream.dead_letter_ingest_stream(s, f"{base}/t", f"{base}/r", f"{base}/cp")
    columns = ["partition", "offset", "pipeline_step", "input_element", "exception"]
    got = spark.read.parquet(f"{base}/t").select(*columns)
    expect = catalog.parse_dead_letters(spark, sf001).select(*columns).distinct()
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in expect.collect())


def _run_twice(start):
    """Run a stream on one checkpoint for two files per batch, then restart it to drain the rest."""
    start(max_files=2, first=True)
    start(max_files=None, first=False)


def test_validate_and_route_stream_restart(spark, sf001, split_log, tmp_path):
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")

    def start(max_files, first):
        s = read_log_stream(spark, split_log, max_files_per_trigger=max_files)
        if first:
            q = stream.validate_and_route_stream(s, out, cp, available_now=False)
            deadline = time.time() + 120
            while not any(p.get("numInputRows", 0) > 0 for p in q.recentProgress) and time.time() < deadline:
                time.sleep(0.2)
            q.stop()  # stopped part-way; the restart below must pick up the rest
            metrics = [p["observedMetrics"]["validate_and_route"] for p in q.recentProgress
                       if p.get("observedMetrics")]
            assert metrics and all(m["messages"] == m["published"] + m["dead_letters"] for m in metrics)
            assert spark.read.parquet(out).count() < spark.read.parquet(split_log).count()
        else:
            stream.validate_and_route_stream(s, out, cp)

    _run_twice(start)
    got = spark.read.parquet(out)
    batch = catalog.strict(spark, sf001)
    assert got.count() == batch.count()
    assert Counter(r.topic for r in got.collect()) == Counter(
        "output-events" if r.error is None else "error-events" for r in batch.select("error").collect())
    valid = got.filter(F.col("topic") == "output-events")
    assert valid.select("key").distinct().count() == valid.count()
    assert valid.filter(~F.col("key").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")).count() == 0
    expect = Counter(r.value for r in catalog.encode_canonical(spark, sf001).collect())
    assert Counter(r.value for r in valid.collect()) == expect


def test_facility_state_stream_equals_batch(spark, sf001, split_log, tmp_path):
    table, cp = str(tmp_path / "state"), str(tmp_path / "cp")
    s = read_log_stream(spark, split_log, max_files_per_trigger=2)
    q = stream.facility_state_stream(s, table, cp, available_now=False)
    deadline = time.time() + 120
    while not any(p.get("numInputRows", 0) > 0 for p in q.recentProgress) and time.time() < deadline:
        time.sleep(0.2)
    q.stop()  # stopped part-way; the restart picks up the rest
    stream.facility_state_stream(read_log_stream(spark, split_log, max_files_per_trigger=2), table, cp)
    # a further restart with nothing new changes nothing
    stream.facility_state_stream(read_log_stream(spark, split_log), table, cp)
    got = stream.read_facility_state(spark, table)
    expect = catalog.latest_facility_state(spark, sf001).select(*stream.STATE_COLUMNS)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in expect.collect())


def test_hourly_volume_stream_equals_batch(spark, sf001, split_log, tmp_path):
    table, cp = str(tmp_path / "w"), str(tmp_path / "cp")
    stream.hourly_volume_stream(read_log_stream(spark, split_log, max_files_per_trigger=1), table, cp)
    got = {r.window_start: r.n_records for r in stream.read_versioned(spark, table).collect()}
    batch = catalog.hourly_volume(spark, sf001).filter("topic = 'input-events'")
    assert got == {r.hour: r.n_records for r in batch.collect()}


def test_dead_letter_stream_once_per_record(spark, sf001, tmp_path):
    base = str(tmp_path)
    s = read_log_stream(spark, f"{sf001}/dead_letters.parquet")
    stream.dead_letter_ingest_stream(s, f"{base}/t", f"{base}/r", f"{base}/cp")
    got = spark.read.parquet(f"{base}/t")
    assert got.count() == got.select("partition", "offset").distinct().count()
    expect = catalog.parse_dead_letters(spark, sf001).select("partition", "offset").distinct().count()
    assert got.count() == expect


def test_lenient_ingest_with_audit_one_read(spark, sf001, split_log, tmp_path):
    base = str(tmp_path)
    s = read_log_stream(spark, split_log, max_files_per_trigger=2)
    query = stream.lenient_ingest_with_audit(s, f"{base}/out", f"{base}/cp")
    n = spark.read.parquet(f"{sf001}/change_log.parquet").count()
    assert sum(p["numInputRows"] for p in query.recentProgress) == n  # each record is read once for both outputs
    out = spark.read.parquet(f"{base}/out")
    table = out.filter("output = 'table'").select("FacilityID", "replayId", "channel")
    expect = catalog.decode_lenient(spark, sf001).select("FacilityID", "replayId", "channel")
    assert Counter(tuple(r) for r in table.collect()) == Counter(tuple(r) for r in expect.collect())
    audit = out.filter("output = 'audit'")
    assert audit.count() == n
    assert audit.filter(~F.col("line").startswith("Ingested Messages: ")).count() == 0


def test_filter_and_rekey_with_audit_one_read(spark, sf001, tmp_path):
    s = read_log_stream(spark, f"{sf001}/text_log.parquet")
    query = stream.filter_and_rekey_with_audit(s, str(tmp_path / "out"), str(tmp_path / "cp"), output_topic="found")
    texts = spark.read.parquet(f"{sf001}/text_log.parquet")
    out = spark.read.parquet(str(tmp_path / "out"))
    assert sum(p["numInputRows"] for p in query.recentProgress) == out.filter("output = 'audit'").count() == texts.count()
    kept = out.filter("output = 'found'")
    assert kept.count() == texts.filter(F.col("value").cast("string").contains("india")).count() > 0
    assert {r.key for r in kept.collect()} == {"IN"}


def test_run_transform_stops_after_duration(spark, sf001, tmp_path):
    from sluice.plans.jobs import run_transform
    from sluice.sources.log import message_texts
    s = read_log_stream(spark, f"{sf001}/change_log.parquet")
    t = time.time()
    q = run_transform(s, message_texts, str(tmp_path / "out"), str(tmp_path / "cp"), duration_s=3)
    assert not q.isActive
    assert time.time() - t >= 3
    # a restart on the same checkpoint reads nothing twice
    run_transform(read_log_stream(spark, f"{sf001}/change_log.parquet"), message_texts,
                  str(tmp_path / "out"), str(tmp_path / "cp"), duration_s=-1)
    assert spark.read.parquet(str(tmp_path / "out")).count() == spark.read.parquet(f"{sf001}/change_log.parquet").count()


def test_replay_stream_from_time_equals_batch(spark, sf001, split_log, tmp_path):
    from datetime import datetime, timezone

    from sluice.sources.log import replay_from_time, replay_stream_from_time
    start = datetime(2026, 3, 15, tzinfo=timezone.utc)
    s = replay_stream_from_time(spark, split_log, start, max_files_per_trigger=2)
    q = s.select("partition", "offset").writeStream.format("parquet").option(
        "checkpointLocation", str(tmp_path / "cp")).trigger(availableNow=True).start(str(tmp_path / "out"))
    q.awaitTermination()
    got = Counter(tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    batch = replay_from_time(read_log(spark, f"{sf001}/change_log.parquet"), start).select("partition", "offset")
    assert got == Counter(tuple(r) for r in batch.collect())

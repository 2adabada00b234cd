"""Source options and start-time parsing, without a broker."""

from datetime import datetime, timezone

import pytest

from sluice.plans.jobs import for_kafka, kafka_sink_options
from sluice.sources.log import kafka_options, parse_start_time, read_messages


def test_kafka_options():
    o = kafka_options("localhost:9092", "input-events", streaming=True)
    assert o == {"kafka.bootstrap.servers": "localhost:9092", "subscribe": "input-events", "startingOffsets": "latest"}
    o = kafka_options("h:1", "t", start_time="2026-03-15T01:00:00+01:00")
    assert o["startingTimestamp"] == str(int(datetime(2026, 3, 15, tzinfo=timezone.utc).timestamp() * 1000))
    assert kafka_options("h:1", "t", streaming=False)["startingOffsets"] == "earliest"
    o = kafka_options("h:1", "t", min_partitions=64, max_offsets_per_trigger=100000)
    assert (o["minPartitions"], o["maxOffsetsPerTrigger"]) == ("64", "100000")
    with pytest.raises(ValueError):
        kafka_options("h:1", None)
    with pytest.raises(ValueError):
        kafka_options("h:1", "")


@pytest.mark.parametrize("text", ["", None, "not-a-time", "2026-03-10", " 2026-03-20T06:00:00Z ", "2026-03-20T06:00Z"])
def test_bad_start_times_are_refused(text):
    with pytest.raises(ValueError):
        parse_start_time(text)


def test_good_start_times():
    assert parse_start_time("2026-03-15T00:00:00Z") == datetime(2026, 3, 15, tzinfo=timezone.utc)
    assert parse_start_time("2026-03-14T18:00:00-05:00") == datetime(2026, 3, 14, 23, tzinfo=timezone.utc)
    assert parse_start_time("2026-03-20T06:00:00.123456Z").microsecond == 123456


def test_read_messages_refuses_empty_topic(spark, sf001):
    log = spark.read.parquet(f"{sf001}/change_log.parquet")
    with pytest.raises(ValueError):
        read_messages(log, topic="")
    with pytest.raises(ValueError):
        read_messages(log, topic=None)
    assert read_messages(log, topic="input-events").count() == log.count()


@pytest.mark.parametrize("bad", ["", None, "not-a-time", "2026-03-15"])
def test_replay_job_refuses_bad_start_time(spark, sf001, bad):
    from sluice.plans.jobs import validate_and_route_from_time
    log = spark.read.parquet(f"{sf001}/change_log.parquet")
    with pytest.raises(ValueError):
        validate_and_route_from_time(log, bad)


def test_kafka_sink_options():
    assert kafka_sink_options("h:1") == {"kafka.bootstrap.servers": "h:1"}
    assert kafka_sink_options("h:1", "out", "/shared/run") == {
        "kafka.bootstrap.servers": "h:1", "topic": "out", "checkpointLocation": "/shared/run"}
    for servers, topic in (("", None), (None, "out"), ("h:1", "")):
        with pytest.raises(ValueError):
            kafka_sink_options(servers, topic)


def test_rows_for_kafka_name_their_topic_unless_one_is_given(spark):
    rows = spark.createDataFrame([("t", "k", "v", 1)], "topic string, key string, value string, other int")
    assert for_kafka(rows).columns == ["topic", "key", "value"]
    assert for_kafka(rows, "out").columns == ["key", "value"]

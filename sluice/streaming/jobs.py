"""Streaming versions of the jobs, restartable on a checkpoint.

Stateless jobs write through Spark's file sink, whose commit log makes each
micro-batch land exactly once across restarts.  Stateful jobs keep their state
in the streaming checkpoint (bounded by a watermark) and upsert each
micro-batch into a versioned table: batch ``N`` writes version ``N`` from
version ``N-1`` and the batch, so a retried batch rewrites the same version.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.decode import LENIENT_NAMES, decode_strict, lenient_verdict
from sluice.operators.facility import ORDER
from sluice.operators.failures import parse_failure
from sluice.functions.text import utf8_text
from sluice.operators.logstats import route_by_rules
from sluice.plans.jobs import (
    INVALID_TOPIC,
    VALID_TOPIC,
    filter_and_rekey,
    for_kafka,
    kafka_sink_options,
    lenient_ingest,
    validate_and_route,
    with_audit,
    with_route_metrics,
)
from sluice.schemas import PAYLOAD_FIELDS, snake_case
from sluice.sources.log import read_kafka, with_message_text

# Records may be stamped up to three days before the newest one seen; the open
# windows of the hourly counts are kept a day longer than that.
LATENESS = "4 days"


def _run(writer, path: str | None = None, available_now: bool = True, duration_s: int | None = None):
    """Start a streaming write.

    With ``available_now`` the query drains what is there and stops, otherwise
    it keeps running.  Either way a positive ``duration_s`` stops it after that
    many seconds.  Of a query that keeps running, -1 or 0 wait for its end and
    None returns at once.  The checkpoint makes a stopped query resumable.
    """
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start(path) if path else writer.start()
    if duration_s is not None and duration_s > 0:
        q.awaitTermination(duration_s)
        q.stop()
    elif available_now or duration_s is not None:
        q.awaitTermination()
    return q


def file_sink(df: DataFrame, path: str, checkpoint: str, partition_by: str | None = None,
              available_now: bool = True, duration_s: int | None = None):
    w = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(partition_by)
    return _run(w, path, available_now, duration_s)


def spread(stream: DataFrame, partitions: int | None) -> DataFrame:
    """Spread each micro-batch over ``partitions`` tasks.

    Decoding is CPU-bound; when a batch arrives in fewer splits than the
    cluster has cores (one large file, few broker partitions) a round-robin
    repartition lets every core decode.  Kafka sources can do the same
    without a shuffle through their ``minPartitions`` option.
    """
    return stream.repartition(partitions) if partitions else stream


def deal_records(log: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal a log's records evenly over tasks by their broker position, as many as shuffles have unless given."""
    spark = log.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return log.repartition(n, "topic", "partition", "offset")


def validate_and_route_stream(log_stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
                              partitions: int | None = None, duration_s: int | None = None,
                              valid_topic: str = VALID_TOPIC, invalid_topic: str = INVALID_TOPIC):
    """Validate and route a log stream into a folder per topic (one read serves both topics).

    Each micro-batch's progress carries the observed counts of messages,
    published records and dead letters.
    """
    routed = with_route_metrics(validate_and_route(spread(log_stream, partitions), valid_topic, invalid_topic))
    return file_sink(routed, out_path, checkpoint, "topic", available_now, duration_s)


def publish_stream(messages: DataFrame, servers: str, checkpoint: str, topic: str | None = None,
                   available_now: bool = False, duration_s: int | None = -1):
    """Publish a stream of ``topic, key, value`` rows to Kafka (needs the Kafka connector on the classpath).

    It runs for ``duration_s`` seconds, or with -1 until it is stopped.
    """
    writer = for_kafka(messages, topic).writeStream.format("kafka").options(
        **kafka_sink_options(servers, topic, checkpoint))
    return _run(writer, None, available_now, duration_s)


def validate_and_route_topic(spark: SparkSession, servers: str, input_topic: str, checkpoint: str,
                             valid_topic: str = VALID_TOPIC, invalid_topic: str = INVALID_TOPIC,
                             start_time: str | None = None, duration_s: int = -1, **source_options):
    """Validate a Kafka topic's change events and publish them to one topic, and failures to another.

    Reading starts with new messages or at ``start_time``; a restart on the
    same checkpoint resumes where the last run stopped.  ``source_options`` are
    those of ``sluice.sources.log.kafka_options``.
    """
    log = read_kafka(spark, servers, input_topic, start_time, **source_options)
    routed = with_route_metrics(validate_and_route(log, valid_topic, invalid_topic))
    return publish_stream(routed, servers, checkpoint, duration_s=duration_s)


def filter_and_rekey_stream(log_stream: DataFrame, out_path: str, checkpoint: str, needle: str = "india",
                            key: str = "IN", output_topic: str = "test-events-output", available_now: bool = True):
    kept, _ = filter_and_rekey(log_stream, needle, key)
    return file_sink(kept, f"{out_path}/topic={output_topic}", checkpoint, None, available_now)


def lenient_ingest_stream(log_stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
                          partitions: int | None = None):
    flat, _ = lenient_ingest(spread(log_stream, partitions))
    return file_sink(flat, out_path, checkpoint, None, available_now)


def lenient_ingest_with_audit(log_stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
                              partitions: int | None = None):
    """Land leniently decoded events and an audit line of every incoming value: one read, one write.

    ``out_path`` gets a folder ``output=table`` and one ``output=audit``.
    """
    texts = spread(log_stream, partitions).select(utf8_text("value").alias("original"))
    read = lenient_verdict(texts, record=True)
    both = with_audit(read, "original", F.col("lenient_kept"), LENIENT_NAMES, "table")
    return file_sink(both, out_path, checkpoint, "output", available_now)


def filter_and_rekey_with_audit(text_stream: DataFrame, out_path: str, checkpoint: str, needle: str = "india",
                                key: str = "IN", output_topic: str = "test-events-output", available_now: bool = True):
    """Publish kept text messages and an audit line of every incoming value: one read, one write.

    ``out_path`` gets a folder ``output=<output_topic>`` and one ``output=audit``.
    """
    texts = text_stream.select(F.lit(key).alias("key"), utf8_text("value").alias("value"))
    kept = F.col("value").contains(needle) if needle else F.lit(False)
    return file_sink(with_audit(texts, "value", kept, ("key", "value"), output_topic), out_path, checkpoint, "output", available_now)


def read_batches(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """All micro-batch outputs written under ``path``, without the batch folder column."""
    return spark.read.parquet(path).select(*columns)


def route_by_rules_stream(text_stream: DataFrame, rules: DataFrame, out_path: str, checkpoint: str,
                          available_now: bool = True, duration_s: int | None = None):
    """Rule routing on a text stream; the rule table is read once at start."""
    msgs = text_stream.select(utf8_text("value").alias("value"))
    routed = route_by_rules(msgs, rules)
    return file_sink(routed, out_path, checkpoint, "topic", available_now, duration_s)


def _batch_dir(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id:012d}"


def dead_letter_ingest_stream(dl_stream: DataFrame, table_path: str, reject_path: str, checkpoint: str,
                              available_now: bool = True):
    """Parsed dead letters to a table, unparseable records to a reject folder.

    The table holds each broker record once, however late and in whatever
    order records and their re-deliveries arrive: the broker coordinates of
    what has landed are kept beside the table and every batch leaves them out.
    """
    key = ["topic", "partition", "offset", "timestamp"]
    parsed = dl_stream.select("*", parse_failure(utf8_text("value")).alias("f"))
    seen_path = f"{table_path}_keys"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(key)
        before = [path for n, path in _versions(batch.sparkSession, seen_path) if n < batch_id]
        if before:
            batch = batch.join(batch.sparkSession.read.parquet(*before).select(*key), key, "left_anti")
        batch.select(*key).write.mode("overwrite").parquet(_batch_dir(seen_path, batch_id))
        ok = batch.filter(F.col("f").isNotNull()).select(
            "partition", "offset", "timestamp", "f.pipeline_step", "f.input_element", "f.exception", "f.stack_trace")
        ok.write.mode("overwrite").parquet(_batch_dir(table_path, batch_id))
        batch.filter(F.col("f").isNull()).drop("f").write.mode("overwrite").parquet(_batch_dir(reject_path, batch_id))

    w = parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("append")
    return _run(w, None, available_now)


def _versions(spark: SparkSession, table_path: str) -> list[tuple[int, str]]:
    """Complete versions (``batch_id=N`` folders with a success marker) of a table, oldest first."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        m = re.fullmatch(r"batch_id=(\d+)", st.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append((int(m.group(1)), f"{table_path}/{st.getPath().getName()}"))
    return sorted(out)


def read_versioned(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The newest complete version of a table written by an upserting stream."""
    versions = _versions(spark, table_path)
    return spark.read.parquet(versions[-1][1]) if versions else None


def write_next_version(df: DataFrame, table_path: str) -> DataFrame:
    """Write ``df`` as the table's newest version and return it as written."""
    versions = _versions(df.sparkSession, table_path)
    path = _batch_dir(table_path, versions[-1][0] + 1 if versions else 0)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _upsert(spark: SparkSession, table_path: str, batch_id: int, updates: DataFrame, key: list[str],
            combine=None) -> None:
    """Write version ``batch_id`` = the previous version with ``updates`` applied by ``key``.

    The previous version is the newest one before ``batch_id``, so a retried
    batch rebuilds the same version.
    """
    before = [path for n, path in _versions(spark, table_path) if n < batch_id]
    if before:
        prev = spark.read.parquet(before[-1])
        if combine:
            merged = combine(prev, updates)
        else:
            merged = prev.join(updates.select(*key), key, "left_anti").unionByName(updates)
    else:
        merged = updates
    merged.write.mode("overwrite").parquet(_batch_dir(table_path, batch_id))


def hourly_volume_stream(log_stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Records per one-hour event-time window, counting records up to three days late.

    The windowed count keeps its state in the checkpoint until the watermark
    passes; every micro-batch upserts the windows it changed.
    """
    counts = (log_stream.withWatermark("timestamp", LATENESS)
              .groupBy(F.window("timestamp", "1 hour")).agg(F.count(F.lit(1)).alias("n_records"))
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "n_records"))

    def write(batch: DataFrame, batch_id: int) -> None:
        _upsert(batch.sparkSession, table_path, batch_id, batch, ["window_start"])

    w = counts.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("update")
    return _run(w, None, available_now)


STATE_COLUMNS = ["facility_id", *[snake_case(n) for n in PAYLOAD_FIELDS if n != "FacilityID"],
                 "replay_id", "event_time", "change_type", "deleted", "n_events"]


def facility_state_stream(log_stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                          partitions: int | None = None):
    """Current facility state maintained from a change-event stream.

    Each micro-batch's facility events are reduced to one row per facility and
    combined with the previous state: the later event by (replayId, record
    timestamp, partition, offset) wins.  Re-deliveries can't change that, so no
    event is held back or dropped, however late.  To count events once, the
    broker coordinates of each facility's events land beside the state;
    ``read_facility_state`` puts both together.
    """
    spark = log_stream.sparkSession
    decoded = decode_strict(with_message_text(spread(log_stream, partitions)))
    ev = (decoded.filter(F.col("error").isNull() & F.col("has_payload") & F.col("FacilityID").isNotNull()
                         & (F.col("FacilityID") != "") & F.col("replayId").isNotNull())
          .select("topic", "partition", "offset", "timestamp", *PAYLOAD_FIELDS, "replayId", "changeType"))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.col("FacilityID").alias("facility_id"), "topic", "partition", "offset").distinct()
         .write.mode("overwrite").parquet(_batch_dir(f"{table_path}_events", batch_id)))
        part = _batch_state(batch)
        _upsert(spark, table_path, batch_id, part, ["facility_id"], combine=_combine_state)

    w = ev.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("append")
    return _run(w, None, available_now)


def read_facility_state(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest state written by ``facility_state_stream``, with each facility's number of distinct events."""
    counts = (spark.read.parquet(f"{table_path}_events").select("facility_id", "topic", "partition", "offset").distinct()
              .groupBy("facility_id").agg(F.count(F.lit(1)).alias("n_events")))
    return read_versioned(spark, table_path).join(counts, "facility_id").select(*STATE_COLUMNS)


def _state_order():
    return F.struct(*[F.col(c) for c in ("replay_id", "event_time", "_partition", "_offset")])


def _batch_state(events: DataFrame) -> DataFrame:
    """One row per facility of a batch, keeping the broker position for ordering."""
    latest = F.max_by(F.struct(*PAYLOAD_FIELDS, "replayId", "timestamp", "changeType", "partition", "offset"),
                      F.struct(*[F.col(c) for c in ORDER]))
    agg = events.groupBy("FacilityID").agg(latest.alias("l"))
    cols = [F.col("FacilityID").alias("facility_id")]
    cols += [F.col(f"l.{n}").alias(snake_case(n)) for n in PAYLOAD_FIELDS if n != "FacilityID"]
    cols += [F.col("l.replayId").alias("replay_id"), F.col("l.timestamp").alias("event_time"),
             F.col("l.changeType").alias("change_type"),
             F.coalesce(F.col("l.changeType") == "DELETE", F.lit(False)).alias("deleted"),
             F.col("l.partition").alias("_partition"), F.col("l.offset").alias("_offset")]
    return agg.select(*cols)


def _combine_state(prev: DataFrame, updates: DataFrame) -> DataFrame:
    both = prev.unionByName(updates)
    row = F.struct(*[F.col(c) for c in STATE_COLUMNS if c != "n_events"], "_partition", "_offset")
    agg = both.groupBy("facility_id").agg(F.max_by(row, _state_order()).alias("r"))
    return agg.select(*[F.col(f"r.{c}").alias(c) for c in STATE_COLUMNS if c != "n_events"],
                      "r._partition", "r._offset")

"""The three message jobs and the user-transform runner, for batch or stream input.

* ``validate_and_route``: strictly validate change events, publish valid ones
  as canonical JSON under random keys and dead-letter the rest with reasons.
* ``filter_and_rekey``: keep text messages containing a substring and
  republish them under one key.
* ``lenient_ingest``: leniently decode change events and land them as a flat
  table, dropping what cannot be decoded.

Each job is one narrow projection over the input: no shuffle, one parse per
message, and one read of the source serves every output (outputs are told
apart by a ``topic`` column, which both the Kafka sink and a folder per topic
understand).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.canonical import canonical_json
from sluice.functions.failure_text import render_failure
from sluice.operators.decode import LENIENT_NAMES, decode_lenient, decode_strict, failed_records, lenient_verdict
from sluice.operators.messages import audit_lines, filter_contains, key_by_constant
from sluice.schemas import HEADER_FIELDS, SPARK_TYPES
from sluice.sources.log import parse_start_time, replay_from_time, with_message_text

VALID_TOPIC = "output-events"
INVALID_TOPIC = "error-events"


def route_decoded(decoded: DataFrame, valid_topic: str = VALID_TOPIC, invalid_topic: str = INVALID_TOPIC,
                  text_col: str = "original", keep: tuple[str, ...] = ()) -> DataFrame:
    """``topic, key, value`` for strictly decoded rows, after the columns to ``keep``.

    Valid rows: ``valid_topic``, a fresh UUID key and the canonical JSON.
    Failed rows: ``invalid_topic``, no key, and the rendered failure text.
    """
    ok = F.col("error").isNull()
    failure = render_failure(F.col("error.step"), F.col(text_col), F.col("error.message"), F.col("error.trace"))
    return decoded.select(
        *keep,
        F.when(ok, F.lit(valid_topic)).otherwise(F.lit(invalid_topic)).alias("topic"),
        F.when(ok, F.expr("uuid()")).alias("key"),
        F.when(ok, canonical_json()).otherwise(failure).alias("value"))


def validate_and_route(log: DataFrame, valid_topic: str = VALID_TOPIC, invalid_topic: str = INVALID_TOPIC,
                       step: str = "decode_strict") -> DataFrame:
    """Strictly validate every message of a log and route it; the input key is discarded."""
    decoded = decode_strict(with_message_text(log), step=step)
    return route_decoded(decoded, valid_topic, invalid_topic)


def salvage_rejected(decoded: DataFrame, valid_topic: str = VALID_TOPIC, invalid_topic: str = INVALID_TOPIC,
                     keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Route what strict validation rejected: readable leniently to ``valid_topic``, the rest as dead letters.

    A recovered event is written as canonical JSON without its header, which
    lenient decoding leaves out.  A dead letter gives the strict reason.
    """
    failed = failed_records(decoded).select(*keep, "original", "error")
    header = [F.lit(None).cast(SPARK_TYPES[kind]).alias(name) for name, kind in HEADER_FIELDS]
    tried = lenient_verdict(failed, record=True).select("*", *header, F.lit(False).alias("has_header"))
    tried = tried.withColumn("error", F.when(~F.col("lenient_kept"), F.col("error")))
    return route_decoded(tried, valid_topic, invalid_topic, keep=keep)


def validate_and_route_from_time(log: DataFrame, start_time: str, valid_topic: str = VALID_TOPIC,
                                 invalid_topic: str = INVALID_TOPIC) -> DataFrame:
    """Replay a stored log from a point in time (a seek per partition), then validate and route.

    An empty or unparseable start time raises ``ValueError`` before anything
    is read.
    """
    start = parse_start_time(start_time)
    return validate_and_route(replay_from_time(log, start), valid_topic, invalid_topic)


def with_route_metrics(routed: DataFrame, name: str = "validate_and_route") -> DataFrame:
    """Count messages, published records and dead letters as they pass.

    The counts are observed metrics: a streaming query reports them in its
    progress for every micro-batch, without a second pass over the data.
    """
    return routed.observe(
        name,
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("key").isNotNull(), F.lit(1))).alias("published"),
        F.count(F.when(F.col("key").isNull(), F.lit(1))).alias("dead_letters"))


def with_audit(messages: DataFrame, text: str, kept: Column, columns: tuple[str, ...], output: str) -> DataFrame:
    """Every message as an audit line and, where ``kept``, as ``columns`` too, told apart by the column ``output``.

    Both come from one row, so a single write can serve both outputs.
    """
    line = F.struct(F.lit("audit").alias("output"), *[F.lit(None).cast(messages.schema[c].dataType).alias(c) for c in columns],
                    F.lit("ingested").alias("stage"), F.format_string("Ingested Messages: %s", F.col(text)).alias("line"))
    row = F.struct(F.lit(output).alias("output"), *columns, F.lit(None).cast("string").alias("stage"),
                   F.lit(None).cast("string").alias("line"))
    return messages.select(F.inline(F.when(kept, F.array(line, row)).otherwise(F.array(line))))


def filter_and_rekey(log: DataFrame, needle: str = "india", key: str = "IN") -> tuple[DataFrame, DataFrame]:
    """Messages containing ``needle`` under ``key``, plus audit lines of every incoming value."""
    texts = with_message_text(log, target="value_text").select(F.col("value_text").alias("value"))
    return key_by_constant(filter_contains(texts, needle), key), audit_lines(texts, "ingested", "Ingested Messages: ")


def lenient_ingest(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Leniently decoded change events as a flat table, plus audit lines of every incoming value."""
    texts = with_message_text(log)
    flat = decode_lenient(texts.select("original")).select(*LENIENT_NAMES)
    return flat, audit_lines(texts, "ingested", "Ingested Messages: ", col="original")


def kafka_sink_options(servers: str, topic: str | None = None, checkpoint: str | None = None) -> dict[str, str]:
    """Options for Spark's Kafka sink.

    Without ``topic`` every row goes to the topic in its own ``topic`` column.
    A streaming sink also needs a ``checkpoint`` folder.
    """
    if not servers:
        raise ValueError("the address of a broker is required")
    if topic == "":
        raise ValueError("an output topic can't be empty")
    opts = {"kafka.bootstrap.servers": servers}
    if topic is not None:
        opts["topic"] = topic
    if checkpoint is not None:
        opts["checkpointLocation"] = checkpoint
    return opts


def for_kafka(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """The columns that the Kafka sink takes: ``key, value``, and ``topic`` unless one topic gets everything."""
    return messages.select(*(["topic"] if topic is None else []), "key", "value")


def write_to_kafka(messages: DataFrame, servers: str, topic: str | None = None) -> None:
    """Publish ``key, value`` (and ``topic`` when no topic is given) to Kafka."""
    for_kafka(messages, topic).write.format("kafka").options(**kafka_sink_options(servers, topic)).save()


def run_transform(source: DataFrame, transform: Callable[[DataFrame], DataFrame], sink_path: str,
                  checkpoint: str, duration_s: int = -1, partition_by: str | None = None, available_now: bool = True):
    """Run ``transform`` between a streaming source and a folder sink.

    The query checkpoints in ``checkpoint``, so a restart resumes after the
    last committed batch.  With a positive ``duration_s`` the query is stopped
    after that many seconds; with -1 or 0 it runs until the source is drained
    or, without ``available_now``, until it is stopped from outside.
    """
    out = source.transform(transform)
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if duration_s is None or duration_s <= 0:
        q = (writer.trigger(availableNow=True) if available_now else writer).start(sink_path)
        q.awaitTermination()
    else:
        q = writer.start(sink_path)
        q.awaitTermination(duration_s)
        q.stop()
    return q

"""Message-log sources: broker records from Kafka or from folders of records.

A message log has the broker record schema (``LOG_SCHEMA``): binary key and
value plus topic, partition, offset and record timestamp.  Kafka delivers it
directly; stored logs are parquet folders with the same columns, which is also
how the jobs are tested, since a broker is not always at hand.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import utf8_text
from sluice.schemas import LOG_SCHEMA

# ISO-8601 date-time with seconds, optional fraction and a zone (Z or +hh:mm).
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})"


def table_path(root: str, name: str) -> str:
    """Location of a named table under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored message log with the fixed broker record schema."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read stored broker records as a stream of new files.

    ``path`` may be a folder of record files or a single file; a single file
    is addressed through a one-match glob, since a file stream watches a
    folder.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_glob(spark, path))


def _stream_glob(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def kafka_options(servers: str, topic: str | None, start_time: str | None = None,
                  streaming: bool = True, min_partitions: int | None = None,
                  max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options for Spark's Kafka source: one topic, optionally from a point in time.

    A start time seeks each partition to its first offset stamped at or after
    it (``startingTimestamp``), which is a seek and not a filter.
    ``min_partitions`` splits broker partitions into more tasks without a
    shuffle (decoding is CPU-bound), and ``max_offsets_per_trigger`` bounds a
    micro-batch.
    """
    if not topic:
        raise ValueError("an input topic is required")
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic}
    if start_time is not None and str(start_time).strip() != "":
        opts["startingTimestamp"] = str(start_instant_millis(start_time))
    elif streaming:
        opts["startingOffsets"] = "latest"
    else:
        opts["startingOffsets"] = "earliest"
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    if max_offsets_per_trigger and streaming:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_kafka(spark: SparkSession, servers: str, topic: str | None, start_time: str | None = None,
               streaming: bool = True, **options) -> DataFrame:
    """Subscribe to a Kafka topic (needs the Kafka connector on the classpath)."""
    opts = kafka_options(servers, topic, start_time, streaming, **options)
    reader = spark.readStream if streaming else spark.read
    return reader.format("kafka").options(**opts).load()


def parse_start_time(text: str | None) -> datetime:
    """Parse an ISO-8601 instant (``Z`` or ``+hh:mm``); raise ValueError otherwise."""
    if text is None or not re.fullmatch(ISO_INSTANT, text):
        raise ValueError(f"not an ISO-8601 instant: {text!r}")
    return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc)


def start_instant_millis(text: str) -> int:
    t = parse_start_time(text)
    return int(t.timestamp() * 1000)


def instant_from_text(c: Column) -> Column:
    """Instant of an ISO-8601 text column, null unless it has seconds and a zone."""
    return F.when(c.rlike(ISO_INSTANT + r"\z"), F.try_to_timestamp(c))


def with_message_text(log: DataFrame, source: str = "value", target: str = "original") -> DataFrame:
    """Add the record value as UTF-8 text (bad bytes as U+FFFD, null kept)."""
    return log.withColumn(target, utf8_text(source))


def read_messages(log: DataFrame, topic: str | None) -> DataFrame:
    """Key and value of one topic's records as text; broker metadata is dropped.

    A null or empty topic name is refused before anything runs.
    """
    if not topic:
        raise ValueError("topic name must not be null or empty")
    return message_texts(log.filter(F.col("topic") == topic))


def message_texts(log: DataFrame) -> DataFrame:
    """Key and value of all records as text; broker metadata is dropped."""
    return log.select(utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def start_offsets_for_time(log: DataFrame, start: datetime) -> DataFrame:
    """Per topic partition, the least offset stamped at or after ``start``.

    One partial aggregate; the result has one row per topic partition.
    """
    return (log.filter(F.col("timestamp") >= F.lit(start))
            .groupBy("topic", "partition")
            .agg(F.min("offset").alias("start_offset")))


def replay_from_time(log: DataFrame, start: datetime) -> DataFrame:
    """Records at or after each partition's start offset for ``start``.

    This is a seek, not a filter: records stamped earlier than ``start`` are
    read when they sit after the partition's start offset.  The start table
    holds one row per topic partition -- bounded by the broker's partition
    count, not by the data -- so it is broadcast to the scan.
    """
    starts = start_offsets_for_time(log, start)
    return (log.join(F.broadcast(starts), ["topic", "partition"])
            .filter(F.col("offset") >= F.col("start_offset"))
            .drop("start_offset"))


def replay_stream_from_time(spark: SparkSession, path: str, start: datetime,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored log read as a stream from a point in time.

    The per-partition start offsets come from one batch pass over the stored
    records; the stream then keeps each partition's records from its start
    offset on (a stream-static join with the small start table).
    """
    starts = start_offsets_for_time(read_log(spark, path), start)
    stream = read_log_stream(spark, path, max_files_per_trigger)
    return (stream.join(F.broadcast(starts), ["topic", "partition"])
            .filter(F.col("offset") >= F.col("start_offset"))
            .drop("start_offset"))


def dedupe_redelivered(log: DataFrame) -> DataFrame:
    """Keep each broker record once; copies share topic, partition and offset."""
    return log.dropDuplicates(["topic", "partition", "offset"])

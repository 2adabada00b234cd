"""Reference SQL for DuckDB, stating what some log queries return.

Each statement reads the tables as views named after them (``change_log``,
``text_log``, ``dead_letters``) and is compared with the Spark query of the
same name by the tests.  Only queries whose result SQL states plainly are
here; decoding queries are tested against hand-built rows instead.
"""

# First offset per topic partition stamped at or after 2026-03-15T00:00:00Z.
START_OFFSETS_FOR_TIME = """
SELECT topic, "partition", min("offset") AS start_offset
FROM change_log
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-15 00:00:00+00'
GROUP BY topic, "partition"
"""

# Records at or after each partition's start offset for the same instant.
REPLAY_FROM_TIME_OFFSETS = """
WITH s AS (
  SELECT topic, "partition", min("offset") AS start_offset
  FROM change_log
  WHERE "timestamp" >= TIMESTAMPTZ '2026-03-15 00:00:00+00'
  GROUP BY topic, "partition")
SELECT c."partition", c."offset"
FROM change_log c JOIN s USING (topic, "partition")
WHERE c."offset" >= s.start_offset
"""

# Offset range, holes, repeats and time range per topic partition of all logs.
PARTITION_OFFSET_RANGES = """
WITH l AS (
  SELECT topic, "partition", "offset", "timestamp" FROM change_log
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM text_log
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM dead_letters)
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS n_distinct,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS n_missing,
       count(*) - count(DISTINCT "offset") AS n_repeated,
       min("timestamp") AS min_ts, max("timestamp") AS max_ts
FROM l GROUP BY topic, "partition"
"""

# Records, distinct records and value bytes per topic and UTC hour of all logs.
HOURLY_VOLUME = """
WITH l AS (
  SELECT topic, "partition", "offset", "timestamp", value FROM change_log
  UNION ALL SELECT topic, "partition", "offset", "timestamp", value FROM text_log
  UNION ALL SELECT topic, "partition", "offset", "timestamp", value FROM dead_letters)
SELECT topic, to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS hour,
       count(*) AS n_records, count(DISTINCT ("partition", "offset")) AS n_distinct,
       coalesce(sum(coalesce(octet_length(value), 0)), 0) AS bytes
FROM l GROUP BY ALL
"""

# Records stamped earlier than one written before them in the same partition.
LATE_MESSAGE_REPORT = """
WITH once AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp"
  FROM change_log),
s AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM once)
SELECT "partition", "offset", "timestamp", prior AS max_prior_timestamp,
       CAST(floor((epoch_us(prior) - epoch_us("timestamp")) / 1000) AS BIGINT) AS lag_ms
FROM s WHERE "timestamp" < prior
"""

# Each broker record once; copies share topic, partition and offset.
DEDUPE_REDELIVERED = """
SELECT DISTINCT ON (topic, "partition", "offset")
       "key", "value", topic, "partition", "offset", "timestamp", "timestampType"
FROM change_log
"""

# Per replay request: is the start time valid, and how many records would a replay read?
REPLAY_WINDOW_COUNTS = r"""
WITH logs AS (
  SELECT topic, "partition", "offset", "timestamp" FROM change_log
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM text_log
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM dead_letters),
req AS (
  SELECT request_id, input_topic AS topic,
         CASE WHEN regexp_matches(read_start_time,
                   '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
              THEN TRY_CAST(read_start_time AS TIMESTAMPTZ) END AS start_time
  FROM replay_requests),
starts AS (
  SELECT r.request_id, l.topic, l."partition", min(l."offset") AS start_offset
  FROM req r JOIN logs l ON l.topic = r.topic
  WHERE r.start_time IS NOT NULL AND l."timestamp" >= r.start_time
  GROUP BY r.request_id, l.topic, l."partition"),
counts AS (
  SELECT s.request_id, count(*) AS n_records, count(DISTINCT s."partition") AS n_partitions
  FROM starts s JOIN logs l
    ON l.topic = s.topic AND l."partition" = s."partition" AND l."offset" >= s.start_offset
  GROUP BY s.request_id)
SELECT r.request_id, r.start_time IS NOT NULL AS valid, r.start_time,
       CASE WHEN r.start_time IS NOT NULL THEN coalesce(c.n_records, 0) END AS n_records,
       CASE WHEN r.start_time IS NOT NULL THEN coalesce(c.n_partitions, 0) END AS n_partitions
FROM req r LEFT JOIN counts c USING (request_id)
"""

QUERIES = {
    "replay_window_counts": REPLAY_WINDOW_COUNTS,
    "dedupe_redelivered": DEDUPE_REDELIVERED,
    "start_offsets_for_time": START_OFFSETS_FOR_TIME,
    "partition_offset_ranges": PARTITION_OFFSET_RANGES,
    "hourly_volume": HOURLY_VOLUME,
    "late_message_report": LATE_MESSAGE_REPORT,
}

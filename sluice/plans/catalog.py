"""Named queries over a data folder of message logs and facility tables.

Each function takes a Spark session and a folder holding the tables
(``change_log``, ``text_log``, ``dead_letters``, ``facility_snapshot``,
``replay_requests``, ``route_rules``, one ``<name>.parquet`` each) and returns
a DataFrame.  Jobs that publish or land data write to a fresh folder under the
session's checkpoint folder and return what they wrote.  Streaming jobs take a
``run_folder`` instead: a later run with the same folder resumes there.
"""

from __future__ import annotations

from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sluice.functions.canonical import canonical_json
from sluice.functions.text import is_valid_utf8, strip_space, utf8_text
from sluice.operators import corrections as fix
from sluice.operators import decode as dec
from sluice.operators import facility as fac
from sluice.operators import failures as fail
from sluice.operators import headers as hdr
from sluice.operators import logstats as stats
from sluice.operators import messages as msg
from sluice.operators.sequence import ordered_scan
from sluice.plans import jobs
from sluice.schemas import (
    LENIENT_FLAGS,
    LENIENT_RECORD_COLUMNS,
    PAYLOAD_FIELDS,
    SPARK_TYPES,
    STRICT_FLAGS,
)
from sluice.session import run_dir
from sluice.sources import log as src
from sluice.streaming import jobs as stream
from sluice.streaming import replays

START_TIME = "2026-03-15T00:00:00Z"
AS_OF_TIME = "2026-03-15T00:00:00Z"
LOADER = "loader-svc"  # the commit user of the load to undo
TEXT_NEEDLE = "india"
TEXT_KEY = "IN"
TEXT_OUTPUT_TOPIC = "test-events-output"
KEYS = ("partition", "offset")


# Session setting: deal messages over this many tasks before decoding them.  Batch decodes
# deal them anyway, over as many tasks as shuffles have; streams only if it is set.
PUBLISHED = "topic string, key string, value string"
SPREAD_CONF = "spark.sluice.spreadPartitions"

# ---------------------------------------------------------------- inputs

def log_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """A stored message log.

    With ``spread``, the records are dealt over ``SPREAD_CONF`` tasks before
    CPU-heavy work such as JSON decoding, if that setting is there.
    """
    df = src.read_log(spark, src.table_path(data_dir, name))
    return stream.spread(df, _spread(spark)) if spread else df


def _spread(spark: SparkSession) -> int | None:
    n = spark.conf.get(SPREAD_CONF, None)
    return int(n) if n else None


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(src.table_path(data_dir, name))


def change_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-log records as text with their broker position; raw bytes are not carried along.

    Decoding costs far more than a shuffle, and a few files may hold the whole
    log, so its records are dealt over all cores by their position.
    """
    log = log_table(spark, data_dir, "change_log").select("topic", "partition", "offset", "timestamp", "value")
    return src.with_message_text(stream.deal_records(log, _spread(spark))).select("topic", "partition", "offset", "timestamp", "original")


# Landed strict decodes of change logs in this application, by input fingerprint.
_LANDED: dict[tuple[str, str], str] = {}


def _fingerprint(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of an input's files, to tell its versions apart."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(p, True)
    seen = []
    while files.hasNext():
        f = files.next()
        seen.append(f"{f.getPath()}|{f.getLen()}|{f.getModificationTime()}")
    return sha256("\n".join(sorted(seen)).encode()).hexdigest()


def _complete(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log strictly decoded, landed once per input version and read back.

    Decoding is the expensive step shared by most queries; it is written once
    to the shared checkpoint folder (which also cuts the lineage) and later
    queries read only the columns they need from it.
    """
    key = (spark.sparkContext.applicationId, _fingerprint(spark, src.table_path(data_dir, "change_log")))
    path = _LANDED.get(key)
    if path is None or not _complete(spark, path):
        path = run_dir(spark, "change_log_decoded")
        dec.decode_strict(change_texts(spark, data_dir)).write.parquet(path)
        _LANDED[key] = path
    return spark.read.parquet(path)


def facility_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.facility_events(strict(spark, data_dir))


def facility_state(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Latest state of every facility, with the named payload fields or all of them."""
    return fac.latest_facility_state(fac.facility_rows(strict(spark, data_dir)), fields or PAYLOAD_FIELDS)


def header_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return hdr.header_events(strict(spark, data_dir))


def dead_letter_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return fail.parse_dead_letters(log_table(spark, data_dir, "dead_letters"),
                                   keys=("topic", "partition", "offset", "timestamp"))


def _written(spark: SparkSession, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    path = run_dir(spark, name)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return spark.read.schema(df.schema).parquet(path)  # an empty result has no file to take the schema from


# ---------------------------------------------------------------- decoding

def decode_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    d = strict(spark, data_dir)
    return d.select(*KEYS, "original", *dec.RECORD_NAMES, *STRICT_FLAGS, "error")


def decode_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    d = dec.decode_lenient(change_texts(spark, data_dir))
    return d.select(*KEYS, *dec.LENIENT_NAMES, *LENIENT_FLAGS)


def encode_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    v = dec.valid_records(strict(spark, data_dir))
    return v.select(*KEYS, canonical_json().alias("value"))


def empty_as_null(spark: SparkSession, data_dir: str) -> DataFrame:
    v = dec.valid_records(strict(spark, data_dir)).select(*KEYS, *dec.RECORD_NAMES, *STRICT_FLAGS)
    return dec.empty_as_null(v)


def project_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    return dec.project_envelope(strict(spark, data_dir))


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the typed facility table and return it."""
    return _written(spark, dec.typed_projection(strict(spark, data_dir)), "typed_projection")


def mode_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    d = strict(spark, data_dir).select(*KEYS, "original", "error")
    both = dec.lenient_verdict(d)
    valid = F.col("error").isNull()
    return both.filter(valid != F.col("lenient_kept")).select(
        *KEYS, F.col("error.message").alias("strict_code"), "lenient_kept")


def unknown_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    d = strict(spark, data_dir).filter(F.col("error.message") == "UNKNOWN_FIELD")
    paths = d.select(F.explode("error.trace").alias("path"), "timestamp")
    return paths.groupBy("path").agg(F.count(F.lit(1)).alias("n_messages"), F.min("timestamp").alias("first_seen"))


def field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    v = dec.valid_records(strict(spark, data_dir))
    filled = [F.count(F.when(strip_space(F.col(n)) != "", F.lit(1))).alias(n) for n in PAYLOAD_FIELDS]
    agg = v.agg(F.count(F.lit(1)).alias("n_valid"), *filled)
    rows = F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).alias("n_filled")) for n in PAYLOAD_FIELDS])
    out = agg.select("n_valid", F.inline(rows))
    return out.select("field", "n_valid", "n_filled",
                      F.when(F.col("n_valid") > 0, F.col("n_filled") / F.col("n_valid")).alias("fill_rate"))


def quarantine_invalid_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land records with invalid UTF-8 key or value bytes in their own folder."""
    log = log_table(spark, data_dir, "change_log")
    bad_key = F.col("key").isNotNull() & ~is_valid_utf8("key")
    bad_val = F.col("value").isNotNull() & ~is_valid_utf8("value")
    q = log.filter(bad_key | bad_val).select(
        *KEYS,
        F.when(bad_key & bad_val, F.lit("both")).when(bad_key, F.lit("key")).otherwise(F.lit("value")).alias("bad_in"),
        F.col("key").alias("raw_key"), F.col("value").alias("raw_value"))
    return _written(spark, q, "quarantine_invalid_utf8")


# ---------------------------------------------------------------- failures

def split_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return fail.split_failures(strict(spark, data_dir))


def merge_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return fail.merge_failures(fail.failure_rows(strict(spark, data_dir)),
                               dead_letter_failures(spark, data_dir))


def render_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return fail.render_failures(fail.failure_rows(strict(spark, data_dir), keys=KEYS), keys=KEYS)


def track_original(spark: SparkSession, data_dir: str) -> DataFrame:
    d = strict(spark, data_dir)
    return d.select(*KEYS, "original", F.when(F.col("error").isNull(), canonical_json()).alias("value"), "error")


def audit_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit lines of every incoming message and every canonical message, written to a side folder."""
    d = strict(spark, data_dir)
    ingested = msg.audit_lines(d, "ingested", "Ingested Messages: ", col="original")
    parsed = msg.audit_lines(dec.valid_records(d).select(canonical_json().alias("value")),
                             "parsed", "Parsed Messages: ")
    return _written(spark, ingested.unionByName(parsed), "audit_tap")


def failure_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    f = dec.failed_records(strict(spark, data_dir))
    return f.groupBy(F.col("error.message").alias("exception")).agg(
        F.count(F.lit(1)).alias("n_failures"),
        (F.count_distinct(F.sha2("original", 256)) + F.max(F.when(F.col("original").isNull(), 1).otherwise(0)))
        .cast("bigint").alias("n_distinct_inputs"))


def failure_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    d = strict(spark, data_dir)
    agg = d.groupBy(fac.utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("error").isNotNull(), F.lit(1))).alias("n_failed"))
    return agg.withColumn("failure_rate", F.col("n_failed") / F.col("n_messages"))


def type_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    v = dec.valid_records(strict(spark, data_dir))
    checks = [(n, dec.parse_amount(F.col(n))) for n in ("GrossAmt", "NetAmt", "GrossAmtGBP", "NetAmtGBP")]
    checks += [(n, dec.parse_date(F.col(n))) for n in ("StartDate", "MaturityDate")]
    checks += [("LastModifiedDate", dec.parse_utc_datetime(F.col("LastModifiedDate")))]
    bad = F.array(*[F.when(t.isNull() & F.col(n).isNotNull() & (F.col(n) != ""),
                           F.struct(F.lit(n).alias("field"), F.col(n).alias("text"))) for n, t in checks])
    rows = v.select(F.explode(F.filter(bad, lambda x: x.isNotNull())).alias("b"))
    return rows.groupBy(F.col("b.field").alias("field")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("b.text").alias("example"))


# ---------------------------------------------------------------- dead letters

def parse_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    return fail.parse_dead_letters(log_table(spark, data_dir, "dead_letters"))


def _dead_letters_once(spark: SparkSession, data_dir: str) -> DataFrame:
    return dead_letter_failures(spark, data_dir).dropDuplicates(["topic", "partition", "offset"])


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _dead_letters_once(spark, data_dir)
    return f.groupBy(fac.utc_day(F.col("timestamp")).alias("day"), "pipeline_step",
                     fail.exception_kind(F.col("exception")).alias("exception_kind")).agg(
        F.count(F.lit(1)).alias("n"))


def repeated_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _dead_letters_once(spark, data_dir)
    agg = f.groupBy("input_element").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"), F.count_distinct("pipeline_step").alias("n_steps"))
    return agg.filter(F.col("n_records") >= 2)


def redrive_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate recorded inputs again; publish what passes and dead-letter the rest anew."""
    f = _dead_letters_once(spark, data_dir).select(F.col("input_element").alias("original"))
    routed = jobs.route_decoded(dec.decode_strict(f))
    return _written(spark, routed, "redrive_dead_letters", "topic").select("topic", "key", "value")


def dead_letter_ingest_stream(spark: SparkSession, data_dir: str, run_folder: str | None = None) -> DataFrame:
    base = run_folder or run_dir(spark, "dead_letter_ingest_stream")
    s = src.read_log_stream(spark, src.table_path(data_dir, "dead_letters"))
    stream.dead_letter_ingest_stream(s, f"{base}/table", f"{base}/rejects", f"{base}/checkpoint")
    return stream.read_batches(spark, f"{base}/table", ["partition", "offset", "timestamp", "pipeline_step",
                                                          "input_element", "exception", "stack_trace"])


# ---------------------------------------------------------------- headers

def transaction_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return hdr.transaction_consistency(header_events(spark, data_dir))


def commit_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return hdr.commit_user_activity(header_events(spark, data_dir))


def header_record_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return hdr.header_record_mismatch(header_events(spark, data_dir))


def co_changed_facility_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return hdr.co_changed_facility_groups(header_events(spark, data_dir))


def change_type_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return hdr.change_type_daily(header_events(spark, data_dir))


def changed_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hdr.changed_field_counts(header_events(spark, data_dir))


# ---------------------------------------------------------------- approximate

def approx_distinct_facilities_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    v = dec.valid_records(strict(spark, data_dir)).filter(
        F.col("FacilityID").isNotNull() & (F.col("FacilityID") != ""))
    return v.groupBy(fac.utc_day(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct("FacilityID", 0.01).cast("double").alias("n_facilities_approx"),
        F.count(F.lit(1)).alias("n_events"))


def _all_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.union_logs(*[log_table(spark, data_dir, n) for n in ("change_log", "text_log", "dead_letters")])


def value_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.value_size_quantiles(_all_logs(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_hot_keys(log_table(spark, data_dir, "change_log"))


# ---------------------------------------------------------------- facility state

def latest_facility_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state of every facility with its number of events."""
    return facility_state(spark, data_dir).join(
        fac.facility_event_counts(fac.facility_rows(strict(spark, data_dir))), "facility_id")


def merge_facility_snapshot(spark: SparkSession, data_dir: str, table_folder: str | None = None) -> DataFrame:
    """Write the merged snapshot as the table's newest version and return it.

    ``table_folder`` holds the table's versions.  The newest one is merged
    with the events; the first merge starts from the data folder's snapshot.
    """
    folder = table_folder or run_dir(spark, "facility_snapshot")
    newest = stream.read_versioned(spark, folder)
    before = table(spark, data_dir, "facility_snapshot") if newest is None else newest
    return stream.write_next_version(fac.merge_facility_snapshot(before, facility_state(spark, data_dir)), folder)


def facility_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.facility_state_as_of(table(spark, data_dir, "facility_snapshot"),
                                    fac.facility_rows(strict(spark, data_dir)), src.parse_start_time(AS_OF_TIME))


def facility_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.facility_history(facility_events(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.status_transitions(facility_events(spark, data_dir))


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.orphan_events(facility_events(spark, data_dir), table(spark, data_dir, "facility_snapshot"))


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.snapshot_drift(table(spark, data_dir, "facility_snapshot"), facility_state(spark, data_dir))


def exposure_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.exposure_by_currency(facility_state(spark, data_dir, "Currency", "GrossAmtGBP"))


def top_customers_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.top_customers_by_exposure(facility_state(spark, data_dir, "Customer_ID", "NetAmtGBP"))


def maturity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.maturity_profile(facility_state(spark, data_dir, "MaturityDate", "GrossAmtGBP"))


def facility_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which payload fields each facility event changed, with old and new text."""
    return fac.facility_field_changes(facility_events(spark, data_dir))


def failure_reason_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict validation failures per UTC day of record time and reason code."""
    f = dec.failed_records(strict(spark, data_dir))
    return f.groupBy(fac.utc_day(F.col("timestamp")).alias("day"), F.col("error.message").alias("exception")).agg(
        F.count(F.lit(1)).alias("n_failures"))


def change_header_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the changed fields that event headers name match what really changed."""
    events = fac.facility_rows(strict(spark, data_dir), "has_header", "changeFields")
    return fac.change_header_accuracy(events.dropDuplicates(fac.BROKER_KEY))


def _days(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, date, date]:
    """The decoded change log, the facility snapshot, and the log's first and last day."""
    decoded = strict(spark, data_dir)
    day = fac.utc_day(F.col("timestamp"))
    first, last = decoded.agg(F.min(day), F.max(day)).first()
    snapshot = table(spark, data_dir, "facility_snapshot")
    if first is None:  # no records, no days
        return decoded, snapshot.limit(0), date(1970, 1, 1), date(1970, 1, 1)
    return decoded, snapshot, first, last


def daily_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total gross sterling exposure per currency at the end of every day of the change log."""
    decoded, snapshot, first, last = _days(spark, data_dir)
    return fac.daily_exposure(snapshot, fac.facility_rows(decoded), first, last)


def exposure_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far late records changed each day-end exposure after it was first reported."""
    return fix.exposure_restatements(*_days(spark, data_dir))


def lifecycle_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change events that can't follow the facility's previous state, as signs of lost or misordered messages."""
    return fix.lifecycle_breaks(facility_events(spark, data_dir), table(spark, data_dir, "facility_snapshot"))


def republish_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the facility events keyed by facility, each facility's events in one partition and in order."""
    placed = fix.republish_in_order(strict(spark, data_dir))
    ranged = placed.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset")
    return _written(spark, ranged, "republish_in_order")


def revert_bad_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a message for each facility that the faulty load changed last, restoring its state before."""
    messages = fix.revert_bad_load(strict(spark, data_dir), table(spark, data_dir, "facility_snapshot"), LOADER)
    return _written(spark, messages, "revert_bad_load")


def complete_sparse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and route the change events with missing payload fields filled from the facility's earlier state."""
    completed = fix.complete_sparse_events(strict(spark, data_dir), table(spark, data_dir, "facility_snapshot"))
    routed = jobs.route_decoded(completed, keep=(*KEYS, "n_filled"))
    return _written(spark, routed, "complete_sparse_events", "topic").select(*KEYS, "topic", "key", "value", "n_filled")


def facility_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.facility_daily_activity(facility_events(spark, data_dir))


def facility_state_stream(spark: SparkSession, data_dir: str, run_folder: str | None = None) -> DataFrame:
    base = run_folder or run_dir(spark, "facility_state_stream")
    s = src.read_log_stream(spark, src.table_path(data_dir, "change_log"))
    stream.facility_state_stream(s, f"{base}/state", f"{base}/checkpoint",
                                 partitions=_spread(spark))
    return stream.read_facility_state(spark, f"{base}/state")


# ---------------------------------------------------------------- valid-event monitoring

def _valid_once(spark: SparkSession, data_dir: str) -> DataFrame:
    return dec.valid_records(strict(spark, data_dir)).dropDuplicates(["topic", "partition", "offset"])


def channel_schema_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _valid_once(spark, data_dir)
    return v.groupBy("channel", "schema").agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first_seen"),
                                              F.max("timestamp").alias("last_seen"))


def replay_id_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _valid_once(spark, data_dir).filter(F.col("replayId").isNotNull()).select(
        "topic", "partition", "offset", "channel", "replayId")
    s = ordered_scan(v, group=["topic", "partition"], order=["offset"], running_max="replayId")
    return s.filter(F.col("replayId") < F.col("prior_max")).select(
        *KEYS, "channel", F.col("replayId").alias("replay_id"), F.col("prior_max").alias("prior_max"))


def duplicate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _valid_once(spark, data_dir).select("FacilityID", "replayId", canonical_json().alias("value"))
    agg = v.groupBy("value").agg(F.count(F.lit(1)).alias("n_copies"), F.first("FacilityID").alias("facility_id"),
                                 F.first("replayId").alias("replay_id"))
    return agg.filter(F.col("n_copies") >= 2).select("value", "facility_id", "replay_id", "n_copies")


# ---------------------------------------------------------------- logs

def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.hourly_volume(_all_logs(spark, data_dir))


def hourly_volume_stream(spark: SparkSession, data_dir: str, run_folder: str | None = None) -> DataFrame:
    base = run_folder or run_dir(spark, "hourly_volume_stream")
    s = src.read_log_stream(spark, src.table_path(data_dir, "change_log"))
    stream.hourly_volume_stream(s, f"{base}/windows", f"{base}/checkpoint")
    return stream.read_versioned(spark, f"{base}/windows")


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.late_message_report(log_table(spark, data_dir, "change_log"))


def partition_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.partition_offset_ranges(_all_logs(spark, data_dir))


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.hot_keys(log_table(spark, data_dir, "change_log"))


def replay_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.replay_window_counts(table(spark, data_dir, "replay_requests"), _all_logs(spark, data_dir))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_messages(log_table(spark, data_dir, "change_log"), topic="input-events")


def replay_from_time(spark: SparkSession, data_dir: str) -> DataFrame:
    log = log_table(spark, data_dir, "change_log")
    r = src.replay_from_time(log, src.parse_start_time(START_TIME))
    return r.select(*KEYS, utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def start_offsets_for_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.start_offsets_for_time(log_table(spark, data_dir, "change_log"), src.parse_start_time(START_TIME))


def dedupe_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the de-duplicated log and return it."""
    return _written(spark, src.dedupe_redelivered(log_table(spark, data_dir, "change_log")), "dedupe_redelivered")


def write_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    m = src.message_texts(log_table(spark, data_dir, "change_log")).select(
        F.lit(jobs.VALID_TOPIC).alias("topic"), "key", "value")
    return _written(spark, m, "write_messages", "topic").select("topic", "key", "value")


def write_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    r = fail.render_failures(fail.failure_rows(strict(spark, data_dir)))
    out = r.select(F.lit(jobs.INVALID_TOPIC).alias("topic"), F.lit(None).cast("string").alias("key"), "value")
    return _written(spark, out, "write_dead_letters", "topic").select("topic", "key", "value")


def extract_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.extract_values(src.message_texts(log_table(spark, data_dir, "change_log")))


def key_by_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.key_by_uuid(src.message_texts(log_table(spark, data_dir, "change_log")))


# ---------------------------------------------------------------- text topic

def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_table(spark, data_dir, "text_log").select(utf8_text("value").alias("value"))


def filter_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.filter_contains(_texts(spark, data_dir), TEXT_NEEDLE)


def filter_contains_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.filter_contains_ignore_case(_texts(spark, data_dir), TEXT_NEEDLE)


def key_by_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.key_by_constant(_texts(spark, data_dir), TEXT_KEY)


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.country_counts(log_table(spark, data_dir, "text_log"))


def route_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.route_by_rules(_texts(spark, data_dir), table(spark, data_dir, "route_rules"))


def route_by_rules_stream(spark: SparkSession, data_dir: str, run_folder: str | None = None) -> DataFrame:
    base = run_folder or run_dir(spark, "route_by_rules_stream")
    s = src.read_log_stream(spark, src.table_path(data_dir, "text_log"))
    stream.route_by_rules_stream(s, table(spark, data_dir, "route_rules"), f"{base}/out", f"{base}/checkpoint")
    return spark.read.schema(f"rule_id bigint, {PUBLISHED}").parquet(f"{base}/out")


def filter_and_rekey(spark: SparkSession, data_dir: str, run_folder: str | None = None) -> DataFrame:
    """Publish kept text messages to their topic folder and audit every value, in one read.

    The job checkpoints, so a restart resumes after the last committed input.
    Returns what was published.
    """
    base = run_folder or run_dir(spark, "filter_and_rekey")
    s = src.read_log_stream(spark, src.table_path(data_dir, "text_log"))
    stream.filter_and_rekey_with_audit(s, f"{base}/out", f"{base}/checkpoint", TEXT_NEEDLE, TEXT_KEY, TEXT_OUTPUT_TOPIC)
    published = spark.read.schema("key string, value string, output string").parquet(f"{base}/out")
    return published.filter(F.col("output") == TEXT_OUTPUT_TOPIC).select("key", "value")


def filter_and_rekey_stream(spark: SparkSession, data_dir: str, run_folder: str | None = None) -> DataFrame:
    base = run_folder or run_dir(spark, "filter_and_rekey_stream")
    s = src.read_log_stream(spark, src.table_path(data_dir, "text_log"))
    stream.filter_and_rekey_stream(s, f"{base}/out", f"{base}/checkpoint", TEXT_NEEDLE, TEXT_KEY, TEXT_OUTPUT_TOPIC)
    return spark.read.parquet(f"{base}/out/topic={TEXT_OUTPUT_TOPIC}")


# ---------------------------------------------------------------- jobs

def validate_and_route(spark: SparkSession, data_dir: str, run_folder: str | None = None) -> DataFrame:
    """Run the validate-and-route job over the whole input topic; return what it published."""
    base = run_folder or run_dir(spark, "validate_and_route")
    s = src.read_log_stream(spark, src.table_path(data_dir, "change_log"))
    stream.validate_and_route_stream(s, f"{base}/out", f"{base}/checkpoint",
                                     partitions=_spread(spark))
    return spark.read.schema(PUBLISHED).parquet(f"{base}/out")


def validate_and_route_stream(spark: SparkSession, data_dir: str, run_folder: str | None = None) -> DataFrame:
    return validate_and_route(spark, data_dir, run_folder)


def validate_and_route_from_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the input topic from the start time, then validate and route."""
    routed = jobs.validate_and_route_from_time(log_table(spark, data_dir, "change_log", spread=True), START_TIME)
    return _written(spark, routed, "validate_and_route_from_time", "topic").select("topic", "key", "value")


def salvage_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rejected change events that lenient decoding can read; publish them and dead-letter the rest."""
    routed = jobs.salvage_rejected(strict(spark, data_dir))
    return _written(spark, routed, "salvage_rejected_messages", "topic").select(*KEYS, "topic", "key", "value")


def run_replay_requests(spark: SparkSession, data_dir: str, run_folder: str | None = None) -> DataFrame:
    """Run every replay request as its own stream; return what all of them published."""
    logs = {"input-events": "change_log", "test-events": "text_log", "error-events": "dead_letters"}
    return replays.replay_stored_logs(
        spark, table(spark, data_dir, "replay_requests"), {t: src.table_path(data_dir, n) for t, n in logs.items()},
        run_folder or run_dir(spark, "run_replay_requests"), partitions=_spread(spark))


def lenient_ingest(spark: SparkSession, data_dir: str, run_folder: str | None = None) -> DataFrame:
    """Land leniently decoded events as a flat table with audit lines beside it, in one read.

    The job checkpoints, so a restart resumes after the last committed input.
    Returns the landed table.
    """
    base = run_folder or run_dir(spark, "lenient_ingest")
    s = src.read_log_stream(spark, src.table_path(data_dir, "change_log"))
    stream.lenient_ingest_with_audit(s, f"{base}/out", f"{base}/checkpoint", partitions=_spread(spark))
    schema = StructType([StructField(n, SPARK_TYPES[kind]) for n, kind in LENIENT_RECORD_COLUMNS]).add("output", "string")
    return spark.read.schema(schema).parquet(f"{base}/out").filter("output = 'table'").select(*dec.LENIENT_NAMES)


def lenient_ingest_stream(spark: SparkSession, data_dir: str, run_folder: str | None = None) -> DataFrame:
    base = run_folder or run_dir(spark, "lenient_ingest_stream")
    s = src.read_log_stream(spark, src.table_path(data_dir, "change_log"))
    stream.lenient_ingest_stream(s, f"{base}/table", f"{base}/checkpoint",
                                 partitions=_spread(spark))
    return spark.read.parquet(f"{base}/table")


def run_transform(spark: SparkSession, data_dir: str, run_folder: str | None = None) -> DataFrame:
    """Run a transform (key and value as text) between the input topic and a folder sink."""
    base = run_folder or run_dir(spark, "run_transform")
    s = src.read_log_stream(spark, src.table_path(data_dir, "change_log"))
    jobs.run_transform(s, src.message_texts, f"{base}/out", f"{base}/checkpoint", duration_s=-1)
    return spark.read.parquet(f"{base}/out")

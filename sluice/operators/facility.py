"""Facility state from change events: latest state, snapshot merge, history, exposure.

A facility event is a strictly valid change event with a payload, a non-empty
FacilityID and a replayId, counted once per broker record.  A facility's
events are ordered by replayId, then record timestamp, partition and offset;
the last one is its latest, and the facility is deleted when that event's
changeType is exactly ``DELETE``.

Per-facility results are aggregates (``max_by`` with map-side partial
aggregation), so a facility that holds a large share of all events does not
concentrate work in one task.  Sequences of events per facility use the
range-chunked ``ordered_scan``.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.text import strip_space
from sluice.operators.decode import parse_amount_exact, parse_date
from sluice.operators.sequence import ordered_scan
from sluice.schemas import PAYLOAD_FIELDS, snake_case

ORDER = ["replayId", "timestamp", "partition", "offset"]
BROKER_KEY = ["topic", "partition", "offset"]


def order_key() -> Column:
    return F.struct(*[F.col(c) for c in ORDER])


def is_facility_event() -> Column:
    """Whether a strictly decoded row is an event of a facility."""
    return F.coalesce(F.col("error").isNull() & F.col("has_payload") & F.col("FacilityID").isNotNull() & (F.col("FacilityID") != "")
                      & F.col("replayId").isNotNull(), F.lit(False))


def facility_rows(decoded: DataFrame, *header: str) -> DataFrame:
    """Facility events as they were read, re-deliveries included: valid, with payload, FacilityID and replayId.

    ``header`` names further columns to carry along.
    """
    return decoded.filter(is_facility_event()).select(*BROKER_KEY, "timestamp", *PAYLOAD_FIELDS, "replayId", "changeType", *header)


def facility_events(decoded: DataFrame) -> DataFrame:
    """Facility events, each broker record once."""
    return facility_rows(decoded).dropDuplicates(BROKER_KEY)


def latest_facility_state(rows: DataFrame, fields: tuple[str, ...] = PAYLOAD_FIELDS) -> DataFrame:
    """One row per facility: the given payload fields of its latest event, and whether that deleted it.

    A re-delivered event can't change the latest one, so ``rows`` may hold
    re-deliveries and are aggregated as they come.
    """
    fields = [n for n in fields if n != "FacilityID"]
    latest = F.max_by(F.struct(*[F.col(c) for c in (*fields, "replayId", "timestamp", "changeType")]), order_key())
    agg = rows.groupBy("FacilityID").agg(latest.alias("l"))
    cols = [F.col("FacilityID").alias("facility_id")]
    cols += [F.col(f"l.{n}").alias(snake_case(n)) for n in fields]
    cols += [F.col("l.replayId").alias("replay_id"), F.col("l.timestamp").alias("event_time"),
             F.col("l.changeType").alias("change_type"),
             F.coalesce(F.col("l.changeType") == "DELETE", F.lit(False)).alias("deleted")]
    return agg.select(*cols)


def facility_event_counts(rows: DataFrame) -> DataFrame:
    """``facility_id, n_events``: distinct broker records per facility, from their coordinates alone."""
    return (rows.select(F.col("FacilityID").alias("facility_id"), *BROKER_KEY).distinct()
            .groupBy("facility_id").agg(F.count(F.lit(1)).alias("n_events")))


def live_facilities(state: DataFrame) -> DataFrame:
    return state.filter(~F.col("deleted"))


SNAPSHOT_PAYLOAD = [snake_case(n) for n in PAYLOAD_FIELDS]


def merge_facility_snapshot(snapshot: DataFrame, state: DataFrame) -> DataFrame:
    """Upsert latest facility states into a snapshot table.

    A facility whose latest event is newer than its snapshot row (greater
    replayId) or that has no snapshot row takes the event: it is removed when
    deleted, else replaced by the event's payload with ``last_replay_id`` and
    ``updated_at`` from the event.  Other snapshot rows are unchanged, so a
    second merge with the same events changes nothing.  Both sides hold one
    row per facility; the join is a plain shuffle join on facility_id.
    """
    s = snapshot.alias("s")
    e = state.alias("e")
    j = s.join(e, F.col("s.facility_id") == F.col("e.facility_id"), "full_outer")
    takes_event = F.col("e.facility_id").isNotNull() & (
        F.col("s.facility_id").isNull() | (F.col("e.replay_id") > F.col("s.last_replay_id")))
    j = j.filter(~(takes_event & F.col("e.deleted")))
    cols = [F.coalesce(F.col("e.facility_id"), F.col("s.facility_id")).alias("facility_id")]
    cols += [F.when(takes_event, F.col(f"e.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
             for c in SNAPSHOT_PAYLOAD if c != "facility_id"]
    cols += [F.when(takes_event, F.col("e.replay_id")).otherwise(F.col("s.last_replay_id")).alias("last_replay_id"),
             F.when(takes_event, F.col("e.event_time")).otherwise(F.col("s.updated_at")).alias("updated_at")]
    return j.select(*cols)


def facility_state_as_of(snapshot: DataFrame, rows: DataFrame, as_of: datetime) -> DataFrame:
    """Facility state at ``as_of`` from the snapshot and events recorded up to then.

    Facilities whose latest event by then is a deletion are left out.
    """
    state = latest_facility_state(rows.filter(F.col("timestamp") <= F.lit(as_of)),
                                  ("Customer_ID", "Currency", "GrossAmt", "NetAmt", "GrossAmtGBP", "NetAmtGBP",
                                   "Status", "MaturityDate"))
    s = snapshot.alias("s")
    e = state.alias("e")
    j = s.join(e, F.col("s.facility_id") == F.col("e.facility_id"), "full_outer")
    j = j.filter(~F.coalesce(F.col("e.deleted"), F.lit(False)))
    takes_event = F.col("e.facility_id").isNotNull() & (
        F.col("s.facility_id").isNull() | (F.col("e.replay_id") > F.col("s.last_replay_id")))
    fields = ["customer_id", "currency", "gross_amt", "net_amt", "gross_amt_gbp", "net_amt_gbp",
              "status", "maturity_date"]
    cols = [F.coalesce(F.col("e.facility_id"), F.col("s.facility_id")).alias("facility_id")]
    cols += [F.when(takes_event, F.col(f"e.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in fields]
    cols += [F.when(takes_event, F.col("e.replay_id")).otherwise(F.col("s.last_replay_id")).alias("last_replay_id"),
             F.when(takes_event, F.col("e.event_time")).otherwise(F.col("s.updated_at")).alias("updated_at")]
    return j.select(*cols)


def facility_history(events: DataFrame) -> DataFrame:
    """One row per facility event with version number and validity interval."""
    scanned = ordered_scan(events.select("FacilityID", *ORDER, "Status", "GrossAmt", "Currency"),
                           group=["FacilityID"], order=ORDER, lead=["timestamp"])
    return scanned.select(
        F.col("FacilityID").alias("facility_id"),
        F.col("seq").cast("int").alias("version"),
        F.col("replayId").alias("replay_id"),
        F.col("timestamp").alias("valid_from"),
        F.col("next_timestamp").alias("valid_to"),
        F.col("next_timestamp").isNull().alias("is_current"),
        F.col("Status").alias("status"),
        F.col("GrossAmt").alias("gross_amt"),
        F.col("Currency").alias("currency"),
    )


def status_transitions(events: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive events of a facility."""
    scanned = ordered_scan(events.select("FacilityID", *ORDER, "Status"),
                           group=["FacilityID"], order=ORDER, lag=["Status"])
    moved = scanned.filter((F.col("seq") > 1) & ~F.col("prev_Status").eqNullSafe(F.col("Status")))
    return (moved.groupBy(F.col("prev_Status").alias("from_status"), F.col("Status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("n")))


def orphan_events(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Facilities with events but no snapshot row.

    Events are first reduced to one row per facility (partial aggregation), so
    the anti-join compares two tables of facility size.
    """
    per = events.groupBy("FacilityID").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("timestamp").alias("first_event_time"),
        F.min_by(F.col("changeType"), order_key()).alias("first_change_type"))
    known = snapshot.select(F.col("facility_id").alias("FacilityID"))
    return per.join(known, "FacilityID", "left_anti").select(
        F.col("FacilityID").alias("facility_id"), "n_events", "first_event_time", "first_change_type")


def snapshot_drift(snapshot: DataFrame, state: DataFrame) -> DataFrame:
    """Per facility and payload field, where the snapshot differs from the latest live event."""
    e = live_facilities(state).alias("e")
    s = snapshot.alias("s")
    j = s.join(e, F.col("s.facility_id") == F.col("e.facility_id"))
    pairs = [F.struct(F.lit(n).alias("field"), F.col(f"s.{snake_case(n)}").alias("snapshot_value"),
                      (F.col("e.facility_id") if n == "FacilityID" else F.col(f"e.{snake_case(n)}"))
                      .alias("event_value"))
             for n in PAYLOAD_FIELDS]
    exploded = j.select(F.col("s.facility_id").alias("facility_id"), F.inline(F.array(*pairs)))
    return exploded.filter(~F.col("snapshot_value").eqNullSafe(F.col("event_value")))


def normalised_currency(c: Column) -> Column:
    """Trimmed and in capitals; null if nothing is left."""
    return F.nullif(F.upper(strip_space(c)), F.lit(""))


def exposure_by_currency(state: DataFrame) -> DataFrame:
    """Total gross sterling exposure per currency over live facilities."""
    live = live_facilities(state).select(normalised_currency(F.col("currency")).alias("currency"),
                                         parse_amount_exact(F.col("gross_amt_gbp")).alias("amt"))
    return live.groupBy("currency").agg(
        F.count(F.lit(1)).alias("n_facilities"),
        F.coalesce(F.sum("amt"), F.lit(0)).cast("decimal(38,2)").alias("gross_amt_gbp_total"),
        F.count(F.when(F.col("amt").isNull(), F.lit(1))).alias("n_unparsed"))


def top_customers_by_exposure(state: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest net sterling exposure over live facilities.

    The ranking is a top-k (per-partition top k, then a merge), not a global sort.
    """
    live = live_facilities(state).filter(F.col("customer_id").isNotNull() & (F.col("customer_id") != ""))
    per = live.groupBy("customer_id").agg(
        F.coalesce(F.sum(parse_amount_exact(F.col("net_amt_gbp"))), F.lit(0)).cast("decimal(38,2)")
        .alias("net_amt_gbp_total"),
        F.count(F.lit(1)).alias("n_facilities"))
    top = per.orderBy(F.col("net_amt_gbp_total").desc(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("net_amt_gbp_total").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id",
                      "net_amt_gbp_total", "n_facilities")


def maturity_profile(state: DataFrame) -> DataFrame:
    """Live facilities and their gross sterling exposure per maturity year."""
    live = live_facilities(state).select(F.year(parse_date(F.col("maturity_date"))).alias("maturity_year"),
                                         parse_amount_exact(F.col("gross_amt_gbp")).alias("amt"))
    return live.groupBy("maturity_year").agg(
        F.count(F.lit(1)).alias("n_facilities"),
        F.coalesce(F.sum("amt"), F.lit(0)).cast("decimal(38,2)").alias("gross_amt_gbp_total"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """An instant truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def facility_daily_activity(events: DataFrame) -> DataFrame:
    """Events per facility and UTC day, distinct statuses and the day's greatest replayId."""
    return events.groupBy(F.col("FacilityID").alias("facility_id"), utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct(F.col("Status")).alias("n_status_values"),
        F.max("replayId").alias("last_replay_id"))


def facility_field_changes(events: DataFrame) -> DataFrame:
    """Audit trail: each payload field whose value changed between consecutive events of a facility.

    One row per (event, changed field) with the previous and the new text;
    the first event of a facility sets values and is not listed.  Null and
    text differ; two nulls agree.
    """
    fields = [n for n in PAYLOAD_FIELDS if n != "FacilityID"]
    scanned = ordered_scan(events.select("FacilityID", *ORDER, *fields),
                           group=["FacilityID"], order=ORDER, lag=fields)
    pairs = [F.struct(F.lit(n).alias("field"), F.col(f"prev_{n}").alias("old_value"), F.col(n).alias("new_value"))
             for n in fields]
    later = scanned.filter(F.col("seq") > 1).select(
        F.col("FacilityID").alias("facility_id"), F.col("replayId").alias("replay_id"),
        F.col("timestamp").alias("event_time"), F.inline(F.array(*pairs)))
    return later.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def change_header_accuracy(events: DataFrame) -> DataFrame:
    """Per payload field: how often headers list it, and how often it changed since the facility's previous event.

    ``events`` are facility events with ``has_header`` and ``changeFields``.
    Events without a header are only compared with.
    """
    scanned = ordered_scan(events.select("FacilityID", *ORDER, "has_header", "changeFields",
                                         *[F.col(n).alias(f"now_{n}") for n in PAYLOAD_FIELDS]),
                           group=["FacilityID"], order=ORDER, lag=[f"now_{n}" for n in PAYLOAD_FIELDS])
    compared = scanned.filter((F.col("seq") > 1) & F.col("has_header"))
    aggs = [F.count(F.lit(1)).alias("n_compared")]
    for n in PAYLOAD_FIELDS:
        listed = F.coalesce(F.array_contains("changeFields", n), F.lit(False))
        changed = ~F.col(f"now_{n}").eqNullSafe(F.col(f"prev_now_{n}"))
        aggs.append(F.struct(F.lit(n).alias("field"), F.count_if(listed & changed).alias("n_listed_changed"),
                             F.count_if(listed & ~changed).alias("n_listed_unchanged"),
                             F.count_if(~listed & changed).alias("n_unlisted_changed")).alias(n))
    return compared.agg(*aggs).select("n_compared", F.inline(F.array(*PAYLOAD_FIELDS))).select(
        "field", "n_compared", "n_listed_changed", "n_listed_unchanged", "n_unlisted_changed")


def daily_exposure(snapshot: DataFrame, rows: DataFrame, first: date, last: date, known_from: str = "timestamp") -> DataFrame:
    """Gross sterling exposure per currency at the end of every UTC day from ``first`` to ``last``.

    An event counts from the day of its ``known_from`` time on; none may be older than ``first``.

    A facility's state only changes on days with events, so every state adds
    its amount on the day it begins and takes it away on the day the next one
    begins.  Running sums of these differences give all days; no facility is
    repeated for each day.
    """
    opening = F.lit(first) - F.expr("interval 1 day")
    per_day = rows.groupBy(F.col("FacilityID").alias("facility_id"), utc_day(F.col(known_from)).alias("day")).agg(
        F.max(F.struct(*ORDER, "Currency", "GrossAmtGBP", "changeType")).alias("e"))
    by_day = Window.partitionBy("facility_id").orderBy("day")
    latest = per_day.select("facility_id", "day", F.max("e").over(by_day).alias("e"))
    s = snapshot.select("facility_id", F.col("currency").alias("s_currency"), F.col("gross_amt_gbp").alias("s_amount"),
                        "last_replay_id")
    takes_event = F.col("last_replay_id").isNull() | (F.col("e.replayId") > F.col("last_replay_id"))
    changed = latest.join(s, "facility_id", "left").select(
        "facility_id", "day", F.when(takes_event, F.col("e.Currency")).otherwise(F.col("s_currency")).alias("currency"),
        F.when(takes_event, F.col("e.GrossAmtGBP")).otherwise(F.col("s_amount")).alias("amount"),
        (~F.coalesce(F.col("e.changeType") == "DELETE", F.lit(False))).alias("live"))
    states = changed.unionByName(s.select("facility_id", opening.cast("date").alias("day"), F.col("s_currency").alias("currency"),
                                          F.col("s_amount").alias("amount"), F.lit(True).alias("live")))
    states = states.select("*", F.lead("day").over(by_day).alias("until")).filter("live").select(
        "day", "until", normalised_currency(F.col("currency")).alias("currency"),
        parse_amount_exact(F.col("amount")).alias("amount"))
    ends = F.explode(F.array(F.struct(F.col("day"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign"))))
    steps = (states.select("currency", "amount", ends.alias("end")).filter("end.day is not null")
             .groupBy("currency", F.greatest("end.day", F.lit(first)).alias("day")).agg(
                 F.sum("end.sign").alias("n"), F.sum(F.when(F.col("amount").isNull(), F.col("end.sign")).otherwise(0)).alias("u"),
                 F.sum(F.when(F.col("end.sign") > 0, F.col("amount")).otherwise(-F.col("amount"))).alias("t")))
    order = Window.partitionBy("currency").orderBy("day")
    totals = steps.select("currency", "day", F.sum("n").over(order).alias("n_facilities"),
                          F.coalesce(F.sum("t").over(order), F.lit(0)).cast("decimal(38,2)").alias("gross_amt_gbp_total"),
                          F.sum("u").over(order).alias("n_unparsed"),
                          F.coalesce(F.date_sub(F.lead("day").over(order), 1), F.lit(last)).alias("upto"))
    return totals.filter("n_facilities > 0").select(
        F.explode(F.sequence("day", "upto")).alias("day"), "currency", "n_facilities", "gross_amt_gbp_total", "n_unparsed")

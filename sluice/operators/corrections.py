"""Checks and repairs of change events by what came before them for the same facility.

Where the facility snapshot takes part, its row stands among a facility's
events: after those with a replayId up to its own, before all others.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.canonical import canonical_json
from sluice.operators.decode import RECORD_NAMES
from sluice.operators.facility import BROKER_KEY, ORDER, daily_exposure, facility_rows, is_facility_event
from sluice.operators.sequence import ordered_scan
from sluice.schemas import PAYLOAD_FIELDS, STRICT_FLAGS, snake_case

RECORD = (*RECORD_NAMES, *STRICT_FLAGS)
PLACE = ["replayId", "from_snapshot", "timestamp", "partition", "offset"]
GREATEST_REPLAY_ID = 2**31 - 1


def with_snapshot(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """``events`` and the snapshot's rows as events without header, told apart by ``from_snapshot``."""
    rows = snapshot.select(*[F.col(snake_case(n)).alias(n) for n in PAYLOAD_FIELDS], F.col("last_replay_id").alias("replayId"),
                           F.lit(True).alias("has_payload"), F.lit(False).alias("has_header"), F.lit(True).alias("has_event"),
                           F.lit(True).alias("from_snapshot"))
    return events.withColumn("from_snapshot", F.lit(False)).unionByName(rows, allowMissingColumns=True)


def lifecycle_breaks(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Events newer than the snapshot that can't follow the facility's state: creations of what exists, changes of what doesn't."""
    known = snapshot.select(F.col("facility_id").alias("FacilityID"), "last_replay_id")
    newer = events.select("FacilityID", *ORDER, "changeType").join(known, "FacilityID", "left").filter(
        "last_replay_id is null or replayId > last_replay_id")
    placed = ordered_scan(newer, ["FacilityID"], ORDER, lag=["changeType"])
    existed = F.when(F.col("seq") == 1, F.col("last_replay_id").isNotNull()).otherwise(
        ~F.col("prev_changeType").eqNullSafe(F.lit("DELETE")))
    breaks = F.when(existed, F.col("changeType").isin("CREATE", "UNDELETE")).otherwise(
        F.col("changeType").isin("UPDATE", "GAP_UPDATE", "DELETE"))
    return placed.filter(breaks).select(
        "partition", "offset", F.col("FacilityID").alias("facility_id"), F.col("replayId").alias("replay_id"),
        F.col("changeType").alias("change_type"), existed.alias("existed"), F.col("prev_changeType").alias("previous_change_type"))


def republish_in_order(decoded: DataFrame, partitions: int = 32) -> DataFrame:
    """Facility events under their facility's id, numbered within output partitions in the order of each facility's history.

    A facility's events share one of ``partitions`` output partitions.  The
    numbering is a scan in chunks, so a busy facility doesn't load one task.
    """
    events = facility_rows(decoded.withColumn("canonical", canonical_json()), "canonical").dropDuplicates(BROKER_KEY)
    keyed = events.select(F.pmod(F.xxhash64("FacilityID"), F.lit(partitions)).cast("int").alias("target"), "FacilityID", *ORDER, "canonical")
    placed = ordered_scan(keyed, ["target"], ["FacilityID", *ORDER])
    return placed.select(F.col("target").alias("partition"), (F.col("seq") - 1).cast("long").alias("offset"), F.col("FacilityID").alias("key"),
                         F.col("canonical").alias("value"), F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))


def revert_bad_load(decoded: DataFrame, snapshot: DataFrame, commit_user: str) -> DataFrame:
    """One message for each facility whose last event came from ``commit_user``, restoring its last state from anyone else.

    A facility without such a state is deleted.  Re-deliveries change nothing.
    """
    rest = [n for n in RECORD if n not in (*PAYLOAD_FIELDS, "replayId", "changeType")]
    rows = with_snapshot(facility_rows(decoded, *rest), snapshot)
    bad, place = F.col("commitUser").eqNullSafe(F.lit(commit_user)), F.struct(*PLACE)
    per = rows.groupBy(F.col("FacilityID").alias("facility_id")).agg(
        F.max_by(F.struct(bad.alias("bad"), "replayId"), place).alias("last"),
        F.max_by(F.struct(*RECORD), F.when(~bad, place)).alias("good")).filter("last.bad")
    gone = F.col("good").isNull()
    new = {"replayId": F.least(F.col("last.replayId").cast("long") + 1, F.lit(GREATEST_REPLAY_ID)).cast("int"),
           "FacilityID": F.col("facility_id"),
           "changeType": F.when(gone, "DELETE").otherwise(F.col("good.changeType"))}
    new |= {flag: gone | F.col(f"good.{flag}") for flag in STRICT_FLAGS}
    messages = per.select("facility_id", *[new.get(n, F.col(f"good.{n}")).alias(n) for n in RECORD])
    return messages.select("facility_id", F.expr("uuid()").alias("key"), canonical_json().alias("value"))


def complete_sparse_events(decoded: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Decoded records, each once, with ``n_filled``: null payload fields of facility events take their last earlier value."""
    # split first: copies of a record agree, and each row is then shuffled for one side only
    events, others = (decoded.filter(side).dropDuplicates(BROKER_KEY) for side in (is_facility_event(), ~is_facility_event()))
    events = with_snapshot(events, snapshot)
    placed = ordered_scan(events, ["FacilityID"], PLACE, latest=list(PAYLOAD_FIELDS)).filter("not from_snapshot")
    filled = [(F.col(n).isNull() & F.col(f"latest_{n}").isNotNull()).cast("int") for n in PAYLOAD_FIELDS]
    values = {n: F.coalesce(n, f"latest_{n}").alias(n) for n in PAYLOAD_FIELDS}
    completed = placed.select(*[values.get(c, F.col(c)) for c in decoded.columns], sum(filled[1:], filled[0]).alias("n_filled"))
    return completed.unionByName(others.withColumn("n_filled", F.lit(0)))


def exposure_restatements(decoded: DataFrame, snapshot: DataFrame, first: date, last: date) -> DataFrame:
    """Each day-end exposure as first reported, from the events that had arrived by then, beside the final one.

    A record arrives at the greatest time stamped on it or on any record before it in its partition.
    """
    log = decoded.select(*BROKER_KEY, "timestamp", is_facility_event().alias("event"), "FacilityID", "replayId", "Currency", "GrossAmtGBP",
                         "changeType").dropDuplicates(BROKER_KEY)
    placed = ordered_scan(log, ["topic", "partition"], ["offset"], running_max="timestamp").filter("event")
    events = placed.withColumn("arrived", F.greatest("timestamp", "prior_max"))
    sides = []
    for side, known_from in (("reported", "arrived"), ("final", "timestamp")):
        day = daily_exposure(snapshot, events, first, last, known_from)
        sides.append(day.select("day", "currency", F.col("n_facilities").alias(f"{side}_facilities"),
                                F.col("gross_amt_gbp_total").alias(f"{side}_total")))
    both = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy("day", "currency").agg(
        *[F.coalesce(F.max(f"{s}_facilities"), F.lit(0)).cast("long").alias(f"{s}_facilities") for s in ("reported", "final")],
        *[F.coalesce(F.max(f"{s}_total"), F.lit(0)).cast("decimal(38,2)").alias(f"{s}_total") for s in ("reported", "final")])
    return both.select("*", (F.col("final_total") - F.col("reported_total")).cast("decimal(38,2)").alias("restated_by"))

"""Checks and repairs of change events against plain Python over the decoded log."""

import json
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from sluice.operators.corrections import revert_bad_load
from sluice.operators.decode import RECORD_NAMES
from sluice.plans import catalog
from sluice.schemas import PAYLOAD_FIELDS, snake_case


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def log(spark, folder):
    """Every record of the change log once, decoded."""
    return {(r.partition, r.offset): r for r in catalog.strict(spark, folder).collect()}


@pytest.fixture(scope="module")
def snapshot(spark, folder):
    return {r.facility_id: r for r in spark.read.parquet(f"{folder}/facility_snapshot.parquet").collect()}


@pytest.fixture(scope="module")
def history(log):
    """The events of each facility in order."""
    out = defaultdict(list)
    for r in log.values():
        if r.error is None and r.has_payload and r.FacilityID and r.replayId is not None:
            out[r.FacilityID].append(r)
    return {f: sorted(e, key=lambda r: (r.replayId, r.timestamp, r.partition, r.offset)) for f, e in out.items()}


def test_lifecycle_breaks(spark, folder, history, snapshot):
    wanted = set()
    for facility, events in history.items():
        exists, before = facility in snapshot, None
        for e in events:
            if facility in snapshot and e.replayId <= snapshot[facility].last_replay_id:
                continue
            if e.changeType in (("CREATE", "UNDELETE") if exists else ("UPDATE", "GAP_UPDATE", "DELETE")):
                wanted.add((e.partition, e.offset, facility, e.replayId, e.changeType, exists, before))
            exists, before = e.changeType != "DELETE", e.changeType
    got = [tuple(r) for r in catalog.lifecycle_breaks(spark, folder).collect()]
    assert len(got) == len(wanted) > 0 and set(got) == wanted


def test_republished_events_stay_in_order(spark, folder, history):
    rows = catalog.republish_in_order(spark, folder).collect()
    canonical = {(r.partition, r.offset): r.value for r in catalog.encode_canonical(spark, folder).collect()}
    offsets, places = defaultdict(list), defaultdict(list)
    for r in rows:
        offsets[r.partition].append(r.offset)
        places[r.key].append((r.partition, r.offset, r.source_partition, r.source_offset))
        assert r.value == canonical[r.source_partition, r.source_offset]
    assert all(sorted(o) == list(range(len(o))) for o in offsets.values()) and len(offsets) > 1
    assert {k: [p[2:] for p in sorted(v)] for k, v in places.items()} == {
        f: [(e.partition, e.offset) for e in events] for f, events in history.items()}
    assert all(len({p[0] for p in v}) == 1 for v in places.values())


def payload_of(row):
    """The 22 fields of a snapshot row."""
    return {n: row[snake_case(n)] for n in PAYLOAD_FIELDS}


def with_snapshot(events, row):
    """A facility's events as payloads, in order, with the snapshot's in its place."""
    out = [(e.replayId, False, e, {n: e[n] for n in PAYLOAD_FIELDS}) for e in events]
    if row:
        at = sum(e.replayId <= row.last_replay_id for e in events)
        out.insert(at, (row.last_replay_id, True, None, payload_of(row)))
    return out


def test_a_bad_load_is_reverted(spark, folder, history, snapshot):
    canonical = {(r.partition, r.offset): json.loads(r.value) for r in catalog.encode_canonical(spark, folder).collect()}
    wanted = {}
    for facility, events in history.items():
        rows = with_snapshot(events, snapshot.get(facility))
        bad = [e is not None and e.commitUser == catalog.LOADER for _, _, e, _ in rows]
        if not bad[-1]:
            continue
        good = [r for r, b in zip(rows, bad) if not b]
        new = {"replayId": min(rows[-1][0] + 1, 2**31 - 1)}
        if good and good[-1][2]:
            value = json.loads(json.dumps(canonical[good[-1][2].partition, good[-1][2].offset]))
            value["data"]["event"] = new
        else:
            header = None if good else {k: "DELETE" if k == "changeType" else None for k in RECORD_NAMES[23:33]}
            payload = good[-1][3] if good else {n: facility if n == "FacilityID" else None for n in PAYLOAD_FIELDS}
            value = {"data": {"schema": None, "payload": {**payload, "ChangeEventHeader": header}, "event": new}, "channel": None}
        wanted[facility] = value
    got = catalog.revert_bad_load(spark, folder).collect()
    assert {r.facility_id: json.loads(r.value) for r in got} == wanted and len(got) == len(wanted)
    assert all(len(r.key) == 36 for r in got)


def test_a_reverted_load_needs_no_further_messages(spark, sf001):
    """The messages, read back as later records, leave nothing to revert."""
    from pyspark.sql import functions as F

    from sluice.operators.decode import decode_strict
    decoded, snapshot = catalog.strict(spark, sf001), catalog.table(spark, sf001, "facility_snapshot")
    messages = revert_bad_load(decoded, snapshot, catalog.LOADER)
    later = decode_strict(messages.select(
        F.lit("input-events").alias("topic"), F.lit(99).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.lit("2026-05-01").cast("timestamp").alias("timestamp"), F.col("value").alias("original")))
    assert messages.count() > 0
    assert revert_bad_load(decoded.unionByName(later), snapshot, catalog.LOADER).count() == 0


def test_sparse_events_are_completed(spark, folder, log, history, snapshot):
    filled = {}
    for facility, events in history.items():
        known = {}
        for _, _, event, payload in with_snapshot(events, snapshot.get(facility)):
            if event:
                new = {n: known.get(n) if v is None else v for n, v in payload.items()}
                filled[event.partition, event.offset] = new, sum(new[n] != v for n, v in payload.items())
            known |= {n: v for n, v in payload.items() if v is not None}
    rows = catalog.complete_sparse_events(spark, folder).collect()
    assert len(rows) == len(log) and sum(r.n_filled for r in rows) > 0
    for r in rows:
        record = log[r.partition, r.offset]
        assert r.topic == ("output-events" if record.error is None else "error-events") and (r.key is None) == (record.error is not None)
        new, n = filled.get((r.partition, r.offset), (None, 0))
        assert r.n_filled == n
        if new:
            payload = json.loads(r.value)["data"]["payload"]
            assert {k: payload[k] for k in PAYLOAD_FIELDS} == new


def exposure(events, snapshot):
    """Facilities and their exact total by currency, from each facility's events in order."""
    out = defaultdict(lambda: (0, Decimal(0)))
    for facility in events.keys() | snapshot.keys():
        last, row = (events.get(facility) or [None])[-1], snapshot.get(facility)
        if not (last or row) or last and last.changeType == "DELETE":
            continue
        newer = last and (row is None or last.replayId > row.last_replay_id)
        currency, amount = (last.Currency, last.GrossAmtGBP) if newer else (row.currency, row.gross_amt_gbp)
        currency, amount = (currency or "").strip().upper() or None, (amount or "").strip()
        n, total = out[currency]
        out[currency] = n + 1, total + Decimal(amount if re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", amount) else 0)
    return out


def test_exposure_restatements(spark, folder, log, history, snapshot):
    rows = {(r.day, r.currency): r for r in catalog.exposure_restatements(spark, folder).collect()}
    arrived, greatest = {}, {}
    for place in sorted(log):
        arrived[place] = greatest[place[0]] = max(log[place].timestamp, greatest.get(place[0], log[place].timestamp))
    days = sorted({day for day, _ in rows})
    for day in days[::5]:
        sides = []
        for time_of in (lambda e: arrived[e.partition, e.offset], lambda e: e.timestamp):
            sides.append(exposure({f: [e for e in events if time_of(e).date() <= day] for f, events in history.items()}, snapshot))
        for currency in sides[0].keys() | sides[1].keys():
            r, (reported, final) = rows[day, currency], (s[currency] for s in sides)
            assert (r.reported_facilities, r.reported_total, r.final_facilities, r.final_total) == (*reported, *final)
            assert r.restated_by == final[1] - reported[1]
    assert any(r.restated_by for r in rows.values())

"""Facility-state queries against brute-force Python over the decoded events."""

from collections import Counter, defaultdict
from decimal import Decimal
import re

import pytest

from sluice.plans import catalog
from sluice.schemas import PAYLOAD_FIELDS, snake_case


@pytest.fixture(scope="module", params=["sf001", "odd"])
def world(request, spark):
    data_dir = request.getfixturevalue(request.param)
    d = catalog.strict(spark, data_dir).filter("error is null").collect()
    seen, events = set(), defaultdict(list)
    for r in d:
        if not (r.has_payload and r.FacilityID and r.replayId is not None):
            continue
        k = (r.topic, r.partition, r.offset)
        if k in seen:
            continue
        seen.add(k)
        events[r.FacilityID].append(r)
    for evs in events.values():
        evs.sort(key=lambda r: (r.replayId, r.timestamp, r.partition, r.offset))
    snapshot = {r.facility_id: r for r in spark.read.parquet(f"{data_dir}/facility_snapshot.parquet").collect()}
    return data_dir, events, snapshot


def test_latest_state(spark, world):
    data_dir, events, _ = world
    got = {r.facility_id: r for r in catalog.latest_facility_state(spark, data_dir).collect()}
    assert set(got) == set(events)
    for f, evs in events.items():
        last, r = evs[-1], got[f]
        for n in PAYLOAD_FIELDS:
            assert getattr(r, snake_case(n)) == getattr(last, n)
        assert (r.replay_id, r.event_time, r.change_type) == (last.replayId, last.timestamp, last.changeType)
        assert r.deleted == (last.changeType == "DELETE")
        assert r.n_events == len(evs)


def test_history_and_transitions(spark, world):
    data_dir, events, _ = world
    hist = {(r.facility_id, r.version): r for r in catalog.facility_history(spark, data_dir).collect()}
    assert len(hist) == sum(len(v) for v in events.values())
    trans = Counter()
    for f, evs in events.items():
        for i, e in enumerate(evs):
            h = hist[(f, i + 1)]
            assert h.valid_from == e.timestamp and h.replay_id == e.replayId
            assert h.valid_to == (evs[i + 1].timestamp if i + 1 < len(evs) else None)
            assert h.is_current == (i + 1 == len(evs))
            if i and evs[i - 1].Status != e.Status:
                trans[(evs[i - 1].Status, e.Status)] += 1
    got = Counter({(r.from_status, r.to_status): r.n for r in catalog.status_transitions(spark, data_dir).collect()})
    assert got == trans


def _amount(t):
    if t is None:
        return None
    s = t.strip()
    return Decimal(s) if re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", s) else None


def test_exposure_and_orphans(spark, world):
    data_dir, events, snapshot = world
    live = {f: evs[-1] for f, evs in events.items() if evs[-1].changeType != "DELETE"}
    expect = defaultdict(lambda: [0, Decimal(0), 0])
    for e in live.values():
        cur = e.Currency.strip().upper() if e.Currency else None
        a = _amount(e.GrossAmtGBP)
        expect[cur][0] += 1
        if a is None:
            expect[cur][2] += 1
        else:
            expect[cur][1] += a
    got = {r.currency: [r.n_facilities, r.gross_amt_gbp_total, r.n_unparsed]
           for r in catalog.exposure_by_currency(spark, data_dir).collect()}
    assert got == {k: v for k, v in expect.items()}
    orphans = {r.facility_id: r for r in catalog.orphan_events(spark, data_dir).collect()}
    assert set(orphans) == {f for f in events if f not in snapshot}
    for f, r in orphans.items():
        assert r.n_events == len(events[f]) and r.first_change_type == events[f][0].changeType


def test_merge_is_idempotent(spark, world):
    from sluice.operators import facility as fac
    data_dir, events, snapshot = world
    state = catalog.facility_state(spark, data_dir)
    snap = spark.read.parquet(f"{data_dir}/facility_snapshot.parquet")
    once = fac.merge_facility_snapshot(snap, state)
    twice = fac.merge_facility_snapshot(once, state)
    a = Counter(tuple(r) for r in once.collect())
    assert a == Counter(tuple(r) for r in twice.collect())
    ids = [r.facility_id for r in once.select("facility_id").collect()]
    assert len(ids) == len(set(ids))
    deleted = {f for f, evs in events.items() if evs[-1].changeType == "DELETE"}
    assert not deleted & set(ids)


def test_field_changes_and_daily_failures(spark, world):
    data_dir, events, _ = world
    fields = [n for n in PAYLOAD_FIELDS if n != "FacilityID"]
    expect = Counter()
    for f, evs in events.items():
        for a, b in zip(evs, evs[1:]):
            for n in fields:
                if getattr(a, n) != getattr(b, n):
                    expect[(f, b.replayId, b.timestamp, n, getattr(a, n), getattr(b, n))] += 1
    got = Counter(tuple(r) for r in catalog.facility_field_changes(spark, data_dir).collect())
    assert got == expect
    failed = catalog.strict(spark, data_dir).filter("error is not null").count()
    assert sum(r.n_failures for r in catalog.failure_reason_daily(spark, data_dir).collect()) == failed

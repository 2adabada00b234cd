"""Snapshot and exposure reports, and dead-letter reports, against brute force in Python."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

import strict_oracle
from sluice.plans import catalog
from sluice.schemas import PAYLOAD_FIELDS, snake_case


def _amount(t):
    if t is None:
        return None
    s = t.strip()
    return Decimal(s) if re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", s) else None


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def latest(spark, folder):
    sf001 = folder
    return {r.facility_id: r for r in catalog.latest_facility_state(spark, sf001).collect()}


def test_snapshot_reports(spark, folder, latest):
    sf001 = folder
    snap = {r.facility_id: r for r in spark.read.parquet(f"{sf001}/facility_snapshot.parquet").collect()}
    drift = set()
    for f, s in snap.items():
        e = latest.get(f)
        if e is None or e.deleted:
            continue
        for n in PAYLOAD_FIELDS:
            sv = getattr(s, snake_case(n))
            ev = f if n == "FacilityID" else getattr(e, snake_case(n))
            if sv != ev:
                drift.add((f, n, sv, ev))
    assert {tuple(r) for r in catalog.snapshot_drift(spark, sf001).collect()} == drift
    live = [e for e in latest.values() if not e.deleted]
    per = defaultdict(lambda: [Decimal(0), 0])
    for e in live:
        if e.customer_id:
            a = _amount(e.net_amt_gbp)
            per[e.customer_id][0] += a or 0
            per[e.customer_id][1] += 1
    ranked = sorted(per.items(), key=lambda kv: (-kv[1][0], kv[0]))[:10]
    got = [(r.rank, r.customer_id, r.net_amt_gbp_total, r.n_facilities)
           for r in catalog.top_customers_by_exposure(spark, sf001).collect()]
    assert sorted(got) == [(i + 1, c, v[0], v[1]) for i, (c, v) in enumerate(ranked)]
    years = defaultdict(lambda: [0, Decimal(0)])
    for e in live:
        m = e.maturity_date
        y = None
        if m and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", m):
            try:
                y = date.fromisoformat(m).year
            except ValueError:
                y = None
        years[y][0] += 1
        years[y][1] += _amount(e.gross_amt_gbp) or 0
    got = {r.maturity_year: [r.n_facilities, r.gross_amt_gbp_total] for r in catalog.maturity_profile(spark, sf001).collect()}
    assert got == dict(years)


def test_state_as_of(spark, folder):
    sf001 = folder
    as_of = datetime(2026, 3, 15, tzinfo=timezone.utc).replace(tzinfo=None)
    d = catalog.strict(spark, sf001).filter("error is null and has_payload and FacilityID != '' "
                                             "and replayId is not null").collect()
    seen, events = set(), defaultdict(list)
    for r in d:
        if (r.topic, r.partition, r.offset) in seen or r.timestamp > as_of:
            continue
        seen.add((r.topic, r.partition, r.offset))
        events[r.FacilityID].append(r)
    snap = {r.facility_id: r for r in spark.read.parquet(f"{sf001}/facility_snapshot.parquet").collect()}
    expect = {}
    for f in set(snap) | set(events):
        last = max(events[f], key=lambda r: (r.replayId, r.timestamp, r.partition, r.offset)) if f in events else None
        if last is not None and last.changeType == "DELETE":
            continue
        s = snap.get(f)
        if last is not None and (s is None or last.replayId > s.last_replay_id):
            expect[f] = (last.Customer_ID, last.Currency, last.GrossAmtGBP, last.Status, last.replayId, last.timestamp)
        else:
            expect[f] = (s.customer_id, s.currency, s.gross_amt_gbp, s.status, s.last_replay_id, s.updated_at)
    got = {r.facility_id: (r.customer_id, r.currency, r.gross_amt_gbp, r.status, r.last_replay_id, r.updated_at)
           for r in catalog.facility_state_as_of(spark, sf001).collect()}
    assert got == expect


def test_dead_letter_reports(spark, folder):
    sf001 = folder
    parsed = catalog.parse_dead_letters(spark, sf001).collect()
    seen, once = set(), []
    for r in parsed:
        if (r.partition, r.offset) not in seen:
            seen.add((r.partition, r.offset))
            once.append(r)
    codes = {"NULL_VALUE", "MALFORMED_JSON", "UNKNOWN_FIELD", "TYPE_MISMATCH", "MISSING_REQUIRED"}
    summary = Counter((r.timestamp.date(), r.pipeline_step, r.exception if r.exception in codes else "OTHER")
                      for r in once)
    got = Counter({(r.day, r.pipeline_step, r.exception_kind): r.n for r in catalog.dead_letter_summary(spark, sf001).collect()})
    assert got == summary
    by_input = Counter(r.input_element for r in once)
    got = {r.input_element: r.n_records for r in catalog.repeated_failures(spark, sf001).collect()}
    assert got == {k: v for k, v in by_input.items() if v >= 2}
    redrive = Counter(r.topic for r in catalog.redrive_dead_letters(spark, sf001).collect())
    expect = Counter("output-events" if strict_oracle.decode(r.input_element)[0] is None else "error-events"
                     for r in once)
    assert redrive == expect

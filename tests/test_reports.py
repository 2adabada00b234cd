"""Report queries over decoded events against brute force in Python."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime, timezone

import pytest

from sluice.plans import catalog


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def decoded(spark, folder):
    rows = catalog.strict(spark, folder).collect()
    seen, once = set(), []
    for r in rows:
        if (r.topic, r.partition, r.offset) not in seen:
            seen.add((r.topic, r.partition, r.offset))
            once.append(r)
    return rows, once


def _utc_day_ms(ms):
    return None if ms is None else datetime.fromtimestamp(ms / 1000, tz=timezone.utc).date()


def test_header_reports(spark, folder, decoded):
    sf001 = folder
    _, once = decoded
    headers = [r for r in once if r.error is None and r.has_header]
    tx = defaultdict(list)
    for r in headers:
        if r.transactionKey:
            tx[r.transactionKey].append(r)
    got = {r.transaction_key: r for r in catalog.transaction_consistency(spark, sf001).collect()}
    assert set(got) == set(tx)
    for k, evs in tx.items():
        nums = {e.commitNumber for e in evs if e.commitNumber is not None}
        stamps = {e.commitTimestamp for e in evs if e.commitTimestamp is not None}
        fac = {e.FacilityID for e in evs if e.FacilityID is not None}
        g = got[k]
        assert (g.n_events, g.n_commit_numbers, g.n_commit_timestamps, g.n_facilities) == (
            len(evs), len(nums), len(stamps), len(fac))
        assert g.consistent == (len(nums) <= 1 and len(stamps) <= 1)
    mism = {(r.partition, r.offset) for r in headers if not (r.recordIds and r.FacilityID is not None
                                                             and r.FacilityID in r.recordIds)}
    assert {(r.partition, r.offset) for r in catalog.header_record_mismatch(spark, sf001).collect()} == mism
    daily = Counter((_utc_day_ms(r.commitTimestamp), r.changeType) for r in headers)
    assert Counter({(r.day, r.change_type): r.n for r in catalog.change_type_daily(spark, sf001).collect()}) == daily
    fields = Counter(f for r in headers for f in set(x for x in (r.changeFields or []) if x is not None))
    assert Counter({r.field: r.n_events for r in catalog.changed_field_counts(spark, sf001).collect()}) == fields
    users = defaultdict(list)
    for r in headers:
        users[r.commitUser].append(r)
    got_users = {r.commit_user: r for r in catalog.commit_user_activity(spark, sf001).collect()}
    assert set(got_users) == set(users)
    for u, evs in users.items():
        assert got_users[u].n_events == len(evs)
        assert got_users[u].n_facilities == len({e.FacilityID for e in evs if e.FacilityID is not None})


def test_monitoring_reports(spark, folder, decoded):
    sf001 = folder
    rows, once = decoded
    valid_once = [r for r in once if r.error is None]
    chan = Counter((r.channel, r.schema) for r in valid_once)
    got = {(r.channel, r.schema): r.n for r in catalog.channel_schema_counts(spark, sf001).collect()}
    assert got == dict(chan)
    by_part = defaultdict(list)
    for r in valid_once:
        if r.replayId is not None:
            by_part[(r.topic, r.partition)].append(r)
    expect = set()
    for evs in by_part.values():
        evs.sort(key=lambda r: r.offset)
        best = None
        for r in evs:
            if best is not None and r.replayId < best:
                expect.add((r.partition, r.offset, r.replayId, best))
            best = r.replayId if best is None else max(best, r.replayId)
    got = {(r.partition, r.offset, r.replay_id, r.prior_max) for r in catalog.replay_id_regressions(spark, sf001).collect()}
    assert got == expect
    fill = Counter()
    valid = [r for r in rows if r.error is None]
    for r in catalog.field_fill_rates(spark, sf001).collect():
        n = sum(1 for v in valid if getattr(v, r.field) is not None and getattr(v, r.field).strip() != "")
        assert (r.n_valid, r.n_filled) == (len(valid), n)
        fill[r.field] = n
    assert len(fill) == 22
    unknown = Counter(p for r in rows if r.error is not None and r.error.message == "UNKNOWN_FIELD"
                      for p in r.error.trace)
    assert Counter({r.path: r.n_messages for r in catalog.unknown_field_report(spark, sf001).collect()}) == unknown


def test_typed_projection(spark, folder, decoded):
    sf001 = folder
    rows, _ = decoded
    valid = [r for r in rows if r.error is None]
    got = Counter((r.partition, r.offset, r.gross_amt, r.start_date, tuple(r.type_errors))
                  for r in catalog.typed_projection(spark, sf001).collect())

    def amount(t):
        if t is None:
            return None
        s = t.strip()
        if re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", s):
            from decimal import Decimal
            d = Decimal(s)
            return d if abs(d) < Decimal(10) ** 16 else None
        return None

    def day(t):
        if t is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
            return None
        try:
            return date.fromisoformat(t)
        except ValueError:
            return None

    expect = Counter()
    for r in valid:
        errs = []
        for f, conv in (("GrossAmt", amount), ("NetAmt", amount), ("GrossAmtGBP", amount), ("NetAmtGBP", amount),
                        ("StartDate", day), ("MaturityDate", day)):
            v = getattr(r, f)
            if conv(v) is None and v not in (None, ""):
                errs.append(f)
        lm = r.LastModifiedDate
        ok = lm is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", lm)
        if ok:
            try:
                datetime.strptime(lm, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                ok = False
        if not ok and lm not in (None, ""):
            errs.append("LastModifiedDate")
        expect[(r.partition, r.offset, amount(r.GrossAmt), day(r.StartDate), tuple(sorted(errs)))] += 1
    assert got == expect

"""Values of message, failure and report queries against plain Python over the stored records."""

from collections import Counter, defaultdict

import pytest

from sluice.operators.decode import LENIENT_NAMES, RECORD_NAMES, STRING_LEAVES, ARRAY_LEAVES
from sluice.plans import catalog


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def decoded(spark, folder):
    return catalog.strict(spark, folder).collect()


@pytest.fixture(scope="module")
def canonical(spark, folder):
    return {(r.partition, r.offset): r.value for r in catalog.encode_canonical(spark, folder).collect()}


def _text(data):
    return None if data is None else bytes(data).decode("utf-8", "replace")


def _bag(rows):
    return Counter(str(tuple(r)) for r in rows)


def _log(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def test_messages_pass_unchanged(spark, folder):
    log = [(_text(r.key), _text(r.value)) for r in _log(spark, folder, "change_log")]
    values = Counter(v for _, v in log)
    assert Counter(r.value for r in catalog.extract_values(spark, folder).collect()) == values
    written = catalog.write_messages(spark, folder).collect()
    assert Counter((r.key, r.value) for r in written) == Counter(log)
    assert {r.topic for r in written} == {"output-events"}
    keyed = catalog.key_by_uuid(spark, folder).collect()
    assert Counter(r.value for r in keyed) == values
    assert len({r.key for r in keyed}) == len(keyed) and {len(r.key) for r in keyed} == {36}


def test_text_topic_keys(spark, folder):
    texts = Counter(_text(r.value) for r in _log(spark, folder, "text_log"))
    assert Counter(tuple(r) for r in catalog.key_by_constant(spark, folder).select("key", "value").collect()) == {
        ("IN", v): n for v, n in texts.items()}
    kept = {("IN", v): n for v, n in texts.items() if v and "india" in v}
    for query in (catalog.filter_and_rekey, catalog.filter_and_rekey_stream):
        assert Counter(tuple(r) for r in query(spark, folder).select("key", "value").collect()) == kept


def test_projection_and_empty_strings(spark, folder, decoded):
    valid = [r for r in decoded if r.error is None]
    names = ["partition", "offset", *RECORD_NAMES]
    assert _bag(catalog.project_envelope(spark, folder).select(names).collect()) == _bag(
        [r[n] for n in names] for r in valid)

    def blank(name, value):
        if name in ARRAY_LEAVES:
            return value and [x or None for x in value]
        return None if name in STRING_LEAVES and value == "" else value

    assert _bag(catalog.empty_as_null(spark, folder).select(names).collect()) == _bag(
        [blank(n, r[n]) for n in names] for r in valid)


def test_quarantine(spark, folder):
    def bad(data):
        try:
            return data is not None and bytes(data).decode("utf-8") is None
        except UnicodeDecodeError:
            return True

    expect = Counter()
    for r in _log(spark, folder, "change_log"):
        where = {(True, True): "both", (True, False): "key", (False, True): "value"}.get((bad(r.key), bad(r.value)))
        if where:
            expect[r.partition, r.offset, where, r.key and bytes(r.key), r.value and bytes(r.value)] += 1
    got = catalog.quarantine_invalid_utf8(spark, folder).collect()
    assert expect and expect == Counter(
        (r.partition, r.offset, r.bad_in, r.raw_key and bytes(r.raw_key), r.raw_value and bytes(r.raw_value)) for r in got)


def test_original_text_and_audit_lines(spark, folder, decoded, canonical):
    tracked = catalog.track_original(spark, folder).select("partition", "offset", "original", "value").collect()
    values = [canonical[r.partition, r.offset] if r.error is None else None for r in decoded]
    assert _bag(tracked) == _bag((r.partition, r.offset, r.original, v) for r, v in zip(decoded, values))
    lines = Counter(("ingested", f"Ingested Messages: {'null' if r.original is None else r.original}") for r in decoded)
    lines += Counter(("parsed", f"Parsed Messages: {v}") for v in values if v is not None)
    assert Counter((r.stage, r.line) for r in catalog.audit_tap(spark, folder).collect()) == lines


def test_failure_reports(spark, folder, decoded):
    reasons, hours = defaultdict(list), defaultdict(list)
    for r in decoded:
        hours[r.timestamp.replace(minute=0, second=0, microsecond=0)].append(r.error is not None)
        if r.error is not None:
            reasons[r.error.message].append(r.original)
    assert {tuple(r) for r in catalog.failure_reason_counts(spark, folder).collect()} == {
        (k, len(v), len(set(v))) for k, v in reasons.items()}
    assert {(r.hour, r.n_messages, r.n_failed, r.failure_rate) for r in catalog.failure_rate_by_hour(spark, folder).collect()} == {
        (h, len(v), sum(v), sum(v) / len(v)) for h, v in hours.items()}


def test_type_errors(spark, folder, decoded):
    errors = {(r.partition, r.offset): r.type_errors for r in catalog.typed_projection(spark, folder).collect()}
    texts = defaultdict(list)
    for r in decoded:
        for name in errors.get((r.partition, r.offset)) or [] if r.error is None else []:
            texts[name].append(r[name])
    assert texts and {tuple(r) for r in catalog.type_error_counts(spark, folder).collect()} == {
        (k, len(v), min(v)) for k, v in texts.items()}


def test_copies_and_daily_activity(spark, folder, decoded, canonical):
    places, days = defaultdict(set), defaultdict(dict)
    for r in decoded:
        if r.error is None:
            places[canonical[r.partition, r.offset]].add((r.partition, r.offset))
            if r.has_payload and r.FacilityID and r.replayId is not None:
                days[r.FacilityID, r.timestamp.date()][r.partition, r.offset] = r
    assert {r.value: r.n_copies for r in catalog.duplicate_changes(spark, folder).collect()} == {
        v: len(p) for v, p in places.items() if len(p) > 1}
    assert {tuple(r) for r in catalog.facility_daily_activity(spark, folder).collect()} == {
        (*k, len(v), len({r.Status for r in v.values()} - {None}), max(r.replayId for r in v.values()))
        for k, v in days.items()}


def test_dead_letters_and_replayed_routing(spark, folder, canonical):
    failures = catalog.render_failures(spark, folder).collect()
    written = catalog.write_dead_letters(spark, folder).collect()
    assert Counter(r.value for r in written) == Counter(r.value for r in failures)
    assert {(r.topic, r.key) for r in written} == {("error-events", None)}
    text = {(r.partition, r.offset): ("error-events", r.value) for r in failures}
    text |= {place: ("output-events", value) for place, value in canonical.items()}
    replayed = catalog.replay_from_time(spark, folder).collect()
    routed = catalog.validate_and_route_from_time(spark, folder).collect()
    assert Counter((r.topic, r.value) for r in routed) == Counter(text[r.partition, r.offset] for r in replayed)


def test_lenient_stream_equals_lenient_decode(spark, folder):
    expect = catalog.decode_lenient(spark, folder).select(*LENIENT_NAMES).collect()
    assert _bag(catalog.lenient_ingest_stream(spark, folder).select(*LENIENT_NAMES).collect()) == _bag(expect)
    assert _bag(catalog.lenient_ingest(spark, folder).collect()) == _bag(expect)


def test_merged_snapshot_replaces_the_previous_version(spark, sf001, tmp_path):
    table = str(tmp_path / "snapshot")
    state = {r.facility_id: r for r in catalog.latest_facility_state(spark, sf001).collect()}
    before = {r.facility_id: r for r in _log(spark, sf001, "facility_snapshot")}
    expect = {k: (r.last_replay_id, r.status) for k, r in before.items()}
    for k, r in state.items():
        if k not in before or r.replay_id > before[k].last_replay_id:
            expect.pop(k, None)
            if not r.deleted:
                expect[k] = (r.replay_id, r.status)
    first = catalog.merge_facility_snapshot(spark, sf001, table)
    assert {r.facility_id: (r.last_replay_id, r.status) for r in first.collect()} == expect
    again = catalog.merge_facility_snapshot(spark, sf001, table)
    gone = {k for k, r in state.items() if r.deleted}
    assert _bag(again.collect()) == _bag(first.collect()) and not gone & {r.facility_id for r in again.collect()}


def test_job_resumes_in_its_run_folder(spark, sf001, tmp_path):
    first = catalog.validate_and_route(spark, sf001, str(tmp_path)).collect()
    assert _bag(catalog.validate_and_route(spark, sf001, str(tmp_path)).collect()) == _bag(first)

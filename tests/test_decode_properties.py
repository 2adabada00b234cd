"""Property tests: random envelopes decode as the plain-Python decoder says, and the laws hold."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import strict_oracle
from sluice.operators.decode import LENIENT_NAMES, RECORD_NAMES, decode_lenient, decode_strict, encode_canonical
from sluice.schemas import HEADER_FIELDS, PAYLOAD_FIELDS, STRICT_FLAGS

text = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=8)
scalar = st.one_of(text, st.integers(-10**12, 10**12), st.booleans(), st.none(),
                   st.sampled_from(["00123", "", "1.9", "-7", "abc", 2147483648, 1.5, "12345678.90"]),
                   st.decimals(allow_nan=False, allow_infinity=False, places=2, min_value=-10**6, max_value=10**6))
odd = st.one_of(scalar, st.lists(scalar, max_size=3), st.dictionaries(text, scalar, max_size=2))


@st.composite
def envelope(draw):
    payload = {n: draw(scalar) for n in draw(st.lists(st.sampled_from(PAYLOAD_FIELDS), unique=True, max_size=6))}
    if draw(st.booleans()):
        header = {n: draw(odd if k == "strings" else scalar) for n, k in HEADER_FIELDS if draw(st.booleans())}
        payload["ChangeEventHeader"] = header
    data = {}
    if draw(st.booleans()):
        data["payload"] = payload if draw(st.integers(0, 9)) else draw(odd)
    if draw(st.booleans()):
        data["event"] = {"replayId": draw(scalar)} if draw(st.integers(0, 9)) else draw(odd)
    if draw(st.booleans()):
        data["schema"] = draw(scalar)
    doc = {}
    if draw(st.integers(0, 9)):
        doc["data"] = data if draw(st.integers(0, 9)) else draw(odd)
    if draw(st.booleans()):
        doc["channel"] = draw(scalar)
    if not draw(st.integers(0, 5)):
        doc[draw(st.sampled_from(["x", "Data", "status"]))] = draw(scalar)
    out = json.dumps(doc, default=str)
    cut = draw(st.integers(0, 12))
    return out[:-cut] if cut == 1 else out + (" junk" if cut == 2 else "")


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(envelope(), min_size=40, max_size=80))
def test_random_envelopes(spark, docs):
    df = spark.createDataFrame(list(enumerate(docs)), "offset long, original string")
    rows = encode_canonical(decode_strict(df)).collect()
    assert len(rows) == len(docs)
    valid = []
    for r in rows:
        code, trace, rec = strict_oracle.decode(r.original)
        assert r.original == docs[r.offset]
        if code is None:
            assert r.error is None, (r.original, r.error)
            for n in (*RECORD_NAMES, *STRICT_FLAGS):
                v = getattr(r, n)
                assert (list(v) if isinstance(v, list) else v) == rec.get(n), (n, r.original)
            valid.append((r.offset, r.value))
        else:
            assert (r.error.message, list(r.error.trace)) == (code, trace), r.original
    # canonical text decodes to the same record and encodes to the same text
    if valid:
        again = encode_canonical(decode_strict(spark.createDataFrame(valid, "offset long, original string")))
        assert {r.offset: r.value for r in again.collect()} == dict(valid)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(envelope(), min_size=40, max_size=80))
def test_random_envelopes_lenient(spark, docs):
    df = spark.createDataFrame(list(enumerate(docs)), "offset long, original string")
    got = {r.offset: r for r in decode_lenient(df).collect()}
    for i, d in enumerate(docs):
        rec = strict_oracle.decode_lenient(d)
        assert (i in got) == (rec is not None), d
        if rec is not None:
            for n in (*LENIENT_NAMES, "has_payload", "has_event"):
                assert getattr(got[i], n) == rec[n], (n, d)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.binary(max_size=24), min_size=200, max_size=300))
def test_text_of_bytes_replaces_bad_sequences_like_python(spark, blobs):
    # made-up byte strings, mostly invalid UTF-8
    from pyspark.sql import functions as F

    from sluice.functions.text import utf8_text
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(blobs)], "i int, b binary")
    got = {r.i: r.t for r in df.select("i", utf8_text(F.col("b")).alias("t")).collect()}
    assert got == {i: b.decode("utf-8", "replace") for i, b in enumerate(blobs)}

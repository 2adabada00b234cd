"""Strict and lenient decoding of hand-built messages, one per edge case."""

import pytest
from pyspark.sql import functions as F

from sluice.operators.decode import decode_lenient, decode_strict, encode_canonical

# (text, strict code or None, strict trace, lenient kept)
CASES = [
    ('{"data":{}}', None, None, True),
    ('{"data":{"event":{}}}', None, None, True),
    ('{"data":{"event":{"replayId":"00123"}}}', None, None, True),
    ('{"data":{"event":{"replayId":1.9}}}', None, None, False),
    ('{"data":{"event":{"replayId":""}}}', None, None, False),
    ('{"data":{"event":{"replayId":"1.9"}}}', "TYPE_MISMATCH", ["$.data.event.replayId"], False),
    ('{"data":{"event":{"replayId":true}}}', "TYPE_MISMATCH", ["$.data.event.replayId"], False),
    ('{"data":{"event":{"replayId":2147483648}}}', "TYPE_MISMATCH", ["$.data.event.replayId"], False),
    ('{"data":{"payload":{"GrossAmt":12345678.90}}}', None, None, True),
    ('{"data":{"payload":{"GrossAmt":"abc","Status":""}}}', None, None, True),
    ('{"data":{"payload":{"ChangeEventHeader":{"recordIds":[1,null]}}}}', None, None, True),
    ('{"data":{"payload":{"ChangeEventHeader":{"recordIds":"a"}}}}', "TYPE_MISMATCH",
     ["$.data.payload.ChangeEventHeader.recordIds"], True),
    ('{"data":{"payload":""}}', "TYPE_MISMATCH", ["$.data.payload"], False),
    ('{"data":{},"channel":{"a":1}}', "TYPE_MISMATCH", ["$.channel"], False),
    ('{"data":{},"channel":"{}"}', None, None, True),
    ('{"data":{},"channel":"a","channel":"b"}', None, None, True),
    ('{"data":{},"x":null}', "UNKNOWN_FIELD", ["$.x"], True),
    ('{"Data":{}}', "UNKNOWN_FIELD", ["$.Data"], False),
    ('{}', "MISSING_REQUIRED", ["$.data"], False),
    ('{"data":null}', "MISSING_REQUIRED", ["$.data"], False),
    ('null', "MISSING_REQUIRED", ["$.data"], False),
    ('[{"data":{}}]', "TYPE_MISMATCH", ["$"], False),
    ("{'data':{}}", "MALFORMED_JSON", [], True),
    ('{data:{}}', "MALFORMED_JSON", [], True),
    ('{"data":{} /* note */}', "MALFORMED_JSON", [], True),
    ('{"data":{},"channel":abc}', "MALFORMED_JSON", [], False),
    ('{"data":{}} junk', None, None, True),
    ('{"data":{', "MALFORMED_JSON", [], False),
    ('', "MALFORMED_JSON", [], False),
    ('   ', "MALFORMED_JSON", [], False),
    (None, "NULL_VALUE", [], False),
    ('{"data":{},"x":null,"y":1}', "UNKNOWN_FIELD", ["$.x", "$.y"], True),
    ('{"data":{"payload":{"Region":1,"status":{"a":1},"Status":[1]}}}', "UNKNOWN_FIELD",
     ["$.data.payload.Region", "$.data.payload.status"], False),
    ('{"data":{"payload":{"Status":[1]},"event":"x"}}', "TYPE_MISMATCH",
     ["$.data.event", "$.data.payload.Status"], False),
    ('{"data":{"event":{"replayId":01}}}', "MALFORMED_JSON", [], False),
]


@pytest.fixture(scope="module")
def decoded(spark):
    df = spark.createDataFrame([(i, c) for i, (c, *_) in enumerate(CASES)], "offset long, original string")
    return {r.offset: r for r in encode_canonical(decode_strict(df)).collect()}


@pytest.fixture(scope="module")
def lenient(spark):
    df = spark.createDataFrame([(i, c) for i, (c, *_) in enumerate(CASES)], "offset long, original string")
    return {r.offset: r for r in decode_lenient(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_strict_verdict(decoded, i):
    text, code, trace, _ = CASES[i]
    r = decoded[i]
    if code is None:
        assert r.error is None, (text, r.error)
    else:
        assert r.error.step == "decode_strict"
        assert (r.error.message, list(r.error.trace)) == (code, trace)
        assert r.schema is None and r.has_payload is None


@pytest.mark.parametrize("i", range(len(CASES)))
def test_lenient_verdict(lenient, i):
    assert (i in lenient) == CASES[i][3], CASES[i][0]


def test_strict_values(decoded):
    assert decoded[2].replayId == 123
    assert decoded[3].replayId == 1
    assert decoded[4].replayId is None
    assert decoded[8].GrossAmt == "12345678.90"
    assert decoded[9].GrossAmt == "abc" and decoded[9].Status == ""
    assert list(decoded[10].recordIds) == ["1", None]
    assert decoded[14].channel == "{}"
    assert decoded[15].channel == "b"
    assert decoded[26].has_payload is False and decoded[26].has_event is False


def test_canonical_text(decoded):
    assert decoded[2].value == '{"data":{"schema":null,"payload":null,"event":{"replayId":123}},"channel":null}'
    assert decoded[0].value == '{"data":{"schema":null,"payload":null,"event":null},"channel":null}'
    assert '"GrossAmt":"12345678.90"' in decoded[8].value
    assert '"recordIds":["1",null]' in decoded[10].value


def test_lenient_values(lenient):
    assert lenient[0].replayId is None and lenient[0].has_event is False
    assert lenient[1].replayId == 0 and lenient[1].has_event is True
    assert lenient[2].replayId == 123
    assert lenient[8].GrossAmt == "12345678.90"
    assert lenient[15].channel == "b"


def test_canonical_round_trip(spark, decoded):
    """Decoding canonical text gives the same record; encoding again gives the same text."""
    texts = [(i, r.value) for i, r in decoded.items() if r.error is None]
    df = spark.createDataFrame(texts, "offset long, original string")
    again = {r.offset: r for r in encode_canonical(decode_strict(df)).collect()}
    for i, text in texts:
        assert again[i].error is None
        assert again[i].value == text


def test_escapes_and_unicode(spark):
    # made-up text with escapes, non-ASCII characters and a slash
    text = '{"data":{"schema":"a\\"b\\\\c\\n\\t\\u0001/é☃"},"channel":"/x/y"}'
    df = spark.createDataFrame([(0, text)], "offset long, original string")
    r = encode_canonical(decode_strict(df)).collect()[0]
    assert r.schema == 'a"b\\c\n\t\x01/é☃'
    assert r.value == '{"data":{"schema":"a\\"b\\\\c\\n\\t\\u0001/é☃","payload":null,"event":null},"channel":"/x/y"}'


def test_one_row_per_input_and_repeats_kept(spark):
    rows = [(i, c) for i, (c, *_) in enumerate(CASES)] * 2
    df = spark.createDataFrame(rows, "offset long, original string")
    d = decode_strict(df)
    assert d.count() == len(rows)
    assert d.filter(F.col("error").isNull()).count() + d.filter(F.col("error").isNotNull()).count() == len(rows)


def test_lenient_relaxed_syntax_keeps_number_text(spark):
    # made-up relaxed-syntax messages: single quotes, unquoted names with digits, comments with quotes
    texts = [
        "{'data':{'payload':{'GrossAmt':123.40,'Status':'A1'},'event':{'replayId':'0042'}}}",
        "{data:{payload:{GrossAmt:-1.50e3, x1: 7}, event:{replayId:5}} /* it's 9 */, channel:'c'}",
        "{\"data\":{\"payload\":{\"NetAmt\":10.10}}, // trailing note 3\n \"channel\":\"/d\"}",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "offset long, original string")
    got = {r.offset: r for r in decode_lenient(df).collect()}
    assert (got[0].GrossAmt, got[0].Status, got[0].replayId) == ("123.40", "A1", 42)
    assert (got[1].GrossAmt, got[1].replayId, got[1].channel) == ("-1.50e3", 5, "c")
    assert (got[2].NetAmt, got[2].channel) == ("10.10", "/d")


def test_empty_string_for_objects_and_lists_option(spark):
    texts = ['{"data":{"payload":""}}', '{"data":{"payload":{"ChangeEventHeader":{"recordIds":""}}}}',
             '{"data":{"event":""}}', '{"data":{"payload":" "}}']
    df = spark.createDataFrame(list(enumerate(texts)), "offset long, original string")
    plain = {r.offset: r for r in decode_strict(df).collect()}
    assert all(plain[i].error.message == "TYPE_MISMATCH" for i in range(4))
    opt = {r.offset: r for r in decode_strict(df, empty_as_null_objects=True).collect()}
    assert opt[0].error is None and opt[0].has_payload is False
    assert opt[1].error is None and opt[1].recordIds is None and opt[1].has_header is True
    assert opt[2].error is None and opt[2].has_event is False
    assert opt[3].error.message == "TYPE_MISMATCH"
    kept = {r.offset for r in decode_lenient(df, empty_as_null_objects=True).collect()}
    assert kept == {0, 1, 2}  # the header is not part of the lenient record

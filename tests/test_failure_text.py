"""Rendering failures to dead-letter text and parsing it back."""

# made-up failure inputs, including line breaks and marker-like text
INPUTS = [
    ("decode_strict", '{"data":{},"x":null}', "UNKNOWN_FIELD", ["$.x"]),
    ("decode_strict", None, "NULL_VALUE", []),
    ("decode_strict", '{\n  "data": {\n}', "MALFORMED_JSON", []),
    ("step", "a\nexception: b\nstackTrace: [c]", "TYPE_MISMATCH", ["$.a", "$.b"]),
    ("", "", "free text message", ["at x.y(Z.java:1)", ""]),
]


def test_dead_letter_table(spark, sf001):
    from sluice.plans import catalog
    parsed = catalog.parse_dead_letters(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/dead_letters.parquet")
    assert 0 < parsed.count() <= raw.count()
    rejects = raw.count() - parsed.count()
    assert rejects >= raw.filter("value is null").count()

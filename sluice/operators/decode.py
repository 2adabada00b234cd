"""Decoding operators: strict and lenient decode, projections, canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.barrier import evaluate_once
from sluice.functions.canonical import canonical_json
from sluice.functions.envelope_decode import EnvelopeDecoder, keep_last_duplicate_keys
from sluice.functions.text import strip_space
from sluice.schemas import (
    AMOUNT_FIELDS,
    DATE_FIELDS,
    HEADER_FIELDS,
    LENIENT_ENVELOPE,
    LENIENT_FLAGS,
    LENIENT_RECORD_COLUMNS,
    PAYLOAD_FIELDS,
    STRICT_ENVELOPE,
    STRICT_FLAGS,
    STRICT_RECORD_COLUMNS,
)

STRICT_DECODER = EnvelopeDecoder(STRICT_ENVELOPE, strict=True, required=("data",))
LENIENT_DECODER = EnvelopeDecoder(LENIENT_ENVELOPE, strict=False, required=("data",),
                                  defaults={"replayId": 0}, plain_shape=STRICT_ENVELOPE)

_DECODERS: dict[tuple[bool, bool], EnvelopeDecoder] = {
    (True, False): STRICT_DECODER, (False, False): LENIENT_DECODER}


def _decoder(strict: bool, empty_as_null_objects: bool) -> EnvelopeDecoder:
    key = (strict, empty_as_null_objects)
    if key not in _DECODERS:
        if strict:
            _DECODERS[key] = EnvelopeDecoder(STRICT_ENVELOPE, strict=True, required=("data",), prefix="__dec",
                                             empty_as_null_objects=empty_as_null_objects)
        else:
            _DECODERS[key] = EnvelopeDecoder(LENIENT_ENVELOPE, strict=False, required=("data",),
                                             defaults={"replayId": 0}, plain_shape=STRICT_ENVELOPE,
                                             empty_as_null_objects=empty_as_null_objects)
    return _DECODERS[key]


RECORD_NAMES = tuple(n for n, _ in STRICT_RECORD_COLUMNS)
LENIENT_NAMES = tuple(n for n, _ in LENIENT_RECORD_COLUMNS)
STRING_LEAVES = ("schema", *PAYLOAD_FIELDS,
                 *(n for n, k in HEADER_FIELDS if k == "string"), "channel")
ARRAY_LEAVES = tuple(n for n, k in HEADER_FIELDS if k == "strings")


def decode_strict(df: DataFrame, text_col: str = "original", step: str = "decode_strict",
                  empty_as_null_objects: bool = False) -> DataFrame:
    """Strictly decode message text into the envelope's flat record.

    Adds the record columns (schema, the 22 payload strings, the ten header
    fields, replayId, channel), the ``has_payload``/``has_header``/``has_event``
    flags and ``error struct<step, message, trace>``.  A failed row has null
    record columns and flags; ``error.message`` is the first reason that
    applies (NULL_VALUE, MALFORMED_JSON, UNKNOWN_FIELD, TYPE_MISMATCH,
    MISSING_REQUIRED) and ``error.trace`` the sorted offending paths.  Every
    input row yields exactly one output row.  With ``empty_as_null_objects``
    an empty string given for an object or a list reads as null.
    """
    keep_last_duplicate_keys(df.sparkSession)
    out = _decoder(True, empty_as_null_objects).apply(df, text_col)
    code, trace = F.col("__dec_code"), F.col("__dec_trace")
    passthrough = [F.col(f"`{c}`") for c in df.columns]
    record = [F.col(n) for n in (*RECORD_NAMES, *STRICT_FLAGS)]
    error = F.when(code.isNotNull(), F.struct(F.lit(step).alias("step"), code.alias("message"), trace.alias("trace")))
    return evaluate_once(out.select(*passthrough, *record, error.alias("error")))


def decode_lenient(df: DataFrame, text_col: str = "original", empty_as_null_objects: bool = False) -> DataFrame:
    """Leniently decode message text; messages that cannot be mapped are dropped.

    Accepts single quotes, unquoted names and comments; ignores undeclared
    names at any depth (the change-event header included); a missing
    ``replayId`` under a present ``event`` is 0.  Adds the lenient record
    columns and the ``has_payload``/``has_event`` flags.
    """
    keep_last_duplicate_keys(df.sparkSession)
    out = _decoder(False, empty_as_null_objects).apply(df, text_col)
    passthrough = [F.col(f"`{c}`") for c in df.columns]
    cols = [F.col(n) for n in (*LENIENT_NAMES, *LENIENT_FLAGS)]
    kept = evaluate_once(out.select(*passthrough, *cols, F.col("__dec_keep")))
    return kept.filter(F.col("__dec_keep")).drop("__dec_keep")


def lenient_verdict(df: DataFrame, text_col: str = "original", record: bool = False) -> DataFrame:
    """Add ``lenient_kept``: whether lenient decoding keeps each message; with ``record`` also what it reads."""
    keep_last_duplicate_keys(df.sparkSession)
    out = LENIENT_DECODER.apply(df, text_col)
    passthrough = [F.col(f"`{c}`") for c in df.columns]
    read = [F.col(n) for n in (*LENIENT_NAMES, *LENIENT_FLAGS)] if record else []
    return evaluate_once(out.select(*passthrough, *read, F.col("__dec_keep").alias("lenient_kept")))


def valid_records(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("error").isNull())


def failed_records(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("error").isNotNull())


def project_envelope(decoded: DataFrame, keys: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One column per envelope field of the valid records."""
    return valid_records(decoded).select(*keys, *RECORD_NAMES)


def encode_canonical(decoded: DataFrame, target: str = "value") -> DataFrame:
    """Add the canonical JSON text of each (valid) record."""
    return decoded.withColumn(target, canonical_json())


def empty_as_null(decoded: DataFrame) -> DataFrame:
    """Exact empty strings become null in every string field and array element.

    White space is kept, and non-string values are unchanged.  Idempotent.
    """
    cols = []
    for c in decoded.columns:
        if c in STRING_LEAVES:
            cols.append(F.nullif(F.col(c), F.lit("")).alias(c))
        elif c in ARRAY_LEAVES:
            cols.append(F.transform(F.col(c), lambda x: F.nullif(x, F.lit(""))).alias(c))
        else:
            cols.append(F.col(f"`{c}`"))
    return decoded.select(*cols)


# An amount: optional minus, digits, optionally a point and one or two digits.
AMOUNT_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_amount(c: Column) -> Column:
    """decimal(18,2) of trimmed amount text; null when it is not one or does not fit."""
    t = strip_space(c)
    return F.when(t.rlike(AMOUNT_TEXT), t.try_cast("decimal(18,2)"))


def parse_amount_exact(c: Column) -> Column:
    """decimal(38,2) of trimmed amount text, for exact sums."""
    t = strip_space(c)
    return F.when(t.rlike(AMOUNT_TEXT), t.try_cast("decimal(38,2)"))


def parse_date(c: Column) -> Column:
    """Date of a real yyyy-MM-dd text, else null."""
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def parse_utc_datetime(c: Column) -> Column:
    """Instant of a yyyy-MM-dd HH:mm:ss text read as UTC, else null."""
    return F.when(c.rlike(DATETIME_TEXT),
                  F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")))


def typed_projection(decoded: DataFrame, keys: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Valid records as a typed facility table.

    Amounts become decimal(18,2), dates real dates, LastModifiedDate a UTC
    instant; currency is trimmed and upper-cased.  Source fields whose text
    could not be typed (and was neither null nor '') are listed, sorted, in
    ``type_errors``.
    """
    v = valid_records(decoded)
    typed = {
        "gross_amt": ("GrossAmt", parse_amount(F.col("GrossAmt"))),
        "net_amt": ("NetAmt", parse_amount(F.col("NetAmt"))),
        "gross_amt_gbp": ("GrossAmtGBP", parse_amount(F.col("GrossAmtGBP"))),
        "net_amt_gbp": ("NetAmtGBP", parse_amount(F.col("NetAmtGBP"))),
        "start_date": ("StartDate", parse_date(F.col("StartDate"))),
        "maturity_date": ("MaturityDate", parse_date(F.col("MaturityDate"))),
        "last_modified": ("LastModifiedDate", parse_utc_datetime(F.col("LastModifiedDate"))),
    }
    # a projection of their own, so that each text is parsed once for its value and its error
    v = v.select("*", *[val.alias(name) for name, (_, val) in typed.items()])
    errors = [F.when(F.col(name).isNull() & F.col(src).isNotNull() & (F.col(src) != ""), F.lit(src))
              for name, (src, _) in typed.items()]
    return v.select(
        *keys,
        F.col("FacilityID").alias("facility_id"),
        F.col("Customer_ID").alias("customer_id"),
        F.col("Status").alias("status"),
        F.upper(strip_space(F.col("Currency"))).alias("currency"),
        *typed,
        F.col("replayId").alias("replay_id"),
        F.array_sort(F.filter(F.array(*errors), lambda x: x.isNotNull())).alias("type_errors"),
    )


__all__ = [
    "decode_strict", "decode_lenient", "lenient_verdict", "valid_records", "failed_records",
    "project_envelope", "encode_canonical", "empty_as_null", "typed_projection",
    "parse_amount", "parse_amount_exact", "parse_date", "parse_utc_datetime",
    "AMOUNT_FIELDS", "DATE_FIELDS",
]

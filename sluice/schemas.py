"""Schemas of the message log, the change-event envelope and failure rows."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T

# Broker record schema, as a Kafka source delivers it (plus the record
# timestamp type).  Folders of records in this layout are read the same way.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The 22 payload strings of a credit-facility change event, in schema order.
PAYLOAD_FIELDS = (
    "Customer_ID",
    "CRAG_ID",
    "ORG_ID",
    "CreditProposalID",
    "FacilityID",
    "FacilityLendingType",
    "FacilityProductType",
    "ProductCategory",
    "ProductGroup",
    "ProductSubType",
    "SourceSystem",
    "Currency",
    "GrossAmt",
    "NetAmt",
    "GrossAmtGBP",
    "NetAmtGBP",
    "StartDate",
    "MaturityDate",
    "BankEntity",
    "Status",
    "LastModifiedDate",
    "LastModifiedByID",
)

# ChangeEventHeader fields in schema order with their value kinds.
HEADER_FIELDS = (
    ("commitNumber", "long"),
    ("commitUser", "string"),
    ("sequenceNumber", "int"),
    ("entityName", "string"),
    ("changeType", "string"),
    ("changeFields", "strings"),
    ("changeOrigin", "string"),
    ("transactionKey", "string"),
    ("commitTimestamp", "long"),
    ("recordIds", "strings"),
)

AMOUNT_FIELDS = ("GrossAmt", "NetAmt", "GrossAmtGBP", "NetAmtGBP")
DATE_FIELDS = ("StartDate", "MaturityDate")
DATETIME_FIELDS = ("LastModifiedDate",)

SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "strings": T.ArrayType(T.StringType()),
}


def snake_case(name: str) -> str:
    """Customer_ID -> customer_id, GrossAmtGBP -> gross_amt_gbp."""
    spaced = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name)
    return re.sub(r"_+", "_", spaced).lower()


@dataclass(frozen=True)
class Node:
    """One field of a JSON document schema.

    ``kind`` is ``object`` (with children), ``string``, ``int``, ``long`` or
    ``strings`` (an array of strings).
    """

    name: str
    kind: str
    children: tuple["Node", ...] = ()

    def child(self, name: str) -> "Node":
        for c in self.children:
            if c.name == name:
                return c
        raise KeyError(name)


def _header_node() -> Node:
    return Node("ChangeEventHeader", "object", tuple(Node(n, k) for n, k in HEADER_FIELDS))


def envelope(with_header: bool = True) -> Node:
    """The credit-facility change-event envelope.

    The strict envelope declares ``ChangeEventHeader`` inside the payload; the
    lenient one leaves it out, so lenient decoding ignores it like any other
    undeclared field.
    """
    payload = tuple(Node(n, "string") for n in PAYLOAD_FIELDS)
    if with_header:
        payload = payload + (_header_node(),)
    data = Node(
        "data",
        "object",
        (
            Node("schema", "string"),
            Node("payload", "object", payload),
            Node("event", "object", (Node("replayId", "int"),)),
        ),
    )
    return Node("$", "object", (data, Node("channel", "string")))


STRICT_ENVELOPE = envelope(with_header=True)
LENIENT_ENVELOPE = envelope(with_header=False)

# Flat record columns produced by decoding, in output order.
STRICT_RECORD_COLUMNS = (
    ("schema", "string"),
    *((n, "string") for n in PAYLOAD_FIELDS),
    *HEADER_FIELDS,
    ("replayId", "int"),
    ("channel", "string"),
)
LENIENT_RECORD_COLUMNS = (
    ("schema", "string"),
    *((n, "string") for n in PAYLOAD_FIELDS),
    ("replayId", "int"),
    ("channel", "string"),
)
STRICT_FLAGS = ("has_payload", "has_header", "has_event")
LENIENT_FLAGS = ("has_payload", "has_event")

ERROR_TYPE = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("trace", T.ArrayType(T.StringType())),
    ]
)

FAILURE_COLUMNS = ("pipeline_step", "input_element", "exception", "stack_trace")

# Reason codes of strict validation, in order of precedence.
REASON_CODES = ("NULL_VALUE", "MALFORMED_JSON", "UNKNOWN_FIELD", "TYPE_MISMATCH", "MISSING_REQUIRED")

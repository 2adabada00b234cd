"""Per-message operators: values, substring filters, keys and audit lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import case_fold


def extract_values(messages: DataFrame) -> DataFrame:
    """Drop the key; keep the value text."""
    return messages.select("value")


def filter_contains(messages: DataFrame, needle: str, col: str = "value") -> DataFrame:
    """Messages whose text contains ``needle`` case-sensitively, anywhere.

    Null and empty texts never match.  On a parquet scan the predicate is
    pushed to the reader as a string-contains filter.
    """
    if needle == "":
        return messages.filter(F.lit(False))
    return messages.filter(F.col(col).contains(needle))


def filter_contains_ignore_case(messages: DataFrame, needle: str, col: str = "value") -> DataFrame:
    """Messages whose case-folded text contains the case-folded ``needle``."""
    if needle == "":
        return messages.filter(F.lit(False))
    folded_needle = case_fold(F.lit(needle))
    return messages.filter(F.contains(case_fold(F.col(col)), folded_needle))


def key_by_constant(messages: DataFrame, key: str, col: str = "value") -> DataFrame:
    """Every message under the same key.

    Only the key column changes; the data is not repartitioned by the
    constant, which would put every row in one partition.
    """
    return messages.select(F.lit(key).alias("key"), F.col(col).alias("value"))


def key_by_uuid(messages: DataFrame, col: str = "value") -> DataFrame:
    """Every message under a fresh random version-4 UUID (lower-case, 36 chars)."""
    return messages.select(F.expr("uuid()").alias("key"), F.col(col).alias("value"))


def audit_lines(messages: DataFrame, stage: str, label: str, col: str = "value") -> DataFrame:
    """Audit rows ``stage, line`` with ``line = label + text`` (``null`` printed as such)."""
    return messages.select(F.lit(stage).alias("stage"),
                           F.format_string(label.replace("%", "%%") + "%s", F.col(col)).alias("line"))

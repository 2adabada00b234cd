"""Failure routing: split, merge, render and parse dead letters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.failure_text import parse_failure, render_failure
from sluice.functions.text import utf8_text
from sluice.operators.decode import RECORD_NAMES
from sluice.schemas import FAILURE_COLUMNS, REASON_CODES, STRICT_FLAGS


def failure_rows(decoded: DataFrame, text_col: str = "original", keys: tuple[str, ...] = ()) -> DataFrame:
    """Failed rows as ``pipeline_step, input_element, exception, stack_trace``."""
    return decoded.filter(F.col("error").isNotNull()).select(
        *keys,
        F.col("error.step").alias("pipeline_step"),
        F.col(text_col).alias("input_element"),
        F.col("error.message").alias("exception"),
        F.col("error.trace").alias("stack_trace"),
    )


def apply_step(tracked: DataFrame, step: str, failed, message="REJECTED") -> DataFrame:
    """Run a further validation step over tracked rows; the first error wins.

    Rows that are still valid and for which ``failed`` is true get this
    step's error (``step``, ``message``, no paths).  The original text stays
    beside the record, so a failure found late is still dead-lettered with the
    message as it arrived.
    """
    msg = F.lit(message) if isinstance(message, str) else message
    new = F.when(F.col("error").isNull() & F.coalesce(failed, F.lit(False)),
                 F.struct(F.lit(step).alias("step"), msg.alias("message"),
                          F.array().cast("array<string>").alias("trace")))
    return tracked.withColumn("error", F.coalesce(F.col("error"), new))


def split_failures(decoded: DataFrame, text_col: str = "original",
                   keys: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Each decoded row exactly once, on side ``valid`` or ``failed``.

    Valid rows carry the record columns and null failure columns; failed rows
    carry null record columns and the failure (step, input text, cause).
    One narrow projection: no shuffle, and both sides come from one decode.
    """
    ok = F.col("error").isNull()
    return decoded.select(
        F.when(ok, F.lit("valid")).otherwise(F.lit("failed")).alias("side"),
        *keys,
        *[F.col(n) for n in (*RECORD_NAMES, *STRICT_FLAGS)],
        F.col("error.step").alias("pipeline_step"),
        F.when(~ok, F.col(text_col)).alias("input_element"),
        F.col("error.message").alias("exception"),
        F.col("error.trace").alias("stack_trace"),
    )


def merge_failures(*failures: DataFrame) -> DataFrame:
    """All failure rows of several steps or runs, repeats kept (UNION ALL)."""
    cols = list(FAILURE_COLUMNS)
    return reduce(lambda a, b: a.unionByName(b), [f.select(*cols) for f in failures])


def render_failures(failures: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The dead-letter text of each failure, in column ``value``."""
    return failures.select(*keys, render_failure(
        F.col("pipeline_step"), F.col("input_element"), F.col("exception"), F.col("stack_trace")
    ).alias("value"))


def parse_dead_letters(log: DataFrame, keys: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Dead-letter records parsed back into failure rows; records that do not fit are left out."""
    parsed = log.select(*keys, parse_failure(utf8_text("value")).alias("f"))
    return parsed.filter(F.col("f").isNotNull()).select(*keys, "f.*")


def exception_kind(c) -> F.Column:
    """The reason code when it is one of ours, else ``OTHER``."""
    return F.when(c.isin(*REASON_CODES), c).otherwise(F.lit("OTHER"))

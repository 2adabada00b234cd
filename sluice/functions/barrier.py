"""Plan helpers that keep expensive per-row work from being repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """Evaluate every column of ``df`` once per row, before later filters.

    Catalyst pushes a filter below the projections it reads by inlining the
    projected expressions, so a filter on a decoded column would parse each
    message again.  A one-element generator is a boundary that filters on its
    output do not cross; it adds no shuffle and keeps whole-stage codegen.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    return df.select(F.inline(F.array(F.struct(*cols))))

"""Adding columns computed from whole texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sluice.llm.hashed_words import slices


def with_text_columns(df: DataFrame, columns: str, compute: Callable[[pa.Array], list], text: str = "text",
                      keep_text: bool = False, most: int = 4 << 20) -> DataFrame:
    """``df`` and the columns that ``compute`` returns for an array of texts.

    ``columns`` names and types them, as in ``"score double"``.  They replace
    columns of ``df`` with the same names.  The text itself stays only if asked
    for.  Rows keep their partitions; ``most`` bounds the bytes of text that
    one call gets, unless a single text is longer.
    """
    added = StructType.fromDDL(columns)
    taken = {f.name.lower() for f in added}
    kept = [f for f in df.schema if f.name.lower() not in taken and (keep_text or f.name != text)]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, most):
                new = [pa.array(v) if not isinstance(v, pa.Array) else v for v in compute(part.column(text))]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), *new], [*names, *added.names])

    read = [f"`{c}`" for c in dict.fromkeys([*names, text])]
    return df.select(*read).mapInArrow(run, StructType([*kept, *added]))

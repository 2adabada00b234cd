"""Quality selection by importance resampling.

Two generative models over hashed word n-grams are estimated: one of target
texts (known good ones) and one of all texts.  A text's importance weight is
the ratio of its probabilities under the two.  Adding Gumbel noise to the log
weights and keeping the greatest k draws k texts without replacement with
chances in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.hashed_words import SPACED, hash_words, mix, slices
from sluice.operators.sequence import ordered_scan
from sluice.session import work_dir

BUCKETS = 10_000


def hashed_ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word and word pair of the texts, with the index of the text."""
    words, text, _ = hash_words(column, SPACED)
    same = text[1:] == text[:-1]
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[same]
    return ((np.concatenate([words, pairs]) % np.uint64(BUCKETS)).astype(np.int64),
            np.concatenate([text, text[1:][same]]))


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all the texts: one vector of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(hashed_ngrams(part.column("text"))[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    rows = (texts.select("text").mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())  # at most BUCKETS rows
    out = np.zeros(BUCKETS, np.int64)
    out[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return out


def log_ratios(target: np.ndarray, raw: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Log of target over raw probability, for each bucket."""
    p, q = target + smoothing, raw + smoothing
    return np.log(p / p.sum()) - np.log(q / q.sum())


def importance_sample(docs: DataFrame, targets: DataFrame, fraction: float = 0.8, seed: int = 0) -> DataFrame:
    """A sample of ``docs(doc_id, text, ...)``: ``doc_id, log_weight, draw_key, draw_rank``.

    ``targets(text)`` are examples of good texts.  The sample has
    ``round(fraction * rows)`` rows, ranked by log weight plus noise.  Null and
    empty texts weigh 1 (log weight 0).  Noise depends on doc_id and seed
    alone, so reruns agree; repeated rows are drawn together.
    """
    spark = docs.sparkSession
    work_dir(spark)
    ratios = spark.sparkContext.broadcast(log_ratios(ngram_counts(targets), ngram_counts(docs)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                bucket, text = hashed_ngrams(part.column("text"))
                weight = np.bincount(text, ratios.value[bucket], minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(weight)], ["doc_id", "log_weight"])

    weighed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        weigh, "doc_id long, log_weight double")
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = weighed.select("*", (F.col("log_weight") - F.log(-F.log(uniform))).alias("draw_key")).checkpoint()
    most = round(fraction * keyed.count())
    ranked = ordered_scan(keyed.select("*", F.lit(0).alias("all"), (-F.col("draw_key")).alias("order"),
                                       F.monotonically_increasing_id().alias("row")), ["all"], ["order", "doc_id", "row"])
    return ranked.filter(F.col("seq") <= most).select(
        "doc_id", "log_weight", "draw_key", F.col("seq").cast("long").alias("draw_rank"))

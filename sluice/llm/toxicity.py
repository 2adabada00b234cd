"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up term weights.  A factorization machine also gives every
pair of terms a weight, the product of two short learned vectors, so that an
insult next to a mention of a group can count for more than both alone.

Terms are the words of a text and the four-byte beginnings of its longer
words, hashed to a table of fixed size.  The machine is fitted on a bounded
sample of labelled texts and then scores whole texts in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.hashed_words import LETTERS, hash_words, mix, slices, text_bytes
from sluice.llm.text_columns import with_text_columns

TERM_BITS = 18


def hashed_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of every text, with the index of the text; repeats included."""
    words, text, start = hash_words(column, LETTERS)
    data, offsets = text_bytes(column)
    end = offsets[text + 1]
    begin = np.zeros(len(words), np.uint64)
    size = np.zeros(len(words), np.int64)
    for k in range(6):
        byte = LETTERS[data[np.minimum(start + k, end - 1)]] * (start + k < end)
        size += (byte != 0) & (size == k)
        if k < 4:
            begin = (begin << np.uint64(8)) | byte.astype(np.uint64)
    long = size == 6
    shift = np.uint64(64 - TERM_BITS)
    return (np.concatenate([words >> shift, mix(begin[long] + np.uint64(1)) >> shift]).astype(np.int64),
            np.concatenate([text, text[long]]))


def _distinct(terms: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique((text.astype(np.int64) << TERM_BITS) | terms)
    return both & ((1 << TERM_BITS) - 1), both >> TERM_BITS


@dataclass
class FactorizationMachine:
    """``known`` maps a hashed term to its row in ``weights`` and ``factors``, -1 if it has none."""

    known: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, column: pa.Array) -> np.ndarray:
        """The probability of a toxic text, for each text."""
        terms, text = hashed_terms(column)
        row = self.known[terms]
        row, text = _distinct(row[row >= 0], text[row >= 0])
        total = np.full(len(column), self.bias)
        np.add.at(total, text, self.weights[row])
        sums = np.zeros((len(column), self.factors.shape[1]))
        np.add.at(sums, text, self.factors[row])
        np.add.at(total, text, -0.5 * (self.factors[row] ** 2).sum(1))
        total += 0.5 * (sums ** 2).sum(1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def evidence(seen: np.ndarray, bad: np.ndarray, share: float) -> np.ndarray:
    """What each term's presence alone adds to the log odds of a toxic text, zero where chance explains it."""
    error = (bad - seen * share) / np.sqrt(seen * share * (1 - share) + 1)
    odds = np.log((bad + 0.5) / (seen - bad + 0.5)) - np.log(share / (1 - share))
    return np.where(np.abs(error) > 4, odds, 0.0)


def _margins(params: np.ndarray, rows: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Log odds of texts given as rows of ``params``, with what a step down needs: rows, texts and factors one after another, and sums."""
    row, text = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    own = params[row]
    sums = np.stack([np.bincount(text, f, len(rows)) for f in own[:, 1:].T], 1)
    pairs = 0.5 * ((sums ** 2).sum(1) - np.bincount(text, (own[:, 1:] ** 2).sum(1), len(rows)))
    return params[-1, 0] + np.bincount(text, own[:, 0], len(rows)) + pairs, row, text, own, sums


def _descend(params: np.ndarray, rows: list[np.ndarray], toxic: np.ndarray, decay: float, steps: int, batch: int, rate: float,
             rng: np.random.Generator) -> np.ndarray:
    """Adam on random batches; ``decay`` draws the factors to zero.  The mean of the last quarter of steps counts."""
    shrink = 1 - rate * np.array([0.02, *[decay] * (params.shape[1] - 1)])
    floor = np.array([1e-2, *[1e-3] * (params.shape[1] - 1)])  # keeps the steps of rare terms small
    moment, square, mean, params = np.zeros_like(params), np.zeros_like(params), np.zeros_like(params), params.copy()
    late = steps - steps // 4
    for step in range(1, steps + 1):
        some = rng.integers(0, len(rows), batch)
        z, row, text, own, sums = _margins(params, [rows[k] for k in some])
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic[some]) / batch
        slope = np.stack([np.bincount(row, error[text] * g, len(params)) for g in (np.ones(len(row)), *(sums[text] - own[:, 1:]).T)], 1)
        slope[-1, 0] = error.sum()
        moment += 0.1 * (slope - moment)
        square += 0.01 * (slope * slope - square)
        params[:-1] *= shrink
        params -= rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + floor)
        if step > late:
            mean += (params - mean) / (step - late)
    return mean


def fit_machine(terms: list[np.ndarray], toxic: np.ndarray, rank: int = 4, least_texts: int = 5, steps: int = 240,
                batch: int = 256, rate: float = 0.05, decays: tuple[float, ...] = (18.0, 0.3), seed: int = 0) -> FactorizationMachine:
    """Fit on the distinct hashed terms of labelled texts.

    Every term of at least ``least_texts`` texts takes part: what it says
    alone tells nothing about what it says beside another one.  Where pairs
    mean nothing, long texts would add up much noise; a tenth of the texts
    therefore tells which of the ``decays`` of factors fits best.  With one
    label only, or no texts at all, every text scores the share of toxic ones.
    """
    n, positive = len(toxic), int(toxic.sum())
    share = (positive + 0.5) / (n + 1)
    bias = float(np.log(share / (1 - share)))
    known = np.full(1 << TERM_BITS, -1, np.int32)
    if not 0 < positive < n:
        return FactorizationMachine(known, bias, np.zeros(1), np.zeros((1, rank)))
    seen, bad = (np.bincount(np.concatenate(some).astype(np.int64), minlength=1 << TERM_BITS)
                 for some in (terms, [t for t, y in zip(terms, toxic) if y]))
    chosen = np.flatnonzero(seen >= least_texts)
    known[chosen] = np.arange(len(chosen))
    rows = [own[own >= 0] for own in (known[t] for t in terms)]
    rng = np.random.default_rng(seed)
    # one line a term: its weight, then its factors; the last line has the bias
    start = np.concatenate([np.zeros((len(chosen) + 2, 1)), rng.normal(0, 0.02, (len(chosen) + 2, rank))], 1)
    start[:len(chosen), 0] = evidence(seen[chosen], bad[chosen], share)
    start[-1] = [bias, *[0.0] * rank]
    order = rng.permutation(n)
    held, used = order[:n // 10], order[n // 10:]

    def loss(params: np.ndarray) -> float:
        if not len(held):
            return 0.0
        z = np.concatenate([_margins(params, [rows[k] for k in some])[0] for some in np.array_split(held, -(-len(held) // batch))])
        return float(np.logaddexp(0, np.where(toxic[held] > 0, -z, z)).mean())

    best = min((_descend(start, [rows[k] for k in used], toxic[used], d, steps, batch, rate, rng) for d in decays), key=loss)
    return FactorizationMachine(known, float(best[-1, 0]), best[:-1, 0].copy(), best[:-1, 1:].copy())


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 12_000) -> FactorizationMachine:
    """Fit on ``docs(doc_id, text)`` with ``labels(doc_id, toxic)``.

    At most ``sample`` labelled documents take part, picked by a hash of their
    ids.  Rows without doc_id or label are left out; repeated labels of one
    document count as toxic if any of them is.
    """
    picked = (labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id")
              .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                term, text = _distinct(*hashed_terms(part.column("text")))
                cuts = np.searchsorted(text, np.arange(1, part.num_rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column("toxic"), pa.array(np.split(term.astype(np.int32), cuts), pa.list_(pa.int32()))],
                    ["toxic", "terms"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")
            .mapInArrow(terms, "toxic int, terms array<int>").toArrow())
    lists = rows.column("terms").combine_chunks() if rows.num_rows else []
    return fit_machine([np.asarray(x.values) for x in lists], rows.column("toxic").to_numpy())


def toxicity_scores(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """``docs`` without ``text``, with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Null and empty texts get the score of a text without known terms.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def score(column: pa.Array) -> list[np.ndarray]:
        p = shared.value.score(column)
        return [p, (p >= 0.5).astype(np.int32)]

    return with_text_columns(docs, "score double, predicted int", score)

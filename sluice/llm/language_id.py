"""Language identification with a convolutional network over bytes.

The network slides filters of several widths over the UTF-8 bytes of a window
of fixed length, keeps each filter's greatest response and turns these into
language probabilities with a softmax.  It is trained in numpy on labelled
texts.  A text of any length is read whole, as overlapping windows; its
probabilities are those of its windows, weighted by their letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.hashed_words import LETTERS, slices, text_bytes
from sluice.llm.text_columns import with_text_columns

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 12
UNKNOWN = "und"

# A-Z in lower case, every other byte as it is
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


STEP = WINDOW - max(WIDTHS) + 1  # neighbours overlap so that every filter sees every position


def window_counts(offsets: np.ndarray) -> np.ndarray:
    """How many windows each text has; an empty one has none."""
    sizes = np.diff(offsets)
    return np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STEP)), 0)


def cut_windows(data: np.ndarray, offsets: np.ndarray, text: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """The ``nth`` windows of the given texts as folded bytes, padded with zeros."""
    if not len(text):
        return np.zeros((0, WINDOW), np.uint8)
    at = (offsets[:-1][text] + nth * STEP)[:, None] + np.arange(WINDOW)
    out = _LOWER[data[np.minimum(at, max(len(data) - 1, 0))]]
    out[at >= offsets[1:][text][:, None]] = 0
    return out


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of whole texts, and each one's text index."""
    counts = window_counts(offsets)
    text = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return cut_windows(data, offsets, text, nth), text


@dataclass
class ByteNetwork:
    """``filters[j, b, f]`` is what byte b adds to filter f at place j; narrow filters come first."""

    languages: list[str]
    filters: np.ndarray
    shift: np.ndarray
    dense: np.ndarray
    bias: np.ndarray

    def tables(self) -> list[tuple[int, np.ndarray]]:
        """For each place, the first filter wide enough to have it, and the weights from there on."""
        first = [FILTERS * sum(w <= j for w in WIDTHS) for j in range(max(WIDTHS))]
        return [(k, np.ascontiguousarray(self.filters[j, :, k:])) for j, k in enumerate(first)]

    def pooled(self, window: np.ndarray, tables: list[tuple[int, np.ndarray]], places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """The greatest response of each filter and, if asked for, where it is."""
        last = WINDOW - max(WIDTHS) + 1
        index = window.astype(np.intp)
        response = tables[0][1].take(index[:, :last], axis=0, mode="clip")
        for j, (first, table) in enumerate(tables[1:], 1):
            response[:, :, first:] += table.take(index[:, j:j + last], axis=0, mode="clip")
        return response.max(1) + self.shift, response.argmax(1) if places else None

    def probabilities(self, window: np.ndarray, block: int = 32) -> np.ndarray:
        out, tables = np.zeros((len(window), len(self.languages))), self.tables()
        for at in range(0, len(window), block):
            z = np.maximum(self.pooled(window[at:at + block], tables)[0], 0) @ self.dense + self.bias
            z = np.exp(z - z.max(1, keepdims=True))
            out[at:at + block] = z / z.sum(1, keepdims=True)
        return out


def train_network(window: np.ndarray, languages: list[str], epochs: int = 6, batch: int = 64, seed: int = 0) -> ByteNetwork:
    """Train on windows and their languages."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages], np.int64)
    size = FILTERS * len(WIDTHS)
    net = ByteNetwork(names, rng.normal(0, 0.3, (max(WIDTHS), 256, size)).astype(np.float32),
                      np.zeros(size, np.float32), rng.normal(0, 0.1, (size, len(names))).astype(np.float32),
                      np.zeros(len(names), np.float32))
    params = [net.filters, net.shift, net.dense, net.bias]
    square = [np.full_like(p, 1e-6) for p in params]
    unit = np.arange(size)
    used = np.repeat(WIDTHS, FILTERS)
    for epoch in range(epochs):
        rate = 0.03 / (1 + epoch)
        mixed = rng.permutation(len(label))
        for at in range(0, len(mixed), batch):
            rows = mixed[at:at + batch]
            x, y = window[rows], label[rows]
            pool, where = net.pooled(x, net.tables(), places=True)
            hidden = np.maximum(pool, 0)
            z = hidden @ net.dense + net.bias
            z = np.exp(z - z.max(1, keepdims=True))
            error = z / z.sum(1, keepdims=True)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ net.dense.T) * (pool > 0)
            own = np.zeros_like(net.filters)
            for j in range(max(WIDTHS)):  # only the bytes under the greatest response learn
                np.add.at(own[j], (np.take_along_axis(x, where + j, 1), unit), back * (used > j))
            grads = [own, back.sum(0), hidden.T @ error, error.sum(0)]
            for p, s, g in zip(params, square, grads):
                s *= 0.95
                s += 0.05 * g * g
                p -= rate * g / (np.sqrt(s) + 1e-4)
    return net


def learn_languages(labelled: DataFrame, sample: int = 4_000, per_text: int = 4) -> ByteNetwork | None:
    """Train on ``labelled(doc_id, text, lang)``; None if no row has text and language.

    At most ``sample`` documents take part, picked by a hash of their ids, each
    with up to ``per_text`` windows drawn from its whole text.
    """
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                picked = [np.random.default_rng(crc32(doc.encode())).choice(n, min(n, per_text), replace=False)
                          for doc, n in zip(part.column("doc").to_pylist(), window_counts(offsets))]
                text, nth = np.repeat(np.arange(len(picked)), [len(p) for p in picked]), np.concatenate(picked)
                cut = [w.tobytes() for w in cut_windows(data, offsets, text, nth)]
                yield pa.RecordBatch.from_arrays([part.column("doc").take(pa.array(text)), part.column("lang").take(pa.array(text)),
                                                  pa.array(nth, pa.int64()), pa.array(cut, pa.binary())], ["doc", "lang", "nth", "bytes"])

    ids = (labelled.filter("text != '' and lang is not null").select("doc_id")
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).distinct())
    rows = (labelled.filter("text != '' and lang is not null").join(F.broadcast(ids), "doc_id")
            .select(F.col("doc_id").cast("string").alias("doc"), "text", "lang")
            .mapInArrow(draw, "doc string, lang string, nth long, bytes binary").toArrow()
            .sort_by([(c, "ascending") for c in ("doc", "nth", "lang", "bytes")]))
    if not rows.num_rows:
        return None
    window = np.frombuffer(b"".join(rows.column("bytes").to_pylist()), np.uint8).reshape(-1, WINDOW)
    return train_network(window, rows.column("lang").to_pylist())


def identify_languages(docs: DataFrame, network: ByteNetwork | None, keep_text: bool = False) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), without ``text`` unless asked for.

    The language is ``und`` with score 0 if the text is null or has no letter,
    or if there is no network.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    return with_text_columns(docs, "lang_pred string, score double", lambda column: _predict(shared.value, column),
                             keep_text=keep_text, most=1 << 20)


def _predict(net: ByteNetwork | None, column: pa.Array) -> tuple[list[str], np.ndarray]:
    n = len(column)
    if net is None:
        return [UNKNOWN] * n, np.zeros(n)
    data, offsets = text_bytes(column)
    # a text over a megabyte comes alone and is read in pieces, so that its windows fit in memory
    cuts = offsets if n > 1 else np.append(np.arange(offsets[0], offsets[-1], 1 << 20), offsets[-1])
    total = np.zeros((n, len(net.languages)))
    for at in range(0, len(cuts) - 1, n):
        window, text = windows(data, cuts[at:at + n + 1])
        weighted = _letters(window)[:, None] * net.probabilities(window)
        for c in range(len(net.languages)):
            total[:, c] += np.bincount(text, weighted[:, c], minlength=n)
    weight = total.sum(1)
    spelled = weight > 0
    for k in np.flatnonzero(spelled):
        if not ((data[offsets[k]:offsets[k + 1]] | 32) - 97 < 26).any():
            spelled[k] = any(map(str.isalpha, column[k].as_py()))  # signs beyond ASCII aren't all letters
    best = total.argmax(1)
    score = np.where(spelled, total.max(1) / np.maximum(weight, 1e-300), 0.0)
    return [net.languages[b] if ok else UNKNOWN for b, ok in zip(best, spelled)], score


def _letters(window: np.ndarray) -> np.ndarray:
    return (LETTERS[window] != 0).sum(1).astype(float)


def keep_identified(docs: DataFrame, network: ByteNetwork | None, least: float = 0.35) -> DataFrame:
    """The rows of ``docs`` whose text has letters and fits a learned language with at least this score."""
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    return identify_languages(row, network).filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)).select("row.*")

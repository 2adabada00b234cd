"""Benchmark decontamination with one Aho-Corasick automaton.

Test items are cut into windows of consecutive words, in lower case for A-Z.
Their words are numbered, and one automaton holds all windows as sequences of
numbers, which takes a fraction of the memory that their characters would.
Every document is scanned once, whole; the automaton skips passages with two
neighbouring words that are nowhere neighbours in the items, since no window
can lie across them.  Hits are mapped back to character
offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.hashed_words import text_bytes
from sluice.llm.text_columns import with_text_columns

WINDOW = 10
# ASCII letters in lower case, digits and all bytes beyond ASCII; the rest separates words
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class Windows(NamedTuple):
    """The numbers of the test items' words (0 for all others), and the automaton over their windows.

    ``pairs`` has a sorted code for every two neighbouring words of an item,
    ``shortest`` is the number of words of the shortest window.
    """

    numbers: dict[bytes, int]
    automaton: ahocorasick.Automaton
    pairs: np.ndarray
    shortest: int


def build_windows(items: list[tuple[object, str | None]], window: int) -> Windows:
    """The word windows of ``(item_id, text)``.

    Each carries its number of words and the items that have it.  An item with
    fewer words than a window is one window; one without words has none.
    """
    numbers: dict[bytes, int] = {}
    patterns: dict[tuple[int, ...], tuple[int, set]] = {}
    neighbours: set[tuple[int, int]] = set()
    for item, text in items:
        words = tuple(numbers.setdefault(w, len(numbers) + 1) for w in (text or "").encode().translate(_NORMAL).split())
        neighbours.update(zip(words, words[1:]))
        for k in range(max(1, len(words) - window + 1) if words else 0):
            part = words[k:k + window]
            patterns.setdefault(part, (len(part), set()))[1].add(item)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for pattern, value in patterns.items():
        automaton.add_word(pattern, value)
    if patterns:
        automaton.make_automaton()
    pairs = np.array(sorted(neighbours), np.int64).reshape(-1, 2)
    return Windows(numbers, automaton, pairs[:, 0] * (len(numbers) + 1) + pairs[:, 1], min(map(len, patterns), default=0))


def passages(windows: Windows, numbers: np.ndarray) -> Iterator[tuple[int, list[int]]]:
    """Where a window may lie in a sequence of word numbers: the first position and the numbers of each passage."""
    joined = (numbers[:-1] > 0) & (numbers[1:] > 0)
    at = np.flatnonzero(joined)
    codes = numbers[at] * (len(windows.numbers) + 1) + numbers[at + 1]
    found = np.searchsorted(windows.pairs, codes)
    joined[at] = windows.pairs[np.minimum(found, len(windows.pairs) - 1)] == codes if len(windows.pairs) else False
    bounds = np.concatenate([[0], np.flatnonzero(~joined) + 1, [len(numbers)]])
    for k in np.flatnonzero(np.diff(bounds) >= windows.shortest):
        if numbers[bounds[k]]:
            yield int(bounds[k]), numbers[bounds[k]:bounds[k + 1]].tolist()


def scan(windows: Windows, text: bytes) -> tuple[int, np.ndarray, set]:
    """The number of words of a UTF-8 text, which of them lie in a window, and the items found."""
    words = text.translate(_NORMAL).split()
    items: set = set()
    change = np.zeros(len(words) + 1, np.int64)
    if words and len(windows.automaton):
        for start, part in passages(windows, np.array([windows.numbers.get(w, 0) for w in words], np.int64)):
            for last, (n, found) in windows.automaton.iter(tuple(part)):
                change[start + last + 1 - n] += 1
                change[start + last + 1] -= 1
                items |= found
    return len(words), np.flatnonzero(np.cumsum(change[:-1])) if items else np.zeros(0, np.int64), items


def hit_spans(text: str, hits: np.ndarray) -> list[tuple[int, int]]:
    """Character offsets of runs of hit words in the original text, end exclusive."""
    spans: list[list[int]] = []
    wanted, before = set(hits.tolist()), -2
    for k, word in enumerate(_WORD.finditer(text)):
        if k in wanted:
            if k == before + 1:
                spans[-1][1] = word.end()
            else:
                spans.append([word.start(), word.end()])
            before = k
    return [(a, b) for a, b in spans]


def mark_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, keep_text: bool = False,
                       most_characters: int = 4_000_000) -> DataFrame:
    """``docs`` with ``n_words, n_hit, n_items, items, spans, contaminated``.

    ``benchmark(item_id, text)`` is held in memory by every task, so it may have
    at most ``most_characters``; a larger one is refused, to be applied in parts.
    Null texts have no words.  Items without an id mark words as hit and count
    as one item with an empty name.  ``spans`` are the hit passages in the
    original text.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > most_characters:
        raise ValueError(f"the benchmark has {size} characters, over {most_characters}; apply it in parts")
    windows = docs.sparkSession.sparkContext.broadcast(build_windows([tuple(r) for r in items.collect()], window))

    def find(column: pa.Array) -> list[pa.Array]:
        data, offsets = text_bytes(column)
        rows = []
        for k in range(len(column)):
            n, hits, found = scan(windows.value, data[offsets[k]:offsets[k + 1]].tobytes())
            spans = [{"start": a, "end": b} for a, b in hit_spans(column[k].as_py(), hits)] if len(hits) else []
            rows.append((n, len(hits), len(found), sorted(found), spans, len(hits) > 0))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string()),
                 pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.bool_()]
        return [pa.array(v, t) for v, t in zip(zip(*rows), types)]

    return with_text_columns(docs, "n_words long, n_hit long, n_items long, items array<string>, "
                             "spans array<struct<start: long, end: long>>, contaminated boolean", find,
                             keep_text=keep_text)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` in which no window of a benchmark item occurs."""
    marked = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), "text")
    return mark_contamination(marked, benchmark, window).filter("not contaminated").select("row.*")

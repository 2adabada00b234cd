"""Hashed words of whole texts, computed with array operations on Arrow buffers.

Texts are cut into words by a byte table (UTF-8 bytes to folded bytes, 0 for a
separator) and every word becomes one 64-bit number, without making a Python
string for it.  Work proceeds in blocks of about a megabyte that end between
words, so memory stays small however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def _fold(keep) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for b in range(256):
        if keep(b):
            # 0xFF never occurs in UTF-8 and stands for a NUL inside a word
            table[b] = 0xFF if b == 0 else b + 32 if 65 <= b <= 90 else b
    return table


# Words between white space; A-Z folded to lower case.
SPACED = _fold(lambda b: b != 0x20 and not 9 <= b <= 13)
# Runs of letters: a-z and every character beyond ASCII.
LETTERS = _fold(lambda b: b >= 0x80 or chr(b).isalpha())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (a bijection)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_CODES[0] = 0


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        _powers[:] = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            p = np.full(max(n, BLOCK), base, np.uint64)
            p[0] = 1
            _powers.append(np.multiply.accumulate(p))
    return _powers


def slices(batch: pa.RecordBatch, column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``most`` bytes of text each."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + most, side="right")))
        yield batch.slice(at, end - at)
        at = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins and ends; a null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8), at


def hash_words(column: pa.Array, fold: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word: its hash, the index of its text, and its first byte's position."""
    data, offsets = text_bytes(column)
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at, last = (int(offsets[0]), int(offsets[-1])) if len(offsets) else (0, 0)
    while at < last:
        end = min(at + BLOCK, last)
        if end < last:
            gaps = np.flatnonzero(fold[data[at:end]] == 0)
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            while not len(gaps) and end < last:  # a word longer than a block
                gaps = np.flatnonzero(fold[data[end:end + BLOCK]] == 0)
                end = end + int(gaps[0]) if len(gaps) else min(end + BLOCK, last)
        folded = fold[data[at:end]]
        inside = folded != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        begins = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at
        first[begins] = inside[begins]
        s = np.flatnonzero(first)
        if len(s):
            power, inverse = _power_tables(len(folded))
            hashes.append(np.add.reduceat(_CODES[folded] * power[:len(folded)], s) * inverse[s])
            starts.append(s + at)
        at = end
    where = np.concatenate(starts)
    return mix(np.concatenate(hashes)), np.searchsorted(offsets, where, side="right") - 1, where

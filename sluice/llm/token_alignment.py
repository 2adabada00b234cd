"""How the tokens of two tokenizers line up in the same texts.

Both tokenizers cut a text into stretches of bytes.  Where both cut at the
same byte, the tokens before and after have nothing to do with each other.
Such cuts are found by divide and conquer: from the middle of an interval the
next shared cut on either side is looked up by bisection, what lies between
the two is one group, and the outer parts are searched in the same way.  All
intervals of one depth are searched at once.

A token pair is linked where the two overlap.  How often each pair is linked
in the whole corpus tells which pairs belong together.  Every task numbers the
pairs of a few megabytes of text, so that counts travel once for a pair and
not once for a link.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.llm.hashed_words import slices
from sluice.llm.word_bpe import byte_letters
from sluice.session import run_dir

#: How a byte-level vocabulary cuts texts before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups string, chunk long, links binary, "
           "pairs array<long>, times array<long>")
CHUNK = 3 << 20  # bytes of text; a task needs about a hundred times as much memory


class TokenizerPair:
    """Tokenizer A (byte-level, a JSON file's text) and B (pieces, a model file's bytes)."""

    def __init__(self, a: str, b: bytes) -> None:
        back = {letter: k for k, letter in enumerate(byte_letters())}
        ranks = {bytes(back[c] for c in token): k for token, k in json.loads(a)["model"]["vocab"].items()}
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b)
        pieces = self.b.id_to_piece(list(range(self.b.get_piece_size())))
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = list(map(len, ranks))
        self.b_sizes = np.array([len(p) for p in self.b_bytes])
        numbers = [str(k) for k in range(max(len(self.a_sizes), len(pieces)))]
        self.written = {mark: np.array([n + mark for n in numbers], object) for mark in ",|;"}

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Both tokenizers' ids of a text after a space, or none if either changes its bytes."""
        whole = f" {text}".encode()
        a, b = np.array(self.a.encode_ordinary(f" {text}"), np.int64), self.b.encode(text, num_threads=1)
        same = text and self.a_sizes[a].sum() == len(whole) and b"".join(map(self.b_bytes.__getitem__, b)) == whole
        return (a, np.array(b, np.int64)) if same else (np.zeros(0, np.int64), np.zeros(0, np.int64))

    def write_groups(self, a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of both sides by group with a mark after each, as in ``a1,a2|b1;a3|b2,b3;``."""
        out = np.empty(len(a) + len(b), object)
        a_text, b_text = self.written[","][a], self.written[","][b]
        a_text[left - 1], b_text[right - 1] = self.written["|"][a[left - 1]], self.written[";"][b[right - 1]]
        # before a token come all of its side, and those of the other side in earlier groups (for B, in its own one too)
        out[np.arange(len(a)) + np.repeat(np.concatenate([[0], right[:-1]]), np.diff(left, prepend=0))] = a_text
        out[np.arange(len(b)) + np.repeat(left, np.diff(right, prepend=0))] = b_text
        return out


def shared_cuts(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every common value of two rising arrays with the same last one: its place in each, plus one."""

    def nearest(at: np.ndarray, step: int, first: np.ndarray) -> np.ndarray:
        """The next places from ``at`` on whose value is in ``b``, or just before ``first``."""
        at = at.copy()
        looking = np.flatnonzero(at >= first)
        while len(looking):
            value = a[at[looking]]
            looking = looking[b[np.searchsorted(b, value)] != value]
            at[looking] += step
            looking = looking[at[looking] >= first[looking]]
        return at

    found = [np.zeros(0, np.int64)]
    first, end = np.zeros(min(len(a), 1), np.int64), np.full(min(len(a), 1), len(a))
    while len(first):  # all intervals of one depth at once; each ends with a shared cut
        middle = (first + end) // 2
        after, before = nearest(middle, 1, first), nearest(middle - 1, -1, first)
        found.append(after)
        # left and right parts side by side stay in order, which makes looking them up far faster
        first, end = np.stack([first, after + 1], 1).ravel(), np.stack([before + 1, end], 1).ravel()
        first, end = first[first < end], end[first < end]
    left = np.sort(np.concatenate(found))
    return left + 1, np.searchsorted(b, a[left]) + 1


def pack(places: np.ndarray) -> bytes:
    """Numbers in rising order as the steps between them, 255 standing for a step of 255 that leads to no number."""
    steps = np.diff(np.sort(places), prepend=0)
    out = np.full(int((steps // 255).sum()) + len(steps), 255, np.uint8)
    out[np.cumsum(steps // 255 + 1) - 1] = steps % 255
    return out.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(packed, np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps != 255]


@lru_cache(2)
def _tokenizers(a: str, b: bytes) -> TokenizerPair:
    return TokenizerPair(a, b)


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """``docs`` without text, with its tokens in groups between shared cuts.

    The tokenizers' files are read on the machine that calls this.  Adds
    ``n_a, n_b, n_groups, n_links`` and ``groups`` (ids by group, as in ``a1,a2|b1;a3|b2,b3``), and
    what ``score_links`` needs: ``links`` of one text number the ``pairs`` of
    its ``chunk``, which the chunk's first row has.  A pair is ``a * 2**32 + b``.
    Null and empty texts, and those whose bytes a tokenizer changes, have no
    tokens.  Added columns replace those of ``docs`` with the same names.
    """
    with open(byte_tokenizer, encoding="utf-8") as f, open(piece_model, "rb") as g:
        shared = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))
    added = StructType.fromDDL(ALIGNED)
    kept = [f for f in docs.schema if f.name.lower() not in {*added.names, "text"}]
    names = [f.name for f in kept]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, numbers = _tokenizers(*shared.value), count(TaskContext.get().partitionId() << 32)
        for part in (part for batch in batches for part in slices(batch, "text", CHUNK)):
            a, b = zip(*(tokenizers.encode(text or "") for text in part.column("text").to_pylist()))
            n_a, n_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
            a, b = np.concatenate(a), np.concatenate(b)
            a_ends, b_ends = np.cumsum(tokenizers.a_sizes[a]), np.cumsum(tokenizers.b_sizes[b])
            left, right = shared_cuts(a_ends, b_ends)  # ends of texts are shared cuts too
            written = tokenizers.write_groups(a, b, left, right)
            # each stretch between neighbouring ends lies in one token of each side
            at = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
            at = at[np.diff(at, prepend=0) > 0]
            pairs, place, times = np.unique((a[np.searchsorted(a_ends, at)] << 32) + b[np.searchsorted(b_ends, at)],
                                            return_inverse=True, return_counts=True)
            last = np.concatenate([[0], a_ends])[np.cumsum(n_a)]
            groups, links = (np.searchsorted(x, last, "right") for x in (a_ends[left - 1], at))
            stops = np.cumsum(n_a + n_b)
            texts = ["".join(written[s - n:s])[:-1] for s, n in zip(stops, n_a + n_b)]
            rest = [None] * (part.num_rows - 1)
            columns = [n_a, n_b, np.diff(groups, prepend=0), np.diff(links, prepend=0), texts, [next(numbers)] * part.num_rows,
                       [pack(p) for p in np.split(place, links[:-1])], [pairs, *rest], [times, *rest]]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in names), *(pa.array(v, t) for v, t in zip(columns, [
                    *[pa.int64()] * 4, pa.string(), pa.int64(), pa.binary(), *[pa.list_(pa.int64())] * 2]))], [*names, *added.names])

    return docs.select(*(f"`{c}`" for c in dict.fromkeys([*names, "text"]))).mapInArrow(align, StructType([*kept, *added]))


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` texts with ``n_best`` and ``count_sum`` in place of their links.

    A link's count is how many links of all texts have its pair.  ``count_sum``
    adds up the counts; ``n_best`` is how many links have the greatest count
    that any pair with their B token has.
    """
    path = run_dir(aligned.sparkSession, "token-links")
    aligned.write.option("compression", "zstd").parquet(path)
    rows = aligned.sparkSession.read.schema(aligned.schema).parquet(path)
    pairs = (rows.filter("pairs is not null").select(F.col("chunk").alias("part"), F.explode(F.arrays_zip("pairs", "times")).alias("p"))
             .select("part", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times")))
    counts = pairs.groupBy("pair").agg(F.sum("times").alias("links"))
    same_b = Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1))
    known = pairs.select("part", "pair").join(
        counts.select("pair", "links", (F.col("links") == F.max("links").over(same_b)).alias("best")), "pair")
    own = [f for f in aligned.schema if f.name not in ("chunk", "links", "pairs", "times")]
    schema = StructType([*own]).add("n_best", "long").add("count_sum", "long")

    def add(texts: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("pair")
        links, best = found.column("links").to_numpy(), found.column("best").to_numpy()
        places = [unpack(p) for p in texts.column("links").to_pylist()]
        columns = [pa.array([int(v[p].sum()) for p in places], pa.int64()) for v in (best, links)]
        return pa.table([*(texts.column(f.name) for f in own), *columns], schema.names)

    return rows.drop("pairs", "times").groupBy("chunk").cogroup(known.groupBy("part")).applyInArrow(add, schema)

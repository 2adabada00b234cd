"""Byte-pair encoding with word ends, and back, for tokenizers that drop white space and letter case.

Most words of a corpus are frequent ones.  They are counted over all texts,
encoded once and compiled into a lexicon that all processes of an executor map
into memory.  Words that it lacks are merged exactly, pair by pair in the
order of the vocabulary's merges.  Texts are cut into words with array
operations, so that only rare words cost Python time.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluice.llm.hashed_words import slices
from sluice.llm.text_columns import with_text_columns
from sluice.llm.word_lexicon import Lexicon, compile_lexicon
from sluice.session import run_dir

#: The only way of cutting words that this module knows: contractions, letters, single digits, other signs.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
SPACE, LETTER, NUMBER, SIGN, SPECIAL, UNASSIGNED = range(6)
BLOCK = 1 << 20
LONGEST = 32  # characters of a word that the lexicon may hold
_MARK = 0xD800  # surrogates, which no text has, stand for special tokens


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    table = np.array([UNASSIGNED if (c := unicodedata.category(chr(k))) == "Cn" else kinds.get(c[0], SIGN)
                      for k in range(0x110000)], np.uint8)
    table[[*range(9, 14), 0x85]] = SPACE
    return table


class WordBpe:
    """The model of a tokenizer file in JSON."""

    def __init__(self, written: str) -> None:
        whole = json.loads(written)
        if PATTERN not in written.replace("\\\\", "\\") or whole["model"].get("end_of_word_suffix") != WORD_END:
            raise ValueError("not a tokenizer with word ends of the known kind")
        self.written = written
        ids = whole["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in whole["added_tokens"]}
        self.specials = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.tokens = np.full(max(*ids.values(), *self.special.values(), 0) + 1, "", object)
        for token, k in [*ids.items(), *self.special.items()]:
            self.tokens[k] = token
        self.inner = [ids[c] for c in byte_letters()]
        self.last = [ids[c + WORD_END] for c in byte_letters()]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(whole["model"]["merges"])}
        self.classes = _classes()
        self.merged = lru_cache(1 << 18)(self.merge)

    @cached_property
    def library(self) -> Tokenizer:
        """Asked only about characters that this Python doesn't know yet."""
        return Tokenizer.from_str(self.written)

    def normal(self, text: str, known: bool = True) -> str:
        """Composed, in lower case; special tokens become marks."""
        if "<" in text and (found := self.specials.findall(text)):
            marks = [chr(_MARK + list(self.special).index(t)) for t in found] + [""]
            return "".join(self.normal(part, known) + mark for part, mark in zip(self.specials.split(text), marks))
        if text.isascii():
            return text.lower()
        # the capital sigma has one lower case here, wherever it stands
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower() if known else self.library.normalizer.normalize_str(text)

    def _class_of(self, code: int) -> int:
        parts = len(self.library.pre_tokenizer.pre_tokenize_str("a{0}a{0}{0}".format(chr(code))))
        return {1: LETTER, 2: SPACE, 5: NUMBER}.get(parts, SIGN)

    def words(self, texts: list[str], known: bool = True) -> tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All texts in normal form, one a line, their character codes, and each word's start, end and text."""
        normal = [self.normal(t, known) for t in texts]
        joined = "\n".join([*normal, ""])
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        kind = self.classes[codes]
        if (kind == UNASSIGNED).any():
            if known:
                return self.words(texts, known=False)
            for code in np.unique(codes[kind == UNASSIGNED]).tolist():
                kind[codes == code] = self._class_of(code)
        kind[(codes >= _MARK) & (codes < 0xE000)] = SPECIAL
        edge = np.ones(len(kind), bool)
        edge[1:] = kind[1:] != kind[:-1]
        edge |= (kind == NUMBER) | (kind == SPECIAL)
        # a lone apostrophe takes the letters of a contraction; those after it are a word of their own
        quote = np.flatnonzero((codes == ord("'")) & edge)
        quote = quote[kind[quote + 1] == LETTER]  # a line end follows every text
        for tail in ("s", "t", "m", "d", "re", "ve", "ll"):
            own = quote[codes[quote + 1] == ord(tail[0])]
            own = own[codes[own + len(tail)] == ord(tail[-1])]
            edge[own + 1] = False
            edge[own + len(tail) + 1] = True
        bounds = np.flatnonzero(edge)
        word = np.flatnonzero(kind[bounds] != SPACE)
        lines = np.cumsum([len(t) + 1 for t in normal])
        return joined, codes, bounds[word], bounds[word + 1] if len(word) else bounds[:0], np.searchsorted(lines, bounds[word], "right")

    def merge(self, word: str) -> list[int]:
        """The tokens of one word: of all neighbours that can merge, the pair first in the vocabulary does, the leftmost of equal ones."""
        data = word.encode()
        tokens: list[int] = [*(self.inner[b] for b in data[:-1]), self.last[data[-1]]]
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        waiting = [(*self.merges[pair], k, pair) for k, pair in enumerate(zip(tokens, tokens[1:])) if pair in self.merges]
        heapify(waiting)
        while waiting:
            _, new, k, pair = heappop(waiting)
            n = after[k]
            if n == len(tokens) or (tokens[k], tokens[n]) != pair:
                continue  # one of the two has merged since
            tokens[k], tokens[n] = new, -1
            after[k] = after[n]
            if after[n] < len(tokens):
                before[after[n]] = k
            for left, right in ((before[k], k), (k, after[k])):
                if left >= 0 and right < len(tokens) and (pair := (tokens[left], tokens[right])) in self.merges:
                    heappush(waiting, (*self.merges[pair], left, pair))
        return [t for t in tokens if t >= 0]

    def encode(self, texts: list[str], lexicon: Lexicon) -> list[np.ndarray]:
        """The token ids of every text."""
        joined, codes, start, end, text = self.words(texts)
        row = lexicon.find(codes, start, end)
        missing = np.flatnonzero(row < 0)
        more: list[list[int]] = []
        for a, b in zip(start[missing].tolist(), end[missing].tolist()):
            mark = ord(joined[a]) - _MARK
            more.append([list(self.special.values())[mark]] if 0 <= mark < len(self.special)
                        else self.merged(joined[a:b]) if b - a <= 2 * LONGEST else self.merge(joined[a:b]))
        ids = np.concatenate([lexicon.values, np.array([t for own in more for t in own], np.int32)])
        begins = np.concatenate([lexicon.begins, len(lexicon.values) + np.cumsum([len(own) for own in more], dtype=np.int64)])
        row[missing] = len(lexicon.begins) - 1 + np.arange(len(missing))
        size = begins[row + 1] - begins[row]
        stop = np.cumsum(size)
        flat = ids[np.arange(stop[-1] if len(stop) else 0) + np.repeat(begins[row] - stop + size, size)]
        cuts = np.concatenate([[0], stop])[np.searchsorted(text, np.arange(1, len(texts)))]
        return np.split(flat, cuts)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens with a space between them, as the vocabulary writes them: such a tokenizer has no way back to the bytes."""
        return " ".join(self.tokens[ids])


def pieces(text: str, most: int = BLOCK) -> Iterator[str]:
    """The text in stretches of about ``most`` characters that end before a space."""
    at = 0
    while at < len(text):
        end = text.find(" ", at + most)
        end = end if end >= 0 else len(text)
        yield text[at:end]
        at = end


def blocks(column: pa.Array) -> Iterator[list[str]]:
    """All texts at once, or a single one in pieces."""
    texts = [t or "" for t in column.to_pylist()]
    yield from ([p] for p in pieces(texts[0])) if len(texts) == 1 else [texts]


@lru_cache(2)
def _model(written: str) -> WordBpe:
    """One for each Python process, whatever tasks it runs."""
    return WordBpe(written)


@lru_cache(2)
def _lexicon(name: str) -> Lexicon:
    return Lexicon(SparkFiles.get(name))


def frequent_words(docs: DataFrame, written: str, most: int) -> list[str]:
    """The most frequent words of all texts, in normal form: at most so many, and of about equally frequent ones all or none."""
    shared = docs.sparkSession.sparkContext.broadcast(written)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, counts = _model(shared.value), Counter()

        def out() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
            counts.clear()
            return rows

        for batch in batches:
            for part in slices(batch, "text"):
                for some in blocks(part.column("text")):
                    joined, codes, start, end, _ = model.words(some)
                    short = (end - start <= LONGEST) & ((codes[start] < _MARK) | (codes[start] >= 0xE000))
                    counts.update(joined[a:b] for a, b in zip(start[short].tolist(), end[short].tolist()))
                if len(counts) > 500_000:
                    yield out()
        yield out()

    path = run_dir(docs.sparkSession, "word-counts")
    schema = "word string, n long"
    docs.select("text").mapInArrow(count, schema).groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path)
    words = docs.sparkSession.read.schema(schema).parquet(path)
    # levels of frequency, few whatever the corpus, tell where to stop; only words above it leave the executors
    level = F.floor(F.log2("n") * 16)
    above, least = 0, None
    for row in words.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        above += row.words
        if above > most:
            break
        least = row.level
    return [] if least is None else [r.word for r in words.filter(level >= least).select("word").collect()]


def share_file(spark: SparkSession, content: bytes, name: str) -> str:
    """Put a file into the shared work folder and from there on every executor; returns the name for ``SparkFiles.get``."""
    folder = run_dir(spark, name)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}.bin")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(content))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return path.getName()


def encode_words(docs: DataFrame, tokenizer: str, lexicon_words: int = 65_536, decode: bool = False) -> DataFrame:
    """``docs`` without text, with ``ids``: each token id as four bytes, lowest first.

    ``tokenizer`` is the path of a tokenizer file on the machine that calls
    this.  Special tokens count wherever a text spells them; none are added.
    With ``decode`` the column ``decoded`` has the text that the ids stand for.
    A null or empty text has no tokens.  ``lexicon_words`` bounds the lexicon,
    not what is encoded.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as f:
        written = f.read()
    model = WordBpe(written)
    words = frequent_words(docs, written, lexicon_words)
    name = share_file(spark, compile_lexicon({w: model.merge(w) for w in words}), "lexicon")
    shared = spark.sparkContext.broadcast(written)

    def encode(column: pa.Array) -> list[pa.Array]:
        own, lexicon = _model(shared.value), _lexicon(name)
        ids = [x for some in blocks(column) for x in own.encode(some, lexicon)]
        if len(column) == 1:
            ids = [np.concatenate([np.zeros(0, np.int32), *ids])]
        out = [pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())]
        return [*out, pa.array([own.decode(x) for x in ids], pa.string())] if decode else out

    return with_text_columns(docs, "ids binary" + ", decoded string" * decode, encode)

"""Personal data in whole texts, disguised forms included, with exact offsets.

Plain identifiers are found in the text as it is.  A transducer then rewrites
disguises (look-alike characters, digits spelled as words, "at" and "dot") and
remembers which source characters each rewritten stretch came from.  What is
found only in the rewritten text is mapped back to the source.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.text_columns import with_text_columns

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, place in KINDS, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like Latin ones; compatibility forms are added by rule below.
_LOOKALIKES = dict(zip("аеорсухіјѕԁһкмтвнАВЕКМНОРСТХУІЈЅοαντυρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "aeopcyxijsdhkmtbhABEKMHOPCTXYIJSoavtupABEZHIKMNOPTYX", strict=True))
_INVISIBLE = "­​‌‍⁠﻿"
# Endings accepted after a bare "dot"; in brackets any ending counts.
_ENDINGS = "com|org|net|edu|gov|info|biz|io|eu|uk|de|fr|es|it|nl|ch|at|us|ca|au|in|co|me|dev|app|example|test"
_DIGITS = {w: str(n) for n, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}


def _characters() -> dict[str, str]:
    out = dict(_LOOKALIKES)
    for code in (*range(0x80, 0x3000), *range(0xFE00, 0x10000), *range(0x1D400, 0x1D800)):
        c = chr(code)
        plain = str(unicodedata.decimal(c, "")) or unicodedata.normalize("NFKC", c)
        if len(plain) == 1 and plain in _LOCAL | {"@", "(", ")"}:
            out[c] = plain
    return out | dict.fromkeys(_INVISIBLE, "")


_PLAIN = _characters()
# Apart, since a character class is only fast without characters beyond the first plane.
_ODD_NEAR = re.compile("[" + re.escape("".join(c for c in _PLAIN if c < "\U00010000")) + "]")
_ODD_FAR = re.compile("[\U0001D400-\U0001D7FF]")
_ODD = re.compile(f"{_ODD_NEAR.pattern}|{_ODD_FAR.pattern}")
_WORDS = "|".join(_DIGITS)
_SPELLED = rf"\b(?:{_WORDS})(?:[ \-]+(?:{_WORDS}))+\b"
# A match never starts inside a run of spaces: trying each of them would take quadratic time.
_DISGUISE = re.compile(
    rf"(?P<at>(?<![ \t])[ \t]*(?:\[[ ]?at[ ]?\]|\([ ]?at[ ]?\)|\{{[ ]?at[ ]?\}}|<[ ]?at[ ]?>)[ \t]*"
    rf"|[ ]at[ ](?=[a-z0-9-]+(?:(?:[ ]dot[ ]|\.)[a-z0-9-]+)*[ ]dot[ ](?:{_ENDINGS})\b))"
    rf"|(?P<dot>(?<![ \t])[ \t]*(?:\[[ ]?dot[ ]?\]|\([ ]?dot[ ]?\)|\{{[ ]?dot[ ]?\}}|<[ ]?dot[ ]?>)[ \t]*|(?<=[a-z0-9])[ ]dot[ ](?=[a-z0-9]))"
    rf"|(?P<plus>\bplus[ ](?=(?:{_WORDS}|[0-9])))"
    rf"|(?P<digits>{_SPELLED})", re.IGNORECASE)
# No disguise but look-alike characters does without one of these, and few other texts have one.
_HINTS = ("dot", "plus ", *(f"{b}{gap}at" for b in "[({<" for gap in ("", " ")), *(w + gap for w in _DIGITS for gap in " -"))
# Tells, in lower case, whether _DISGUISE can match at all, in a fraction of its time.
_HINT_WORD = re.compile(rf"\b(?:dot\b|plus (?:{_WORDS}|[0-9])|(?:{_WORDS})[ -]+(?:{_WORDS})\b)|[\[({{<] ?at ?[\])}}>]")
_DIGIT = re.compile("[0-9]")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def find_plain(text: str) -> list[Span]:
    """Identifiers in their plain form; matches of one kind don't overlap."""
    out: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            out.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    if not _DIGIT.search(text):
        return out
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            out.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


class Rewritten:
    """A text built from copied and replaced stretches of a source, with the way back."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.begins: list[int] = []
        self.sources: list[tuple[int, int, bool]] = []
        self.size = 0

    def add(self, part: str, start: int, end: int, copied: bool = False) -> None:
        if part:
            self.parts.append(part)
            self.begins.append(self.size)
            self.sources.append((start, end, copied))
            self.size += len(part)

    def source(self, start: int, end: int) -> tuple[int, int, bool]:
        """The source offsets of a stretch, and whether anything in it was replaced."""
        first, last = bisect_right(self.begins, start) - 1, bisect_right(self.begins, end - 1) - 1
        a, b = self.sources[first], self.sources[last]
        changed = any(not self.sources[k][2] for k in range(first, last + 1))
        return (a[0] + start - self.begins[first] if a[2] else a[0],
                b[0] + end - self.begins[last] if b[2] else b[1], changed or last > first)


def _replace(text: str, pattern: re.Pattern, write) -> Rewritten:
    out, at = Rewritten(), 0
    for m in pattern.finditer(text):
        out.add(text[at:m.start()], at, m.start(), True)
        write(out, m)
        at = m.end()
    out.add(text[at:], at, len(text), True)
    return out


def _undisguise(out: Rewritten, m: re.Match) -> None:
    if m.lastgroup == "digits":
        for w in re.finditer(_WORDS, m[0], re.IGNORECASE):
            out.add(_DIGITS[re.sub("[ıİ]", "i", w[0]).lower()], m.start() + w.start(), m.start() + w.end())
    else:
        out.add({"at": "@", "dot": ".", "plus": "+"}[m.lastgroup], m.start(), m.end())


def find_personal_data(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and the further ones that only show once disguises are undone."""
    plain = find_plain(text)
    steps: list[Rewritten] = []
    if not text.isascii() and (_ODD_NEAR.search(text) or _ODD_FAR.search(text)):
        steps.append(_replace(text, _ODD, lambda out, m: out.add(_PLAIN.get(m[0], m[0]), m.start(), m.end())))
    now = "".join(steps[-1].parts) if steps else text
    low = now.lower()
    if any(hint in low for hint in _HINTS) and _HINT_WORD.search(low):
        steps.append(_replace(now, _DISGUISE, _undisguise))
        now = "".join(steps[-1].parts)
    more = []
    for start, kind, end in find_plain(now) if steps else ():
        changed = False
        for step in reversed(steps):
            start, end, here = step.source(start, end)
            changed |= here
        if changed and not any(k == kind and a < end and start < b for a, k, b in plain):
            more.append((start, kind, end))
    return plain, more


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))


def mark_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` without text, with counts of plain identifiers and all spans.

    Adds ``n_email, n_ip, n_card, n_phone``, ``base_sha256`` (of the plain spans
    as text) and ``spans`` (``kind:start:end`` in code points, end exclusive,
    by start).  A null text is empty.
    """
    def find(column: pa.Array) -> list[pa.Array]:
        rows = []
        for text in column.to_pylist():
            plain, more = find_personal_data(text or "")
            kinds = [k for _, k, _ in plain]
            rows.append((*(kinds.count(k) for k in range(4)), hashlib.sha256(written(plain).encode()).hexdigest(),
                         written(plain + more)))
        return [pa.array(v, t) for v, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.string()] * 2)]

    return with_text_columns(docs, "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
                             "spans string", find)


def redact(text: str) -> str:
    """The text with every identifier replaced by its kind, as in ``<email>``."""
    plain, more = find_personal_data(text)
    parts, at = [], 0
    for start, kind, end in sorted(plain + more):
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with identifiers replaced in ``text`` and ``n_chars`` brought up to date; a null text stays null."""
    def clean(column: pa.Array) -> list[pa.Array]:
        return [pa.array([None if t is None else redact(t) for t in column.to_pylist()], pa.string())]

    cleaned = with_text_columns(docs, "text string", clean)
    return cleaned.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns])

"""Main text of web pages, with a wrapper inferred for each host.

A page is read as a stream of text blocks, each known by the chain of elements
around it.  Pages of one host mostly come from one template, so their streams
are aligned one after another into a union-free regular expression, the
wrapper: neighbouring equal blocks become a repeated group, blocks that only
some streams have become optional, and blocks whose texts differ become slots.
Every slot counts its texts, copies of a page once.  A text that most pages
have in the same slot belongs to the template, inside a marked article too,
unless it is a heading there.  Of the rest, the article that the page marks is
the main text, or all of it on pages without one.

Every task aligns its share of the pages first and passes on one wrapper a host,
and these are joined in two steps, so a host with a third of all pages doesn't
load one task.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import reduce
from typing import NamedTuple
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import run_dir

#: What a block is part of: a marked article, or the page at large.
ARTICLE, BODY = "article", "body"
WRAPPERS = "host string, part int, wrapper string, pages long"
PARTS = 256

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|[^<]+|<""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+)""", re.I)
_RAW = ("script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "select", "object", "canvas")
_BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
              "figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table "
              "tbody tfoot thead tr ul".split())
_VOID = {"hr"}
_OUTSIDE = {"nav", "aside", "footer", "form", "menu", "dialog", "head", "button"}
# Words in class, id or role that mark what surrounds an article.  Names that begin like "has-" or "category-" say
# something else about their element.
_AROUND = re.compile(
    r"(?:^|\s)(?!(?:has|no|with|without|is|hide|show|category|tag|type|status|format|post|page)[_-])(?:\S*[_-])?(?:nav|navbar|navigation|menu|sidebar|side-bar|aside|footer|masthead|banner|cookies?|consent|notices?|alert|"
    r"ad|ads|advert|adverts|advertisement|advertising|sponsor|sponsored|promo|promotion|comments?|disqus|replies|"
    r"respond|share|sharing|social|related|recommended|breadcrumbs?|pagination|pager|newsletter|subscribe|signup|login|"
    r"popup|modal|overlay|widget|toolbar|search|skip-link|teaser|complementary|contentinfo)(?:$|[\s_-])", re.I)
_MAIN = re.compile(r"(?:^|\s)(?:main|main-content|article|article-body|post-content|entry-content|articlebody)(?:$|\s)", re.I)


class Block(NamedTuple):
    """One block of text; ``place`` names the chain of elements around it.

    ``doubt`` is how many elements around a marked article, itself included,
    are named like a sidebar or comments.  Other text named so is left out.
    """

    place: str
    zone: str
    text: str
    doubt: int = 0


def _names(attributes: str) -> str:
    return " ".join(n.strip("\"'") for n in _NAMES.findall(attributes))


def read_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, without those in menus, footers, forms and the like."""
    out: list[Block] = []
    stack: list[tuple[str, int, str | None, int]] = [("", 0, BODY, 0)]  # tag, hash of the chain, zone (None: left out), doubt
    no_more_spans = False
    opened: Counter[str] = Counter()
    text: list[str] = []

    def close_block() -> None:
        words = " ".join(html.unescape("".join(text)).split()) if text else ""
        text.clear()
        tag, chain, zone, doubt = stack[-1]
        if words and zone and (zone == ARTICLE or not doubt):
            out.append(Block(f"{tag}:{chain:x}", zone, words, doubt))

    at, size = 0, len(page)
    while at < size:
        m = _TOKEN.match(page, at)
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            if not m[0].startswith("<") or m[0] == "<":
                text.append(m[0])
        elif tag in _RAW:
            if not m[1] and not m[3].endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else size
        elif tag not in _BLOCKS and tag != "button":
            if tag in ("br", "td", "th", "img"):
                text.append(" ")
            elif tag == "span" and not (m[1] or no_more_spans) and _AROUND.search(_names(m[3])):
                end = page.find("</span>", at)
                no_more_spans = end < 0
                at = end if end >= 0 else at
        elif m[1]:
            if opened[tag]:
                close_block()
                while opened[tag] and (last := stack.pop()[0]):
                    opened[last] -= 1
                    if last == tag:
                        break
            elif tag == "p":
                close_block()
        else:
            close_block()
            if stack[-1][0] == "p" or tag == "li" and stack[-1][0] == "li":
                opened[stack.pop()[0]] -= 1
            if tag in _VOID:
                continue
            names = _names(m[3])
            _, chain, zone, doubt = stack[-1]
            marks = tag in ("article", "main") or bool(_MAIN.search(names))
            around = tag not in ("html", "body") and bool(_AROUND.search(names))
            if zone and (tag in _OUTSIDE or tag == "header" and zone == BODY or around and zone == ARTICLE and not marks):
                zone = None
            elif zone:
                doubt += around
                zone = ARTICLE if marks else zone
            sign = f"{tag} {re.sub('[0-9]+', '', names)}".encode()
            opened[tag] += 1
            # the same element within itself adds nothing to the chain
            stack.append((tag, chain if tag == stack[-1][0] and tag != "div" else crc32(sign, chain), zone, doubt))
    close_block()
    return out


class Slot(NamedTuple):
    """One part of a wrapper: the places of its blocks, and on how many pages it stood.

    ``texts`` has checksums of texts with the number of pages that have them
    here; ``widest`` is the most texts that one page has.
    """

    places: tuple[str, ...]
    repeated: bool
    optional: bool
    pages: int
    widest: int
    texts: dict[int, int]


def _checksum(block: Block) -> int:
    return crc32(block.text.encode(), crc32(block.place.encode()))


def _join(x: Slot, y: Slot, **changes) -> Slot:
    """One slot for the pages of both.

    Rare texts are forgotten: whenever there are over eight times as many as
    one page can have, all counts fall by that of the first one too many.  A
    count is thus too low by at most an eighth of the pages.
    """
    widest = max(x.widest, y.widest)
    texts = dict(x.texts)
    for text, n in y.texts.items():
        texts[text] = texts.get(text, 0) + n
    if len(texts) > 8 * widest:
        excess = sorted(texts.values(), reverse=True)[8 * widest]
        texts = {t: n - excess for t, n in texts.items() if n > excess}
    return Slot(x.places, x.repeated or y.repeated, x.optional or y.optional, x.pages + y.pages, widest, texts)._replace(**changes)


def fold(blocks: list[Block]) -> list[Slot]:
    """A page as a wrapper of its own: neighbouring repeats of one to three blocks become one repeated slot."""
    out: list[Slot] = []
    at, places = 0, [b.place for b in blocks]
    while at < len(places):
        for size in (1, 2, 3):
            group, end = places[at:at + size], at + size
            while places[end:end + size] == group:
                end += size
            if end > at + size:
                break
        else:
            size, end = 1, at + 1
        texts = dict.fromkeys(map(_checksum, blocks[at:end]), 1)
        out.append(Slot(tuple(places[at:at + size]), end > at + size, False, 1, len(texts), texts))
        at = end
    return out


def align(a: list[Slot], b: list[Slot]) -> list[Slot]:
    """One wrapper that fits all pages of both."""
    if not a or not b:
        return [s._replace(optional=True) for s in a or b]
    out: list[Slot] = []
    steps = SequenceMatcher(None, [s.places for s in a], [s.places for s in b], autojunk=False).get_opcodes()
    for kind, i, j, k, n in steps:
        if kind == "equal":
            out += map(_join, a[i:j], b[k:n])
        else:
            out += [s._replace(optional=True) for s in [*a[i:j], *b[k:n]]]
    merged: list[Slot] = []
    for s in out:  # neighbours that came to be equal are one repeated slot
        if merged and merged[-1].places == s.places:
            last = merged[-1]
            merged[-1] = _join(last, s, repeated=True, optional=last.optional and s.optional, pages=max(last.pages, s.pages))
        else:
            merged.append(s)
    return merged


def _write(wrapper: list[Slot]) -> str:
    return json.dumps([(*s[:-1], list(s.texts.items())) for s in wrapper])


def _read(text: str) -> list[Slot]:
    return [Slot(tuple(s[0]), *s[1:-1], dict(s[-1])) for s in json.loads(text)]


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``pages(host, html)`` -> ``host, wrapper`` (as text) ``, pages``, learnt from every distinct page.

    Pages with the same blocks are copies; ``pages`` counts them once.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [read_blocks(page.as_py() or "") for page in batch.column("html")]
            signs = [hashlib.sha256(json.dumps(b).encode()).hexdigest() for b in blocks]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(signs, pa.string()),
                                              pa.array([_write(fold(b)) for b in blocks], pa.string())],
                                             ["host", "sign", "wrapper"])

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, list[Slot]] = {}
        counts: Counter[str] = Counter()
        for batch in batches:
            for host, text in zip(batch.column("host").to_pylist(), batch.column("wrapper")):
                own = _read(text.as_py())
                wrappers[host] = align(wrappers[host], own) if host in wrappers else own
                counts[host] += 1
        part = TaskContext.get().partitionId() % PARTS
        yield pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.string()), pa.array([part] * len(wrappers), pa.int32()),
                                          pa.array([_write(w) for w in wrappers.values()], pa.string()),
                                          pa.array([counts[h] for h in wrappers], pa.int64())],
                                         ["host", "part", "wrapper", "pages"])

    def join(parts: pd.DataFrame) -> pd.DataFrame:
        whole = reduce(align, map(_read, sorted(parts["wrapper"])))
        return parts[["host", "part"]].iloc[:1].assign(wrapper=_write(whole), pages=parts["pages"].sum())

    distinct = (pages.select("host", "html").mapInArrow(read, "host string, sign string, wrapper string")
                .dropDuplicates(["host", "sign"]).sortWithinPartitions("host", "sign"))
    some = distinct.select("host", "wrapper").mapInArrow(local, WRAPPERS).groupBy("host", "part").applyInPandas(join, WRAPPERS)
    return some.groupBy("host").applyInPandas(join, WRAPPERS).drop("part")


def template_texts(wrapper: list[Slot], pages: int) -> set[int]:
    """Checksums of the texts that more than half of the ``pages`` have in the same slot, as counted."""
    return {t for s in wrapper for t, n in s.texts.items() if 2 * n > pages}


def main_text(blocks: list[Block], template: set[int]) -> str:
    """The blocks of the article, or of the page if none is marked, that don't belong to the template.

    Of marked articles, those with the least doubt count; if even they are in
    doubt, the text outside wins if it is longer.  An article of which the
    template seems to be the greater part, by blocks and by size, has near
    copies: it stays whole.  So does a page of which nothing would be left.
    """
    def size(some: list[Block]) -> int:
        return sum(len(b.text) for b in some)

    least = min((b.doubt for b in blocks if b.zone == ARTICLE), default=0)
    article = [b for b in blocks if b.zone == ARTICLE and b.doubt == least]
    kept = [b for b in article if _checksum(b) not in template or re.match("h[1-6]:", b.place)]
    if 2 * len(kept) <= len(article) and 2 * size(kept) < size(article):
        kept = article
    if not article or least:
        rest = [b for b in blocks if b.zone == BODY]
        rest = [b for b in rest if _checksum(b) not in template] or rest
        kept = kept if size(kept) >= size(rest) else rest
    return "\n\n".join(b.text for b in kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages(page_id, url, html)`` -> ``page_id, url, text, n_chars``, one row per page.

    Blocks are joined by an empty line.  A null or empty page has an empty
    text.  Pages without a host in their URL share one wrapper.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [template_texts(_read(w.as_py()), n.as_py()) for w, n in zip(batch.column("wrapper"), batch.column("pages"))]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array([sorted(t) for t in found], pa.list_(pa.int64()))],
                                             ["host", "template"])

    path, schema = run_dir(pages.sparkSession, "templates"), "host string, template array<long>"
    infer_wrappers(pages).mapInArrow(find, schema).write.parquet(path)
    templates = pages.sparkSession.read.schema(schema).parquet(path)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(read_blocks(page.as_py() or ""), set(template.as_py() or ()))
                     for page, template in zip(batch.column("html"), batch.column("template"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    schema = pages.select("page_id", "url").schema.add("text", "string").add("n_chars", "long")
    return pages.join(templates, "host", "left").mapInArrow(extract, schema)

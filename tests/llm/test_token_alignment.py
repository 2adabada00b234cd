"""Aligned tokens and link counts, compared with a plain count over all token pairs."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from sluice.llm.token_alignment import align_tokens, pack, score_links, shared_cuts, unpack
from sluice.llm.word_bpe import byte_letters

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(texts):
    """Per text: A ids, B ids, groups as text and links, from every pair of overlapping tokens."""
    lib, sp = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    lib.encode_special_tokens = True
    byte = {c: k for k, c in enumerate(byte_letters())}
    out = []
    for text in texts:
        whole = f" {text}".encode()
        a, b = lib.encode(f" {text}", add_special_tokens=False), sp.encode(text or "", out_type=int)
        parts = ([bytes(byte[c] for c in t) for t in a.tokens],
                 [bytes([int(p[3:5], 16)]) if sp.is_byte(k) else p.replace("▁", " ").encode() for k, p in zip(b, sp.id_to_piece(b))])
        if not text or any(b"".join(p) != whole for p in parts):
            out.append(([], [], "", []))
            continue
        (x, y) = ([(sum(map(len, p[:k])), sum(map(len, p[:k + 1]))) for k in range(len(p))] for p in parts)
        cuts = sorted({e for _, e in x} & {e for _, e in y})
        groups = ";".join("|".join(",".join(str(i) for i, (_, e) in zip(ids, own) if low < e <= high) for ids, own in ((a.ids, x), (b, y)))
                          for low, high in zip([0, *cuts], cuts))
        out.append((a.ids, b, groups, [(i, j) for i, (s, e) in zip(a.ids, x) for j, (t, f) in zip(b, y) if s < f and t < e]))
    return out


def test_shared_cuts():
    rnd = random.Random(1)
    for _ in range(300):
        a, b = (sorted({*rnd.sample(range(1, 60), rnd.randint(0, 40)), 60}) for _ in "ab")
        both = sorted(set(a) & set(b))
        left, right = shared_cuts(np.array(a), np.array(b))
        assert left.tolist() == [a.index(v) + 1 for v in both] and right.tolist() == [b.index(v) + 1 for v in both]
    assert [len(x) for x in shared_cuts(np.zeros(0, int), np.zeros(0, int))] == [0, 0]


@pytest.mark.parametrize("places", [[], [0], [0, 0, 3], [255], [254, 255, 256, 100_000], [510, 5, 5]])
def test_packed_numbers(places):
    assert unpack(pack(np.array(places, np.int64))).tolist() == sorted(places)


def test_links_and_groups(spark):
    rnd = random.Random(2)
    marks = ["the ", "token", "isation", "é", " ", "日本", "12", "345", "<|endoftext|>", "<s>", "'s", "\n", "-", "Über", "\t", "👩‍👧"]
    texts = [None, "", " ", "▁x", "a" * 500, "\x00", "ﬁ"] + ["".join(rnd.choices(marks, k=rnd.randint(1, 40))) for _ in range(120)]
    rows = [(k, t, "kept", "x") for k, t in enumerate(texts)] + [(None, texts[9], "kept", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars string, links string").repartition(3)
    got = score_links(align_tokens(docs, *FILES)).collect()
    wanted = plain([r[1] for r in rows])
    counts = Counter(link for *_, links in wanted for link in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    assert len(got) == len(rows)
    for r in got:
        a, b, groups, links = wanted[-1 if r.doc_id is None else r.doc_id]
        assert (r.n_a, r.n_b, r.groups, r.n_links, r.n_groups) == (len(a), len(b), groups, len(links), groups.count("|"))
        assert r.count_sum == sum(counts[x] for x in links) and r.n_best == sum(counts[x] == most[x[1]] for x in links)
    assert score_links(align_tokens(docs.limit(0), *FILES)).collect() == []

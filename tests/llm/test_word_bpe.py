"""Token ids and decoded texts, compared with the tokenizers library on made-up texts."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from sluice.llm.word_bpe import WordBpe, encode_words, pieces
from sluice.llm.word_lexicon import Lexicon, compile_lexicon, minimal_states

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", " ", "The cat's WE'LL don't 'tis ''s 's's 'rest o'clock's '", "x<|endoftext|>y <|startoftext|><|endoftext|>", "<|endoftext",
       "ÉCOLE É ΑΣ Σ ΣΑΣ İstanbul straße", "123 4½ ٣٤ ²", "a b c\x85d\x1ce​f", "՘ \U000323b0x Ᲊ Ɤ",
       "日本語 한국어 ภาษาไทย 👩‍👩‍👧 é ́", "a" * 3000, "ab" * 2000 + "!" * 999, "tab\tnew\nline\r\n", "\x00\x01", "'", "can't've"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def lexicon(tmp_path, words):
    path = tmp_path / "words.bin"
    path.write_bytes(compile_lexicon(words))
    return Lexicon(str(path))


def test_lexicon_finds_its_words_only(tmp_path):
    rnd = random.Random(1)
    words = {"".join(rnd.choices("abcdé𝔘", k=rnd.randint(1, 6))): rnd.choices(range(99), k=rnd.randint(1, 3)) for _ in range(700)}
    lex, ordered = lexicon(tmp_path, words), sorted(words)
    asked = ordered + ["", "a" * 9, "zz", *(w + "a" for w in ordered), *(w[:-1] for w in ordered)]
    codes = np.array([ord(c) for w in asked for c in w] + [10])
    end = np.cumsum([len(w) for w in asked])
    found = lex.find(codes, end - [len(w) for w in asked], end)
    assert [ordered[k] if k >= 0 else None for k in found] == [w if w in words else None for w in asked]
    assert all(lex.values[lex.begins[k]:lex.begins[k + 1]].tolist() == words[w] for k, w in enumerate(ordered))
    assert lexicon(tmp_path, {}).find(codes, end[:3] - 1, end[:3]).tolist() == [-1] * 3


def test_automaton_shares_endings():
    states = minimal_states(sorted(a + b for a in ("walk", "talk", "look") for b in ("", "ed", "ing")))
    assert len(states) == len(set(states)) == 11


def test_same_ids_as_the_library(spark, library):
    rnd = random.Random(2)
    marks = list("abcdeé'sßΣ 12.,-<|>\n") + ["the ", "'re", "<|endoftext|>", "İ", "ﬁ", "́"]
    texts = ODD + ["".join(rnd.choices(marks, k=rnd.randint(1, 60))) for _ in range(300)]
    rows = [(k, t, "kept", None) for k, t in enumerate(texts)] + [(None, None, None, None), (0, texts[2], "again", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string, ids string").repartition(3)
    got = encode_words(docs, FILE, lexicon_words=50, decode=True).collect()
    assert len(got) == len(rows)
    for r in got:
        text = None if r.doc_id is None else texts[2] if r.doc_id == 0 and len(r.ids) > 0 else texts[r.doc_id]
        wanted = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == wanted, text
        assert r.decoded == library.decode(wanted, skip_special_tokens=False)
    assert encode_words(docs.limit(0), FILE).collect() == []


def test_long_texts_are_cut_between_words(library, tmp_path):
    text = "It's a long  text, " * 50
    parts = list(pieces(text, 100))
    assert "".join(parts) == text and len(parts) == 10
    model = WordBpe(open(FILE, encoding="utf-8").read())
    ids = np.concatenate([model.encode([p], lexicon(tmp_path, {}))[0] for p in parts])
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_every_character_as_the_library_reads_it(library, tmp_path):
    model, none = WordBpe(library.to_str()), lexicon(tmp_path, {})
    chars = [chr(k) for k in range(0x110000) if not 0xD800 <= k < 0xE000]
    texts = [" ".join(f"a{c}a{c}{c}" for c in chars[k:k + 500]) for k in range(0, len(chars), 500) if k < 0x20000]
    for text, own in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert model.encode([text], none)[0].tolist() == own.ids

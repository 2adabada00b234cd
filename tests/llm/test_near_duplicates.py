import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sluice.llm.hashed_words import hash_words
from sluice.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups, range_counts, shingle_sets

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, width, percent):
    sets = {i: shingles(t, width) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def made_up_rows():
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choices("abcdeé", k=3))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rnd.choice([3, 20, 60, 200]))]
        texts.append(" ".join(base))
        for _ in range(rnd.randint(0, 8)):  # near copies with more and more edits
            copy = list(base)
            for _ in range(rnd.randint(0, 3)):
                copy[rnd.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += ["", None, "  \n", "One", "one", "one two", "ONE\ttwo", "two one", "É é", texts[0].upper(), "x" * 3_000_000]
    return [(k * 3 + 1, t) for k, t in enumerate(texts)]


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80), (1, 50)])
def test_groups_match_comparing_all_pairs(spark, width, percent):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(df, width, percent).collect()}
    expect = brute_force(rows, width, percent)
    assert got == expect


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (None, "a b c d e f", "y"), (2, "a b c d e f", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicate_groups(df).collect())
    assert got == [(0, 0), (1, 1), (1, 1), (2, 1)]
    kept = keep_one_of_each_group(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 1]
    assert near_duplicate_groups(df.limit(0)).collect() == []


def test_words_do_not_depend_on_their_place():
    texts = pa.array(["one two  one", None, "", "two", "\x00 one"])
    words, text, start = hash_words(texts)
    assert text.tolist() == [0, 0, 0, 3, 4, 4]
    assert words[0] == words[2] == words[5] and words[1] == words[3] and len(set(words.tolist())) == 3
    assert start.tolist()[:3] == [0, 4, 9]


def test_range_counts_add_up():
    for n in (0, 1, 7, 8, 1000):
        s = shingle_sets(pa.array([" ".join(map(str, range(n)))]), 1)[0]
        assert len(s) == n and range_counts(s).sum() == n and np.all(s[1:] > s[:-1])

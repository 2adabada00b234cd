"""Text-topic and log queries against brute force over the same rows."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sluice.plans import catalog


def _texts(spark, data_dir, name="text_log"):
    rows = spark.read.parquet(f"{data_dir}/{name}.parquet").collect()
    return rows, [None if r.value is None else bytes(r.value).decode("utf-8", "replace") for r in rows]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_substring_filters(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, texts = _texts(spark, data_dir)
    got = Counter(r.value for r in catalog.filter_contains(spark, data_dir).collect())
    assert got == Counter(t for t in texts if t and "india" in t)
    got = Counter(r.value for r in catalog.filter_contains_ignore_case(spark, data_dir).collect())
    assert got == Counter(t for t in texts if t and "india" in t.casefold())
    got = Counter((r.key, r.value) for r in catalog.filter_and_rekey(spark, data_dir).collect())
    assert got == Counter(("IN", t) for t in texts if t and "india" in t)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_country_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows, texts = _texts(spark, data_dir)
    seen, expect = set(), Counter()
    for r, t in zip(rows, texts):
        if (r.topic, r.partition, r.offset) in seen:
            continue
        seen.add((r.topic, r.partition, r.offset))
        tag = None
        if t is not None and ":" in t:
            tag = "".join("i" if c == "İ" else c.lower() if c != "Σ" else "σ" for c in t.split(":", 1)[0].strip()) or None
        expect[tag] += 1
    assert Counter({r.country: r.n_messages for r in catalog.country_counts(spark, data_dir).collect()}) == expect


def test_route_by_rules(spark, sf001):
    _, texts = _texts(spark, sf001)
    rules = spark.read.parquet(f"{sf001}/route_rules.parquet").collect()
    expect = Counter()
    for t in texts:
        for r in rules:
            if r.active and r.needle and t is not None and r.needle in t:
                expect[(r.rule_id, r.output_topic, r.out_key, t)] += 1
    got = Counter(tuple(r) for r in catalog.route_by_rules(spark, sf001).collect())
    assert got == expect
    streamed = Counter(tuple(r) for r in catalog.route_by_rules_stream(spark, sf001).collect())
    assert streamed == expect


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_hot_keys_and_heavy_hitters(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    rows, _ = _texts(spark, sf001, "change_log")
    keys = [None if r.key is None else bytes(r.key).decode("utf-8", "replace") for r in rows]
    counts = Counter(keys)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is not None, kv[0] or ""))[:20]
    got = [(r.rank, r.key, r.n) for r in catalog.hot_keys(spark, sf001).collect()]
    assert got == [(i + 1, k, n) for i, (k, n) in enumerate(ranked)]
    n = sum(v for k, v in counts.items() if k is not None)
    heavy = {r.key: r.n_approx for r in catalog.approx_hot_keys(spark, sf001).collect()}
    for k, c in counts.items():
        if k is None:
            continue
        if c >= 0.01 * n:
            assert k in heavy
        if c < 0.009 * n:
            assert k not in heavy
        if k in heavy:
            assert abs(heavy[k] - c) <= 0.001 * n


def test_size_quantiles_and_distinct(spark, sf001):
    sizes = {}
    for name in ("change_log", "text_log", "dead_letters"):
        for r in spark.read.parquet(f"{sf001}/{name}.parquet").select("topic", "value").collect():
            if r.value is not None:
                sizes.setdefault(r.topic, []).append(len(r.value))
    for r in catalog.value_size_quantiles(spark, sf001).collect():
        s = sorted(sizes[r.topic])
        assert r.n == len(s) and r.max_bytes == s[-1]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = math.ceil(q * len(s))
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * len(s)
    valid = catalog.strict(spark, sf001).filter("error is null and FacilityID is not null and FacilityID != ''")
    exact = {r.day: r.n for r in valid.selectExpr("to_date(timestamp) as day", "FacilityID")
             .groupBy("day").agg(F.count_distinct("FacilityID").alias("n")).collect()}
    for r in catalog.approx_distinct_facilities_daily(spark, sf001).collect():
        assert abs(r.n_facilities_approx - exact[r.day]) <= 0.05 * exact[r.day]


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    def rows(name):
        df = getattr(catalog, name)(spark, sf001)
        return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())

    names = ["failure_rate_by_hour", "dead_letter_summary", "typed_projection", "replay_window_counts"]
    before = {n: rows(n) for n in names}
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert {n: rows(n) for n in names} == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_case_fold_matches_unicode_folding_over_the_bmp(spark):
    import unicodedata

    from sluice.functions.text import case_fold
    chars = [chr(i) for i in range(0x20, 0x10000)
             if not 0xD800 <= i < 0xE000 and unicodedata.category(chr(i)) not in ("Cn", "Co", "Cs")]
    df = spark.createDataFrame([(c,) for c in chars], "c string")
    bad = [r.c for r in df.select("c", case_fold(F.col("c")).alias("f")).collect() if r.f != r.c.casefold()]
    assert bad == []


def test_simple_lower_over_the_bmp(spark):
    import unicodedata

    from sluice.functions.text import simple_lower
    chars = [chr(i) for i in range(0x20, 0x10000)
             if not 0xD800 <= i < 0xE000 and unicodedata.category(chr(i)) not in ("Cn", "Co", "Cs")]
    df = spark.createDataFrame([(c,) for c in chars], "c string")
    expect = {c: ("i" if c == "İ" else c.lower()) for c in chars}  # simple mapping: capital dotted I to i
    bad = [r.c for r in df.select("c", simple_lower(F.col("c")).alias("l")).collect() if r.l != expect[r.c]]
    assert bad == []
    words = spark.createDataFrame([("ΟΔΟΣ",)], "c string").select(simple_lower(F.col("c")).alias("l")).collect()
    assert words[0].l == "οδοσ"  # no final-sigma form under simple mapping


def test_strip_space_over_the_bmp(spark):
    import unicodedata

    from sluice.functions.text import strip_space
    chars = [chr(i) for i in range(0x0, 0x10000)
             if not 0xD800 <= i < 0xE000 and unicodedata.category(chr(i)) not in ("Cn", "Co", "Cs")]
    df = spark.createDataFrame([(c + "x" + c,) for c in chars], "c string")
    bad = [r.c for r in df.select("c", strip_space(F.col("c")).alias("s")).collect() if r.s != r.c.strip()]
    assert bad == []

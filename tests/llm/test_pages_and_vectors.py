import math
import random
import time
from datetime import datetime
from functools import reduce

import numpy as np

from sluice.llm.page_text import ARTICLE, BODY, align, extract_main_text, fold, main_text, read_blocks, template_texts
from sluice.llm.revisits import resolve_revisits
from sluice.llm.vector_search import NONE, reached_shards, scaled_vectors, search_shard, space_cells, top_inner_products

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/x">Menu</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>A &amp; B</h1><p>One <b>two<br>three&nbsp; four.<p>Five<form><input><p>Mail</p></form>
<div class="ad">Buy</div><ul><li>x<li>y</ul><section id="comments"><p>First!</p></section></article>
<aside>More</aside><footer>&copy; us</footer>"""


def test_article_without_its_surroundings(spark):
    rows = [(1, "http://h.example/1", PAGE), (2, "http://h.example/2", None), (3, None, ""), (4, "x", "no tags  at\nall"),
            (5, "http://h.example/3", "<p>" + "long " * 300_000 + "</p><!-- open"), (6, None, "<div" * 3000)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in extract_main_text(df).collect()}
    assert got[1].text == "A & B\n\nOne two three four.\n\nFive\n\nx\n\ny"
    assert got[1].n_chars == len(got[1].text)
    assert got[2].text == got[3].text == "" and got[4].text == "no tags at all"
    assert got[5].n_chars == 5 * 300_000 - 1
    assert len(got) == 6 and extract_main_text(df.limit(0)).collect() == []


def test_wrapper_tells_template_from_text(spark):
    """Pages without a marked article: what every page of the host repeats goes."""
    page = lambda k: f"<div class='t'>Welcome to us</div><div class='c'><p>{'</p><p>'.join(f'{k} {j}' for j in range(k % 4 + 1))}</p></div>"
    df = spark.createDataFrame([(k, f"http://a.example/{k}", page(k)) for k in range(30)],
                               "page_id long, url string, html string").repartition(4)
    for r in extract_main_text(df).collect():
        assert r.text == "\n\n".join(f"{r.page_id} {j}" for j in range(r.page_id % 4 + 1))


def test_copies_of_a_page_are_no_template(spark):
    """A block that only the copies of one page have is their text, not the host's template."""
    page = lambda k: f"<div class='t'>Welcome to us</div><div class='c'><p>{k}</p></div>"
    quoted = "<div class='t'>Welcome to us</div><div class='c'><p>own</p><blockquote>Said once</blockquote></div>"
    rows = [(k, f"http://a.example/{k}", page(k) if k < 20 else quoted) for k in range(50)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    for r in extract_main_text(df).collect():
        assert r.text == (str(r.page_id) if r.page_id < 20 else "own\n\nSaid once")


def test_wrapper_decides_on_pages_with_an_article_too(spark):
    """Template text inside the article goes, and a teaser doesn't hide the main text."""
    inside = lambda k: f"<article><h1>T {k}</h1>{''.join(f'<p>{k} {j}</p>' for j in range(k % 3 + 1))}<p>Thanks for reading</p></article>"
    teaser = lambda k: f"<article class='teaser'><p>See {k}</p></article><div><p>{f'Long {k} ' * 9}</p></div>"
    rows = [(k, f"http://{'a' if k < 30 else 'b'}.example/{k}", (inside if k < 30 else teaser)(k)) for k in range(60)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    for k, text in ((r.page_id, r.text) for r in extract_main_text(df).collect()):
        assert text == ("\n\n".join([f"T {k}", *(f"{k} {j}" for j in range(k % 3 + 1))]) if k < 30 else
                        f"{f'Long {k} ' * 9}".strip())


def text_of(page):
    return main_text(read_blocks(page), set())


def test_class_names_never_hide_a_marked_article():
    """Blog software names elements after categories, layouts and the like."""
    for page in ("<article class='post category-social'><p>Text</p></article>", "<article class='post tag-search'><p>Text</p></article>",
                 "<main class='no-sidebar'><p>Text</p></main>", "<div class='site has-sidebar'><article><p>Text</p></article></div>",
                 "<div class='widget'><article class='social'><p>Text</p></article></div>",
                 "<article><p>Text</p></article><div>" + "Long links beside it. " * 50 + "</div>",
                 "<div class='promo-page'><article><p>Text</p><div class='comments'><article class='comment'><p>No!</p></article></div></article></div>"):
        assert text_of(page) == "Text", page
    assert text_of("<div class='sidebar'><p>Links</p></div><div class='site-footer'>Us</div>") == ""
    assert text_of("<div class='site has-sidebar'><p>Text</p></div>") == "Text"


def test_malformed_pages_take_no_longer():
    start = time.perf_counter()
    for part in ("<!", "<?", "<a \"", "<span class=ad>", "<p", "<div>", "<!--"):
        read_blocks(part * 100_000)
    assert time.perf_counter() - start < 10


def test_odd_pages_leave_the_template_as_it_is(spark):
    """Headings that articles share stay; what most pages repeat goes, however many don't; near copies stay whole."""
    page = lambda k: f"<article><h2>Summary</h2><p>Own {k}, at some length</p><p>{'Odd one' if k == 7 else 'Sign up now'}</p></article>"
    near = lambda k: f"<article><p>A text with two addresses.</p><p>And {k}</p></article>"
    rows = [(k, f"http://{'a' if k < 31 else 'b'}.example/{k}", (page if k < 31 else near)(k)) for k in range(33)]
    rows += [(k, f"http://c.example/{k}", f"<div>Welcome</div><p>Page {k}</p>") for k in (40, 41)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)).collect()
    for k, text in ((r.page_id, r.text) for r in got):
        own = f"Summary\n\nOwn {k}, at some length" + "\n\nOdd one" * (k == 7)
        assert text == (own if k < 31 else f"A text with two addresses.\n\nAnd {k}" if k < 33 else f"Page {k}")


def test_slot_counts_keep_frequent_texts():
    """Whatever order pages come in, a text that most have is found, and one that few have isn't."""
    rnd = random.Random(5)
    for often in (0.7, 0.3):
        pages = [fold(read_blocks(f"<p>{rnd.random()}</p><p>{'Same' if rnd.random() < often else k}</p><p>{k}</p>")) for k in range(400)]
        parts = [reduce(align, pages[k::7]) for k in range(7)]
        assert len(template_texts(reduce(align, parts), 400)) == (often > 0.5)


def test_alignment_finds_repeats_and_optional_parts():
    parts = lambda html: fold(read_blocks(html))
    one = parts("<h1>a</h1><p>b</p><p>c</p>")
    assert [(len(s.places), s.repeated) for s in one] == [(1, False), (1, True)]
    both = align(one, parts("<h1>a</h1><h2>new</h2><p>d</p>"))
    assert [(s.repeated, s.optional) for s in both] == [(False, False), (False, True), (True, False)]
    assert both[0].pages == 2 and len(template_texts(both, 2)) == 1
    rows = parts("".join(f"<h3>{k}</h3><p>{k}</p>" for k in range(4)))
    assert [(len(s.places), s.repeated) for s in rows] == [(2, True)]
    assert {b.zone for b in read_blocks("<main><p>x</p></main><p>y</p>")} == {ARTICLE, BODY}


def brute_force(rows, k, asks):
    ok = {i: np.floor(256 * np.array(v, float)).astype(int) for i, v in rows
          if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = {}
    for i in (i for i in ok if asks(i)):
        scores = sorted((-int(ok[i] @ v), j) for j, v in ok.items() if j != i and len(v) == len(ok[i]))
        out[i] = [(j, -s) for s, j in scores[:k]]
    return out


def test_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("sluice.llm.vector_search.SHARD_ROWS", 150)
    monkeypatch.setattr("sluice.llm.vector_search.QUERY_ROWS", 20)
    rnd = random.Random(9)
    rows = [(k, [rnd.choice([rnd.gauss(0, 1), 0.5]) for _ in range(6)]) for k in range(500)]
    rows += [(k, [0.5] * 6) for k in range(500, 900)]  # many equal vectors
    rows += [(1000, None), (1001, [None] * 6), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6), (None, [1.0] * 6), (1010, [1.0])]
    vectors = scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = {}
    for r in top_inner_products(vectors, vectors.filter("vec_id % 10 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    expect = {i: v for i, v in brute_force(rows, 5, lambda i: i % 10 == 0).items() if v}
    assert got == expect
    assert top_inner_products(vectors.limit(0), vectors.limit(0), 5).collect() == []


def test_products_beyond_exact_doubles():
    points = np.array([[2.0 ** 30, 1.0], [2.0 ** 30, 2.0], [2.0 ** 30, 3.0]])
    q, i, s = search_shard(np.arange(3), points, np.array([9]), np.array([[2.0 ** 30, 1.0]]), np.array([NONE]), 2)
    assert i.tolist() == [2, 1] and s.tolist() == [2 ** 60 + 3, 2 ** 60 + 2]


def test_best_vectors_with_great_scores(spark):
    """Scores beyond the exact range of doubles, in more shards than one."""
    rnd = random.Random(6)
    rows = [(k, [float(2 ** 30 + rnd.randint(0, 9)), float(rnd.randint(-9, 9))]) for k in range(40)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    for shard_rows in (10, 8192):
        got = {}
        for r in top_inner_products(vectors, vectors.filter("vec_id < 4"), 3, shard_rows=shard_rows).collect():
            got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
        for q in range(4):
            scores = sorted((-sum(int(a) * int(b) for a, b in zip(rows[q][1], v)), k) for k, v in rows if k != q)[:3]
            assert got[q] == {n + 1: (k, -s) for n, (s, k) in enumerate(scores)}


def test_queries_skip_shards_that_cannot_reach_their_score(spark):
    asked = spark.createDataFrame([(1, [4.0, 1.0], 2, 7, 0, 40), (2, [-1.0, 0.0], 2, 8, 0, int(NONE)), (3, [1.0], 1, 7, 0, 0)],
                                  "asker long, query array<double>, length int, shard long, block int, least long")
    boxes = spark.createDataFrame([(2, 7, [9.0, 0.0], [10.0, 1.0]), (2, 8, [-9.0, 0.0], [9.0, 3.0]), (2, 9, [9.0, 0.0], [9.0, 4.0])],
                                  "length int, shard long, low array<double>, high array<double>")
    for areas in (1, 3):
        assert {(r.asker, r.shard, r.least) for r in reached_shards(asked, boxes, 1, areas).collect()} == {
            (1, 9, 40), (2, 7, int(NONE)), (2, 9, int(NONE))}


def test_neighbours_share_a_cell_of_space(spark):
    rows = [(k, [float(k % 4 * 100 + k % 3), float(k % 5)]) for k in range(400)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    cells = {(r.vec_id % 4, r.cell) for r in vectors.select("vec_id", space_cells(vectors, 4).alias("cell")).collect()}
    assert len(cells) == len({cell for _, cell in cells}) == 4


def test_revisits(spark):
    day = lambda d: datetime(2024, 1, d)
    rows = [  # made-up captures
        (1, "http://A.example/x?b=1&a=2", day(1), 200, {"ETag": '"v1"', "Content-Type": "text/html", "X": "old"}),
        (2, "https://a.example:443/x?a=2&b=1#top", day(2), 304, {"etag": 'W/"v1"', "Content-Type": "no", "x": "new", "X-Hop": "1", "Connection": "X-Hop"}),
        (3, "http://a.example/x?a=2&b=1", day(3), 200, {"ETag": '"v2"'}),
        (4, "http://a.example/x?a=2&b=1", day(4), 304, {"ETag": '"v1"'}),
        (5, "http://a.example/x?a=2&b=1", day(5), 304, None),
        (6, "http://a.example/", day(1), 304, {}),
        (7, None, day(9), 304, {}), (8, "http://a.example/x?a=2&b=1", None, 304, {}),
        (9, "http://a.example/x?a=2&b=1", day(9), 404, {}),
    ]
    df = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, headers map<string,string>")
    got = {r.record_id: r for r in resolve_revisits(df).collect()}
    assert {k: (r.response_id, r.outcome) for k, r in got.items()} == {
        2: (1, "resolved"), 4: (3, "etag_differs"), 5: (3, "resolved"), 6: (None, "no_response"),
        7: (None, "no_response"), 8: (None, "no_response")}
    assert got[2].headers == {"etag": 'W/"v1"', "content-type": "text/html", "x": "new"}
    assert got[5].headers == {"etag": '"v2"'} and got[4].headers is None
    assert resolve_revisits(df.limit(0)).collect() == []


def test_revisits_against_a_plain_search(spark):
    """Made-up captures, some without id, on ports that are the default of one scheme only."""
    rnd = random.Random(8)
    urls = {"http://h.example/": "h", "http://H.example:80": "h", "https://h.example:443/#x": "h", "http://h.example:443/": "h:443",
            "https://h.example:80/": "h:80", "http://h.example/b": "b"}
    rows = [(k if rnd.random() < 0.7 else None, rnd.choice(list(urls)), datetime(2024, 1, 1, k // 60, k % 60), rnd.choice([200, 304, 304, 500]),
             {"N": str(k)}) for k in range(300)]
    df = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, headers map<string,string>")
    wanted, last = [], {}
    for i, url, at, status, headers in rows:
        if status == 200:
            last[urls[url]] = i
        elif status == 304:
            known = urls[url] in last
            wanted.append((at, i, last.get(urls[url]), "resolved" if known else "no_response", headers["N"] if known else None))
    got = [(r.captured_at, r.record_id, r.response_id, r.outcome, r.headers and r.headers["n"]) for r in resolve_revisits(df.repartition(5)).collect()]
    assert sorted(got, key=lambda r: r[0]) == wanted

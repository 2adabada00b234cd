import random
import re
import time


from sluice.llm.decontamination import build_windows, mark_contamination, remove_contaminated, scan
from sluice.llm.personal_data import (_DISGUISE, _HINT_WORD, _HINTS, _luhn, find_personal_data, find_plain, mark_personal_data,
                                      redact, redact_personal_data)


def reference_plain(text):
    """The definitions of the plain identifiers, word for word."""
    out = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append((m.start(), 0, m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            out.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def test_plain_identifiers_match_their_definitions():
    rnd = random.Random(2)
    # made-up numbers and addresses
    parts = ["a@b.c", "x_y@", "@", ".", "1.2.3.4", "256.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "+", " ", "-",
             "7", "00", "é", "d.e", "_", "%", "4111111111111111", "(", ")"]
    for _ in range(4000):
        text = "".join(rnd.choices(parts, k=rnd.randint(1, 12)))
        assert find_plain(text) == reference_plain(text), text


def test_disguised_identifiers_map_back_to_the_source():
    # made-up numbers and addresses
    cases = {
        "write to jo.li [at] mail [dot] example [dot] com now": "jo.li [at] mail [dot] example [dot] com",
        "write to jo at mail dot com now": "jo at mail dot com",
        "write to jo.li [at] mail.example.com now": "jo.li [at] mail.example.com",
        "write to jo(at)mail.example.com now": "jo(at)mail.example.com",
        "call plus 49 30 1234567 now": "plus 49 30 1234567",
        "card one oh one oh one oh one oh one oh oh oh oh oh oh oh!": "one oh one oh one oh one oh one oh oh oh oh oh oh oh",
        "mail ｊｏ＠ｍａｉｌ．ｃｏｍ é": "ｊｏ＠ｍａｉｌ．ｃｏｍ",
        "mail jо@mail.com": "jо@mail.com",
        "card ４１１１ 1111 1111 1111!": "４１１１ 1111 1111 1111",
        "plus one five five five zero one zero nine nine nine nine.": "plus one five five five zero one zero nine nine nine nine",
    }
    for text, hidden in cases.items():
        _, more = find_personal_data(text)
        assert hidden in [text[a:b] for a, _, b in more], text
    for clean in ("Look at the dot on the map", "We met at noon. One two three.", "Été à 10 m² at home", ""):
        assert find_personal_data(clean) == ([], [])


def test_no_disguise_is_passed_over():
    rnd = random.Random(5)
    # made-up disguises
    parts = ["at", "AT", "dot", "Dot", "plus", "one", "oh", "Six", "fıve", "4", "com", "jo", " ", " ", " ", "-", "[", "]", "(", ")", "<", ">", "{", "}", "."]
    for _ in range(20_000):
        text = "".join(rnd.choices(parts, k=rnd.randint(2, 9)))
        low = text.lower()
        if _DISGUISE.search(text) and "ı" not in text:
            assert any(hint in low for hint in _HINTS) and _HINT_WORD.search(low), text
        find_personal_data(text)


def test_personal_data_columns(spark):
    rows = [(1, "a@b.c 1.2.3.4", 13), (2, None, None), (3, "", 0), (4, "x" * 200_000 + " +1 555 010 9999", 9)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = {r.doc_id: r for r in mark_personal_data(df).collect()}
    assert got[1].spans == "email:0:5,ip:6:13" and (got[1].n_email, got[1].n_ip) == (1, 1)
    assert got[2].spans == got[3].spans == "" and got[2].base_sha256 == got[3].base_sha256
    assert got[4].spans == "phone:200001:200016"
    clean = {r.doc_id: r for r in redact_personal_data(df).collect()}
    assert clean[1].text == "<email> <ip>" and clean[1].n_chars == 12 and clean[2].text is None
    assert redact("nothing here") == "nothing here"
    assert redact("to jo(at)mail.example.com or plus 49 30 1234567.") == "to <email> or <phone>."  # made up
    assert mark_personal_data(df.limit(0)).collect() == []


def test_runs_of_spaces_take_no_longer():
    start = time.perf_counter()
    assert find_personal_data("a dot" + " " * 1_000_000 + "b one" + " \t" * 500_000)[1] == []
    assert time.perf_counter() - start < 10


def test_names_of_other_columns_stay(spark):
    df = spark.createDataFrame([(1, "a@b.c", "x", "y", 3)], "doc_id long, text string, _redacted string, row string, n_chars int")
    assert [tuple(r) for r in redact_personal_data(df).collect()] == [(1, "<email>", "x", "y", 7)]


def brute_force_hits(text, items, window):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    doc, hits, found = words(text), set(), set()
    for item, body in items:
        own = words(body)
        for k in range(max(1, len(own) - window + 1) if own else 0):
            part = own[k:k + window]
            for j in range(len(doc) - len(part) + 1):
                if doc[j:j + len(part)] == part:
                    hits |= set(range(j, j + len(part)))
                    found.add(str(item))
    return len(doc), len(hits), sorted(found)


def test_the_automaton_only_reads_where_a_window_can_lie():
    windows = build_windows([("x", "one two three four five"), ("y", "six seven eight")], 4)
    read = []

    class Recorder:
        def __len__(self):
            return len(windows.automaton)

        def iter(self, numbers):
            read.append(len(numbers))
            return windows.automaton.iter(numbers)

    text = "two one four three " * 500 + "one two three four " + "other seven six " * 500 + "six seven eight"
    n, hits, items = scan(windows._replace(automaton=Recorder()), text.encode())
    assert (n, hits.tolist(), items) == (3507, [*range(2000, 2004), *range(3504, 3507)], {"x", "y"})
    assert sum(read) == 7


def test_contamination_matches_brute_force(spark):
    rnd = random.Random(3)
    word = lambda: rnd.choice(["a", "B", "cé", "D1", "e"])
    items = [(k, " ".join(word() for _ in range(rnd.choice([0, 1, 3, 5, 9])))) for k in range(12)] + [(99, None)]
    docs = [(k, rnd.choice([" ", ", ", "--"]).join(word() for _ in range(rnd.randint(0, 40))), "own") for k in range(60)]
    docs += [(100, None, None), (101, "", "own")]
    d = spark.createDataFrame(docs, "doc_id long, text string, items string")  # a clashing name gives way
    b = spark.createDataFrame(items, "item_id long, text string")
    for r in mark_contamination(d, b, window=4, keep_text=True).collect():
        assert (r.n_words, r.n_hit, r["items"]) == brute_force_hits(r.text, items, 4)
        assert r.contaminated == (r.n_hit > 0)
        covered = sum(len(re.findall(r"[a-z0-9é]+", r.text[s.start:s.end].lower())) for s in r.spans)
        assert covered == r.n_hit
    kept = remove_contaminated(d, b, window=4)
    assert kept.columns == d.columns and {100, 101} <= {r.doc_id for r in kept.collect()}
    assert mark_contamination(d, b.limit(0)).filter("contaminated").count() == 0

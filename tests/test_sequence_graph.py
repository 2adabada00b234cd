"""Ordered scans and connected components against brute force, with a hot group."""

import random
from collections import defaultdict


from sluice.operators.graph import connected_components
from sluice.operators.sequence import ordered_scan


def test_ordered_scan_with_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 == 0 else f"g{rnd.randint(0, 40)}"
        rows.append((g, rnd.randint(0, 50), i, rnd.choice(["A", "B", None]), rnd.randint(-5, 100)))
    df = spark.createDataFrame(rows, "g string, a int, b int, s string, v int")
    out = ordered_scan(df, ["g"], ["a", "b"], lag=["s"], lead=["v"], running_max="v", chunks=7).collect()
    by = defaultdict(list)
    for r in rows:
        by[r[0]].append(r)
    expect = {}
    for g, rs in by.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        best = None
        for i, r in enumerate(rs):
            expect[r[2]] = (i + 1, rs[i - 1][3] if i else None, rs[i + 1][4] if i + 1 < len(rs) else None, best)
            best = r[4] if best is None else max(best, r[4])
    assert len(out) == len(rows)
    for r in out:
        assert (r.seq, r.prev_s, r.next_v, r.prior_max) == expect[r.b]


def test_connected_components(spark):
    rnd = random.Random(3)
    edges = [(f"n{rnd.randint(0, 60)}", f"n{rnd.randint(0, 60)}") for _ in range(50)]
    edges += [(f"c{i}", f"c{i + 1}") for i in range(300)]  # a long chain
    edges += [("solo", "solo"), (None, "n1")]
    edges += [("hub", f"h{i}") for i in range(400)] + [(f"h{i}", f"i{i}") for i in range(0, 400, 3)]  # a frequent id
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is None:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    expect = {x: min(m) for m in groups.values() for x in m}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.group_id for r in connected_components(df).collect()}
    assert got == expect

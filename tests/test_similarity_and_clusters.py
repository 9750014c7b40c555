import itertools
import math
import random
from decimal import Decimal

import numpy as np
from estatelake.operators.graph import connected_components, spanning_edges


def _token_rows(n=160, seed=5):
    rnd = random.Random(seed)
    vocab = [f"w{i}" for i in range(40)]
    base = [rnd.sample(vocab, rnd.randint(3, 9)) for _ in range(30)]
    rows = []
    for i in range(n):
        toks = list(dict.fromkeys(rnd.choice(base) + rnd.sample(vocab, rnd.randint(0, 3))))
        if i % 37 == 0:
            toks = []
        rows.append((f"id{i:03d}", rnd.choice(["HN", "HCM"]), rnd.randint(0, 2), toks))
    return rows


def _brute(rows, t=0.5):
    out = set()
    for a, b in itertools.combinations(rows, 2):
        if a[1] != b[1] or abs(a[2] - b[2]) > 1:
            continue
        sa, sb = set(a[3]), set(b[3])
        j = 1.0 if not (sa | sb) else len(sa & sb) / len(sa | sb)
        if j >= t:
            out.add(tuple(sorted((a[0], b[0]))))
    return out


def _verified(cands, rows, t=0.5):
    by = {r[0]: r for r in rows}
    out = set()
    for a, b in cands:
        ra, rb = by[a], by[b]
        if ra[1] != rb[1] or abs(ra[2] - rb[2]) > 1:
            continue
        sa, sb = set(ra[3]), set(rb[3])
        j = 1.0 if not (sa | sb) else len(sa & sb) / len(sa | sb)
        if j >= t:
            out.add((a, b))
    return out


def test_dense_groups_are_thinned_to_a_tree(spark):
    edges = [(f"{g}{a:02d}", f"{g}{b:02d}") for g in "xyz" for a, b in itertools.combinations(range(40), 2)] + [("q", None)]
    rows = spark.createDataFrame(edges, "src string, dst string").coalesce(1)
    kept = spanning_edges(rows).filter("dst is not null")
    assert kept.count() == 3 * 39
    assert {r.node: r.component for r in connected_components(kept).collect()} == {f"{g}{k:02d}": f"{g}00" for g in "xyz" for k in range(40)}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    edges = [(f"n{rnd.randint(0, 60):02d}", f"n{rnd.randint(0, 60):02d}") for _ in range(50)]
    edges += [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(20)]  # a long chain
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    want = {n: find(n) for n in nodes}
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == want


def test_connected_components_on_a_long_shuffled_path(spark):
    rnd = random.Random(3)
    ids = [f"v{i:03d}" for i in range(300)]
    order = ids[:]
    rnd.shuffle(order)
    edges = [(order[i], order[i + 1]) for i in range(len(order) - 1)]
    edges += [(order[5], order[5]), ("w1", "w2"), ("w2", "w1")]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == {**{n: "v000" for n in ids}, "w1": "w1", "w2": "w1"}

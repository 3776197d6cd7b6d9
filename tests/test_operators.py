"""Custom operators against brute-force versions on small invented rows, including
a hot key that owns most of the rows and NULL keys."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loginlens.operators.ranking import global_row_number
from loginlens.operators.sequence import with_previous
from loginlens.operators.sketches import heavy_hitters, misra_gries
from loginlens.plans.identity import identity_clusters
from loginlens.plans.journeys import success_absorption


def _events(n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else (None if rnd.random() < 0.05 else f"k{rnd.randint(0, 60)}")
        ts = None if rnd.random() < 0.05 else rnd.randint(0, 50)
        rows.append((key, ts, i, rnd.choice(["a", "b", None]), rnd.choice(["x", "y"])))
    return rows


def test_with_previous_matches_sorted_scan(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "k string, ts long, key long, s string, t string").repartition(7)
    order = [F.col("ts").isNotNull(), F.col("ts"), F.col("key")]
    got = {r.key: (r.prev_s, r.prev_t) for r in with_previous(df, "k", order, ["s", "t"], "<start>", 9, keep=["key"]).collect()}
    want = {}
    srt = sorted(rows, key=lambda r: ((r[0] is not None, r[0] or ""), r[1] is not None, r[1] or 0, r[2]))
    for k, grp in itertools.groupby(srt, key=lambda r: r[0]):
        prev = ("<start>", "<start>")
        for r in grp:
            want[r[2]] = prev
            prev = (r[3], r[4])
    assert got == want


def test_global_row_number_is_a_total_ranking(spark):
    rows = [(f"c{i}", random.Random(i).randint(0, 20)) for i in range(500)] + [(None, 7)]
    df = spark.createDataFrame(rows, "c string, n long").repartition(5)
    got = [(r.c, r.rnk) for r in global_row_number(df, [F.desc("n"), F.col("c").asc_nulls_last()]).collect()]
    want = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or ""))
    assert sorted(got, key=lambda x: x[1]) == [(r[0], i + 1) for i, r in enumerate(want)]


def test_misra_gries_error_bound(spark):
    rows = [(k,) for k, _, _, _, _ in _events(5000)]
    df = spark.createDataFrame(rows, "k string").repartition(6)
    cap = 20
    est = {r.k: r.approx_rows for r in misra_gries(df, "k", cap).collect()}
    exact = {}
    for (k,) in rows:
        exact[k] = exact.get(k, 0) + 1
    for k, n in exact.items():
        e = est.get(k, 0)
        assert n - len(rows) / (cap + 1) <= e <= n


def test_heavy_hitters_guarantees(spark):
    rows = [("hot",)] * 3000 + [("warm",)] * 300 + [(None,)] * 200 + [(f"c{i}",) for i in range(10000)]
    df = spark.createDataFrame(rows, "context_id string").repartition(8)
    n = len(rows)
    got = {r.context_id: r.approx_rows for r in heavy_hitters(df, "context_id").collect()}
    exact = {"hot": 3000, "warm": 300, None: 200}
    assert set(got) == {"hot", "warm", None}
    for k, v in got.items():
        assert exact[k] - 0.001 * n <= v <= exact[k] + 0.001 * n


def test_identity_clusters_match_union_find(spark):
    rnd = random.Random(5)
    rows = [(f"v{rnd.randint(0, 40)}", rnd.choice([None, "EAP1", f"c{rnd.randint(0, 25)}"])) for _ in range(200)]
    df = spark.createDataFrame(rows, "visitor_id string, cust_id string")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for v, c in rows:
        find(("v", v))
        if c is not None and not c.startswith("EAP"):
            a, b = find(("v", v)), find(("c", c))
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), set()).add(node)
    want = {}
    for members in comps.values():
        vis = sorted(n[1] for n in members if n[0] == "v")
        for v in vis:
            want[v] = (vis[0], len(vis), sum(1 for n in members if n[0] == "c"))
    got = {r.visitor_id: (r.cluster_id, r.visitors, r.customers) for r in identity_clusters(df).collect()}
    assert got == want


def test_success_absorption_solves_the_chain(spark):
    moves = [("a", "b", 3), ("a", "success", 1), ("b", "a", 1), ("b", "exit", 2), ("c", "c", 1), ("c", "success", 1)]
    df = spark.createDataFrame(moves, "src string, dst string, moves long")
    got = {r.state_name: r.p_success for r in success_absorption(df).collect()}
    # a = 3/4 b + 1/4, b = 1/3 a, c = 1/2 c + 1/2
    q = np.array([[0, 0.75, 0], [1 / 3, 0, 0], [0, 0, 0.5]])
    p = np.linalg.solve(np.eye(3) - q, np.array([0.25, 0, 0.5]))
    assert got == pytest.approx(dict(zip("abc", p)), abs=1e-12)


def test_identity_clusters_long_chain_converges(spark):
    # A made-up chain v0-c0-v1-c1-...: one component of 120 visitors and 120 customers.
    rows = [(f"v{i:03d}", f"c{i:03d}") for i in range(120)] + [(f"v{i + 1:03d}", f"c{i:03d}") for i in range(119)]
    out = identity_clusters(spark.createDataFrame(rows, "visitor_id string, cust_id string")).collect()
    assert len(out) == 120 and {(r.cluster_id, r.visitors, r.customers) for r in out} == {("v000", 120, 120)}

"""Graph analytics against brute-force computations on small invented graphs."""

import itertools
import random
from collections import defaultdict, deque

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunegraph.operators import analytics as an
from tunegraph.session import cut_lineage


def _graph(spark, n=40, m=90, seed=7):
    rnd = random.Random(seed)
    ids = [f"V{i:03d}" for i in range(n)]
    links = {(rnd.choice(ids), rnd.choice(ids)) for _ in range(m)}
    links = {(a, b) for a, b in links if a != b}
    v = spark.createDataFrame([(i,) for i in ids], "id string")
    e = spark.createDataFrame(sorted(links), "src string, dst string")
    return ids, sorted(links), v, e


def _dense_rank(ids, links, seed=None, d=0.85):
    n = len(ids)
    idx = {v: i for i, v in enumerate(ids)}
    out = defaultdict(list)
    for a, b in links:
        out[a].append(b)
    tele = np.zeros(n)
    if seed is None:
        tele[:] = 1.0 / n
    else:
        tele[idx[seed]] = 1.0
    r = tele.copy()
    for _ in range(2000):
        new = (1 - d) * tele
        dangling = sum(r[idx[v]] for v in ids if not out[v])
        new += d * dangling * tele
        for a, bs in out.items():
            for b in bs:
                new[idx[b]] += d * r[idx[a]] / len(bs)
        r = new
    return {v: r[idx[v]] for v in ids}


def test_pagerank_matches_power_iteration(spark):
    ids, links, v, e = _graph(spark)
    got = {r.id: r.rank for r in an.pagerank(v, e).collect()}
    want = _dense_rank(ids, links)
    assert set(got) == set(ids)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert all(abs(got[k] - want[k]) <= 1e-6 * want[k] for k in ids)


def test_personalized_rank(spark):
    ids, links, v, e = _graph(spark)
    got = {r.id: r.rank for r in an.personalized_pagerank(v, e, ids[0]).collect()}
    want = {k: x for k, x in _dense_rank(ids, links, seed=ids[0]).items() if x > 0}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 1e-6 * want[k] for k in want)
    assert an.personalized_pagerank(v, e, "nobody").count() == 0


def test_components_match_union_find(spark):
    ids, links, v, e = _graph(spark, n=60, m=45, seed=3)
    chain = [(f"C{i}", f"C{i + 1}") for i in range(12)]  # a long path needs many rounds
    v = v.unionByName(spark.createDataFrame([(f"C{i}",) for i in range(13)], "id string"))
    e = e.unionByName(spark.createDataFrame(chain + [("V001", "V001")], "src string, dst string"))
    parent = {x: x for x in ids + [f"C{i}" for i in range(13)]}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links + chain:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in parent:
        groups[find(x)].append(x)
    want = {x: min(members) for members in groups.values() for x in members}
    got = {r.id: r.component_id for r in an.connected_components(v, e).collect()}
    assert got == want


def test_components_of_texts_are_found_by_short_keys(spark):
    v = spark.createDataFrame([(i,) for i in ("a", "b", "c", "d", None)], "id string")
    e = spark.createDataFrame([("c", "b"), ("b", "c"), ("d", "d"), (None, "a"), ("d", None)], "src string, dst string")
    assert isinstance(v.select(an._key_of_ids(v)("id").alias("k")).schema["k"].dataType, T.LongType)
    got = {r.id: r.component_id for r in an.connected_components(v, e).collect()}
    assert got == {"a": "a", "b": "b", "c": "b", "d": "d", None: None}


def test_hops_match_bfs(spark):
    ids, links, v, e = _graph(spark, n=50, m=80, seed=11)
    out = defaultdict(list)
    for a, b in links:
        out[a].append(b)
    dist = {ids[0]: 0}
    queue = deque([ids[0]])
    while queue:
        x = queue.popleft()
        for y in out[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                queue.append(y)
    got = {r.artist_id: r.hops for r in an.hops_from(v, e, ids[0]).collect()}
    assert got == dist
    assert an.hops_from(v, e, "nobody").count() == 0


def test_similar_sets_against_all_pairs(spark):
    rnd = random.Random(5)
    vocab = [f"t{i}" for i in range(12)]
    base = {f"S{i:02d}": set(rnd.sample(vocab, rnd.randint(3, 7))) for i in range(40)}
    for i in range(10):  # near copies and exact copies
        s = set(base[f"S{i:02d}"])
        if i % 2:
            s.add(rnd.choice(vocab))
        base[f"D{i:02d}"] = s
    base["TINY"] = {"t1", "t2"}  # fewer than three tags: never paired
    rows = [(k, t) for k, ts in base.items() for t in ts] + [("S00", None)]
    df = spark.createDataFrame(rows, "item string, e string")
    got = {(r.item_a, r.item_b): r.jaccard for r in an.similar_sets(df, "item", "e").collect()}
    want = {}
    for a, b in itertools.combinations(sorted(k for k, v in base.items() if len(v) >= 3), 2):
        j = len(base[a] & base[b]) / len(base[a] | base[b])
        want[(a, b)] = j
    assert all(want[p] >= 0.6 and abs(want[p] - j) < 1e-12 for p, j in got.items())
    high = [p for p, j in want.items() if j >= 0.8]
    assert high and sum(p in got for p in high) >= 0.9 * len(high)


def test_sketches_within_bounds(spark):
    rows = [(f"tag{k % 7}", f"song{k % 500}") for k in range(5000)] + [("rare", "s1")]
    df = spark.createDataFrame(rows, "dst string, src string")
    exact = {r.dst: r.n for r in df.groupBy("dst").agg(F.count_distinct("src").alias("n")).collect()}
    est = {r.dst: r.estimate for r in an.approx_distinct_per_key(df, "dst", "src").collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.06 * exact[k] for k in exact)
    hits = {r.dst: r["count"] for r in an.heavy_hitters(df, "dst", 0.01).collect()}
    assert "rare" not in hits and len(hits) == 7
    q = spark.createDataFrame([("a", float(x)) for x in range(1, 11)] + [("b", None)], "k string, w double")
    got = {r.k: (r.p50, r.p90, r.edges) for r in an.weight_quantiles(q, "k", "w").collect()}
    assert got == {"a": (5.0, 9.0, 10)}


def test_similar_sets_are_compared_where_they_meet(spark):
    rows = [(f"i{i}", f"t{i // 4 * 10 + j}") for i in range(12) for j in range(8 - i % 2)]
    found = an.similar_sets(spark.createDataFrame(rows, "item string, tag string"), "item", "tag")
    pairs = [(r.item_a, r.item_b) for r in found.collect()]
    assert len(pairs) == len(set(pairs)) == 18
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert any("Join" in line and "array_intersect" in line for line in plan.splitlines())


def test_ranks_do_not_pass_through_the_driver(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(an, "cut_lineage", lambda df: (plans.append(df._jdf.queryExecution().executedPlan().toString()), cut_lineage(df))[1])
    links = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "c")], "src string, dst string")
    an.pagerank(links.select(F.col("src").alias("id")), links, tol=1e-2)
    assert "ShuffledHashJoin" in plans[-1] and "Broadcast" not in plans[-1]

"""Connected components, near duplicates, edit-distance suggestions and the rarity model,
each checked against a brute-force answer or held-out accuracy on rows the tests build."""

from __future__ import annotations

import random
import re

from cardlake import storage
from cardlake.operators.fuzzy import closest_names
from cardlake.operators.graph import connected_components
from cardlake.operators.similarity import _leading_shingles, _similar_sets, near_duplicates
from tests.helpers import records


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)] + [("n001", "missing"), ("n002", "n002")]
    # A long chain tests convergence speed.
    edges += [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60, 100)]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "src string, dst string")).collect()
    assert {r.node: r.component for r in got} == _union_find(nodes, edges)


def _shingles(text):
    w = text.lower().split()
    return {" ".join(w)} if len(w) < 3 else {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    base = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 25))) for _ in range(60)]
    texts = base + [t + " extra" for t in base[:20]] + [t.upper() for t in base[20:30]] + ["  ", "Flying", "flying"]
    got = {(r.text_a, r.text_b): r.similarity for r in
           near_duplicates(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    uniq = sorted(set(texts))
    expected = {}
    for i, a in enumerate(uniq):
        for b in uniq[i + 1:]:
            sa, sb = _shingles(a), _shingles(b)
            j = len(sa & sb) / len(sa | sb)
            if j >= 0.8:
                expected[(a, b)] = j
    assert set(got) <= set(expected)
    assert len(got) >= 0.9 * len(expected)
    for pair, sim in got.items():
        assert abs(sim - expected[pair]) < 1e-9


def test_texts_that_share_common_phrases_only_are_never_paired(spark):
    phrases = [f"common{i} phrase{i} words{i} again{i}" for i in range(8)]
    texts = [f"{phrases[i % 8]} {phrases[(i + 1 + i // 8 % 7) % 8]} own{i} name{i} here{i} and{i} there{i}" for i in range(300)]
    texts.append(texts[0] + " more")
    sets = spark.createDataFrame([(str(i), sorted(_shingles(t))) for i, t in enumerate(texts)], "sid string, sh array<string>")
    leading = _leading_shingles(sets, 0.8)
    assert {r.sid for r in leading.select("sid").collect()} == {"0", "300"}
    assert [tuple(r) for r in _similar_sets(sets, 0.8).collect()] == [("0", "300")]


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_closest_names_match_brute_force(spark):
    names = ["Moss Elf", "Bog", "Giant's Toll", "Fork B", "Red Tide", "Iron Tide", "тень", "50% Off", "a_b"]
    terms = ["mos elf", "bgo", "zzzzzzzzzzzz", "тен", "x", "50%", "a%b", "TIDE", "r"]
    got = sorted(tuple(r) for r in closest_names(spark.createDataFrame([(t,) for t in terms], "term string"),
                                                 spark.createDataFrame([(n,) for n in names], "name string"))
                 .collect())
    expected = []
    for t in terms:
        d = {n: _lev(t.lower(), n.lower()) for n in names}
        m = min(d.values())
        expected += [(t, n, m) for n, v in d.items() if v == m]
    assert got == sorted(expected)


def test_closest_names_of_odd_terms_and_names(spark):
    rng = random.Random(11)
    words = ["".join(rng.choice("abя%_ ") for _ in range(rng.randrange(0, 14))) for _ in range(120)]
    names, terms = words[:80] * 2 + [None], [*words[80:], *words[80:90], "", None, "q" * 40]
    got = sorted(tuple(r) for r in closest_names(spark.createDataFrame([(t,) for t in terms], "term string"),
                                                 spark.createDataFrame([(n,) for n in names], "name string")).collect())
    expected = []
    for t in {t for t in terms if t is not None}:
        d = {n: _lev(t, n) for n in names if n is not None}
        expected += [(t, n, v) for n, v in d.items() if v == min(d.values())]
    assert got == sorted(expected)


def test_closest_names_shuffles_no_pairs_but_the_closest(spark, monkeypatch):
    plans, write = [], storage.materialize

    def noted(df, name):
        if name == "fuzzy-found":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(storage, "materialize", noted)
    closest_names(spark.createDataFrame([("mos elf",), ("x",)], "term string"), spark.createDataFrame([("Moss Elf",), ("Bog",)], "name string"))
    assert plans and all("WindowGroupLimit" in p and not re.search(r"hashpartitioning\([^)]*name#", p) for p in plans)


def test_nearest_entries_find_all_in_tiles_and_most_in_lists(spark):
    import numpy as np

    from cardlake.operators.nearest import nearest_entries
    # Made-up vectors, all close to each other: any fixed cell would hold them all.
    points = np.random.default_rng(5).normal(0, 0.05, (600, 8)) + 1
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    entries = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "entry bigint, unit array<double>")
    expected = {(i, int(j)) for i, row in enumerate(points @ points.T) for j in np.argsort(-row)[:4]}
    in_tiles = nearest_entries(entries, 4, list_rows=1000, tile=100)
    assert {(r.entry, r.neighbour) for r in in_tiles.collect()} == expected
    in_lists = nearest_entries(entries, 4, probes=4, list_rows=60)
    assert len({(r.entry, r.neighbour) for r in in_lists.collect()} & expected) >= 0.9 * len(expected)


def test_closest_names_keeps_exact_equals_with_backslashes(spark):
    # 'a\\b' finds nothing as a search term ('\\b' means 'b'), yet equals a name exactly.
    names = spark.createDataFrame([("a\\b",), ("ab",), ("xyz",)], "name string")
    terms = spark.createDataFrame([("a\\b",)], "term string")
    rows = sorted(tuple(r) for r in closest_names(terms, names).collect())
    assert rows == [("a\\b", "a\\b", 0)]

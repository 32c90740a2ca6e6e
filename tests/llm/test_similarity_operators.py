"""Near-copies, close vectors and top-k search against all pairs, and the classifiers on held-out rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
import xxhash

from cardlake.llm import close_vectors, labelled, quality, simhash, top_products, toxicity
from cardlake.sources.tables import read_table


def components(count: int, links) -> list[int]:
    group = list(range(count))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return group


def plain_fingerprint(text: str) -> int:
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).translate(
        dict.fromkeys(map(ord, "\t\n\v\f\r"), " ")).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        words = [rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(rng.randint(1, 150))]
        for _ in range(12):
            copy = list(words)
            copy[rng.randrange(len(copy))] = rng.choice(["X", "é", "long word"])
            texts.append(" ".join(copy))
    texts += [None, "", " \t\n", "one", "ONE", texts[0], "tail " * 9000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, node string")
    prints = [plain_fingerprint(t or "") for t in texts]
    expected = components(len(texts), [(a, b) for a, b in itertools.combinations(range(len(texts)), 2)
                                       if (prints[a] ^ prints[b]).bit_count() <= 3])
    found = {r.doc_id: r for r in simhash.near_copies(docs).collect()}
    assert [found[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == expected
    assert len(set(expected)) < len(set(prints))
    kept = simhash.keep_one_copy(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(expected)


def test_rows_with_one_doc_id_are_told_apart(spark):
    a, b, c = ("the first text tells of rivers and hills", "another one is about trains in winter", "a third speaks of bread and salt")
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (4, c), (5, a), (5, b), (None, a), (6, b + " but longer than any"), (6, c + " or some butter, as you like")]
    kept = simhash.keep_one_copy(spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS kept")).collect()
    assert sorted((tuple(r[:2]) for r in kept), key=str) == sorted([(1, a), (2, b), (3, c), (None, a), *rows[-2:]], key=str)
    # Two texts with the smallest doc_id do not join the groups of their copies.
    kept = simhash.keep_one_copy(spark.createDataFrame([(1, a), (1, b), (2, a), (3, b)], "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, kept)) == sorted([(1, a), (1, b)])


def test_covering_masks_miss_no_pair():
    for radius in (1, 2, 3):
        masks = simhash.covering_masks(radius)
        assert len(masks) == 2 ** (radius + 1) - 1
        for bits in itertools.combinations(range(64), radius):
            assert any(all(not m >> b & 1 for b in bits) for m in masks)


def test_large_buckets_are_tiled(spark):
    values = [(i, v) for i, v in enumerate({a ^ b for a in (1 << i for i in range(24)) for b in (1 << i for i in range(24))})]
    classes = spark.createDataFrame(values, "node bigint, fingerprint bigint")
    links = [(r.src, r.dst) for r in simhash.link_fingerprints(classes, 3, tile=16).collect()]
    assert len(set(components(len(values), links))) == 1
    assert len(links) < 15 * 20 * len(values)


def vectors(seed: int):
    draw = np.random.default_rng(seed)
    centres = draw.standard_normal((12, 16))
    rows = [(centres[i % 12] + draw.standard_normal(16) * (0.12 if i % 3 else 0.35)).tolist() for i in range(240)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15, rows[5], rows[5], [-0.0] + [1.0] * 3, [0.0] + [1.0] * 3]
    return rows + odd


@pytest.fixture(scope="module")
def embeddings(spark):
    rows = vectors(1)
    return rows, spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(rows)],
                                       "vec_id bigint, embedding array<float>, size string, label int").repartition(3)


def whole(row) -> bool:
    return row is not None and all(x is not None and np.isfinite(x) for x in row)


def filled(row) -> np.ndarray:
    return np.pad(np.array(row, np.float32).astype(float), (0, 16 - len(row)))


def test_close_vectors_equal_all_pairs(spark, embeddings, monkeypatch):
    monkeypatch.setattr(close_vectors, "TILE_ROWS", 40)
    rows, table = embeddings
    usable = {i: filled(r) for i, r in enumerate(rows) if whole(r) and any(r)}
    links = [(a, b) for a, b in itertools.combinations(usable, 2)
             if usable[a] @ usable[b] / np.linalg.norm(usable[a]) / np.linalg.norm(usable[b]) >= 0.9]
    counts = np.bincount(np.array(links).ravel(), minlength=len(rows))
    found = {r.vec_id: r for r in close_vectors.near_vectors(table).collect()}
    assert [found[i].n_links for i in range(len(rows))] == counts.tolist()
    assert [found[i].component_id for i in range(len(rows))] == components(len(rows), links)
    assert 300 < len(links) < 5000


def test_top_products_equal_a_full_sort(embeddings, monkeypatch):
    monkeypatch.setattr(top_products, "CANDIDATE_ROWS", 7)
    monkeypatch.setattr(top_products, "FAN_IN", 3)
    rows, table = embeddings
    usable = {i: np.floor(256 * filled(r)).astype(int) for i, r in enumerate(rows) if whole(r)}
    expected = set()
    for q in usable:
        if q % 10 == 5:
            scores = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
            expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)}
    found = top_products.top_products(table.where("vec_id % 10 = 5"), table)
    assert {tuple(r) for r in found.collect()} == expected


def test_products_beyond_doubles_stay_exact():
    a = np.array([[2.0 ** 40, 3.0]])
    assert top_products.products(a, np.array([[2.0 ** 20, 1.0]])).tolist() == [[2 ** 60 + 3]]
    assert top_products.products(a, a).tolist() == [[2 ** 63 - 1]]


def test_few_or_no_vectors(spark, embeddings):
    _, table = embeddings
    few = table.where("vec_id < 3")
    assert top_products.top_products(few, few).count() == 6
    none = table.where("vec_id < 0")
    assert top_products.top_products(none, none).count() == close_vectors.near_vectors(none).count() == 0
    assert simhash.near_copies(none.selectExpr("vec_id AS doc_id", "size AS text")).count() == 0


@pytest.mark.parametrize("module, target", [(quality, "quality"), (toxicity, "toxic")])
def test_classifiers_on_held_out_rows(spark, data_root, module, target):
    folder = f"{data_root}/sf0.1"
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    fit = getattr(module, f"fit_{'toxicity' if target == 'toxic' else target}")
    score = getattr(module, f"score_{'toxicity' if target == 'toxic' else target}")
    model = fit(docs, labels, labels.doc_id % 4 != 0)
    known = {r.doc_id: r[target] for r in labels.collect() if r.doc_id % 4 == 0}
    held = {r.doc_id: r.score for r in score(docs, model).collect() if r.doc_id in known}
    assert set(held) == set(known) and all(0 <= s <= 1 for s in held.values())
    ones, zeros = ([held[i] >= 0.5 for i, y in known.items() if y == value] for value in (1, 0))
    assert np.mean(ones) > 0.8 and np.mean(zeros) < 0.15


@pytest.mark.parametrize("module", [quality, toxicity])
def test_classifiers_score_odd_texts(module):
    texts = ["good plain words here"] * 20 + ["### $$$ junk idiot"] * 20
    model = module.fit(texts, np.repeat([1.0, 0.0], 20))
    scores = model.score(["", "a", "good plain words here", "### $$$ junk idiot", "x " * 50_000, "日本語"])
    assert len(scores) == 6 and np.isfinite(scores).all() and scores[2] > 0.5 > scores[3]
    alone = module.fit(texts[:5], np.ones(5)).score(["", "anything"])
    assert np.allclose(alone, 6 / 7, atol=1e-6) and len(model.score([])) == 0


@pytest.mark.parametrize("fit, keep, target", [(toxicity.fit_toxicity, toxicity.drop_toxic, "toxic"),
                                               (quality.fit_quality, quality.keep_good, "quality")])
def test_filters_keep_all_without_labels_of_both_classes(spark, fit, keep, target):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(6)], "doc_id bigint, text string")
    for rows in ([], [(1, 0), (2, 0)], [(1, 1), (2, 1)]):
        labels = spark.createDataFrame(rows, f"doc_id bigint, {target} int")
        with pytest.warns(UserWarning, match="all documents are kept"):
            assert keep(docs, fit(docs, labels, labels.doc_id > 0)).count() == 6


def test_gradients_equal_differences():
    model = toxicity.ToxicityModel(1)
    model.p = {k: v.astype(np.float64) + (0.05 if k == "gates" else 0) for k, v in model.p.items()}
    words, at, _ = toxicity.windows(["the quick brown fox", " ".join("abcdefghijklmnopqrstuvwxyz" * 2), ""])
    at, spelling = at[[0, 1, -1]], toxicity.spell(words)
    targets = np.array([1.0, 0.0, 1.0])

    def loss():
        p = toxicity._sigmoid(model.forward(model.inputs(model.embed(spelling)), at)[0].astype(np.float64))
        return -np.mean(targets * np.log(p) + (1 - targets) * np.log(1 - p))

    embedded = model.embed(spelling)
    gradients = model.gradients(spelling, embedded, model.inputs(embedded), at, targets)
    for name, g in gradients.items():
        place = np.unravel_index(np.abs(g).argmax(), g.shape)
        before = model.p[name][place]
        values = []
        for change in (1e-2, -1e-2):
            model.p[name][place] = before + change
            values.append(loss())
        model.p[name][place] = before
        assert (values[0] - values[1]) / 2e-2 == pytest.approx(g[place], rel=0.05, abs=1e-5), name


def test_samples_come_from_documents_that_exist(spark):
    """Many more labels than documents, and long texts in one class only."""
    docs = spark.createDataFrame([(i * 5000, "bad " * 30_000 if i % 2 else "fine words") for i in range(40)] + [(None, "x")], "doc_id bigint, text string")
    labels = spark.range(200_000).selectExpr("id AS doc_id", "int(id / 5000) % 2 AS toxic")
    texts, targets = labelled.sample(docs, labels, "toxic", labels.doc_id >= 0, per_class=15)
    assert len(texts) == 30 and targets.sum() == 15 and all(len(t) == (120_000 if y else 10) for t, y in zip(texts, targets))
    texts, targets = labelled.sample(docs, labels, "toxic", labels.doc_id >= 0, per_class=15, characters=250_000)
    assert len(texts) == 17 and targets.sum() == 2
    assert len(labelled.sample(docs, labels, "toxic", labels.doc_id >= 0, per_class=15, characters=5)[0]) == 2
    assert labelled.sample(docs.where("doc_id < 0"), labels, "toxic", labels.doc_id >= 0, per_class=15)[0] == []


def test_repeated_ids_keep_all_best_products(spark):
    """Rows repeated among queries and candidates, also the query's own."""
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0])] + [(i, [i / 16, 1.0]) for i in range(2, 9)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = top_products.top_products(vectors.where("vec_id = 1"), vectors).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, n, 9 - n, 256 * 16 * (9 - n)) for n in range(1, 6)]


def test_vectors_at_exactly_the_threshold_are_linked():
    """Both vectors have a cosine of 0.9, which turning them by random axes blurs."""
    a, b = np.zeros((2, 16))
    a[:4], b[:4] = (5, 5, 5, 5), (7, 5, 5, 1)
    random = np.random.default_rng(2)
    for _ in range(100):
        axes = np.linalg.qr(random.normal(size=(16, 16)))[0]
        x, y = (close_vectors.unit(v[None]) @ axes for v in (a, b))
        assert sum(len(p) for p, _ in close_vectors.close_pairs(x, y, 0.9, 4)) == 1
        assert sum(len(p) for p, _ in close_vectors.close_pairs(x, y, 0.9 + 1e-12, 4)) == 0

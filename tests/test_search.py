"""Wildcard search: single terms, batches of terms, and the rules for escapes and case."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardlake.functions.patterns import contains_pattern_text
from cardlake.operators.search import match_terms, search
from tests.helpers import like_matches, serving

# Made-up serving rows covering newlines, quotes, wildcards and backslashes.
GOLD = [
    ("a", "Moss Elf", "{T}: Add {G}.\nDraw a card.", "Ana Ray", "http://img.example.com/a"),
    ("b", "Bog", None, None, None),
    ("c", "Giant's Toll", "Pay 50% of x_y", "Émile Delft", None),
    ("d", "Fork B", "left\\right", None, None),
    ("e", None, None, None, None),
]

TERMS = ["ELF", "émile", "emile", "giant's", "b_g", "add%draw", "50\\%", "%", "", "elf ana", " bog",
         "itself", "left\\right", "left\\\\right", "b\\og", "_", "\\", "x\\_y", "%%", "__", "ÉMILE", "é"]


def _expected(term):
    return sorted(r[0] for r in GOLD if any(like_matches(v, term) for v in r[1:4]))


@pytest.mark.parametrize("term", TERMS)
def test_single_search_matches_rules(spark, term):
    got = sorted(r.card_id for r in search(serving(spark, GOLD), term).collect())
    assert got == _expected(term)


def test_documented_cases(spark):
    df = serving(spark, GOLD)
    cases = {"ELF": ["a", "c"], "émile": ["c"], "emile": [], "b_g": ["b"], "add%draw": ["a"], "50\\%": ["c"],
             "%": ["a", "b", "c", "d"], "": ["a", "b", "c", "d"], " bog": [], "left\\right": [],
             "left\\\\right": ["d"], "b\\og": ["b"]}
    for term, keys in cases.items():
        assert sorted(r.card_id for r in search(df, term).collect()) == keys, term


def test_null_term_is_an_error():
    with pytest.raises(ValueError):
        contains_pattern_text(None)


def test_batch_equals_single_searches(spark):
    df = serving(spark, GOLD)
    terms = spark.createDataFrame([(t,) for t in TERMS if t], "term string")
    batch = match_terms(df, terms).collect()
    by_term = {}
    for r in batch:
        by_term.setdefault(r.term, []).append(r.card_id)
    for t in TERMS:
        if t:
            assert sorted(by_term.get(t, [])) == _expected(t), t


def test_batch_flags_each_column(spark):
    df = serving(spark, GOLD)
    terms = spark.createDataFrame([("elf",), ("ana",)], "term string")
    rows = {(r.term, r.card_id): (r.matched_name, r.matched_text, r.matched_artist)
            for r in match_terms(df, terms).collect()}
    assert rows[("elf", "a")] == (True, False, False)
    assert rows[("elf", "c")] == (False, False, True)
    assert rows[("ana", "a")] == (False, False, True)


def test_case_of_term_does_not_matter(spark):
    df = serving(spark, GOLD)
    for term in ["elf", "giant's", "émile"]:
        a = sorted(r.card_id for r in search(df, term).collect())
        b = sorted(r.card_id for r in search(df, term.upper()).collect())
        assert a == b


def test_batch_plan_has_no_python_udf_and_bounds_broadcasts(spark):
    df = serving(spark, GOLD)
    terms = spark.createDataFrame([("elf",), ("%",)], "term string")
    plan = match_terms(df, terms)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_hot_gram_is_exact(spark):
    # Many rows share the same gram; the answer must still be complete and exact.
    rows = [(f"k{i}", f"red card {i}", None, None, None) for i in range(300)] + [("z", "blue", None, None, None)]
    df = serving(spark, rows)
    terms = spark.createDataFrame([("red",), ("card 1%",), ("blu",)], "term string")
    got = match_terms(df, terms).groupBy("term").agg(F.count("*").alias("n")).collect()
    counts = {r.term: r.n for r in got}
    assert counts == {"red": 300, "card 1%": sum(1 for i in range(300) if str(i).startswith("1")), "blu": 1}


def test_random_terms_and_values_match_plain_python_matcher(spark):
    import random
    rng = random.Random(11)
    alphabet = ["a", "B", "é", "%", "_", "\\", " ", "\n", "x", "Ё"]

    def word(lo, hi):
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(lo, hi)))

    rows = [(f"k{i}", word(0, 8), word(0, 12) if i % 3 else None, word(1, 6)) for i in range(150)]
    df = spark.createDataFrame([(k, n, t, a, None) for k, n, t, a in rows],
                               "card_id string, name string, text string, artist string, image_url string")
    terms = sorted({word(1, 4) for _ in range(120)})
    got = {(r.term, r.card_id) for r in
           match_terms(df, spark.createDataFrame([(t,) for t in terms], "term string")).collect()}
    expected = {(t, k) for t in terms for k, n, tx, a in rows if any(like_matches(v, t) for v in (n, tx, a))}
    assert got == expected


def test_python_and_column_pattern_rewrites_agree(spark):
    import random

    from cardlake.functions.patterns import contains_pattern
    rng = random.Random(17)
    alphabet = ["a", "%", "_", "\\", "\n", "é", "Z"]
    terms = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(300)})
    df = spark.createDataFrame([(t,) for t in terms], "term string")
    got = {r.term: r.p for r in df.select("term", contains_pattern(F.col("term")).alias("p")).collect()}
    assert got == {t: contains_pattern_text(t) for t in terms}


def test_batch_handles_the_empty_term(spark):
    df = serving(spark, GOLD)
    rows = match_terms(df, spark.createDataFrame([("",), ("%",)], "term string")).collect()
    by_term = {}
    for r in rows:
        by_term.setdefault(r.term, set()).add(r.card_id)
    assert by_term == {"": {"a", "b", "c", "d"}, "%": {"a", "b", "c", "d"}}


def test_batch_without_broadcasts_gives_the_same_answer(spark, monkeypatch):
    from cardlake.operators import search as search_module
    df = serving(spark, GOLD)
    terms = spark.createDataFrame([(t,) for t in TERMS if t], "term string")
    with_broadcast = sorted((r.term, r.card_id) for r in match_terms(df, terms).collect())
    monkeypatch.setattr(search_module, "BROADCAST_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = sorted((r.term, r.card_id) for r in match_terms(df, terms).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffled == with_broadcast

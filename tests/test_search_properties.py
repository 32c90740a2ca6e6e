"""Hypothesis: the batch search answers each term exactly as a single search does."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardlake.operators.search import TermIndex, match_terms, search

ALPHABET = st.sampled_from(["a", "b", "Z", "é", "%", "_", "\\", " ", "\n"])
TEXT = st.text(alphabet=ALPHABET, min_size=0, max_size=7)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(st.none() | TEXT, st.none() | TEXT, st.none() | TEXT), min_size=1, max_size=12),
       terms=st.lists(TEXT.filter(lambda t: len(t) > 0), min_size=1, max_size=6, unique=True))
def test_batch_search_equals_single_searches(spark, values, terms):
    rows = [(f"k{i}", n, t, a, None) for i, (n, t, a) in enumerate(values)]
    df = spark.createDataFrame(rows, "card_id string, name string, text string, artist string, image_url string")
    batch = {}
    for r in match_terms(df, spark.createDataFrame([(t,) for t in terms], "term string")).collect():
        batch.setdefault(r.term, set()).add(r.card_id)
    for term in terms:
        single = {r.card_id for r in search(df, term).collect()}
        assert batch.get(term, set()) == single, term
    found = TermIndex(df).found(spark.createDataFrame([(t,) for t in terms], "term string")).collect()
    assert sorted(r.term for r in found) == sorted(batch)

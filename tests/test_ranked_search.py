"""Ranked search compared with scores worked out row by row in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter

from cardlake.operators.relevance import most_relevant
from tests.helpers import serving

CARDS = [("a", "Red Dragon", "red RED flame", None, None), ("b", "Dragon", None, "Émile Red", None), ("c", None, None, None, None),
         ("d", "İron-dragon 7", "a long text about nothing much at all", "", None), ("e", "dragon", None, "red émile", None)]


def plain_words(text):
    return re.findall(r"[^\W_]+", (text or "").replace("İ", "i").lower())


def plain_scores(term, k):
    cards = {card[0]: [w for value in card[1:4] for w in plain_words(value)] for card in CARDS}
    average, scores = sum(map(len, cards.values())) / len(cards), {}
    for word in set(plain_words(term)):
        n = sum(word in words for words in cards.values())
        for card, words in cards.items():
            if word in words:
                f = Counter(words)[word]
                weight = math.log(1 + (len(cards) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(words) / average))
                scores[card] = scores.get(card, 0) + weight
    ranked = sorted(((-round(score, 6), card) for card, score in scores.items()))[:k]
    return [(term, rank, card, -score) for rank, (score, card) in enumerate(ranked, 1)]


def test_scores_and_ties(spark):
    terms = ["red dragon", "Dragon  RED", "émile", "ÉMILE!", "iron", "7", "%", "absent", "dragon dragon nothing"]
    found = most_relevant(serving(spark, CARDS), spark.createDataFrame([(t,) for t in [*terms, None]], "term string"), k=3)
    assert sorted(map(tuple, found.collect())) == sorted(row for term in terms for row in plain_scores(term, 3))


def test_no_cards(spark):
    terms = spark.createDataFrame([("red",)], "term string")
    assert most_relevant(serving(spark, []), terms).isEmpty()

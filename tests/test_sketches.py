"""The approximate reports stay within their stated error of exact results."""

from __future__ import annotations

import datetime as dt

from cardlake.plans import sketch_jobs
from tests.helpers import DAY1, DAY2, records


def test_distinct_terms_per_day(spark, scratch):
    # Made-up log lines: each of 3,000 terms twice on the first day, 400 on the second, and blank terms.
    noon = {day: dt.datetime.combine(day, dt.time(12)) for day in (DAY1, DAY2)}
    terms = [(noon[DAY1], f"t{i % 3000}") for i in range(6000)] + [(noon[DAY2], f"t{i}") for i in range(400)]
    lines = [(f"r{i}", "s", at, term) for i, (at, term) in enumerate([*terms, (noon[DAY1], ""), (noon[DAY1], None)])]
    (spark.createDataFrame(lines, "request_id string, session_id string, requested_at timestamp, term string")
     .write.parquet(f"{scratch}/sketch/search_log.parquet"))
    got = {r.day: r.approx_terms for r in sketch_jobs.approx_distinct_terms_per_day(spark, f"{scratch}/sketch").collect()}
    assert set(got) == {DAY1, DAY2}
    assert abs(got[DAY1] - 3000) <= 150 and abs(got[DAY2] - 400) <= 20


def test_distinct_cards_and_text_lengths(spark, scratch):
    rows = [{"id": f"c{i % 1500}", "set": "BIG", "rarity": "Rare", "text": "x" * (i % 1000 + 1)} for i in range(3000)]
    rows += [{"id": "one", "set": "ONE", "rarity": None, "text": "abc"}, {"id": None, "set": "ONE", "text": None}]
    records(spark, rows).write.parquet(f"{scratch}/sketch/card_records.parquet")
    cards = {r.set: r.approx_cards for r in sketch_jobs.approx_distinct_cards_per_set(spark, f"{scratch}/sketch").collect()}
    assert set(cards) == {"BIG", "ONE"} and abs(cards["BIG"] - 1500) <= 75 and cards["ONE"] == 1
    lengths = {r.rarity: r for r in sketch_jobs.approx_text_length_quantiles(spark, f"{scratch}/sketch").collect()}
    assert set(lengths) == {"Rare", None} and lengths["Rare"].rows == 3000
    for name, exact in (("p50", 500), ("p90", 900), ("p99", 990)):
        assert abs(lengths["Rare"][name] - exact) <= 2 and lengths[None][name] == 3

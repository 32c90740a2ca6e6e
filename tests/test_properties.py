"""Properties of the layer operators on randomly built records (seeded, with odd values)."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from cardlake.operators import keys, normalize
from cardlake.plans import refresh
from tests.helpers import DAY1, DAY2, records, serving


def _random_records(seed: int, n: int = 120):
    rng = random.Random(seed)
    ids = [f"id{i}" for i in range(15)] + [None, ""]
    names = ["Elf", "elf", "Elf ", "Bog", "тень", None, "007"]
    rows = []
    for _ in range(n):
        rows.append({
            "id": rng.choice(ids), "name": rng.choice(names), "text": rng.choice([None, "a\\b", "50%", "x"]),
            "artist": rng.choice([None, "Ana", "Émile"]), "cmc": rng.choice([None, 1.0, float("nan")]),
            "set_name": rng.choice(["", None, "1997", "Core: One/Two"]),
            "printings": rng.choice([None, [], ["A", "A"], ["B", None]]),
            "legalities": rng.choice([None, [], [("Legacy", "Legal")], [("Legacy", "Banned"), None]]),
            "snapshot_day": rng.choice([DAY1, DAY2]),
            "fetched_at": dt.datetime(2026, 11, 3, 19, rng.randint(0, 5)),
        })
    return rows


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_dedup_is_idempotent(spark):
    df = records(spark, _random_records(1))
    once = normalize.deduplicate(df)
    assert _rows(normalize.deduplicate(once)) == _rows(once)


def test_upsert_is_idempotent_and_keeps_all_keys(spark):
    df = records(spark, _random_records(2))
    target = serving(spark, [("id1", "x", None, None, None), ("gone", "y", None, None, None)])
    source = keys.winners(df)
    once = keys.upsert(target, source)
    assert _rows(keys.upsert(once, source)) == _rows(once)
    target_keys = {r.card_id for r in target.collect()} | {r.card_id for r in source.collect()}
    assert {r.card_id for r in once.collect()} == target_keys


def test_child_keys_are_parent_keys(spark):
    df = records(spark, _random_records(3))
    parent = {r.card_id for r in normalize.silver_cards(df).collect()}
    for child in (normalize.silver_printings(df), normalize.silver_legalities(df)):
        assert {r.card_id for r in child.collect()} <= parent


def test_results_do_not_depend_on_partitioning(spark):
    df = records(spark, _random_records(4))
    for build in (normalize.silver_cards, normalize.silver_printings, keys.winners, normalize.deduplicate):
        assert _rows(build(df.repartition(1))) == _rows(build(df.repartition(7, "name")))


def test_conform_fills_and_drops(spark):
    from cardlake.schema import SERVING_SCHEMA
    df = spark.createDataFrame([("a", "n", 3)], "card_id string, name string, extra int")
    out = normalize.conform(df, SERVING_SCHEMA)
    assert out.columns == SERVING_SCHEMA.fieldNames() and out.collect()[0].text is None


def test_full_refresh_from_pages(spark, scratch):
    # Made-up API responses for two days, one retried page and one failed page.
    day1 = [{"name": "Elf", "id": "a", "artist": "Ana"}, {"name": "Bog", "id": "b"}]
    day2 = [{"name": "Elf", "id": "a", "artist": "Ana Ray"}, {"name": "Nameless", "id": None}]
    pages = spark.createDataFrame([
        (1, DAY1, 1, dt.datetime(2026, 11, 3, 19, 0), 200, json.dumps(day1[:1])),
        (2, DAY1, 1, dt.datetime(2026, 11, 3, 19, 5), 200, json.dumps(day1)),
        (3, DAY2, 1, dt.datetime(2026, 11, 4, 19, 0), 200, json.dumps(day2)),
        (4, DAY2, 2, dt.datetime(2026, 11, 4, 19, 1), 500, None),
    ], "page_id bigint, snapshot_day date, page_no int, fetched_at timestamp, http_status int, body string")
    stored = f"{scratch}/pages-stored"
    serving(spark, [("z", "Retired", None, None, None)]).write.parquet(stored)
    gold = refresh.refresh_from_pages(spark, pages, stored, f"{scratch}/pages-refresh")
    out = {r.card_id: (r.name, r.artist) for r in gold.collect()}
    assert out == {"a": ("Elf", "Ana Ray"), "b": ("Bog", None), "z": ("Retired", None)}
    assert refresh.records_from_pages(pages).where(F.col("id").isNull()).count() == 1

"""Normalization and keyed upserts on a small snapshot with repeats, nulls and empty arrays."""

from __future__ import annotations

import datetime as dt

import pytest

from cardlake import storage
from cardlake.operators import keys, normalize
from cardlake.plans import refresh
from tests.helpers import DAY1, DAY2, records, serving

# Made-up records: two Japanese entries differ only in an unread field; record a appears twice.
SNAPSHOT = [
    {"id": "a", "name": "Moss Elf", "text": "{T}: Add {G}.\nDraw a card.", "artist": "Ana Ray", "cmc": 1.0,
     "set_name": "Core: One/Two",
     "foreign_names": [("苔のエルフ", "Japanese", None, None, None, None, 1),
                       ("苔のエルフ", "Japanese", None, None, None, None, 2),
                       ("Mooself", "German", None, None, None, None, None)],
     "legalities": [("Legacy", "Legal"), ("Vintage", "Banned")], "printings": ["AAA", "BBB", "AAA"]},
    {"id": "b", "name": "Bog", "cmc": 0.5, "set_name": "007", "foreign_names": [], "legalities": None,
     "printings": ["AAA", None]},
    {"id": "c", "name": "Giant's Toll", "text": "Pay 50% of x_y", "set_name": "", "printings": []},
    {"id": "d", "name": "Fork A", "text": "Copy itself.", "set_name": None},
    {"id": "d", "name": "Fork B", "text": "left\\right", "set_name": None},
]


@pytest.fixture()
def snapshot(spark):
    rows = SNAPSHOT + [SNAPSHOT[0]]
    return records(spark, rows)


def test_whole_row_dedup_keeps_conflicting_keys(snapshot):
    assert normalize.deduplicate(snapshot).count() == 5


def test_child_tables(snapshot):
    assert normalize.silver_foreign_names(snapshot).count() == 2
    assert normalize.silver_legalities(snapshot).count() == 2
    printings = {(r.card_id, r.set_code) for r in normalize.silver_printings(snapshot).collect()}
    assert printings == {("a", "AAA"), ("a", "BBB"), ("b", "AAA"), ("b", None)}


def test_parent_and_serving_views(snapshot):
    cards = normalize.silver_cards(snapshot).collect()
    assert len(cards) == 5
    assert {r.set_name for r in cards if r.card_id == "c"} == {None}
    assert normalize.serving_view(snapshot).count() == 5


def test_winner_per_key_breaks_ties_by_value(snapshot):
    winners = {r.card_id: r.name for r in keys.winners(snapshot).collect()}
    assert len(winners) == 4
    assert winners["d"] == "Fork B"


def test_latest_day_wins_over_greater_value(spark):
    df = records(spark, [{"id": "x", "name": "Zed", "snapshot_day": DAY1},
                         {"id": "x", "name": "Alpha", "snapshot_day": DAY2}])
    assert keys.winners(df).collect()[0].name == "Alpha"


def test_upsert_cases(spark):
    target = serving(spark, [("u", "Old", None, "X", None), ("v", "Old", None, "X", None), ("k", "Keep", None, "X", None)])
    source = serving(spark, [("n", "New", None, "X", None), ("u", "New", None, "Y", None), ("v", "Old", None, None, None)])
    out = {r.card_id: (r.name, r.artist) for r in keys.upsert(target, source).collect()}
    assert out == {"n": ("New", "X"), "u": ("New", "Y"), "v": ("Old", None), "k": ("Keep", "X")}


def test_null_key_aborts_and_keeps_target(spark, scratch):
    root = f"{scratch}/gold-abort"
    target_path = f"{scratch}/gold-abort-initial"
    serving(spark, [("k", "Keep", None, "X", None)]).write.parquet(target_path)
    gold = storage.VersionedTable(spark, root)
    gold.initialize(target_path)
    bad = records(spark, [{"id": "n", "name": "New"}, {"id": None, "name": "Bad"}])
    with pytest.raises(keys.NullKeyError):
        refresh.upsert_all_or_nothing(spark, bad, root)
    assert gold.current_path() == target_path
    assert [tuple(r) for r in refresh.read_gold(spark, root).collect()] == [("k", "Keep", None, "X", None)]


def test_upsert_metrics_law(spark):
    target = serving(spark, [("a", "Moss Elf", "{T}: Add {G}.\nDraw a card.", "Ana Ray", None),
                             ("z", "Gone", None, None, None)])
    df = records(spark, SNAPSHOT + [{"id": None, "name": "Nameless"}])
    m = keys.upsert_metrics(target, df).collect()[0]
    assert m.inserted + m.updated + m.unchanged == 4
    assert (m.untouched, m.quarantined, m.unchanged) == (1, 1, 1)


def test_nan_becomes_null_and_collapses(spark):
    df = records(spark, [{"id": "a", "name": "X", "cmc": float("nan")}, {"id": "a", "name": "X", "cmc": None}])
    cards = normalize.deduplicate(normalize.nan_to_null(normalize.silver_cards(df)))
    assert cards.count() == 1 and cards.collect()[0].cmc is None



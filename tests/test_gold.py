"""Gold stored by key: its feed of changes, repeated days, and upserts that leave stored rows where they are."""

from __future__ import annotations

import re

from cardlake import storage
from cardlake.operators import keys
from cardlake.operators.gram_index import GramIndex
from cardlake.operators.search import match_terms
from cardlake.plans.gold import GoldTable
from cardlake.plans.gold_jobs import search_impact
from tests.helpers import DAY1, DAY2, records, serving


def gold_with(spark, rows):
    path = storage.new_work_dir(spark, "serving")
    serving(spark, rows).write.parquet(path)
    gold = GoldTable(spark, storage.new_work_dir(spark, "gold"), buckets=6)
    gold.initialize(path)
    return gold


def test_feed_by_hand_and_days_run_again(spark):
    gold = gold_with(spark, [("a", "A", None, "x", None), ("b", "B", "t", "x", None), ("old", "O", None, None, None)])
    first = records(spark, [{"id": "a", "name": "A", "artist": "x"}, {"id": "b", "name": "B", "artist": "x"}, {"id": "c", "name": "C"}])
    second = records(spark, [{"id": "c", "name": "C", "text": "new", "snapshot_day": DAY2}, {"id": "b", "name": "B", "artist": "x", "snapshot_day": DAY2}])
    for day, rows in ((DAY1, first), (DAY1, second), (DAY2, second), (DAY2, first), (DAY1, first)):
        gold.upsert(keys.winners(rows), day)
    feed = sorted(map(tuple, gold.changes().collect()))
    assert feed == [(DAY1, "b", "updated", "B", None, "x", None), (DAY1, "c", "inserted", "C", None, None, None),
                    (DAY2, "c", "updated", "C", "new", None, None)]
    assert sorted(map(tuple, gold.changes(after=DAY1).collect())) == feed[2:]
    assert gold.changes(after=DAY2).isEmpty()
    # Applying the feed to the first version gives gold.
    replayed = {"a": ("A", None, "x", None), "b": ("B", "t", "x", None), "old": ("O", None, None, None)} | {r[1]: r[3:] for r in feed}
    assert {r[0]: tuple(r[1:]) for r in gold.read().collect()} == replayed


def test_upserts_do_not_shuffle_stored_gold(spark):
    gold = gold_with(spark, [(f"k{i}", str(i), None, None, None) for i in range(3000)])
    gold.upsert(serving(spark, [("k1", "one", None, None, None)]), DAY1)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        incoming = serving(spark, [("k2", "two", None, None, None), ("new", "n", None, None, None)]).repartition(3)
        for joined in (keys.upsert(gold.read(), incoming), keys.changes(gold.read(), incoming)):
            joined.collect()
            plan = joined._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
            exchanges = plan.count("Exchange hashpartitioning")
            assert exchanges == 1, plan  # that of the incoming rows
        assert keys.upsert(gold.read(), incoming).count() == 3001
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_batch_search_uses_the_index_of_any_version(spark):
    """Made-up cards; the second version changes one, empties one and adds one."""
    rows = [("a", "Red Gear", "draw a card", "Ann", None), ("b", "Blue Fox", None, "İda Σ", None), ("c", "Tower", "stone", None, None)]
    later = [("a", "Green Gear", None, "Ann", None), ("c", None, None, None, None), ("d", "Fox Den", None, None, None)]
    index = GramIndex(spark, storage.new_work_dir(spark, "index"))
    assert index.add_version(serving(spark, rows)) == 0 and index.add_version(serving(spark, later)) == 1
    versions = [rows, [later[0], rows[1], *later[1:]]]
    terms = spark.createDataFrame([(t,) for t in ("red", "FOX", "g%r", "i", "zzz", "σ", "_", "stone", "ear")], "term string")
    for version, cards in enumerate(versions):
        df = serving(spark, cards)
        fresh, stored = (sorted(map(tuple, match_terms(df, terms, postings=p).collect())) for p in (None, index.postings(version)))
        assert stored == fresh and len(fresh) > 5
        assert sorted(map(tuple, index.postings(version).collect())) == sorted(
            (r.gram, r.card_id) for r in index.all_versions().where(f"version = {version}").collect())


def test_index_works_out_versions_per_card_not_per_gram(spark):
    index = GramIndex(spark, storage.new_work_dir(spark, "index"))
    index.add_version(serving(spark, [("a", "Moss Elf", None, None, None), ("b", None, None, None, None)]))
    index.add_version(serving(spark, [("a", "Imp", None, None, None)]))
    for read in (index.all_versions(), index.postings(1)):
        plan = read._jdf.queryExecution().optimizedPlan().toString()
        assert 0 <= plan.find("Generate explode(grams") < plan.find("Join"), plan
    assert {r.gram for r in index.postings(1).collect()} == {"i", "m", "p", "im", "mp", "imp"}


def test_search_impact_compares_both_states_of_a_card_without_a_shuffle(spark):
    gold = serving(spark, [("a", "Moss Elf", None, None, None), ("b", "Bog", "elf", None, None), ("c", "Elf", None, None, None)])
    winners = serving(spark, [("a", "Moss Imp", None, None, None), ("b", "Elf", None, None, None), ("d", "Elf", None, None, None)])
    terms = spark.createDataFrame([("elf",), ("imp",), ("bog",), ("%",)], "term string")
    impact = search_impact(gold, winners, terms)
    assert sorted(map(tuple, impact.collect())) == [("%", 1, 0), ("bog", 0, 1), ("elf", 1, 1), ("imp", 1, 0)]
    # Terms may be grouped with their patterns, but never with the cards they match.
    assert not re.search(r"hashpartitioning\(term#\d+, (?!pattern)\D", impact._jdf.queryExecution().executedPlan().toString())

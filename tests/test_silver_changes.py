"""Silver tables that follow the days by their changes, and what an upsert changes for searches."""

from __future__ import annotations

import pytest

from cardlake import storage
from cardlake.operators.dependencies import dependencies
from cardlake.operators.normalize import silver_cards
from cardlake.plans import silver_jobs
from cardlake.plans.gold_jobs import search_impact
from cardlake.plans.silver_jobs import ChangingTable
from tests.helpers import DAY1, DAY2, records, serving


def test_table_follows_snapshots_and_takes_each_day_once(spark):
    table = ChangingTable(spark, storage.new_work_dir(spark, "changing"))
    with pytest.raises(FileNotFoundError):
        table.read()
    nan = float("nan")
    first = spark.createDataFrame([("a", 1.0), ("a", 1.0), (None, None), ("b", nan)], "card_id string, cmc double")
    second = spark.createDataFrame([("b", nan), ("a", 2.0), (None, None), (None, 1.0)], "card_id string, cmc double")
    table.follow(first, DAY1)
    table.follow(second, DAY1)
    assert table.report() == [(DAY1, 3, 0, 3)]
    table.follow(second, DAY2)
    table.follow(first, DAY1)
    assert table.report() == [(DAY1, 3, 0, 3), (DAY2, 2, 1, 4)]
    assert sorted(map(repr, map(tuple, table.read().collect()))) == sorted(map(repr, map(tuple, second.collect())))


def test_row_that_leaves_comes_back(spark):
    table = ChangingTable(spark, storage.new_work_dir(spark, "changing"))
    row, none = spark.range(1), spark.range(0)
    for day, snapshot in enumerate((row, none, none, row), 1):
        table.follow(snapshot, DAY1.replace(day=day))
    assert [counts[1:] for counts in table.report()] == [(1, 0, 1), (0, 1, 0), (0, 0, 0), (1, 0, 1)]
    assert [r.id for r in table.read().collect()] == [0]


def test_changes_are_counted_without_reading_them_again(spark, monkeypatch):
    monkeypatch.setattr(silver_jobs, "write_buckets", lambda df, *where: df.write.format("noop").mode("overwrite").save())
    table = ChangingTable(spark, storage.new_work_dir(spark, "changing"))
    table.follow(spark.range(3).union(spark.range(2)), DAY1)
    assert table.report() == [(DAY1, 3, 0, 3)]


def test_days_without_rows_or_changes_are_counted(spark):
    table = ChangingTable(spark, storage.new_work_dir(spark, "changing"))
    none, rows = spark.createDataFrame([], "a string"), spark.createDataFrame([(None,), ("",), ("",)], "a string")
    for day, snapshot in enumerate((none, rows, rows, none), 1):
        table.follow(snapshot, DAY1.replace(day=day))
    assert [counts[1:] for counts in table.report()] == [(0, 0, 0), (2, 0, 2), (0, 0, 2), (0, 2, 0)]


def test_a_day_shuffles_its_snapshot_once_and_no_stored_rows(spark):
    table = ChangingTable(spark, storage.new_work_dir(spark, "changing"))
    days = [silver_cards(records(spark, [{"id": f"c{i}", "name": str(i % n), "cmc": float(i)} for i in range(50)])) for n in (7, 8, 9)]
    for n, snapshot in enumerate(days[:2]):
        table.follow(snapshot, DAY1.replace(day=n + 1))
    changed = table.changed(days[2])
    assert {r["_sign"] for r in changed.collect()} == {1, -1}
    plan = changed._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 1, plan


def test_search_impact_by_hand(spark):
    gold = serving(spark, [("a", "Red Fox", None, "x", None), ("b", "Wolf", "red", None, None), ("c", "Red Owl", None, None, None)])
    winners = serving(spark, [("a", "Fox", None, "x", None), ("b", "Red Wolf", None, None, None), ("d", "New fox", None, None, None)])
    terms = spark.createDataFrame([("red",), ("fox",), ("w%f",), ("%",), ("none",)], "term string")
    # b holds "red" before and after, though in another column; c is not touched.
    assert {tuple(r) for r in search_impact(gold, winners, terms).collect()} == {("red", 0, 1), ("fox", 1, 0), ("%", 1, 0), ("w%f", 1, 0)}


def test_dependencies_by_hand(spark):
    rows = spark.createDataFrame([("x", 1.0, None), ("x", 1.0, "p"), ("y", 0.0, "p"), ("y", -0.0, "q"), (None, float("nan"), "p"),
                                  ("x", 2.0, "p")], "a string, b double, c string")
    assert {tuple(r) for r in dependencies(rows).collect()} == {
        ("a", "b", 3, 1, 1), ("a", "c", 3, 2, 2), ("b", "a", 4, 0, 0), ("b", "c", 4, 2, 2), ("c", "a", 3, 1, 2), ("c", "b", 3, 1, 3)}
    assert dependencies(rows.limit(0)).isEmpty()

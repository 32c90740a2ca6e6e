"""Change reports over a few records whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

from cardlake.plans.history_jobs import snapshot_diff
from cardlake.plans.search_jobs import search_foreign_names
from tests.helpers import DAY1, DAY2, records

DAY4 = dt.date(2026, 11, 6)


def test_snapshot_diff(spark, scratch):
    nan = float("nan")
    rows = [
        {"id": "same", "name": "A", "cmc": nan, "text": None}, {"id": "same", "name": "A", "cmc": nan, "snapshot_day": DAY2},
        {"id": "same", "name": "A", "cmc": nan, "snapshot_day": DAY2, "page": 9},
        {"id": "zero", "cmc": 0.0}, {"id": "zero", "cmc": -0.0, "snapshot_day": DAY2},
        {"id": "blank", "text": None}, {"id": "blank", "text": "", "snapshot_day": DAY2},
        {"id": "more", "name": "A"}, {"id": "more", "name": "A", "snapshot_day": DAY2}, {"id": "more", "name": "B", "snapshot_day": DAY2},
        {"id": "shifted", "name": "x", "text": None}, {"id": "shifted", "name": None, "text": "x", "snapshot_day": DAY2},
        {"id": "order", "printings": ["A", "B"]}, {"id": "order", "printings": ["B", "A"], "snapshot_day": DAY2},
        {"id": "gone"}, {"id": "new", "snapshot_day": DAY2}, {"id": "new", "snapshot_day": DAY4}, {"id": None, "snapshot_day": DAY4},
    ]
    records(spark, rows).write.parquet(f"{scratch}/diff/card_records.parquet")
    got = {(r.snapshot_day, r.id, r.change) for r in snapshot_diff(spark, f"{scratch}/diff").collect()}
    second = {("blank", "changed"), ("more", "changed"), ("shifted", "changed"), ("order", "changed"), ("gone", "removed"), ("new", "added")}
    assert got == {(DAY2, *r) for r in second} | {
        (DAY4, i, "removed") for i in ("same", "zero", "blank", "more", "shifted", "order")}


def test_foreign_names_fold_case_letter_by_letter(spark, scratch):
    names = [{"name": n, "text": t, "language": "Greek", "flavor": None, "image_url": None, "multiverseid": None}
             for n, t in (("ΟΔΟΣΑ", None), ("x", "η οδοσ"), ("y", "z"), (None, None))]
    rows = [{"id": "a", "foreign_names": names}, {"id": "b", "foreign_names": None}]
    records(spark, rows).write.parquet(f"{scratch}/greek/card_records.parquet")
    for term in ("ΟΔΟΣ", "οδοσ"):
        assert {r.foreign_name for r in search_foreign_names(spark, f"{scratch}/greek", term).collect()} == {"ΟΔΟΣΑ", "x"}

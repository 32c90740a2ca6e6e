"""Inputs that the sample tables lack: several files per table, rare letters, wrong JSON kinds, long chains."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from cardlake import storage
from cardlake.operators import fuzzy, graph, search
from cardlake.plans import stream_jobs
from cardlake.sources import api
from cardlake.sources.tables import read_table
from tests.helpers import DAY1, serving


def test_streams_read_every_file_of_a_table(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="parts-")
    for name in ("card_records", "serving_cards", "search_log"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (stream_jobs.stream_land_bronze, stream_jobs.stream_gold_upsert, stream_jobs.stream_dedup_search_log):
        whole, parts = (sorted(map(repr, job(spark, d).collect())) for d in (small_dir, folder))
        assert parts == whole and whole


@pytest.mark.parametrize("term", ["ΟΔΟΣ", "οδοσ"])
def test_letters_fold_one_by_one(spark, term):
    cards = serving(spark, [("1", "ΟΔΟΣΑ", None, None, None), ("2", "xοδοσ", None, None, None), ("3", "other", None, None, None)])
    assert {r.card_id for r in search.search(cards, term).collect()} == {"1", "2"}
    terms = spark.createDataFrame([(term,)], "term string")
    assert {r.card_id for r in search.TermIndex(cards).match(terms).collect()} == {"1", "2"}


def test_suggestions_end_without_names(spark):
    names = spark.createDataFrame([(None,)], "name string")
    assert fuzzy.closest_names(spark.createDataFrame([("abc",)], "term string"), names).count() == 0


def test_wrong_kinds_inside_fields_become_null(spark):
    record = {"name": "A", "rulings": [{"date": 1, "text": "t"}, 5], "printings": [1, "A", None],
              "foreignNames": [{"name": "N", "multiverseid": "12"}], "foreign_names": [{"name": "N", "multiverseid": "12"}]}
    body = "[" + json.dumps(record)[:-1] + ', "name": "B"}]'  # made up: a repeated key is valid JSON
    pages = spark.createDataFrame([(1, DAY1, 1, dt.datetime(2026, 11, 3), 200, body)],
                                  "page_id bigint, snapshot_day date, page_no int, fetched_at timestamp, http_status int, body string")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    row = api.parse_pages(pages)[0].first()
    assert row.name == "B" and row.printings == [None, "A", None]
    assert row.rulings[0].date is None and row.rulings[0].text == "t" and row.rulings[1] is None
    assert row.foreign_names[0].name == "N" and row.foreign_names[0].multiverseid is None


def test_long_chains_need_few_rounds(spark, monkeypatch):
    written = []
    monkeypatch.setattr(graph.storage, "materialize", lambda df, name, write=storage.materialize: written.append(name) or write(df, name))
    size = 2000
    order = [0, size - 1, *range(1, size - 1)]  # the smallest id sits beside the largest
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src bigint, dst bigint")
    found = graph.connected_components(spark.range(size + 1).withColumnRenamed("id", "node"), edges)
    assert {r.component for r in found.where(f"node < {size}").collect()} == {0} and found.count() == size + 1
    assert written.count("graph-labels") < 25

"""Layer writes, the resumable daily refresh, and streaming jobs under restarts and reordering."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardlake import storage
from cardlake.operators import keys
from cardlake.plans import layer_jobs, refresh
from cardlake.schema import CARD_RECORD_SCHEMA, SEARCH_LOG_SCHEMA, SERVING_COLUMNS
from cardlake.streaming import streams
from tests.helpers import DAY1, DAY2, records, serving

DAY3 = dt.date(2026, 11, 5)

# Made-up records over three days: a rename, a late fetch, a null key, a numeric set name.
ROWS = [
    {"id": "a", "name": "Elf", "artist": "Ana", "set_name": "007", "snapshot_day": DAY1},
    {"id": "a", "name": "Elf", "artist": "Ana Ray", "set_name": "007", "snapshot_day": DAY2},
    {"id": "b", "name": "Bog", "set_name": "Core: One/Two", "snapshot_day": DAY1},
    {"id": "b", "name": "Bog II", "set_name": "Core: One/Two", "snapshot_day": DAY1,
     "fetched_at": dt.datetime(2026, 11, 4, 2, 0)},
    {"id": None, "name": "Nameless", "set_name": "", "snapshot_day": DAY2},
    {"id": "c", "name": "Crow", "set_name": "", "snapshot_day": DAY3},
    {"id": "c", "name": "Crow", "set_name": "", "snapshot_day": DAY3},
]
STORED = [("a", "old Elf", None, None, None), ("z", "Retired", None, None, None)]


def _gold(rows):
    return sorted(tuple(r) for r in rows)


def test_bronze_keeps_numeric_set_names_and_replaces_whole_layer(spark, scratch):
    root = f"{scratch}/bronze-layer"
    df = records(spark, ROWS)
    assert refresh.land_bronze(spark, df, root) == len(ROWS)
    bronze = refresh.read_bronze(spark, root)
    assert {r.set_name for r in bronze.collect()} == {"007", "Core: One/Two", None}
    refresh.land_bronze(spark, df.where(F.col("set_name") != "007"), root)
    assert "007" not in {r.set_name for r in refresh.read_bronze(spark, root).collect()}


def test_missing_printings_by_hand(spark, scratch):
    # Made-up records: id a has two names, Elf exists in AAA and, without an id, in BBB.
    rows = [{"id": "a", "name": "Elf", "set": "AAA", "printings": ["AAA", "BBB", "CCC", None]},
            {"id": "a", "name": "Elf", "set": "AAA", "printings": ["CCC", "CCC"]},
            {"id": "a", "name": "Elfe", "set": "AAA"}, {"id": "b", "name": "Elf", "set": "AAA", "printings": ["CCC"]},
            {"id": None, "name": "Elf", "set": "BBB", "printings": ["DDD"]}]
    records(spark, rows).write.parquet(f"{scratch}/listed/card_records.parquet")
    got = layer_jobs.missing_printings(spark, f"{scratch}/listed").collect()
    assert sorted(map(tuple, got)) == [("Elf", "CCC", 2), ("Elfe", "BBB", 1), ("Elfe", "CCC", 1)]


def test_landing_a_day_twice_changes_nothing(spark, scratch):
    root = f"{scratch}/bronze-days"
    df = records(spark, ROWS)
    for day in [DAY1, DAY2, DAY1, DAY3]:
        refresh.land_bronze_day(spark, df, root, day)
    back = spark.read.schema(CARD_RECORD_SCHEMA).parquet(root)
    assert back.count() == len(ROWS)


def test_daily_refresh_resumes_to_the_same_gold(spark, scratch):
    stored = f"{scratch}/stored-gold"
    serving(spark, STORED).write.parquet(stored)
    df = records(spark, ROWS)
    whole = _gold(refresh.daily_refresh(spark, df, stored, f"{scratch}/daily-a").collect())
    refresh.daily_refresh(spark, df, stored, f"{scratch}/daily-b", max_days=1)
    assert storage.VersionedTable(spark, f"{scratch}/daily-b/gold").state()["last_day"] == DAY1.isoformat()
    resumed = _gold(refresh.daily_refresh(spark, df, stored, f"{scratch}/daily-b").collect())
    again = _gold(refresh.daily_refresh(spark, df, stored, f"{scratch}/daily-b").collect())
    assert whole == resumed == again
    expected = _gold(keys.upsert(serving(spark, STORED), keys.winners(df)).collect())
    assert whole == expected


def test_stream_gold_upsert_ignores_arrival_order_and_restarts(spark, scratch):
    src = f"{scratch}/stream-src"
    df = records(spark, ROWS)
    # Newest rows arrive first, in separate files, and the stream stops after the first file.
    for i, day in enumerate([DAY3, DAY2, DAY1]):
        df.where(F.col("snapshot_day") == day).coalesce(1).write.parquet(f"{src}/part={i}")
    stored = f"{scratch}/stream-stored"
    serving(spark, STORED).write.parquet(stored)
    run = streams.StreamRun(f"{scratch}/stream-gold")
    stream = streams.read_stream(spark, f"{src}/part=0", CARD_RECORD_SCHEMA, max_files_per_trigger=1)
    streams.gold_upsert_stream(stream, run, stored)
    for i in (1, 2):
        stream = streams.read_stream(spark, f"{src}/part={i}", CARD_RECORD_SCHEMA, max_files_per_trigger=1)
        streams.gold_upsert_stream(stream, streams.StreamRun(f"{scratch}/stream-gold-{i}"), stored)
    single = streams.read_stream(spark, src, CARD_RECORD_SCHEMA, max_files_per_trigger=1)
    full_run = streams.StreamRun(f"{scratch}/stream-gold-all")
    streams.gold_upsert_stream(single, full_run, stored)
    streams.gold_upsert_stream(single, full_run, stored)  # restart: nothing is applied twice
    expected = _gold(keys.upsert(serving(spark, STORED), keys.winners(df)).collect())
    assert _gold(streams.read_stream_gold(spark, full_run).collect()) == expected


def test_stream_gold_upsert_holds_no_batch_in_memory(spark, scratch, monkeypatch):
    src, stored = f"{scratch}/unheld-src", f"{scratch}/unheld-stored"
    records(spark, ROWS).write.parquet(src)
    serving(spark, STORED).write.parquet(stored)
    kept = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *level: kept.append(df) or df)
    run = streams.StreamRun(f"{scratch}/unheld-gold")
    streams.gold_upsert_stream(streams.read_stream(spark, src, CARD_RECORD_SCHEMA), run, stored)
    assert not kept
    expected = _gold(keys.upsert(serving(spark, STORED), keys.winners(records(spark, ROWS))).collect())
    assert _gold(streams.read_stream_gold(spark, run).collect()) == expected


def test_stream_dedup_keeps_one_row_per_request(spark, scratch):
    t = dt.datetime(2026, 11, 3, 10, 0)
    lines = [(1, 7, t, t, "page", "red"), (2, None, t, t, "api", ""), (1, 7, t, t, "page", "red"),
             (3, 7, t + dt.timedelta(days=1), t + dt.timedelta(days=1), "page", None)]
    src = f"{scratch}/log-src"
    log = spark.createDataFrame(lines, SEARCH_LOG_SCHEMA)
    run = streams.StreamRun(f"{scratch}/log-dedup")
    # The second file arrives after the first run stopped; the restart resumes from the checkpoint.
    log.limit(2).coalesce(1).write.parquet(src)
    streams.dedup_log_stream(streams.read_stream(spark, src, SEARCH_LOG_SCHEMA), run)
    log.coalesce(1).write.mode("append").parquet(src)
    streams.dedup_log_stream(streams.read_stream(spark, src, SEARCH_LOG_SCHEMA), run)
    out = sorted(r.request_id for r in streams.read_deduplicated_log(spark, run).collect())
    assert out == [1, 2, 3]


def test_hourly_counts_drop_late_lines(spark):
    t = dt.datetime(2026, 11, 3, 10, 15)
    lines = [(1, 7, t, t + dt.timedelta(seconds=5), "page", "red"),
             (2, 8, t, t + dt.timedelta(hours=3), "page", "late"),
             (3, None, t, t, "api", ""), (1, 7, t, t + dt.timedelta(seconds=5), "page", "red")]
    rows = streams.hourly_counts(spark.createDataFrame(lines, SEARCH_LOG_SCHEMA)).collect()
    assert [(r.window_start, r.requests, r.blank_requests, r.sessions) for r in rows] == [
        (dt.datetime(2026, 11, 3, 10, 0), 2, 1, 1)]


def test_streamed_counts_and_sessions_take_older_files_last(spark, scratch, monkeypatch):
    t = dt.datetime(2026, 11, 3, 10, 15)
    minute = dt.timedelta(minutes=1)
    files = [[(4, 7, t + 600 * minute, t + 600 * minute, "page", "new")],
             [(1, 7, t, t, "page", "red"), (3, 7, t + 40 * minute, t + 40 * minute, "page", None)],
             [(2, 7, t + 20 * minute, t + 20 * minute, "api", "elf"), (1, 7, t, t, "page", "red")]]
    src = f"{scratch}/late-files"
    counts, sessions = streams.StreamRun(f"{scratch}/late-counts"), streams.StreamRun(f"{scratch}/late-sessions")
    real_counts = streams.hourly_counts

    def stopped(log):
        raise RuntimeError("stopped between storing requests and counting them")

    for number, lines in enumerate(files):
        spark.createDataFrame(lines, SEARCH_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        if number == 1:
            monkeypatch.setattr(streams, "hourly_counts", stopped)
            with pytest.raises(Exception, match="stopped between"):
                streams.hourly_counts_stream(streams.read_stream(spark, src, SEARCH_LOG_SCHEMA), counts)
            monkeypatch.setattr(streams, "hourly_counts", real_counts)
        streams.hourly_counts_stream(streams.read_stream(spark, src, SEARCH_LOG_SCHEMA), counts)
        streams.dedup_log_stream(streams.read_stream(spark, src, SEARCH_LOG_SCHEMA), sessions)
    hour = dt.datetime(2026, 11, 3, 10)
    assert sorted(map(tuple, streams.read_hourly_counts(spark, counts).collect())) == [
        (hour, 3, 1, 1), (hour + 600 * minute, 1, 0, 1)]
    formed = streams.session_windows(streams.read_deduplicated_log(spark, sessions))
    assert sorted(map(tuple, formed.collect())) == [
        (7, t, t + 40 * minute, 3, 2), (7, t + 600 * minute, t + 600 * minute, 1, 1)]


def test_sessions_span_hour_boundaries_and_hot_sessions(spark):
    t = dt.datetime(2026, 11, 3, 10, 50)
    lines = [(1, 7, t, t, "page", "a"), (2, 7, t + dt.timedelta(minutes=20), t, "page", "b"),
             (3, 7, t + dt.timedelta(minutes=50, seconds=1), t, "page", "b"),
             (4, 8, t, t, "api", None)]
    # One busy session: a request every 10 minutes for two days is a single activity session.
    lines += [(100 + i, 9, t + dt.timedelta(minutes=10 * i), t, "page", f"t{i % 3}") for i in range(288)]
    rows = sorted((r.session_id, r.session_start, r.requests, r.distinct_terms)
                  for r in streams.session_windows(spark.createDataFrame(lines, SEARCH_LOG_SCHEMA)).collect())
    assert rows == [(7, t, 2, 2), (7, t + dt.timedelta(minutes=50, seconds=1), 1, 1), (8, t, 1, 0), (9, t, 288, 3)]


def test_streamed_pages_let_later_retries_supersede(spark, scratch):
    import json

    from cardlake.schema import API_PAGE_SCHEMA
    from cardlake.sources import api
    from tests.oracle import normalized
    # Made-up API responses: page 1 is fetched again later with other content, page 2 fails once.
    t = dt.datetime(2026, 11, 3, 19, 0)
    first = [(1, DAY1, 1, t, 200, json.dumps([{"name": "Old", "id": "a"}])),
             (2, DAY1, 2, t, 500, None)]
    later = [(3, DAY1, 1, t + dt.timedelta(hours=1), 200, json.dumps([{"name": "New", "id": "a"}, {"id": "b"}])),
             (4, DAY1, 2, t + dt.timedelta(hours=1), 200, json.dumps([{"name": "Two", "id": "c"}]))]
    src = f"{scratch}/pages-src"
    run = streams.StreamRun(f"{scratch}/pages-stream")
    for rows in (first, later):
        spark.createDataFrame(rows, API_PAGE_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        streams.collect_pages_stream(streams.read_stream(spark, src, API_PAGE_SCHEMA), run)
    got = streams.read_collected_pages(spark, run)
    expected, _ = api.parse_pages(spark.createDataFrame(first + later, API_PAGE_SCHEMA))
    assert normalized(got.collect()) == normalized(expected.collect())
    assert sorted(r.name or "" for r in got.collect()) == ["", "New", "Two"]


def test_stream_bronze_lands_each_row_once_across_restarts(spark, scratch):
    from tests.oracle import normalized
    df = records(spark, ROWS)
    src = f"{scratch}/bronze-stream-src"
    run = streams.StreamRun(f"{scratch}/bronze-stream")
    df.where(F.col("snapshot_day") == DAY1).coalesce(1).write.parquet(src)
    streams.land_bronze_stream(streams.read_stream(spark, src, CARD_RECORD_SCHEMA), run)
    streams.land_bronze_stream(streams.read_stream(spark, src, CARD_RECORD_SCHEMA), run)  # nothing new
    df.where(F.col("snapshot_day") != DAY1).coalesce(1).write.mode("append").parquet(src)
    streams.land_bronze_stream(streams.read_stream(spark, src, CARD_RECORD_SCHEMA), run)
    landed = streams.read_stream_bronze(spark, run)
    expected = df.withColumn("set_name", F.when(F.col("set_name") == "", None).otherwise(F.col("set_name")))
    assert normalized(landed.collect()) == normalized(expected.collect())
    assert landed.where(F.col("id") == "c").count() == 2

"""API response validation and parsing, raw JSON snapshots, the page data source and export SQL."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.schema import API_REPLY_SCHEMA, CARD_RECORD_SCHEMA, RECORD_COLUMNS
from cardlake.sources import api, jdbc, raw_json
from cardlake.sources.catalog_source import IncompleteFetch, read_catalog, read_pages
from cardlake.sources.fetch_runs import page_answers, run_ends
from cardlake.sources.json_types import infer_types, shorten_numbers
from tests.helpers import DAY1, records

# Made-up API responses: valid, indented, truncated, an object, trailing text, wrong kinds.
GOOD = json.dumps([{"name": "Elf", "cmc": 2, "reserved": True, "printings": ["A"], "id": "x1", "extra": 1}])
PAGES = [
    (1, DAY1, 1, dt.datetime(2026, 11, 3, 19, 0), 200, GOOD),
    (2, DAY1, 2, dt.datetime(2026, 11, 3, 19, 1), 200, json.dumps([{"name": "Bog", "id": "x2"}], indent=2)),
    (3, DAY1, 3, dt.datetime(2026, 11, 3, 19, 2), 200, '[{"name": "Cut", "id":'),
    (4, DAY1, 4, dt.datetime(2026, 11, 3, 19, 3), 200, '{"warning": "page out of range"}'),
    (5, DAY1, 5, dt.datetime(2026, 11, 3, 19, 4), 500, None),
    (6, DAY1, 6, dt.datetime(2026, 11, 3, 19, 5), 200, '[1] x'),
    (7, DAY1, 7, dt.datetime(2026, 11, 3, 19, 6), 200, '[1], [2]'),
    (8, DAY1, 8, dt.datetime(2026, 11, 3, 19, 7), 200,
     '[{"name": 5, "cmc": "3.0", "reserved": "false", "printings": "A", "id": "x3"}]'),
    (9, DAY1, 1, dt.datetime(2026, 11, 3, 20, 0), 200, json.dumps([{"name": "Elf v2", "id": "x1"}])),
    (10, DAY1, 9, dt.datetime(2026, 11, 3, 20, 0), 429, '{"error": "rate limited"}'),
    (11, DAY1, 10, dt.datetime(2026, 11, 3, 20, 0), 200, ' [ ] '),
]
PAGE_SCHEMA = "page_id bigint, snapshot_day date, page_no int, fetched_at timestamp, http_status int, body string"


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame(PAGES, PAGE_SCHEMA)


def test_verdicts(pages):
    got = {r.page_id: (r.verdict, r.records) for r in api.classify_pages(pages).collect()}
    assert got == {1: ("ok", 1), 2: ("ok", 1), 3: ("malformed", None), 4: ("not_array", None),
                   5: ("http_error", None), 6: ("malformed", None), 7: ("malformed", None), 8: ("ok", 1),
                   9: ("ok", 1), 10: ("http_error", None), 11: ("ok", 0)}


def test_unparsed_bodies_over_the_limit_are_not_called_malformed(pages):
    assert len(api.classify_pages(pages.where("page_id <> 3"), parsed_limit=10).select("verdict").collect()) == 10
    with pytest.raises(Exception, match="page_id 3 is too large to parse"):
        api.classify_pages(pages.where("page_id in (1, 3)"), parsed_limit=10).collect()


def test_retry_flags(pages):
    flags = {r.page_id: r.retried for r in api.flag_retried(api.classify_pages(pages)).collect()}
    assert flags[1] is True and flags[9] is False


def test_parsing_keeps_latest_page_and_nulls_wrong_kinds(pages):
    parsed, rejected = api.parse_pages(pages)
    rows = {r.id: r for r in parsed.collect()}
    assert set(rows) == {"x1", "x2", "x3"}
    assert rows["x1"].name == "Elf v2"
    x3 = rows["x3"]
    assert (x3.name, x3.cmc, x3.reserved, x3.printings) == (None, None, None, None)
    assert parsed.columns[:39] == RECORD_COLUMNS
    assert {r.page_id: r.reason for r in rejected.collect()} == {
        3: "malformed", 4: "not_array", 5: "http_error", 6: "malformed", 7: "malformed", 10: "http_error"}


def test_raw_snapshot_round_trip(spark, scratch):
    # Made-up strings with newlines, quotes, backslashes, leading zeros and non-Latin text.
    df = records(spark, [{"id": "a", "name": "Line\none \"q\" \\ 007", "set_name": "007",
                          "text": "тень 石の — •", "cmc": float("nan"), "printings": [None, "A"],
                          "fetched_at": dt.datetime(2026, 11, 3, 19, 0, 0, 123456)}])
    root = f"{scratch}/raw-roundtrip"
    raw_json.write_raw_snapshot(spark, df, root)
    back = raw_json.read_raw_snapshot(spark, root, CARD_RECORD_SCHEMA).collect()[0]
    orig = df.collect()[0]
    assert back.name == orig.name and back.text == orig.text and back.set_name == "007"
    assert back.printings == [None, "A"] and back.fetched_at == orig.fetched_at and back.cmc is None


def test_unreadable_json_fails(spark, scratch):
    # A made-up snapshot whose second line is cut off on purpose.
    path = f"{scratch}/bad-json"
    spark.createDataFrame([('{"id": "a"}',), ('{"id": ',)], "value string").write.text(path)
    with pytest.raises(Exception):
        raw_json.read_raw_path(spark, path, CARD_RECORD_SCHEMA).collect()


def test_schema_inference_rules(spark, scratch):
    path = f"{scratch}/infer"
    lines = ['{"z":1,"n":null,"e":[],"m":1}', '{"z":1.5,"n":null,"e":[],"m":"*"}']
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(path)
    inferred = {f.name: f.dataType.simpleString() for f in spark.read.json(path).schema.fields}
    assert inferred == {"e": "array<string>", "m": "string", "n": "string", "z": "double"}


_asked = Counter()


def fake_fetch(page_no: int):
    """Made-up API responses: seven pages of one record each, then empty ones. Page 4 fails twice before it answers."""
    _asked[page_no] += 1
    if page_no == 4 and _asked[page_no] % 3 == 1:
        return 500, "busy"
    if page_no == 4 and _asked[page_no] % 3 == 2:
        raise ConnectionError("made up for the test")
    return 200, json.dumps([{"name": f"Card {page_no}", "id": f"id-{page_no}"}] if page_no <= 7 else [])


def failing_fetch(page_no: int):
    """Made-up API responses that stop at page 5."""
    return (503, None) if page_no == 5 else (200, '[{"id": "x"}]')


def test_page_source_fetches_in_parallel_and_again(spark):
    pages = read_pages(spark, "tests.test_api_and_sources:fake_fetch", 1, 5, DAY1, pages_per_task=2, pause=0.01)
    assert pages.rdd.getNumPartitions() == 3
    parsed, rejected = api.parse_pages(pages.checkpoint())
    assert sorted(r.id for r in parsed.collect()) == [f"id-{i}" for i in range(1, 6)]
    assert [r.page_no for r in rejected.collect()] == [4, 4]


def test_catalog_is_fetched_to_its_end_and_again_without_repeats(spark):
    first, again = (read_catalog(spark, "tests.test_api_and_sources:fake_fetch", DAY1, pages_at_once=3, pause=0.01) for _ in range(2))
    both = first.unionByName(again)
    assert both.select("page_id").distinct().count() == both.count() == 22
    parsed, _ = api.parse_pages(both)
    assert sorted(r.id for r in parsed.collect()) == [f"id-{i}" for i in range(1, 8)]


def test_a_page_that_never_answers_makes_the_fetch_incomplete(spark):
    with pytest.raises(IncompleteFetch, match="page 5 gave no good reply"):
        read_catalog(spark, "tests.test_api_and_sources:failing_fetch", DAY1, pages_at_once=3, requests=2, pause=0.01)


def test_fetch_runs_by_hand(spark):
    """Made-up replies: a complete run with repeats, one that stops, an empty catalog and one that only has page 2."""
    start = dt.datetime(2026, 11, 3, 19, 0)
    one, none = '[{"id": "a"}]', "[]"
    rows = [(1, 1, 0, 500, one), (1, 1, 2, 200, one), (1, 1, 1, 200, '[{"id": '), (1, 1, 3, 200, none), (1, 2, 4, 200, "[1, 2]"), (1, 3, 5, 200, none),
            (1, 5, 6, 200, one), (2, 1, 0, 200, one), (2, 2, 1, 200, "{}"), (2, 3, 2, 200, none), (3, 1, 0, 200, none), (4, 2, 0, 200, none), (5, 1, 0, 429, None)]
    replies = spark.createDataFrame([(n, run, page, start + dt.timedelta(seconds=at), status, body) for n, (run, page, at, status, body) in enumerate(rows)],
                                    API_REPLY_SCHEMA)
    answers = page_answers(replies)
    assert sorted(map(tuple, answers.where("run_id = 1").collect())) == [(1, 1, 1, 3, 1), (1, 2, 4, 1, 2), (1, 3, 5, 1, 0), (1, 5, 6, 1, 1)]
    assert sorted(map(tuple, run_ends(answers).collect())) == [
        (1, 3, 4, True), (2, 3, 2, False), (3, 1, 2, True), (4, 2, 1, False), (5, None, 1, False)]


def test_export_sql():
    schema = T.StructType([T.StructField("card_id", T.StringType()), T.StructField("n", T.IntegerType()),
                           T.StructField("big", T.LongType()), T.StructField("f", T.FloatType()),
                           T.StructField("d", T.DoubleType()), T.StructField("b", T.BooleanType()),
                           T.StructField("t", T.TimestampType()), T.StructField("day", T.DateType())])
    ddl = jdbc.create_table_sql(schema, "gold", "card_id")
    assert ddl == ('CREATE TABLE IF NOT EXISTS "gold" ("card_id" TEXT NOT NULL, "n" INTEGER, "big" BIGINT, '
                   '"f" FLOAT, "d" DOUBLE PRECISION, "b" BOOLEAN, "t" TIMESTAMP, "day" TEXT, '
                   'PRIMARY KEY ("card_id"))')
    merge = jdbc.upsert_sql("gold", "stage", ["card_id", "name"], "card_id")
    assert 'ON CONFLICT ("card_id") DO UPDATE SET "name" = EXCLUDED."name"' in merge


def test_mistyped_flags(pages):
    classified = api.classify_pages(pages)
    objects = api.page_elements(classified).select(api.object_fields(F.col("element")).alias("m"))
    flags = objects.select(*[api.mistyped(F.col("m").getItem(n), t).alias(n)
                             for n, t in [("cmc", T.DoubleType()), ("name", T.StringType()),
                                          ("reserved", T.BooleanType()), ("printings", T.ArrayType(T.StringType()))]])
    totals = flags.select(*[F.sum(F.col(c).cast("int")).alias(c) for c in flags.columns]).collect()[0]
    assert (totals.cmc, totals.name, totals.reserved, totals.printings) == (1, 1, 1, 1)


def test_types_are_inferred_from_all_values(spark, scratch):
    from cardlake.plans.api_jobs import infer_raw_schema
    # Made-up API responses whose fields mix kinds.
    first = ('[{"whole": 3.0, "big": 12345678901234567890, "name": "a", "Name": 1, "empty": {}, "mixed": 1, "none": null,'
             ' "list": [], "deep": [{"b": 1, "a": [true]}], "number": 10.0, "either": [1]}, 7]')
    second = ('[{"whole": 20.0, "big": 1, "mixed": "x", "list": [null], "deep": [null, {"b": 2.5}, {"C": "t"}],'
              ' "number": 4, "either": {"a": 1}, "flag": false}]')
    rows = [(1, DAY1, 1, PAGES[0][3], 200, first), (2, DAY1, 2, PAGES[0][3], 200, second),
            (3, DAY1, 3, PAGES[0][3], 500, '[{"lost": 1}]')]
    spark.createDataFrame(rows, PAGE_SCHEMA).write.parquet(f"{scratch}/kinds/api_pages.parquet")
    assert {r.field: r.type for r in infer_raw_schema(spark, f"{scratch}/kinds").collect()} == {
        "whole": "double", "big": "bigint", "name": "string", "Name": "bigint", "empty": "struct<>", "mixed": "string",
        "none": "string", "list": "array<string>", "deep": "array<struct<C:string,a:array<boolean>,b:double>>",
        "number": "double", "either": "string", "flag": "boolean"}


def test_long_numbers_keep_their_kind(spark):
    body = ('{"big": %s, "cut": 12345678901234567890.0, "text": "say \\"%s\\" 12.0", "small": -7, "part": 120.50, "list": [%s, 1]}'
            % ("9" * 45, "8" * 30, "-" + "7" * 40))
    parsed = spark.createDataFrame([(body,)], "body string").select(
        shorten_numbers(F.col("body")).alias("body")).select("body", F.parse_json("body").cast("map<string,variant>").alias("m"))
    assert {r.field: r.type for r in infer_types(parsed, "m").collect()} == {
        "big": "bigint", "cut": "double", "text": "string", "small": "bigint", "part": "double", "list": "array<bigint>"}
    assert '"say \\"%s\\" 12.0"' % ("8" * 30) in parsed.first().body

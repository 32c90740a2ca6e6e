"""Array files that many tasks read, against a plain reader of the same text."""

from __future__ import annotations

import json
import os
import random
from collections import defaultdict

import pytest

from cardlake.plans.api_jobs import split_raw_array
from cardlake.sources.array_files import read_array_files
from cardlake.sources.tables import api_pages


def elements(text: str) -> list[str]:
    """The texts of a JSON list's elements."""
    found, at, decoder = [], text.index("[") + 1, json.JSONDecoder()
    while True:
        while text[at] in " \t\r\n,":
            at += 1
        if text[at] == "]":
            return found
        end = decoder.raw_decode(text, at)[1]
        found.append(text[at:end])
        at = end


@pytest.mark.parametrize("split", ["1k", "128m"])
def test_one_file_is_read_by_many_tasks(spark, tmp_path, split):
    """Made-up records with brackets, commas, quotes and backslashes inside strings, and elements of every kind."""
    rng = random.Random(3)
    odd = ['a "quoted], [" word', "back\\slash\\", '\\"', "[{,", "é, ü ]}", "line\nbreak, x", ""]
    values = [rng.choice([rng.choice(odd), 1.50, None, True, [], {}, [[1, [2]], "],"], {rng.choice(odd): [rng.choice(odd)] * 3, "b": {"c": rng.choice(odd)}}])
              for _ in range(400)] + ["long, " * 500, {"deep": [[["x" * 3000]]]}]
    texts = {1: " [" + " ,\n".join(json.dumps(v, indent=rng.choice([None, 2]), ensure_ascii=False) for v in values) + "]\n", 2: "[ ]", 3: '["only"]', 4: "[1.0,1.0]"}
    for number, text in texts.items():
        os.makedirs(tmp_path / f"file={number}")
        (tmp_path / f"file={number}" / "array.json").write_text(text, encoding="utf-8", newline="")
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        if split == "1k":
            assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        found = defaultdict(list)
        for r in read_array_files(spark, str(tmp_path), "file").orderBy("file", "position").collect():
            assert r.position == len(found[r.file]) + 1
            found[r.file].append(r.record)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found == {number: elements(text) for number, text in texts.items() if number != 2}


def test_daily_files_keep_every_record(spark, small_dir):
    usable = {}
    for r in api_pages(spark, small_dir).where("http_status = 200").orderBy("fetched_at", "page_id").collect():
        try:
            if isinstance(json.loads(r.body), list):
                usable[r.snapshot_day, r.page_no] = r.body
        except (TypeError, ValueError):
            pass
    expected = defaultdict(list)
    for (day, _), body in sorted(usable.items()):
        expected[day] += elements(body)
    rows = split_raw_array(spark, small_dir).orderBy("snapshot_day", "position").collect()
    assert [(r.snapshot_day, r.position, r.record) for r in rows] == [
        (day, n, text) for day, texts in sorted(expected.items()) for n, text in enumerate(texts, 1)]

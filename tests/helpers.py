"""Builders for small card tables that the tests write themselves."""

from __future__ import annotations

import datetime as dt
import re

from cardlake.schema import CARD_RECORD_SCHEMA, SERVING_SCHEMA

DAY1 = dt.date(2026, 11, 3)
DAY2 = dt.date(2026, 11, 4)


def records(spark, rows: list[dict]):
    """card_records rows from dicts; missing fields are null, fetch metadata defaults to day 1."""
    full = []
    for r in rows:
        r = dict(r)
        r.setdefault("snapshot_day", DAY1)
        r.setdefault("fetched_at", dt.datetime.combine(r["snapshot_day"], dt.time(19, 0)))
        r.setdefault("page", 1)
        r.setdefault("layout", "normal")
        r.setdefault("rarity", "Common")
        r.setdefault("type", "Creature")
        r.setdefault("set", "AAA")
        full.append(tuple(r.get(f.name) for f in CARD_RECORD_SCHEMA.fields))
    return spark.createDataFrame(full, CARD_RECORD_SCHEMA)


def serving(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, SERVING_SCHEMA)


def like_matches(value: str | None, term: str) -> bool:
    """Plain-Python matcher written from the search rules, one value and one term at a time."""
    if value is None:
        return False
    pattern = ("%" + term + "%").lower()
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            out.append(re.escape(pattern[i + 1]))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.fullmatch("".join(out), value.lower(), flags=re.S) is not None

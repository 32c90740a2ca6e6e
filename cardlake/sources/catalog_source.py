"""A Spark data source that fetches the pages of a paged card API on the executors.

Each input partition covers a range of page numbers, so fetching is spread
over the cluster and a failed task refetches only its own pages. The fetch
function is named by the ``fetcher`` option as ``module:function``; it takes
a page number and returns ``(http_status, body)``. A failed request is repeated
after a pause that doubles each time. The rows have the layout of ``api_pages``,
one for every request. Every response gets a ``page_id`` of its own, also when a day
is fetched again. A second read of the source fetches its pages again, so
``read_catalog`` writes them once and returns the written rows.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from cardlake import storage
from cardlake.sources.fetch_runs import page_answers, run_ends

SOURCE_NAME = "cardapi"
PAGE_SCHEMA = ("page_id bigint, snapshot_day date, page_no int, fetched_at timestamp, "
               "http_status int, body string")


class IncompleteFetch(RuntimeError):
    """A page before the catalog's end never gave a good reply."""


def is_good(status: int | None, body: str | None) -> bool:
    """Whether a reply is a JSON list; NaN and the like are no JSON."""
    def refuse(constant: str):
        raise ValueError(constant)

    try:
        return status == 200 and isinstance(json.loads(body or "", parse_constant=refuse), list)
    except ValueError:
        return False


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first = first
        self.last = last


class CardApiReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.first, self.last = int(options["firstPage"]), int(options["lastPage"])
        self.pages_per_task = int(options.get("pagesPerTask", "10"))
        self.requests, self.pause = int(options.get("requests", "6")), float(options.get("pause", "1"))
        self.fetcher = options["fetcher"]
        self.snapshot_day = dt.date.fromisoformat(options["snapshotDay"])

    def partitions(self):
        step = max(1, self.pages_per_task)
        return [PageRange(first, min(first + step - 1, self.last))
                for first in range(self.first, self.last + 1, step)]

    def read(self, partition: PageRange):
        module, _, name = self.fetcher.partition(":")
        fetch = getattr(importlib.import_module(module), name)
        for page_no in range(partition.first, partition.last + 1):
            for number in range(self.requests):
                if number:
                    time.sleep(self.pause * 2 ** (number - 1))
                try:
                    status, body = fetch(page_no)
                except OSError:  # no reply at all, such as a broken connection
                    status, body = None, None
                fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                yield (uuid.uuid4().int >> 65, self.snapshot_day, page_no, fetched_at, status, body)
                if is_good(status, body):
                    break


class CardApiSource(DataSource):
    """Options: firstPage, lastPage, fetcher (module:function), snapshotDay (YYYY-MM-DD), pagesPerTask,
    requests (for one page at most) and pause (seconds before a page's second request)."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return CardApiReader(self.options)


def read_pages(spark: SparkSession, fetcher: str, first: int, last: int, snapshot_day: dt.date,
               pages_per_task: int = 10, requests: int = 6, pause: float = 1.0) -> DataFrame:
    """The API pages from ``first`` to ``last``, fetched in parallel on every read; one row per response."""
    spark.dataSource.register(CardApiSource)
    return (spark.read.format(SOURCE_NAME).option("fetcher", fetcher)
            .option("firstPage", str(first)).option("lastPage", str(last))
            .option("snapshotDay", snapshot_day.isoformat()).option("pagesPerTask", str(pages_per_task))
            .option("requests", str(requests)).option("pause", str(pause)).load())


def read_catalog(spark: SparkSession, fetcher: str, snapshot_day: dt.date, pages_per_task: int = 10,
                 pages_at_once: int = 500, requests: int = 6, pause: float = 1.0) -> DataFrame:
    """All pages of the catalog, written once; one row per response, those of failed requests included.

    ``pages_at_once`` pages are fetched in parallel, then the next ones, until a page
    answers with an empty list: the catalog ends there. If a page before the end has no
    good reply after ``requests`` requests, :class:`IncompleteFetch` names it.
    """
    pages, first = None, 1
    while True:
        last = first + pages_at_once - 1
        fetched = storage.materialize(
            read_pages(spark, fetcher, first, last, snapshot_day, pages_per_task, requests, pause), "catalog-pages")
        pages = fetched if pages is None else pages.unionByName(fetched)
        # The pages fetched at once are judged like a run that begins with their first.
        run = run_ends(page_answers(fetched.selectExpr(
            "0 AS run_id", f"page_no - {first - 1} AS page_no", "page_id AS reply_id", "fetched_at AS replied_at", "http_status", "body"))).first()
        if run["complete"]:
            return pages
        if run["stopped_at"] <= pages_at_once:
            raise IncompleteFetch(f"page {first - 1 + run['stopped_at']} gave no good reply")
        first = last + 1

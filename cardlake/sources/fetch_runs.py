"""Whole fetches of a paged catalog: what answers each page, where the catalog ends, and which fetches stopped early.

A fetch run asks for page 1, 2, 3, ... and repeats a request until it gets a good
reply. The catalog ends at the first page whose good reply is an empty list; a run
that meets a page without a good reply before that is incomplete.

Every step groups by run and page, or looks one page ahead with a join, so a run that
holds most of the replies is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake import storage
from cardlake.sources import api

PAGE = ["run_id", "page_no"]


def page_answers(replies: DataFrame) -> DataFrame:
    """(run_id, page_no, reply_id, requests, records) for every page that was asked for, stored once.

    ``replies`` has run_id, page_no, reply_id, replied_at, http_status and body, and
    counts in the order of replied_at, then reply_id. reply_id and records, the number
    of list elements, are those of the first good reply, or null if there is none;
    requests counts the replies up to it, or all.
    """
    judged = storage.materialize(api.classify_pages(replies, key="reply_id").select(
        *PAGE, F.struct("replied_at", "reply_id").alias("at"), "records"), "judged-replies")
    first = F.min(F.when(F.col("records").isNotNull(), F.struct("at", "records")))
    answers = judged.groupBy(*PAGE).agg(first.alias("first"))
    counted = judged.join(answers, PAGE).where(F.col("first").isNull() | (F.col("at") <= F.col("first.at")))
    return storage.materialize(
        counted.groupBy(*PAGE).agg(F.min("first").alias("first"), F.count(F.lit(1)).cast("int").alias("requests"))
        .select(*PAGE, F.col("first.at.reply_id").alias("reply_id"), "requests", F.col("first.records").alias("records")), "page-answers")


def run_ends(answers: DataFrame) -> DataFrame:
    """(run_id, end_page, stopped_at, complete) for every run of :func:`page_answers`.

    end_page is the first page that answered with an empty list (null: none), and
    stopped_at the first page without a good reply, which may lie behind the end.
    """
    good = answers.where(F.col("records").isNotNull() & (F.col("page_no") >= 1))
    runs = answers.select("run_id").distinct()
    reached = good.select(*PAGE).unionByName(runs.withColumn("page_no", F.lit(0)))
    stops = (reached.join(good.select("run_id", (F.col("page_no") - 1).alias("page_no")), PAGE, "left_anti")
             .groupBy("run_id").agg((F.min("page_no") + 1).alias("stopped_at")))
    ends = good.where("records = 0").groupBy("run_id").agg(F.min("page_no").alias("end_page"))
    return stops.join(ends, "run_id", "left").select(
        "run_id", "end_page", "stopped_at", F.coalesce(F.col("end_page") < F.col("stopped_at"), F.lit(False)).alias("complete"))

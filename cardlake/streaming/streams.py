"""Structured Streaming jobs for arriving card records, API pages and search-log lines.

Every job keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off. Sinks are exactly-once: the file sink commits
through its own log, and ``foreachBatch`` sinks record the last applied
batch id with the data (a replayed batch is skipped or rewrites the same
folder). Where a final answer is wanted from a bounded input, the jobs run
with ``availableNow`` and read their sink afterwards.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardlake import storage
from cardlake.functions.time import utc_date
from cardlake.operators import keys, normalize
from cardlake.schema import CARD_RECORD_COLUMNS, CARD_RECORD_SCHEMA, PARSED_RECORD_SCHEMA, SEARCH_LOG_SCHEMA, SERVING_COLUMNS
from cardlake.sources import api

LATENESS = "2 hours"
SESSION_GAP = "30 minutes"


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A stream of Parquet files arriving in ``folder`` (optionally only names matching ``file_glob``).

    A batch takes up to ``max_files_per_trigger`` files or ``max_bytes_per_trigger`` bytes, not both.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(folder)


@dataclass
class StreamRun:
    """Where a streaming job keeps its state and output."""
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def _run(writer, available_now: bool = True) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ------------------------------------------------------------ bronze landing

def land_bronze_stream(records: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Append arriving records to set-partitioned bronze Parquet through the exactly-once file sink."""
    writer = (normalize.as_landed(records).writeStream.format("parquet")
              .option("checkpointLocation", run.checkpoint).option("path", run.path("bronze"))
              .partitionBy("set_name").outputMode("append"))
    return _run(writer, available_now)


def read_stream_bronze(spark: SparkSession, run: StreamRun) -> DataFrame:
    return spark.read.schema(CARD_RECORD_SCHEMA).parquet(run.path("bronze")).select(*CARD_RECORD_COLUMNS)


# ------------------------------------------------------------ gold upsert

GOLD_RANKED_COLUMNS = SERVING_COLUMNS + list(keys.RECENCY)
GOLD_STATE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SERVING_COLUMNS] + [
    T.StructField("snapshot_day", T.DateType()), T.StructField("fetched_at", T.TimestampType())])


def _merge_gold(current: DataFrame, incoming: DataFrame) -> DataFrame:
    ranked = F.struct(*[F.col(c) for c in keys.RECENCY], *[F.col(c) for c in keys.SERVING_VALUES])
    best = current.unionByName(incoming).groupBy("card_id").agg(F.max(ranked).alias("w"))
    return best.select("card_id", *[F.col(f"w.{c}").alias(c) for c in keys.SERVING_VALUES],
                       *[F.col(f"w.{c}").alias(c) for c in keys.RECENCY])


GOLD_BUCKETS = 64


def _bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


class BucketedGold:
    """Gold kept as hash buckets of card_id, listed in a manifest committed per batch.

    A batch rewrites only the buckets its keys fall into; the manifest in the
    version log maps each bucket to its current folder, so untouched buckets
    are neither read nor copied. Choose ``buckets`` so that one bucket holds
    on the order of a million keys.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = GOLD_BUCKETS):
        self.spark, self.root, self.buckets = spark, root, buckets
        self.log = storage.VersionedTable(spark, f"{root}/manifest")

    def initialize(self, serving_path: str) -> None:
        if self.log.initialized():
            return
        start = f"{self.root}/initial-{uuid.uuid4().hex[:8]}"
        initial = (self.spark.read.schema(GOLD_STATE_SCHEMA).parquet(serving_path).select(*GOLD_RANKED_COLUMNS)
                   .withColumn("bucket", _bucket("card_id", self.buckets)))
        initial.write.partitionBy("bucket").parquet(start)
        manifest = {name[len("bucket="):]: f"{start}/{name}"
                    for name in storage.list_names(self.spark, start) if name.startswith("bucket=")}
        self.log.initialize(start, state={"batch": -1, "buckets": manifest})

    def batch(self) -> int:
        return self.log.state().get("batch", -1)

    def read(self, buckets: list[str] | None = None) -> DataFrame:
        manifest = self.log.state()["buckets"]
        paths = [manifest[b] for b in (buckets if buckets is not None else manifest) if b in manifest]
        if not paths:
            return self.spark.createDataFrame([], GOLD_STATE_SCHEMA)
        return self.spark.read.schema(GOLD_STATE_SCHEMA).parquet(*paths).select(*GOLD_RANKED_COLUMNS)

    def apply(self, incoming: DataFrame, batch_id: int) -> None:
        """Merge one batch's winners into the buckets they touch and commit the new manifest."""
        keyed = incoming.withColumn("bucket", _bucket("card_id", self.buckets))
        touched = [str(r[0]) for r in keyed.select("bucket").distinct().collect()]
        out = f"{self.root}/batch-{batch_id}-{uuid.uuid4().hex[:8]}"
        merged = _merge_gold(self.read(touched), incoming)
        merged.withColumn("bucket", _bucket("card_id", self.buckets)).write.partitionBy("bucket").parquet(out)
        manifest = dict(self.log.state()["buckets"])
        for name in storage.list_names(self.spark, out):
            if name.startswith("bucket="):
                manifest[name[len("bucket="):]] = f"{out}/{name}"
        self.log.point_to(out, state={"batch": batch_id, "buckets": manifest})


def gold_upsert_stream(records: DataFrame, run: StreamRun, serving_path: str,
                       available_now: bool = True, buckets: int = GOLD_BUCKETS) -> StreamingQuery:
    """Upsert each batch's winners into gold; the newest record wins whatever the arrival order.

    Gold keeps each key's ranking columns, so a record arriving late never
    overwrites a newer one. Each batch rewrites only the gold buckets its keys
    fall into and commits the new bucket manifest together with its batch id;
    a replayed batch finds its id committed and is skipped. Rows without an id
    are written to a per-batch quarantine folder.
    """
    spark = records.sparkSession
    gold = BucketedGold(spark, run.path("gold"), buckets)
    gold.initialize(serving_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= gold.batch():
            return
        # The batch is read twice rather than kept: whole records take many times their files' size in memory.
        keys.quarantine(batch).write.mode("overwrite").parquet(run.path(f"quarantine/batch={batch_id}"))
        winners = keys.winners(batch, keep_order=True).select(*GOLD_RANKED_COLUMNS)
        gold.apply(storage.materialize(winners, "batch-winners"), batch_id)

    writer = records.writeStream.foreachBatch(apply).option("checkpointLocation", run.checkpoint)
    return _run(writer, available_now)


def read_stream_gold(spark: SparkSession, run: StreamRun) -> DataFrame:
    return BucketedGold(spark, run.path("gold")).read().select(*SERVING_COLUMNS)


# ------------------------------------------------------------ search log

STORED_REQUEST_SCHEMA = T.StructType(SEARCH_LOG_SCHEMA.fields + [
    T.StructField("day", T.DateType()), T.StructField("batch", T.LongType())])


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.schema(STORED_REQUEST_SCHEMA).parquet(path) if storage.exists(spark, path) else None


def _store_requests(batch: DataFrame, batch_id: int, path: str) -> None:
    """Add the requests of a batch that are not stored yet.

    Only the stored days of the batch are looked at (a request's copies share
    requested_at). The batch has partitions of its own, which a replay overwrites.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(["request_id"]).withColumn("day", utc_date(F.col("requested_at")))
    stored = _existing(spark, path)
    if stored is not None:
        days = fresh.select("day").distinct()
        seen = stored.where(F.col("batch") != batch_id).join(days, "day", "left_semi").select("day", "request_id")
        fresh = fresh.join(seen, ["day", "request_id"], "left_anti")
    (fresh.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(path))


def dedup_log_stream(log: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Write each request once, however often and in whatever order its lines arrive."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _store_requests(batch, batch_id, run.path("requests"))
        finally:
            batch.unpersist()

    writer = log.writeStream.foreachBatch(apply).option("checkpointLocation", run.checkpoint)
    return _run(writer, available_now)


def read_deduplicated_log(spark: SparkSession, run: StreamRun) -> DataFrame:
    stored = _existing(spark, run.path("requests"))
    if stored is None:
        return spark.createDataFrame([], SEARCH_LOG_SCHEMA)
    return stored.select(*SEARCH_LOG_SCHEMA.fieldNames())


def _kept(log: DataFrame) -> DataFrame:
    """Lines that arrived at most two hours after the request."""
    return log.where(F.col("logged_at") <= F.col("requested_at") + F.expr(f"INTERVAL {LATENESS}"))


def hourly_counts_stream(log: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Keep hourly request counts current, whatever the order in which lines arrive.

    Lines logged more than two hours after their request are dropped. Every
    batch first stores its new requests, then counts the hours of its days
    again from all stored requests and replaces these days. Repeating either
    step after a stop gives the same tables. An hour is final once no file with
    its lines is outstanding: it needs no watermark, which would drop older files.
    """
    spark, requests = log.sparkSession, run.path("requests")

    def apply(batch: DataFrame, batch_id: int) -> None:
        kept = _kept(batch).persist()
        try:
            _store_requests(kept, batch_id, requests)
            days = kept.select(utc_date(F.col("requested_at")).alias("day")).distinct()
            counts = hourly_counts(_existing(spark, requests).join(days, "day", "left_semi"))
            (counts.withColumn("day", utc_date(F.col("window_start"))).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(run.path("hourly")))
        finally:
            kept.unpersist()

    writer = log.writeStream.foreachBatch(apply).option("checkpointLocation", run.checkpoint)
    return _run(writer, available_now)


HOURLY_SCHEMA = "window_start timestamp, requests bigint, blank_requests bigint, sessions bigint"


def read_hourly_counts(spark: SparkSession, run: StreamRun) -> DataFrame:
    if not storage.exists(spark, run.path("hourly")):
        return spark.createDataFrame([], HOURLY_SCHEMA)
    return spark.read.schema(HOURLY_SCHEMA).parquet(run.path("hourly")).drop("day")


def hourly_counts(log: DataFrame) -> DataFrame:
    """Requests, blank requests and distinct sessions per UTC hour of a bounded log."""
    blank = F.col("term").isNull() | (F.length("term") == 0)
    return (_kept(log).dropDuplicates(["request_id"]).groupBy(F.window("requested_at", "1 hour"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count(F.when(blank, 1)).alias("blank_requests"),
                 F.countDistinct("session_id").alias("sessions"))
            .select(F.col("window.start").alias("window_start"), "requests", "blank_requests", "sessions"))


def _session_columns(df: DataFrame) -> DataFrame:
    return df.select("session_id", "session_start", "session_end", "requests", "distinct_terms")


def session_windows(log: DataFrame) -> DataFrame:
    """Activity sessions per browser session of a bounded log (30 minutes of silence ends one).

    Sessions are first formed inside hourly chunks of each browser session,
    so a session id with a large share of all requests is spread over many
    tasks; consecutive partial sessions are then joined when the gap between
    them is at most the session gap, a step that sees a few rows per chunk.
    Distinct terms are counted from (session, term) pairs, so no session's
    terms are ever gathered into one list.
    """
    requests = (log.where(F.col("session_id").isNotNull()).dropDuplicates(["request_id"])
                .withColumn("chunk", F.date_trunc("hour", "requested_at")))
    partial = (requests.groupBy("session_id", "chunk", F.session_window("requested_at", SESSION_GAP))
               .agg(F.min("requested_at").alias("start"), F.max("requested_at").alias("end"),
                    F.count(F.lit(1)).alias("n")))
    ordered = Window.partitionBy("session_id").orderBy("start")
    gap = F.expr(f"INTERVAL {SESSION_GAP}")
    opens = F.when(F.lag("end").over(ordered).isNull() | (F.col("start") > F.lag("end").over(ordered) + gap), 1)
    numbered = partial.withColumn("opens", F.coalesce(opens, F.lit(0))).withColumn(
        "session_no", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy("session_id", "session_no").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"),
        F.sum("n").cast("bigint").alias("requests"))
    # Each request belongs to the partial session of its chunk whose span holds it.
    spans = numbered.select("session_id", "chunk", "start", "end", "session_no")
    tagged = requests.join(spans, ["session_id", "chunk"]).where(
        (F.col("requested_at") >= F.col("start")) & (F.col("requested_at") <= F.col("end")))
    terms = (tagged.where(F.col("term").isNotNull()).select("session_id", "session_no", "term").distinct()
             .groupBy("session_id", "session_no").agg(F.count(F.lit(1)).alias("distinct_terms")))
    sessions = merged.join(terms, ["session_id", "session_no"], "left").withColumn(
        "distinct_terms", F.coalesce("distinct_terms", F.lit(0)).cast("bigint"))
    return _session_columns(sessions)


# ------------------------------------------------------------ API pages

PAGE_INDEX_SCHEMA = T.StructType([
    T.StructField("snapshot_day", T.DateType()), T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("page_id", T.LongType())])


def collect_pages_stream(pages: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Parse arriving API responses into records; a later retry of a page supersedes it.

    Each batch writes the records of its usable responses, tagged with their
    page_id, into its own folder, quarantines unusable responses, and commits
    the index of winning responses per (day, page) with its batch id. Readers
    keep only records of winning responses, so a superseded page needs no
    rewrite and a replayed batch rewrites the same folders.
    """
    spark = pages.sparkSession
    index = storage.VersionedTable(spark, run.path("page_index"))
    if not index.initialized():
        empty = run.path("page_index_empty")
        spark.createDataFrame([], PAGE_INDEX_SCHEMA).write.mode("overwrite").parquet(empty)
        index.initialize(empty, state={"batch": -1})

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= index.state().get("batch", -1):
            return
        classified = api.classify_pages(batch).persist()
        try:
            api.quarantined_pages(classified).write.mode("overwrite").parquet(
                run.path(f"quarantine/batch={batch_id}"))
            usable = classified.where(F.col("verdict") == "ok")
            records = api.conform_elements(api.page_elements(usable), keep=("snapshot_day", "page_no", "page_id"))
            records.write.mode("overwrite").parquet(run.path(f"records/batch={batch_id}"))
            ranked = F.struct("fetched_at", "page_id")
            merged = (index.read(PAGE_INDEX_SCHEMA).unionByName(usable.select(*PAGE_INDEX_SCHEMA.fieldNames()))
                      .groupBy("snapshot_day", "page_no").agg(F.max(ranked).alias("w"))
                      .select("snapshot_day", "page_no", "w.fetched_at", "w.page_id"))
            index.commit(merged, state={"batch": batch_id})
        finally:
            classified.unpersist()

    writer = pages.writeStream.foreachBatch(apply).option("checkpointLocation", run.checkpoint)
    return _run(writer, available_now)


def read_collected_pages(spark: SparkSession, run: StreamRun) -> DataFrame:
    winners = storage.VersionedTable(spark, run.path("page_index")).read(PAGE_INDEX_SCHEMA).select("page_id")
    path = run.path("records")
    if not storage.exists(spark, path):
        return spark.createDataFrame([], PARSED_RECORD_SCHEMA)
    schema = T.StructType(PARSED_RECORD_SCHEMA.fields + [T.StructField("page_id", T.LongType())])
    records = spark.read.schema(schema).parquet(path)
    return records.join(winners, "page_id", "left_semi").select(*PARSED_RECORD_SCHEMA.fieldNames())

"""Structured Streaming jobs over arriving call records and chat messages.

Sources are file streams read with the declared schema. Redelivered records
(same id) are removed with streaming ``dropDuplicates`` on the id, whose
state lives in the checkpointed state store, so a restart resumes without
losing or double-counting rows. Late records are never dropped: no watermark
bounds the dedup or the aggregates, because the data gives no bound on how
late a record may arrive (see the notes on state size).

Aggregates run in update mode; each micro-batch's changed rows are appended to
a keyed log folder ``<out>/batch=<id>/`` with ``foreachBatch``. A retried batch
overwrites its own folder, so the log is exactly-once, and the current table
is the latest row per key across the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.operators import facts
from carelake.plans.followup import unanswered_flags
from carelake.plans.usage import both_tokens
from carelake.sources import schemas
from carelake.sources.tables import table_path


def read_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``root`` with its declared schema."""
    reader = spark.readStream.schema(schemas.ALL_TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A pattern may stand for a single file as well as for a folder, on any file system; a plain path only for a folder.
    return reader.parquet(f"{table_path(root, name)[:-1]}[t]")


def _log_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch={batch_id}")
    return write


def start_keyed_updates(updates: DataFrame, out: str, checkpoint: str,
                        interval: str | None = None) -> StreamingQuery:
    """Start an update-mode aggregate into a keyed log: every ``interval`` (for example
    '1 minute') as a long-running query, or once over everything available when ``interval``
    is None."""
    writer = (updates.writeStream.outputMode("update").foreachBatch(_log_writer(out))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def run_keyed_updates(updates: DataFrame, out: str, checkpoint: str) -> None:
    """Run an update-mode aggregate over everything available now into a keyed log."""
    start_keyed_updates(updates, out, checkpoint).awaitTermination()


def _compacted(spark: SparkSession, out: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{out}/compacted")
    except AnalysisException:
        return None


def _current(spark: SparkSession, out: str, key: list[str], upto: int | None = None) -> DataFrame:
    log = spark.read.option("basePath", out).parquet(f"{out}/batch=*")
    if upto is not None:
        log = log.filter(F.col("batch") <= upto)
    compacted = _compacted(spark, out)
    if compacted is not None:
        done = compacted.agg(F.max("upto")).first()[0]
        if done is not None and (upto is None or done <= upto):
            base = spark.read.parquet(f"{out}/compacted/upto={done}").withColumn(
                "batch", F.lit(done).cast(log.schema["batch"].dataType))
            log = base.unionByName(log.filter(F.col("batch") > done))
    values = [c for c in log.columns if c not in key and c != "batch"]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_r"))
    return latest.select(*key, *[F.col(f"_r.{c}").alias(c) for c in values])


def read_keyed_log(spark: SparkSession, out: str, key: list[str]) -> DataFrame:
    """The current table of a keyed log: per key, the row of the latest batch.

    When the log has been compacted, the newest compacted table stands for every
    batch up to its number and only later batches are read beside it."""
    return _current(spark, out.rstrip("/"), key)


def compact_keyed_log(spark: SparkSession, out: str, key: list[str]) -> int:
    """Write the table as of the latest finished batch to ``<out>/compacted/upto=<batch>``, so
    readers skip the batches it covers; returns that batch number. It can run beside the
    stream: batches written later are read on top of it."""
    out = out.rstrip("/")
    upto = int(spark.read.option("basePath", out).parquet(f"{out}/batch=*").agg(F.max("batch")).first()[0])
    _current(spark, out, key, upto).write.mode("overwrite").parquet(f"{out}/compacted/upto={upto}")
    return upto


def daily_usage_updates(runs: DataFrame) -> DataFrame:
    """Streaming per-date usage over distinct runs (update mode)."""
    distinct = runs.dropDuplicates(["id"])
    return distinct.groupBy(F.to_date("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("calls"), F.sum(both_tokens()).alias("_tokens"), F.sum("cost_usd").alias("_cost"))


def usage_by_day_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                        max_files: int | None = None) -> DataFrame:
    """Keep daily model usage current as call records arrive; returns the current table."""
    run_keyed_updates(daily_usage_updates(read_stream(spark, source, "ai_model_runs", max_files)), out, checkpoint)
    cur = read_keyed_log(spark, out, ["date"])
    return cur.select("date", F.col("calls").cast("bigint"),
                      F.coalesce("_tokens", F.lit(0)).cast("bigint").alias("tokens"),
                      F.coalesce(F.bround("_cost", 4).cast("double"), F.lit(0.0)).alias("cost_usd"))


def session_answer_updates(messages: DataFrame) -> DataFrame:
    """Streaming per-session message counts, answer flag and first and last times."""
    distinct = messages.dropDuplicates(["id"])
    return distinct.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(facts.is_family_role("sender_role")).alias("family_messages"),
        F.bool_or(F.coalesce(facts.is_bot_role("sender_role"), F.lit(False))).alias("answered"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def session_answer_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                          max_files: int | None = None) -> DataFrame:
    """Track per session whether the bot ever answered, as messages arrive."""
    run_keyed_updates(session_answer_updates(read_stream(spark, source, "messages", max_files)), out, checkpoint)
    cur = read_keyed_log(spark, out, ["session_id"])
    return cur.select("session_id", F.col("messages").cast("bigint"), F.col("family_messages").cast("bigint"),
                      "answered", "first_at", "last_at")


def start_message_ingest(spark: SparkSession, source: str, out: str, checkpoint: str,
                         max_files: int | None = None, interval: str | None = None) -> StreamingQuery:
    """Start landing the message stream, one row per message id; see ``start_keyed_updates``
    for ``interval``. The Parquet file sink commits each batch through its metadata log, so a
    restarted stream neither loses nor duplicates files."""
    stream = read_stream(spark, source, "messages", max_files).dropDuplicates(["id"])
    writer = (stream.writeStream.format("parquet").outputMode("append").option("path", out)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def message_stream_ingest(spark: SparkSession, source: str, out: str, checkpoint: str,
                          max_files: int | None = None) -> DataFrame:
    """Land everything available of the message stream exactly once and return the table."""
    start_message_ingest(spark, source, out, checkpoint, max_files).awaitTermination()
    return spark.read.schema(schemas.MESSAGES).parquet(out)


def start_flag_watch(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None,
                     interval: str | None = None) -> list[StreamingQuery]:
    """Start landing what the watch over red flags needs: who wrote when (no texts), and the flags.

    Both streams keep no state: repeated rows are dropped when the list is read, so late rows count however
    old they are. See ``start_keyed_updates`` for ``interval``."""
    turns = read_stream(spark, source, "messages", max_files).select("id", "session_id", "sender_role", "created_at")
    turns = turns.where(facts.is_family_role("sender_role") | facts.is_bot_role("sender_role"))
    started = []
    for name, rows in (("turns", turns), ("flags", read_stream(spark, source, "message_flags", max_files))):
        writer = rows.writeStream.format("parquet").option("path", f"{out}/{name}").option("checkpointLocation", f"{checkpoint}/{name}")
        started.append((writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start())
    return started


def read_flag_watch(spark: SparkSession, out: str) -> DataFrame:
    """The flagged messages without a timely answer, by all rows landed so far."""
    turns = spark.read.schema("id string, session_id string, sender_role string, created_at timestamp_ntz").parquet(f"{out}/turns")
    return unanswered_flags(turns, spark.read.schema(schemas.MESSAGE_FLAGS).parquet(f"{out}/flags"))


def unanswered_red_flags(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Land everything available of both streams and return the current list."""
    for query in start_flag_watch(spark, source, out, checkpoint, max_files):
        query.awaitTermination()
    return read_flag_watch(spark, out)

"""Reading, deduplicating, classifying and counting the message stream.

Repeated deliveries are identical rows, so deduplication keys on msg_id.  It
has no time limit: files may land in any order and late messages are kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from docketflow.functions.time import utc_hour
from docketflow.operators.dialog import classify
from docketflow.plans.commits import commit, consume, is_committed, stage
from docketflow.plans.outbox import _exists
from docketflow.session import STATE_CONF

LATE_AFTER_SECONDS = 3600


def read_message_stream(spark: SparkSession, folder: str, schema: StructType,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream.  ``folder`` may be a
    pattern, which then matches files or folders of files."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def dedup_stream(stream: DataFrame) -> DataFrame:
    """The first copy of every message, however late it lands.  All ids stay in
    the state store, which keeps them on disk (see ``start``)."""
    return stream.dropDuplicates(["msg_id"])


def start(frame: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
    """Start the writer of a stream with its state on disk, whatever the session's own
    setting.  A checkpoint from an earlier run keeps the kind of state it has."""
    conf = frame.sparkSession.conf
    before = {key: conf.get(key, None) for key in STATE_CONF}
    try:
        for key, value in STATE_CONF.items():
            conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


CLASSES = "msg_id bigint, phone string, ts timestamp, class string, n_matches bigint, case_id string"


def batch_classifier(store: str, current: Callable[[str], DataFrame], stream: str):
    """A foreachBatch function that classifies each batch's distinct messages against
    the case snapshot current at that moment, and commits it once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, mark = batch.sparkSession, f"{stream}/{batch_id}"
        if is_committed(spark, store, mark):
            consume(batch)
        else:
            # Classifying reads its input twice; a batch read twice would look up every id twice in the state.
            _, texts = stage(batch.select("msg_id", "phone", "ts", "body"), store, "work")
            classes = classify(texts, current("citation_stats")).select("msg_id", "phone", "ts", "class", "n_matches", "case_id")
            folder, _ = stage(classes, store, "classes")
            commit(spark, store, added={"classes": folder}, mark=mark)

    return write


def run_to_table(frame: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None):
    """Append a stream to a Parquet table with exactly-once file commits."""
    writer = (frame.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "1 minute")
    return start(frame, writer)


def volume_batch_writer(spark: SparkSession, out_root: str, late_after_seconds: int = LATE_AFTER_SECONDS):
    """A foreachBatch function that keeps hourly counts exact across batches.

    Each batch writes, under its own batch id (overwritten on retry), the
    (hour, phone) pairs not seen in earlier batches and its per-hour
    increments.  Distinct senders are therefore counted once per hour however
    late a message arrives, and the hourly table is a sum of increments.
    """
    pairs_path = f"{out_root}/senders"
    inc_path = f"{out_root}/increments"

    def write(batch: DataFrame, batch_id: int) -> None:
        late = (F.unix_micros("received_at") - F.unix_micros("ts")) > F.lit(late_after_seconds * 1_000_000)
        rows = batch.select(utc_hour(F.col("ts")).alias("window_start"), "phone", "msg_id",
                            late.alias("late")).persist()
        pairs = rows.select("window_start", "phone").distinct()
        if _exists(spark, pairs_path):
            seen = (spark.read.parquet(pairs_path).filter(F.col("batch_id") < batch_id)
                    .select("window_start", "phone"))
            pairs = pairs.join(seen, ["window_start", "phone"], "left_anti")
        (pairs.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(pairs_path))
        new_senders = (spark.read.parquet(pairs_path).filter(F.col("batch_id") == batch_id)
                       .groupBy("window_start").agg(F.count(F.lit(1)).alias("n_senders")))
        counts = rows.groupBy("window_start").agg(F.count(F.lit(1)).alias("n_messages"),
                                                  F.count(F.when(F.col("late"), 1)).alias("n_late"))
        (counts.join(new_senders, "window_start", "left")
         .withColumn("n_senders", F.coalesce("n_senders", F.lit(0).cast("bigint")))
         .withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(inc_path))
        rows.unpersist()

    return write


def hourly_volume(spark: SparkSession, out_root: str) -> DataFrame:
    """The hourly table: increments summed per hour."""
    return (spark.read.parquet(f"{out_root}/increments").groupBy("window_start")
            .agg(F.sum("n_messages").alias("n_messages"), F.sum("n_senders").alias("n_senders"),
                 F.sum("n_late").alias("n_late")))

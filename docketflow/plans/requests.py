"""Request-table appends and reply rendering for the dialog.

A subscription's id is the id of the message that accepted it, so every
append is an anti-join on ``source_msg_id`` followed by a Spark append: a
retried or repeated append adds nothing, and ids never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.functions import crypto
from docketflow.functions.json import case_json
from docketflow.functions.text import display_name, readable_date
from docketflow.operators.present import render
from docketflow.operators.sweeps import wording
from docketflow.plans.outbox import _exists
from docketflow.session import work_root


def render_replies(replies: DataFrame, cases: DataFrame, templates: DataFrame, *per: str) -> DataFrame:
    """msg_id, kind, body: each reply's template filled with the looked-up
    case's display name, readable date, time and room.  Columns named in ``per``,
    which replies and cases hold, tell several snapshots apart."""
    shown = cases.select(*per, F.col("id").alias("case_id"),
                         display_name(F.col("defendant")).alias("_name"),
                         readable_date(F.col("date")).alias("_date"),
                         F.col("time").alias("_time"), F.col("room").alias("_room"))
    filled = render(F.col("template"), {"name": F.col("_name"), "date": F.col("_date"),
                                        "time": F.col("_time"), "room": F.col("_room")})
    return (replies.select("msg_id", F.col("reply_kind").alias("kind"), "case_id", *per)
            .join(shown, [*per, "case_id"], "left")
            .join(wording(templates), "kind", "left")
            .select("msg_id", "kind", filled.alias("body")))


def seal_phones(spark: SparkSession, replies: DataFrame, passphrase: str) -> DataFrame:
    """Replies with phones as the request tables store them.  Seal before
    anything is written, checkpoints included."""
    return replies.withColumn("phone", crypto.legacy_encrypt(F.col("phone"), passphrase, spark))


def new_reminder_rows(replies: DataFrame, cases: DataFrame, *per: str) -> DataFrame:
    """Reminder rows for the accepted offers among replies with sealed phones.
    ``per`` is as in ``render_replies``."""
    snapshot = cases.select(*per, F.col("id").alias("reminder_case_id"),
                            case_json(F.col("id"), F.col("defendant"), F.col("date"),
                                      F.col("time"), F.col("room"), F.col("citations"))
                            .alias("original_case"))
    return (replies.filter(F.col("reminder_case_id").isNotNull())
            .join(snapshot, [*per, "reminder_case_id"], "left")
            .select(F.col("msg_id").alias("reminder_id"), F.col("msg_id").alias("source_msg_id"),
                    F.col("ts").alias("created_at"), F.col("reminder_case_id").alias("case_id"), "phone",
                    F.lit(False).alias("sent"), "original_case"))


def new_queue_rows(replies: DataFrame) -> DataFrame:
    """Watch rows for the accepted offers among replies with sealed phones."""
    return (replies.filter(F.col("watch_citation_id").isNotNull())
            .select(F.col("msg_id").alias("queued_id"), F.col("msg_id").alias("source_msg_id"),
                    F.col("ts").alias("created_at"),
                    F.col("watch_citation_id").alias("citation_id"), "phone", F.lit(False).alias("sent")))


def append_requests(spark: SparkSession, rows: DataFrame, folder: str, base: DataFrame,
                    id_col: str) -> DataFrame:
    """Append rows whose source_msg_id is not in ``folder`` yet; returns the
    folder's content.  An id that ``base`` already uses gives way to a negative one,
    which stays the same in every run."""
    columns = rows.columns
    if _exists(spark, folder):
        rows = rows.join(spark.read.parquet(folder).select("source_msg_id"), "source_msg_id",
                         "left_anti")
    taken = base.select(id_col).distinct().withColumn("_taken", F.lit(True))
    free = F.when(F.col("_taken"), -1 - F.col(id_col)).otherwise(F.col(id_col))
    work_root(spark)
    staged = rows.join(taken, id_col, "left").withColumn(id_col, free).select(*columns).checkpoint(eager=True)
    staged.write.mode("append").parquet(folder)
    return spark.read.parquet(folder)

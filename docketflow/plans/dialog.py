"""The whole-log dialog replay with its side effects.

Creates the reminders and watches the answers accepted, and writes every
rendered reply to the dialog outbox.  All three appends are keyed by the
accepting or answered message id, so replaying the same log again adds
nothing.  Phones are written only as ciphertext.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.operators.dialog import classify, dedup_messages, replay
from docketflow.operators.index import citation_stats
from docketflow.plans.outbox import append_outbox
from docketflow.session import work_root
from docketflow.plans.requests import (append_requests, new_queue_rows, new_reminder_rows,
                                       render_replies, seal_phones)


def run_replay(spark: SparkSession, messages: DataFrame, cases: DataFrame, templates: DataFrame,
               reminders: DataFrame, queued: DataFrame, passphrase: str, store: str) -> DataFrame:
    """Replay the log against ``cases``; returns the replies, phones as ciphertext."""
    work = seal_phones(spark, replay(classify(dedup_messages(messages), citation_stats(cases))), passphrase)
    work_root(spark)
    work = work.checkpoint(eager=True)
    append_requests(spark, new_reminder_rows(work, cases),
                    f"{store}/reminders", reminders, "reminder_id")
    append_requests(spark, new_queue_rows(work), f"{store}/queued", queued,
                    "queued_id")
    notes = (render_replies(work, cases, templates)
             .join(work.select("msg_id", "phone", "ts"), "msg_id")
             .select(F.lit("dialog").alias("source"), F.col("msg_id").alias("source_id"), "kind", "phone",
                     "body", F.col("ts").alias("created_at")))
    append_outbox(spark, notes, f"{store}/outbox")
    return work

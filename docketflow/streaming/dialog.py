"""The live text dialog: each micro-batch is answered and committed as a whole.

A batch is answered like a piece of the log (``operators.dialog.replay``), in
arrival order, beginning with the offers that earlier batches left open.  The
cases are looked up anew for every batch, so answers follow the latest published
snapshot.  Replies, accepted requests, outbox rows and the senders' open offers
enter the store in one commit that names the batch (``plans.commits``); a batch that
is run again after a stop finds its commit and adds nothing.

A store may also begin with a log: ``answer`` takes the messages up to some moment,
and a stream of the later ones goes on from there.  Phones are stored only
as ciphertext.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.operators.dialog import OFFERS, classify, open_offers, replay
from docketflow.plans.commits import commit, consume, has_other_marks, is_committed, latest_version, read_table, stage
from docketflow.plans.outbox import OUTBOX_SCHEMA
from docketflow.plans.requests import new_queue_rows, new_reminder_rows, render_replies, seal_phones
from docketflow.streaming.messages import start

REPLIES = ("msg_id bigint, phone string, ts timestamp, reply_kind string, reminder_case_id string, "
           "watch_citation_id string")
REMINDERS = ("reminder_id bigint, source_msg_id bigint, created_at timestamp, case_id string, phone string, "
             "sent boolean, original_case string")
QUEUED = ("queued_id bigint, source_msg_id bigint, created_at timestamp, citation_id string, phone string, "
          "sent boolean")
OFFER_CHANGES = OFFERS + ", turn bigint"
#: Commits between two rewrites of all open offers; in between only changes are added.
OFFERS_REWRITTEN_EVERY = 50

#: A table of the current case snapshot by name: ``cases`` or ``citation_stats``.
Snapshot = Callable[[str], DataFrame]


def stored_offers(spark: SparkSession, store: str) -> DataFrame:
    """The offers open after the last commit (see ``OFFERS``)."""
    last = F.max_by(F.struct("offered_case", "offered_text"), "turn").alias("last")
    return (read_table(spark, store, "offers", OFFER_CHANGES).groupBy("phone").agg(last).select("phone", "last.*")
            .filter("offered_case IS NOT NULL OR offered_text IS NOT NULL"))


def answer(messages: DataFrame, store: str, current: Snapshot, templates: DataFrame, passphrase: str,
           stream: str, batch: int = 0) -> None:
    """Answer distinct messages as batch number ``batch`` of the named stream."""
    spark, mark = messages.sparkSession, f"{stream}/{batch}"
    if is_committed(spark, store, mark):
        consume(messages)
        return
    texts = seal_phones(spark, messages, passphrase)
    if has_other_marks(spark, store, f"{stream}/"):
        # Another stream may have brought the same messages.
        texts = texts.join(read_table(spark, store, "replies", REPLIES).select("msg_id"), "msg_id", "left_anti")
    # Classifying reads its input twice; a batch read twice would look up every id twice in the state.
    _, texts = stage(texts, store, "work")
    offers = stored_offers(spark, store)
    _, classified = stage(classify(texts, current("citation_stats")), store, "work")
    written = {}
    _, replies = stage(replay(classified, "received_at", offers=offers), store, "work")
    written["replies"], _ = stage(_columns(replies, REPLIES), store, "replies")
    written["reminders"], _ = stage(_columns(new_reminder_rows(replies, current("cases")), REMINDERS), store, "reminders")
    written["queued"], _ = stage(_columns(new_queue_rows(replies), QUEUED), store, "queued")
    notes = (render_replies(replies, current("cases"), templates).join(replies.select("msg_id", "phone", "ts"), "msg_id")
             .select(F.lit("dialog").alias("source"), F.col("msg_id").alias("source_id"), "kind", "phone", "body",
                     F.col("ts").alias("created_at")))
    written["outbox"], _ = stage(notes, store, "outbox")

    turn = latest_version(spark, store) + 1
    changes = open_offers(classified, "received_at", offers)
    if turn % OFFERS_REWRITTEN_EVERY:
        written["offers"], _ = stage(changes.withColumn("turn", F.lit(turn).cast("bigint")), store, "offers")
        commit(spark, store, added=written, mark=mark)
    else:
        kept = offers.join(changes.select("phone"), "phone", "left_anti").unionByName(
            changes.filter("offered_case IS NOT NULL OR offered_text IS NOT NULL"))
        folder, _ = stage(kept.withColumn("turn", F.lit(turn).cast("bigint")), store, "offers")
        commit(spark, store, added=written, replaced={"offers": folder}, mark=mark)


def _columns(rows: DataFrame, schema: str) -> DataFrame:
    return rows.select(*[column.split()[0] for column in schema.split(", ")])


def batch_answerer(store: str, current: Snapshot, templates: DataFrame, passphrase: str, stream: str):
    """``answer`` as a foreachBatch function."""
    def write(batch: DataFrame, batch_id: int) -> None:
        answer(batch, store, current, templates, passphrase, stream, batch_id)

    return write


def stored_subscriptions(spark: SparkSession, store: str) -> DataFrame:
    """The requests that the dialog has added to both request tables."""
    def rows(table: str, schema: str, kind: str, target: str) -> DataFrame:
        return read_table(spark, store, table, schema).select(
            F.lit(kind).alias("kind"), "source_msg_id", "created_at", F.col(target).alias("target"), "phone", "sent")

    return rows("reminders", REMINDERS, "reminder", "case_id").unionByName(
        rows("queued", QUEUED, "watch", "citation_id"))


def stored_outbox(spark: SparkSession, store: str) -> DataFrame:
    return read_table(spark, store, "outbox", OUTBOX_SCHEMA)


def run_with_batches(frame: DataFrame, writer, checkpoint: str, available_now: bool = True):
    stream = frame.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="1 minute")
    return start(frame, stream)

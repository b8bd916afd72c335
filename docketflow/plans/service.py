"""The whole service over any number of days, in one pass.

Each landed docket file is current from the midnight after its date until the
next one's.  Texts are answered from the cases current when they arrived, the
requests they make join the stored ones, and every open request gets its notice
on the first day that calls for one.

``run_service`` may be repeated whenever files or messages have come in: files are
loaded once, and answers, requests and notices that the store already holds
are not written again.  Everything a run adds enters the store in one commit
(see ``plans.commits``), so one that stops early is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.operators import service as sweeps
from docketflow.operators.dialog import classify, dedup_messages, replay
from docketflow.operators.index import citation_stats
from docketflow.operators.sweeps import pending
from docketflow.plans.commits import commit, read_table, stage
from docketflow.plans.landed import load_lines, loads, read_all
from docketflow.plans.requests import new_queue_rows, new_reminder_rows, render_replies, seal_phones
from docketflow.sources.tables import feed_file_date

REPLIES = ("msg_id bigint, phone string, ts timestamp, reply_kind string, reminder_case_id string, "
           "watch_citation_id string, received_at timestamp, body string")
REMINDERS = ("reminder_id bigint, source_msg_id bigint, created_at timestamp, case_id string, phone string, "
             "sent boolean, original_case string, known_from timestamp")
QUEUED = ("queued_id bigint, source_msg_id bigint, created_at timestamp, citation_id string, phone string, "
          "sent boolean, known_from timestamp")
OUTBOX = ("day date, source string, from_dialog boolean, request_id bigint, kind string, case_id string, "
          "phone string, body string")
#: Requests closed by a notice; every other one keeps the state it was stored with.
SENT = "source string, from_dialog boolean, request_id bigint, sent_on date"


def load_new_files(spark: SparkSession, lines: DataFrame, store: str) -> None:
    """Publish cases and citation lookup of each dated file that is not loaded yet."""
    named = lines.filter(feed_file_date(F.col("feed_file")).isNotNull())
    # One row per landed day.
    names = [row["feed_file"] for row in named.select("feed_file").distinct()
             .join(loads(spark, store), "feed_file", "left_anti").collect()]
    if names:
        load_lines(spark, named.filter(F.col("feed_file").isin(names)), names, store)


def _known(rows: DataFrame, replies: DataFrame) -> DataFrame:
    """New requests with the arrival of the message that made them."""
    return rows.join(replies.select(F.col("msg_id").alias("source_msg_id"), F.col("received_at").alias("known_from")),
                     "source_msg_id")


def _open(stored: DataFrame, made: DataFrame, key: str, *columns: str) -> DataFrame:
    """Stored and newly made requests in the form that the sweeps take."""
    pick = lambda rows, from_dialog, known: rows.select(
        F.lit(from_dialog).alias("from_dialog"), F.col(key).alias("request_id"), "phone", "created_at", *columns,
        known.alias("known_from"))
    return pick(pending(stored), False, F.lit(None).cast("timestamp")).unionByName(
        pick(pending(made), True, F.col("known_from")))


def run_service(spark: SparkSession, lines: DataFrame, messages: DataFrame, reminders: DataFrame, queued: DataFrame,
                templates: DataFrame, passphrase: str, store: str) -> DataFrame:
    """Bring ``store`` up to date; returns all notices it holds (see ``OUTBOX``)."""
    load_new_files(spark, lines, store)
    days = sorted({row["day"] for row in loads(spark, store).select(F.date_add("file_date", 1).alias("day")).collect()})
    if not days:
        return read_table(spark, store, "outbox", OUTBOX)
    cases = read_all(spark, store).withColumn("day", F.date_add(feed_file_date(F.col("feed_file")), 1))

    texts = (seal_phones(spark, dedup_messages(messages), passphrase)
             .withColumn("day", sweeps.current_day(F.col("received_at"), days)))
    answered = read_table(spark, store, "replies", REPLIES).select("msg_id")
    # Earlier texts are read again, for the offers they left open, but answered once.
    replies = (replay(classify(texts, citation_stats(cases, "day"), "day"), "received_at", keep=("received_at", "day"))
               .join(answered, "msg_id", "left_anti"))
    _, replies = stage(replies, store, "work")
    written = {}
    bodies = render_replies(replies, cases, templates, "day").select("msg_id", "body")
    written["replies"], _ = stage(_columns(replies.join(bodies, "msg_id"), REPLIES), store, "replies")
    offered = replies.withColumn("day", sweeps.current_day(F.col("offered_at"), days))
    written["reminders"], made = stage(_columns(_known(new_reminder_rows(offered, cases, "day"), replies), REMINDERS),
                                       store, "reminders")
    made = made.unionByName(read_table(spark, store, "reminders", REMINDERS))
    written["queued"], watched = stage(_columns(_known(new_queue_rows(replies), replies), QUEUED), store, "queued")
    watched = watched.unionByName(read_table(spark, store, "queued", QUEUED))

    notices = sweeps.reminder_notices(_open(reminders, made, "reminder_id", "case_id"), cases, templates).unionByName(
        sweeps.watch_notices(_open(queued, watched, "queued_id", "citation_id"), cases, templates, days))
    sent = read_table(spark, store, "sent", SENT)
    written["outbox"], new = stage(_columns(notices.join(sent, ["source", "from_dialog", "request_id"], "left_anti"), OUTBOX),
                                   store, "outbox")
    written["sent"], _ = stage(new.select("source", "from_dialog", "request_id", F.col("day").alias("sent_on")),
                               store, "sent")
    if not (replies.isEmpty() and new.isEmpty()):
        commit(spark, store, added=written)
    return read_table(spark, store, "outbox", OUTBOX)


def _columns(rows: DataFrame, schema: str) -> DataFrame:
    return rows.select(*[column.split()[0] for column in schema.split(", ")])

"""Message-log analytics: late deliveries, per-sender and per-day rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketflow.functions.time import utc_date
from docketflow.operators import dialog as dialog_sql
from docketflow.operators import feed as feed_sql
from docketflow.operators.dialog import dedup_messages


def _counted(msgs: DataFrame, column: str, name: str, count: Column) -> DataFrame:
    """Add ``name``, a count over the sender's messages of one UTC day in order of
    ``column``, and that day as ``name``_day.  A busy sender is spread over many tasks."""
    day = f"{name}_day"
    return (msgs.withColumn(day, utc_date(F.col(column)))
            .withColumn(name, count.over(Window.partitionBy("phone", day).orderBy(column))))


def _carried(some: DataFrame, msgs: DataFrame, column: str, name: str) -> DataFrame:
    """Add the sender's messages of all earlier days to the ``name`` of ``_counted``."""
    day = f"{name}_day"
    earlier_days = Window.partitionBy("phone").orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    carry = (msgs.groupBy("phone", utc_date(F.col(column)).alias(day)).agg(F.count(F.lit(1)).alias("n"))
             .select("phone", day, F.coalesce(F.sum("n").over(earlier_days), F.lit(0)).alias("carry")))
    return some.join(carry, ["phone", day]).withColumn(name, F.col(name) + F.col("carry")).drop(day, "carry")


def late_messages(messages: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Messages received more than ``threshold_seconds`` (0 or more) after they were
    sent, with n_overtaken: distinct messages of the same phone with a later ts that
    were received earlier.

    The messages that overtake m are those received before m, without those that
    were also sent by m's ts.  So their number is

        (received before m) - (sent by m's ts) + (sent by m's ts, received no earlier than m).

    The first two are positions in the sender's log.  A message of the third kind
    was under way at least as long as m and is late itself: only late messages
    are ever paired, on (phone, day).
    """
    msgs = dedup_messages(messages).select("msg_id", "phone", "ts", "received_at")
    delay_us = F.unix_micros("received_at") - F.unix_micros("ts")
    is_late = delay_us > F.lit(threshold_seconds * 1_000_000)
    late = msgs.filter(is_late)
    timed = msgs.filter("phone IS NOT NULL AND ts IS NOT NULL AND received_at IS NOT NULL")
    placed = _counted(_counted(timed, "received_at", "n_received", F.rank()), "ts", "n_sent", F.count(F.lit(1)))
    placed = _carried(_carried(placed.filter(is_late), timed, "received_at", "n_received"), timed, "ts", "n_sent")

    under_way = late.select("phone", F.col("ts").alias("o_ts"), F.col("received_at").alias("o_recv"), F.explode(
        F.sequence(utc_date(F.col("ts")), utc_date(F.col("received_at")))).alias("day"))
    slower = (late.withColumn("day", utc_date(F.col("ts"))).join(under_way, ["phone", "day"])
              .filter((F.col("o_ts") <= F.col("ts")) & (F.col("o_recv") >= F.col("received_at")))
              .groupBy("msg_id").agg(F.count(F.lit(1)).alias("n_slower")))
    counts = (placed.join(slower, "msg_id")  # a rank is one more than the messages before it
              .select("msg_id", (F.col("n_received") - 1 - F.col("n_sent") + F.col("n_slower")).alias("n_overtaken")))
    return (late.join(counts, "msg_id", "left")
            .select("msg_id", "phone", "ts", "received_at",
                    F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
                    F.coalesce("n_overtaken", F.lit(0)).cast("bigint").alias("n_overtaken")))


def sender_activity(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Per phone: message count, first and last contact, and dialog outcomes."""
    kind = F.col("reply_kind")
    per_phone = (replies.groupBy("phone")
                 .agg(F.count(F.when(kind.isin("offer_reminder", "offer_queue"), 1)).alias("n_offers"),
                      F.count(F.when(kind.isin("reminder_confirmed", "queue_confirmed"), 1))
                      .alias("n_confirmed"),
                      F.count(F.when(kind.isin("reminder_declined", "queue_declined"), 1))
                      .alias("n_declined"),
                      F.count(F.when(kind == "not_found", 1)).alias("n_not_found")))
    contact = (dedup_messages(messages).groupBy("phone")
               .agg(F.count(F.lit(1)).alias("n_messages"), F.min("ts").alias("first_ts"),
                    F.max("ts").alias("last_ts")))
    zero = F.lit(0).cast("bigint")
    return (contact.join(per_phone, "phone", "left")
            .select("phone", "n_messages", "first_ts", "last_ts",
                    *[F.coalesce(c, zero).alias(c) for c in
                      ["n_offers", "n_confirmed", "n_declined", "n_not_found"]]))


def funnel_daily(replies: DataFrame) -> DataFrame:
    """Per UTC day of ts and reply kind: messages and distinct senders."""
    return (replies.withColumn("day", utc_date(F.col("ts")))
            .groupBy("day", "reply_kind")
            .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("phone").alias("n_senders")))


def unknown_citations(classified: DataFrame) -> DataFrame:
    """Texts classed offer_queue, by how many people asked."""
    return (classified.filter(F.col("class") == "offer_queue")
            .groupBy("text")
            .agg(F.countDistinct("phone").alias("n_senders"),
                 F.countDistinct("msg_id").alias("n_messages"),
                 F.max("n_matches").alias("n_matches"), F.min("ts").alias("first_ts")))


# DuckDB statements for testing (see dialog._CLASS_CTES).
LATE_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT msg_id, phone, ts, received_at FROM messages),
late AS (SELECT *, epoch_us(received_at) - epoch_us(ts) AS d FROM m
         WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000)
SELECT l.msg_id, l.phone, l.ts, l.received_at, CAST(floor(l.d / 1000000) AS BIGINT) AS delay_seconds,
  (SELECT count(DISTINCT o.msg_id) FROM m o
   WHERE o.phone = l.phone AND o.ts > l.ts AND o.received_at < l.received_at) AS n_overtaken
FROM late l"""

UNKNOWN_CITATION_REQUESTS_SQL = feed_sql.docket_sql() + dialog_sql._CLASS_CTES + """
SELECT text, count(DISTINCT phone) AS n_senders, count(DISTINCT msg_id) AS n_messages,
       max(n_matches) AS n_matches, min(ts) AS first_ts
FROM classes WHERE class = 'offer_queue' GROUP BY text"""

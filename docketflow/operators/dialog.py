"""The text dialog: message classes and the reply/subscription replay.

A message's text is its upper-cased body, untrimmed (null counts as '').
YES, YEA, YUP and Y are yes; NO and N are no.  Any other text is looked up
as a citation id: one matching case is ``payable`` or ``offer_reminder``;
zero or several give ``offer_queue`` for 6 to 9 characters, else
``not_found``.

Each sender holds two slots, R (an offered case) and Q (an offered id).
Offers set their slot, other lookups leave both alone, and every answer
empties both.  So at any message, R is the latest offer_reminder since the
latest answer, and Q likewise: running maxima over the sender's ordered
messages.  Those maxima are associative, which lets the replay split a hot
sender: maxima within (sender, hour) windows, a carry across hours from a
one-row-per-(sender, hour) summary, joined back on (sender, hour).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketflow.operators import feed as feed_sql

YES_WORDS = ["YES", "YEA", "YUP", "Y"]
NO_WORDS = ["NO", "N"]
QUEUE_ID_MIN_CHARS = 6
QUEUE_ID_MAX_CHARS = 9

REPLY_KINDS = ["payable", "offer_reminder", "offer_queue", "not_found", "reminder_confirmed",
               "reminder_declined", "queue_confirmed", "queue_declined"]


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One row per msg_id (copies are identical) with n_copies."""
    return (messages.groupBy("msg_id")
            .agg(F.first("ts").alias("ts"), F.first("received_at").alias("received_at"),
                 F.first("phone").alias("phone"), F.first("body").alias("body"),
                 F.count(F.lit(1)).alias("n_copies")))


def message_text(body: Column) -> Column:
    return F.upper(F.coalesce(body, F.lit("")))


def classify(messages: DataFrame, stats: DataFrame, *per: str) -> DataFrame:
    """Add text, class, n_matches and case_id to deduplicated messages.

    ``stats`` is ``index.citation_stats`` of the current cases.  Answers are
    never looked up; only the other messages join the citation statistics,
    so the many identical answer texts never meet in one join partition.
    Columns named in ``per``, which both sides hold, tell several snapshots apart.
    """
    msgs = messages.withColumn("text", message_text(F.col("body")))
    answer = F.col("text").isin(*YES_WORDS, *NO_WORDS)
    answers = (msgs.filter(answer)
               .withColumn("class", F.when(F.col("text").isin(*YES_WORDS), F.lit("yes"))
                           .otherwise(F.lit("no")))
               .withColumn("n_matches", F.lit(0).cast("bigint"))
               .withColumn("case_id", F.lit(None).cast("string")))
    lookups = (msgs.filter(~answer)
               .join(stats.filter("citation_id != ''")  # an empty message names no citation
                     .select(*per, F.col("citation_id").alias("text"), "n_matches",
                             "first_case_id", "first_payable"), [*per, "text"], "left")
               .withColumn("n_matches", F.coalesce("n_matches", F.lit(0).cast("bigint"))))
    one = F.col("n_matches") == 1
    queue_len = F.length("text").between(QUEUE_ID_MIN_CHARS, QUEUE_ID_MAX_CHARS)
    lookups = (lookups
               .withColumn("class", F.when(one & F.col("first_payable"), F.lit("payable"))
                           .when(one, F.lit("offer_reminder"))
                           .when(queue_len, F.lit("offer_queue"))
                           .otherwise(F.lit("not_found")))
               .withColumn("case_id", F.when(one, F.col("first_case_id")))
               .drop("first_case_id", "first_payable"))
    return answers.unionByName(lookups)


def _marks(order_col: str) -> tuple[Column, Column, Column]:
    """A message's position if it is an answer, an offered case or an offered id;
    offers with their value."""
    at = [F.col(order_col).alias("o"), F.col("msg_id").alias("m")]
    return (F.when(F.col("class").isin("yes", "no"), F.struct(*at)),
            F.when(F.col("class") == "offer_reminder", F.struct(*at, F.col("case_id").alias("v"))),
            F.when(F.col("class") == "offer_queue", F.struct(*at, F.col("text").alias("v"))))


def _earlier(value: Column) -> Column:
    """An offer from before the log, in the form of ``_marks``."""
    return F.when(value.isNotNull(), F.struct(F.timestamp_micros(F.lit(0)).alias("o"),
                                              F.lit(-1).cast("bigint").alias("m"), value.alias("v")))


def _pending(offer: Column, last_answer: Column) -> Column:
    since = F.struct(offer["o"].alias("o"), offer["m"].alias("m"))
    return offer.isNotNull() & (last_answer.isNull() | (since > last_answer))


OFFERS = "phone string, offered_case string, offered_text string"


def open_offers(classified: DataFrame, order_col: str = "ts", offers: DataFrame | None = None) -> DataFrame:
    """The offers (see ``OFFERS``) that each sender of a classified log has open at
    its end; both are null for senders without.  ``offers`` holds those from before it."""
    answer, case, text = _marks(order_col)
    last = classified.groupBy("phone").agg(F.max(answer).alias("a"), F.max(case).alias("r"), F.max(text).alias("q"))
    r, q = F.col("r"), F.col("q")
    if offers is not None:
        last = last.join(offers, "phone", "left")
        r, q = F.coalesce(r, _earlier(F.col("offered_case"))), F.coalesce(q, _earlier(F.col("offered_text")))
    return last.select("phone", F.when(_pending(r, F.col("a")), r["v"]).alias("offered_case"),
                       F.when(_pending(q, F.col("a")), q["v"]).alias("offered_text"))


def replay(classified: DataFrame, order_col: str = "ts", bucket_seconds: int = 3600,
           offers: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Replies and subscriptions for a whole classified log.

    Messages are processed per phone in (order_col, msg_id) order.  Output:
    msg_id, phone, ts, reply_kind, reminder_case_id, watch_citation_id, plus
    case_id, the case a lookup message found (for rendering its reply), offered_at,
    when an accepted case was offered, and the columns named in ``keep``.  ``offers`` holds the senders' offers that are open when
    the log begins (see ``open_offers``), one row per phone.
    """
    is_answer = F.col("class").isin("yes", "no")
    answer_pos, offer_r, offer_q = _marks(order_col)

    width = F.lit(bucket_seconds * 1_000_000)
    msgs = classified.withColumn(
        "bucket", F.floor(F.unix_micros(F.col(order_col)) / width).cast("bigint"))
    before = (Window.partitionBy("phone", "bucket").orderBy(order_col, "msg_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    msgs = (msgs.withColumn("ans_in", F.max(answer_pos).over(before))
            .withColumn("r_in", F.max(offer_r).over(before))
            .withColumn("q_in", F.max(offer_q).over(before)))

    summary = (msgs.groupBy("phone", "bucket")
               .agg(F.max(answer_pos).alias("ans_b"), F.max(offer_r).alias("r_b"),
                    F.max(offer_q).alias("q_b")))
    earlier = (Window.partitionBy("phone").orderBy("bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select("phone", "bucket", F.max("ans_b").over(earlier).alias("ans_c"),
                           F.max("r_b").over(earlier).alias("r_c"),
                           F.max("q_b").over(earlier).alias("q_c"))

    if offers is not None:
        carry = (carry.join(offers, "phone", "left")
                 .withColumn("r_c", F.coalesce("r_c", _earlier(F.col("offered_case"))))
                 .withColumn("q_c", F.coalesce("q_c", _earlier(F.col("offered_text"))))
                 .drop("offered_case", "offered_text"))
    state = msgs.join(carry, ["phone", "bucket"])
    last_answer = F.greatest("ans_in", "ans_c")
    r = F.greatest("r_in", "r_c")
    q = F.greatest("q_in", "q_c")

    state = (state.withColumn("r_set", _pending(r, last_answer)).withColumn("q_set", _pending(q, last_answer))
             .withColumn("r_val", r["v"]).withColumn("q_val", q["v"]))
    yes = F.col("class") == "yes"
    kind = (F.when(is_answer & F.col("r_set"),
                   F.when(yes, F.lit("reminder_confirmed")).otherwise(F.lit("reminder_declined")))
            .when(is_answer & F.col("q_set"),
                  F.when(yes, F.lit("queue_confirmed")).otherwise(F.lit("queue_declined")))
            .when(is_answer, F.lit("not_found"))
            .otherwise(F.col("class")))
    return state.select("msg_id", "phone", "ts", kind.alias("reply_kind"),
                        F.when(yes & F.col("r_set"), F.col("r_val")).alias("reminder_case_id"),
                        F.when(yes & F.col("q_set"), F.col("q_val")).alias("watch_citation_id"),
                        "case_id", F.when(yes & F.col("r_set"), r["o"]).alias("offered_at"), *keep)


def subscriptions(replies: DataFrame) -> DataFrame:
    """Subscriptions the answers create: kind ('reminder' or 'watch'),
    source_msg_id, target (case id or watched text)."""
    rem = replies.filter(F.col("reminder_case_id").isNotNull()).select(
        F.lit("reminder").alias("kind"), F.col("msg_id").alias("source_msg_id"), "phone", "ts",
        F.col("reminder_case_id").alias("target"))
    watch = replies.filter(F.col("watch_citation_id").isNotNull()).select(
        F.lit("watch").alias("kind"), F.col("msg_id").alias("source_msg_id"), "phone", "ts",
        F.col("watch_citation_id").alias("target"))
    return rem.unionByName(watch)


# DuckDB statements for testing (see feed.DOCKET_SQL for the shared CTEs).
_CLASS_CTES = """,
idx AS (
  SELECT DISTINCT c.id AS case_id, c.first_line_no, u.cit.id AS citation_id,
         len(list_filter(c.citations, lambda x: x.payable IS DISTINCT FROM '1')) = 0 AS payable
  FROM file_cases c, LATERAL (SELECT unnest(c.citations) AS cit) u),
stats AS (
  SELECT citation_id, count(*) AS n, arg_min(case_id, first_line_no) AS case_id,
         arg_min(payable, first_line_no) AS payable
  FROM idx GROUP BY citation_id),
msgs AS (SELECT DISTINCT msg_id, phone, ts, received_at, body FROM messages),
texts AS (
  SELECT *, upper(coalesce(body, '')) AS text,
         upper(coalesce(body, '')) IN ('YES', 'YEA', 'YUP', 'Y', 'NO', 'N') AS answer
  FROM msgs),
classes AS (
  SELECT t.msg_id, t.phone, t.ts, t.text,
    CASE WHEN t.text IN ('YES', 'YEA', 'YUP', 'Y') THEN 'yes'
         WHEN t.text IN ('NO', 'N') THEN 'no'
         WHEN s.n = 1 AND s.payable THEN 'payable'
         WHEN s.n = 1 THEN 'offer_reminder'
         WHEN length(t.text) BETWEEN 6 AND 9 THEN 'offer_queue'
         ELSE 'not_found' END AS class,
    CASE WHEN t.answer THEN 0 ELSE coalesce(s.n, 0) END AS n_matches,
    CASE WHEN NOT t.answer AND s.n = 1 THEN s.case_id END AS case_id
  FROM texts t LEFT JOIN stats s ON s.citation_id = t.text AND NOT t.answer)
"""

MESSAGE_CLASSES_SQL = feed_sql.docket_sql() + _CLASS_CTES + """
SELECT msg_id, phone, ts, class, n_matches, case_id FROM classes"""

MESSAGE_DEDUP_SQL = """
SELECT msg_id, min(ts) AS ts, min(received_at) AS received_at, min(phone) AS phone,
       min(body) AS body, count(*) AS n_copies
FROM messages GROUP BY msg_id"""

"""Daily sweeps over the request tables.

Reminder sweep: every pending reminder whose case in today's snapshot has
its hearing tomorrow gets one notice.  Queue sweep: every pending watch is
``found`` (its id is on at least one case, whatever its age), ``expired``
(more than ``max_days`` whole days old) or ``waiting``.  A request is pending
when ``sent`` is false; null is not pending.  Time is an explicit ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow.functions.text import display_name, readable_date
from docketflow.functions.time import whole_days
from docketflow.params import utc_date as utc_day
from docketflow.operators import feed as feed_sql
from docketflow.operators.index import citation_stats
from docketflow.operators.present import render

MAX_WAIT_DAYS = 16


def pending(requests: DataFrame) -> DataFrame:
    return requests.filter(F.col("sent").eqNullSafe(F.lit(False)))


def as_of_lit(as_of: dt.datetime) -> Column:
    """``as_of`` as an instant; without a zone it is UTC."""
    return F.lit(as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)).cast("timestamp")


def tomorrow(as_of: dt.datetime) -> Column:
    return F.lit(utc_day(as_of) + dt.timedelta(days=1))


def wording(templates: DataFrame) -> DataFrame:
    """Reply wording keyed by kind.  The table holds one row per message kind,
    a fixed set, so broadcasting it is bounded whatever the data size."""
    return F.broadcast(templates.select("kind", "template"))


def reminders_due(reminders: DataFrame, cases: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Pending reminders whose current case is heard tomorrow, with the case's
    date, time and room from the snapshot."""
    due_cases = (cases.filter(F.col("date") == tomorrow(as_of))
                 .select(F.col("id").alias("case_id"), "date", "time", "room"))
    return pending(reminders).join(due_cases, "case_id")


def reminder_notices(reminders: DataFrame, cases: DataFrame, templates: DataFrame,
                     as_of: dt.datetime) -> DataFrame:
    """One notice per due reminder: reminder_id, case_id, phone, time, room, body."""
    return (reminders_due(reminders, cases, as_of).withColumn("kind", F.lit("reminder_due"))
            .join(wording(templates), "kind", "left")
            .select("reminder_id", "case_id", "phone", "time", "room",
                    render(F.col("template"), {"time": F.col("time"),
                                               "room": F.col("room")}).alias("body")))


def classify_watches(queued: DataFrame, cases: DataFrame, as_of: dt.datetime,
                     max_days: int = MAX_WAIT_DAYS) -> DataFrame:
    """Pending watches with n_matches, case_id (first match), days_waiting, status."""
    stats = citation_stats(cases).select(F.col("citation_id").alias("_cid"), "n_matches",
                                         F.col("first_case_id").alias("case_id"))
    days = whole_days(as_of_lit(as_of), F.col("created_at"))
    status = (F.when(F.col("n_matches") >= 1, F.lit("found"))
              .when(F.col("days_waiting") > max_days, F.lit("expired"))
              .otherwise(F.lit("waiting")))
    return (pending(queued).join(stats, F.upper(F.col("citation_id")) == F.col("_cid"), "left")
            .drop("_cid")
            .withColumn("n_matches", F.coalesce("n_matches", F.lit(0).cast("bigint")))
            .withColumn("days_waiting", days)
            .withColumn("status", status))


def queue_notices(queued: DataFrame, cases: DataFrame, templates: DataFrame,
                  as_of: dt.datetime, max_days: int = MAX_WAIT_DAYS) -> DataFrame:
    """Every pending watch with its status; found and expired ones carry a body."""
    watches = classify_watches(queued, cases, as_of, max_days)
    shown = cases.select(F.col("id").alias("case_id"),
                         display_name(F.col("defendant")).alias("_name"),
                         readable_date(F.col("date")).alias("_date"),
                         F.col("time").alias("_time"), F.col("room").alias("_room"))
    body = (F.when(F.col("status") == "found",
                   render(F.col("template"), {"name": F.col("_name"), "date": F.col("_date"),
                                              "time": F.col("_time"), "room": F.col("_room")}))
            .when(F.col("status") == "expired", F.col("template")))
    return (watches.join(shown, "case_id", "left")
            .withColumn("kind", F.concat(F.lit("queue_"), F.col("status")))
            .join(wording(templates), "kind", "left")
            .select("queued_id", "citation_id", "status", "n_matches", "case_id", "days_waiting",
                    "phone", "created_at", body.alias("body")))


def outbox_rows(reminder_notes: DataFrame, queue_notes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Both sweeps' notices in outbox form."""
    when = as_of_lit(as_of)
    rem = reminder_notes.select(F.lit("reminders").alias("source"),
                                F.col("reminder_id").alias("source_id"),
                                F.lit("reminder_due").alias("kind"), "phone", "body",
                                when.alias("created_at"))
    que = (queue_notes.filter(F.col("status").isin("found", "expired"))
           .select(F.lit("queued").alias("source"), F.col("queued_id").alias("source_id"),
                   F.concat(F.lit("queue_"), F.col("status")).alias("kind"), "phone", "body",
                   when.alias("created_at")))
    return rem.unionByName(que)


def new_outbox_rows(rows: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Rows whose (source, source_id) is not in the outbox yet."""
    if existing is None:
        return rows
    return rows.join(existing.select("source", "source_id"), ["source", "source_id"], "left_anti")


def sent_state(requests: DataFrame, outbox: DataFrame) -> DataFrame:
    """(source, id, sent_before, sent_after): a request with an outbox row is
    sent; otherwise its stored flag stands (null stays null)."""
    marked = outbox.select("source", F.col("source_id").alias("id"),
                           F.lit(True).alias("_notified")).distinct()
    return (requests.join(marked, ["source", "id"], "left")
            .select("source", "id", F.col("sent").alias("sent_before"),
                    F.when(F.col("_notified"), F.lit(True)).otherwise(F.col("sent"))
                    .alias("sent_after")))


def backfill_notices(reminders: DataFrame, snapshots: DataFrame, first_day: dt.date,
                     last_day: dt.date) -> DataFrame:
    """Reminder sweep over every day of a range, in one pass.

    ``snapshots`` holds each day's cases with ``file_date``; the sweep of day d
    reads the file dated d - 1 and notifies cases heard on d + 1.  A reminder
    closes on its first notice, so its notice is on the earliest such day: a
    grouped minimum instead of a loop over days.
    """
    candidates = (snapshots
                  .withColumn("day", F.date_add(F.col("file_date"), 1))
                  .filter((F.col("day") >= F.lit(first_day)) & (F.col("day") <= F.lit(last_day))
                          & (F.col("date") == F.date_add(F.col("day"), 1)))
                  .select(F.col("id").alias("case_id"), "day", "time", "room"))
    first = F.min_by(F.struct("day", "time", "room"), F.col("day"))
    return (pending(reminders).select("reminder_id", "case_id").join(candidates, "case_id")
            .groupBy("reminder_id", "case_id").agg(first.alias("f"))
            .select("f.day", "reminder_id", "case_id", "f.time", "f.room"))


# DuckDB statements for testing (see feed.DOCKET_SQL for the shared CTEs).
# ``as_of`` is noon UTC the day after the newest file, whose cases they read.
_FILE_DATE = "strptime(regexp_extract(feed_file, '\\.([0-9]{8})\\.csv$', 1), '%m%d%Y')::DATE"

_SWEEP_CTES = """,
run_at AS (SELECT max(""" + _FILE_DATE + """) + INTERVAL 36 HOUR AS ts,
                max(""" + _FILE_DATE + """) + 2 AS tomorrow FROM feed_lines),
idx AS (
  SELECT DISTINCT c.id AS case_id, c.first_line_no, u.cit.id AS citation_id
  FROM file_cases c, LATERAL (SELECT unnest(c.citations) AS cit) u),
stats AS (
  SELECT citation_id, count(*) AS n_matches, arg_min(case_id, first_line_no) AS case_id
  FROM idx GROUP BY citation_id),
shown AS (
  SELECT id, time, room,
    array_to_string(list_transform(
      regexp_extract_all(regexp_replace(
        CASE WHEN len(string_split(defendant, ',')) >= 2
             THEN string_split(defendant, ',')[2] || ' ' || string_split(defendant, ',')[1]
             ELSE defendant END, '^\\s+|\\s+$', '', 'g'), '\\w\\S*|\\W+'),
      lambda t: CASE WHEN regexp_matches(t, '^\\w') THEN upper(t[1]) || lower(t[2:]) ELSE t END),
      '') AS name,
    strftime(date, '%A, %b ') || CAST(day(date) AS VARCHAR) ||
      CASE WHEN day(date) IN (1, 21, 31) THEN 'st' WHEN day(date) IN (2, 22) THEN 'nd'
           WHEN day(date) IN (3, 23) THEN 'rd' ELSE 'th' END AS readable
  FROM file_cases),
due AS (
  SELECT r.reminder_id, r.case_id, r.phone, c.date, c.time, c.room
  FROM reminders r JOIN file_cases c ON r.case_id = c.id, run_at
  WHERE r.sent = false AND c.date = run_at.tomorrow),
watches AS (
  SELECT q.queued_id, q.citation_id, q.phone, q.created_at, coalesce(s.n_matches, 0) AS n_matches,
         s.case_id,
         CAST(floor((epoch_us(run_at.ts) - epoch_us(q.created_at)) / 86400000000) AS BIGINT) AS days_waiting
  FROM queued q LEFT JOIN stats s ON upper(q.citation_id) = s.citation_id, run_at
  WHERE q.sent = false),
classified AS (
  SELECT *, CASE WHEN n_matches >= 1 THEN 'found' WHEN days_waiting > 16 THEN 'expired'
                 ELSE 'waiting' END AS status
  FROM watches),
queue_notes AS (
  SELECT w.queued_id, w.status, w.n_matches, w.case_id, w.days_waiting, w.phone,
    CASE w.status
      WHEN 'found' THEN replace(replace(replace(replace(
        (SELECT template FROM reply_templates WHERE kind = 'queue_found'),
        '{name}', s.name), '{date}', s.readable), '{time}', s.time), '{room}', s.room)
      WHEN 'expired' THEN (SELECT template FROM reply_templates WHERE kind = 'queue_expired')
    END AS body
  FROM classified w LEFT JOIN shown s ON w.case_id = s.id),
reminder_notes AS (
  SELECT reminder_id, case_id, phone, time, room,
    replace(replace((SELECT template FROM reply_templates WHERE kind = 'reminder_due'),
                    '{time}', time), '{room}', room) AS body
  FROM due),
notices AS (
  SELECT 'reminders' AS source, reminder_id AS source_id, 'reminder_due' AS kind, phone, body
  FROM reminder_notes
  UNION ALL
  SELECT 'queued', queued_id, 'queue_' || status, phone, body FROM queue_notes
  WHERE status IN ('found', 'expired'))
"""

PENDING_REMINDERS_SQL = """
SELECT reminder_id, created_at, case_id, phone FROM reminders WHERE sent = false"""

REMINDERS_DUE_SQL = feed_sql.docket_sql() + _SWEEP_CTES + """
SELECT reminder_id, case_id, date, time, room FROM due"""

REMINDER_SWEEP_SQL = feed_sql.docket_sql() + _SWEEP_CTES + """
SELECT reminder_id, case_id, phone, time, room, body FROM reminder_notes"""

QUEUE_FOUND_SQL = feed_sql.docket_sql() + _SWEEP_CTES + """
SELECT queued_id, citation_id, n_matches, case_id FROM classified WHERE n_matches >= 1"""

QUEUE_UNMATCHED_SQL = feed_sql.docket_sql() + _SWEEP_CTES + """
SELECT queued_id, citation_id, days_waiting, status FROM classified WHERE n_matches = 0"""

QUEUE_SWEEP_SQL = feed_sql.docket_sql() + _SWEEP_CTES + """
SELECT queued_id, status, n_matches, case_id, days_waiting, phone, body FROM queue_notes"""

QUEUE_BACKLOG_BY_AGE_SQL = feed_sql.docket_sql() + _SWEEP_CTES + """
SELECT days_waiting, status, count(*) AS n FROM classified GROUP BY days_waiting, status"""

OUTBOX_APPEND_SQL = feed_sql.docket_sql() + _SWEEP_CTES + """
SELECT source, source_id, kind, phone, body, run_at.ts AS created_at FROM notices, run_at"""

REQUEST_SENT_MARKING_SQL = feed_sql.docket_sql() + _SWEEP_CTES + """,
requests AS (
  SELECT 'reminders' AS source, reminder_id AS id, sent FROM reminders
  UNION ALL SELECT 'queued', queued_id, sent FROM queued)
SELECT r.source, r.id, r.sent AS sent_before,
       CASE WHEN n.source_id IS NOT NULL THEN true ELSE r.sent END AS sent_after
FROM requests r LEFT JOIN notices n ON r.source = n.source AND r.id = n.source_id"""

REMINDER_SWEEP_BACKFILL_SQL = feed_sql.docket_sql(all_files=True) + """,
days AS (
  SELECT min(""" + _FILE_DATE + """) + 1 AS first_day, max(""" + _FILE_DATE + """) + 1 AS last_day
  FROM feed_lines),
candidates AS (
  SELECT c.id AS case_id, """ + _FILE_DATE.replace("feed_file", "c.feed_file") + """ + 1 AS day,
         c.time, c.room, c.date
  FROM file_cases c),
hits AS (
  SELECT r.reminder_id, r.case_id, k.day, k.time, k.room
  FROM reminders r JOIN candidates k ON r.case_id = k.case_id, days
  WHERE r.sent = false AND k.day BETWEEN days.first_day AND days.last_day AND k.date = k.day + 1)
SELECT CAST(min(day) AS DATE) AS day, reminder_id, case_id, arg_min(time, day) AS time,
       arg_min(room, day) AS room
FROM hits GROUP BY reminder_id, case_id"""

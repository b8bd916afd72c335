"""Audits of the request tables against the current snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.functions.time import utc_date, whole_days
from docketflow.operators import feed as feed_sql
from docketflow.operators import sweeps as sweeps_sql
from docketflow.operators.sweeps import as_of_lit, pending
from docketflow.params import utc_date as utc_day
from docketflow.sources.tables import feed_file_date


def reminder_date_changes(reminders: DataFrame, cases: DataFrame) -> DataFrame:
    """Pending reminders whose offered hearing date differs from today's."""
    offered = F.try_to_date(F.substring(F.get_json_object("original_case", "$.date"), 1, 10),
                            "yyyy-MM-dd")
    return (pending(reminders).withColumn("offered_date", offered)
            .filter(F.col("offered_date").isNotNull())
            .join(cases.select(F.col("id").alias("case_id"), F.col("date").alias("current_date")),
                  "case_id")
            .filter(F.col("offered_date") != F.col("current_date"))
            .select("reminder_id", "case_id", "offered_date", "current_date"))


def orphan_reminders(reminders: DataFrame, cases: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Pending reminders whose case is not in the snapshot (or is null)."""
    return (pending(reminders)
            .join(cases.select(F.col("id").alias("case_id")), "case_id", "left_anti")
            .select("reminder_id", "case_id", "created_at",
                    whole_days(as_of_lit(as_of), F.col("created_at")).alias("days_pending")))


def reminder_forecast(reminders: DataFrame, cases: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Pending reminders that today's snapshot will fire, per notice day (the
    day before each upcoming hearing): reminders, cases and distinct phones."""
    upcoming = cases.filter(F.col("date") > F.lit(utc_day(as_of) + dt.timedelta(days=1))) \
        .select(F.col("id").alias("case_id"), F.col("date").alias("hearing_date"))
    return (pending(reminders).join(upcoming, "case_id")
            .groupBy("hearing_date")
            .agg(F.count(F.lit(1)).alias("n_reminders"), F.countDistinct("case_id").alias("n_cases"),
                 F.countDistinct("phone").alias("n_phones"))
            .select(F.date_sub("hearing_date", 1).alias("notice_day"), "hearing_date",
                    "n_reminders", "n_cases", "n_phones"))


def duplicate_subscriptions(reminders: DataFrame) -> DataFrame:
    """(case, phone ciphertext) pairs subscribed two or more times."""
    return (reminders.filter(F.col("case_id").isNotNull() & F.col("phone").isNotNull())
            .groupBy("case_id", "phone")
            .agg(F.count(F.lit(1)).alias("n_reminders"),
                 F.count(F.when(F.col("sent").eqNullSafe(False), 1)).alias("n_pending"),
                 F.min("created_at").alias("first_created_at"),
                 F.max("created_at").alias("last_created_at"))
            .filter(F.col("n_reminders") >= 2))


def missed_reminders(reminders: DataFrame, lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Pending reminders whose hearing has come: reminder_id, case_id,
    hearing_date, last_file_date (the newest file that lists the case) and
    sweep_missed: whether the file two days before the hearing listed it, so
    that a sweep on the day between would have sent the notice.

    Reminders made on the hearing's day or later could not be served and are
    left out.  Case dates come straight from the lines, without nested cases.
    """
    today = F.lit(utc_day(as_of))
    listed = (feed_sql.docket(lines).groupBy("feed_file", F.col("case_id"))
              .agg(F.max("date").alias("date"))
              .withColumn("file_date", feed_file_date(F.col("feed_file"))).filter(F.col("file_date") < today))
    in_time = F.when(F.col("date") == F.date_add("file_date", 2), F.col("date"))
    hearings = (listed.groupBy("case_id")
                .agg(F.max_by("date", "file_date").alias("hearing_date"), F.max("file_date").alias("last_file_date"),
                     F.collect_set(in_time).alias("served"))  # one date per file at most
                .filter(F.col("hearing_date") <= today))
    in_reach = F.coalesce(utc_date(F.col("created_at")) < F.col("hearing_date"), F.lit(True))
    return (pending(reminders).join(hearings, "case_id").filter(in_reach)
            .select("reminder_id", "case_id", "hearing_date", "last_file_date",
                    F.array_contains("served", F.col("hearing_date")).alias("sweep_missed")))


# DuckDB statements for testing (see sweeps._SWEEP_CTES for ``run_at``).
MISSED_REMINDERS_SQL = feed_sql.docket_sql(all_files=True) + """,
snaps AS (SELECT """ + sweeps_sql._FILE_DATE + """ AS file_date, id, date FROM file_cases),
run_at AS (SELECT max(""" + sweeps_sql._FILE_DATE + """) + 1 AS today FROM feed_lines),
latest AS (
  SELECT id, max(file_date) AS last_file_date, arg_max(date, file_date) AS hearing_date
  FROM snaps, run_at WHERE file_date < today GROUP BY id)
SELECT r.reminder_id, r.case_id, l.hearing_date, l.last_file_date,
       (r.case_id, l.hearing_date) IN (SELECT (id, date) FROM snaps WHERE date = file_date + 2) AS sweep_missed
FROM reminders r JOIN latest l ON r.case_id = l.id, run_at
WHERE r.sent = false AND l.hearing_date <= run_at.today
  AND (r.created_at IS NULL OR CAST(r.created_at AS DATE) < l.hearing_date)"""

REMINDER_DATE_CHANGES_SQL = feed_sql.docket_sql() + """,
offered AS (
  SELECT reminder_id, case_id,
    CASE WHEN json_valid(original_case)
         THEN try_strptime(substr(json_extract_string(original_case, '$.date'), 1, 10), '%Y-%m-%d')::DATE
    END AS offered_date
  FROM reminders WHERE sent = false)
SELECT o.reminder_id, o.case_id, o.offered_date, c.date AS current_date
FROM offered o JOIN file_cases c ON o.case_id = c.id
WHERE o.offered_date IS NOT NULL AND o.offered_date <> c.date"""

ORPHAN_REMINDERS_SQL = feed_sql.docket_sql() + sweeps_sql._SWEEP_CTES + """
SELECT r.reminder_id, r.case_id, r.created_at,
       CAST(floor((epoch_us(run_at.ts) - epoch_us(r.created_at)) / 86400000000) AS BIGINT) AS days_pending
FROM reminders r, run_at
WHERE r.sent = false AND (r.case_id IS NULL OR r.case_id NOT IN (SELECT id FROM file_cases))"""

DUPLICATE_SUBSCRIPTIONS_SQL = """
SELECT case_id, phone, count(*) AS n_reminders, count(*) FILTER (WHERE sent = false) AS n_pending,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM reminders WHERE case_id IS NOT NULL AND phone IS NOT NULL
GROUP BY case_id, phone HAVING count(*) >= 2"""

REMINDER_FORECAST_SQL = feed_sql.docket_sql() + sweeps_sql._SWEEP_CTES + """
SELECT c.date - 1 AS notice_day, c.date AS hearing_date, count(*) AS n_reminders,
       count(DISTINCT r.case_id) AS n_cases, count(DISTINCT r.phone) AS n_phones
FROM reminders r JOIN file_cases c ON r.case_id = c.id, run_at
WHERE r.sent = false AND c.date > run_at.tomorrow
GROUP BY c.date"""

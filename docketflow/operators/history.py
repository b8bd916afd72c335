"""Case history across daily snapshots.

``snapshots`` is every file consolidated on its own (``file_date``, case
columns); ``file_dates`` lists the landed files' dates.  The list of file
dates is one row per landed day, so ordering it with a global window or
broadcasting it is bounded by the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketflow.functions.time import utc_date
from docketflow.operators import feed as feed_sql
from docketflow.operators.cases import cases_from_lines
from docketflow.operators.feed import CITATION_FIELDS
from docketflow.sources.tables import feed_file_date

ATTRS = ["date", "room", "time"]


def daily_snapshots(lines: DataFrame, fields: tuple[str, ...] = CITATION_FIELDS) -> DataFrame:
    """Every file's cases; ``fields`` names what is needed of each citation."""
    return cases_from_lines(lines, fields).withColumn("file_date", feed_file_date(F.col("feed_file")))


def landed_dates(lines: DataFrame) -> DataFrame:
    """One row per landed file: file_date, file_idx (1 = oldest), prev_date."""
    dates = lines.select(feed_file_date(F.col("feed_file")).alias("file_date")).distinct()
    order = Window.orderBy("file_date")
    return (dates.withColumn("file_idx", F.row_number().over(order))
            .withColumn("prev_date", F.lag("file_date").over(order)))


def snapshot_diff(snapshots: DataFrame, dates: DataFrame) -> DataFrame:
    """Cases added, removed, rescheduled or moved between consecutive files."""
    steps = F.broadcast(dates.filter(F.col("prev_date").isNotNull())
                        .select("file_date", "prev_date"))
    new = (snapshots.join(steps.select("file_date"), "file_date", "left_semi")
           .select("file_date", "id", *[F.col(a).alias(f"new_{a}") for a in ATTRS]))
    old = (snapshots.join(steps.withColumnRenamed("file_date", "next_date")
                          .withColumnRenamed("prev_date", "file_date"), "file_date")
           .select(F.col("next_date").alias("file_date"), "id",
                   *[F.col(a).alias(f"old_{a}") for a in ATTRS]))
    both = new.join(old, ["file_date", "id"], "full")
    present_old = F.col("old_date").isNotNull()
    present_new = F.col("new_date").isNotNull()
    change = (F.when(~present_old, F.lit("added"))
              .when(~present_new, F.lit("removed"))
              .when(F.col("old_date") != F.col("new_date"), F.lit("rescheduled"))
              .when((F.col("old_room") != F.col("new_room")) | (F.col("old_time") != F.col("new_time")),
                    F.lit("moved")))
    return (both.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("file_date", "id", "change", "old_date", "new_date", "old_room", "new_room",
                    "old_time", "new_time"))


def date_history(snapshots: DataFrame, dates: DataFrame) -> DataFrame:
    """Validity ranges: one row per case and run of consecutive files with the
    same date, room and time; valid_to is null for runs reaching the newest file.

    Gaps and islands: within (case, date, room, time), file index minus row
    number is constant along a run of consecutive files.
    """
    newest = dates.agg(F.max("file_idx").alias("newest_idx"))
    indexed = snapshots.select("file_date", "id", *ATTRS).join(
        F.broadcast(dates.select("file_date", "file_idx")), "file_date")
    run = F.col("file_idx") - F.row_number().over(
        Window.partitionBy("id", *ATTRS).orderBy("file_idx"))
    runs = (indexed.withColumn("run", run)
            .groupBy("id", *ATTRS, "run")
            .agg(F.min("file_date").alias("valid_from"), F.max("file_date").alias("last_date"),
                 F.max("file_idx").alias("last_idx")))
    return (runs.join(F.broadcast(newest))
            .select("id", "valid_from",
                    F.when(F.col("last_idx") < F.col("newest_idx"), F.col("last_date"))
                    .alias("valid_to"), *ATTRS))


def merge_day(history: DataFrame, merged_through, snapshot: DataFrame, day) -> DataFrame:
    """Merge one day's snapshot into a validity-range table.

    ``merged_through`` is the newest file date already merged (None for an
    empty history).  Days at or before it change nothing, so a repeated or
    restarted merge is a no-op.  Open runs whose case is listed again with
    the same date, room and time stay open; other open runs close on
    ``merged_through``; listings without a continuing run open a new one.
    """
    if merged_through is not None and day <= merged_through:
        return history
    cols = ["id", "valid_from", "valid_to", *ATTRS]
    today = snapshot.select("id", *ATTRS)
    open_runs = history.filter(F.col("valid_to").isNull())
    closed = history.filter(F.col("valid_to").isNotNull()).select(*cols)
    continuing = open_runs.join(today, ["id", *ATTRS], "left_semi").select(*cols)
    ending = (open_runs.join(today, ["id", *ATTRS], "left_anti")
              .withColumn("valid_to", F.lit(merged_through).cast("date")).select(*cols))
    opening = (today.join(open_runs.select("id", *ATTRS), ["id", *ATTRS], "left_anti")
               .select("id", F.lit(day).cast("date").alias("valid_from"),
                       F.lit(None).cast("date").alias("valid_to"), *ATTRS))
    return closed.unionByName(ending).unionByName(continuing).unionByName(opening)


def arrival_delay(queued: DataFrame, snapshots: DataFrame) -> DataFrame:
    """For watches whose id became a kept citation in some file: the first
    such file's date and the delay in days from the watch's UTC date."""
    first_seen = (snapshots.select("file_date",
                                   F.explode(F.array_distinct("citations.id")).alias("_cid"))
                  .groupBy("_cid").agg(F.min("file_date").alias("first_file_date")))
    delay = F.datediff(F.col("first_file_date"), utc_date(F.col("created_at")))
    return (queued.join(first_seen, F.upper(F.col("citation_id")) == F.col("_cid"))
            .select("queued_id", "citation_id", "first_file_date", delay.alias("delay_days"),
                    (delay <= 16).alias("within_16_days")))


# DuckDB statements for testing (see feed.DOCKET_SQL for the shared CTEs).
_FILE_DATE = "strptime(regexp_extract(feed_file, '\\.([0-9]{8})\\.csv$', 1), '%m%d%Y')::DATE"

_HISTORY_CTES = """,
snaps AS (SELECT """ + _FILE_DATE + """ AS file_date, id, date, room, time, citations FROM file_cases),
dates AS (SELECT DISTINCT """ + _FILE_DATE + """ AS file_date FROM feed_lines),
steps AS (SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS prev_date,
                 row_number() OVER (ORDER BY file_date) AS file_idx FROM dates)
"""

DAILY_SNAPSHOT_DIFF_SQL = feed_sql.docket_sql(all_files=True) + _HISTORY_CTES + """,
cur AS (SELECT s.file_date, c.id, c.date, c.room, c.time
        FROM steps s JOIN snaps c ON c.file_date = s.file_date WHERE s.prev_date IS NOT NULL),
old AS (SELECT s.file_date, c.id, c.date, c.room, c.time
        FROM steps s JOIN snaps c ON c.file_date = s.prev_date),
j AS (
  SELECT coalesce(cur.file_date, old.file_date) AS file_date, coalesce(cur.id, old.id) AS id,
         old.date AS old_date, cur.date AS new_date, old.room AS old_room, cur.room AS new_room,
         old.time AS old_time, cur.time AS new_time
  FROM cur FULL JOIN old ON cur.file_date = old.file_date AND cur.id = old.id),
k AS (
  SELECT *, CASE WHEN old_date IS NULL THEN 'added' WHEN new_date IS NULL THEN 'removed'
                 WHEN old_date <> new_date THEN 'rescheduled'
                 WHEN old_room <> new_room OR old_time <> new_time THEN 'moved' END AS change
  FROM j)
SELECT file_date, id, change, old_date, new_date, old_room, new_room, old_time, new_time
FROM k WHERE change IS NOT NULL"""

CASE_DATE_HISTORY_MERGE_SQL = feed_sql.docket_sql(all_files=True) + _HISTORY_CTES + """,
idx AS (SELECT c.*, s.file_idx FROM snaps c JOIN steps s USING (file_date)),
runs AS (
  SELECT id, date, room, time, min(file_date) AS valid_from, max(file_date) AS last_date,
         max(file_idx) AS last_idx
  FROM (SELECT *, file_idx - row_number() OVER (PARTITION BY id, date, room, time ORDER BY file_idx) AS g
        FROM idx)
  GROUP BY id, date, room, time, g)
SELECT id, valid_from,
       CASE WHEN last_idx < (SELECT max(file_idx) FROM steps) THEN last_date END AS valid_to,
       date, room, time
FROM runs"""

CITATION_ARRIVAL_DELAY_SQL = feed_sql.docket_sql(all_files=True) + _HISTORY_CTES + """,
seen AS (
  SELECT u.cit.id AS cid, min(s.file_date) AS first_file_date
  FROM snaps s, LATERAL (SELECT unnest(s.citations) AS cit) u GROUP BY u.cit.id)
SELECT q.queued_id, q.citation_id, seen.first_file_date,
       CAST(seen.first_file_date - CAST(q.created_at AS DATE) AS INTEGER) AS delay_days,
       seen.first_file_date - CAST(q.created_at AS DATE) <= 16 AS within_16_days
FROM queued q JOIN seen ON upper(q.citation_id) = seen.cid"""

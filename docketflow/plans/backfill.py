"""Resumable reminder backfill over a range of days.

Each run's notices and the last day it covered enter the folder in one commit
(see ``plans.commits``).  A restarted run begins after that day and skips reminders
already notified, so every reminder is notified at most once, and no notice
is lost, however often the job is stopped and resumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.operators.sweeps import backfill_notices
from docketflow.plans.commits import commit, read_table, stage

NOTICES = "day date, reminder_id bigint, case_id string, time string, room string"
DONE = "through date"


def completed_through(spark: SparkSession, folder: str) -> dt.date | None:
    return read_table(spark, folder, "done", DONE).agg(F.max("through")).first()[0]


def run_backfill(spark: SparkSession, reminders: DataFrame, snapshots: DataFrame,
                 first_day: dt.date, last_day: dt.date, folder: str) -> DataFrame:
    """Notify every range day after the last completed one; returns all notices."""
    done = completed_through(spark, folder)
    start = max(first_day, done + dt.timedelta(days=1)) if done else first_day
    if start <= last_day:
        notified = read_table(spark, folder, "notices", NOTICES).select("reminder_id")
        notes = backfill_notices(reminders.join(notified, "reminder_id", "left_anti"), snapshots, start, last_day)
        through = spark.createDataFrame([(last_day,)], DONE)
        commit(spark, folder, added={"notices": stage(notes, folder, "notices")[0],
                                     "done": stage(through, folder, "done")[0]})
    return read_table(spark, folder, "notices", NOTICES)


def sent_after_backfill(reminders: DataFrame, notices: DataFrame) -> DataFrame:
    """Reminders with ``sent`` true for every notified one."""
    notified = notices.select("reminder_id", F.lit(True).alias("_notified")).distinct()
    return (reminders.join(notified, "reminder_id", "left")
            .withColumn("sent", F.when(F.col("_notified"), F.lit(True)).otherwise(F.col("sent")))
            .drop("_notified"))

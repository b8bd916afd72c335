"""The daily sweep job: notices to the outbox, retry-safe.

Requests already in the outbox count as sent, so running the sweep twice for
the same ``as_of`` (or resuming after a failure) writes nothing new.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.operators import sweeps
from docketflow.plans.commits import commit, stage
from docketflow.plans.outbox import append_outbox, read_outbox


def with_outbox_sent(requests: DataFrame, outbox: DataFrame, source: str, id_col: str) -> DataFrame:
    """Requests whose ``sent`` also reflects outbox rows of their source."""
    notified = (outbox.filter(F.col("source") == source)
                .select(F.col("source_id").alias(id_col), F.lit(True).alias("_notified")))
    return (requests.join(notified, id_col, "left")
            .withColumn("sent", F.when(F.col("_notified"), F.lit(True)).otherwise(F.col("sent")))
            .drop("_notified"))


def run_daily_sweeps(spark: SparkSession, reminders: DataFrame, queued: DataFrame,
                     cases: DataFrame, templates: DataFrame, as_of: dt.datetime,
                     outbox_root: str) -> DataFrame:
    """Write today's reminder and queue notices; returns the rows written."""
    outbox = read_outbox(spark, outbox_root)
    rem = with_outbox_sent(reminders, outbox, "reminders", "reminder_id")
    que = with_outbox_sent(queued, outbox, "queued", "queued_id")
    rows = sweeps.outbox_rows(sweeps.reminder_notices(rem, cases, templates, as_of),
                              sweeps.queue_notices(que, cases, templates, as_of), as_of)
    return append_outbox(spark, rows, outbox_root)


def publish_sent(spark: SparkSession, reminders: DataFrame, queued: DataFrame, outbox: DataFrame,
                 store: str) -> None:
    """Put both request tables into service under ``store`` with every notified request
    closed, in one commit (see ``plans.commits``).  Doing so again gives equal tables."""
    closed = {"reminders": with_outbox_sent(reminders, outbox, "reminders", "reminder_id"),
              "queued": with_outbox_sent(queued, outbox, "queued", "queued_id")}
    commit(spark, store, replaced={name: stage(rows, store, name)[0] for name, rows in closed.items()})

"""The case date history table, merged one day at a time.

Layout under the table folder:

* ``closed/day=D/`` runs that ended when day D was merged (immutable);
* ``open/day=D/``   runs still open after merging day D;
* ``merged/day=D/`` a marker, written last, saying day D is complete.

Merging day D reads the open runs of the newest merged day, writes D's
closed and open folders (overwriting any left by an interrupted attempt)
and then its marker.  A day at or before the newest marker is skipped, so
repeated or restarted merges change nothing, and the closed history is
never rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.operators.history import ATTRS, merge_day
from docketflow.plans.outbox import _exists

HISTORY_SCHEMA = ("id string, valid_from date, valid_to date, date date, room string, "
                  "time string")


def merged_through(spark: SparkSession, folder: str) -> dt.date | None:
    path = f"{folder}/merged"
    if not _exists(spark, path):
        return None
    row = spark.read.parquet(path).agg(F.max("day").alias("d")).first()
    return row["d"] if row else None


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    newest = merged_through(spark, folder)
    cols = ["id", "valid_from", "valid_to", *ATTRS]
    if newest is None:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    open_runs = spark.read.parquet(f"{folder}/open/day={newest.isoformat()}").select(*cols)
    closed_path = f"{folder}/closed"
    if not _exists(spark, closed_path):
        return open_runs
    closed = (spark.read.parquet(closed_path).filter(F.col("day") <= F.lit(newest))
              .select(*cols))
    return closed.unionByName(open_runs)


def merge_day_into(spark: SparkSession, folder: str, snapshot: DataFrame, day: dt.date) -> bool:
    """Merge one day's snapshot; returns False when the day was already merged."""
    newest = merged_through(spark, folder)
    if newest is not None and day <= newest:
        return False
    cols = ["id", "valid_from", "valid_to", *ATTRS]
    current = (spark.read.parquet(f"{folder}/open/day={newest.isoformat()}").select(*cols)
               if newest is not None else spark.createDataFrame([], HISTORY_SCHEMA))
    merged = merge_day(current, newest, snapshot, day)
    stamp = day.isoformat()
    (merged.filter(F.col("valid_to").isNotNull()).write.mode("overwrite")
     .parquet(f"{folder}/closed/day={stamp}"))
    (merged.filter(F.col("valid_to").isNull()).write.mode("overwrite")
     .parquet(f"{folder}/open/day={stamp}"))
    (spark.createDataFrame([(day,)], "day date").write.mode("overwrite")
     .parquet(f"{folder}/merged/day={stamp}"))
    return True

"""Readers for the service's Parquet tables.

Each table lives at ``<root>/<name>.parquet``.  Readers only declare the
scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_FILE_PREFIX = "court_calendar."
FEED_FILE_SUFFIX = ".csv"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw docket lines: feed_file, line_no, line."""
    return read_table(spark, root, "feed_lines")


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "messages")


def reminders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reminders")


def queued(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "queued")


def searches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "searches")


def reply_templates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reply_templates")


def feed_file_date(feed_file: Column) -> Column:
    """The date stamped into a landing file name ``court_calendar.MMDDYYYY.csv``."""
    return F.try_to_date(F.regexp_extract(feed_file, r"\.(\d{8})\.csv$", 1), "MMddyyyy")


def feed_file_for(day) -> str:
    """Landing file name for a ``datetime.date``."""
    return f"{FEED_FILE_PREFIX}{day:%m%d%Y}{FEED_FILE_SUFFIX}"


def _date_bounds(lines: DataFrame):
    day = feed_file_date(F.col("feed_file"))
    row = lines.select("feed_file").distinct().select(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    return row["lo"], row["hi"]


def latest_feed_date(lines: DataFrame):
    """Newest file date in a feed table, as a ``datetime.date`` (one scalar)."""
    return _date_bounds(lines)[1]


def earliest_feed_date(lines: DataFrame):
    return _date_bounds(lines)[0]

"""Raw docket files as they land: one headerless text file per day.

``read_landed`` gives the same (feed_file, line_no, line) rows as the
``feed_lines`` table, straight from the files, in parallel splits.

Line order without a sequential read: every line gets

    line_no = 2 * file_block_start + row index within its scan partition

computed at the scan, before any shuffle.  Within a split the row index
grows line by line.  Across splits of one file, a split starting at byte b
holds at most (split size + number of splits in its partition) lines, which
is below twice the split size, so every line number of the split at b is
below 2 * (next split's start).  Line numbers are therefore unique and
increasing in file order (not dense), which is all consolidation needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.params import utc_date
from docketflow.sources.tables import feed_file_for

ROW_INDEX_BITS = 33


def read_landed(spark: SparkSession, folder: str | list[str], pattern: str | None = None) -> DataFrame:
    """Landed docket files under ``folder``, or at a list of paths (optionally only names matching
    ``pattern``) as feed_file, line_no, line.  Only ``\\n`` ends a line, so a
    carriage return stays in the line for the parser to handle."""
    reader = spark.read.option("lineSep", "\n")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    raw = reader.text(folder)
    row_index = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_INDEX_BITS) - 1))
    return raw.select(F.col("_metadata.file_name").alias("feed_file"),
                      (F.col("_metadata.file_block_start") * 2 + row_index).alias("line_no"),
                      F.col("value").alias("line"))


def select_daily_feed(spark: SparkSession, folder: str, as_of: dt.datetime) -> DataFrame:
    """Only the file stamped with the UTC day before ``as_of``; other files
    are pruned at listing time."""
    name = feed_file_for(utc_date(as_of) - dt.timedelta(days=1))
    return read_landed(spark, folder, pattern=name)

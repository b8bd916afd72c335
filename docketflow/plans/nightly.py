"""The nightly load: yesterday's file to a published case snapshot.

Store layout under ``store``:

* ``quarantine/file_date=D/``        rejected lines of D's file, with reasons;
* ``snapshots/file_date=D/run=R/``   ``cases``, ``citation_index`` and ``citation_stats`` of
                                     run R;
* ``published/``                     one row per publish (append-only).

A run writes its snapshot into a folder no reader knows yet, then appends
one row naming it to ``published``; readers take the newest file's last row,
so reloading an old day never puts old cases back in service.  Readers never see a half-written snapshot, the previous snapshot stays
readable until the switch, and a rerun for the same ``as_of`` publishes
identical content under a new run id.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow import params
from docketflow.operators.cases import build_cases
from docketflow.operators.feed import key_docket, parse_feed, validate_feed
from docketflow.operators.index import citation_index, citation_stats
from docketflow.plans.outbox import _exists


def publish_snapshot(spark: SparkSession, lines: DataFrame, as_of: dt.datetime, store: str,
                     strict: bool = False) -> str:
    """Run the nightly load for ``as_of``; returns the published folder.

    Only the file stamped with the UTC day before ``as_of`` is read (the
    filter reaches the scan).  With ``strict`` the load stops, publishing
    nothing, when any line is rejected.
    """
    feed_file = params.file_for_as_of(as_of)
    file_date = params.utc_date(as_of) - dt.timedelta(days=1)
    checked = validate_feed(parse_feed(lines.filter(F.col("feed_file") == F.lit(feed_file))))
    rejected = checked.filter(F.col("reject_reason").isNotNull()).select(
        "line_no", "reject_reason", "text")
    rejected.write.mode("overwrite").parquet(f"{store}/quarantine/file_date={file_date}")
    if strict and spark.read.parquet(f"{store}/quarantine/file_date={file_date}").limit(1).count():
        raise ValueError(f"{feed_file}: rejected lines; see the quarantine folder")

    valid = (checked.filter(F.col("reject_reason").isNull()).drop("reject_reason")
             .withColumn("date", F.to_date(F.col("date"), "yyyy-MM-dd")))
    folder = f"{store}/snapshots/file_date={file_date}/run={uuid.uuid4().hex}"
    _write_sorted(build_cases(key_docket(valid)).drop("feed_file"), "id", f"{folder}/cases")
    cases = spark.read.parquet(f"{folder}/cases")
    for name, lookup in (("citation_index", citation_index(cases)), ("citation_stats", citation_stats(cases))):
        _write_sorted(lookup, "citation_id", f"{folder}/{name}")
    (spark.createDataFrame([(dt.datetime.now(dt.timezone.utc), file_date, as_of, folder)],
                           "published_at timestamp, file_date date, as_of timestamp, folder string")
     .coalesce(1).write.mode("append").parquet(f"{store}/published"))
    return folder


def _write_sorted(rows: DataFrame, key: str, folder: str) -> None:
    """Sorted files with Bloom filters let a lookup of a few keys skip most row groups."""
    (rows.repartitionByRange(key).sortWithinPartitions(key)
     .write.option(f"parquet.bloom.filter.enabled#{key}", "true").parquet(folder))


def lookup_current(spark: SparkSession, store: str, citation: str) -> DataFrame:
    """The published cases that hold a citation id (in any case of letters), found through
    the published index: only the parts of both tables that may hold them are read."""
    hits = read_current(spark, store, "citation_index").filter(
        (F.col("citation_id") == citation.upper()) & (F.col("citation_id") != ""))
    # As few as the cases that are returned.
    ids = [row["case_id"] for row in hits.select("case_id").collect()]
    return read_current(spark, store).filter(F.col("id").isin(ids))


def current_folder(spark: SparkSession, store: str) -> str | None:
    if not _exists(spark, f"{store}/published"):
        return None
    row = (spark.read.parquet(f"{store}/published")
           .orderBy(F.desc("file_date"), F.desc("published_at"), F.desc("folder")).select("folder").first())
    return row["folder"] if row else None


def read_current(spark: SparkSession, store: str, table: str = "cases") -> DataFrame:
    folder = current_folder(spark, store)
    if folder is None:
        raise FileNotFoundError(f"nothing published under {store}")
    return spark.read.parquet(f"{folder}/{table}")


def write_all_snapshots(snapshots: DataFrame, folder: str) -> None:
    """Every day's snapshot, partitioned by file date; rewriting a day
    replaces only that day's partition."""
    (snapshots.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_date").parquet(folder))


def write_search_documents(results: DataFrame, folder: str) -> None:
    """One JSON array of ranked results per query_id, as JSON lines.  A
    search holds at most ten results, so each document is bounded."""
    docs = (results.groupBy("query_id")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "id", "defendant", "date", "time",
                                                     "room", "readable_date", "payable")))
                 .alias("results")))
    docs.select("query_id", F.to_json("results").alias("results")).write.mode("overwrite").json(folder)

"""From landed docket files to published snapshots, each file once.

Store layout under ``store``:

* ``runs/run=R/``  ``quarantine``, ``cases`` and ``citation_index`` of the files
  that run R loaded, told apart by feed_file;
* ``loads/``       one row per loaded file (append-only), naming its run.

The files' rows enter ``loads`` last and in one write, so readers never see a
half-written snapshot, and a run that was cut short is simply done again.
Readers take the newest file's cases, whatever order the files landed in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.operators.cases import cases_from_lines
from docketflow.operators.feed import parse_feed, rejected_lines
from docketflow.operators.index import sorted_index
from docketflow.plans.outbox import _exists
from docketflow.sources.landing import read_landed
from docketflow.sources.tables import feed_file_date

LOADS = ("feed_file string, file_date date, n_lines bigint, n_rejected bigint, n_cases bigint, "
         "n_citations bigint, folder string")


def load_landed(spark: SparkSession, landing: str, store: str) -> DataFrame:
    """Load every file under ``landing`` that no earlier run has loaded;
    returns the log of all loads (see ``loads``)."""
    files = (spark.read.format("binaryFile").load(landing)
             .select("path", F.regexp_extract("path", r"[^/]+$", 0).alias("feed_file")))
    # One row per landed day.
    fresh = files.join(loads(spark, store), "feed_file", "left_anti").select("path", "feed_file").collect()
    if fresh:
        load_lines(spark, read_landed(spark, [row["path"] for row in fresh]), [row["feed_file"] for row in fresh], store)
    return loads(spark, store)


def load_lines(spark: SparkSession, lines: DataFrame, names: list[str], store: str) -> None:
    """Load the named files, all of whose lines ``lines`` holds, in one run."""
    folder = f"{store}/runs/run={uuid.uuid4().hex}"
    (rejected_lines(parse_feed(lines)).select("feed_file", "line_no", "reject_reason", "text")
     .write.parquet(f"{folder}/quarantine"))
    (cases_from_lines(lines).sortWithinPartitions("feed_file")
     .write.option("compression", "zstd").parquet(f"{folder}/cases"))
    cases = spark.read.parquet(f"{folder}/cases")
    sorted_index(cases, "feed_file").write.option("compression", "zstd").parquet(f"{folder}/citation_index")
    counts = [
        lines.groupBy("feed_file").agg(F.count(F.lit(1)).alias("n_lines")),
        spark.read.parquet(f"{folder}/quarantine").groupBy("feed_file").agg(F.count(F.lit(1)).alias("n_rejected")),
        cases.groupBy("feed_file").agg(F.count(F.lit(1)).alias("n_cases"),
                                       F.sum(F.size("citations")).alias("n_citations"))]
    log = spark.createDataFrame([(name,) for name in names], "feed_file string")
    for count in counts:
        log = log.join(count, "feed_file", "left")
    (log.fillna(0).select("feed_file", feed_file_date(F.col("feed_file")).alias("file_date"), "n_lines",
                          "n_rejected", "n_cases", "n_citations", F.lit(folder).alias("folder"))
     .coalesce(1).write.mode("append").parquet(f"{store}/loads"))


def loads(spark: SparkSession, store: str) -> DataFrame:
    """One row per loaded file with its counts, its run's folder and is_current,
    which is true for the newest file."""
    log = (spark.read.schema(LOADS).parquet(f"{store}/loads") if _exists(spark, f"{store}/loads")
           else spark.createDataFrame([], LOADS))
    newest = log.agg(F.max("file_date").alias("newest"))
    return (log.join(F.broadcast(newest))  # one row
            .withColumn("is_current", F.coalesce(F.col("file_date") == F.col("newest"), F.lit(False)))
            .drop("newest"))


def read_all(spark: SparkSession, store: str, table: str = "cases") -> DataFrame:
    """``cases`` or ``citation_index`` of every loaded file, told apart by feed_file."""
    folders = [row["folder"] for row in loads(spark, store).select("folder").distinct().collect()]
    return spark.read.parquet(*[f"{folder}/{table}" for folder in folders])


def read_latest(spark: SparkSession, store: str, table: str = "cases") -> DataFrame:
    """``cases`` or ``citation_index`` of the newest loaded file."""
    row = loads(spark, store).filter("is_current").first()
    if row is None:
        raise FileNotFoundError(f"nothing loaded under {store}")
    return (spark.read.parquet(f"{row['folder']}/{table}").filter(F.col("feed_file") == row["feed_file"])
            .drop("feed_file"))

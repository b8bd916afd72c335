"""The outbox: the record of every notice the service has written.

Each source (``reminders``, ``queued``, ``dialog``) has its own folder and a
single writer, so an append is an anti-join against that folder followed by
a Spark append.  A retried or repeated run finds its rows already present
and adds nothing.  Requests are never updated in place: a request counts as
sent when its stored flag is true or it has an outbox row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.functions.crypto import legacy_decrypt
from docketflow.functions.time import utc_date
from docketflow.operators.sweeps import new_outbox_rows
from docketflow.params import utc_date as utc_day
from docketflow.session import work_root
from docketflow.sources.work import store

OUTBOX_SCHEMA = ("source string, source_id bigint, kind string, phone string, body string, "
                 "created_at timestamp")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_outbox(spark: SparkSession, outbox_root: str, source: str | None = None) -> DataFrame:
    """The outbox (one source, or all), empty when nothing was written yet."""
    sources = [source] if source else ["reminders", "queued", "dialog"]
    frames = []
    for name in sources:
        path = f"{outbox_root}/source={name}"
        if _exists(spark, path):
            frames.append(spark.read.schema(OUTBOX_SCHEMA.replace("source string, ", ""))
                          .parquet(path).withColumn("source", F.lit(name)))
    if not frames:
        return spark.createDataFrame([], OUTBOX_SCHEMA)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.select("source", "source_id", "kind", "phone", "body", "created_at")


def export_notices(spark: SparkSession, outbox: DataFrame, as_of: dt.datetime,
                   passphrase: str) -> DataFrame:
    """The notices written on the UTC day of ``as_of``, with readable phones for
    the SMS gateway.  A phone that is missing or cannot be opened is null; its
    notice stays, for someone to follow up.  Nothing is stored."""
    return (outbox.filter(utc_date(F.col("created_at")) == F.lit(utc_day(as_of)))
            .select("source", "source_id", "kind", legacy_decrypt(F.col("phone"), passphrase, spark).alias("phone"),
                    "body"))


def append_outbox(spark: SparkSession, rows: DataFrame, outbox_root: str) -> DataFrame:
    """Append rows not yet in the outbox, per source folder; returns what was
    new.  The new rows are materialized once so the anti-join and the write
    see the same set."""
    written = []
    rows = store(rows, "notices")
    for source in [r["source"] for r in rows.select("source").distinct().collect()]:
        existing = read_outbox(spark, outbox_root, source)
        fresh = new_outbox_rows(rows.filter(F.col("source") == source), existing)
        # Materialize in the shared checkpoint folder: after the append, a
        # re-evaluated anti-join would find these rows already written.
        work_root(spark)
        staged = fresh.checkpoint(eager=True)
        staged.drop("source").write.mode("append").parquet(f"{outbox_root}/source={source}")
        written.append(staged)
    if not written:
        return spark.createDataFrame([], OUTBOX_SCHEMA)
    out = written[0]
    for frame in written[1:]:
        out = out.unionByName(frame)
    return out

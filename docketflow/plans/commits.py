"""Tables that change together.

A store holds the files of its tables and a log of commits.  Data is first
written into new folders, which no reader knows, and then one write to the log
adds them to their tables or lets them replace what the tables held.  Readers
therefore see all changes of a commit or none, and what a run leaves behind
when it stops in between is never read.  A store has one writer at a time.

``store/data/<run>/<table>``  files; ``store/commits``  the log.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketflow.plans.outbox import _exists

LOG = "version bigint, mark string, table string, folder string, replaces boolean"


def _log(spark: SparkSession, store: str) -> DataFrame:
    if not _exists(spark, f"{store}/commits"):
        return spark.createDataFrame([], LOG)
    return spark.read.schema(LOG).parquet(f"{store}/commits")


def latest_version(spark: SparkSession, store: str) -> int:
    """Number of commits so far."""
    return _log(spark, store).agg(F.max("version")).first()[0] or 0


def stage(df: DataFrame, store: str, table: str) -> tuple[str, DataFrame]:
    """Write rows for a later commit; returns their folder and the written rows."""
    folder = f"{store}/data/{uuid.uuid4().hex}/{table}"
    df.write.parquet(folder)
    return folder, df.sparkSession.read.schema(df.schema).parquet(folder)


def commit(spark: SparkSession, store: str, added: dict[str, str] | None = None,
           replaced: dict[str, str] | None = None, mark: str | None = None) -> None:
    """Put staged folders into service, by table, all at once.  ``mark`` names the
    commit for ``is_committed``."""
    version = latest_version(spark, store) + 1
    rows = [(version, mark, table, folder, replaces) for changes, replaces in ((added, False), (replaced, True))
            for table, folder in (changes or {}).items()]
    spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(f"{store}/commits")


def is_committed(spark: SparkSession, store: str, mark: str) -> bool:
    return not _log(spark, store).filter(F.col("mark") == mark).isEmpty()


def consume(batch: DataFrame) -> None:
    """Run a streaming batch that needs no further work: the state of its query, such
    as the ids seen so far, only moves on if the batch is read."""
    batch.write.format("noop").mode("append").save()


def has_other_marks(spark: SparkSession, store: str, prefix: str) -> bool:
    """Whether any commit's mark does not begin with ``prefix``."""
    return not _log(spark, store).filter(~F.coalesce(F.startswith("mark", F.lit(prefix)), F.lit(False))).isEmpty()


def read_table(spark: SparkSession, store: str, table: str, schema: str | StructType) -> DataFrame:
    """The table as of the latest commit; empty if none wrote it."""
    # One small row per commit of this table.
    rows = _log(spark, store).filter(F.col("table") == table).orderBy("version").collect()
    first = max((n for n, row in enumerate(rows) if row["replaces"]), default=0)
    folders = [row["folder"] for row in rows[first:]]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

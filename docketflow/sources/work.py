"""Intermediate tables in the session's shared work folder.

Writing a table and reading it back cuts lineage like ``checkpoint()`` does:
a lost executor costs a reread, not a recomputation.  Unlike a checkpoint the
rows are computed once and stored by column, so later steps read only the
columns they use.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from docketflow.session import work_root


def store(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` into a new folder of the shared work folder and read it back."""
    spark = df.sparkSession
    folder = f"{work_root(spark)}/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)

"""Positions of rows in a total order, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketflow.sources.work import store


def ranked(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with ``rank``: 0, 1, ... in ascending order of the given columns,
    nulls first; rows equal in all of them come in any order.

    Rows are range-partitioned and sorted, and each partition's positions are
    shifted by the sizes of those before it: one row per partition.
    """
    sorted_rows = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("at", F.monotonically_increasing_id()))
    # The high bits of the id number the partition, the low 33 the rows in it.
    placed = store(sorted_rows.withColumns({"part": F.shiftright("at", 33),
                                            "at": F.col("at").bitwiseAND(F.lit((1 << 33) - 1))}), "ranked")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").count().select(
        "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return placed.join(parts, "part").withColumn("rank", F.col("before") + F.col("at")).drop("part", "at", "before")

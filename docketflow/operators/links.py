"""Groups of cases linked through shared citation ids.

Two cases are linked when they hold a common kept citation id; groups are
the connected components.  Only ids held by two or more cases can link
anything, and each such id links its cases to the smallest of them, so an id
shared by many cases adds one edge per case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.operators.components import connected_components
from docketflow.operators.index import citation_index
from docketflow.sources.work import store


def linked_groups(cases: DataFrame) -> DataFrame:
    """case_id, group_id (smallest case id), group_size, n_shared_ids for
    every case in a group of two or more."""
    held = store(citation_index(cases).filter(F.col("n_cases") >= 2)
                 .select("case_id", "citation_id"), "shared-ids")
    first = held.groupBy("citation_id").agg(F.min("case_id").alias("first_case"))
    edges = held.join(first, "citation_id").select(F.col("case_id").alias("a"),
                                                   F.col("first_case").alias("b"))
    groups = store(connected_components(edges), "groups")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    # All cases of an id are in one group, so its smallest case stands for it.
    shared = (first.join(groups, F.col("first_case") == F.col("node"))
              .groupBy("component").agg(F.count(F.lit(1)).alias("n_shared_ids")))
    return (groups.join(sizes, "component").join(shared, "component")
            .select(F.col("node").alias("case_id"), F.col("component").alias("group_id"),
                    "group_size", "n_shared_ids"))

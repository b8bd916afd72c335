"""Approximate monitoring counts: sketches that stay cheap over full history.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) at a 1%
relative standard deviation; quantiles use Greenwald-Khanna
(``percentile_approx``) at accuracy 10,000, a rank error of 0.01%.  Both
merge partial sketches map-side, so hot days or files do not concentrate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.functions.time import utc_date
from docketflow.operators.feed import docket

RSD = 0.01
ACCURACY = 10_000


def senders_daily(messages: DataFrame) -> DataFrame:
    # One row per message first: an exact and a sketched distinct count in one
    # aggregation would carry a sketch for every message.
    return (messages.groupBy(utc_date(F.col("ts")).alias("day"), "msg_id").agg(F.min("phone").alias("phone"))
            .groupBy("day").agg(F.approx_count_distinct("phone", RSD).alias("n_senders"),
                                F.count("msg_id").alias("n_messages")))


def citations_per_file(lines: DataFrame) -> DataFrame:
    return (docket(lines).groupBy("feed_file")
            .agg(F.approx_count_distinct("citation_id", RSD).alias("n_citation_ids"),
                 F.approx_count_distinct("defendant", RSD).alias("n_defendants"),
                 F.count(F.lit(1)).alias("n_lines")))


def wait_quantiles(watches: DataFrame, as_of_col) -> DataFrame:
    """Per status: n and approximate 50th/90th/99th percentile wait in hours."""
    hours = (F.unix_micros(as_of_col) - F.unix_micros(F.col("created_at"))) / F.lit(3_600_000_000)
    q = F.percentile_approx(hours, [0.5, 0.9, 0.99], ACCURACY)
    return (watches.filter(F.col("created_at").isNotNull())
            .groupBy("status").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("status", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))

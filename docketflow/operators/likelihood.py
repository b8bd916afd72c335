"""How likely an open watch is to be found before it expires.

Learned from history: every past watch whose whole waiting window lies
inside the landed files has a known outcome, the day its id first became a
kept citation (or never).  For a watch that has already waited ``w`` days
without a match, the estimate is

    P(found on a day in (w, MAX_WAIT] | not found by day w)

counted among past watches with the same id shape (letters kept, digits as
9, so ``Z1234567`` has shape ``Z9999999``) and shrunk toward the rate over
all shapes with a pseudo-count of ``PRIOR_WEIGHT``.  Everything is grouped
counts: per (shape, day of first appearance), expanded over the waits they
inform, so the model costs a few aggregations whatever the history size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow.functions.time import utc_date

MAX_WAIT = 16
PRIOR_WEIGHT = 10.0
NEVER = MAX_WAIT + 1


def id_shape(citation_id: Column) -> Column:
    return F.regexp_replace(F.upper(citation_id), "[0-9]", "9")


def outcomes(watches: DataFrame, snapshots: DataFrame, last_file_date) -> DataFrame:
    """Past watches with a complete window: shape and first_day (the delay in
    days to the first file holding the id, NEVER when not within MAX_WAIT).
    Watches whose id was already on file before they began are left out."""
    first_seen = (snapshots.select("file_date",
                                   F.explode(F.array_distinct("citations.id")).alias("_cid"))
                  .groupBy("_cid").agg(F.min("file_date").alias("first_file_date")))
    start = utc_date(F.col("created_at"))
    delay = F.datediff(F.col("first_file_date"), start)
    return (watches.filter(F.col("created_at").isNotNull())
            .filter(F.date_add(start, MAX_WAIT) <= F.lit(last_file_date))
            .join(first_seen, F.upper(F.col("citation_id")) == F.col("_cid"), "left")
            .withColumn("delay", delay)
            .filter(F.col("delay").isNull() | (F.col("delay") >= 0))
            .select("queued_id", id_shape(F.col("citation_id")).alias("shape"),
                    F.when(F.col("delay") <= MAX_WAIT, F.col("delay")).otherwise(F.lit(NEVER))
                    .alias("first_day")))


def fit(history: DataFrame) -> DataFrame:
    """Rates per (shape, waited): p_found, n_similar (past watches still
    unmatched after that wait)."""
    counts = history.groupBy("shape", "first_day").agg(F.count(F.lit(1)).alias("c"))
    # A watch first found on day d informs every wait w < d.
    spread = counts.filter("first_day > 0").select("shape", "first_day", "c", F.explode(F.sequence(
        F.lit(0), F.least(F.col("first_day") - 1, F.lit(MAX_WAIT)))).alias("waited"))
    found = F.when(F.col("first_day") <= MAX_WAIT, F.col("c")).otherwise(F.lit(0))
    per_shape = (spread.groupBy("shape", "waited")
                 .agg(F.sum(found).alias("hits"), F.sum("c").alias("n_similar")))
    overall = (per_shape.groupBy("waited")
               .agg((F.sum("hits") / F.sum("n_similar")).alias("base_rate")))
    return (per_shape.join(F.broadcast(overall), "waited")
            .select("shape", "waited", "n_similar",
                    ((F.col("hits") + F.lit(PRIOR_WEIGHT) * F.col("base_rate"))
                     / (F.col("n_similar") + F.lit(PRIOR_WEIGHT))).alias("p_found"),
                    "base_rate"))


def score(open_watches: DataFrame, rates: DataFrame) -> DataFrame:
    """Open watches (with days_waiting) scored by their shape's rate; shapes
    never seen fall back to the overall rate for that wait."""
    base = rates.select("waited", "base_rate").distinct()
    waited = F.least(F.greatest(F.coalesce(F.col("days_waiting"), F.lit(0)), F.lit(0)),
                     F.lit(MAX_WAIT))
    scored = (open_watches.withColumn("shape", id_shape(F.col("citation_id")))
              .withColumn("waited", waited)
              .join(rates.drop("base_rate"), ["shape", "waited"], "left")
              .join(F.broadcast(base), "waited", "left"))
    return scored.select("queued_id", "citation_id", "days_waiting", "shape",
                         F.coalesce("p_found", "base_rate", F.lit(0.0)).alias("p_found"),
                         F.coalesce("n_similar", F.lit(0).cast("bigint")).alias("n_similar"))

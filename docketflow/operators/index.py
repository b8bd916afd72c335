"""The citation lookup table and the joins that use it.

A transactional store would keep an inverted index over citation ids and
run one lookup per request.  Here the index is a table with one row per
(citation id, case), and every lookup is an equi-join against it, so a
whole table of requests resolves in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketflow.operators import feed as feed_sql
from docketflow.operators.cases import payable


def _held(cases: DataFrame, *columns: str) -> DataFrame:
    """One row per case and distinct id among its kept citations: citation_id, the
    case's payable flag and the named columns.  The flag is set before the ids are
    listed, so no id's row carries the case's citations, of which a fleet owner's case
    has as many as it has ids."""
    flagged = cases.select(*columns, "citations", payable(F.col("citations")).alias("payable"))
    return flagged.select(*columns, "payable", F.explode(F.array_distinct("citations.id")).alias("citation_id"))


def citation_index(cases: DataFrame, *per: str) -> DataFrame:
    """One row per distinct (kept citation id, case): citation_id, case_id,
    first_line_no, n_cases (cases holding that id).  Columns named in ``per``,
    such as feed_file, keep the indexes of several snapshots apart."""
    pairs = (cases.select(*per, F.explode(F.array_distinct(F.col("citations.id"))).alias("citation_id"),
                          F.col("id").alias("case_id"), "first_line_no"))
    counts = pairs.groupBy(*per, "citation_id").agg(F.count(F.lit(1)).alias("n_cases"))
    return pairs.join(counts, [*per, "citation_id"])


def sorted_index(cases: DataFrame, *per: str) -> DataFrame:
    """``citation_index`` in the order in which it is stored, by citation id and case.
    The cases of an id are counted where its range puts them, so rows move only once,
    with the case ids, which are hexadecimal, in binary."""
    keys = [*per, "citation_id"]
    pairs = (cases.select(*per, F.unhex("id").alias("case"), "first_line_no",
                          F.explode(F.array_distinct(F.col("citations.id"))).alias("citation_id"))
             .filter("citation_id IS NOT NULL").repartitionByRange(*keys))
    held = (Window.partitionBy(*keys).orderBy("case")
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (pairs.withColumn("n_cases", F.count(F.lit(1)).over(held)).sortWithinPartitions(*keys, "case")
            .select(*keys, F.lower(F.hex("case")).alias("case_id"), "first_line_no", "n_cases"))


def citation_stats(cases: DataFrame, *per: str) -> DataFrame:
    """Per kept citation id: n_matches (distinct cases) and the first case
    (lowest first_line_no) with its payable flag.  Built with one partially
    aggregated shuffle, so a hot id costs one row per map task.  ``per`` is as in
    ``citation_index``."""
    pairs = _held(cases, *per, "id", "first_line_no").withColumnRenamed("id", "case_id")
    first = F.min_by(F.struct("case_id", "payable", "first_line_no"),
                     F.struct("first_line_no", "case_id"))
    return (pairs.groupBy(*per, "citation_id")
            .agg(F.count(F.lit(1)).alias("n_matches"), first.alias("first"))
            .select(*per, "citation_id", "n_matches", F.col("first.case_id").alias("first_case_id"),
                    F.col("first.payable").alias("first_payable"),
                    F.col("first.first_line_no").alias("first_case_line_no")))


def lookup_cases(cases: DataFrame, citation: str) -> DataFrame:
    """Cases whose kept citations include the upper-cased id exactly, each once."""
    wanted = F.upper(F.lit(citation))
    return cases.filter((F.lit(citation) != "") & F.array_contains(F.col("citations.id"), wanted))


def lookup_batch(cases: DataFrame, texts: DataFrame, column: str) -> DataFrame:
    """``lookup_cases`` for a whole column of ids: one row per distinct
    upper-cased id and case that holds it.  Null and empty texts find nothing."""
    wanted = texts.select(F.upper(column).alias("citation_id")).filter("citation_id <> ''").distinct()
    held = _held(cases, "id", "defendant", "date", "time", "room", "first_line_no")
    return held.join(wanted, "citation_id").select(
        "citation_id", "id", "defendant", "date", "time", "room", "payable", "first_line_no")


def resolve_citations(requests: DataFrame, stats: DataFrame, column: str = "citation_id") -> DataFrame:
    """Add n_matches (0 when none) and first_case_id to each request.

    The request's id is upper-cased, not trimmed, and compared exactly.
    """
    key = F.upper(F.col(column))
    joined = requests.join(stats.withColumnRenamed("citation_id", "_cid"),
                           key == F.col("_cid"), "left")
    return (joined.drop("_cid", "first_payable", "first_case_line_no")
            .withColumn("n_matches", F.coalesce(F.col("n_matches"), F.lit(0).cast("bigint"))))


# DuckDB statements for testing (see feed.DOCKET_SQL for the shared CTEs).
_INDEX_CTE = """,
idx AS (
  SELECT DISTINCT c.id AS case_id, c.first_line_no, u.cit.id AS citation_id
  FROM file_cases c, LATERAL (SELECT unnest(c.citations) AS cit) u)
"""

CITATION_INDEX_SQL = feed_sql.docket_sql() + _INDEX_CTE + """
SELECT citation_id, case_id, first_line_no,
       count(*) OVER (PARTITION BY citation_id) AS n_cases
FROM idx"""

CITATION_LOOKUP_SQL = feed_sql.docket_sql() + """,
wanted AS (SELECT upper(lower(arg_min(citations[1].id, first_line_no))) AS cid FROM file_cases)
SELECT id, defendant, date, time, room,
       len(list_filter(citations, lambda c: c.payable IS DISTINCT FROM '1')) = 0 AS payable,
       first_line_no
FROM file_cases, wanted
WHERE wanted.cid <> '' AND list_contains(list_transform(citations, lambda c: c.id), wanted.cid)"""

CITATION_LOOKUP_BATCH_SQL = feed_sql.docket_sql() + _INDEX_CTE + """
SELECT i.citation_id, c.id, c.defendant, c.date, c.time, c.room,
       len(list_filter(c.citations, lambda x: x.payable IS DISTINCT FROM '1')) = 0 AS payable,
       c.first_line_no
FROM idx i JOIN file_cases c ON i.case_id = c.id
WHERE i.citation_id IN (SELECT upper(body) FROM messages WHERE body <> '')"""

CITATION_RESOLUTION_SQL = feed_sql.docket_sql() + _INDEX_CTE + """
SELECT q.queued_id, count(i.case_id) AS n_matches,
       arg_min(i.case_id, i.first_line_no) AS first_case_id
FROM queued q LEFT JOIN idx i ON upper(q.citation_id) = i.citation_id
GROUP BY q.queued_id"""

"""Calendar rollups over a case snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketflow.operators import feed as feed_sql
from docketflow.operators.cases import payable
from docketflow.operators.index import citation_index


def _paid(c):
    return c["payable"].eqNullSafe(F.lit("1"))


def courtroom_load(cases: DataFrame) -> DataFrame:
    return (cases.groupBy("date", "room")
            .agg(F.count(F.lit(1)).alias("n_cases"),
                 F.sum(F.size("citations")).cast("bigint").alias("n_citations"),
                 F.count(F.when(payable(F.col("citations")), 1)).alias("n_payable"),
                 F.countDistinct("time").alias("n_times")))


def top_defendants(cases: DataFrame, k: int = 20) -> DataFrame:
    """The k defendants with most kept citations (ties by name), ranked."""
    per = (cases.groupBy("defendant")
           .agg(F.count(F.lit(1)).alias("n_cases"),
                F.sum(F.size("citations")).cast("bigint").alias("n_citations"),
                F.sum(F.size(F.filter("citations", _paid))).cast("bigint")
                .alias("n_payable_citations")))
    top = per.orderBy(F.desc("n_citations"), F.asc("defendant")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_citations"), F.asc("defendant")))
    return top.select(rank.cast("int").alias("rank"), "defendant", "n_cases", "n_citations",
                      "n_payable_citations")


def violation_frequency(cases: DataFrame) -> DataFrame:
    cits = cases.select(F.col("id").alias("case_id"), F.explode("citations").alias("c"))
    return (cits.groupBy(F.col("c.violation").alias("violation"),
                         F.col("c.description").alias("description"))
            .agg(F.count(F.lit(1)).alias("n_citations"),
                 F.countDistinct("case_id").alias("n_cases"),
                 F.avg(_paid(F.col("c")).cast("double")).alias("payable_share")))


def ambiguous_ids(cases: DataFrame) -> DataFrame:
    """Kept citation ids held by two or more cases, cases ordered by first line."""
    return (citation_index(cases).filter(F.col("n_cases") >= 2)
            .groupBy("citation_id")
            .agg(F.count(F.lit(1)).alias("n_cases"),
                 F.array_sort(F.collect_list(F.struct("first_line_no", "case_id"))).alias("o"))
            .select("citation_id", "n_cases",
                    F.transform("o", lambda x: x["case_id"]).alias("case_ids"),
                    F.col("o")[0]["case_id"].alias("first_case_id")))


# DuckDB statements for testing (see feed.DOCKET_SQL for the shared CTEs).
_PAYABLE = "len(list_filter(citations, lambda c: c.payable IS DISTINCT FROM '1')) = 0"

COURTROOM_DAILY_LOAD_SQL = feed_sql.docket_sql() + """
SELECT date, room, count(*) AS n_cases, sum(len(citations)) AS n_citations,
       count(*) FILTER (WHERE """ + _PAYABLE + """) AS n_payable, count(DISTINCT time) AS n_times
FROM file_cases GROUP BY date, room"""

DEFENDANT_CASE_COUNTS_SQL = feed_sql.docket_sql() + """,
per AS (
  SELECT defendant, count(*) AS n_cases, sum(len(citations)) AS n_citations,
         sum(len(list_filter(citations, lambda c: c.payable = '1'))) AS n_payable_citations
  FROM file_cases GROUP BY defendant),
ranked AS (SELECT *, row_number() OVER (ORDER BY n_citations DESC, defendant) AS rank FROM per)
SELECT CAST(rank AS INTEGER) AS rank, defendant, n_cases, n_citations, n_payable_citations
FROM ranked WHERE rank <= 20"""

VIOLATION_FREQUENCY_SQL = feed_sql.docket_sql() + """,
cits AS (SELECT c.id, u.cit FROM file_cases c, LATERAL (SELECT unnest(c.citations) AS cit) u)
SELECT cit.violation AS violation, cit.description AS description, count(*) AS n_citations,
       count(DISTINCT id) AS n_cases,
       avg(CASE WHEN cit.payable = '1' THEN 1.0 ELSE 0.0 END) AS payable_share
FROM cits GROUP BY cit.violation, cit.description"""

AMBIGUOUS_CITATION_IDS_SQL = feed_sql.docket_sql() + """,
idx AS (
  SELECT DISTINCT c.id AS case_id, c.first_line_no, u.cit.id AS citation_id
  FROM file_cases c, LATERAL (SELECT unnest(c.citations) AS cit) u)
SELECT citation_id, count(*) AS n_cases, list(case_id ORDER BY first_line_no) AS case_ids,
       arg_min(case_id, first_line_no) AS first_case_id
FROM idx GROUP BY citation_id HAVING count(*) >= 2"""

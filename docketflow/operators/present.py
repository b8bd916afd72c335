"""Display columns, JSON documents and message rendering over case rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow.functions import json as json_fn
from docketflow.operators import feed as feed_sql
from docketflow.functions.text import display_name, readable_date


def display_names(cases: DataFrame) -> DataFrame:
    return cases.select("id", "defendant", display_name(F.col("defendant")).alias("display_name"))


def readable_dates(cases: DataFrame) -> DataFrame:
    return cases.select("id", "date", readable_date(F.col("date")).alias("readable_date"))


def cases_json(cases: DataFrame) -> DataFrame:
    """One JSON document per case: id, json."""
    return cases.select("id", json_fn.case_json(F.col("id"), F.col("defendant"), F.col("date"),
                                                F.col("time"), F.col("room"),
                                                F.col("citations")).alias("json"))


def write_cases_json(cases: DataFrame, path: str) -> None:
    """JSON lines files, one document per line, in a folder."""
    cases_json(cases).select("json").write.mode("overwrite").text(path)


def read_cases_json(docs: DataFrame, column: str = "value") -> DataFrame:
    """Documents back to the nested case columns; no document is dropped."""
    parsed = json_fn.parse_case_json(F.col(column))
    return docs.select(parsed.alias("c")).select(
        F.col("c.id").alias("id"), F.col("c.defendant").alias("defendant"),
        F.try_to_date(F.col("c.date"), "yyyy-MM-dd").alias("date"),
        F.col("c.time").alias("time"), F.col("c.room").alias("room"),
        F.col("c.citations").alias("citations"))


def render(template: Column, fields: dict[str, Column]) -> Column:
    """Fill the placeholders ``{name}`` of a template in one pass, so that
    braces inside a value stay as they are.  Unknown placeholders stay too."""
    def fill(part: Column, place: Column) -> Column:
        # Each part but the first stood behind an opening brace.
        out = F.when(place == 0, part)
        for name, value in fields.items():
            out = out.when(F.startswith(part, F.lit(name + "}")), F.concat(
                F.coalesce(value, F.lit("")), F.substring(part, len(name) + 2, 1 << 30)))
        return out.otherwise(F.concat(F.lit("{"), part))
    return F.array_join(F.transform(F.split(template, r"\{"), fill), "")


# DuckDB statements for testing (see feed.DOCKET_SQL for the shared CTEs).
READABLE_HEARING_DATES_SQL = feed_sql.docket_sql() + """
SELECT id, date, strftime(date, '%A, %b ') || CAST(day(date) AS VARCHAR) ||
  CASE WHEN day(date) IN (1, 21, 31) THEN 'st' WHEN day(date) IN (2, 22) THEN 'nd'
       WHEN day(date) IN (3, 23) THEN 'rd' ELSE 'th' END AS readable_date
FROM file_cases"""

CASE_JSON_IMPORT_SQL = feed_sql.docket_sql() + """
SELECT id, defendant, date, time, room, citations FROM file_cases"""

CITATION_IDS_FROM_JSON_SQL = """
SELECT reminder_id,
  CASE WHEN json_array_length(json_extract(try_cast(original_case AS JSON), '$.citations')) > 0
       THEN list_transform(
              CAST(json_extract(try_cast(original_case AS JSON), '$.citations') AS JSON[]),
              lambda e: json_extract_string(e, '$.id'))
  END AS citation_ids
FROM reminders"""

"""Feed quality reports: what the daily files look like before consolidation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.functions.text import normal_name
from docketflow.operators import feed as feed_sql
from docketflow.operators.feed import docket, parse_feed, strip_cr, validate_feed
from docketflow.operators.feed import case_id as case_id_of


def file_quality(lines: DataFrame) -> DataFrame:
    """Per feed_file: lines, blank lines, rejects by reason, exact repeats and
    distinct cases among valid lines."""
    text = lines.select("feed_file", strip_cr(F.col("line")).alias("text"))
    totals = text.groupBy("feed_file").agg(F.count(F.lit(1)).alias("n_lines"),
                                          F.count(F.when(F.col("text") == "", 1)).alias("n_blank"))
    repeats = (text.filter(F.col("text") != "").groupBy("feed_file", "text")
               .agg(F.count(F.lit(1)).alias("c"))
               .groupBy("feed_file").agg(F.sum(F.col("c") - 1).alias("n_repeats")))
    checked = validate_feed(parse_feed(lines))
    reason = F.col("reject_reason")
    valid_case = F.when(reason.isNull(), case_id_of(F.col("defendant"), F.col("location")))
    rejects = (checked.groupBy("feed_file")
               .agg(F.count(F.when(reason == "too_few_fields", 1)).alias("n_too_few_fields"),
                    F.count(F.when(reason == "bad_date", 1)).alias("n_bad_date"),
                    F.count(F.when(reason.isin("defendant_too_long", "time_too_long",
                                               "room_too_long"), 1)).alias("n_too_long"),
                    F.countDistinct(valid_case).alias("n_cases")))
    zero = F.lit(0).cast("bigint")
    return (totals.join(repeats, "feed_file", "left").join(rejects, "feed_file", "left")
            .select("feed_file", "n_lines", "n_blank",
                    *[F.coalesce(c, zero).alias(c) for c in
                      ["n_too_few_fields", "n_bad_date", "n_too_long", "n_repeats", "n_cases"]]))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Exact repeated non-blank lines per file, with copies and first line."""
    return (lines.select("feed_file", "line_no", strip_cr(F.col("line")).alias("text"))
            .filter(F.col("text") != "")
            .groupBy("feed_file", "text")
            .agg(F.count(F.lit(1)).alias("n_copies"), F.min("line_no").alias("first_line_no"))
            .filter(F.col("n_copies") >= 2))


def rescheduled(lines: DataFrame) -> DataFrame:
    """Cases listed under two or more dates in one file."""
    return (docket(lines).groupBy("feed_file", "case_id")
            .agg(F.min_by("date", "line_no").alias("first_date"), F.max("date").alias("latest_date"),
                 F.countDistinct("date").alias("n_dates"),
                 (F.countDistinct("room", "time") > 1).alias("room_changed"))
            .filter(F.col("n_dates") >= 2))


def key_collisions(lines: DataFrame) -> DataFrame:
    """Citation keys produced by two or more distinct (id, violation) pairs."""
    pair = F.concat(F.col("citation_id"), F.lit("|"), F.col("violation"))
    return (docket(lines).groupBy("feed_file", "citation_key")
            .agg(F.countDistinct("citation_id", "violation").alias("n_pairs"),
                 F.array_sort(F.collect_set(pair)).alias("pairs"),
                 F.count(F.lit(1)).alias("n_lines"))
            .filter(F.col("n_pairs") >= 2))


def spelling_variants(lines: DataFrame) -> DataFrame:
    """Normal name forms written two or more ways."""
    return (docket(lines).withColumn("normal_name", normal_name(F.col("defendant")))
            .groupBy("feed_file", "normal_name")
            .agg(F.array_sort(F.collect_set("defendant")).alias("variants"),
                 F.count(F.lit(1)).alias("n_lines"), F.countDistinct("case_id").alias("n_cases"))
            .filter(F.size("variants") >= 2))


# DuckDB statements for testing (see feed.DOCKET_SQL for the shared CTEs).
FEED_FILE_QUALITY_SQL = feed_sql.docket_sql(all_files=True) + """,
totals AS (SELECT feed_file, count(*) AS n_lines, count(*) FILTER (WHERE text = '') AS n_blank
           FROM src GROUP BY feed_file),
reps AS (SELECT feed_file, sum(c - 1) AS n_repeats
         FROM (SELECT feed_file, text, count(*) AS c FROM src WHERE text <> '' GROUP BY feed_file, text)
         GROUP BY feed_file),
rej AS (SELECT feed_file,
          count(*) FILTER (WHERE reject_reason = 'too_few_fields') AS n_too_few_fields,
          count(*) FILTER (WHERE reject_reason = 'bad_date') AS n_bad_date,
          count(*) FILTER (WHERE reject_reason LIKE '%too_long') AS n_too_long
        FROM checked GROUP BY feed_file),
cs AS (SELECT feed_file, count(DISTINCT case_id) AS n_cases FROM valid GROUP BY feed_file)
SELECT t.feed_file, t.n_lines, t.n_blank, coalesce(r.n_too_few_fields, 0), coalesce(r.n_bad_date, 0),
       coalesce(r.n_too_long, 0), coalesce(p.n_repeats, 0), coalesce(c.n_cases, 0)
FROM totals t LEFT JOIN reps p USING (feed_file) LEFT JOIN rej r USING (feed_file)
     LEFT JOIN cs c USING (feed_file)"""

DUPLICATE_FEED_LINES_SQL = feed_sql.docket_sql(all_files=True) + """
SELECT feed_file, text, count(*) AS n_copies, min(line_no) AS first_line_no
FROM src WHERE text <> '' GROUP BY feed_file, text HAVING count(*) >= 2"""

RESCHEDULED_CASES_SQL = feed_sql.docket_sql() + """
SELECT case_id, arg_min(date, line_no) AS first_date, max(date) AS latest_date,
       count(DISTINCT date) AS n_dates, count(DISTINCT {'r': room, 't': time}) > 1 AS room_changed
FROM valid GROUP BY case_id HAVING count(DISTINCT date) >= 2"""

CASE_KEY_COLLISIONS_SQL = feed_sql.docket_sql() + """
SELECT citation_key, count(DISTINCT {'c': citation_id, 'v': violation}) AS n_pairs,
       list_sort(list(DISTINCT citation_id || '|' || violation)) AS pairs, count(*) AS n_lines
FROM valid GROUP BY citation_key HAVING count(DISTINCT {'c': citation_id, 'v': violation}) >= 2"""

DEFENDANT_SPELLING_VARIANTS_SQL = feed_sql.docket_sql() + """,
named AS (
  SELECT *, trim(regexp_replace(regexp_replace(upper(defendant), '\\s*,\\s*', ',', 'g'),
                                '\\s+', ' ', 'g')) AS normal_name
  FROM valid)
SELECT normal_name, list_sort(list(DISTINCT defendant)) AS variants, count(*) AS n_lines,
       count(DISTINCT case_id) AS n_cases
FROM named GROUP BY normal_name HAVING count(DISTINCT defendant) >= 2"""

"""Consolidation: keyed docket lines to one nested row per case.

Per case the hearing date is the latest over all its lines, defendant, room
and time come from its first line, and the citations are the kept ones
(first line of the case, or first line of a citation key in the file) in
file order.  A partially aggregated group-by over keys and line numbers finds
the first line of every citation key; only then are the lines' other fields
moved, once, to gather each case's header and kept citations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow.operators import feed as feed_sql
from docketflow.operators.feed import CITATION_FIELDS, citation_struct, docket

CASE_COLUMNS = ["id", "defendant", "date", "time", "room", "citations", "first_line_no"]


def case_headers(keyed: DataFrame) -> DataFrame:
    """Per file and case: latest date, first-line fields, first line, line count."""
    return (firsts(keyed).filter(F.col("tag") == CASE_TAG)
            .select("feed_file", F.col("key").alias("case_id"), "date", "f.header.defendant", "f.header.room",
                    "f.header.time", F.col("f.line_no").alias("first_line_no"), "n_lines"))


CASE_TAG, KEY_TAG = 0, 1

#: Groups of cases into which ``build_cases`` deals a file; many more than tasks.
CASE_BUCKETS = 1 << 16


def firsts(keyed: DataFrame) -> DataFrame:
    """First line of every case and of every citation key, in one pass.

    Each line is emitted twice, under (CASE_TAG, case_id) and (KEY_TAG,
    citation_key), and one group-by keeps the latest date and the first
    line's number per (feed_file, tag, key).  The input is scanned once and
    combined map-side, so a hot case or key costs one row per map task.

    Nearly every line is the first of its citation key, so these rows are kept
    narrow: only a case's row has the date and the header.
    """
    header = F.struct("defendant", "room", "time")
    keys = F.array(F.struct(F.lit(CASE_TAG).alias("tag"), F.col("case_id").alias("key")),
                   F.struct(F.lit(KEY_TAG).alias("tag"), F.col("citation_key").alias("key")))
    is_case = F.col("k.tag") == CASE_TAG
    first_line = F.struct("line_no", F.when(is_case, header).alias("header"))
    return (keyed.withColumn("k", F.explode(keys))
            .select("feed_file", F.when(is_case, F.col("date")).alias("date"), first_line.alias("f"), "k")
            .groupBy("feed_file", F.col("k.tag").alias("tag"), F.col("k.key").alias("key"))
            .agg(F.max("date").alias("date"), F.min("f").alias("f"),
                 F.count(F.lit(1)).alias("n_lines")))


def build_cases(keyed: DataFrame, fields: tuple[str, ...] = CITATION_FIELDS) -> DataFrame:
    """Whole consolidation of keyed valid lines, per feed_file.

    Columns: feed_file, id, defendant, date, time, room, citations
    (array of id, violation, description, location, payable), first_line_no.
    A citation is kept when its line is the first of its case or the first of
    its citation key in the file; kept citations are listed in file order.

    The first line of every citation key is found from keys and line numbers
    alone.  These numbers then meet the lines in the bucket of the line's case, where
    lines are matched by number and grouped by case without moving again.  So each
    line's fields are shuffled once, and a key costs two narrow rows.

    ``fields`` names what the caller needs of each citation, so that no more is
    moved; with none of them there is no citations column and one shuffle.
    """
    if not fields:
        return case_headers(keyed).withColumnRenamed("case_id", "id").select(
            "feed_file", *[c for c in CASE_COLUMNS if c != "citations"])
    lines = keyed.withColumn("bucket", F.pmod(F.xxhash64("case_id"), F.lit(CASE_BUCKETS)).cast("int"))
    key_firsts = (lines.groupBy("feed_file", "citation_key").agg(F.min(F.struct("line_no", "bucket")).alias("f"))
                  .select("feed_file", "f.bucket", "f.line_no", F.lit(True).alias("new_key")))
    line = F.struct("date", "defendant", "room", "time", F.unhex("case_id").alias("case"),
                    citation_struct(fields).alias("citation"))
    marked = (lines.select("feed_file", "bucket", "line_no", line.alias("line"))
              .unionByName(key_firsts, allowMissingColumns=True)
              .repartition("feed_file", "bucket")
              .groupBy("feed_file", "bucket", "line_no")
              .agg(F.max("line").alias("line"), F.max("new_key").alias("new_key")))
    ordered = F.struct("line_no", F.col("line.citation").alias("citation"))
    first = F.struct("line_no", F.struct("line.defendant", "line.room", "line.time").alias("header"),
                     F.col("line.citation").alias("citation"))
    per_case = (marked.groupBy("feed_file", "bucket", F.col("line.case").alias("case"))
                .agg(F.max("line.date").alias("date"), F.min(first).alias("h"),
                     F.collect_list(F.when(F.col("new_key"), ordered)).alias("kept")))
    # The case's first line may also be the first of its citation key: count it once.
    header = F.struct(F.col("h.line_no").alias("line_no"), F.col("h.citation").alias("citation"))
    kept = F.array_sort(F.concat(F.array(header), F.filter("kept", lambda x: x["line_no"] != F.col("h.line_no"))))
    return per_case.select("feed_file", F.lower(F.hex("case")).alias("id"), "h.header.defendant", "date",
                           "h.header.time", "h.header.room",
                           F.transform(kept, lambda x: x["citation"]).alias("citations"),
                           F.col("h.line_no").alias("first_line_no"))


def keep_flags(keyed: DataFrame) -> DataFrame:
    """Per valid line: first_of_case, first_of_key and keep.

    A line's citation is kept when its case is new or its citation key was
    never seen earlier in the file.  Both "seen" sets are global to the file,
    so "seen" means "on an earlier line" and no sequential pass is needed.  The firsts come from one grouped minimum (see ``firsts``) joined back on the unique (feed_file, line_no), which
    is skew-free.
    """
    first = firsts(keyed).select("feed_file", "tag", F.col("f.line_no").alias("line_no"))
    flags = (first.groupBy("feed_file", "line_no")
             .agg(F.max((F.col("tag") == CASE_TAG).cast("int")).cast("boolean").alias("first_of_case"),
                  F.max((F.col("tag") == KEY_TAG).cast("int")).cast("boolean").alias("first_of_key")))
    return (keyed.join(flags, ["feed_file", "line_no"], "left")
            .withColumn("first_of_case", F.coalesce("first_of_case", F.lit(False)))
            .withColumn("first_of_key", F.coalesce("first_of_key", F.lit(False)))
            .withColumn("keep", F.col("first_of_case") | F.col("first_of_key")))


def cases_from_lines(lines: DataFrame, fields: tuple[str, ...] = CITATION_FIELDS) -> DataFrame:
    """Raw feed lines (one or many files) to case rows per feed_file; ``fields`` as
    in ``build_cases``."""
    return build_cases(docket(lines), fields)


def payable(citations: Column) -> Column:
    """True when every citation's flag is exactly '1'; an empty list is payable."""
    return F.forall(citations, lambda c: c["payable"].eqNullSafe(F.lit("1")))


def flag_payable(cases: DataFrame) -> DataFrame:
    return (cases.withColumn("n_citations", F.size("citations"))
            .withColumn("payable", payable(F.col("citations"))))


def hearing_summary(cases: DataFrame) -> DataFrame:
    """When and where each hearing is, citation count and online payability."""
    return flag_payable(cases).select("id", "defendant", "date", "time", "room",
                                      "n_citations", "payable")


# DuckDB statements of the case-level results, for testing (see feed.DOCKET_SQL).
CASE_HEADERS_SQL = feed_sql.docket_sql() + """
SELECT case_id, max(date) AS date, arg_min(defendant, line_no) AS defendant,
       arg_min(room, line_no) AS room, arg_min(time, line_no) AS time,
       min(line_no) AS first_line_no, count(*) AS n_lines
FROM valid GROUP BY case_id"""

NIGHTLY_CASE_LOAD_SQL = feed_sql.docket_sql() + """
SELECT id, defendant, date, time, room, citations, first_line_no FROM file_cases"""

CASE_PAYABLE_SQL = feed_sql.docket_sql() + """
SELECT id, CAST(len(citations) AS INTEGER) AS n_citations,
       len(list_filter(citations, lambda c: c.payable IS DISTINCT FROM '1')) = 0 AS payable
FROM file_cases"""

CASE_HEARING_SUMMARY_SQL = feed_sql.docket_sql() + """
SELECT id, defendant, date, time, room, CAST(len(citations) AS INTEGER) AS n_citations,
       len(list_filter(citations, lambda c: c.payable IS DISTINCT FROM '1')) = 0 AS payable
FROM file_cases"""

ALL_DAYS_CASE_SNAPSHOTS_SQL = feed_sql.docket_sql(all_files=True) + """
SELECT strptime(regexp_extract(feed_file, '\\.([0-9]{8})\\.csv$', 1), '%m%d%Y')::DATE AS file_date,
       id, defendant, date, time, room, CAST(len(citations) AS INTEGER) AS n_citations,
       len(list_filter(citations, lambda c: c.payable IS DISTINCT FROM '1')) = 0 AS payable,
       first_line_no
FROM file_cases"""

"""Docket feed parsing, validation and keying.

A docket line is nine ``|``-separated fields with no quoting: hearing date,
defendant, location, room, time, citation id, violation, description and
payable flag.  Date, defendant, room and time describe the case; the rest
describe one citation.  All functions keep ``feed_file`` so that one file or
the whole landing history goes through the same plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ["date", "defendant", "location", "room", "time",
          "citation_id", "violation", "description", "payable"]

# What the case table keeps of each citation.
CITATION_FIELDS = ("id", "violation", "description", "location", "payable")

# Longest value, in characters, that the case table stores for these fields.
MAX_FIELD_CHARS = 100

# Reject reasons, in the order they are tested.
REJECT_REASONS = ["too_few_fields", "bad_date", "defendant_too_long",
                  "time_too_long", "room_too_long"]


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(F.endswith(line, F.lit("\r")), F.left(line, F.length(line) - 1)).otherwise(line)


def parse_feed(lines: DataFrame) -> DataFrame:
    """Split raw lines into the nine named string fields.

    Blank lines are dropped, fields are kept exactly (empty stays empty), a
    tenth field and beyond are ignored and missing fields are null.  Adds
    ``text`` (the line without its carriage return) and ``n_fields``.

    The split line leaves a one-row generator.  The fields are then taken from
    it, and filters on them stay above the split: otherwise the optimizer
    substitutes each field with its split expression and splits every line once per
    field.
    """
    text = strip_cr(F.col("line"))
    parts = F.inline(F.array(F.struct(text.alias("text"), F.split(text, r"\|", -1).alias("parts"))))
    keep = [c for c in lines.columns if c != "line"]
    return (lines.select(*keep, parts).filter(F.col("text") != "")
            .select(*keep, "text", F.size("parts").alias("n_fields"),
                    *[F.get("parts", F.lit(i)).alias(name) for i, name in enumerate(FIELDS)]))


def is_iso_date(value: Column) -> Column:
    """True when the text is a real calendar date written exactly yyyy-MM-dd."""
    parsed = F.try_to_date(value, "yyyy-MM-dd")
    return (F.coalesce(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.lit(False))
            & (F.length(value) == 10)
            & parsed.isNotNull()
            & (F.year(parsed) >= 1))


def reject_reason(parsed: DataFrame) -> Column:
    """First failing check of a parsed line, null when the line loads."""
    def too_long(name: str) -> Column:
        return F.length(F.col(name)) > MAX_FIELD_CHARS

    return (F.when(F.col("n_fields") < len(FIELDS), F.lit("too_few_fields"))
            .when(~is_iso_date(F.col("date")), F.lit("bad_date"))
            .when(too_long("defendant"), F.lit("defendant_too_long"))
            .when(too_long("time"), F.lit("time_too_long"))
            .when(too_long("room"), F.lit("room_too_long")))


def validate_feed(parsed: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``reject_reason``; in strict mode any rejected line fails the job."""
    out = parsed.withColumn("reject_reason", reject_reason(parsed))
    if strict:
        out = out.withColumn(
            "reject_reason",
            F.when(F.col("reject_reason").isNotNull(),
                   F.raise_error(F.concat(F.lit("rejected docket line: "),
                                          F.col("reject_reason"))))
            .otherwise(F.col("reject_reason")))
    return out


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines that would break a load, with the first reason: the quarantine."""
    return (validate_feed(parsed)
            .filter(F.col("reject_reason").isNotNull()))


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Lines that load, with ``date`` as a DATE."""
    return (validate_feed(parsed)
            .filter(F.col("reject_reason").isNull())
            .drop("reject_reason")
            .withColumn("date", F.to_date(F.col("date"), "yyyy-MM-dd")))


def case_id(defendant: Column, location: Column) -> Column:
    """SHA-1 of defendant followed, with no separator, by the first six
    characters of location."""
    return F.sha1(F.concat(defendant, F.substring(location, 1, 6)).cast("binary"))


def citation_key(citation_id: Column, violation: Column) -> Column:
    """Citation id followed by violation, no separator (so pairs can collide)."""
    return F.concat(citation_id, violation)


def key_docket(valid: DataFrame) -> DataFrame:
    """Add ``case_id`` and ``citation_key`` to valid lines."""
    return (valid
            .withColumn("case_id", case_id(F.col("defendant"), F.col("location")))
            .withColumn("citation_key", citation_key(F.col("citation_id"), F.col("violation"))))


def docket(lines: DataFrame) -> DataFrame:
    """Raw lines to keyed valid lines, the input of consolidation."""
    return key_docket(valid_lines(parse_feed(lines)))


def citation_struct(fields: tuple[str, ...] = CITATION_FIELDS) -> Column:
    """A line's citation as the case table nests it, or only some of its fields."""
    return F.struct(*[F.col("citation_id").alias("id") if name == "id" else F.col(name) for name in fields])


# DuckDB statement of the parse, validation, key and keep rules over the
# ``feed_lines`` table, used by the tests as an independent check.  It reads
# the newest landed file; ``{file_filter}`` may widen it to every file.
NEWEST_FILE_FILTER = (
    "strptime(regexp_extract(feed_file, '\\.([0-9]{8})\\.csv$', 1), '%m%d%Y')::DATE = "
    "(SELECT max(strptime(regexp_extract(feed_file, '\\.([0-9]{8})\\.csv$', 1), '%m%d%Y')::DATE) "
    "FROM feed_lines)")

DOCKET_SQL = """
WITH src AS (
  SELECT feed_file, line_no, regexp_replace(line, '\\r$', '') AS text
  FROM feed_lines WHERE {file_filter}),
parsed AS (
  SELECT feed_file, line_no, text, string_split(text, '|') AS parts FROM src WHERE text <> ''),
fields AS (
  SELECT feed_file, line_no, text, CAST(len(parts) AS INTEGER) AS n_fields,
         parts[1] AS date, parts[2] AS defendant, parts[3] AS location, parts[4] AS room,
         parts[5] AS time, parts[6] AS citation_id, parts[7] AS violation,
         parts[8] AS description, parts[9] AS payable
  FROM parsed),
checked AS (
  SELECT *, CASE
    WHEN n_fields < 9 THEN 'too_few_fields'
    WHEN NOT (regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
              AND substr(date, 1, 4) <> '0000') THEN 'bad_date'
    WHEN length(defendant) > 100 THEN 'defendant_too_long'
    WHEN length(time) > 100 THEN 'time_too_long'
    WHEN length(room) > 100 THEN 'room_too_long'
  END AS reject_reason
  FROM fields),
valid AS (
  SELECT feed_file, line_no, text, CAST(date AS DATE) AS date, defendant, location, room, time,
         citation_id, violation, description, payable,
         sha1(defendant || substring(location, 1, 6)) AS case_id,
         citation_id || violation AS citation_key
  FROM checked WHERE reject_reason IS NULL),
flags AS (
  SELECT *,
    row_number() OVER (PARTITION BY feed_file, case_id ORDER BY line_no) = 1 AS first_of_case,
    row_number() OVER (PARTITION BY feed_file, citation_key ORDER BY line_no) = 1 AS first_of_key
  FROM valid),
file_cases AS (
  SELECT feed_file, case_id AS id, arg_min(defendant, line_no) AS defendant, max(date) AS date,
         arg_min(time, line_no) AS time, arg_min(room, line_no) AS room,
         list({{'id': citation_id, 'violation': violation, 'description': description,
                'location': location, 'payable': payable}} ORDER BY line_no)
           FILTER (WHERE first_of_case OR first_of_key) AS citations,
         min(line_no) AS first_line_no
  FROM flags GROUP BY feed_file, case_id)
"""


def docket_sql(all_files: bool = False) -> str:
    return DOCKET_SQL.format(file_filter="TRUE" if all_files else NEWEST_FILE_FILTER)


FEED_FILE_PARSE_SQL = docket_sql() + """
SELECT line_no, n_fields, date, defendant, location, room, time, citation_id, violation,
       description, payable FROM fields"""

FEED_LINE_VALIDATION_SQL = docket_sql() + """
SELECT line_no, reject_reason, text FROM checked WHERE reject_reason IS NOT NULL"""

DOCKET_CASE_KEYS_SQL = docket_sql() + "SELECT line_no, case_id, citation_key FROM valid"

CITATION_KEEP_FLAGS_SQL = docket_sql() + """
SELECT line_no, first_of_case, first_of_key, first_of_case OR first_of_key AS keep FROM flags"""

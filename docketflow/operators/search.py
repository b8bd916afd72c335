"""Case search by partial defendant name or exact citation id.

A search string is upper-cased and split on single spaces, keeping empty
tokens.  A case matches when its defendant contains the first token and,
if present, the second (``%`` any run, ``_`` any one character, everything
else literal), or when the first token equals one of its kept citation ids.

The batch form never pairs every search with every case.  Searches are first
reduced to distinct (t0, t1) patterns, so a popular fragment is matched once.
The citation arm is an equi-join on the citation index.  The name arm draws
candidates through an n-gram equi-join (the names holding the pattern's
rarest literal n-gram) and then checks the exact LIKE on candidates only.
Patterns with no literal character at all constrain only the name length
and join on it.

Searches, names and their n-grams all grow with the service, so these joins sort and
merge.  Parquet files are small for the rows that they hold, more so once names are
split into n-grams: left to choose, Spark may send such a side through its driver.

Only the first ten cases in file order are shown, so the batch form looks at
cases in growing slices of the file, and a pattern leaves with its tenth match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketflow.functions.text import readable_date
from docketflow.operators.cases import payable
from docketflow.operators import feed as feed_sql
from docketflow.operators.feed import MAX_FIELD_CHARS
from docketflow.sources.work import store

RESULT_LIMIT = 10
GRAM = 5
#: Cases in the first slice of a batch search, and how much larger each later slice is.
FIRST_SLICE = 256
SLICE_GROWTH = 64


def search_terms(q: Column) -> tuple[Column, Column]:
    """First and second token of the upper-cased query; a missing second
    token is the empty string, which every name contains."""
    parts = F.split(F.upper(q), " ", -1)
    return F.get(parts, 0), F.coalesce(F.get(parts, 1), F.lit(""))


def like_contains(name: Column, token: Column) -> Column:
    """``name LIKE '%token%'`` with backslash taken literally."""
    escaped = F.regexp_replace(token, r"\\", r"\\\\")
    return F.like(name, F.concat(F.lit("%"), escaped, F.lit("%")))


def name_matches(name: Column, t0: Column, t1: Column) -> Column:
    return like_contains(name, t0) & like_contains(name, t1)


def _grams(text: Column, n: Column | int) -> Column:
    """Distinct substrings of length n of text (empty when shorter)."""
    n = F.lit(n) if isinstance(n, int) else n
    length = F.length(text)
    return F.when((n > 0) & (length >= n), F.array_distinct(
        F.transform(F.sequence(F.lit(1), length - n + 1), lambda i: F.substring(text, i, n)))
    ).otherwise(F.array().cast("array<string>"))


def _underscores(token: Column) -> Column:
    return F.length(token) - F.length(F.regexp_replace(token, "_", ""))


def queries_to_patterns(searches: DataFrame) -> DataFrame:
    """Searches with a non-empty q and their (t0, t1) pattern."""
    t0, t1 = search_terms(F.col("q"))
    return (searches.filter(F.col("q").isNotNull() & (F.col("q") != ""))
            .withColumn("t0", t0).withColumn("t1", t1))


def _pattern_grams(patterns: DataFrame) -> DataFrame:
    """Per pattern: gram size n (``GRAM``, or shorter when no literal run is that
    long, 0 when there is no literal character) and its literal grams."""
    segments = F.concat(F.split(F.col("t0"), "[%_]", -1), F.split(F.col("t1"), "[%_]", -1))
    longest = F.array_max(F.transform(segments, lambda s: F.length(s)))
    n = F.least(F.lit(GRAM), longest)
    grams = F.array_distinct(F.flatten(F.transform(segments, lambda s: _grams(s, F.col("n")))))
    return patterns.withColumn("n", n).withColumn("grams", grams)


def name_gram_index(cases: DataFrame) -> DataFrame:
    """(n, gram, defendant) for n = 1..``GRAM`` over the distinct defendant names."""
    names = cases.select("defendant").distinct()
    return (names.select("defendant", F.explode(F.array(*[
        F.struct(F.lit(k).alias("n"), _grams(F.col("defendant"), k).alias("grams"))
        for k in range(1, GRAM + 1)])).alias("g"))
        .select("defendant", F.col("g.n").alias("n"), F.explode("g.grams").alias("gram")))


def match_patterns(patterns: DataFrame, cases: DataFrame) -> DataFrame:
    """Every (t0, t1, case) match, without a limit: t0, t1, id, first_line_no,
    by_citation."""
    pats = _pattern_grams(patterns.select("t0", "t1").distinct())
    names = cases.select("id", "defendant", "first_line_no")

    # Name arm, patterns with literal text: every match contains each of the
    # pattern's grams, so the postings of its rarest gram are a complete
    # candidate set.  A gram found in no name leaves the pattern without
    # candidates.
    postings = name_gram_index(cases)
    frequency = postings.groupBy("n", "gram").agg(F.count(F.lit(1)).alias("names"))
    rarest = (pats.filter(F.col("n") > 0)
              .select("t0", "t1", "n", F.explode("grams").alias("gram"))
              .join(frequency.hint("merge"), ["n", "gram"], "left")
              .groupBy("t0", "t1", "n")
              .agg(F.min_by(F.struct(F.coalesce("names", F.lit(0)).alias("names"), "gram"),
                            F.coalesce("names", F.lit(0))).alias("r"))
              .filter(F.col("r.names") > 0)
              .select("t0", "t1", "n", F.col("r.gram").alias("gram")))
    gram_hits = rarest.join(postings.hint("merge"), ["n", "gram"]).select("t0", "t1", "defendant")

    # Name arm, patterns of wildcards only: LIKE '%...%' then only bounds the
    # length from below by the count of '_'.  Names are at most
    # MAX_FIELD_CHARS long, so each pattern expands to a bounded length range.
    min_len = F.greatest(_underscores(F.col("t0")), _underscores(F.col("t1")))
    by_length = (pats.filter(F.col("n") <= 0)
                 .withColumn("min_len", min_len)
                 .select("t0", "t1", F.explode(F.when(
                     F.col("min_len") <= MAX_FIELD_CHARS,
                     F.sequence(F.col("min_len"), F.lit(MAX_FIELD_CHARS))))
                     .alias("name_len")))
    length_hits = (by_length.join(
        cases.select("defendant").distinct().withColumn("name_len", F.length("defendant"))
        .hint("merge"), "name_len").select("t0", "t1", "defendant"))

    name_arm = (gram_hits.unionByName(length_hits)
                .join(names.hint("merge"), "defendant")
                .filter(name_matches(F.col("defendant"), F.col("t0"), F.col("t1")))
                .select("t0", "t1", "id", "first_line_no", F.lit(False).alias("by_citation")))

    # Citation arm: t0 equals a kept citation id.
    ids = cases.select(F.explode(F.array_distinct(F.col("citations.id"))).alias("t0"),
                       "id", "first_line_no")
    cit_arm = (pats.select("t0", "t1").join(ids.hint("merge"), "t0")
               .select("t0", "t1", "id", "first_line_no", F.lit(True).alias("by_citation")))

    return (name_arm.unionByName(cit_arm)
            .groupBy("t0", "t1", "id")
            .agg(F.min("first_line_no").alias("first_line_no"),
                 F.max("by_citation").alias("by_citation")))


def limit_results(matches: DataFrame, k: int = RESULT_LIMIT, per: list[str] | None = None) -> DataFrame:
    """At most k rows, lowest first_line_no first (ties by id), ranked 1..k:
    overall, or within each group of ``per`` columns."""
    order = ["first_line_no", "id"]
    if not per:
        top = matches.orderBy(*order).limit(k)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    ranked = matches.withColumn("rank", F.row_number().over(Window.partitionBy(*per).orderBy(*order)))
    return ranked.filter(F.col("rank") <= k)


def _slices(cases: DataFrame) -> list[DataFrame]:
    """The cases in file order, in slices of about ``FIRST_SLICE`` cases and then
    ``SLICE_GROWTH`` times as many each.  Cases of one first line stay together."""
    span = cases.agg(F.min("first_line_no").alias("first"), F.max("first_line_no").alias("last"),
                     F.count(F.lit(1)).alias("n")).first()
    line, parts, size = F.col("first_line_no"), [], FIRST_SLICE
    start = span["first"]
    while size < span["n"]:
        end = span["first"] + size * (span["last"] - span["first"] + 1) // span["n"]
        parts.append(cases.filter((line >= start) & (line < end)))
        start, size = end, size * SLICE_GROWTH
    return [*parts, cases.filter(line >= start) if parts else cases]


def top_matches(patterns: DataFrame, cases: DataFrame, k: int = RESULT_LIMIT) -> DataFrame:
    """The first k matches of each (t0, t1) pattern, ranked 1..k.

    Patterns that many cases match are done after a small slice of the file; the
    larger slices only meet patterns with few matches.  ``cases`` is read once per
    slice, so it should be a stored table.
    """
    searching = store(patterns.select("t0", "t1").distinct(), "patterns")
    *early, rest = _slices(cases)
    found = None
    for part in early:
        hits = store(limit_results(match_patterns(searching, part), k, per=["t0", "t1"]).drop("rank"), "matches")
        found = hits if found is None else found.unionByName(hits)
        done = found.groupBy("t0", "t1").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= k)
        searching = store(searching.join(done.hint("merge"), ["t0", "t1"], "left_anti"), "patterns")
    last = match_patterns(searching, rest)
    return limit_results(last if found is None else found.unionByName(last), k, per=["t0", "t1"])


def display_fields(cases: DataFrame) -> DataFrame:
    return cases.select("id", "defendant", "date", "time", "room",
                        readable_date(F.col("date")).alias("readable_date"),
                        payable(F.col("citations")).alias("payable"))


def search_batch(searches: DataFrame, cases: DataFrame, k: int = RESULT_LIMIT) -> DataFrame:
    """Up to k cases per search, lowest first_line_no first, ranked 1..k."""
    queries = queries_to_patterns(searches)
    cases = store(cases, "cases")
    top = top_matches(queries, cases, k).join(display_fields(cases).hint("merge"), "id")
    return (queries.select("query_id", "t0", "t1").join(top.hint("merge"), ["t0", "t1"])
            .select("query_id", F.col("rank").cast("int"), "id", "defendant", "date", "time",
                    "room", "readable_date", "payable"))


def search_one(cases: DataFrame, q: str | None, k: int = RESULT_LIMIT) -> DataFrame:
    """A single search: a filtered scan of the cases and a top-k."""
    if not q:
        return display_fields(cases).limit(0).select(
            F.lit(0).alias("rank"), "id", "defendant", "date", "time", "room",
            "readable_date", "payable")
    t0, t1 = search_terms(F.lit(q))
    hit = (name_matches(F.col("defendant"), t0, t1)
           | F.array_contains(F.col("citations.id"), t0))
    matches = display_fields(cases.filter(hit)).join(cases.select("id", "first_line_no"), "id")
    return limit_results(matches, k).select(F.col("rank").cast("int"), "id", "defendant", "date",
                                            "time", "room", "readable_date", "payable")


def match_counts(searches: DataFrame, cases: DataFrame, k: int = RESULT_LIMIT) -> DataFrame:
    """Per non-empty search: n_matches, n_by_citation, truncated (> k)."""
    queries = queries_to_patterns(searches)
    per_pattern = (match_patterns(queries, store(cases, "cases")).groupBy("t0", "t1")
                   .agg(F.count(F.lit(1)).alias("n_matches"),
                        F.count(F.when(F.col("by_citation"), 1)).alias("n_by_citation")))
    zero = F.lit(0).cast("bigint")
    return (queries.join(per_pattern.hint("merge"), ["t0", "t1"], "left")
            .select("query_id", F.coalesce("n_matches", zero).alias("n_matches"),
                    F.coalesce("n_by_citation", zero).alias("n_by_citation"))
            .withColumn("truncated", F.col("n_matches") > k))


def zero_hits(searches: DataFrame, cases: DataFrame) -> DataFrame:
    """Distinct non-empty q that match nothing: n_requests, first_ts, last_ts."""
    per_q = (searches.filter(F.col("q").isNotNull() & (F.col("q") != ""))
             .groupBy("q").agg(F.count(F.lit(1)).alias("n_requests"),
                               F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    t0, t1 = search_terms(F.col("q"))
    per_q = per_q.withColumn("t0", t0).withColumn("t1", t1)
    matched = match_patterns(per_q, store(cases, "cases")).select("t0", "t1").distinct()
    return (per_q.join(matched.hint("merge"), ["t0", "t1"], "left_anti")
            .select("q", "n_requests", "first_ts", "last_ts"))


# DuckDB statements for testing (see feed.DOCKET_SQL for the shared CTEs).
# DuckDB's LIKE has no default escape character, so backslash is literal there.
_SEARCH_CTE = """,
sq AS (
  SELECT query_id, ts, q, string_split(upper(q), ' ') AS parts
  FROM searches WHERE q IS NOT NULL AND q <> ''),
terms AS (SELECT query_id, ts, q, parts[1] AS t0, coalesce(parts[2], '') AS t1 FROM sq),
hits AS (
  SELECT t.query_id, c.id, c.first_line_no,
         list_contains(list_transform(c.citations, lambda x: x.id), t.t0) AS by_citation
  FROM terms t JOIN file_cases c
    ON (c.defendant LIKE '%' || t.t0 || '%' AND c.defendant LIKE '%' || t.t1 || '%')
       OR list_contains(list_transform(c.citations, lambda x: x.id), t.t0))
"""

_READABLE = """strftime(c.date, '%A, %b ') || CAST(day(c.date) AS VARCHAR) ||
  CASE WHEN day(c.date) IN (1, 21, 31) THEN 'st' WHEN day(c.date) IN (2, 22) THEN 'nd'
       WHEN day(c.date) IN (3, 23) THEN 'rd' ELSE 'th' END"""

CASE_SEARCH_BATCH_SQL = feed_sql.docket_sql() + _SEARCH_CTE + """,
ranked AS (
  SELECT query_id, id, row_number() OVER (PARTITION BY query_id ORDER BY first_line_no, id) AS rank
  FROM hits)
SELECT r.query_id, CAST(r.rank AS INTEGER) AS rank, c.id, c.defendant, c.date, c.time, c.room,
       """ + _READABLE + """ AS readable_date,
       len(list_filter(c.citations, lambda x: x.payable IS DISTINCT FROM '1')) = 0 AS payable
FROM ranked r JOIN file_cases c ON r.id = c.id WHERE r.rank <= 10"""

CASE_SEARCH_SQL = feed_sql.docket_sql() + """,
terms AS (SELECT string_split(upper('kalo'), ' ') AS parts),
hits AS (
  SELECT c.* FROM file_cases c, terms
  WHERE (c.defendant LIKE '%' || parts[1] || '%' AND c.defendant LIKE '%' || coalesce(parts[2], '') || '%')
     OR list_contains(list_transform(c.citations, lambda x: x.id), parts[1])),
ranked AS (SELECT *, row_number() OVER (ORDER BY first_line_no, id) AS rank FROM hits)
SELECT CAST(rank AS INTEGER) AS rank, id, defendant, date, time, room,
       """ + _READABLE.replace("c.", "") + """ AS readable_date,
       len(list_filter(citations, lambda x: x.payable IS DISTINCT FROM '1')) = 0 AS payable
FROM ranked WHERE rank <= 10"""

SEARCH_MATCH_COUNTS_SQL = feed_sql.docket_sql() + _SEARCH_CTE + """
SELECT t.query_id, count(h.id) AS n_matches, count(h.id) FILTER (WHERE h.by_citation) AS n_by_citation,
       count(h.id) > 10 AS truncated
FROM terms t LEFT JOIN hits h ON t.query_id = h.query_id GROUP BY t.query_id"""

SEARCH_ZERO_HITS_SQL = feed_sql.docket_sql() + _SEARCH_CTE + """
SELECT q, count(*) AS n_requests, min(ts) AS first_ts, max(ts) AS last_ts
FROM terms t WHERE NOT EXISTS (SELECT 1 FROM hits h WHERE h.query_id = t.query_id)
GROUP BY q"""

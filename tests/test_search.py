"""Search and citation lookup jobs against DuckDB statements of the rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from docketflow import jobs
from docketflow.operators import index, search
from tests.conftest import assert_matches_sql, normalized_rows
from tests.golden import golden_cases

CASES = [
    ("citation_index", index.CITATION_INDEX_SQL),
    ("citation_lookup", index.CITATION_LOOKUP_SQL),
    ("citation_resolution", index.CITATION_RESOLUTION_SQL),
    ("case_search_batch", search.CASE_SEARCH_BATCH_SQL),
    ("case_search", search.CASE_SEARCH_SQL),
    ("search_match_counts", search.SEARCH_MATCH_COUNTS_SQL),
    ("search_zero_hits", search.SEARCH_ZERO_HITS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle(spark, duck, root, name, sql):
    assert_matches_sql(getattr(jobs, name)(spark, root), duck, sql)


def test_slices_give_the_same_results(spark, duck, root, monkeypatch):
    monkeypatch.setattr(search, "FIRST_SLICE", 5)
    monkeypatch.setattr(search, "SLICE_GROWTH", 4)
    assert_matches_sql(jobs.case_search_batch(spark, root), duck, search.CASE_SEARCH_BATCH_SQL)


def test_popular_patterns_stop_early(spark, monkeypatch):
    cases = spark.range(20_000).select(
        F.concat(F.lit("case"), "id").alias("id"), F.concat(F.lit("DOE, N"), "id").alias("defendant"),
        F.lit(None).cast("array<struct<id string>>").alias("citations"), (F.col("id") * 7 + 3).alias("first_line_no"))
    patterns = spark.createDataFrame([("%", ""), ("DOE", ""), ("N1999", ""), ("N19999", ""), ("ROE", "")], "t0 string, t1 string")
    want = search.limit_results(search.match_patterns(patterns, cases), per=["t0", "t1"]).collect()
    met, match = [], search.match_patterns

    def counted(*args):
        found = match(*args)
        met.append(found.groupBy("t0").count().collect())
        return found

    monkeypatch.setattr(search, "match_patterns", counted)
    got = search.top_matches(patterns, cases)
    assert normalized_rows(got.select(*want[0].__fields__).collect()) == normalized_rows(want)
    assert len(met) == 3 and {r.t0: r["count"] for r in met[0]} == {"%": 256, "DOE": 256}
    assert {r.t0 for part in met[1:] for r in part} == {"N1999", "N19999"}


@pytest.mark.parametrize("search", [search.search_batch, search.match_counts, search.zero_hits])
def test_no_growing_table_passes_through_the_driver(spark, search):
    searches = spark.createDataFrame([(1, "doe", dt.datetime(2024, 2, 1))], "query_id bigint, q string, ts timestamp")
    plan = search(searches, golden_cases(spark))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

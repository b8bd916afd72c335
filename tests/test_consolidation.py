"""Consolidation jobs against an independent DuckDB statement of the rules."""

import re

import pytest

from docketflow import jobs
from docketflow.operators import cases, feed
from tests.conftest import assert_matches_sql
from tests.golden import golden_lines

CASES = [
    ("feed_file_parse", feed.FEED_FILE_PARSE_SQL),
    ("feed_line_validation", feed.FEED_LINE_VALIDATION_SQL),
    ("docket_case_keys", feed.DOCKET_CASE_KEYS_SQL),
    ("citation_keep_flags", feed.CITATION_KEEP_FLAGS_SQL),
    ("case_headers", cases.CASE_HEADERS_SQL),
    ("nightly_case_load", cases.NIGHTLY_CASE_LOAD_SQL),
    ("case_payable", cases.CASE_PAYABLE_SQL),
    ("case_hearing_summary", cases.CASE_HEARING_SUMMARY_SQL),
    ("all_days_case_snapshots", cases.ALL_DAYS_CASE_SNAPSHOTS_SQL),
]

# What no job's plan may hold that has no use for it.
UNUSED = [
    ("reminder_sweep_backfill", "collect_list"),
    ("case_date_history_merge", "collect_list"),
    ("daily_snapshot_diff", "collect_list"),
    ("citation_arrival_delay", "description"),
    ("all_days_case_snapshots", "description"),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle(spark, duck, root, name, sql):
    assert_matches_sql(getattr(jobs, name)(spark, root), duck, sql)


@pytest.mark.parametrize("fields", [(), ("id",), ("payable",)])
def test_cases_with_some_fields_of_their_citations(spark, fields):
    whole = {r.id: r for r in cases.cases_from_lines(golden_lines(spark)).collect()}
    some = cases.cases_from_lines(golden_lines(spark), fields).collect()
    assert {r.id for r in some} == set(whole) and len(some) == len(whole)
    for row in some:
        want = whole[row.id].asDict()
        listed = [tuple(c[f] for f in fields) for c in want.pop("citations")]
        got = row.asDict()
        assert [tuple(c) for c in got.pop("citations", [])] == (listed if fields else [])
        assert got == want


@pytest.mark.parametrize("name,unused", UNUSED)
def test_jobs_move_only_what_they_use(spark, root, name, unused):
    assert unused not in getattr(jobs, name)(spark, root)._jdf.queryExecution().optimizedPlan().toString()


def test_citation_keys_are_compared_without_the_lines(spark):
    plan = cases.cases_from_lines(golden_lines(spark))._jdf.queryExecution().optimizedPlan().toString()
    by_key = [step for step in plan.splitlines() if re.search(r"Aggregate \[feed_file#\d+, citation_key#\d+\]", step)]
    assert len(by_key) == 1 and "defendant" not in by_key[0] and "description" not in by_key[0]

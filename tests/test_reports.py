"""Feed quality and calendar reports against DuckDB statements."""

import pytest

from docketflow import jobs
from docketflow.operators import calendar, quality
from tests.conftest import assert_matches_sql

CASES = [
    ("feed_file_quality", quality.FEED_FILE_QUALITY_SQL),
    ("duplicate_feed_lines", quality.DUPLICATE_FEED_LINES_SQL),
    ("rescheduled_cases", quality.RESCHEDULED_CASES_SQL),
    ("case_key_collisions", quality.CASE_KEY_COLLISIONS_SQL),
    ("defendant_spelling_variants", quality.DEFENDANT_SPELLING_VARIANTS_SQL),
    ("courtroom_daily_load", calendar.COURTROOM_DAILY_LOAD_SQL),
    ("defendant_case_counts", calendar.DEFENDANT_CASE_COUNTS_SQL),
    ("violation_frequency", calendar.VIOLATION_FREQUENCY_SQL),
    ("ambiguous_citation_ids", calendar.AMBIGUOUS_CITATION_IDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle(spark, duck, root, name, sql):
    assert_matches_sql(getattr(jobs, name)(spark, root), duck, sql)

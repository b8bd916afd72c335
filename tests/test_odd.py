"""Every job on the odd copy of the tables: nulls, repeated rows, repeated keys."""

import os

import duckdb
import pytest

from docketflow import jobs
from docketflow.operators import (audit, calendar, cases, dialog, feed, history, index, messages,
                                  present, quality, search, sweeps)
from tests.conftest import TABLES, assert_matches_sql

ORACLES = {
    "feed_file_parse": feed.FEED_FILE_PARSE_SQL,
    "feed_line_validation": feed.FEED_LINE_VALIDATION_SQL,
    "docket_case_keys": feed.DOCKET_CASE_KEYS_SQL,
    "citation_keep_flags": feed.CITATION_KEEP_FLAGS_SQL,
    "case_headers": cases.CASE_HEADERS_SQL,
    "nightly_case_load": cases.NIGHTLY_CASE_LOAD_SQL,
    "case_payable": cases.CASE_PAYABLE_SQL,
    "case_hearing_summary": cases.CASE_HEARING_SUMMARY_SQL,
    "all_days_case_snapshots": cases.ALL_DAYS_CASE_SNAPSHOTS_SQL,
    "citation_index": index.CITATION_INDEX_SQL,
    "citation_lookup": index.CITATION_LOOKUP_SQL,
    "citation_resolution": index.CITATION_RESOLUTION_SQL,
    "case_search_batch": search.CASE_SEARCH_BATCH_SQL,
    "case_search": search.CASE_SEARCH_SQL,
    "search_match_counts": search.SEARCH_MATCH_COUNTS_SQL,
    "search_zero_hits": search.SEARCH_ZERO_HITS_SQL,
    "readable_hearing_dates": present.READABLE_HEARING_DATES_SQL,
    "citation_ids_from_json": present.CITATION_IDS_FROM_JSON_SQL,
    "pending_reminders": sweeps.PENDING_REMINDERS_SQL,
    "reminders_due": sweeps.REMINDERS_DUE_SQL,
    "reminder_sweep": sweeps.REMINDER_SWEEP_SQL,
    "queue_found": sweeps.QUEUE_FOUND_SQL,
    "queue_unmatched": sweeps.QUEUE_UNMATCHED_SQL,
    "queue_sweep": sweeps.QUEUE_SWEEP_SQL,
    "queue_backlog_by_age": sweeps.QUEUE_BACKLOG_BY_AGE_SQL,
    "reminder_sweep_backfill": sweeps.REMINDER_SWEEP_BACKFILL_SQL,
    "message_classes": dialog.MESSAGE_CLASSES_SQL,
    "message_dedup": dialog.MESSAGE_DEDUP_SQL,
    "late_messages": messages.LATE_MESSAGES_SQL,
    "unknown_citation_requests": messages.UNKNOWN_CITATION_REQUESTS_SQL,
    "feed_file_quality": quality.FEED_FILE_QUALITY_SQL,
    "duplicate_feed_lines": quality.DUPLICATE_FEED_LINES_SQL,
    "rescheduled_cases": quality.RESCHEDULED_CASES_SQL,
    "case_key_collisions": quality.CASE_KEY_COLLISIONS_SQL,
    "defendant_spelling_variants": quality.DEFENDANT_SPELLING_VARIANTS_SQL,
    "courtroom_daily_load": calendar.COURTROOM_DAILY_LOAD_SQL,
    "defendant_case_counts": calendar.DEFENDANT_CASE_COUNTS_SQL,
    "violation_frequency": calendar.VIOLATION_FREQUENCY_SQL,
    "ambiguous_citation_ids": calendar.AMBIGUOUS_CITATION_IDS_SQL,
    "daily_snapshot_diff": history.DAILY_SNAPSHOT_DIFF_SQL,
    "case_date_history_merge": history.CASE_DATE_HISTORY_MERGE_SQL,
    "citation_arrival_delay": history.CITATION_ARRIVAL_DELAY_SQL,
    "reminder_date_changes": audit.REMINDER_DATE_CHANGES_SQL,
    "orphan_reminders": audit.ORPHAN_REMINDERS_SQL,
    "duplicate_subscriptions": audit.DUPLICATE_SUBSCRIPTIONS_SQL,
    "reminder_forecast": audit.REMINDER_FORECAST_SQL,
}


@pytest.fixture(scope="module")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd_root}/{name}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_odd_tables_match_oracle(spark, odd_duck, odd_root, name):
    assert_matches_sql(getattr(jobs, name)(spark, odd_root), odd_duck, ORACLES[name])


NO_ORACLE = ["defendant_display_names", "case_json_export", "case_json_import", "phone_decrypt",
             "phone_encrypt", "phone_key_rotation", "undecryptable_phones", "outbox_append",
             "request_sent_marking", "sms_dialog_replay", "notice_render", "sender_activity",
             "dialog_funnel_daily", "reminder_requests_append", "queue_requests_append",
             "citation_linked_case_groups", "distinct_senders_daily_approx",
             "distinct_citations_per_file_approx", "queue_wait_quantiles_approx",
             "queue_found_likelihood", "message_dedup_stream", "sms_lookup_stream",
             "sms_dialog_stream", "subscriptions_stream_sink", "message_volume_stream"]


@pytest.mark.parametrize("name", NO_ORACLE)
def test_odd_tables_run(spark, odd_root, name):
    df = getattr(jobs, name)(spark, odd_root)
    assert df.count() >= 0

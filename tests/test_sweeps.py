"""Daily sweeps against DuckDB statements, plus retry safety of the outbox."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from docketflow import jobs
from docketflow.operators import sweeps
from tests.conftest import assert_matches_sql

CASES = [
    ("pending_reminders", sweeps.PENDING_REMINDERS_SQL),
    ("reminders_due", sweeps.REMINDERS_DUE_SQL),
    ("reminder_sweep", sweeps.REMINDER_SWEEP_SQL),
    ("queue_found", sweeps.QUEUE_FOUND_SQL),
    ("queue_unmatched", sweeps.QUEUE_UNMATCHED_SQL),
    ("queue_sweep", sweeps.QUEUE_SWEEP_SQL),
    ("queue_backlog_by_age", sweeps.QUEUE_BACKLOG_BY_AGE_SQL),
    ("reminder_sweep_backfill", sweeps.REMINDER_SWEEP_BACKFILL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle(spark, duck, root, name, sql):
    assert_matches_sql(getattr(jobs, name)(spark, root), duck, sql)


def test_outbox_append_and_rerun(spark, duck, root, scratch):
    outbox = f"{scratch}/outbox"
    first = jobs.outbox_append(spark, root, outbox_root=outbox)
    assert_matches_sql(first, duck, sweeps.OUTBOX_APPEND_SQL)
    again = jobs.outbox_append(spark, root, outbox_root=outbox)
    assert again.count() == first.count()
    assert again.groupBy("source", "source_id").count().filter(F.col("count") > 1).count() == 0


def test_sent_marking(spark, duck, root, scratch):
    marked = jobs.request_sent_marking(spark, root, outbox_root=f"{scratch}/outbox")
    assert_matches_sql(marked, duck, sweeps.REQUEST_SENT_MARKING_SQL)


def test_expiry_boundary(spark):
    as_of = dt.datetime(2024, 1, 31, 12, 0, tzinfo=dt.timezone.utc)
    # Made-up watches around the 16-day expiry boundary.
    rows = [(1, dt.datetime(2024, 1, 14, 12, 0, 0), "Z99999", "x", False),
            (2, dt.datetime(2024, 1, 14, 12, 0, 1), "Z99999", "x", False),
            (3, None, "Z99999", "x", False),
            (4, dt.datetime(2024, 1, 1), "Z99999", "x", None)]
    queued = spark.createDataFrame(rows, "queued_id bigint, created_at timestamp, citation_id string,"
                                         " phone string, sent boolean")
    cases = spark.createDataFrame([], "id string, defendant string, date date, time string, "
                                      "room string, citations array<struct<id:string,violation:string,"
                                      "description:string,location:string,payable:string>>, "
                                      "first_line_no bigint")
    got = {r.queued_id: (r.days_waiting, r.status)
           for r in sweeps.classify_watches(queued, cases, as_of).collect()}
    assert got == {1: (17, "expired"), 2: (16, "waiting"), 3: (None, "waiting")}

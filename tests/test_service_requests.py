"""Clerk lookups, missed reminders, the gateway export and landed files."""

import datetime as dt
import os
import shutil

import duckdb
import pytest

from docketflow import jobs
from docketflow.operators.audit import MISSED_REMINDERS_SQL, missed_reminders
from docketflow.operators.index import CITATION_LOOKUP_BATCH_SQL
from docketflow.plans.landed import load_landed, read_latest
from docketflow.plans.outbox import export_notices
from tests.conftest import TABLES, assert_matches_sql, normalized_rows
from tests.golden import GOLDEN_LINES


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, sql", [("citation_lookup_batch", CITATION_LOOKUP_BATCH_SQL),
                                       ("missed_reminders", MISSED_REMINDERS_SQL)])
def test_matches_sql(spark, tables, name, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    assert_matches_sql(getattr(jobs, name)(spark, folder), con, sql)


def test_missed_reminders_tell_a_missed_sweep_from_a_dropped_case(spark):
    line = "{}|{}|LOCATION|1|9:00 AM|C1|V1|SPEEDING|1"
    lines = spark.createDataFrame(
        [("court_calendar.03012024.csv", 1, line.format("2024-03-03", "DOE, JANE")),
         ("court_calendar.03012024.csv", 2, line.format("2024-03-04", "ROE, SAM"))],
        "feed_file string, line_no bigint, line string")
    ids = {r.defendant: r.id for r in jobs.cases_op.cases_from_lines(lines).collect()}
    made = dt.datetime(2024, 2, 20, 12, tzinfo=dt.timezone.utc)
    late = dt.datetime(2024, 3, 3, 12, tzinfo=dt.timezone.utc)
    reminders = spark.createDataFrame(
        [(1, ids["DOE, JANE"], made, False), (2, ids["ROE, SAM"], None, False), (3, ids["DOE, JANE"], late, False),
         (4, ids["DOE, JANE"], made, True), (5, None, made, False), (6, ids["DOE, JANE"], made, None)],
        "reminder_id bigint, case_id string, created_at timestamp, sent boolean")
    got = missed_reminders(reminders, lines, dt.datetime(2024, 3, 4, 12, tzinfo=dt.timezone.utc)).collect()
    assert {(r.reminder_id, r.sweep_missed) for r in got} == {(1, True), (2, False)}


def test_landing_order_does_not_matter(spark, scratch):
    names = [f"court_calendar.0{m}012024.csv" for m in (1, 2, 3)]
    os.makedirs(f"{scratch}/all")
    for k, name in enumerate(names):
        with open(f"{scratch}/all/{name}", "w", encoding="utf-8") as out:
            out.write("\n".join(["too|short", "", *GOLDEN_LINES[:k + 1]]) + "\n")
    at_once = load_landed(spark, f"{scratch}/all", f"{scratch}/store-1").drop("folder").collect()
    assert [(r.n_lines, r.n_rejected, r.is_current) for r in sorted(at_once, key=lambda r: r.feed_file)] == [
        (3, 1, False), (4, 1, False), (5, 1, True)]
    os.makedirs(f"{scratch}/slow")
    for name in reversed(names):
        shutil.copy(f"{scratch}/all/{name}", f"{scratch}/slow/{name}")
        one_by_one = load_landed(spark, f"{scratch}/slow", f"{scratch}/store-2")
    again = load_landed(spark, f"{scratch}/slow", f"{scratch}/store-2")
    assert normalized_rows(again.drop("folder").collect()) == normalized_rows(at_once)
    assert normalized_rows(again.collect()) == normalized_rows(one_by_one.collect())
    for table in ("cases", "citation_index"):
        a, b = (read_latest(spark, f"{scratch}/store-{k}", table).drop("first_line_no") for k in (1, 2))
        assert normalized_rows(a.collect()) == normalized_rows(b.collect()) and a.count() > 0

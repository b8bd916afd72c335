"""Golden feed, searches and dialogs worked out by hand from the service's rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from docketflow.operators import dialog, index, search
from docketflow.operators.cases import flag_payable
from tests.golden import ACME, DOE, POE, ROE, golden_cases, golden_lines


def test_golden_cases(spark):
    rows = {r.id: r for r in flag_payable(golden_cases(spark)).collect()}
    assert set(rows) == {DOE, ROE, POE, ACME}
    doe, roe, poe, acme = rows[DOE], rows[ROE], rows[POE], rows[ACME]
    assert (doe.date, doe.room, doe.time) == (dt.date(2024, 2, 12), "1A", "08:00:00 AM")
    assert [(c.id, c.violation) for c in doe.citations] == [("A100001", "V1"), ("A100002", "V2")]
    assert doe.citations[1].description == 'NO "TAG" LIGHT' and doe.payable
    assert [(c.id, c.violation) for c in roe.citations] == [("A100001", "V1")] and not roe.payable
    assert [(c.id, c.violation) for c in poe.citations] == [("B200001", "V1"), ("B200001", "V3")]
    assert not poe.payable and (poe.room, poe.time) == ("5E", "01:00:00 PM")
    assert acme.date == dt.date(2024, 2, 23) and acme.payable


def test_bad_lines_are_absent(spark):
    from docketflow.operators.cases import cases_from_lines
    extra = ["", "\r", "TBD|X, Y|1 A ST|1|T|Q1|V|D|1", "2026-02-30|X, Y|1 A ST|1|T|Q1|V|D|1",
             "03/15/2026|X, Y|1 A ST|1|T|Q1|V|D|1", "2024-02-01|X, Y|1 A ST|1|T|Q1|V|D",
             "2024-02-01|" + "Z" * 101 + "|1 A ST|1|T|Q1|V|D|1",
             "2024-02-01|NEW, CASE|2 B ST|1|T|Q2|V|D|1|extra\r"]
    rows = cases_from_lines(golden_lines(spark, extra)).collect()
    assert len(rows) == 5
    new = [r for r in rows if r.defendant == "NEW, CASE"][0]
    assert new.citations[0].payable == "1"


SEARCHES = [
    ("jane doe", [DOE]), ("oe", [DOE, ROE, POE]), ("doe jane zzz", [DOE]),
    ("doe  zzz", [DOE]), ("a100001", [DOE, ROE]), ("a100002", [DOE]),
    ("b200001 zzz", [POE]), ("a1000", []), ("b200001v", []), ("d_e", [DOE]),
    ("%", [DOE, ROE, POE, ACME]), ("", []), (" ", [DOE, ROE, POE, ACME]),
    ("o\\n", []), ("__________________", []), ("_____", [DOE, ROE, POE, ACME]),
]


def test_golden_search_batch(spark):
    cases = golden_cases(spark)
    queries = spark.createDataFrame([(i, q) for i, (q, _) in enumerate(SEARCHES)] + [(99, None)],
                                    "query_id bigint, q string")
    got = {}
    for r in search.search_batch(queries, cases).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.id)
    for i, (q, want) in enumerate(SEARCHES):
        assert got.get(i, []) == want, q
    for q, want in SEARCHES:
        assert [r.id for r in search.search_one(cases, q).orderBy("rank").collect()] == want, q


def test_search_limit_and_counts(spark):
    rows = [f"2024-02-01|KALO{i:02d}, A|{i} ST AVE|1|T|K{i}|V|D|1" for i in range(12)]
    from docketflow.operators.cases import cases_from_lines
    cases = cases_from_lines(golden_lines(spark, rows)).drop("feed_file")
    q = spark.createDataFrame([(1, "kalo"), (2, "kalo"), (3, "k3")], "query_id bigint, q string")
    res = search.search_batch(q, cases).filter(F.col("query_id") == 1).orderBy("rank").collect()
    assert [r.rank for r in res] == list(range(1, 11))
    counts = {r.query_id: r for r in search.match_counts(q, cases).collect()}
    assert counts[1].n_matches == 12 and counts[1].truncated and counts[2].n_matches == 12
    assert counts[3].n_matches == 1 and counts[3].n_by_citation == 1


DIALOGS = [
    (["d300001"], ["payable"], [], []),
    (["b200001", "yup"], ["offer_reminder", "reminder_confirmed"], [POE], []),
    (["b200001", "n", "y"], ["offer_reminder", "reminder_declined", "not_found"], [], []),
    (["z99999", "yea"], ["offer_queue", "queue_confirmed"], [], ["Z99999"]),
    (["a100001", "no"], ["offer_queue", "queue_declined"], [], []),
    (["z9999", "z99999999", "z999999999"], ["not_found", "offer_queue", "not_found"], [], []),
    (["b200001", "yes ", "d300001", "yes"],
     ["offer_reminder", "not_found", "payable", "reminder_confirmed"], [POE], []),
    (["z11111", "z22222", "y"], ["offer_queue", "offer_queue", "queue_confirmed"], [], ["Z22222"]),
    (["b200001", "z99999", "yes", "yes"],
     ["offer_reminder", "offer_queue", "reminder_confirmed", "not_found"], [POE], ["Z99999"]),
]


def _dialog_messages(spark, bucket_hours=1):
    # Senders and messages are made up for the tests.
    rows = []
    base = dt.datetime(2024, 1, 30, 8, 0)
    for k, (bodies, _, _, _) in enumerate(DIALOGS):
        for j, body in enumerate(bodies):
            ts = base + dt.timedelta(hours=j * bucket_hours)
            rows.append((k * 100 + j, ts, ts, f"+1555000{k:04d}", body))
    return spark.createDataFrame(rows, "msg_id bigint, ts timestamp, received_at timestamp, "
                                       "phone string, body string")


@pytest.mark.parametrize("spacing", [0, 1, 30])
def test_golden_dialogs(spark, spacing):
    msgs = _dialog_messages(spark, spacing)
    stats = index.citation_stats(golden_cases(spark))
    replies = dialog.replay(dialog.classify(dialog.dedup_messages(msgs), stats)).collect()
    by_phone = {}
    for r in sorted(replies, key=lambda r: r.msg_id):
        by_phone.setdefault(r.msg_id // 100, []).append(r)
    for k, (_, kinds, reminders, watches) in enumerate(DIALOGS):
        got = by_phone[k]
        assert [r.reply_kind for r in got] == kinds, k
        assert [r.reminder_case_id for r in got if r.reminder_case_id] == reminders, k
        assert [r.watch_citation_id for r in got if r.watch_citation_id] == watches, k


def test_golden_sweeps(spark, scratch):
    from docketflow.operators import sweeps
    from docketflow.plans.sweeps import run_daily_sweeps
    cases = golden_cases(spark)
    as_of = dt.datetime(2024, 1, 31, 12, tzinfo=dt.timezone.utc)
    # Made-up subscriptions; phones are placeholder ciphertext.
    reminders = spark.createDataFrame([
        (1, dt.datetime(2024, 1, 20), POE, "aa", False, None),
        (2, dt.datetime(2024, 1, 21), POE, "aa", False, None),
        (3, dt.datetime(2024, 1, 20), ROE, "bb", True, None),
        (4, dt.datetime(2024, 1, 20), DOE, "cc", False, None),
        (5, dt.datetime(2024, 1, 20), "0" * 40, "dd", False, None),
    ], "reminder_id bigint, created_at timestamp, case_id string, phone string, sent boolean, "
       "original_case string")
    queued = spark.createDataFrame([
        (11, dt.datetime(2024, 1, 1), "B200001", "ee", False),
        (12, dt.datetime(2024, 1, 30), "A100001", "ff", False),
        (13, dt.datetime(2024, 1, 14, 12, 0, 0), "Z99999", "gg", False),
        (14, dt.datetime(2024, 1, 14, 12, 0, 1), "Z99999", "hh", False),
    ], "queued_id bigint, created_at timestamp, citation_id string, phone string, sent boolean")
    templates = spark.createDataFrame([
        ("reminder_due", "Tomorrow at {time} in {room}."),
        ("queue_found", "Found {name} on {date} at {time} in {room}."),
        ("queue_expired", "Not found."),
    ], "kind string, template string")
    due = sweeps.reminder_notices(reminders, cases, templates, as_of).collect()
    assert sorted(r.reminder_id for r in due) == [1, 2]
    assert due[0].body == "Tomorrow at 01:00:00 PM in 5E."
    notes = {r.queued_id: r for r in sweeps.queue_notices(queued, cases, templates, as_of).collect()}
    assert notes[11].status == "found" and notes[11].case_id == POE
    assert notes[12].status == "found" and notes[12].case_id == DOE and notes[12].n_matches == 2
    assert notes[12].body == "Found Jane Doe on Monday, Feb 12th at 08:00:00 AM in 1A."
    assert (notes[13].status, notes[13].days_waiting) == ("expired", 17)
    assert (notes[14].status, notes[14].days_waiting, notes[14].body) == ("waiting", 16, None)
    outbox = f"{scratch}/outbox"
    first = run_daily_sweeps(spark, reminders, queued, cases, templates, as_of, outbox).count()
    again = run_daily_sweeps(spark, reminders, queued, cases, templates, as_of, outbox).count()
    assert (first, again) == (5, 0)

"""The service over many days equals a plain model that works through them one by one."""

import collections
import datetime as dt

from pyspark.sql import functions as F

from docketflow import jobs
from docketflow.operators.cases import cases_from_lines
from docketflow.operators.dialog import dedup_messages
from docketflow.plans import service
from docketflow.plans.commits import read_table
from docketflow.sources import tables

KEY = "made-up-key"


def _utc(moment):
    return moment.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _model(cases, messages, reminders, queued):
    """(source, from_dialog, id) -> (day, kind, case_id), from plain rows."""
    by_day = collections.defaultdict(list)
    for case in cases:
        by_day[case.file_date + dt.timedelta(days=1)].append(case)
    days = sorted(by_day)
    open_reminders = {("reminders", False, r.reminder_id): r.case_id for r in reminders if r.sent is False}
    watches = {("queued", False, q.queued_id): (q.citation_id, q.created_at and _utc(q.created_at))
               for q in queued if q.sent is False}
    texts = collections.deque(sorted(messages, key=lambda m: (m.received_at, m.msg_id)))
    offers, notices, index = collections.defaultdict(lambda: [None, None]), {}, {}

    def answer(until):
        while texts and (until is None or _utc(texts[0].received_at) < until):
            m = texts.popleft()
            text, slots = (m.body or "").upper(), offers[m.phone]
            if text in ("YES", "YEA", "YUP", "Y", "NO", "N"):
                if text.startswith("Y"):
                    if slots[0]:
                        open_reminders["reminders", True, m.msg_id] = slots[0]
                    if slots[1]:
                        watches["queued", True, m.msg_id] = (slots[1], _utc(m.ts))
                offers[m.phone] = [None, None]
                continue
            found = index.get(text, []) if text else []
            if len(found) == 1:
                if not all(c.payable == "1" for c in found[0].citations):
                    slots[0] = found[0].id
            elif 6 <= len(text) <= 9:
                slots[1] = text

    for day in days:
        now = dt.datetime.combine(day, dt.time())
        # A text that arrives at midnight meets the new cases, and the next sweep.
        answer(now)
        index = collections.defaultdict(list)
        for case in sorted(by_day[day], key=lambda c: c.first_line_no):
            for citation in {c.id for c in case.citations}:
                index[citation].append(case)
        dates = {c.id: c.date for c in by_day[day]}
        for key, case_id in list(open_reminders.items()):
            if dates.get(case_id) == day + dt.timedelta(days=1):
                notices[key] = (day, "reminder_due", case_id)
                del open_reminders[key]
        for key, (citation, made) in list(watches.items()):
            found = index.get((citation or "").upper()) if citation is not None else None
            if found:
                notices[key] = (day, "queue_found", found[0].id)
            elif made and (now - made).days > 16:
                notices[key] = (day, "queue_expired", None)
            else:
                continue
            del watches[key]
    return notices


def _tables(spark, root):
    return [getattr(tables, name)(spark, root) for name in
            ("feed_lines", "messages", "reminders", "queued", "reply_templates")]


def test_equals_the_daily_model_and_a_rerun_adds_nothing(spark, root, scratch):
    got = jobs.service_replay(spark, root, passphrase=KEY, store=f"{scratch}/store").collect()
    cases = cases_from_lines(tables.feed_lines(spark, root)).withColumn("file_date", tables.feed_file_date(F.col("feed_file")))
    want = _model(cases.collect(), dedup_messages(tables.messages(spark, root)).collect(),
                  tables.reminders(spark, root).collect(), tables.queued(spark, root).collect())
    assert {(r.source, r.from_dialog, r.request_id): (r.day, r.kind, r.case_id) for r in got} == want
    assert len(got) == len(want) and len({(r.kind, r.from_dialog) for r in got}) == 6
    assert all(r.body and "{" not in r.body for r in got)
    again = jobs.service_replay(spark, root, passphrase=KEY, store=f"{scratch}/store").collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))
    sent = read_table(spark, f"{scratch}/store", "sent", service.SENT)
    assert {tuple(r)[:3] for r in sent.collect()} == set(want)

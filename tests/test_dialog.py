"""Dialog and message-log jobs: DuckDB statements and a sequential model."""

import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from docketflow import jobs
from docketflow.operators import dialog, messages
from tests.conftest import assert_matches_sql

CASES = [
    ("message_classes", dialog.MESSAGE_CLASSES_SQL),
    ("message_dedup", dialog.MESSAGE_DEDUP_SQL),
    ("late_messages", messages.LATE_MESSAGES_SQL),
    ("unknown_citation_requests", messages.UNKNOWN_CITATION_REQUESTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle(spark, duck, root, name, sql):
    assert_matches_sql(getattr(jobs, name)(spark, root), duck, sql)


def sequential_dialog(classified, order="ts"):
    """The dialog as the service ran it: one sender at a time, one message at
    a time, two slots."""
    out = {}
    by_phone = collections.defaultdict(list)
    for r in classified:
        by_phone[r["phone"]].append(r)
    for rows in by_phone.values():
        rows.sort(key=lambda r: (r[order], r["msg_id"]))
        r_slot = q_slot = None
        for r in rows:
            cls, rem, watch = r["class"], None, None
            if cls in ("yes", "no"):
                if r_slot is not None:
                    kind = "reminder_confirmed" if cls == "yes" else "reminder_declined"
                    if cls == "yes":
                        rem, watch = r_slot, q_slot
                elif q_slot is not None:
                    kind = "queue_confirmed" if cls == "yes" else "queue_declined"
                    if cls == "yes":
                        watch = q_slot
                else:
                    kind = "not_found"
                r_slot = q_slot = None
            else:
                kind = cls
                if cls == "offer_reminder":
                    r_slot = r["case_id"]
                elif cls == "offer_queue":
                    q_slot = r["text"]
            out[r["msg_id"]] = (kind, rem, watch)
    return out


@pytest.mark.parametrize("order", ["ts", "received_at"])
def test_replay_equals_sequential_model(spark, root, order):
    classified = jobs._classified(spark, root)
    rows = [r.asDict() for r in classified.select("msg_id", "phone", "ts", "received_at", "class",
                                                  "text", "case_id").collect()]
    want = sequential_dialog(rows, order)
    got = {r.msg_id: (r.reply_kind, r.reminder_case_id, r.watch_citation_id)
           for r in dialog.replay(classified, order_col=order).collect()}
    assert got == want


def test_replay_bucket_size_does_not_matter(spark, root):
    classified = jobs._classified(spark, root)
    hourly = dialog.replay(classified, bucket_seconds=3600)
    daily = dialog.replay(classified, bucket_seconds=86400)
    minute = dialog.replay(classified, bucket_seconds=60)
    assert hourly.exceptAll(daily).count() == 0 and hourly.exceptAll(minute).count() == 0


def test_rollups_agree_with_replay(spark, root):
    replies = [r.asDict() for r in jobs.sms_dialog_replay(spark, root).collect()]
    act = {r.phone: r for r in jobs.sender_activity(spark, root).collect()}
    per = collections.defaultdict(collections.Counter)
    for r in replies:
        per[r["phone"]][r["reply_kind"]] += 1
    for phone, c in per.items():
        a = act[phone]
        assert a.n_messages == sum(c.values())
        assert a.n_offers == c["offer_reminder"] + c["offer_queue"]
        assert a.n_confirmed == c["reminder_confirmed"] + c["queue_confirmed"]
        assert a.n_declined == c["reminder_declined"] + c["queue_declined"]
        assert a.n_not_found == c["not_found"]
    funnel = {(r.day, r.reply_kind): (r.n, r.n_senders)
              for r in jobs.dialog_funnel_daily(spark, root).collect()}
    want = collections.defaultdict(lambda: [0, set()])
    for r in replies:
        cell = want[(r["ts"].date(), r["reply_kind"])]
        cell[0] += 1
        cell[1].add(r["phone"])
    assert funnel == {k: (v[0], len(v[1])) for k, v in want.items()}


def test_notice_render(spark, root):
    rendered = {r.msg_id: r for r in jobs.notice_render(spark, root).collect()}
    replies = jobs.sms_dialog_replay(spark, root).collect()
    assert len(rendered) == len(replies)
    templates = {r.kind: r.template for r in spark.read.parquet(f"{root}/reply_templates.parquet").collect()}
    for r in replies:
        body = rendered[r.msg_id].body
        if r.reply_kind in ("payable", "offer_reminder"):
            assert "{" + "time}" not in body and "{" + "room}" not in body
        else:
            assert body == templates[r.reply_kind]


def test_request_appends_are_retry_safe(spark, root, scratch):
    replies = jobs.sms_dialog_replay(spark, root)
    n_rem = replies.filter(F.col("reminder_case_id").isNotNull()).count()
    n_watch = replies.filter(F.col("watch_citation_id").isNotNull()).count()
    rem = jobs.reminder_requests_append(spark, root, target=f"{scratch}/rem")
    que = jobs.queue_requests_append(spark, root, target=f"{scratch}/que")
    assert rem.count() == n_rem and que.count() == n_watch
    assert jobs.reminder_requests_append(spark, root, target=f"{scratch}/rem").count() == n_rem
    assert jobs.queue_requests_append(spark, root, target=f"{scratch}/que").count() == n_watch
    row = rem.filter(F.col("original_case").isNotNull()).first()
    assert row is not None and row.sent is False and row.reminder_id == row.source_msg_id


def test_overtaken_messages_are_counted_exactly(spark):
    """Against all pairs, with ties, missing values and messages received before they were sent."""
    rng, start = random.Random(5), dt.datetime(2026, 3, 1, 22, tzinfo=dt.timezone.utc)
    at = lambda: rng.choice([None, *[start + dt.timedelta(minutes=20 * rng.randrange(400))] * 30])
    rows = [(n, at(), at(), rng.choice(["+1", "+1", "+1", "+2", None]), "made up") for n in range(400)]
    log = spark.createDataFrame(rows + rows[:50], "msg_id long, ts timestamp, received_at timestamp, phone string, body string")
    want = {}
    for n, ts, received, phone, _ in rows:
        if ts and received and received - ts > dt.timedelta(hours=1):
            want[n] = sum(bool(phone and phone == other and t and r and t > ts and r < received) for _, t, r, other, _ in rows)
    got = {r.msg_id: r.n_overtaken for r in messages.late_messages(log).collect()}
    assert got == want and max(want.values()) > 20

"""Streams equal their batch counterparts, across restarts."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from docketflow import jobs, params
from docketflow.functions.time import utc_hour
from docketflow.operators import dialog
from docketflow.operators.cases import cases_from_lines
from docketflow.operators.index import citation_stats
from docketflow.plans import commits, nightly
from docketflow.sources import tables
from docketflow.streaming import dialog as stream_dialog
from docketflow.streaming import messages as stream_msgs
from tests.conftest import normalized_rows

N_FILES = 5


def _landing(spark, root, folder, first, last):
    """Write arrival-ordered slices [first, last) of the message log as files
    with increasing modification times, as a gateway would land them."""
    table = pq.read_table(f"{root}/messages.parquet").sort_by("received_at")
    step = -(-table.num_rows // N_FILES)
    os.makedirs(folder, exist_ok=True)
    for i in range(first, last):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))


def _run_in_two_parts(spark, root, scratch, job, **kw):
    landing = f"{scratch}/landing"
    out = f"{scratch}/out"
    _landing(spark, root, landing, 0, 2)
    getattr(jobs, job)(spark, root, out=out, landing=landing, **kw)
    _landing(spark, root, landing, 2, N_FILES)
    return getattr(jobs, job)(spark, root, out=out, landing=landing, **kw)


def _same(a, b):
    assert normalized_rows(a.collect()) == normalized_rows(b.collect())


def test_dedup_stream(spark, root, scratch):
    want = jobs.message_dedup(spark, root).drop("n_copies")
    _same(jobs.message_dedup_stream(spark, root), want)
    _same(_run_in_two_parts(spark, root, scratch, "message_dedup_stream"), want)


def test_lookup_stream(spark, root, scratch):
    want = jobs.message_classes(spark, root)
    _same(jobs.sms_lookup_stream(spark, root), want)
    _same(_run_in_two_parts(spark, root, scratch, "sms_lookup_stream"), want)


@pytest.mark.parametrize("answering", [True, False])
def test_every_message_id_is_looked_up_once_in_the_state(spark, root, scratch, answering):
    _landing(spark, root, f"{scratch}/landing", 0, 1)
    current = jobs._current_snapshot(spark, root, None, None, f"{scratch}/base")
    writer = stream_dialog.batch_answerer(f"{scratch}/store", current, tables.reply_templates(spark, root),
                                          jobs.SAMPLE_PASSPHRASE, "texts") if answering else \
        stream_msgs.batch_classifier(f"{scratch}/store", current, "texts")
    stream = stream_msgs.dedup_stream(jobs._message_stream(spark, root, f"{scratch}/landing"))
    query = stream_dialog.run_with_batches(stream, writer, f"{scratch}/checkpoint")
    query.awaitTermination()
    ids = spark.read.parquet(f"{scratch}/landing").select("msg_id").distinct().count()
    assert [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["numInputRows"]] == [ids]


def test_state_is_on_disk_in_any_session(spark, root, scratch):
    provider = "spark.sql.streaming.stateStore.providerClass"
    ours, heap = spark.conf.get(provider), "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(provider, heap)
    try:
        jobs.message_dedup_stream(spark, root, out=f"{scratch}/out")
        assert spark.conf.get(provider) == heap
        spark.conf.unset(provider)
        jobs.message_dedup_stream(spark, root, out=f"{scratch}/unset")
        assert spark.conf.get(provider) == heap
    finally:
        spark.conf.set(provider, ours)
    for out in ("out", "unset"):
        files = [name for _, _, names in os.walk(f"{scratch}/{out}/_checkpoint/state") for name in names]
        assert any(name.endswith(".zip") for name in files) and not any(name.endswith(".delta") for name in files)


def test_dialog_stream_equals_arrival_order_replay(spark, root, scratch):
    classified = jobs._classified(spark, root)
    want = dialog.replay(classified, order_col="received_at").select(*jobs.REPLY_COLUMNS)
    _same(_run_in_two_parts(spark, root, scratch, "sms_dialog_stream"), want)


def test_subscription_sink_exactly_once(spark, root, scratch):
    got = _run_in_two_parts(spark, root, scratch, "subscriptions_stream_sink")
    replies = dialog.replay(jobs._classified(spark, root), order_col="received_at")
    want = dialog.subscriptions(replies)
    assert got.count() == want.count()
    assert got.groupBy("kind", "source_msg_id").count().filter(F.col("count") > 1).count() == 0
    assert {(r.kind, r.source_msg_id, r.target) for r in got.collect()} == \
        {(r.kind, r.source_msg_id, r.target) for r in want.collect()}


def _publish(spark, root, day, folder):
    """Publish the cases of the day-th landed file (0 is the oldest, -1 the newest)."""
    lines = tables.feed_lines(spark, root)
    names = sorted((r[0] for r in lines.select("feed_file").distinct().collect()), key=params.as_of_for_file)
    nightly.publish_snapshot(spark, lines, params.as_of_for_file(names[day]), folder)
    return citation_stats(cases_from_lines(lines.filter(F.col("feed_file") == names[day])))


def test_answers_follow_the_snapshot_published_last(spark, root, scratch):
    landing, kw = f"{scratch}/landing", {"out": f"{scratch}/out", "landing": f"{scratch}/landing",
                                         "snapshots": f"{scratch}/snapshots"}
    parts = []
    for first, last, day in ((0, 2, 0), (2, 4, 20), (4, N_FILES, -1)):
        _landing(spark, root, landing, first, last)
        stats = _publish(spark, root, day, kw["snapshots"])
        seen = spark.read.parquet(*[f"{landing}/part-{i:03d}.parquet" for i in range(first, last)])
        parts.append(dialog.classify(dialog.dedup_messages(seen), stats))
        got = jobs.sms_dialog_stream(spark, root, **kw)
    known = parts[0]
    for part in parts[1:]:
        known = known.unionByName(part.join(known.select("msg_id"), "msg_id", "left_anti"))
    _same(got, dialog.replay(known, order_col="received_at").select(*jobs.REPLY_COLUMNS))


def test_a_stream_goes_on_from_the_log(spark, root, scratch):
    whole = _run_in_two_parts(spark, root, f"{scratch}/whole", "sms_dialog_stream")
    current = jobs._current_snapshot(spark, root, None, None, f"{scratch}/later")
    _landing(spark, root, f"{scratch}/earlier", 0, 3)
    stream_dialog.answer(dialog.dedup_messages(spark.read.parquet(f"{scratch}/earlier")), f"{scratch}/later/store", current,
                         tables.reply_templates(spark, root), jobs.SAMPLE_PASSPHRASE, "log")
    _landing(spark, root, f"{scratch}/landing", 2, N_FILES)  # one file twice
    _same(jobs.sms_dialog_stream(spark, root, out=f"{scratch}/later", landing=f"{scratch}/landing"), whole)


def test_a_stop_before_the_commit_loses_and_repeats_nothing(spark, root, scratch, monkeypatch):
    want = jobs.subscriptions_stream_sink(spark, root).collect()
    _landing(spark, root, f"{scratch}/landing", 0, N_FILES)
    kw = {"out": f"{scratch}/out", "landing": f"{scratch}/landing"}
    commit, calls = stream_dialog.commit, []

    def stopping(*args, **kwargs):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped before the commit")
        commit(*args, **kwargs)
        if len(calls) == 4:
            raise RuntimeError("stopped after the commit")

    monkeypatch.setattr(stream_dialog, "commit", stopping)
    for _ in range(2):
        with pytest.raises(Exception, match="stopped"):
            jobs.subscriptions_stream_sink(spark, root, **kw)
    got = jobs.subscriptions_stream_sink(spark, root, **kw)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want)) and want
    store = f"{scratch}/out/store"
    reminders = commits.read_table(spark, store, "reminders", stream_dialog.REMINDERS)
    assert reminders.filter("original_case IS NULL").isEmpty() and not reminders.isEmpty()
    n_messages = jobs.message_dedup(spark, root).count()
    assert stream_dialog.stored_outbox(spark, store).select("source_id").distinct().count() == n_messages
    assert stream_dialog.stored_outbox(spark, store).count() == n_messages


def test_volume_stream(spark, root, scratch):
    msgs = jobs.message_dedup(spark, root)
    late = (F.unix_micros("received_at") - F.unix_micros("ts")) > F.lit(3_600_000_000)
    want = (msgs.groupBy(utc_hour(F.col("ts")).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n_messages"), F.countDistinct("phone").alias("n_senders"),
                 F.count(F.when(late, 1)).alias("n_late")))
    _same(_run_in_two_parts(spark, root, scratch, "message_volume_stream"), want)

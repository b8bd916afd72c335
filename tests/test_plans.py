"""Jobs with side effects: publishing, partitioned writes, resumable runs."""

import datetime as dt
import glob
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from docketflow import jobs, params
from docketflow.operators import history
from docketflow.plans import backfill, commits, dialog, erasure, nightly, requests
from docketflow.plans.outbox import OUTBOX_SCHEMA, read_outbox
from docketflow.sources import tables
from tests.conftest import data_dir, normalized_rows


def test_nightly_publish_and_switch(spark, root, scratch):
    lines = tables.feed_lines(spark, root)
    as_of = params.default_as_of(lines)
    store = f"{scratch}/store"
    # The number of index files follows the data; without merging, this small one has several too.
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")
    first = nightly.publish_snapshot(spark, lines, as_of, store)
    spark.conf.set(merge, "true")
    assert nightly.current_folder(spark, store) == first
    want = jobs.nightly_case_load(spark, root, as_of)
    assert normalized_rows(nightly.read_current(spark, store).select(*want.columns).collect()) == \
        normalized_rows(want.collect())
    index = nightly.read_current(spark, store, "citation_index")
    assert index.count() == jobs.citation_index(spark, root).count()
    folder = nightly.current_folder(spark, store)[len("file:"):] \
        if nightly.current_folder(spark, store).startswith("file:") else nightly.current_folder(spark, store)
    parts = sorted(glob.glob(f"{folder}/citation_index/part-*.parquet"))
    ids = [i for part in parts for i in pq.read_table(part).column("citation_id").to_pylist()]
    assert len(parts) > 1 and ids == sorted(ids)
    file_date = params.utc_date(as_of) - dt.timedelta(days=1)
    quarantined = spark.read.parquet(f"{store}/quarantine/file_date={file_date}")
    assert quarantined.count() == jobs.feed_line_validation(spark, root).count()
    second = nightly.publish_snapshot(spark, lines, as_of, store)
    assert second != first and nightly.current_folder(spark, store) == second
    assert normalized_rows(nightly.read_current(spark, store).collect()) == \
        normalized_rows(spark.read.parquet(f"{first}/cases").collect())


def test_lookups_in_the_published_snapshot(spark, root, scratch):
    nightly.publish_snapshot(spark, tables.feed_lines(spark, root), params.default_as_of(tables.feed_lines(spark, root)),
                             f"{scratch}/store")
    shared = jobs.citation_index(spark, root).orderBy(F.desc("n_cases"), "citation_id").first()["citation_id"]
    for citation in (None, shared, "", "no such id"):
        got = jobs.citation_lookup(spark, root, citation, snapshots=f"{scratch}/store")
        assert normalized_rows(got.collect()) == normalized_rows(jobs.citation_lookup(spark, root, citation).collect())
    plan = nightly.lookup_current(spark, f"{scratch}/store", shared)._jdf.queryExecution().toString()
    assert "PushedFilters: [In(id" in plan or "EqualTo(id" in plan


def test_strict_load_refuses_rejected_lines(spark, scratch):
    from tests.golden import golden_lines
    lines = golden_lines(spark, ["TBD|X, Y|1 A ST|1|T|Q1|V|D|1"])
    as_of = dt.datetime(2024, 1, 31, 12, tzinfo=dt.timezone.utc)
    store = f"{scratch}/store"
    try:
        nightly.publish_snapshot(spark, lines, as_of, store, strict=True)
        raise AssertionError("strict load published a file with a rejected line")
    except ValueError:
        pass
    assert nightly.current_folder(spark, store) is None
    assert nightly.publish_snapshot(spark, lines, as_of, store)


def test_all_snapshots_rewrite_one_day(spark, root, scratch):
    lines = tables.feed_lines(spark, root)
    snaps = history.daily_snapshots(lines).drop("feed_file")
    folder = f"{scratch}/snaps"
    nightly.write_all_snapshots(snaps, folder)
    before = spark.read.parquet(folder).count()
    day = snaps.agg(F.max("file_date")).first()[0]
    nightly.write_all_snapshots(snaps.filter(F.col("file_date") == day), folder)
    assert spark.read.parquet(folder).count() == before


def test_search_documents(spark, root, scratch):
    results = jobs.case_search_batch(spark, root)
    nightly.write_search_documents(results, f"{scratch}/docs")
    docs = spark.read.json(f"{scratch}/docs").collect()
    assert len(docs) == results.select("query_id").distinct().count()
    for d in docs[:50]:
        ranks = [r["rank"] for r in json.loads(d.results)]
        assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 10


def test_backfill_resumes(spark, root, scratch):
    lines = tables.feed_lines(spark, root)
    snaps = history.daily_snapshots(lines)
    reminders = tables.reminders(spark, root)
    first = tables.earliest_feed_date(lines) + dt.timedelta(days=1)
    last = tables.latest_feed_date(lines) + dt.timedelta(days=1)
    middle = first + (last - first) / 2
    folder = f"{scratch}/backfill"
    backfill.run_backfill(spark, reminders, snaps, first, middle, folder)
    got = backfill.run_backfill(spark, reminders, snaps, first, last, folder)
    again = backfill.run_backfill(spark, reminders, snaps, first, last, folder)
    want = jobs.reminder_sweep_backfill(spark, root)
    assert normalized_rows(got.collect()) == normalized_rows(want.collect())
    assert again.count() == got.count()
    marked = backfill.sent_after_backfill(reminders, got)
    assert marked.filter(F.col("sent")).count() >= reminders.filter(F.col("sent")).count() + 0


def test_an_interrupted_backfill_keeps_every_notice(spark, root, scratch, monkeypatch):
    snaps = spark.createDataFrame([("a", dt.date(2024, 3, 1), dt.date(2024, 3, 3), "9:00", "1")],
                                  "id string, file_date date, date date, time string, room string")
    reminders = lambda *ids: spark.createDataFrame([(i, "a", False) for i in ids],
                                                   "reminder_id bigint, case_id string, sent boolean")
    day, folder = dt.date(2024, 3, 2), f"{scratch}/backfill"

    def stopping(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(backfill, "commit", stopping)
        with pytest.raises(RuntimeError):
            backfill.run_backfill(spark, reminders(1), snaps, day, day, folder)
    got = backfill.run_backfill(spark, reminders(1, 2), snaps, day, day, folder)
    assert sorted(r.reminder_id for r in got.collect()) == [1, 2]
    later = backfill.run_backfill(spark, reminders(1, 2, 3), snaps, day, day + dt.timedelta(days=1), folder)
    assert sorted(r.reminder_id for r in later.collect()) == [1, 2]


def test_new_requests_avoid_ids_in_use(spark, scratch):
    new = spark.createDataFrame([(7, 7), (8, 8)], "reminder_id bigint, source_msg_id bigint")
    base = spark.createDataFrame([(7,), (7,), (9,)], "reminder_id bigint")
    for _ in range(2):
        got = requests.append_requests(spark, new, f"{scratch}/requests", base, "reminder_id")
        assert sorted(map(tuple, got.collect())) == [(-8, 7), (8, 8)]


def test_sent_state_is_published_for_both_tables(spark, root, scratch):
    marked = jobs.request_sent_marking(spark, root, store=f"{scratch}/store").collect()
    for source, key in (("reminders", "reminder_id"), ("queued", "queued_id")):
        stored = getattr(tables, source)(spark, root)
        now = commits.read_table(spark, f"{scratch}/store", source, stored.schema)
        assert {r[key]: r.sent for r in now.collect()} == {r.id: r.sent_after for r in marked if r.source == source}
        assert normalized_rows(now.drop("sent").collect()) == normalized_rows(stored.drop("sent").collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_erasure_removes_a_number_from_every_table(spark, scratch, scale):
    root = data_dir(scale)
    phones = [r.phone for r in jobs.phone_decrypt(spark, root).filter("phone IS NOT NULL").orderBy("id").limit(3).collect()]
    # The last number is made up for the test and occurs nowhere.
    phones += phones[:1] + ["+15559999999", "+15550000000"]
    opened = [jobs.phone_decrypt(spark, root, passphrase=p) for p in (jobs.SAMPLE_PASSPHRASE, "retired-phone-key")]
    want = {(r.source, r.id) for rows in opened for r in rows.collect() if r.phone in phones}
    want |= {("messages", r.msg_id) for r in tables.messages(spark, root).collect() if r.phone in phones}
    noted = spark.createDataFrame([(s, i, "k", None, "b", None) for s, i in
                                   [("reminders", 1), ("queued", 1), ("dialog", -1), *(("dialog" if s == "messages" else s, i)
                                                                                    for s, i in list(want)[:50])]], OUTBOX_SCHEMA)
    noted.write.partitionBy("source").parquet(f"{scratch}/outbox")
    got = jobs.phone_data_erasure(spark, root, phones, outbox_root=f"{scratch}/outbox", store=f"{scratch}/store").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    left = {}
    for name, key in (("messages", "msg_id"), ("reminders", "reminder_id"), ("queued", "queued_id")):
        old = tables.read_table(spark, root, name)
        left[name] = commits.read_table(spark, f"{scratch}/store", name, old.schema)
        kept = [r for r in old.collect() if (name, r[key]) not in want]
        assert normalized_rows(left[name].collect()) == normalized_rows(kept)
    outbox = commits.read_table(spark, f"{scratch}/store", "outbox", OUTBOX_SCHEMA)
    noted_left = {("messages" if r.source == "dialog" else r.source, r.source_id) for r in outbox.collect()}
    assert ("messages", -1) in noted_left and not noted_left & want
    again = erasure.erase_phones(spark, *left.values(), outbox, phones, ["retired-phone-key", jobs.SAMPLE_PASSPHRASE],
                                 f"{scratch}/store")
    assert again.count() == 0


def test_replay_side_effects_are_idempotent(spark, root, scratch):
    cases = jobs._file_cases(spark, root)
    args = (tables.messages(spark, root), cases, tables.reply_templates(spark, root),
            tables.reminders(spark, root), tables.queued(spark, root), jobs.SAMPLE_PASSPHRASE,
            f"{scratch}/store")
    replies = dialog.run_replay(spark, *args)
    counts = [spark.read.parquet(f"{scratch}/store/{t}").count() for t in ("reminders", "queued")]
    outbox = read_outbox(spark, f"{scratch}/store/outbox", "dialog").count()
    assert outbox == replies.count()
    dialog.run_replay(spark, *args)
    assert [spark.read.parquet(f"{scratch}/store/{t}").count() for t in ("reminders", "queued")] == counts
    assert read_outbox(spark, f"{scratch}/store/outbox", "dialog").count() == outbox
    phones = read_outbox(spark, f"{scratch}/store/outbox", "dialog").select("phone")
    assert phones.filter(F.col("phone").startswith("+")).count() == 0

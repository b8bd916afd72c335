"""Named jobs over a folder of the service's tables.

Every function here takes ``(spark, root)``, where ``root`` holds the tables
as ``<name>.parquet``, plus keyword parameters with defaults, and returns a
DataFrame.  Defaults follow ``docketflow.params``: the newest landed file,
and ``as_of`` at noon UTC the day after it.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow import params
from docketflow.functions import crypto
from docketflow.functions import json as json_fn
from docketflow.operators import approx as approx_op
from docketflow.operators import audit as audit_op
from docketflow.operators import calendar as calendar_op
from docketflow.operators import cases as cases_op
from docketflow.operators import dialog as dialog_op
from docketflow.operators import feed as feed_op
from docketflow.operators import history as history_op
from docketflow.operators import index as index_op
from docketflow.operators import likelihood as likelihood_op
from docketflow.operators import links as links_op
from docketflow.operators import messages as messages_op
from docketflow.operators import present as present_op
from docketflow.operators import privacy as privacy_op
from docketflow.operators import quality as quality_op
from docketflow.operators import search as search_op
from docketflow.operators import sweeps as sweeps_op
from docketflow.plans import commits as commits_plan
from docketflow.plans import erasure as erasure_plan
from docketflow.plans import nightly as nightly_plan
from docketflow.plans import outbox as outbox_plan
from docketflow.plans import requests as requests_plan
from docketflow.plans import service as service_plan
from docketflow.plans import sweeps as sweep_plan
from docketflow.session import work_root
from docketflow.sources import tables
from docketflow.streaming import dialog as stream_dialog
from docketflow.streaming import messages as stream_msgs


def _lines_of(spark: SparkSession, root: str, feed_file: str | None):
    lines = tables.feed_lines(spark, root)
    name = feed_file or params.default_feed_file(lines)
    return lines.filter(F.col("feed_file") == F.lit(name)), name


def _file_cases(spark: SparkSession, root: str, feed_file: str | None = None) -> DataFrame:
    lines, _ = _lines_of(spark, root, feed_file)
    return cases_op.cases_from_lines(lines).drop("feed_file")


def snapshot_cases(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The case snapshot the nightly load builds for ``as_of``."""
    lines = tables.feed_lines(spark, root)
    when = as_of or params.default_as_of(lines)
    name = params.file_for_as_of(when)
    return cases_op.cases_from_lines(lines.filter(F.col("feed_file") == F.lit(name))).drop("feed_file")


# ---------------------------------------------------------------- consolidation

def feed_file_parse(spark: SparkSession, root: str, feed_file: str | None = None) -> DataFrame:
    lines, _ = _lines_of(spark, root, feed_file)
    return feed_op.parse_feed(lines).select("line_no", "n_fields", *feed_op.FIELDS)


def feed_line_validation(spark: SparkSession, root: str, feed_file: str | None = None) -> DataFrame:
    lines, _ = _lines_of(spark, root, feed_file)
    return (feed_op.rejected_lines(feed_op.parse_feed(lines))
            .select("line_no", "reject_reason", "text"))


def docket_case_keys(spark: SparkSession, root: str, feed_file: str | None = None) -> DataFrame:
    lines, _ = _lines_of(spark, root, feed_file)
    return feed_op.docket(lines).select("line_no", "case_id", "citation_key")


def citation_keep_flags(spark: SparkSession, root: str, feed_file: str | None = None) -> DataFrame:
    lines, _ = _lines_of(spark, root, feed_file)
    return (cases_op.keep_flags(feed_op.docket(lines))
            .select("line_no", "first_of_case", "first_of_key", "keep"))


def case_headers(spark: SparkSession, root: str, feed_file: str | None = None) -> DataFrame:
    lines, _ = _lines_of(spark, root, feed_file)
    return (cases_op.case_headers(feed_op.docket(lines))
            .select("case_id", "date", "defendant", "room", "time", "first_line_no", "n_lines"))


def nightly_case_load(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return snapshot_cases(spark, root, as_of).select(*cases_op.CASE_COLUMNS)


def case_payable(spark: SparkSession, root: str, feed_file: str | None = None) -> DataFrame:
    return (cases_op.flag_payable(_file_cases(spark, root, feed_file))
            .select("id", F.col("n_citations").cast("int"), "payable"))


def case_hearing_summary(spark: SparkSession, root: str, feed_file: str | None = None) -> DataFrame:
    return (cases_op.hearing_summary(_file_cases(spark, root, feed_file))
            .withColumn("n_citations", F.col("n_citations").cast("int")))


def all_days_case_snapshots(spark: SparkSession, root: str) -> DataFrame:
    cases = cases_op.flag_payable(cases_op.cases_from_lines(tables.feed_lines(spark, root), ("payable",)))
    return cases.select(tables.feed_file_date(F.col("feed_file")).alias("file_date"),
                        "id", "defendant", "date", "time", "room",
                        F.col("n_citations").cast("int"), "payable", "first_line_no")


# ---------------------------------------------------------------- search and lookup

def _first_citation_id(cases: DataFrame) -> str:
    """A sample citation id for lookups: the first kept id of the earliest case."""
    row = (cases.orderBy("first_line_no").select(F.get(F.col("citations.id"), 0).alias("c"))
           .first())
    return row["c"] if row else ""


def citation_index(spark: SparkSession, root: str, feed_file: str | None = None) -> DataFrame:
    return index_op.citation_index(_file_cases(spark, root, feed_file)).select(
        "citation_id", "case_id", "first_line_no", "n_cases")


def citation_lookup(spark: SparkSession, root: str, citation: str | None = None,
                    feed_file: str | None = None, snapshots: str | None = None) -> DataFrame:
    """The cases that hold a citation id, in the snapshot published last under ``snapshots``
    or, without that folder, in the feed file."""
    cases = nightly_plan.read_current(spark, snapshots) if snapshots else _file_cases(spark, root, feed_file)
    wanted = citation if citation is not None else _first_citation_id(cases).lower()
    found = (nightly_plan.lookup_current(spark, snapshots, wanted) if snapshots
             else index_op.lookup_cases(cases, wanted))
    return (cases_op.flag_payable(found)
            .select("id", "defendant", "date", "time", "room", "payable", "first_line_no"))


def citation_lookup_batch(spark: SparkSession, root: str, feed_file: str | None = None) -> DataFrame:
    """Every case that holds a citation id which someone has texted in."""
    return index_op.lookup_batch(_file_cases(spark, root, feed_file), tables.messages(spark, root), "body")


def citation_resolution(spark: SparkSession, root: str, feed_file: str | None = None) -> DataFrame:
    stats = index_op.citation_stats(_file_cases(spark, root, feed_file))
    return (index_op.resolve_citations(tables.queued(spark, root), stats)
            .select("queued_id", "n_matches", "first_case_id"))


def case_search_batch(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return search_op.search_batch(tables.searches(spark, root), snapshot_cases(spark, root, as_of))


def case_search(spark: SparkSession, root: str, q: str = "kalo",
                feed_file: str | None = None) -> DataFrame:
    return search_op.search_one(_file_cases(spark, root, feed_file), q)


def search_match_counts(spark: SparkSession, root: str, feed_file: str | None = None) -> DataFrame:
    return search_op.match_counts(tables.searches(spark, root), _file_cases(spark, root, feed_file))


def search_zero_hits(spark: SparkSession, root: str, feed_file: str | None = None) -> DataFrame:
    return search_op.zero_hits(tables.searches(spark, root), _file_cases(spark, root, feed_file))


# ---------------------------------------------------------------- presentation and JSON

def defendant_display_names(spark: SparkSession, root: str, feed_file: str | None = None) -> DataFrame:
    return present_op.display_names(_file_cases(spark, root, feed_file))


def readable_hearing_dates(spark: SparkSession, root: str, feed_file: str | None = None) -> DataFrame:
    return present_op.readable_dates(_file_cases(spark, root, feed_file))


def case_json_export(spark: SparkSession, root: str, feed_file: str | None = None) -> DataFrame:
    return present_op.cases_json(_file_cases(spark, root, feed_file))


def case_json_import(spark: SparkSession, root: str, feed_file: str | None = None,
                     folder: str | None = None) -> DataFrame:
    """Write the export as JSON lines, then read the documents back."""
    target = folder or f"{work_root(spark)}/case_json/{uuid.uuid4().hex}"
    present_op.write_cases_json(_file_cases(spark, root, feed_file), target)
    return present_op.read_cases_json(spark.read.text(target))


def citation_ids_from_json(spark: SparkSession, root: str) -> DataFrame:
    return tables.reminders(spark, root).select(
        "reminder_id",
        json_fn.pluck_json_array(F.col("original_case"), "citations", "id").alias("citation_ids"))


# ---------------------------------------------------------------- phone protection

# Passphrases of the sample request tables; set ``docketflow.phone.passphrase``
# on the session to use another.
SAMPLE_PASSPHRASE = "sample-phone-key"
RETIRED_SAMPLE_PASSPHRASE = "retired-phone-key"
PASSPHRASE_CONF = "docketflow.phone.passphrase"


def _passphrase(spark: SparkSession, given: str | None) -> str:
    key = given or spark.conf.get(PASSPHRASE_CONF, None)
    if not key:
        warnings.warn(f"{PASSPHRASE_CONF} is not set: using the passphrase of the sample tables", stacklevel=3)
    return key or SAMPLE_PASSPHRASE


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return privacy_op.request_phones(tables.reminders(spark, root), tables.queued(spark, root))


def phone_decrypt(spark: SparkSession, root: str, passphrase: str | None = None) -> DataFrame:
    key = _passphrase(spark, passphrase)
    return (privacy_op.decrypt_phones(_requests(spark, root), key, spark)
            .select("source", "id", F.col("plain").alias("phone")))


def phone_encrypt(spark: SparkSession, root: str, passphrase: str | None = None) -> DataFrame:
    key = _passphrase(spark, passphrase)
    return privacy_op.encrypt_message_phones(tables.messages(spark, root), key, spark)


def undecryptable_phones(spark: SparkSession, root: str, passphrase: str | None = None) -> DataFrame:
    return privacy_op.undecryptable(_requests(spark, root), _passphrase(spark, passphrase), spark)


def _busiest_phone(messages: DataFrame) -> list[str]:
    """The number with the most messages: a gateway's test number, as a rule."""
    row = messages.groupBy("phone").count().orderBy(F.desc("count"), "phone").first()
    return [row["phone"]] if row else []


def phone_data_erasure(spark: SparkSession, root: str, phones: list[str] | None = None,
                       passphrases: list[str] | None = None, outbox_root: str | None = None,
                       store: str | None = None) -> DataFrame:
    """Erase the given numbers (the busiest sender unless given) from messages, requests and
    outbox, and publish what remains (into a fresh store unless one is given).
    Returns what was erased."""
    messages = tables.messages(spark, root)
    target = store or f"{work_root(spark)}/erasure/{uuid.uuid4().hex}"
    outbox = (outbox_plan.read_outbox(spark, outbox_root) if outbox_root
              else spark.createDataFrame([], outbox_plan.OUTBOX_SCHEMA))
    return erasure_plan.erase_phones(
        spark, messages, tables.reminders(spark, root), tables.queued(spark, root), outbox,
        _busiest_phone(messages) if phones is None else phones,
        passphrases or [_passphrase(spark, None), RETIRED_SAMPLE_PASSPHRASE], target)


def phone_key_rotation(spark: SparkSession, root: str, old_passphrase: str | None = None,
                       new_key: bytes | None = None) -> DataFrame:
    """Rows re-encrypted under ``new_key`` (a fresh random key when none is given)."""
    rotated, _ = privacy_op.rotate_phones(_requests(spark, root), _passphrase(spark, old_passphrase),
                                          new_key or os.urandom(32), spark)
    return rotated.select("source", "id", "new_phone")


# ---------------------------------------------------------------- sweeps

def _as_of(spark: SparkSession, root: str, as_of: dt.datetime | None) -> dt.datetime:
    return as_of or params.default_as_of(tables.feed_lines(spark, root))


def pending_reminders(spark: SparkSession, root: str) -> DataFrame:
    return sweeps_op.pending(tables.reminders(spark, root)).select(
        "reminder_id", "created_at", "case_id", "phone")


def reminders_due(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    when = _as_of(spark, root, as_of)
    return (sweeps_op.reminders_due(tables.reminders(spark, root), snapshot_cases(spark, root, when),
                                    when)
            .select("reminder_id", "case_id", "date", "time", "room"))


def reminder_sweep(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    when = _as_of(spark, root, as_of)
    return sweeps_op.reminder_notices(tables.reminders(spark, root),
                                      snapshot_cases(spark, root, when),
                                      tables.reply_templates(spark, root), when)


def _watches(spark: SparkSession, root: str, as_of: dt.datetime | None, max_days: int):
    when = _as_of(spark, root, as_of)
    return sweeps_op.classify_watches(tables.queued(spark, root), snapshot_cases(spark, root, when),
                                      when, max_days)


def queue_found(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return (_watches(spark, root, as_of, sweeps_op.MAX_WAIT_DAYS)
            .filter(F.col("n_matches") >= 1)
            .select("queued_id", "citation_id", "n_matches", "case_id"))


def queue_unmatched(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                    max_days: int = sweeps_op.MAX_WAIT_DAYS) -> DataFrame:
    return (_watches(spark, root, as_of, max_days)
            .filter(F.col("n_matches") == 0)
            .select("queued_id", "citation_id", "days_waiting", "status"))


def queue_sweep(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    when = _as_of(spark, root, as_of)
    return (sweeps_op.queue_notices(tables.queued(spark, root), snapshot_cases(spark, root, when),
                                    tables.reply_templates(spark, root), when)
            .select("queued_id", "status", "n_matches", "case_id", "days_waiting", "phone", "body"))


def queue_backlog_by_age(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return (_watches(spark, root, as_of, sweeps_op.MAX_WAIT_DAYS)
            .groupBy("days_waiting", "status").agg(F.count(F.lit(1)).alias("n")))


def outbox_append(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                  outbox_root: str | None = None) -> DataFrame:
    """Run both sweeps into an outbox folder (a fresh one unless given) and
    return the outbox content."""
    when = _as_of(spark, root, as_of)
    target = outbox_root or f"{work_root(spark)}/outbox/{uuid.uuid4().hex}"
    sweep_plan.run_daily_sweeps(spark, tables.reminders(spark, root), tables.queued(spark, root),
                                snapshot_cases(spark, root, when),
                                tables.reply_templates(spark, root), when, target)
    return outbox_plan.read_outbox(spark, target)


def outbox_export(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                  passphrase: str | None = None, outbox_root: str | None = None) -> DataFrame:
    """One day's notices with readable phones, from the given outbox or from
    one that both sweeps fill first."""
    when = _as_of(spark, root, as_of)
    outbox = outbox_plan.read_outbox(spark, outbox_root) if outbox_root else outbox_append(spark, root, when)
    return outbox_plan.export_notices(spark, outbox, when, _passphrase(spark, passphrase))


def request_sent_marking(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                         outbox_root: str | None = None, store: str | None = None) -> DataFrame:
    """Close every request that the day's sweeps notified, and publish both request
    tables (into a fresh store unless one is given); returns each one's state before and after."""
    outbox = outbox_append(spark, root, as_of, outbox_root)
    reminders, queued = tables.reminders(spark, root), tables.queued(spark, root)
    sweep_plan.publish_sent(spark, reminders, queued, outbox, store or f"{work_root(spark)}/requests/{uuid.uuid4().hex}")
    return sweeps_op.sent_state(privacy_op.request_phones(reminders, queued), outbox)


def reminder_sweep_backfill(spark: SparkSession, root: str, first_day: dt.date | None = None,
                            last_day: dt.date | None = None) -> DataFrame:
    """Defaults to every day that has a snapshot: the day after each file."""
    lines = tables.feed_lines(spark, root)
    first = first_day or tables.earliest_feed_date(lines) + dt.timedelta(days=1)
    last = last_day or tables.latest_feed_date(lines) + dt.timedelta(days=1)
    snapshots = cases_op.cases_from_lines(lines, fields=()).withColumn(
        "file_date", tables.feed_file_date(F.col("feed_file")))
    return sweeps_op.backfill_notices(tables.reminders(spark, root), snapshots, first, last)


# ---------------------------------------------------------------- dialog and messages

def _classified(spark: SparkSession, root: str, feed_file: str | None = None) -> DataFrame:
    stats = index_op.citation_stats(_file_cases(spark, root, feed_file))
    return dialog_op.classify(dialog_op.dedup_messages(tables.messages(spark, root)), stats)


def message_classes(spark: SparkSession, root: str, feed_file: str | None = None) -> DataFrame:
    return _classified(spark, root, feed_file).select("msg_id", "phone", "ts", "class",
                                                      "n_matches", "case_id")


REPLY_COLUMNS = ["msg_id", "phone", "ts", "reply_kind", "reminder_case_id", "watch_citation_id"]


def sms_dialog_replay(spark: SparkSession, root: str, feed_file: str | None = None) -> DataFrame:
    return dialog_op.replay(_classified(spark, root, feed_file)).select(*REPLY_COLUMNS)


def message_dedup(spark: SparkSession, root: str) -> DataFrame:
    return dialog_op.dedup_messages(tables.messages(spark, root)).select(
        "msg_id", "ts", "received_at", "phone", "body", "n_copies")


def late_messages(spark: SparkSession, root: str, threshold_seconds: int = 3600) -> DataFrame:
    return messages_op.late_messages(tables.messages(spark, root), threshold_seconds)


def sender_activity(spark: SparkSession, root: str, feed_file: str | None = None) -> DataFrame:
    return messages_op.sender_activity(tables.messages(spark, root),
                                       sms_dialog_replay(spark, root, feed_file))


def dialog_funnel_daily(spark: SparkSession, root: str, feed_file: str | None = None) -> DataFrame:
    return messages_op.funnel_daily(sms_dialog_replay(spark, root, feed_file))


def unknown_citation_requests(spark: SparkSession, root: str,
                              feed_file: str | None = None) -> DataFrame:
    return messages_op.unknown_citations(_classified(spark, root, feed_file))


def notice_render(spark: SparkSession, root: str, feed_file: str | None = None) -> DataFrame:
    replies = dialog_op.replay(_classified(spark, root, feed_file))
    return requests_plan.render_replies(replies, _file_cases(spark, root, feed_file),
                                        tables.reply_templates(spark, root))


def reminder_requests_append(spark: SparkSession, root: str, feed_file: str | None = None,
                             passphrase: str | None = None, target: str | None = None) -> DataFrame:
    """Append the reminders the replayed dialog accepts to a reminders folder
    (a fresh one unless given) and return the rows added."""
    cases = _file_cases(spark, root, feed_file)
    replies = dialog_op.replay(_classified(spark, root, feed_file))
    rows = requests_plan.new_reminder_rows(
        requests_plan.seal_phones(spark, replies, _passphrase(spark, passphrase)), cases)
    folder = target or f"{work_root(spark)}/reminders/{uuid.uuid4().hex}"
    return requests_plan.append_requests(spark, rows, folder, tables.reminders(spark, root),
                                         "reminder_id")


def queue_requests_append(spark: SparkSession, root: str, feed_file: str | None = None,
                          passphrase: str | None = None, target: str | None = None) -> DataFrame:
    replies = dialog_op.replay(_classified(spark, root, feed_file))
    rows = requests_plan.new_queue_rows(
        requests_plan.seal_phones(spark, replies, _passphrase(spark, passphrase)))
    folder = target or f"{work_root(spark)}/queued/{uuid.uuid4().hex}"
    return requests_plan.append_requests(spark, rows, folder, tables.queued(spark, root),
                                         "queued_id")


def service_replay(spark: SparkSession, root: str, passphrase: str | None = None,
                   store: str | None = None) -> DataFrame:
    """Run the whole service over all landed days (into a fresh store unless one is
    given): load the files, answer the texts, keep the requests they make, and notify
    old and new subscribers.  Returns the notices."""
    return service_plan.run_service(
        spark, tables.feed_lines(spark, root), tables.messages(spark, root), tables.reminders(spark, root),
        tables.queued(spark, root), tables.reply_templates(spark, root), _passphrase(spark, passphrase),
        store or f"{work_root(spark)}/service/{uuid.uuid4().hex}")


# ---------------------------------------------------------------- streams
# Each stream job reads the messages table as a stream, runs to the end of
# the available input into a fresh folder of the work root (or the folders
# given), and returns the table it wrote.

#: Bounds a batch, also the first one over a long backlog.
FILES_PER_BATCH = 100


def _stream_folders(spark: SparkSession, name: str, out: str | None):
    base = out or f"{work_root(spark)}/streams/{name}/{uuid.uuid4().hex}"
    return base, f"{base}/_checkpoint"


def _message_stream(spark: SparkSession, root: str, landing: str | None = None):
    schema = tables.messages(spark, root).schema
    if landing:
        return stream_msgs.read_message_stream(spark, landing, schema, files_per_trigger=1)
    return stream_msgs.read_message_stream(spark, f"{root.rstrip('/')}/messages.parquet*", schema,
                                           files_per_trigger=FILES_PER_BATCH)


def message_dedup_stream(spark: SparkSession, root: str, out: str | None = None,
                         landing: str | None = None) -> DataFrame:
    base, checkpoint = _stream_folders(spark, "message_dedup", out)
    frame = stream_msgs.dedup_stream(_message_stream(spark, root, landing)).select(
        "msg_id", "ts", "received_at", "phone", "body")
    stream_msgs.run_to_table(frame, f"{base}/table", checkpoint).awaitTermination()
    return spark.read.parquet(f"{base}/table")


def _current_snapshot(spark: SparkSession, root: str, feed_file: str | None, snapshots: str | None, base: str):
    """Reads a table of the case snapshot last published under ``snapshots``, anew
    at every call.  Without such a folder the feed file's cases are published first."""
    folder = snapshots or f"{base}/snapshots"
    if nightly_plan.current_folder(spark, folder) is None:
        lines, name = _lines_of(spark, root, feed_file)
        nightly_plan.publish_snapshot(spark, lines, params.as_of_for_file(name), folder)
    return lambda table: nightly_plan.read_current(spark, folder, table)


def sms_lookup_stream(spark: SparkSession, root: str, feed_file: str | None = None,
                      out: str | None = None, landing: str | None = None, snapshots: str | None = None) -> DataFrame:
    base, checkpoint = _stream_folders(spark, "sms_lookup", out)
    writer = stream_msgs.batch_classifier(f"{base}/store", _current_snapshot(spark, root, feed_file, snapshots, base),
                                          checkpoint)
    stream_dialog.run_with_batches(stream_msgs.dedup_stream(_message_stream(spark, root, landing)), writer,
                                   checkpoint).awaitTermination()
    return commits_plan.read_table(spark, f"{base}/store", "classes", stream_msgs.CLASSES)


def _run_dialog(spark: SparkSession, root: str, feed_file: str | None, out: str | None, landing: str | None,
                snapshots: str | None, passphrase: str) -> str:
    """Answer all landed messages that are new to the stream; returns the store."""
    base, checkpoint = _stream_folders(spark, "sms_dialog", out)
    writer = stream_dialog.batch_answerer(f"{base}/store", _current_snapshot(spark, root, feed_file, snapshots, base),
                                          tables.reply_templates(spark, root), passphrase, checkpoint)
    stream_dialog.run_with_batches(stream_msgs.dedup_stream(_message_stream(spark, root, landing)), writer,
                                   checkpoint).awaitTermination()
    return f"{base}/store"


def sms_dialog_stream(spark: SparkSession, root: str, feed_file: str | None = None, out: str | None = None,
                      landing: str | None = None, snapshots: str | None = None, passphrase: str | None = None) -> DataFrame:
    key = _passphrase(spark, passphrase)
    replies = commits_plan.read_table(spark, _run_dialog(spark, root, feed_file, out, landing, snapshots, key),
                                      "replies", stream_dialog.REPLIES)
    return replies.withColumn("phone", crypto.legacy_decrypt(F.col("phone"), key, spark)).select(*REPLY_COLUMNS)


def subscriptions_stream_sink(spark: SparkSession, root: str, feed_file: str | None = None,
                              passphrase: str | None = None, out: str | None = None,
                              landing: str | None = None, snapshots: str | None = None) -> DataFrame:
    return stream_dialog.stored_subscriptions(
        spark, _run_dialog(spark, root, feed_file, out, landing, snapshots, _passphrase(spark, passphrase)))


def message_volume_stream(spark: SparkSession, root: str, out: str | None = None,
                          landing: str | None = None) -> DataFrame:
    base, checkpoint = _stream_folders(spark, "message_volume", out)
    deduped = stream_msgs.dedup_stream(_message_stream(spark, root, landing))
    stream_dialog.run_with_batches(deduped, stream_msgs.volume_batch_writer(spark, base),
                                   checkpoint).awaitTermination()
    return stream_msgs.hourly_volume(spark, base)


# ---------------------------------------------------------------- feed quality and calendar

def feed_file_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality_op.file_quality(tables.feed_lines(spark, root))


def duplicate_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality_op.duplicate_lines(tables.feed_lines(spark, root))


def rescheduled_cases(spark: SparkSession, root: str, feed_file: str | None = None) -> DataFrame:
    lines, _ = _lines_of(spark, root, feed_file)
    return quality_op.rescheduled(lines).drop("feed_file")


def case_key_collisions(spark: SparkSession, root: str, feed_file: str | None = None) -> DataFrame:
    lines, _ = _lines_of(spark, root, feed_file)
    return quality_op.key_collisions(lines).drop("feed_file")


def defendant_spelling_variants(spark: SparkSession, root: str,
                                feed_file: str | None = None) -> DataFrame:
    lines, _ = _lines_of(spark, root, feed_file)
    return quality_op.spelling_variants(lines).drop("feed_file")


def ambiguous_citation_ids(spark: SparkSession, root: str, feed_file: str | None = None) -> DataFrame:
    return calendar_op.ambiguous_ids(_file_cases(spark, root, feed_file))


def courtroom_daily_load(spark: SparkSession, root: str, feed_file: str | None = None) -> DataFrame:
    return calendar_op.courtroom_load(_file_cases(spark, root, feed_file))


def defendant_case_counts(spark: SparkSession, root: str, feed_file: str | None = None,
                          k: int = 20) -> DataFrame:
    return calendar_op.top_defendants(_file_cases(spark, root, feed_file), k)


def violation_frequency(spark: SparkSession, root: str, feed_file: str | None = None) -> DataFrame:
    return calendar_op.violation_frequency(_file_cases(spark, root, feed_file))


# ---------------------------------------------------------------- history, links, audits

def _history_inputs(spark: SparkSession, root: str, fields: tuple[str, ...] = feed_op.CITATION_FIELDS):
    lines = tables.feed_lines(spark, root)
    return history_op.daily_snapshots(lines, fields), history_op.landed_dates(lines)


def daily_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    snapshots, dates = _history_inputs(spark, root, fields=())
    return history_op.snapshot_diff(snapshots, dates)


def case_date_history_merge(spark: SparkSession, root: str) -> DataFrame:
    snapshots, dates = _history_inputs(spark, root, fields=())
    return history_op.date_history(snapshots, dates)


def citation_arrival_delay(spark: SparkSession, root: str) -> DataFrame:
    snapshots, _ = _history_inputs(spark, root, ("id",))
    return history_op.arrival_delay(tables.queued(spark, root), snapshots)


def citation_linked_case_groups(spark: SparkSession, root: str,
                                feed_file: str | None = None) -> DataFrame:
    return links_op.linked_groups(_file_cases(spark, root, feed_file))


def distinct_senders_daily_approx(spark: SparkSession, root: str) -> DataFrame:
    return approx_op.senders_daily(tables.messages(spark, root))


def distinct_citations_per_file_approx(spark: SparkSession, root: str) -> DataFrame:
    return approx_op.citations_per_file(tables.feed_lines(spark, root))


def queue_wait_quantiles_approx(spark: SparkSession, root: str,
                                as_of: dt.datetime | None = None) -> DataFrame:
    when = _as_of(spark, root, as_of)
    return approx_op.wait_quantiles(_watches(spark, root, when, sweeps_op.MAX_WAIT_DAYS),
                                    sweeps_op.as_of_lit(when))


def reminder_date_changes(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return audit_op.reminder_date_changes(tables.reminders(spark, root),
                                          snapshot_cases(spark, root, as_of))


def orphan_reminders(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    when = _as_of(spark, root, as_of)
    return audit_op.orphan_reminders(tables.reminders(spark, root),
                                     snapshot_cases(spark, root, when), when)


def missed_reminders(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return audit_op.missed_reminders(tables.reminders(spark, root), tables.feed_lines(spark, root),
                                     _as_of(spark, root, as_of))


def reminder_forecast(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    when = _as_of(spark, root, as_of)
    return audit_op.reminder_forecast(tables.reminders(spark, root),
                                      snapshot_cases(spark, root, when), when)


def duplicate_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return audit_op.duplicate_subscriptions(tables.reminders(spark, root))


def queue_found_likelihood(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Open (waiting) watches scored by how likely their id is to appear in
    time, learned from past watches over every file landed by then."""
    when = _as_of(spark, root, as_of)
    lines = tables.feed_lines(spark, root).filter(
        tables.feed_file_date(F.col("feed_file")) < F.lit(params.utc_date(when)))
    history = likelihood_op.outcomes(tables.queued(spark, root), history_op.daily_snapshots(lines, ("id",)),
                                     tables.latest_feed_date(lines))
    open_watches = _watches(spark, root, when, sweeps_op.MAX_WAIT_DAYS).filter(
        F.col("status") == "waiting")
    return likelihood_op.score(open_watches, likelihood_op.fit(history))

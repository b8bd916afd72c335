"""Display names, dates, JSON documents and phone ciphers."""

import datetime as dt
import glob
import os
import re
import subprocess
import sys

from pyspark.sql import functions as F

from docketflow import jobs
from docketflow.functions.text import display_name, normal_name, readable_date
from docketflow.operators import present
from tests.conftest import assert_matches_sql


def _display_name_model(name):
    bits = name.split(",")
    swapped = (bits[1] + " " + bits[0]) if len(bits) >= 2 else name
    swapped = swapped.strip(" \t\n\r\x0b\x0c")
    return re.sub(r"\w\S*", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), swapped,
                  flags=re.ASCII)


GOLDEN_NAMES = [
    ("DOE, JANE", "Jane Doe"),
    ("O'NEIL-ROE, SAM", "Sam O'neil-roe"),
    ("POE, ALEX, JR", "Alex Poe"),
    ("DOE, JO (JJ)", "Jo (Jj) Doe"),
    ("ROE, ÉMILE", "ÉMile Roe"),
    ("ACME TOWING", "Acme Towing"),
    ("  LEE,   ANN  MARIE ", "Ann  Marie    Lee"),
]


def test_golden_display_names(spark):
    df = spark.createDataFrame(GOLDEN_NAMES, "raw string, want string")
    got = df.select("want", display_name(F.col("raw")).alias("got")).collect()
    assert all(r.want == r.got for r in got), got


def test_display_names_match_model_on_data(spark, root):
    rows = jobs.defendant_display_names(spark, root).collect()
    assert rows
    for r in rows:
        assert r.display_name == _display_name_model(r.defendant), r


def test_golden_readable_dates(spark):
    days = [(dt.date(2024, 2, 1), "Thursday, Feb 1st"), (dt.date(2024, 2, 2), "Friday, Feb 2nd"),
            (dt.date(2024, 2, 11), "Sunday, Feb 11th"), (dt.date(2024, 2, 12), "Monday, Feb 12th"),
            (dt.date(2024, 2, 13), "Tuesday, Feb 13th"), (dt.date(2024, 2, 23), "Friday, Feb 23rd"),
            (dt.date(2024, 1, 31), "Wednesday, Jan 31st"), (dt.date(2024, 1, 22), "Monday, Jan 22nd")]
    df = spark.createDataFrame(days, "d date, want string")
    assert all(r.want == r.got for r in df.select("want", readable_date(F.col("d")).alias("got")).collect())


def test_readable_dates_oracle(spark, duck, root):
    assert_matches_sql(jobs.readable_hearing_dates(spark, root), duck,
                       present.READABLE_HEARING_DATES_SQL)


def test_normal_name(spark):
    df = spark.createDataFrame([("Doe ,  jane",), ("DOE, JANE",), (" doe,jane  ",)], "n string")
    assert {r[0] for r in df.select(normal_name(F.col("n"))).collect()} == {"DOE,JANE"}


def test_json_round_trip(spark, duck, root, scratch):
    back = jobs.case_json_import(spark, root, folder=f"{scratch}/docs")
    assert_matches_sql(back, duck, present.CASE_JSON_IMPORT_SQL)


def test_json_import_keeps_bad_documents(spark):
    # Made-up documents: one good, one missing keys, one not JSON at all.
    docs = spark.createDataFrame([('{"id":"a","date":"2024-02-01","citations":[]}',),
                                  ('{"defendant":"X \\"Q\\" É"}',), ("not json",)], "value string")
    rows = present.read_cases_json(docs).collect()
    assert len(rows) == 3
    assert rows[0].id == "a" and rows[0].date == dt.date(2024, 2, 1) and rows[0].citations == []
    assert rows[1].id is None and rows[1].defendant == 'X "Q" É'
    assert all(v is None for v in rows[2])


def test_export_is_json_per_case(spark, root):
    import json
    rows = jobs.case_json_export(spark, root).collect()
    for r in rows:
        doc = json.loads(r.json)
        assert doc["id"] == r.id and set(doc) == {"id", "defendant", "date", "time", "room",
                                                 "citations"}


def test_citation_ids_from_json(spark, duck, root):
    assert_matches_sql(jobs.citation_ids_from_json(spark, root), duck,
                       present.CITATION_IDS_FROM_JSON_SQL)


def test_undecryptable_split(spark, root):
    bad = jobs.undecryptable_phones(spark, root).collect()
    ok = [r for r in jobs.phone_decrypt(spark, root).collect() if r.phone is not None]
    assert {(r.source, r.id) for r in bad}.isdisjoint({(r.source, r.id) for r in ok})
    assert {r.reason for r in bad} <= {"missing", "undecryptable"}
    retired = jobs.phone_decrypt(spark, root, passphrase="retired-phone-key").collect()
    rescued = {(r.source, r.id) for r in retired if r.phone is not None}
    assert rescued and rescued <= {(r.source, r.id) for r in bad if r.reason == "undecryptable"}


EVENT_LOG_RUN = """
import sys
from docketflow import jobs
from docketflow.session import build_session
log, work, root = sys.argv[1:]
spark = build_session("event-log", "local[4]", {
    "spark.eventLog.enabled": "true", "spark.eventLog.dir": log, "spark.eventLog.compress": "false",
    "spark.checkpoint.dir": work, "spark.sql.shuffle.partitions": "4"})
secret = dict(passphrase="made-up-passphrase")
for job in (jobs.phone_decrypt, jobs.phone_encrypt, jobs.undecryptable_phones, jobs.outbox_export,
            jobs.reminder_requests_append, jobs.subscriptions_stream_sink, jobs.service_replay):
    job(spark, root, **secret).write.format("noop").mode("overwrite").save()
assert jobs.phone_data_erasure(spark, root, phones=["+15559999999"]).count()
rotated = jobs.phone_key_rotation(spark, root, new_key=bytes(range(100, 132)))
rotated.write.format("noop").mode("overwrite").save()
spark.stop()
"""

"""Raw landed files: line order survives splitting."""

import datetime as dt
import os

from pyspark.sql import functions as F

from docketflow.operators.cases import cases_from_lines
from docketflow.sources.landing import read_landed, select_daily_feed
from tests.golden import GOLDEN_FILE, GOLDEN_LINES
from tests.conftest import normalized_rows


def _write(folder, name, lines, ending):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as handle:
        handle.write(ending.join(lines) + ending)


def test_split_reads_keep_line_order(spark, scratch):
    # The golden file repeated many times, with CRLF endings and blank lines.
    body = []
    for k in range(40):
        body += [line.replace("DOE", f"DOE{k % 7}") for line in GOLDEN_LINES] + [""]
    folder = f"{scratch}/landing"
    _write(folder, GOLDEN_FILE, body, "\r\n")
    _write(folder, "court_calendar.01292024.csv", GOLDEN_LINES[:3], "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        landed = read_landed(spark, folder).filter(F.col("feed_file") == GOLDEN_FILE)
        assert landed.rdd.getNumPartitions() > 10
        rows = landed.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    ordered = [r.line for r in sorted(rows, key=lambda r: r.line_no)]
    assert ordered == [line + "\r" for line in body]
    assert len({r.line_no for r in rows}) == len(rows)
    expected = spark.createDataFrame([(GOLDEN_FILE, i + 1, line + "\r") for i, line in enumerate(body)],
                                     "feed_file string, line_no bigint, line string")
    got_cases = cases_from_lines(spark.createDataFrame(rows)).drop("first_line_no")
    want_cases = cases_from_lines(expected).drop("first_line_no")
    assert normalized_rows(got_cases.collect()) == normalized_rows(want_cases.collect())


def test_daily_selection(spark, scratch):
    folder = f"{scratch}/landing"
    _write(folder, GOLDEN_FILE, GOLDEN_LINES, "\n")
    _write(folder, "court_calendar.01292024.csv", GOLDEN_LINES[:3], "\n")
    as_of = dt.datetime(2024, 1, 31, 12, tzinfo=dt.timezone.utc)
    lines = select_daily_feed(spark, folder, as_of)
    assert {r.feed_file for r in lines.collect()} == {GOLDEN_FILE}
    assert lines.count() == len(GOLDEN_LINES)

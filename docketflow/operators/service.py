"""Both daily sweeps over many days at once.

A request closes with its first notice, so instead of sweeping day after day
the first day that notifies it is looked up: cases and citation ids carry the
list of days on which they are due or on the calendar, and each request takes the
first of them after it was made.

``days`` are the UTC days on which sweeps run, each at midnight on that day's cases
(``cases`` has a ``day``).  Requests have from_dialog, request_id, phone and
``known_from``: the sweeps after that moment see them, null means all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow.functions.text import display_name, readable_date
from docketflow.functions.time import MICROS_PER_DAY, utc_date
from docketflow.operators.index import citation_stats
from docketflow.operators.present import render
from docketflow.operators.sweeps import MAX_WAIT_DAYS, wording


def _midnight(day: Column) -> Column:
    return F.unix_date(day).cast("bigint") * F.lit(MICROS_PER_DAY)


def _sees(day: Column) -> Column:
    """Whether the sweep of ``day`` sees the request."""
    known = F.unix_micros(F.col("known_from"))
    return known.isNull() | (_midnight(day) > known)


def _first(entries: Column) -> Column:
    """The first entry, null if there is none."""
    return F.try_element_at(entries, F.lit(1))


def day_list(days: list[dt.date]) -> Column:
    return F.array(*[F.lit(day) for day in sorted(days)]).cast("array<date>")


def current_day(moment: Column, days: list[dt.date]) -> Column:
    """The last of ``days`` that has begun at a moment; null before the first."""
    return F.array_max(F.filter(day_list(days), lambda day: day <= utc_date(moment)))


def reminder_notices(reminders: DataFrame, cases: DataFrame, templates: DataFrame) -> DataFrame:
    """day, source, from_dialog, request_id, kind, case_id, phone and body: each
    reminder's notice on the first day before its hearing."""
    due = (cases.filter(F.col("date") == F.date_add("day", 1)).groupBy(F.col("id").alias("case_id"))
           .agg(F.sort_array(F.collect_list(F.struct("day", "time", "room"))).alias("due")))
    return (reminders.join(due, "case_id")
            .withColumn("on", _first(F.filter("due", lambda d: _sees(d["day"])))).filter("on IS NOT NULL")
            .withColumn("kind", F.lit("reminder_due")).join(wording(templates), "kind", "left")
            .select("on.day", F.lit("reminders").alias("source"), "from_dialog", "request_id", "kind", "case_id", "phone",
                    render(F.col("template"), {"time": F.col("on.time"), "room": F.col("on.room")}).alias("body")))


def watch_notices(watches: DataFrame, cases: DataFrame, templates: DataFrame, days: list[dt.date],
                  max_days: int = MAX_WAIT_DAYS) -> DataFrame:
    """The same columns for watched citation ids: found on the first day that a
    case holds the id, unless the watch expired before."""
    held = (citation_stats(cases, "day").groupBy(F.col("citation_id").alias("watched"))
            .agg(F.sort_array(F.collect_list(F.struct("day", "first_case_id"))).alias("held")))
    made = F.unix_micros("created_at")
    old = lambda day: F.floor((_midnight(day) - made) / F.lit(MICROS_PER_DAY)) > max_days
    ended = (watches.join(held, F.upper("citation_id") == F.col("watched"), "left")
             .withColumn("found", _first(F.filter("held", lambda h: _sees(h["day"]))))
             .withColumn("expired", _first(F.filter(day_list(days), lambda day: _sees(day) & old(day))))
             .withColumn("is_found", F.col("found").isNotNull()
                         & (F.col("expired").isNull() | (F.col("found.day") <= F.col("expired"))))
             .filter("is_found OR expired IS NOT NULL")
             .select(F.when(F.col("is_found"), F.col("found.day")).otherwise(F.col("expired")).alias("day"),
                     "from_dialog", "request_id", "phone",
                     F.when(F.col("is_found"), "queue_found").otherwise("queue_expired").alias("kind"),
                     F.when(F.col("is_found"), F.col("found.first_case_id")).alias("case_id")))
    shown = cases.select("day", F.col("id").alias("case_id"), display_name(F.col("defendant")).alias("name"),
                         readable_date(F.col("date")).alias("date"), "time", "room")
    body = F.when(F.col("kind") == "queue_found", render(F.col("template"), {
        c: F.col(c) for c in ("name", "date", "time", "room")})).otherwise(F.col("template"))
    return (ended.join(shown, ["day", "case_id"], "left").join(wording(templates), "kind", "left")
            .select("day", F.lit("queued").alias("source"), "from_dialog", "request_id", "kind", "case_id", "phone",
                    body.alias("body")))

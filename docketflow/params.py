"""Run parameters: which daily file, and what "now" is.

Jobs take an explicit ``as_of`` instead of reading the clock.  When a caller
gives none, the newest landed file is today's work: ``as_of`` is noon UTC on
the day after that file's stamp, so the nightly load picks exactly that file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from docketflow.sources.tables import FEED_FILE_PREFIX, feed_file_for, latest_feed_date

NOON = dt.time(12, 0)


def file_for_as_of(as_of: dt.datetime) -> str:
    """The landing file the nightly load reads for ``as_of``: the previous UTC day's."""
    return feed_file_for(as_of.astimezone(dt.timezone.utc).date() - dt.timedelta(days=1)
                         if as_of.tzinfo else as_of.date() - dt.timedelta(days=1))


def as_of_for_day(day: dt.date) -> dt.datetime:
    """Noon UTC on ``day``."""
    return dt.datetime.combine(day, NOON, tzinfo=dt.timezone.utc)


def as_of_for_file(feed_file: str) -> dt.datetime:
    """The moment at which the nightly load reads this landing file."""
    stamp = feed_file.removeprefix(FEED_FILE_PREFIX)[:8]
    return as_of_for_day(dt.datetime.strptime(stamp, "%m%d%Y").date() + dt.timedelta(days=1))


def default_feed_file(lines: DataFrame) -> str:
    return feed_file_for(latest_feed_date(lines))


def default_as_of(lines: DataFrame) -> dt.datetime:
    return as_of_for_day(latest_feed_date(lines) + dt.timedelta(days=1))


def utc_date(as_of: dt.datetime) -> dt.date:
    return as_of.astimezone(dt.timezone.utc).date() if as_of.tzinfo else as_of.date()

"""Display formatting of names and hearing dates, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def display_name(defendant: Column) -> Column:
    """``LAST, FIRST`` to ``First Last``.

    With a comma, part two, a space and part one (further parts dropped);
    without one, the name alone.  Trimmed, then every run that starts with an
    ASCII word character and goes up to the next white space gets an upper
    first letter and lower rest.  Runs that start with another character are
    left alone, so ``ÉMILE`` becomes ``ÉMile``.
    """
    parts = F.split(defendant, ",", -1)
    swapped = F.when(F.size(parts) >= 2,
                     F.concat(F.get(parts, 1), F.lit(" "), F.get(parts, 0))).otherwise(defendant)
    trimmed = F.regexp_replace(swapped, r"^\s+|\s+$", "")
    tokens = F.regexp_extract_all(trimmed, F.lit(r"\w\S*|\W+"), 0)
    cased = F.transform(tokens, lambda t: F.when(
        t.rlike(r"^\w"),
        F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30))))
        .otherwise(t))
    return F.when(defendant.isNotNull(), F.array_join(cased, ""))


def ordinal_suffix(day: Column) -> Column:
    return (F.when(day.isin(1, 21, 31), F.lit("st"))
            .when(day.isin(2, 22), F.lit("nd"))
            .when(day.isin(3, 23), F.lit("rd"))
            .otherwise(F.lit("th")))


def readable_date(date: Column) -> Column:
    """``Thursday, Feb 1st``: weekday, short month, day and ordinal suffix."""
    return F.concat(F.date_format(date, "EEEE, MMM d"), ordinal_suffix(F.dayofmonth(date)))


def normal_name(defendant: Column) -> Column:
    """Upper-cased name with white space around commas removed and other runs
    of white space made one space, trimmed."""
    up = F.upper(defendant)
    no_comma_space = F.regexp_replace(up, r"\s*,\s*", ",")
    single = F.regexp_replace(no_comma_space, r"\s+", " ")
    return F.regexp_replace(single, r"^ | $", "")

"""Words as every operator of this package counts them.

A word is a maximal run of characters other than space and the ASCII controls
from tab to carriage return.  Other white space, such as a no-break space, is
part of a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda w: w != "")


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often
    ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def whole_row(docs: DataFrame) -> Column:
    """Every column as one value named ``kept``.  Helper columns beside it can't clash with
    any of them, and ``kept.*`` gives them back."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("kept")


def row_hash(docs: DataFrame) -> Column:
    """A hash of every column, equal for repeated rows."""
    return F.xxhash64(*[F.col(f"`{c}`").cast("string") for c in docs.columns])

"""Fingerprints that tell which paragraphs two versions of a text differ in.

A text is taken as the set of its paragraphs' digests.  Its fingerprint is an
invertible Bloom lookup sketch: every digest is added to one cell in each of three
rows, and a cell keeps only the exclusive or of its digests.  A digest carries a check
sum of itself, so a cell that holds a single one can be told.

Subtracting two fingerprints cell by cell cancels the common paragraphs, however
many there are.  A cell left with a single digest shows it; taking that digest out
of its other cells uncovers more, until all cells are empty.  If some stay
full, the sketch was too small for the difference: it is replaced by two of the
same size, each for the digests with one value of a further bit, and so on.
Large sets start with as many sketches as a difference of all their digests may need.

Everything is computed within the row, by SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow.llm.text import once

#: A paragraph is a line; a long one is cut at sentence ends, or else at 400 characters.
PARAGRAPH = r"[^\n]{100,400}?[.!?。]|[^\n]{1,400}|\n"
ROWS, PER_ROW = 3, 4
#: A digest's lowest bits are its check sum, its highest choose its cells, and
#: those between split large sets.
CHECK_BITS, CELL_BITS = 24, 2
SPLITS = 64 - CHECK_BITS - ROWS * CELL_BITS
#: Digests of both versions that a first sketch is expected to hold.
EXPECTED = 6

_CHECK = (1 << CHECK_BITS) - 1
_DIGESTS = "array<bigint>"


def paragraphs(text: Column) -> Column:
    """The paragraphs of a text without its line breaks; none for null."""
    return F.filter(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0)),
                    lambda p: p != "\n")


def _check_sum(digest: Column) -> Column:
    return F.hash(F.shiftright(digest, CHECK_BITS)).bitwiseAND(F.lit(_CHECK)).cast("long")


def paragraph_digest(paragraph: Column) -> Column:
    upper = F.xxhash64(paragraph).bitwiseAND(F.lit(~_CHECK))
    return upper.bitwiseOR(_check_sum(upper))


def paragraph_digests(text: Column) -> Column:
    """Digests of the distinct paragraphs."""
    return F.array_distinct(F.transform(paragraphs(text), paragraph_digest))


def sketch(digests: Column) -> Column:
    """The cells of a set of digests."""
    def place(digest: Column, row: int) -> Column:
        return F.shiftrightunsigned(digest, 64 - CELL_BITS * (row + 1)).bitwiseAND(F.lit(PER_ROW - 1))

    return F.array(*[F.aggregate(digests, F.lit(0).cast("long"), lambda total, d: F.when(
        place(d, row) == cell, total.bitwiseXOR(d)).otherwise(total))
        for row in range(ROWS) for cell in range(PER_ROW)])


def subtract(a: Column, b: Column) -> Column:
    """The sketch of the digests that only one of two sketches holds."""
    return F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))


def peel(cells: Column) -> Column:
    """The digests in a difference of sketches; null if it holds too many to tell."""
    def state(cells: Column, found: Column, new: Column) -> Column:
        return F.struct(cells.alias("cells"), found.alias("found"), new.alias("new"))

    def single(cells: Column) -> Column:
        return F.array_distinct(F.filter(cells, lambda x: x.bitwiseAND(F.lit(_CHECK)) == _check_sum(x)))

    def step(at: Column) -> Column:
        return once(subtract(at["cells"], sketch(at["new"])), lambda left: state(
            left, F.concat(at["found"], at["new"]), single(left)))

    return once(cells, lambda cells: F.aggregate(
        # Each round but the last empties a cell.
        F.sequence(F.lit(0), F.lit(ROWS * PER_ROW)), state(cells, F.array().cast(_DIGESTS), single(cells)),
        lambda at, _: F.when(F.size(at["new"]) > 0, step(at)).otherwise(at),
        lambda end: F.when(F.forall(end["cells"], lambda x: x == 0), end["found"])))


def difference(a: Column, b: Column) -> Column:
    """The digests that only one of two sets holds, recovered from their sketches."""
    pair = lambda a, b: F.struct(a.alias("a"), b.alias("b"))

    def halves(part: Column, bit: Column) -> Column:
        having = lambda digests, value: F.filter(digests, lambda d: F.getbit(d, bit) == value)
        return F.array(*[pair(having(part["a"], value), having(part["b"], value)) for value in (0, 1)])

    def step(state: Column, number: Column) -> Column:
        large = F.size(a) + F.size(b) > EXPECTED * F.pow(F.lit(2), number)
        tried = F.transform(state["open"], lambda part: F.struct(part.alias("part"), F.when(
            ~large, peel(subtract(sketch(part["a"]), sketch(part["b"])))).alias("found")))
        return once(tried, lambda tried: F.struct(
            F.flatten(F.transform(F.filter(tried, lambda t: t["found"].isNull()),
                                  lambda t: halves(t["part"], number + CHECK_BITS))).alias("open"),
            F.concat(state["found"], F.flatten(F.transform(
                tried, lambda t: F.coalesce(t["found"], F.array().cast(_DIGESTS))))).alias("found")))

    start = F.struct(F.array(pair(a, b)).alias("open"), F.array().cast(_DIGESTS).alias("found"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(SPLITS - 1)), start,
                       lambda state, number: F.when(F.size(state["open"]) > 0, step(state, number)).otherwise(state),
                       lambda state: state["found"])


def likeness(a: Column, b: Column, differing: Column) -> Column:
    """Common paragraphs as a share of all distinct ones of two versions; 1 if
    neither has any."""
    lone = F.size(differing)
    every = (F.size(a) + F.size(b) + lone) / 2
    return F.when(every > 0, 1 - lone / every).otherwise(F.lit(1.0))


def _compared(a: Column, b: Column) -> Column:
    return once(difference(a, b), lambda changes: F.struct(likeness(a, b, changes).alias("likeness"),
                                                           changes.alias("changes")))


def fingerprint(digests: Column) -> Column:
    """The sketch of a whole text as hexadecimal digits, cell by cell."""
    return F.array_join(F.transform(sketch(digests), lambda x: F.lpad(F.hex(x), 16, "0")), "")


def compare(versions: DataFrame, text: str, *others: str) -> DataFrame:
    """``versions`` with ``<column>_print`` for the text and each other version of it,
    and for each other version ``<column>_likeness`` and ``<column>_changes``: the
    digests of the paragraphs that only one of the two holds.  Existing columns of these names are replaced.

    Null counts as empty; an empty text has no paragraphs.  Order and
    repeats of paragraphs don't count, so texts that differ only in them have equal
    fingerprints.
    """
    names = [text, *others]
    added = [f"{c}_print" for c in names] + [f"{c}_{kind}" for c in others for kind in ("likeness", "changes")]
    sets = F.struct(*[paragraph_digests(F.col(f"`{c}`")).alias(f"s{k}") for k, c in enumerate(names)])
    kept = [F.col(f"`{c}`") for c in versions.columns if c not in added]

    def results(s: Column) -> Column:
        prints = [fingerprint(s[f"s{k}"]).alias(f"{c}_print") for k, c in enumerate(names)]
        pairs = [_compared(s["s0"], s[f"s{k}"]).alias(c) for k, c in enumerate(others, 1)]
        return F.struct(F.struct(*prints).alias("prints"), *pairs)

    found = versions.select(F.struct(*kept).alias("row"), once(sets, results).alias("found"))
    return found.select("row.*", "found.prints.*", *[F.col("found")[c][kind].alias(f"{c}_{kind}")
                                                     for c in others for kind in ("likeness", "changes")])


def changed_paragraphs(text: Column, digests: Column) -> Column:
    """The paragraphs of a text whose digests are listed, in order."""
    return F.filter(paragraphs(text), lambda p: F.array_contains(digests, paragraph_digest(p)))

"""Near-duplicate documents by SimHash fingerprints.

A text's fingerprint has 64 bits.  Each word shingle is hashed with XXH64, and
a bit is set if it is set in over half of the hashes, so texts that share most
shingles differ in few bits.

Fingerprints within ``max_distance`` bits are found by multi-index hashing.  If
two fingerprints cut into segments differ in d bits, some segment differs in at
most d / segments of them.  Every fingerprint therefore stands in one table per
segment under that segment's value, and probes each table with all values of the
small Hamming ball around its own.  The full distance confirms each match.
Only distinct fingerprints take part, so a group of copies of any size is one
entry; the linked fingerprints' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow.llm.text import row_hash, whole_row
from docketflow.operators.components import connected_components
from docketflow.sources.work import store

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEGMENTS = 2
BITS = 64
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text as an unsigned number; 0 if it has no words.
    A text with fewer words than a shingle counts as one shingle."""
    # bytes.lower() and bytes.split() know just ASCII letters and white space.
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    width = min(shingle_words, len(found))
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                       zip(starts[:len(found) - width + 1].tolist(), ends[width - 1:].tolist())],
                      dtype="<u8")
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        block = hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, row_hash and fingerprint (the 64 bits as a signed long) per row."""
    @F.pandas_udf("long")
    def bits(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            values = [fingerprint(t, shingle_words) for t in batch]
            yield pd.Series(np.array(values, dtype=np.uint64).view(np.int64))

    return docs.select("doc_id", row_hash(docs).alias("row_hash"), bits("text").alias("fingerprint"))


def linked_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE,
                        segments: int = SEGMENTS) -> DataFrame:
    """a, b: pairs of different fingerprints within ``max_distance`` bits.
    ``prints`` holds each fingerprint once."""
    cuts = [BITS * k // segments for k in range(segments + 1)]
    spans, radius = list(zip(cuts, cuts[1:])), max_distance // segments
    table = F.array(*[F.struct(F.lit(low).alias("segment"), _value(low, high).alias("value"))
                      for low, high in spans])
    probes = F.concat(*[_ball(low, high, radius) for low, high in spans])
    entries = prints.select(F.col("fingerprint").alias("b"), F.explode(table).alias("at"))
    asked = prints.select(F.col("fingerprint").alias("a"), F.explode(probes).alias("at"))
    return (asked.select("a", "at.segment", "at.value")
            .join(entries.select("b", "at.segment", "at.value"), ["segment", "value"])
            .filter((F.col("a") != F.col("b"))
                    & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
            .select("a", "b"))


def _value(low: int, high: int) -> Column:
    """Bits ``low`` to ``high`` of a fingerprint."""
    return F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit(_signed((1 << (high - low)) - 1)))


def _ball(low: int, high: int, radius: int) -> Column:
    """The segment's values to probe for: those within ``radius`` bits of its own."""
    value = _value(low, high)
    flips = F.array(*[F.lit(_signed(sum(1 << k for k in bits))) for size in range(radius + 1)
                      for bits in combinations(range(high - low), size)])
    if radius == 1:
        # Of two values one bit apart, the one that lacks the bit finds the other.
        flips = F.filter(flips, lambda flip: value.bitwiseAND(flip) == 0)
    return F.transform(flips, lambda flip: F.struct(F.lit(low).alias("segment"),
                                                    value.bitwiseXOR(flip).alias("value")))


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """doc_id, row_hash, fingerprint (16 hex digits) and component_id (the
    smallest doc_id of the group) for every row of ``docs``.

    Null and empty texts have fingerprint zero, which links like any other.
    Rows with a null doc_id belong to groups but do not name them.
    """
    found = store(fingerprints(docs, shingle_words), "fingerprints")
    distinct = store(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-prints")
    groups = connected_components(linked_fingerprints(distinct, max_distance, segments))
    named = store(distinct.join(groups, F.col("fingerprint") == F.col("node"), "left")
                  .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group")),
                  "groups")
    names = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return (found.join(named.join(names, "group").select("fingerprint", "component_id", "group"), "fingerprint")
            .select("doc_id", "row_hash", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id", "group"))


def one_per_group(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the row with
    the smallest doc_id stays (of rows that share it, one of them)."""
    first = (near_duplicates(docs, **options).groupBy("group")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash")).getField("row_hash").alias("row_hash")))
    # Equal rows share a hash; the join has sorted them next to each other.
    return (docs.select(whole_row(docs), row_hash(docs).alias("row_hash")).join(first, "row_hash", "left_semi")
            .dropDuplicates(["row_hash"]).select("kept.*"))

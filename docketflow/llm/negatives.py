"""Hard negatives for contrastive training, found by exact inner products.

For an anchor vector, the best-scoring rows of its own label are its positives.
A row of another label is a hard negative of a positive if its score is close
below the positive's, within a band of it.

Scores are whole numbers and exact.  They come from the method of the Four
Russians: an anchor's dimensions are cut into groups of eight, and the sums of
all 256 subsets of each group are tabulated once.  A candidate's components are
stored as bit planes, so that one byte holds one bit of eight dimensions and is
directly the index of a subset.  The score is the sum of the looked-up values,
shifted by the plane they belong to.

All rows are scored against all anchors in tiles: each task holds one bounded
block of anchors and one of rows, whatever their labels, and passes on only the
best few per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketflow.sources.work import store

POSITIVES = 5
NEGATIVES = 3
#: A negative scores at least and at most this percentage of its positive.
BAND = (50, 95)
SCALE = 256
#: Most anchors and most rows in one tile; they bound a task's memory.
TILE_ANCHORS = 32_768
TILE_ROWS = 65_536
#: Anchors whose tables are in use at once.
BLOCK = 64


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sum of every subset of each group of eight dimensions: group x 256 x
    anchor, for a matrix of anchor x dimension."""
    reach = int(np.abs(anchors.astype(float)).sum(axis=1).max(initial=0))
    kind = np.int16 if reach < 1 << 15 else np.int32 if reach < 1 << 31 else np.int64
    groups = anchors.T.reshape(-1, 8, len(anchors)).astype(kind)
    sums = np.zeros((len(groups), 256, len(anchors)), kind)
    for bit in range(8):
        # Subsets with this dimension are those of the earlier ones plus its value.
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, bit, None]
    return sums


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """Two's complement bits of a matrix of row x dimension, eight dimensions a
    byte: plane x group x row, the sign plane last."""
    widest = max(int(rows.max(initial=0)), ~int(rows.min(initial=0)))
    return np.stack([np.packbits((rows >> bit & 1).astype(bool), axis=1, bitorder="little").T
                     for bit in range(widest.bit_length() + 1)])


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products, anchor x row."""
    total = np.zeros((planes.shape[2], sums.shape[2]), np.int64)
    for number, plane in enumerate(planes[::-1]):
        found = sums[0][plane[0]]
        for table, subsets in zip(sums[1:], plane[1:]):
            found += table[subsets]
        # The highest plane holds the signs and counts negatively.
        total = (total << 1) + found if number else -found.astype(np.int64)
    return np.ascontiguousarray(total.T)


def best(found: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of the positions ``among`` with the highest scores, ties by position."""
    if len(among) > k:
        values = found[among]
        least = np.partition(values, -k)[-k]
        above = among[values > least]
        among = np.concatenate([above, among[values == least][:k - len(above)]])
    return among[np.argsort(-found[among], kind="stable")]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of whole numbers as rows, filled up with zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    rows = np.zeros((len(lists), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return rows


def _scored(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Each anchor's position with its scores against all rows of the tile."""
    lengths = [np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max(initial=1) for t in (anchors, rows)]
    width = -(-int(max(lengths)) // 8) * 8
    planes = bit_planes(_matrix(rows["vector"], width))
    for start in range(0, len(anchors), BLOCK):
        block = _matrix(anchors["vector"].slice(start, BLOCK), width)
        yield from enumerate(scores(subset_sums(block), planes), start)


def _tiles(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, work, schema: str) -> DataFrame:
    """``work(anchors, rows)`` for every block of anchors with every block of rows."""
    high = -(-n_anchors // TILE_ANCHORS)
    wide = max(-(-n_rows // TILE_ROWS), anchors.sparkSession.sparkContext.defaultParallelism)
    block = lambda n: F.pmod("row", F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("up", block(max(high, 1))).withColumn("across", every(wide))
    right = rows.withColumn("across", block(wide)).withColumn("up", every(max(high, 1)))
    return left.groupBy("up", "across").cogroup(right.groupBy("up", "across")).applyInArrow(work, schema)


def _positives(k: int):
    def work(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids, labels, numbers = (rows[c].to_numpy() for c in ("vec_id", "label", "row"))
        own, label = anchors["row"].to_numpy(), anchors["label"].to_numpy()
        out = [(np.zeros(0, np.int64),) * 3]
        for at, found in _scored(anchors, rows):
            top = best(found, np.flatnonzero((labels == label[at]) & (numbers != own[at])), k)
            out.append((np.full(len(top), own[at]), ids[top], found[top]))
        return pa.table([np.concatenate(c) for c in zip(*out)], names=["row", "positive_id", "positive_score"])
    return work


def _negatives(k: int, band: tuple[int, int]):
    def work(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        own, label = anchors["row"].to_numpy(), anchors["label"].to_numpy()
        positives = anchors["positive_scores"].to_pylist()
        out = [(np.zeros(0, np.int64),) * 4]
        for at, found in _scored(anchors, rows):
            others = np.flatnonzero(labels != label[at])
            values = found[others]
            for place, score in enumerate(positives[at]):
                low, high = -(-band[0] * score // 100), band[1] * score // 100
                top = best(found, others[(values >= low) & (values <= high)], k)
                out.append((np.full(len(top), own[at]), np.full(len(top), place), ids[top], found[top]))
        return pa.table([np.concatenate(c) for c in zip(*out)],
                        names=["row", "place", "negative_id", "negative_score"])
    return work


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, band: tuple[int, int] = BAND, scale: int = SCALE) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score: for every anchor and each of its positives, the best
    negatives in the band, ranked from 1.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` says which rows are
    anchors.  A component x counts as ``floor(scale * x)``.  Higher scores come
    first, ties by smaller vec_id.  Rows without id, label or vector, or with a
    null or non-finite component, take no part.  A shorter vector counts as
    filled up with zeros.  Repeated rows are rows of their own: they can be each other's
    positives, and an anchor that stands twice has its results twice.  Scores are
    exact as long as ``scale`` and they fit in 64 bits.  Anchors without positives, and
    positives without negatives in their band, give no rows.
    """
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    items = store(vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                                 & F.col("embedding").isNotNull() & finite)
                  .select("vec_id", "label", whole.alias("vector"),
                          F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")), "vectors")
    # Row numbers follow the stored files, so a task that runs again gives the same ones.
    items = store(items.withColumn("row", F.monotonically_increasing_id()), "numbered-vectors")
    rows = items.select("row", "vec_id", "label", "vector")
    anchors = store(items.filter("is_anchor").select("row", "vec_id", "label", "vector"), "anchors")
    sizes = anchors.count(), rows.count()

    near = _tiles(anchors.drop("vec_id"), rows, *sizes, _positives(positives),
                  "row long, positive_id long, positive_score long")
    order = Window.partitionBy("row").orderBy(F.desc("positive_score"), "positive_id")
    near = store(near.withColumn("place", F.row_number().over(order) - 1).filter(F.col("place") < positives),
                 "positives")
    listed = near.groupBy("row").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("place", "positive_score"))),
        lambda p: p["positive_score"]).alias("positive_scores"))
    far = _tiles(anchors.drop("vec_id").join(listed, "row"), rows, *sizes, _negatives(negatives, band),
                 "row long, place long, negative_id long, negative_score long")
    order = Window.partitionBy("row", "place").orderBy(F.desc("negative_score"), "negative_id")
    return (far.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
            .join(near, ["row", "place"]).join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))

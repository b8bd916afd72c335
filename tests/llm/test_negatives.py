"""Hard negatives equal those of a direct search over all pairs."""

import math

import numpy as np
from pyspark.sql import functions as F

from docketflow.llm.negatives import bit_planes, hard_negatives, scores, subset_sums


def test_scores_are_exact_inner_products():
    rng = np.random.default_rng(1)
    for reach in (1, 200, 1 << 20, 1 << 28):
        anchors = rng.integers(-reach, reach + 1, (5, 24))
        rows = rng.integers(-reach, reach + 1, (40, 24))
        assert (scores(subset_sums(anchors), bit_planes(rows)) == anchors @ rows.T).all()
    assert (scores(subset_sums(anchors), bit_planes(rows * 0)) == 0).all()


def _direct(rows, is_anchor, positives=5, negatives=3):
    """The same rule, row by row."""
    kept = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for at, (anchor, label, vector) in enumerate(kept):
        if not is_anchor(anchor):
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for n, (i, l, v) in enumerate(kept) if n != at)
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            band = [r for r in ranked if r[2] != label and 50 * -score <= 100 * -r[0] <= 95 * -score]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(band[:negatives], 1)]
    return sorted(out)


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")


def test_equals_the_direct_search(spark):
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.integers(3)), (rng.normal(size=11) / 3).round(2).tolist()) for i in range(300)]
    rows += [(i, 1, [0.5] * 11) for i in range(300, 340)]                 # ties
    rows += [(i, 2, [0.5] * 10 + [0.25]) for i in range(340, 350)]
    rows += [rows[20], (None, 1, [1.0] * 11), (360, None, [1.0] * 11), (370, 1, None), (380, 1, [1.0, None]),
             (390, 1, [math.nan] * 11), (400, 2, [math.inf] * 11), (410, 1, []), (420, 0, [1.0, 2.0])]
    docs = _vectors(spark, rows).withColumns({"row": F.lit("x"), "place": F.lit(0), "is_anchor": F.lit(1)})
    got = sorted(map(tuple, hard_negatives(docs, F.col("vec_id") % 10 == 0).collect()))
    assert got == _direct(rows, lambda i: i % 10 == 0) and len(got) > 100


def test_no_anchors_and_no_rows(spark):
    some = _vectors(spark, [(1, 1, [1.0]), (2, 1, [1.0])])
    assert hard_negatives(some, F.lit(False)).count() == 0
    assert hard_negatives(some, F.lit(True)).count() == 0
    assert hard_negatives(some.limit(0), F.lit(True)).count() == 0

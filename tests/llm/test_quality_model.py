"""The additive quality model: held-out accuracy and odd input."""

import os
import random

import numpy as np

from docketflow.llm.quality_model import (FEATURES, features, fit, good_documents, held_out, score_documents)
from pyspark.sql import functions as F


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    rows = (score_documents(docs, labels).filter("held_out").join(labels, "doc_id")
            .select("score", "predicted", "quality").toPandas())
    assert len(rows) > 500
    for label in (0, 1):
        assert (rows.predicted[rows.quality == label] == label).mean() > 0.95


def test_pairs_learn_what_single_features_cannot():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)
    new = rng.random((1000, 3))
    truth = (new[:, 0] > 0.5) != (new[:, 1] > 0.5)
    assert ((fit(x, y).score(new) > 0.5) == truth).mean() > 0.95


def test_held_out_rule(spark):
    import zlib
    ids = [*range(300), None]
    got = spark.createDataFrame([(k,) for k in ids], "doc_id long").select("doc_id", held_out(F.col("doc_id")).alias("h"))
    assert {r.doc_id: r.h for r in got.collect()} == {
        k: k is not None and zlib.crc32(str(k).encode()) % 3 == 1 for k in ids}


def test_odd_texts_and_missing_labels(spark):
    rng = random.Random(1)
    texts = ["", None, " \n", "a", "x" * 300_000, "w " * 100_000, "퟿ é"]
    assert all(len(features(t)) == len(FEATURES) and np.isfinite(features(t)).all() for t in texts)
    rows = [(k, t, 0.5) for k, t in enumerate(texts)] + [(None, "a b c", 0.1), (1, None, 0.2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    none = spark.createDataFrame([], "doc_id long, quality int")
    got = score_documents(docs, none).collect()
    assert len(got) == len(rows) and all(r.score == 0.5 and r.predicted == 1 for r in got)
    labels = spark.createDataFrame([(k, rng.randrange(2)) for k in range(5)] + [(None, 1), (2, None), (99, 1)],
                                   "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in score_documents(docs, labels).collect())
    assert good_documents(docs, none).columns == docs.columns
    assert score_documents(docs.limit(0), labels).count() == 0

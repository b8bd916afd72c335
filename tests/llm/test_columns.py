"""Operators leave columns alone that are named like their own helpers."""

import pytest
from pyspark.sql import functions as F

from docketflow.llm.decontaminate import clean_documents
from docketflow.llm.mixing import mixed_documents
from docketflow.llm.simhash import one_per_group
from docketflow.llm.url_filter import judge_urls

NAMES = ("row_hash", "copies", "copy", "kept", "best", "digest")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, f"text {k} " + " ".join(f"w{k}x{n}" for n in range(30)), "s") for k in range(5)] + [(None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns(
        {name: F.lit(name) for name in NAMES})


def test_filters_return_whole_rows(spark, docs):
    items = spark.createDataFrame([(1, "not in any of these documents at all")], "item_id long, text string")
    for kept in (one_per_group(docs), clean_documents(docs, items)):
        assert kept.columns == docs.columns
        assert sorted(map(repr, kept.collect())) == sorted(map(repr, docs.collect()))
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count()
    assert {r.copies for r in mixed.collect()} == {"copies"}


def test_url_verdicts(spark, docs):
    rules = spark.createDataFrame([("a.net", "/", "block")], "host string, path string, verdict string")
    got = judge_urls(docs.withColumn("url", F.lit("http://a.net/x")), rules).collect()
    assert len(got) == 6 and {(r.best, r.digest, r.rule, r.verdict) for r in got} == {("best", "digest", "a.net/", "block")}

"""The corpus pipeline as a whole: every stage's decision holds in the end."""

import corpus_pipeline
from docketflow.llm import decontaminate, simhash
from docketflow.llm.jobs import table
from tests.conftest import data_dir


def test_stages_take_effect(spark):
    folder = data_dir("sf0.001")
    docs = {r.doc_id: r for r in table(spark, folder, "documents").collect()}
    got = corpus_pipeline.run(spark, folder)
    assert got.columns == [*table(spark, folder, "documents").columns, "slot", "shard"]
    rows = got.collect()
    kept = {r.doc_id for r in rows}
    assert 0.3 * len(docs) < len(kept) < len(docs)
    assert all(tuple(r)[:5] == tuple(docs[r.doc_id]) for r in rows)
    once = got.drop("slot", "shard").dropDuplicates(["doc_id"])
    groups = simhash.near_duplicates(once)
    assert groups.count() == groups.select("component_id").distinct().count()
    assert decontaminate.find_leaks(once, table(spark, folder, "benchmark")).isEmpty()


def test_odd_documents_pass_through(spark, scratch):
    rows = [(None, None, None, None, None), (1, "", "en", "a", 0), (1, "", "en", "a", 0), (2, "one", None, None, 3)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    for name, schema in (("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    got = {(r.doc_id, r.text) for r in corpus_pipeline.run(spark, scratch).collect()}
    assert got <= {(r[0], r[1]) for r in rows}

"""Jobs over a folder of corpus tables: documents, pages, labels, benchmark.

Each takes a Spark session and the folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.llm import (decontaminate, mixing, page_text, quality_model, quality_rules, repeats,
                            secret_scan, sharding, simhash, url_filter)

#: Site rules of the crawl: host, path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the crawl's site rules let each page in."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return (url_filter.judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules)
            .select("page_id", "host", "path", "rule", "verdict"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard each document belongs to."""
    return (sharding.assign_shards(table(spark, folder, "documents").select("doc_id", "source"))
            .select("doc_id", "source", "slot", "shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes; good documents come first."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    quality = quality_model.quality_score(F.col("text"), quality_model.train(docs, table(spark, folder, "labels")))
    return (mixing.mix_sources(docs, quality=quality)
            .select("doc_id", "size", "source_size", "target", "taken", "copies"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of each document, and whether the rules keep it."""
    return (quality_rules.judge_quality(table(spark, folder, "documents"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document is in."""
    return (simhash.near_duplicates(table(spark, folder, "documents").select("doc_id", "text"))
            .select("doc_id", "fingerprint", "component_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learned from the labelled ones."""
    return quality_model.score_documents(table(spark, folder, "documents").select("doc_id", "text"),
                                         table(spark, folder, "labels"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts by rule, a digest of what the rules
    found, and all spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    ratio = secret_scan.train_ratio(secret_scan.labelled_tokens(docs))
    found = secret_scan.find_secrets(docs, ratio).select("doc_id", "secrets")
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    ruled = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", of_kind("assign").alias("n_assign"), of_kind("access").alias("n_access"),
                        of_kind("hex").alias("n_hex"), F.sha2(secret_scan.listed(ruled), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("secrets")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return (page_text.extract_text(table(spark, folder, "pages"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that stand elsewhere too."""
    found = repeats.find_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.cast("long").alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark passages, with the items (ids joined by
    commas) and the largest share of an item found."""
    leaks = decontaminate.find_leaks(table(spark, folder, "documents").select("doc_id", "text"),
                                     table(spark, folder, "benchmark"))
    return leaks.groupBy("doc_id").agg(
        F.array_join(F.sort_array(F.collect_set("item_id")), ",").alias("items"), F.max("overlap").alias("overlap"))

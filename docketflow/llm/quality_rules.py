"""Rules on the words and lines of a text, judged per document and per domain.

A document fails the base rules if it has fewer than ``MIN_WORDS`` words or if
more than ``MAX_REPEATED_PERCENT`` of them stand in three-word windows that the
text holds more than once.  Failures are then counted by domain.  Each domain's
failure rate is shrunk towards the rate of all domains by a beta prior fitted to
their spread, so a domain with few documents is not judged by them alone.  A
domain whose shrunk rate is above ``MAX_DOMAIN_RATE`` loses its other documents too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow.llm.text import once, words
from docketflow.sources.work import store

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_DOMAIN_RATE = 0.5

SYMBOLS = "#*$%&|<>"


def repeated_words(found: Column) -> Column:
    """How many of the words lie in a three-word window that occurs again."""
    def count(tokens: Column) -> Column:
        windows = F.transform(F.slice(tokens, 1, F.greatest(F.size(tokens) - 2, F.lit(0))),
                              lambda w, i: F.xxhash64(w, F.get(tokens, i + 1), F.get(tokens, i + 2)))
        return once(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0))
                    .otherwise(_covered(w)))
    return once(F.transform(found, lambda w: F.xxhash64(w)), count)


def _covered(windows: Column) -> Column:
    placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

    def again(order: Column) -> Column:
        value = lambda k: F.get(order, k).getField("w")
        twice = F.filter(order, lambda x, k: x["w"].eqNullSafe(value(k + 1))
                         | x["w"].eqNullSafe(value(k - 1)))
        return F.size(F.array_distinct(F.flatten(F.transform(
            twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))
    return once(placed, again)


def text_counts(docs: DataFrame, text: str = "text") -> dict[str, Column]:
    """Count columns of a whole text; all are 0 for a null or empty one."""
    value = F.coalesce(F.col(text), F.lit(""))
    found = words(value)
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = once(found, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words")))
    return {
        "counted": counted,
        "n_symbols": (F.length(value) - F.length(F.translate(value, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }


def domain_verdicts(judged: DataFrame, max_rate: float = MAX_DOMAIN_RATE) -> DataFrame:
    """domain, n_docs, n_failed, rate (shrunk) and domain_failed per domain.

    The prior has the mean and, as far as sampling does not explain it, the
    variance of the domains' own rates.  A single domain gets a prior worth one
    document.
    """
    domains = judged.groupBy("domain").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("base_failed").cast("int")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    spread = domains.agg(F.avg(rate).alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("variance"),
                         F.avg(1 / F.col("n_docs")).alias("per_doc"))
    noise = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("variance") - noise * F.col("per_doc"), F.lit(1e-6))
    prior = spread.select("mean", F.greatest(noise / between - 1, F.lit(1.0)).alias("strength"))
    shrunk = ((F.col("n_failed") + F.col("mean") * F.col("strength"))
              / (F.col("n_docs") + F.col("strength")))
    return (domains.crossJoin(F.broadcast(prior))  # one row
            .withColumn("rate", shrunk).withColumn("domain_failed", F.col("rate") > max_rate)
            .drop("mean", "strength"))


def judge_quality(docs: DataFrame, domain: str = "source", key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """doc_id, domain, the counts, base_failed and kept for every row of ``docs``.

    Null and empty texts have no words and fail.  A null domain is a domain of
    its own.  Repeated rows are judged alike; other columns are ignored.
    """
    counts = text_counts(docs, text)
    judged = (docs.select(F.col(key).alias("doc_id"), F.col(domain).alias("domain"),
                          *[c.alias(name) for name, c in counts.items()])
              .select("doc_id", "domain", "counted.n_words", "counted.word_chars", "n_symbols",
                      "n_dup_lines", "counted.n_repeat_words"))
    judged = store(judged.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))), "judged")
    verdicts = domain_verdicts(judged).select("domain", "domain_failed")
    return (judged.alias("d").join(verdicts.alias("v"), F.col("d.domain").eqNullSafe(F.col("v.domain")), "left")
            .select("d.*", (~F.col("base_failed") & ~F.col("domain_failed")).alias("kept")))

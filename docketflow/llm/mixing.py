"""Mix sources to target shares of a token budget.

Each source's target is its weight's share of the budget, but no more than
``MAX_EPOCHS`` times what the source holds; what is cut off goes to the other
sources by weight, until no target is above its limit.

A target is met by whole epochs of the source first.  The rest is drawn
without replacement by Efraimidis and Spirakis' scheme: every document gets an
exponential key, ``-ln(u) / weight``, with u from a hash of its row, so
better documents tend to come first and reruns agree.  Documents are taken in key
order while their running size fits.  One further document, whose size is
closest to the gap that is left, closes it.

Running sizes are summed in two levels.  Each source is cut into consecutive
ranges of keys of at most about ``ROWS_PER_RANGE`` documents; sizes add up inside a
range, and the totals of earlier ranges are added to them.  A source with a
third of all documents is thus spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketflow.llm.text import n_words, row_hash, whole_row
from docketflow.sources.work import store

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
ROWS_PER_RANGE = 5_000


def prose_weight(size: Column, chars: Column) -> Column:
    """Quality weight from 0.05 to 1: how close the characters per word, gaps
    included, are to the six that running text has in many languages."""
    per_word = chars / F.nullif(size, F.lit(0))
    return F.coalesce(F.greatest(F.lit(0.05), F.exp(-F.abs(F.log(per_word / 6)))), F.lit(0.05))


def source_targets(sources: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                   max_epochs: int = MAX_EPOCHS, budget: float | None = None) -> DataFrame:
    """source, source_size and target for one row per source.

    Sources take the weights in turn, ordered by code point with null last.
    The budget defaults to the size of all sources.  A source is at its limit
    exactly if its limit per weight is below the final level, so ordering by
    that ratio and summing from the top finds the level without iterating.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int") + 1)
    limit = F.col("source_size") * F.lit(float(max_epochs))
    total = F.lit(float(budget)) if budget is not None else F.sum("source_size").over(Window.partitionBy())
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    return (sources.withColumns({"weight": weight, "limit": limit, "budget": total})
            # The level if all sources with a lower ratio are at their limits and no other is.
            .withColumn("level", (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                        / F.sum("weight").over(onward))
            .withColumn("level", F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level")))
            # The first such source in order that stays within its limit sets the level for the rest.
            .withColumn("level", F.first("level", ignorenulls=True).over(
                by_ratio.rowsBetween(Window.unboundedPreceding, 0)))
            .select("source", "source_size", "n_docs",
                    F.coalesce(F.least("limit", F.col("level") * F.col("weight")), "limit").alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                max_epochs: int = MAX_EPOCHS, budget: float | None = None,
                quality: Column | str | None = None) -> DataFrame:
    """doc_id, row_hash, source, size, source_size, target, copies and taken
    (copies times size) for every row of ``docs``.

    ``docs`` has doc_id, source and text; ``quality`` is, or names, a weight
    from 0 to 1 per row, such as ``quality_model.quality_score`` (default:
    ``prose_weight``).  Null and empty texts have size 0 and are repeated as often as
    their source is in full.  A null source is a source.  Rows that are equal in every column share one draw.
    No rows give no rows.
    """
    if quality is None:
        quality = prose_weight(n_words(F.col("text")), F.length("text"))
    weight = F.col(quality) if isinstance(quality, str) else quality
    sized = store(docs.select("doc_id", "source", row_hash(docs).alias("row_hash"),
                              n_words(F.col("text")).alias("size"), weight.alias("weight")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                                         F.count(F.lit(1)).alias("n_docs")),
                             weights, max_epochs, budget)
    targets = store(targets.withColumn(
        "epochs", F.when(F.col("source_size") > 0,
                         F.floor(F.col("target") / F.nullif("source_size", F.lit(0)) + 1e-12)).otherwise(1))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "targets")

    same_source = F.col("d.source").eqNullSafe(F.col("t.source"))
    uniform = (F.pmod(F.xxhash64("row_hash", F.lit("mix")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = (sized.alias("d").join(targets.alias("t"), same_source)
             .select("d.*", "source_size", "target", "epochs", "rest", "n_docs")
             .withColumn("key", -F.log(uniform) / F.greatest(F.col("weight"), F.lit(1e-9)))
             # On this scale keys lie at most as densely as one source per unit, whatever
             # their weights, so no range is expected to hold more than ROWS_PER_RANGE.
             .withColumn("range", F.floor(F.when(F.col("key") < 1, F.col("key")).otherwise(1 + F.log("key"))
                                          * F.ceil(F.col("n_docs") / ROWS_PER_RANGE))))
    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = (Window.partitionBy("source").orderBy("range")
               .rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.withColumn("carried", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    # Ties, which are equal rows, get the same running size.
    inside = Window.partitionBy("source", "range").orderBy("key", "row_hash")
    running = (keyed.withColumn("upto", F.sum("size").over(inside)).alias("d")
               .join(ranges.alias("t"), same_source & (F.col("d.range") == F.col("t.range")))
               .select("d.*", (F.col("upto") + F.col("carried")).alias("running")))
    drawn = store(running.withColumn("drawn", (F.col("running") <= F.col("rest")) & (F.col("size") > 0)),
                  "drawn")

    gaps = drawn.groupBy("source").agg(
        (F.first("rest") - F.coalesce(F.sum(F.when(F.col("drawn"), F.col("size"))), F.lit(0))).alias("gap"))
    off = F.abs(F.col("gap") - F.col("size"))
    last = (drawn.filter("NOT drawn AND size > 0").alias("d").join(gaps.alias("t"), same_source)
            .filter(off < F.col("gap"))
            .groupBy("d.source").agg(F.min(F.struct(off, "key", "row_hash")).getField("row_hash").alias("last_row")))
    extra = F.col("drawn") | F.coalesce(F.col("row_hash") == F.col("last_row"), F.lit(False))
    return (drawn.alias("d").join(last.alias("t"), same_source, "left")
            .withColumn("copies", (F.col("epochs") + extra.cast("int")).cast("int"))
            .select("doc_id", "row_hash", "d.source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as ``mix_sources`` takes them."""
    copies = (mix_sources(docs, **options).filter("copies > 0")
              .select("row_hash", "copies").distinct())
    return (docs.select(whole_row(docs), row_hash(docs).alias("row_hash")).join(copies, "row_hash")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("kept.*"))

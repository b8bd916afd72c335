"""A Merkle manifest of a dataset: one digest for all documents, and for each
document a short proof that it is one of them, unchanged.

Documents are the leaves.  Those of a source form a tree, whose nodes are the
digests of up to three consecutive nodes one level down; the roots of the
sources form a tree in the same way.

Every node carries the interval of leaf ranks it covers.  Intervals are nested,
so the ancestor of a leaf at some level is the node that covers its rank, and
its key is the rank divided by the width of that level.  Joining on that key
attaches ancestors.  The siblings on the way up are what a parent's interval covers
besides the node itself: the part before it and the part after it.

Levels are worked through in bands of four: a row holds the up to 81
nodes below one ancestor with the three levels between, so that even a source
with most of the documents is spread over many small rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow.llm.ranks import ranked
from docketflow.llm.text import once
from docketflow.sources.work import store

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 3
BAND = 4


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf(*values: Column) -> Column:
    """Digest of a document's values, each with its length in bytes, so that no two
    different lists of values run together; ``-`` stands for null."""
    framed = lambda v: F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
    return digest(*[framed(v.cast("string")) for v in values])


def fold(start: Column, path: Column) -> Column:
    """The root that a leaf digest leads to along its path of siblings."""
    return F.aggregate(path, start, lambda node, beside: digest(beside["left"], node, beside["right"]))


def siblings(path: Column) -> Column:
    """All sibling digests of a path, level by level and left to right."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), "")


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda node: node["digest"]), "")


def _parents(nodes: Column) -> Column:
    """The nodes one level up: each covers a run of up to three."""
    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(RUN))
    return F.transform(starts, lambda at: once(F.slice(nodes, at, RUN), lambda run: F.struct(
        run[0]["low"].alias("low"), F.element_at(run, -1)["high"].alias("high"),
        F.sha2(_joined(run), 256).alias("digest"))))


def _bands(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels above ``nodes`` (tree, n_leaves, low, high, digest), band by
    band, and the root of each tree.  ``largest`` is the most leaves of a tree."""
    bands, level = [], 0
    while not bands or RUN ** level < largest:
        wide = RUN ** (level + BAND)
        band = (nodes.groupBy("tree", "n_leaves", F.floor(F.col("low") / wide).alias("bucket"))
                .agg(F.sort_array(F.collect_list(F.struct("low", "high", "digest"))).alias(f"level{level}")))
        for at in range(level, level + BAND):
            below = F.col(f"level{at}")
            # A tree ends where one node covers all its leaves.
            band = band.withColumn(f"level{at + 1}", F.when(F.col("n_leaves") > RUN ** at, _parents(below))
                                   .otherwise(below))
        bands.append(store(band, "tree-band"))
        level += BAND
        nodes = bands[-1].select("tree", "n_leaves", F.explode(f"level{level}").alias("top")).select(
            "tree", "n_leaves", "top.*")
    return bands, nodes.select("tree", F.col("digest").alias("tree_root"))


def _attach(nodes: DataFrame, band: DataFrame, level: int) -> DataFrame:
    """``nodes`` (tree, low, ...) with ``path``: their siblings at each level of
    the band, then the path of the ancestor above it."""
    wide, low = RUN ** (level + BAND), F.col("n.low")
    steps = []
    for at in range(level, level + BAND):
        parent = low - low % RUN ** (at + 1)
        first = F.floor((parent - F.col("a.bucket") * wide) / RUN ** at).cast("int") + 1
        beside = once(F.slice(F.col(f"a.level{at}"), first, RUN), lambda run: F.struct(
            _joined(F.filter(run, lambda node: node["high"] <= low)).alias("left"),
            _joined(F.filter(run, lambda node: node["low"] > low)).alias("right")))
        steps.append(F.when(F.col("a.n_leaves") > RUN ** at, beside))
    within = F.filter(F.array(*steps), lambda step: step.isNotNull())
    covers = (F.col("n.tree") == F.col("a.tree")) & (F.floor(low / wide) == F.col("a.bucket"))
    return (nodes.alias("n").join(band.alias("a"), covers)
            .select("n.*", F.concat(within, "a.path").alias("path"), "a.subroot", "a.root"))


def _proofs(leaves: DataFrame, bands: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``leaves`` with path, subroot and root, handed down from ``tops``
    (tree, path, subroot, root) through the bands."""
    above = bands[-1].join(tops, "tree")
    for number in range(len(bands) - 1, 0, -1):
        level = number * BAND
        lower = bands[number - 1].withColumn("low", F.col("bucket") * RUN ** level)
        above = store(_attach(lower, above, level), "tree-paths")
    return _attach(leaves, above, 0)


def _largest(trees: DataFrame) -> int:
    return trees.agg(F.max("n_leaves")).first()[0] or 0


def build_manifest(docs: DataFrame, *carried: Column, fields: tuple[str, ...] = FIELDS,
                   source: str = "source", key: str = "doc_id") -> DataFrame:
    """key, leaf, subroot, root, path and the ``carried`` columns for every row.

    ``leaf`` is the digest of the row's ``fields``, ``subroot`` that of its source and
    ``root`` that of the dataset.  ``path`` lists, from the leaf up to the root,
    the sibling digests to the left and right; ``fold`` leads along it.  Leaves
    stand in order of the key, nulls first and equal keys by digest; a null
    source is a source and comes first.  Repeated rows are leaves of their own.  No rows
    give no rows.
    """
    leaves = store(docs.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"),
                               leaf(*[F.col(f) for f in fields]).alias("digest"),
                               F.struct(F.lit(0).alias("_"), *carried).alias("carried")), "leaves")
    leaves = ranked(leaves, "source", "key", "digest")
    trees = ranked(leaves.groupBy("source").agg(F.min("rank").alias("start"), F.count("*").alias("n_leaves")),
                   "source").withColumnRenamed("rank", "tree")
    trees = store(trees, "trees")
    same = F.col("l.source").eqNullSafe(F.col("t.source"))
    low = F.col("l.rank") - F.col("t.start")
    leaves = store(leaves.alias("l").join(trees.alias("t"), same).select(
        "t.tree", "t.n_leaves", low.alias("low"), (low + 1).alias("high"), "digest", "key", "carried"), "placed-leaves")
    bands, subroots = _bands(leaves.select("tree", "n_leaves", "low", "high", "digest"), _largest(trees))

    subroots = store(subroots, "subroots")
    n_trees = subroots.count()
    tops = subroots.select(F.lit(0).alias("tree"), F.lit(n_trees).alias("n_leaves"), F.col("tree").alias("low"),
                           (F.col("tree") + 1).alias("high"), F.col("tree_root").alias("digest"))
    top_bands, root = _bands(tops, n_trees)
    ends = root.select("tree", F.array().cast("array<struct<left:string,right:string>>").alias("path"),
                       F.lit(None).cast("string").alias("subroot"), F.col("tree_root").alias("root"))
    tops = store(_proofs(tops, top_bands, ends).select(F.col("low").alias("tree"), "path",
                                                       F.col("digest").alias("subroot"), "root"), "source-paths")
    names = [c for c in leaves.schema["carried"].dataType.names if c != "_"]
    return _proofs(leaves, bands, tops).select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "path",
        *[F.col("carried")[c].alias(c) for c in names])

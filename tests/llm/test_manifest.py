"""The manifest equals one built level by level in plain Python."""

import hashlib
import random

from pyspark.sql import functions as F

from docketflow.llm.manifest import build_manifest, fold, leaf, siblings
from docketflow.llm.ranks import ranked


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(values):
    return _sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes):
    """Root, and each leaf's list of (left, right) siblings."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            start = place - place % 3
            path.append(("".join(nodes[start:place]), "".join(nodes[place + 1:start + 3])))
        nodes = [_sha(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
        places = [p // 3 for p in places]
    return nodes[0], paths


def _direct(rows):
    """doc_id, leaf, subroot, root and path of rows (doc_id, source, lang, n_chars, text)."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        leaves = sorted(((r[0] is not None, r[0] or 0, _leaf(r)) for r in rows if r[1] == source))
        trees.append((leaves, *_tree([x[2] for x in leaves])))
    root, tops = _tree([t[1] for t in trees])
    return sorted((found if known else None, digest, subroot, root, path + top)
                  for (leaves, subroot, paths), top in zip(trees, tops)
                  for (known, found, digest), path in zip(leaves, paths)) if rows else []


def _built(docs):
    return [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in build_manifest(docs).collect()]


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")


def _order(row):
    return (row[0] is not None, row[0] or 0, row[1])


def test_equals_the_plain_construction(spark):
    rng = random.Random(3)
    rows = [(i, f"s{min(int(rng.expovariate(1)), 6)}", "en", i * 7, "é" * rng.randrange(9)) for i in range(1, 900)]
    rows += [(1000 + i, f"host{i}", None, None, None) for i in range(90)]     # many sources of one document
    rows += [(2000, None, "", 0, ""), (2001, None, "x", 1, "y")]
    docs = _docs(spark, rows).withColumns({"path": F.lit(1), "rank": F.lit(2), "root": F.lit("r")})
    rng.shuffle(rows)
    assert sorted(_built(docs), key=_order) == sorted(_direct(rows), key=_order)


def test_sizes_around_full_runs(spark):
    for n in (1, 2, 3, 4, 9, 10, 81, 82, 244):
        rows = [(i, "a", "en", 1, str(i)) for i in range(n)]
        assert sorted(_built(_docs(spark, rows))) == _direct(rows), n


def test_repeated_rows_and_null_ids(spark):
    rows = [(None, "a", "en", 1, "x"), (None, "a", "en", 1, "w"), (5, "a", "en", 1, "x"), (5, "a", "en", 1, "x"), (4, None, "", 0, None)]
    built = build_manifest(_docs(spark, rows)).select("leaf", "root", fold(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert sorted(r.leaf for r in built) == sorted(map(_leaf, rows))
    assert {r.folded for r in built} == {r.root for r in built} and len({r.root for r in built}) == 1
    assert build_manifest(_docs(spark, rows).limit(0)).count() == 0


def test_a_changed_document_leads_to_another_root(spark):
    rows = [(i, "a", "en", 1, "one\ntwo") for i in range(20)]
    changed = leaf(*[F.lit("onetwo") if f == "text" else F.col(f) for f in ("doc_id", "source", "lang", "n_chars", "text")])
    built = build_manifest(_docs(spark, rows), changed.alias("changed"))
    got = built.select(fold(F.col("changed"), F.col("path")) == F.col("root"), F.length(siblings(F.col("path"))) % 64).collect()
    assert len(got) == 20 and all(tuple(r) == (False, 0) for r in got)


def test_ranks_follow_the_order(spark):
    values = [random.Random(4).randrange(50) for _ in range(500)]
    rows = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v long, i long").repartition(7)
    got = sorted((r["rank"], r.v, r.i) for r in ranked(rows, "v", "i").collect())
    assert got == [(n, v, i) for n, (v, i) in enumerate(sorted(zip(values, range(500))))]

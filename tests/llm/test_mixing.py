"""Source mixing: targets, budgets, epochs and repeatability."""

from collections import defaultdict

from docketflow.llm.mixing import mix_sources, mixed_documents, source_targets


def water_level(sizes, weights, epochs=3):
    """Reshare what is above each limit until none is."""
    left, open_, target = float(sum(sizes.values())), dict(weights), {}
    while open_:
        total = sum(open_.values())
        over = [s for s, w in open_.items() if left * w / total > epochs * sizes[s]]
        if not over:
            return target | {s: left * w / total for s, w in open_.items()}
        for s in over:
            target[s] = epochs * sizes[s]
            del open_[s]
        left = sum(sizes.values()) - sum(target.values())
    return target


def test_targets_match_repeated_resharing(spark):
    for sizes in ({"a": 10, "b": 1000, "c": 5, None: 70, "d": 0}, {"a": 1}, {"a": 3, "b": 900, "c": 900},
                  {"a": 0, "b": 0}):
        order = sorted(sizes, key=lambda s: (s is None, s or ""))
        want = water_level(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)})
        frame = spark.createDataFrame([(s, n, 1) for s, n in sizes.items()],
                                      "source string, source_size long, n_docs long")
        got = {r.source: r.target for r in source_targets(frame).collect()}
        assert got.keys() == want.keys()
        for s in want:
            assert abs(got[s] - want[s]) < 1e-6, (sizes, got, want)


def corpus(spark):
    rows = []
    for k in range(1500):
        source = None if k % 11 == 0 else "abcd"[min(k % 7, 3)]
        rows.append((k, "word " * (k * 37 % 90), source, "en"))
    rows += [(7000, None, "a", None), (7001, "", "e", "en")] + [(7002, "x " * 30, "a", "en")] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")


def test_taken_words_meet_the_targets(spark):
    docs = corpus(spark)
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r.taken == r.copies * r.size and 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    for s, t in target.items():
        assert abs(taken[s] - t) <= 60, s
    # A source is repeated in full before any of its documents gets one copy more.
    for s in target:
        copies = {r.copies for r in rows if r.source == s and r.size}
        assert not copies or max(copies) - min(copies) <= 1
    again = mix_sources(docs.repartition(5)).collect()
    key = lambda r: (r.doc_id, r.copies)
    assert sorted(map(key, rows)) == sorted(map(key, again))


def test_documents_come_as_often_as_taken(spark):
    docs = corpus(spark)
    copies = defaultdict(int)
    for r in mix_sources(docs).collect():
        copies[r.doc_id] += r.copies
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    got = defaultdict(int)
    for r in mixed.collect():
        got[r.doc_id] += 1
    assert got == {k: n for k, n in copies.items() if n}
    assert mixed_documents(docs.limit(0)).count() == 0


def test_better_documents_come_first(spark):
    rows = [(k, "w " * 10, "b", 9.0 if k % 2 else 0.2) for k in range(2000)]
    rows += [(k, "w " * 10, "a", 1.0) for k in range(2000, 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score double")
    taken = [r.doc_id % 2 for r in mix_sources(docs, quality="score").collect()
             if r.source == "b" and r.copies]
    assert sum(taken) > 0.8 * len(taken) > 0

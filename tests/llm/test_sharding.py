"""Balance, stability and completeness of shard placement."""

from collections import Counter

import pytest

from docketflow.llm.sharding import assign_shards, fill_slots


def test_slots_are_shared_evenly_and_move_little():
    names = [f"s{k}" for k in range(12)]
    before = fill_slots(names, 2003)
    counts = Counter(before)
    assert set(counts) == set(names) and max(counts.values()) - min(counts.values()) <= 1
    after = fill_slots(names[:-1], 2003)
    moved = sum(a != b for a, b in zip(before, after) if a != names[-1])
    assert moved < 0.25 * 2003


def test_bad_tables_are_refused():
    for shards, size in (([], 7), (["a", "a"], 7), (["a"], 9), (["a", "b", "c"], 2)):
        with pytest.raises(ValueError):
            fill_slots(shards, size)


def test_every_row_is_placed_once_and_equal_keys_together(spark):
    rows = [(k % 50 if k % 7 else None, "x" * k, f"old{k}") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    placed = assign_shards(docs, ["a", "b", "c"], table_size=101)
    assert placed.columns == ["doc_id", "text", "slot", "shard"]
    got = placed.collect()
    assert sorted((r.doc_id or -1, r.text) for r in got) == sorted((r[0] or -1, r[1]) for r in rows)
    homes = {}
    for r in got:
        assert r.shard in ("a", "b", "c")
        assert homes.setdefault(r.doc_id, r.shard) == r.shard
    assert assign_shards(docs.limit(0)).count() == 0

"""Removed passages against a direct search for every window."""

import random
from collections import Counter

import numpy as np
import pytest

from docketflow.llm import repeats
from docketflow.llm.rolling import prefix_hashes, substring_hashes, window_hashes


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - length + 1):
            if seen[d[k:k + length]] > 1:
                gone[k:k + length] = True
        edges = np.flatnonzero(np.diff(np.concatenate(([False], gone))))
        out.append((len(d), list(zip(edges[::2].tolist(), edges[1::2].tolist())),
                    bytes(b for b, g in zip(d, gone) if not g)))
    return out


def corpus():
    rng = random.Random(12)
    some = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [some(n) for n in (199, 200, 201, 230, 700)]
    texts = [some(rng.randrange(600)) + rng.choice(shared) + some(rng.randrange(300)) for _ in range(60)]
    texts += [some(30) + shared[4][k:k + 260] + some(20) for k in range(0, 400, 37)]
    edited = [list(some(900)) for _ in range(4)]
    for base in edited:
        for _ in range(4):
            texts.append("".join(base))
            base[rng.randrange(len(base))] = "#"
    return texts + texts[:4] + ["", None, "x" * 199, "y" * 200, "z" * 201, "ab" * 400, shared[1], some(5000) * 2]


@pytest.mark.parametrize("part, piece, windows", [(4096, 1 << 20, 100_000), (3, 300, 500)])
def test_removed_bytes_match_direct_search(spark, monkeypatch, part, piece, windows):
    for name, value in (("PART", part), ("PIECE", piece), ("WINDOWS", windows)):
        monkeypatch.setattr(repeats, name, value)
    texts = corpus()
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id long, text string, kept string")
    rows = {r.doc_id: r for r in repeats.find_repeats(docs).collect()}
    assert len(rows) == len(texts)
    for k, want in enumerate(plain(texts, 200)):
        r = rows[k]
        assert (r.n_bytes, [(s.start, s.end) for s in r.spans], bytes(r.kept)) == want, k


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.find_repeats(docs).count() == 0


def test_hashes_of_equal_substrings_agree():
    data = np.frombuffer(b"abcabcabcxabc" * 40, np.uint8)
    prefixes = prefix_hashes(data)
    by_hash, by_bytes = {}, {}
    for k, h in enumerate(window_hashes(prefixes, 7).tolist()):
        by_hash.setdefault(h, set()).add(k)
        by_bytes.setdefault(data[k:k + 7].tobytes(), set()).add(k)
    assert sorted(by_hash.values(), key=min) == sorted(by_bytes.values(), key=min)
    assert substring_hashes(prefixes, np.array([3]), np.array([10]))[0] == window_hashes(prefixes, 7)[3]


def test_long_texts_are_hashed_in_pieces():
    data = np.random.default_rng(6).integers(0, 256, 3 * repeats.PIECE + 77, dtype=np.uint8)
    _, _, start, end = repeats.stretches(data)
    assert start[0] == 0 and end[-1] == len(data) and (end[:-1] - repeats.LENGTH + 1 == start[1:]).all()

"""Fingerprints and groups against brute force."""

import random
import re

import xxhash

from docketflow.llm.simhash import fingerprint, linked_fingerprints, near_duplicates, one_per_group


def plain(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def corpus():
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abÉéß Z") for _ in range(rng.randrange(1, 5)))
    texts = []
    for _ in range(25):
        words = [word() for _ in range(rng.randrange(150, 400))]
        texts.append(" ".join(words))
        for _ in range(3):
            words[rng.randrange(len(words))] = word()
            texts.append("\t".join(words).upper() if rng.random() < 0.2 else "\n ".join(words))
    return texts + texts[:5] + ["", None, " \n", "one", "one two", "One  Two", "a b c", "w " * 30_000]


def groups(prints, distance):
    label = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= distance and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return label


def test_fingerprints_and_groups_match_brute_force(spark):
    texts = corpus()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = [plain(t) for t in texts]
    assert [fingerprint(t) for t in texts] == prints
    assert [int(rows[k].fingerprint, 16) for k in range(len(texts))] == prints
    assert [rows[k].component_id for k in range(len(texts))] == groups(prints, 2)


def test_links_lose_no_pair(spark):
    rng = random.Random(6)
    base = [rng.getrandbits(64) for _ in range(30)]
    prints = {0, (1 << 64) - 1, *base}
    for x in base:
        for flips in (1, 2, 3):
            for _ in range(6):
                prints.add(x ^ sum(1 << b for b in rng.sample(range(64), flips)))
    signed = [(x - (1 << 64) if x >> 63 else x,) for x in prints]
    frame = spark.createDataFrame(signed, "fingerprint long")
    for distance, segments in ((2, 2), (3, 2), (3, 4), (2, 1)):
        got = {frozenset((r.a % (1 << 64), r.b % (1 << 64)))
               for r in linked_fingerprints(frame, distance, segments).collect()}
        assert got == {frozenset((a, b)) for a in prints for b in prints
                       if a != b and (a ^ b).bit_count() <= distance}


def test_one_document_of_each_group_stays(spark):
    texts = corpus()
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(3, texts[3], "x"), (None, texts[3], "x"), (None, "lonely", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(x for x in ids if x is not None) == sorted(set(groups([plain(t) for t in texts], 2)))
    assert ids.count(None) == 1
    assert one_per_group(docs.limit(0)).count() == 0

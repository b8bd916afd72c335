"""Benchmark leaks planted in made-up text, and the pieces of the search."""

import random

import numpy as np

from docketflow.llm.decontaminate import (PIECE, clean_documents, common_length, cut_text, find_leaks, stretches,
                                          term_weights, word_hashes)


def test_words_ignore_case_and_marks():
    hashes, owner = word_hashes(["The cat, the CAT!", None, "", "été cat\n x1"])
    assert owner.tolist() == [0, 0, 0, 0, 3, 3, 3]
    the, cat, the2, cat2, _, cat3, _ = hashes.tolist()
    assert the == the2 and cat == cat2 == cat3 != the


def test_common_length():
    rng = random.Random(3)
    for _ in range(100):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(1, 9))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert common_length(np.array(a), np.array(b)) == table[-1][-1]


def test_planted_passages_are_found_and_clean_text_is_left(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 8))) for _ in range(3000)]
    common = vocabulary[:40]
    say = lambda n: [rng.choice(common if rng.random() < 0.5 else vocabulary) for _ in range(n)]
    items = [say(rng.randrange(12, 60)) for _ in range(60)]
    rows, leaked = [], {}
    for k in range(600):
        text = say(rng.randrange(20, 400))
        if k % 3 == 0:
            item = rng.randrange(len(items))
            passage = list(items[item])
            if k % 2:  # a word in ten replaced
                for at in range(4, len(passage), 10):
                    passage[at] = "xyz"
            cut = rng.randrange(len(text))
            text[cut:cut] = passage
            leaked[k] = item
        rows.append((k, " ".join(text).capitalize(), "x"))
    rows += [(900, None, None), (901, "", "x"), (None, " ".join(items[0]), "x"), (902, " ".join(items[1]) * 400, "x")] + rows[:1]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)] + [(98, None), (99, ""), (97, "a b")],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    want = set(leaked.items()) | {(None, 0), (902, 1)}
    assert len(found & want) >= 0.97 * len(want)
    assert not found - want
    kept = clean_documents(docs, benchmark)
    assert kept.columns == docs.columns
    assert kept.count() == len(rows) - len({d for d, _ in found}) - ((0, leaked[0]) in found)
    assert find_leaks(docs.limit(0), benchmark).count() == 0
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_a_paraphrase_needs_its_answer(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    question, answer, other = [word() for _ in range(20)], [word(), word()], [word() for _ in range(800)]
    loose = [w if k % 3 else word() for k, w in enumerate(question)]
    docs = spark.createDataFrame([(1, " ".join(other[:300] + loose + answer + other[300:])),
                                  (2, " ".join(other[:300] + loose + other[300:]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(question), " ".join(answer))],
                                      "item_id long, text string, answer string")
    assert [r.doc_id for r in find_leaks(docs, benchmark).collect()] == [1]


def test_items_of_words_that_hardly_any_document_holds(spark):
    rng = random.Random(8)
    items = [[f"rare{k}x{n}" for n in range(20)] for k in range(40)]
    common = [f"word{n}" for n in range(50)]
    rows = [(k, " ".join(rng.choices(common, k=12))) for k in range(20_000)]
    for k, item in enumerate(items):
        around = rng.choices(common, k=30)
        rows.append((100_000 + k, " ".join(around + item[:9] + ["changed"] + item[10:] + around)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate([*items, common])],
                                      "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == {
        (100_000 + k, k) for k in range(len(items))}


def test_scripts_without_spaces_are_split_into_characters():
    def count(text):
        return len(word_hashes([text])[0])
    assert count("今日は、いい天気。") == 7 and count("ภาษาไทย") == 7 and count("𠀀𠀁") == 2
    assert count("été “naïve” Straße") == 3 and count("안녕하세요 세계") == 2 and count("第3章abc") == 4
    hashes, owner = word_hashes(["中文", "x中", "文"])
    assert owner.tolist() == [0, 0, 1, 1, 2] and hashes[0] == hashes[3] and hashes[1] == hashes[4]


def test_short_items_and_items_without_spaces(spark):
    question = "地球から月までの距離はおよそ何キロメートルですか"
    docs = spark.createDataFrame([
        (1, f"昨日の試験に{question}という問題が出ました。"), (2, "地球は丸い。月も丸い。"), (3, "They asked: who WROTE Hamlet? Nobody knew."),
        (4, "Hamlet, who wrote letters"), (5, "who wrote"), (6, "Hamlet"), (7, "一加一等于几？")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, question), (2, "Who wrote Hamlet?"), (3, "一加一")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == {(1, 1), (3, 2), (7, 3)}


def test_a_word_counts_once_in_a_passage(spark):
    texts = [[0] * 60 + [1], [1, -1], [1] * 65, [2], []]
    rows = [(np.array(words, np.int32).tobytes(),) for words in texts]
    weights = term_weights(spark.createDataFrame(rows, "words binary"), 4)
    assert np.allclose(weights, np.log(7 / (np.array([1, 4, 1, 0]) + 1)))


def test_long_texts_are_cut_between_words():
    text = "Some words, 中文。 and more-of them " * (PIECE // 10)
    parts = list(cut_text(text))
    assert "".join(parts) == text and max(map(len, parts)) < PIECE + 10
    assert np.array_equal(word_hashes(parts)[0], word_hashes([text])[0])
    assert list(cut_text("")) == [""] and len(list(cut_text("x" * 3 * PIECE))) == 1


def test_stretches_of_long_texts_share_words():
    sizes = [3, 0, 2 * PIECE + 5, PIECE, 1]
    texts = [np.arange(n, dtype=np.int32) for n in sizes]
    for shared in (0, 7):
        seen = [[] for _ in texts]
        for owners, words, first in stretches([t.tobytes() for t in texts], shared):
            assert len(words) <= 2 * PIECE + shared
            for k, a, b in zip(owners, first, first[1:]):
                seen[k].append(words[a:b])
        for text, parts in zip(texts, seen):
            assert all(len(p) <= PIECE + shared for p in parts)
            assert np.array_equal(np.concatenate([p[shared * (n > 0):] for n, p in enumerate(parts)]), text)


def test_items_at_the_cuts_of_a_long_text(spark):
    rng = random.Random(9)
    vocabulary = [f"w{k}" for k in range(5000)]
    items = [rng.choices(vocabulary, k=30) for _ in range(8)]
    text = [f"f{k % 9973}" for k in range(3 * PIECE)]
    for k, item in enumerate(items[:-1]):  # around the first cut and the second; one word of each differs
        at = PIECE * (1 + k % 2) - 35 + 17 * k
        text[at:at + 30] = item[:20] + ["other"] + item[21:]
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(text[:500]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()]
    assert sorted(found) == [(1, k) for k in range(len(items) - 1)]

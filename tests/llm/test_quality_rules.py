"""Text counts and verdicts against a plain per-text version."""

import random
import re

from docketflow.llm.quality_rules import judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    hit = {k + d for k, w in enumerate(windows) if windows.count(w) > 1 for d in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 50 or 100 * len(hit) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(hit), failed)


def texts():
    rng = random.Random(8)
    made = [" ".join(rng.choice("a b c dd é# \u00a0x \U0001f600 ||").split(" ")[0] or "a"
                     for _ in range(rng.randrange(90))) for _ in range(30)]
    made += [" ".join(rng.choice("abcdefgh") for _ in range(n)) for n in (49, 50, 51, 60, 400)]
    made += ["\n".join(rng.choice(["one two", "", " ", "three\tfour", "one two "]) for _ in range(30))]
    return made + ["", None, " \n\t", "a", "a a a", "a a a a", "x" * 100_000, "w " * 5_000, "\x0bq\x0c\rz\x1f y"]


def test_counts_match_plain_version(spark):
    made = texts()
    docs = spark.createDataFrame([(k, t, "s", 1, True) for k, t in enumerate(made + made[:3])],
                                 "doc_id long, text string, source string, n_words long, kept boolean")
    rows = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert len(rows) == len(made) + 3
    for k, text in enumerate(made):
        r = rows[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                r.base_failed) == plain(text), repr(text)[:80]


def test_a_failing_domain_takes_its_documents_along(spark):
    good = " ".join(f"w{k}" for k in range(80))
    rows = [(k, good if k % 10 == 0 else "short", "bad") for k in range(100)]
    rows += [(k, "short" if k % 10 == 0 else good, "fine") for k in range(100, 200)]
    rows += [(200, "short", None), (201, good, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.kept for r in judge_quality(docs).collect()}
    assert not any(kept[k] for k in range(100))
    assert all(kept[k] == (k % 10 != 0) for k in range(100, 200))
    assert kept[201] and not kept[200]
    assert judge_quality(docs.limit(0)).count() == 0

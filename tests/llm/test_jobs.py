"""The corpus jobs over a folder of odd documents, against plain Python.

All documents, passwords and pages here are made up for the test.
"""

import re
from collections import Counter
from hashlib import sha256

import pytest

from docketflow.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHARED = " ".join(f"shared{n}" for n in range(40))
TEXTS = ["", None, "one", "a b\nc d\n a b\na b\n", f"é {SHARED} end", f"start {SHARED}", "x " * 400,
         "password = 'q1w2e3r4t5y6u7' then 0123456789abcdef0 and \U0001f600 token:abcdefabcdef0123", "# $ * | <b>",
         " ".join(f"word{n}" for n in range(90))]
DOCS = [(n, text, None if n % 4 == 3 else "ab"[n % 2]) for n, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "documents": (DOCS, "doc_id long, text string, source string"),
        "labels": ([(n, n % 2, 0) for n in range(8)] + [(None, 1, 0), (3, None, None), (99, 1, 0)],
                   "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, " ".join(f"word{n}" for n in range(20, 60))), (2, None), (3, "")], "item_id long, text string"),
        "pages": ([(1, "http://A.example.NET/en/x?q", None), (2, None, ""), (3, "no address", "<p>Some words</p>"),
                   (4, "https://example.com/de/", "<article><p>a &amp;\n b</p><p>c</p></article>"),
                   (5, "https://notexample.com/de/", None), (6, "ftp://net", None)], "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")
    return base


def rows_by_id(df, key="doc_id"):
    rows = {r[key]: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_document_rules(spark, folder):
    got = rows_by_id(jobs.document_rules(spark, folder))
    for n, text, _ in DOCS:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        triples = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        seen = Counter(triples)
        repeated = {k + d for k, t in enumerate(triples) if seen[t] > 1 for d in range(3)}
        assert (got[n].n_words, got[n].word_chars, got[n].n_symbols, got[n].n_dup_lines, got[n].n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated)), text
        assert got[n].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (got[n].base_failed and got[n].kept)


def test_repeated_passages(spark, folder):
    data = {n: (text or "").encode() for n, text, _ in DOCS}
    count = Counter(d[k:k + 200] for d in data.values() for k in range(len(d) - 199))
    got = rows_by_id(jobs.repeated_passages(spark, folder))
    for n, d in data.items():
        gone = {k + j for k in range(len(d) - 199) if count[d[k:k + 200]] > 1 for j in range(200)}
        kept = bytes(b for k, b in enumerate(d) if k not in gone)
        assert tuple(got[n]) == (n, len(d), len(gone), sum(k - 1 not in gone for k in gone), sha256(kept).hexdigest())
    assert got[4].n_removed > 200 and got[6].n_removed == 800


def test_source_mix_and_shards(spark, folder):
    got = rows_by_id(jobs.source_mix(spark, folder))
    size = {n: len(WORD.findall(text or "")) for n, text, _ in DOCS}
    held = Counter()
    for n, _, source in DOCS:
        held[source] += size[n]
    for n, _, source in DOCS:
        assert (got[n]["size"], got[n].source_size) == (size[n], held[source]) and 0 <= got[n].taken <= 3 * size[n]
    assert rows_by_id(jobs.document_shards(spark, folder)).keys() == size.keys()


def test_scores_and_leaks(spark, folder):
    scores = rows_by_id(jobs.document_quality(spark, folder))
    assert scores.keys() == {n for n, _, _ in DOCS}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scores.values())
    assert [(r.doc_id, r["items"]) for r in jobs.benchmark_leaks(spark, folder).collect()] == [(9, "1")]


def test_pages(spark, folder):
    verdicts = rows_by_id(jobs.url_verdicts(spark, folder), "page_id")
    assert {n: (r.host, r.path, r.rule) for n, r in verdicts.items()} == {
        1: ("a.example.net", "/en/x", "example.net/en/"), 2: ("", "", None), 3: ("", "", None),
        4: ("example.com", "/de/", "example.com/de/"), 5: ("notexample.com", "/de/", None), 6: ("net", "", None)}
    texts = rows_by_id(jobs.page_texts(spark, folder), "page_id")
    assert {n: (r.text, r.n_chars) for n, r in texts.items() if n != 3} == {
        1: ("", 0), 2: ("", 0), 4: ("a & b\nc", 7), 5: ("", 0), 6: ("", 0)}

"""Benchmark passages in a corpus, found by latent semantic retrieval.

Benchmark items are the queries and every stretch of every document is searched.
Texts become sequences of word numbers, numbered by the benchmark's vocabulary.
Passages of the corpus, weighted by TF-IDF, form a matrix whose leading singular
vectors come from one distributed pass: tasks sum the matrix's products with
random vectors, and the small factor that is left is decomposed on the driver.

Windows about as long as an item slide over each document.  A window whose words
carry enough weight is projected into the latent space, and items with a close
enough cosine become candidates.  Then the words themselves decide: the longest
common subsequence must cover ``MIN_OVERLAP`` of the item, or, for a paraphrase,
``MIN_PARAPHRASE`` of it if the item's answer follows word for word as well.

Word-for-word copies are also looked up directly, by the heaviest few words of
each item.  Items of fewer than ``MIN_WORDS`` words are found only in this way.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.llm.rolling import mixed, prefix_hashes, substring_hashes
from docketflow.llm.text import row_hash, whole_row
from docketflow.sources.work import store

MIN_OVERLAP = 0.8
MIN_PARAPHRASE = 0.6
#: Items with fewer words must occur word for word; a part of them says nothing.
MIN_WORDS = 5
#: Items, and their characters, that are sought in one pass over the corpus; bounds what tasks hold.
BLOCK = 2_000
BLOCK_CHARS = 4_000_000
DIMENSIONS = 48
PASSAGE_WORDS = 64
MIN_COSINE = 0.6
#: Windows hold most of a passage, not all; they need so much of what it must share.
SLACK = 0.7
#: Windows begin at every so-many-th word.
STEP = 4
#: Texts are handled in pieces of about so many characters or words, which fit in a core's cache.
#: A multiple of ``PASSAGE_WORDS`` and ``STEP``, so that long texts are cut between passages.
PIECE = 1 << 16
#: Characters that are in no word; long texts may be cut before them.
_BREAK = re.compile(r"[\x00-/:-@\[-`{-\x7f、。，！？]")

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
#: What characters beyond ASCII are: letters, marks and digits of a word, words of
#: their own (in scripts without spaces), or gaps.
_GAP, _LETTER, _ALONE = 0, 1, 2
_KIND = np.array([unicodedata.category(chr(c))[0] in "LMN" for c in range(1 << 16)], np.uint8)
for _low, _high in ((0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF),
                    (0x2E80, 0x312F), (0x31A0, 0x9FFF), (0xA000, 0xA4CF), (0xA9E0, 0xA9FF), (0xAA60, 0xAA7F),
                    (0xF900, 0xFAFF), (0xFF66, 0xFF9F)):
    _KIND[_low:_high + 1] *= _ALONE


def word_hashes(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of several texts, and the number of the text of each.
    Words are runs of letters and digits; A-Z count as a-z.  In scripts without
    spaces, such as Chinese, Japanese and Thai, every character is a word."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = _FOLD[np.frombuffer(b" ".join(raw) + b" ", np.uint8)]
    inside = _IN_WORD[data]
    turns = inside[1:] != inside[:-1]
    wide = np.flatnonzero(data >= 0xC2)
    if len(wide):
        kind, size = _wide_characters(data, wide)
        gaps, sizes = wide[kind == _GAP], size[kind == _GAP]
        for k in range(4):
            inside[gaps[sizes > k] + k] = False
        turns = inside[1:] != inside[:-1]
    starts, ends = inside & np.append(True, turns), inside & np.append(turns, True)
    if len(wide):
        alone, sizes = wide[kind == _ALONE], size[kind == _ALONE]
        starts[alone] = ends[alone + sizes - 1] = True
        # What stands before and behind such a character ends and begins there.
        before, behind = alone[alone > 0] - 1, alone + sizes
        ends[before] |= inside[before]
        starts[behind] |= inside[behind]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    bounds = np.cumsum([len(r) + 1 for r in raw])
    return substring_hashes(prefix_hashes(data), starts, ends), np.searchsorted(bounds, starts, side="right")


def _wide_characters(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kind and number of bytes of the characters of several bytes that begin at ``at``."""
    lead = data[at].astype(np.int32)
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    second, third = (data[np.minimum(at + k, len(data) - 1)].astype(np.int32) & 63 for k in (1, 2))
    point = np.where(size == 2, (lead & 31) << 6 | second, (lead & 15) << 12 | second << 6 | third)
    # Beyond 16 bits, the planes from 2 on hold Chinese characters; emoji and rare scripts come before.
    return np.where(size < 4, _KIND[point & 0xFFFF], np.where((lead & 7) << 2 | second >> 4 >= 2, _ALONE, _LETTER)), size


@dataclass(frozen=True)
class Items:
    """A block of benchmark items as sequences of word numbers."""
    ids: list
    vocabulary: np.ndarray
    words: list[np.ndarray]
    answers: list[np.ndarray]

    @staticmethod
    def of(rows: list) -> "Items":
        """From rows of item_id, text and answer.  A missing answer is the last
        line of an item with several lines."""
        answers = [r["answer"] if r["answer"] is not None else
                   (r["text"].strip().rpartition("\n")[2] if "\n" in r["text"].strip() else None) for r in rows]
        hashes, owner = word_hashes([r["text"] for r in rows])
        spoken, speaker = word_hashes(answers)
        known = np.unique(np.concatenate((hashes, spoken)))
        return Items([r["item_id"] for r in rows], known,
                     [number_words(hashes[owner == k], known) for k in range(len(rows))],
                     [number_words(spoken[speaker == k], known) for k in range(len(rows))])


def number_words(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Each word's place in the sorted vocabulary, or -1."""
    maybe = np.zeros(1 << 18, bool)
    maybe[vocabulary >> np.uint64(46)] = True
    out = np.full(len(hashes), -1, np.int32)
    likely = np.flatnonzero(maybe[hashes >> np.uint64(46)])
    place = np.minimum(np.searchsorted(vocabulary, hashes[likely]), max(len(vocabulary) - 1, 0))
    found = vocabulary[place] == hashes[likely] if len(likely) else np.zeros(0, bool)
    out[likely[found]] = place[found]
    return out


def _pieces(sizes: list[int]) -> Iterator[slice]:
    """Slices of consecutive rows with about ``PIECE`` units each."""
    start = total = 0
    for k, size in enumerate(sizes):
        total += size
        if total >= PIECE:
            yield slice(start, k + 1)
            start, total = k + 1, 0
    if start < len(sizes):
        yield slice(start, len(sizes))


def cut_text(text: str) -> Iterator[str]:
    """A text in parts of about ``PIECE`` characters that split no word."""
    start = 0
    while len(text) - start > PIECE and (gap := _BREAK.search(text, start + PIECE)):
        yield text[start:gap.start()]
        start = gap.start()
    yield text[start:]


def _numbered(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, row_hash and words (32-bit numbers) of every document."""
    @F.pandas_udf("binary")
    def number(texts: pd.Series) -> pd.Series:
        out: list[list[bytes]] = [[] for _ in texts]
        parts = [(row, part) for row, text in enumerate(texts) for part in cut_text(text or "")]
        for piece in _pieces([len(part) for _, part in parts]):
            rows, part = zip(*parts[piece])
            hashes, owner = word_hashes(part)
            numbers, cuts = number_words(hashes, vocabulary), np.searchsorted(owner, np.arange(len(part) + 1))
            for row, a, b in zip(rows, cuts, cuts[1:]):
                out[row].append(numbers[a:b].tobytes())
        return pd.Series([b"".join(row) for row in out], dtype=object)

    return docs.select("doc_id", row_hash(docs).alias("row_hash"), number("text").alias("words"))


def stretches(texts: Iterable[bytes], shared: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Numbered texts in pieces: the text that each stretch is from, the words of
    all stretches in one array, and each stretch's first place in it.

    A text is one stretch, or several of ``PIECE`` words if it is longer.  Each
    of those also holds the first ``shared`` words of what follows.
    """
    texts = [memoryview(t).cast("i") for t in texts]
    spans = [(k, at, min(at + PIECE + shared, len(words))) for k, words in enumerate(texts)
             for at in range(0, max(len(words) - shared, 1), PIECE)]
    for piece in _pieces([end - at for _, at, end in spans]):
        words = np.frombuffer(b"".join(texts[k][at:end] for k, at, end in spans[piece]), np.int32)
        yield (np.array([k for k, _, _ in spans[piece]]), words,
               np.concatenate(([0], np.cumsum([end - at for _, at, end in spans[piece]]))))


def _passages(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The number of the passage each word is in; none spans two documents."""
    place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    return np.cumsum(place % PASSAGE_WORDS == 0) - 1


def term_weights(numbered: DataFrame, n_terms: int) -> np.ndarray:
    """Inverse document frequency of each word, with the passages of the whole
    corpus as documents.  A word counts once in each passage that holds it."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The first place counts the passages.
        seen = np.zeros(n_terms + 1, np.int64)
        for _, words, first in chain.from_iterable(stretches(b["words"]) for b in batches):
            if len(words):
                passage = _passages(words, first)
                known = words >= 0
                held = np.sort(passage[known] * n_terms + words[known])
                held = held[np.diff(held, prepend=-1) > 0]
                seen[1:] += np.bincount(held % n_terms, minlength=n_terms)
                seen[0] += passage[-1] + 1
        yield pd.DataFrame({"term": np.arange(n_terms + 1), "n": seen})

    sums = (numbered.select("words").mapInPandas(count, "term int, n long").filter("n > 0")
            .groupBy("term").agg(F.sum("n").alias("n")).toPandas())
    seen = np.zeros(n_terms + 1)
    seen[sums["term"]] = sums["n"]
    return np.log((seen[0] + 2) / (seen[1:] + 1))


def latent_terms(numbered: DataFrame, weights: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Right singular vectors of the passages' TF-IDF matrix A, a row per word,
    each divided by its singular value, so that all count alike in a cosine.

    Tasks sum A'(A R) for a random R.  With the small matrix R'A'A R this gives
    the leading singular vectors and values (Nystroem's method).
    """
    n = len(weights)
    dimensions = min(dimensions, n)
    start = np.random.default_rng(7).standard_normal((n, dimensions)).astype(np.float32)
    weighted = (start * weights[:, None]).astype(np.float32)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((n, dimensions))
        for _, words, first in chain.from_iterable(stretches(b["words"]) for b in batches):
            known = np.flatnonzero(words >= 0)
            if len(known):
                terms, passage = words[known], _passages(words, first)[known]
                begins = np.flatnonzero(np.concatenate(([True], passage[1:] != passage[:-1])))
                run = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(terms))))
                norm = np.sqrt(np.add.reduceat(weights[terms] ** 2, begins)) + 1e-9
                products = np.add.reduceat(weighted[terms], begins, axis=0) / norm[:, None] ** 2
                for k in range(dimensions):
                    total[:, k] += np.bincount(terms, weights=products[run, k], minlength=n)
        total *= weights[:, None]
        yield pd.DataFrame({"term": np.arange(n), "sums": list(total)})

    sums = (numbered.select("words").mapInPandas(multiply, "term int, sums array<double>").groupBy("term")
            .agg(F.array(*[F.sum(F.col("sums")[k]) for k in range(dimensions)]).alias("sums")).toPandas())
    image = np.zeros((n, dimensions))
    if len(sums):
        image[sums["term"]] = np.array(sums["sums"].tolist())
    values, vectors = np.linalg.eigh((start.T @ image + image.T @ start) / 2)
    keep = values > max(values.max(), 0) * 1e-9
    left, singular, _ = np.linalg.svd(image @ vectors[:, keep] / np.sqrt(values[keep]), full_matrices=False)
    return left[:, singular > 0] / singular[singular > 0]


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence of two sequences of numbers."""
    row = np.zeros(len(b) + 1, np.int32)
    for x in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == x)))
    return int(row[-1])


def _holds(words: np.ndarray, part: np.ndarray) -> bool:
    """Whether ``part``, which must not be empty, occurs in one piece."""
    return 0 < len(part) <= len(words) and -1 not in part and bool(
        (np.lib.stride_tricks.sliding_window_view(words, len(part)) == part).all(axis=1).any())


def overlap(item: np.ndarray, answer: np.ndarray, words: np.ndarray) -> float:
    """Share of an item that a stretch of words repeats in order; 0 if too little."""
    if np.isin(item, words).mean() < MIN_PARAPHRASE:
        return 0.0
    share = common_length(item, words) / len(item)
    return share if share >= MIN_OVERLAP or share >= MIN_PARAPHRASE and _holds(words, answer) else 0.0


class Copies:
    """Finds items word for word, by the ``MIN_WORDS`` words of each that weigh
    most together, or all if it has fewer."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray):
        self.items = items
        self.anchors = []
        by_size: dict[int, list[tuple[int, int, int]]] = {}
        for k, words in enumerate(items):
            if size := min(len(words), MIN_WORDS):
                at = int(np.convolve(weights[words], np.ones(size), "valid").argmax())
                by_size.setdefault(size, []).append((int(self._keys(words, size)[at]), k, at))
        for size, rows in by_size.items():
            rows.sort()
            keys, item, at = zip(*rows)
            self.anchors.append((size, np.array(keys, np.uint64), np.array(item), np.array(at)))

    @staticmethod
    def _keys(words: np.ndarray, size: int) -> np.ndarray:
        """A hash of every ``size`` words in a row."""
        n = len(words) - size + 1
        keys = np.zeros(max(n, 0), np.uint64)
        for k in range(size if n > 0 else 0):
            keys = mixed(keys + words[k:k + n].astype(np.uint64) + np.uint64(1))
        return keys

    def find(self, words: np.ndarray, first: np.ndarray) -> set[tuple[int, int]]:
        """(row, item) of the items in rows that begin at the places ``first``."""
        found: set[tuple[int, int]] = set()
        for size, keys, items, offsets in self.anchors:
            places = number_words(self._keys(words, size), np.unique(keys))
            hits = np.flatnonzero(places >= 0)
            wanted = np.unique(keys)[places[hits]]
            low, high = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, side="right")
            which = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange((high - low).sum())
            item, start = items[which], np.repeat(hits, high - low) - offsets[which]
            row = np.searchsorted(first, start, side="right") - 1
            for r, k, at in zip(row.tolist(), item.tolist(), start.tolist()):
                if (r, k) not in found and at >= 0 and at + len(self.items[k]) <= first[r + 1] and np.array_equal(
                        words[at:at + len(self.items[k])], self.items[k]):
                    found.add((r, k))
        return found


def _search(numbered: DataFrame, items: Items, weights: np.ndarray, latent: np.ndarray) -> DataFrame:
    """doc_id, row_hash, item (its number) and overlap of each leak."""
    # Rare words have short vectors in the latent space.  At one length, they count
    # by their weight beside the common words around them.
    length = np.linalg.norm(latent, axis=1, keepdims=True)
    vectors = (latent / np.where(length > 0, length, 1) * weights[:, None]).astype(np.float32)
    # Every passage as long as an item, with what _confirm looks at behind it, is whole in one stretch.
    shared = 3 * max((len(words) for words in items.words), default=0)
    # Items of like length share their windows.
    classes: dict[int, list[int]] = {}
    for k, words in enumerate(items.words):
        if len(words) >= MIN_WORDS:
            classes.setdefault(round(np.log(len(words)) / np.log(1.4)), []).append(k)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Words outside the vocabulary have number -1 and so the last row.
        vector_of = np.vstack((vectors, np.zeros(vectors.shape[1], np.float32)))
        weight_of = np.append(weights, 0.0)
        member = np.zeros((len(items.words), len(vector_of)), bool)
        for k, words in enumerate(items.words):
            member[k, words] = True
        sought = []
        for members in classes.values():
            aims = np.array([vector_of[items.words[k]].sum(axis=0) for k in members])
            sought.append((np.array(members), (aims / (np.linalg.norm(aims, axis=1, keepdims=True) + 1e-12)).T,
                           int(np.median([len(items.words[k]) for k in members])),
                           min(weight_of[items.words[k]].sum() for k in members)))
        copies = Copies(items.words, weights)

        def leaks(words: np.ndarray, first: np.ndarray) -> dict[tuple[int, int], float]:
            padded = np.append(words, np.full(-len(words) % STEP, -1, np.int32))
            blocks = sum(vector_of[padded[k::STEP]] for k in range(STEP))
            upto = np.zeros((len(blocks) + 1, blocks.shape[1]), np.float32)
            np.cumsum(blocks, axis=0, out=upto[1:])
            carried = np.concatenate(([0.0], np.cumsum(weight_of[padded])))[::STEP]
            found: dict[tuple[int, int], float] = dict.fromkeys(copies.find(words, first), 1.0)
            for members, aims, length, least in sought:
                wide = max(1, round(length / STEP))
                start = np.arange(0, max(len(blocks) - wide, 0) + 1, max(1, wide // 4))
                end = np.minimum(start + wide, len(blocks))
                heavy = carried[end] - carried[start] >= SLACK * MIN_PARAPHRASE * least
                start = start[heavy]
                inside = upto[end[heavy]] - upto[start]
                norm = np.sqrt(np.einsum("ij,ij->i", inside, inside)) + np.float32(1e-9)
                window, which = divmod(np.flatnonzero(inside @ aims >= MIN_COSINE * norm[:, None]), len(members))
                at, item = start[window] * STEP, members[which]
                # An item must share enough words with a window before their order is looked at.
                reach = np.minimum(at[:, None] + np.arange(length), len(words) - 1)
                likely = member[item[:, None], words[reach]].mean(axis=1) >= SLACK * MIN_PARAPHRASE
                for k in np.flatnonzero(likely):
                    _confirm(items, int(item[k]), int(at[k]), words, first, found)
            return found

        for batch in batches:
            found: dict[tuple[int, int], float] = {}
            for texts, words, first in stretches(batch["words"], shared):
                for (stretch, item), share in (leaks(words, first) if len(words) else {}).items():
                    key = int(texts[stretch]), item
                    found[key] = max(share, found.get(key, 0.0))
            if found:
                where, item = zip(*found)
                yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[list(where)],
                                    "row_hash": batch["row_hash"].to_numpy()[list(where)],
                                    "item": item, "overlap": list(found.values())})

    kind = numbered.schema["doc_id"].dataType.simpleString()
    return numbered.mapInPandas(search, f"doc_id {kind}, row_hash long, item int, overlap double")


def _confirm(items: Items, item: int, at: int, words: np.ndarray, first: np.ndarray,
             found: dict[tuple[int, int], float]) -> None:
    """Check a candidate in the documents that its window touches."""
    size = len(items.words[item])
    low, high = max(at - size // 2, 0), min(at + size + size // 2, len(words))
    for row in range(np.searchsorted(first, low, side="right") - 1, np.searchsorted(first, high, side="left")):
        if found.get((row, item), 0.0) < 1.0:
            share = overlap(items.words[item], items.answers[item], words[max(low, first[row]):min(high, first[row + 1])])
            if share > found.get((row, item), 0.0):
                found[row, item] = share


def _blocks(rows: Iterable) -> Iterator[list]:
    """Benchmark rows in lists of at most ``BLOCK``, and of about ``BLOCK_CHARS`` characters."""
    block, size = [], 0
    for row in rows:
        block.append(row)
        size += len(row["text"]) + len(row["answer"] or "")
        if len(block) == BLOCK or size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, row_hash, item_id and overlap of each benchmark item in each document.

    ``docs`` has doc_id and text; ``benchmark`` has item_id, text and perhaps
    answer.  Null and empty texts hold nothing, and such items are in nothing.
    Repeated rows and items are reported alike.
    """
    spark = docs.sparkSession
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.filter("text IS NOT NULL").select("item_id", "text", answer.alias("answer")).toLocalIterator()
    kinds = {name: frame.schema[name].dataType.simpleString() for name, frame in
             (("doc_id", docs), ("item_id", benchmark))}
    leaks = spark.createDataFrame([], f"doc_id {kinds['doc_id']}, row_hash long, item_id {kinds['item_id']}, overlap double")
    for block in _blocks(rows):
        items = Items.of(block)
        if len(items.vocabulary) == 0:
            continue
        numbered = store(_numbered(docs, items.vocabulary), "numbered")
        weights = term_weights(numbered, len(items.vocabulary))
        found = _search(numbered, items, weights, latent_terms(numbered, weights))
        names = spark.createDataFrame(list(enumerate(items.ids)), f"item int, item_id {kinds['item_id']}")
        leaks = leaks.union(found.join(F.broadcast(names), "item")  # at most BLOCK rows
                            .select("doc_id", "row_hash", "item_id", "overlap"))
    return leaks


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    leaked = store(find_leaks(docs, benchmark).select("row_hash").distinct(), "leaked")
    return (docs.select(whole_row(docs), row_hash(docs).alias("row_hash")).join(leaked, "row_hash", "left_anti")
            .select("kept.*"))

"""A quality score for texts from a generalised additive model with interactions.

The score is the logistic of a sum of table entries: one table per feature, and
one per pair of features for the pairs that explain most of what is left.  The
tables are learned by cyclic boosting.  In every round each feature in turn gets
one shallow tree, fitted to the current errors on that feature alone, whose
leaves are added to the feature's table at a small rate.  To score a text, its
features are put into bins and the entries of these bins are added.

Features describe the form of a whole text: characters by class, word lengths,
repetition and lines.  Ids, sources and languages are not among them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The most labelled rows a model is fitted to; those with the smallest hash of
#: their id are taken.
TRAIN_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 250
RATE = 0.1
LEAVES = 4
SMOOTHING = 5.0

FEATURES = ("words", "letters", "capitals", "digits", "symbols", "marks", "stops", "word_length",
            "variety", "stutter", "repeated_lines", "line_length", "commonest")


def _byte_classes() -> np.ndarray:
    kind = np.zeros(256, np.int64)
    for number, members in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789",
                                      "#*$%&|<>{}[]~^_=+\\/@", "!?", ".,;:", " \t\n\x0b\x0c\r"), 1):
        kind[[ord(c) for c in members]] = number
    kind[128:] = 1  # letters beyond ASCII, byte by byte
    return kind


_CLASS = _byte_classes()


def features(text: str | None) -> list[float]:
    """The features of one text, in the order of ``FEATURES``; zeros if it has no words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    found = data.split()
    if not found:
        return [0.0] * len(FEATURES)
    n = len(found)
    _, small, capital, digit, symbol, mark, stop, space = np.bincount(
        _CLASS, weights=np.bincount(np.frombuffer(data, np.uint8), minlength=256), minlength=8)
    solid = len(data) - space
    codes = np.fromiter(map(hash, found), np.int64, n)
    _, counts = np.unique(codes, return_counts=True)
    lines = [line for line in data.split(b"\n") if line.strip()]
    return [np.log1p(n), (small + capital) / solid, capital / max(small + capital, 1), digit / solid,
            symbol / solid, mark / solid, stop / n, solid / n, np.log1p(len(counts)) / np.log1p(n),
            float(np.mean(codes[1:] == codes[:-1])) if n > 1 else 0.0,
            1 - len(set(lines)) / len(lines), n / len(lines), counts.max() / n]


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges and lookup tables."""
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row of features."""
        total = np.full(len(x), self.start)
        for k, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, x[:, k], side="right")]
        coarse = [np.searchsorted(edges, x[:, k], side="right") for k, edges in enumerate(self.pair_edges)]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[a] * PAIR_BINS + coarse[b]]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins))


def _tree(gain: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree over ordered bins: the best cuts one by one, then each leaf's step."""
    sums, sizes = np.concatenate(([0.0], np.cumsum(gain))), np.concatenate(([0.0], np.cumsum(weight)))
    worth = lambda a, b: (sums[b] - sums[a]) ** 2 / (sizes[b] - sizes[a] + SMOOTHING)
    cuts = [0, len(gain)]
    while len(cuts) <= LEAVES:
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            at = np.arange(a + 1, b)
            if len(at):
                better = worth(a, at) + worth(at, b) - worth(a, b)
                best = max(best, (float(better.max()), int(at[better.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    step = np.zeros(len(gain))
    for a, b in zip(cuts, cuts[1:]):
        step[a:b] = (sums[b] - sums[a]) / (sizes[b] - sizes[a] + SMOOTHING)
    return step


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Learn the tables from features and labels (0 or 1).

    Without rows every score is 0.5; with one label only, its smoothed share.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    width = x.shape[1]
    if len(x) == 0:
        return AdditiveModel([], [], [], [], [], 0.0)
    edges = [_edges(x[:, k], BINS) for k in range(width)]
    bins = [np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(edges)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(len(x), start)

    def boost(places: list[np.ndarray], tables: list[np.ndarray], grow: Callable) -> None:
        for _ in range(ROUNDS):
            for place, table in zip(places, tables):
                chance = 1 / (1 + np.exp(-total))
                step = RATE * grow(np.bincount(place, weights=y - chance, minlength=len(table)),
                                   np.bincount(place, weights=chance * (1 - chance), minlength=len(table)))
                table += step
                total[:] += step[place]

    boost(bins, tables, _tree)
    pair_edges = [_edges(x[:, k], PAIR_BINS) for k in range(width)]
    coarse = [np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(pair_edges)]
    chance = 1 / (1 + np.exp(-total))
    leaf = lambda gain, weight: gain / (weight + SMOOTHING)

    def worth(pair: tuple[int, int]) -> float:
        place = coarse[pair[0]] * PAIR_BINS + coarse[pair[1]]
        gain, weight = (np.bincount(place, weights=w) for w in (y - chance, chance * (1 - chance)))
        return float(np.sum(gain ** 2 / (weight + SMOOTHING)))

    pairs = sorted(combinations(range(width), 2), key=worth, reverse=True)[:PAIRS]
    pair_tables = [np.zeros(PAIR_BINS ** 2) for _ in pairs]
    boost([coarse[a] * PAIR_BINS + coarse[b] for a, b in pairs], pair_tables, leaf)
    return AdditiveModel(edges, tables, pair_edges, pairs, pair_tables, start)


def held_out(key: Column) -> Column:
    """Rows that no model learns from: a third of the ids, by their CRC-32."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> AdditiveModel:
    """Fit a model to the texts of labelled documents that are not held out.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality.  At most ``rows``
    labels are used.  Labels that are null or name no document are ignored.
    """
    chosen = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [features(t) for t in batch["text"]], "quality": batch["quality"]})

    # At most ``rows`` ids are broadcast and as many rows of features come back.
    known = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
             .mapInPandas(measure, "x array<double>, quality int").toPandas())
    if known.empty:
        return fit(np.zeros((0, len(FEATURES))), np.zeros(0))
    # Sorted, so that the sums do not depend on the order in which tasks end.
    known = known.assign(order=known["x"].map(tuple)).sort_values(["order", "quality"])
    return fit(np.array(known["x"].tolist()), known["quality"].to_numpy(float))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Score from 0 to 1 of a text; a null text scores like an empty one."""
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.score(np.array([features(t) for t in batch]).reshape(len(batch), -1)))
    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 if the score is 0.5 or more) per row."""
    model = train(docs, labels)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores 0.5 or more."""
    return docs.filter(quality_score(F.col("text"), train(docs, labels)) >= 0.5)

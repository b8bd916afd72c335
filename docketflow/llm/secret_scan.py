"""Secrets in texts: written rules, and strings that look random.

The rules find assignments to password-like names, cloud access keys and long
hexadecimal strings.  Two character Markov models then look at the remaining
long tokens.  One has learned random strings, the other ordinary identifiers and
words; a token is reported if the log-likelihood ratio per character pair and in
total favour the random model.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Words and numbers within a token; capitals before small letters belong to them.
_PART = re.compile(r"[A-Z]*[a-z]+|[A-Z]+|[0-9]+")
#: Letters and digits a part of an identifier has on average; random strings have about 2.5.
PART_LENGTH = 4

#: The models' characters; any other counts as one more.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
_STATES = len(ALPHABET) + 1
_STATE_OF = np.full(128, _STATES - 1, np.int64)
_STATE_OF[[ord(c) for c in ALPHABET]] = range(len(ALPHABET))

#: Each distinct sample counts as so many character pairs, however long it is.
SAMPLE_PAIRS = 24
#: Pairs are summed as whole numbers of this fraction, so that sums do not depend on their order.
_UNIT = 1 << 20

MIN_PER_PAIR = 0.4
MIN_TOTAL = 9.0

SPANS = "array<struct<kind string, start int, end int, score double>>"


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the written rules, in code points, end exclusive."""
    found = []
    low = text.lower()
    if any(name in low for name in _NAMES):
        found += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    return found


def other_tokens(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[int, str]]:
    """Start and text of long tokens that overlap none of the spans."""
    ordered = sorted((start, end) for _, start, end in spans)
    starts = [start for start, _ in ordered]
    reach = list(accumulate((end for _, end in ordered), max))
    for m in _TOKEN.finditer(text):
        before = bisect_left(starts, m.end())
        if not before or reach[before - 1] <= m.start():
            yield m.start(), m.group()


def is_identifier(token: str) -> bool:
    """Whether a token consists of words and numbers, or of separators alone.
    Encoded data, such as images in base64, does not."""
    parts = _PART.findall(token)
    return sum(map(len, parts)) >= PART_LENGTH * len(parts)


def secret_samples(text: str, spans: list[tuple[str, int, int]]) -> Iterator[str]:
    """The strings that the rules found; of an assignment its value, unless that
    is an identifier without digits."""
    for kind, start, end in spans:
        if kind != "assign":
            yield text[start:end]
            continue
        value = _ASSIGN.match(text, start).group(2)
        if re.search("[0-9]", value) or not is_identifier(value):
            yield value


def labelled_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """token, secret: strings that the rules find in any text are samples of
    secrets; identifiers among its other long tokens are samples of ordinary ones."""
    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for value in batch[text]:
                value = value or ""
                spans = rule_spans(value)
                rows += [(token, True) for token in secret_samples(value, spans)]
                rows += [(token, False) for _, token in other_tokens(value, spans) if is_identifier(token)]
            yield pd.DataFrame(rows, columns=["token", "secret"])
    return docs.select(text).mapInPandas(label, "token string, secret boolean")


def _pairs(tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """State pair of every two neighbouring characters, and the token it is in."""
    joined = np.frombuffer("".join(tokens).encode("ascii", "replace"), np.uint8)
    states = _STATE_OF[np.minimum(joined, 127)]
    owner = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
    inside = owner[1:] == owner[:-1]
    return (states[:-1] * _STATES + states[1:])[inside], owner[1:][inside]


def train_ratio(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio, random over ordinary, of each character pair.

    ``samples`` has token and secret.  Repeated samples count once, and long ones
    no more than short ones.  Pairs are counted where the samples are; only the
    sums, one row per pair and label, reach the driver.  Every pair starts with
    one count.  Without samples all ratios are 0.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, _STATES ** 2), np.int64)
        for batch in batches:
            batch = batch.dropna()
            for secret in (0, 1):
                tokens = batch["token"][batch["secret"] == bool(secret)].tolist()
                if tokens:
                    pairs, owner = _pairs(tokens)
                    share = SAMPLE_PAIRS * _UNIT // np.maximum([len(t) - 1 for t in tokens], 1)
                    np.add.at(total[secret], pairs, share[owner])
        secret, pair = np.nonzero(total)
        yield pd.DataFrame({"secret": secret, "pair": pair, "n": total[secret, pair]})

    sums = (samples.select("token", "secret").distinct().mapInPandas(count, "secret int, pair int, n long")
            .groupBy("secret", "pair").agg(F.sum("n").alias("n")).collect())
    counts = np.ones((2, _STATES, _STATES))
    for row in sums:
        counts[row["secret"], row["pair"] // _STATES, row["pair"] % _STATES] += row["n"] / _UNIT
    chance = np.log(counts / counts.sum(axis=2, keepdims=True))
    return (chance[1] - chance[0]).ravel()


def random_tokens(tokens: list[str], ratio: np.ndarray) -> np.ndarray:
    """The tokens' log-likelihood ratio in total, or nan where it is too low."""
    if not tokens:
        return np.zeros(0)
    pairs, owner = _pairs(tokens)
    total = np.bincount(owner, weights=ratio[pairs], minlength=len(tokens))
    length = np.maximum([len(t) - 1 for t in tokens], 1)
    return np.where((total >= MIN_TOTAL) & (total / length >= MIN_PER_PAIR), total, np.nan)


def find_secrets(docs: DataFrame, ratio: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with secrets: kind, start, end and score of each span, ordered
    by start and then kind (a column of this name is replaced).

    Offsets count code points.  Spans of rules have no score.  A null or empty
    text has an empty list.
    """
    @F.pandas_udf(SPANS)
    def spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([_spans_of(value or "", ratio) for value in batch])

    return docs.withColumn("secrets", spans(F.col(text)))


def _spans_of(text: str, ratio: np.ndarray) -> list[dict]:
    ruled = rule_spans(text)
    found = [(start, KINDS.index(kind), end, None) for kind, start, end in ruled]
    others = list(other_tokens(text, ruled))
    for (start, token), score in zip(others, random_tokens([t for _, t in others], ratio)):
        if not np.isnan(score):
            found.append((start, KINDS.index("random"), start + len(token), float(score)))
    return [{"kind": KINDS[kind], "start": start, "end": end, "score": score}
            for start, kind, end, score in sorted(found, key=lambda x: x[:3])]


def listed(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

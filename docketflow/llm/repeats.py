"""Removal of long passages that occur more than once in a corpus.

Every byte is removed that lies in a string of ``LENGTH`` bytes which also
starts somewhere else, in the same text or another.  Overlaps count, and all
strings are judged on the texts as given.

Sorting all suffixes of a corpus would move every byte many times.  Here each
suffix is cut to ``LENGTH`` bytes (a window), and windows are gathered at
anchors.  The anchor of a window is the short substring with the smallest hash in
it, so equal windows have equal anchors, and neighbouring windows mostly share
one.  The windows of an anchor cover one stretch of text.

* Anchors whose substring occurs once are done: none of their windows repeats.
* Where all stretches around a repeated substring are equal, all repeat.
* For the rest, at the edges of repeated passages, the stretches themselves are
  brought together by substring.  Their suffixes are sorted by the polynomial
  hashes of their windows, which two prefix hashes give without a look at the
  bytes; equal neighbours in that order are compared byte by byte.

Only hashes, one per about eighty bytes, and the edges of repeated passages are
shuffled, besides the texts themselves.  Large groups of different stretches are
cut into parts; windows that no part has matched meet in a second count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.llm.rolling import prefix_hashes, substring_hashes, window_hashes
from docketflow.sources.work import store

LENGTH = 200
ANCHOR = 50
#: Stretches around one substring that are compared in one piece.
PART = 4096
#: Bytes of a text, and windows of stretches, that are hashed at once; both bound
#: the memory of a task.
PIECE = 1 << 20
WINDOWS = 100_000

_POSITION = np.uint64(0xFFFFFFFF)


def stretches(data: np.ndarray, length: int = LENGTH, anchor: int = ANCHOR, piece: int = PIECE) -> np.ndarray:
    """The stretches of a text, a row each for gram (hash of the anchor), span
    (hash of the stretch), start and end.  Each window lies in exactly one, by its start.
    A long text is cut into pieces, and stretches end there."""
    found = [np.zeros((4, 0), np.int64)]
    for begin in range(0, len(data) - length + 1, piece):
        part = _stretches(data[begin:begin + piece + length - 1], length, anchor)
        part[2:] += begin
        found.append(part)
    return np.concatenate(found, axis=1)


def _stretches(data: np.ndarray, length: int, anchor: int) -> np.ndarray:
    prefixes = prefix_hashes(data)
    grams = window_hashes(prefixes, anchor)
    width = length - anchor + 1
    # Half of a hash above its position: of equal halves, the first in a window is its anchor.
    placed = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
    # Minimum over every run of ``width`` grams, from minima inside blocks of that width.
    blocks = np.concatenate((placed, np.full(-len(grams) % width, ~np.uint64(0)))).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    n = len(data) - length + 1
    low = np.minimum(ahead[:n], behind[width - 1:width - 1 + n])
    start = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))
    end = np.append(start[1:], n) - 1 + length
    return np.stack((grams[(low[start] & _POSITION).astype(np.int64)].view(np.int64),
                     substring_hashes(prefixes, start, end).view(np.int64), start, end))


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def repeated_windows(group: np.ndarray, count: np.ndarray, data: list[bytes],
                     length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """owner, offset and number of occurrences of every window of the stretches
    ``data``, which occur ``count`` times each.  Windows match within a ``group``."""
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    begins = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    windows = sizes - length + 1
    owner = np.repeat(np.arange(len(data)), windows)
    offset = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    joined = np.frombuffer(b"".join(data), np.uint8)
    at = begins[owner] + offset
    hashes = substring_hashes(prefix_hashes(joined), at, at + length)
    order = np.lexsort((hashes, group[owner]))
    same = (hashes[order][1:] == hashes[order][:-1]) & (group[owner[order]][1:] == group[owner[order]][:-1])
    # A window equals its neighbour in the order only if the bytes agree as well.
    near = np.flatnonzero(same)
    for part in range(0, len(near), 1 << 14):
        k = near[part:part + (1 << 14)]
        reach = np.arange(length)
        same[k] = (joined[at[order[k]][:, None] + reach] == joined[at[order[k + 1]][:, None] + reach]).all(axis=1)
    run = np.concatenate(([0], np.cumsum(~same)))
    occurs = np.empty(len(order), np.int64)
    occurs[order] = np.bincount(run, weights=count[owner[order]])[run]
    return owner, offset, occurs


def _whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Batches of sorted rows, cut so that rows with equal keys stay together."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        if not last.all():
            cut = len(batch) - int(last[::-1].argmin())
            yield pd.concat([*held, batch[:cut]], ignore_index=True)
            held = [batch[cut:]]
        else:
            if held and (held[-1][keys].iloc[-1] != batch[keys].iloc[0]).any():
                yield pd.concat(held, ignore_index=True)
                held = []
            held.append(batch)
    if held:
        yield pd.concat(held, ignore_index=True)


def find_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` without its text, with n_bytes, spans (start and end of each
    removed run, in bytes) and kept (the remaining bytes); columns of these names
    are replaced.

    Null, empty and shorter texts lose nothing.  Of repeated texts none is
    spared.  Every row of ``docs`` gives one row.
    """
    anchor, piece = min(ANCHOR, length), PIECE
    others = [c for c in docs.columns if c not in (text, "n_bytes", "spans", "kept")]
    keyed = docs.select(F.struct(*[f"`{c}`" for c in others], F.lit(0).alias("_")).alias("row"),
                        F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [stretches(_bytes(value), length, anchor, piece) for value in batch["text"]]
            gram, span, _, _ = np.concatenate((np.zeros((4, 0), np.int64), *found), axis=1)
            rows = pd.DataFrame({"gram": gram, "span": span,
                                 "text_key": np.repeat(batch["text_key"].to_numpy(), [f.shape[1] for f in found])})
            yield rows.groupby(["gram", "span", "text_key"], sort=False).size().rename("n").reset_index()

    grams = keyed.select("text_key", "text").mapInPandas(anchors, "gram long, span long, text_key long, n int")
    repeated = (grams.groupBy("gram").agg(F.sum("n").alias("n"), F.min("span").alias("low"), F.max("span").alias("high"))
                .filter("n > 1").select("gram", (F.col("low") == F.col("high")).alias("equal")))
    # Both lists are bounded by the length of their text.
    marks = (grams.select("text_key", "gram", "span").join(repeated, "gram").groupBy("text_key")
             .agg(F.collect_set(F.when(F.col("equal"), F.col("span"))).alias("whole"),
                  F.collect_set(F.when(~F.col("equal"), F.col("span"))).alias("open")))

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: zstandard.compress(_bytes(t).tobytes(), 3))

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for packed, whole, open_ in zip(batch["packed"], batch["whole"], batch["open"]):
                if whole is None and open_ is None:
                    rows.append(([], []))
                    continue
                raw = zstandard.decompress(packed)
                found = stretches(np.frombuffer(raw, np.uint8), length, anchor, piece)
                done, edge = found[:, np.isin(found[1], whole)], found[:, np.isin(found[1], open_)]
                rows.append((merged(done[2:].T.tolist()),
                             [{"gram": g, "span": s, "start": a, "data": raw[a:b]} for g, s, a, b in edge.T.tolist()]))
            spans, edges = zip(*rows) if rows else ((), ())
            yield pd.DataFrame({"row": batch["row"], "text_key": batch["text_key"], "packed": batch["packed"],
                                "spans": spans, "edges": edges})

    kind = keyed.schema["row"].dataType.simpleString()
    marked = store(keyed.select("row", "text_key", pack("text").alias("packed")).join(marks, "text_key", "left")
                   .mapInPandas(mark, f"row {kind}, text_key long, packed binary, spans array<struct<start int, end int>>, "
                                      "edges array<struct<gram long, span long, start int, data binary>>"), "marked")

    edges = marked.select("text_key", F.explode("edges").alias("edge")).select("text_key", "edge.*")
    found = (edges.select("text_key", "span", "start").distinct().join(_resolve(edges, length), "span")
             .groupBy("text_key").agg(F.collect_list(F.struct(
                 (F.col("start") + F.col("first")).alias("start"),
                 (F.col("start") + F.col("last") + length).cast("int").alias("end"))).alias("found")))
    no_edge = F.size("edges") == 0
    complete = (marked.filter(no_edge).select("row", "packed", "spans")
                .union(marked.filter(~no_edge).join(found, "text_key", "left")
                       .select("row", "packed", F.concat("spans", F.coalesce("found", F.array())))))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for packed, spans in zip(batch["packed"], batch["spans"]):
                raw = zstandard.decompress(packed)
                spans = merged([(s["start"], s["end"]) for s in spans])
                ends = [0, *(s["end"] for s in spans)]
                starts = [*(s["start"] for s in spans), len(raw)]
                rows.append((len(raw), spans, b"".join(raw[a:b] for a, b in zip(ends, starts))))
            yield pd.DataFrame(rows, columns=["n_bytes", "spans", "kept"]).assign(row=batch["row"])

    return (complete.mapInPandas(cut, f"n_bytes long, spans array<struct<start int, end int>>, kept binary, row {kind}")
            .select(*[F.col("row")[c].alias(c) for c in others], "n_bytes", "spans", "kept"))


def merged(spans: list) -> list[dict[str, int]]:
    """Maximal runs covered by the spans, in order."""
    runs: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1]["end"]:
            runs[-1]["end"] = max(runs[-1]["end"], end)
        else:
            runs.append({"start": start, "end": end})
    return runs


def _resolve(edges: DataFrame, length: int) -> DataFrame:
    """span, first, last: offsets of the first and last repeated window of each
    stretch that has any.  All windows of a stretch share its anchor, so those
    between are covered by the two."""
    distinct = edges.groupBy("gram", "span").agg(F.count(F.lit(1)).alias("n"), F.first("data").alias("data"))
    distinct = store(distinct, "edges")
    parts = distinct.groupBy("gram").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts"))
    placed = (distinct.join(parts, "gram").withColumn("part", F.pmod("span", F.col("parts")).cast("int"))
              .repartition("gram", "part").sortWithinPartitions("gram", "part"))

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _whole_groups(batches, ["gram", "part"]):
            group = batch.groupby(["gram", "part"], sort=False).ngroup().to_numpy()
            windows = np.bincount(group, weights=batch["data"].map(len) - length + 1)
            turn = (np.cumsum(windows) // WINDOWS)[group]
            for _, some in batch.groupby(turn, sort=False):
                yield from compare(some)

    def compare(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
        group = batch.groupby(["gram", "part"], sort=False).ngroup().to_numpy()
        owner, offset, occurs = repeated_windows(group, batch["n"].to_numpy(), list(batch["data"]), length)
        hit = pd.DataFrame({"owner": owner, "offset": offset})[occurs > 1].groupby("owner")["offset"]
        hit = hit.agg(["min", "max"]).reset_index()
        yield pd.DataFrame({"span": batch["span"].to_numpy()[hit["owner"]], "first": hit["min"], "last": hit["max"],
                            "window": None})
        cut = np.flatnonzero(batch["parts"].to_numpy()[owner] > 1)
        if len(cut):
            data = batch["data"].to_numpy()
            # 128 bits tell windows of different parts apart as safely as their bytes.
            windows = pd.DataFrame({"span": batch["span"].to_numpy()[owner[cut]], "first": offset[cut],
                                    "last": offset[cut], "group": group[owner[cut]],
                                    "window": [xxhash.xxh3_128_digest(data[o][k:k + length])
                                               for o, k in zip(owner[cut], offset[cut])]})
            yield windows.drop_duplicates(["group", "window"]).drop(columns="group")

    matched = store(placed.mapInPandas(match, "span long, first int, last int, window binary"), "matched")
    windows = matched.filter("window IS NOT NULL")
    across = windows.groupBy("window").agg(F.count(F.lit(1)).alias("parts")).filter("parts > 1")
    return (matched.filter("window IS NULL").select("span", "first", "last")
            .union(windows.join(across, "window").select("span", "first", "last"))
            .groupBy("span").agg(F.min("first").alias("first"), F.max("last").alias("last")))

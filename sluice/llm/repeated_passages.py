"""Removal of word passages that stand in an earlier document.

A window is ``WINDOW`` consecutive words. A word goes if a window that covers it
also starts in a document with a smaller ``doc_id``.

The search recompresses each text: runs of one word and then, round after round,
pairs of neighbours become single symbols. Whether two neighbours join depends on
their names alone, and a name is a hash of what it stands for, so equal passages
get equal symbols in every document and task. Only symbols near the ends of a
passage can differ. For each symbol the words that fix it are tracked, so every
window knows which symbols any copy of it must have. Of these, one stands for the
window, and consecutive windows with the same one form a phrase, about 20 windows
long. So Spark compares a row for each phrase, not one for each word:

1. Symbols that one document alone has end the search there.
2. A phrase that an earlier document has goes as a whole.
3. The windows of the remaining phrases are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.scratch import small_side, stored
from sluice.llm.words import Words, mix, slices, words_of
from sluice.session import read_table

WINDOW = 50
ROUNDS = 6
BROADCAST_SPANS = 4_000_000
_ODD = 0x9E3779B97F4A7C15


class Stretches:
    """A 64-bit hash of any stretch of a sequence of word hashes."""

    def __init__(self, names: np.ndarray):
        power, inverse = (np.full(len(names) + 1, x, np.uint64) for x in (_ODD, pow(_ODD, -1, 2**64)))
        power[0] = inverse[0] = 1
        self.inverse = np.cumprod(inverse)
        self.sums = np.zeros(len(names) + 1, np.uint64)
        np.cumsum(names * np.cumprod(power)[:-1], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def symbols(names: np.ndarray, begins: np.ndarray, rounds: int = ROUNDS) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The symbols of each round: names, and where the words that fix them start and end.

    ``names`` holds the word hashes of several texts, and ``begins`` flags the
    first word of each. Words outside the own text can be among those that fix a
    symbol, which then stands for no window.
    """
    place = np.arange(len(names))
    found = [(names, place, place + 1)]
    new = begins.copy()
    new[1:] |= names[1:] != names[:-1]
    at = np.flatnonzero(new)
    length = np.diff(np.append(at, len(names)))
    names = np.where(length > 1, mix(names[at] + length.astype(np.uint64) * np.uint64(_ODD)), names[at])
    left, right, begins = at - 1, at + length + 1, begins[at]
    found.append((names, left, right))
    for k in range(rounds):
        opens = (names >> np.uint64(k) & np.uint64(1)).astype(bool)
        joined = np.flatnonzero(opens[:-1] & ~opens[1:] & ~begins[1:])
        # A symbol that opens a pair is fixed by its right neighbour too, any other by its left one.
        left = np.where(opens, left, np.append(-1, left[:-1]))
        right = np.where(opens, np.append(right[1:], place.size + 1), right)
        names = names.copy()
        names[joined] = mix(names[joined] * np.uint64(_ODD) + names[joined + 1])
        keep = np.ones(len(names), bool)
        keep[joined + 1] = False
        names, left, right, begins = names[keep], left[keep], right[keep], begins[keep]
        found.append((names, left, right))
    return found


def _least(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Where the smallest value of each range stands; the first one, if several."""
    depth = np.frexp((end - start).astype(float))[1] - 1
    best, out = np.arange(len(values)), np.empty(len(start), np.int64)
    for k in range(int(depth.max(initial=-1)) + 1):
        here = np.flatnonzero(depth == k)
        a, b = best[start[here]], best[end[here] - (1 << k)]
        out[here] = np.where(values[b] < values[a], b, a)
        a, b = best[: max(len(best) - (1 << k), 0)], best[1 << k :]
        best = np.where(values[b] < values[a], b, a)
    return out


def phrases(words: Words, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Phrases of some texts: row, first window, number of windows, name of the
    words that fix the symbol which stands for them, and name of the whole phrase."""
    names = words.hashes()
    place = np.arange(len(names))
    starts = place[place + window <= words.first[1:][words.row]]
    begins = np.zeros(len(names), bool)
    begins[words.first[:-1][words.first[:-1] < len(names)]] = True
    left, right = np.empty(len(starts), np.int64), np.empty(len(starts), np.int64)
    open_ = np.arange(len(starts))
    for value, low, high in reversed(symbols(names, begins)) if len(starts) else ():
        a, b = np.searchsorted(low, starts[open_]), np.searchsorted(high, starts[open_] + window, "right")
        has = a < b
        chosen = _least(value, a[has], b[has])
        left[open_[has]], right[open_[has]] = low[chosen], high[chosen]
        open_ = open_[~has]
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) > 1) | (np.diff(left) != 0) | (np.diff(right) != 0)
    at = np.flatnonzero(new)
    count = np.diff(np.append(at, len(starts)))
    each, first = Stretches(names), starts[at]
    return (
        words.row[first], first, count, each.hashes(left[at], right[at]), each.hashes(first, first + count + window - 1)
    )


def _phrase_rows(window: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch.column("text"), fold=False)
            row, first, count, symbol, phrase = phrases(words, window)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), batch.column("mark").take(pa.array(row)),
                 pa.array((first - words.first[row]).astype(np.int64) << 32 | count), *(pa.array(x.view(np.int64)) for x in (symbol, phrase))],
                ["doc_id", "mark", "span", "symbol", "phrase"],
            )

    return found


def _window_rows(window: int):
    """Two hashes of every window of the given spans, 128 bits together."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch.column("text"), fold=False)
            names = words.hashes()
            spans = batch.column("spans")
            row = np.repeat(np.arange(len(batch)), spans.value_lengths().to_numpy())
            span = spans.flatten().to_numpy()
            count = span & 0xFFFFFFFF
            at = np.repeat(span >> 32, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            row = np.repeat(row, count)
            start = at + words.first[row]
            low, high = (Stretches(x).hashes(start, start + window).view(np.int64) for x in (names, mix(names, 1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), batch.column("mark").take(pa.array(row)),
                 pa.array(at << 32 | 1), pa.array(low), pa.array(high)],
                ["doc_id", "mark", "span", "low", "high"],
            )

    return found


def _kept(window: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist()):
                words = (text or b"").split()
                gone = np.zeros(len(words), bool)
                for span in spans or ():
                    first = span >> 32
                    gone[first : first + (span & 0xFFFFFFFF) + window - 1] = True
                kept = words if not spans else [words[k] for k in np.flatnonzero(~gone)]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
            n, removed, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    return found


def _with_spans(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join documents with their spans, which are broadcast if they are few enough."""
    each = stored(spans.groupBy("doc_id", "mark").agg(F.collect_set("span").alias("spans")), "spans")
    size = each.agg(F.sum(F.size("spans") + 2)).first()[0] or 0
    return docs.join(F.broadcast(each) if size <= BROADCAST_SPANS else each, ["doc_id", "mark"], how)


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``; other columns are ignored):
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words that stay,
    joined by single spaces.

    All windows are judged on the texts as they came, not on what is left. A
    null or empty text has no words. A text with fewer words than a window, or
    without ``doc_id``, stays whole and removes nothing. Rows with equal ids
    don't remove each other's words. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("mark", F.xxhash64("text"))
    about = "doc_id bigint, mark bigint, span bigint"
    found = stored(
        docs.where("doc_id is not null").mapInArrow(_phrase_rows(window), f"{about}, symbol bigint, phrase bigint"), "phrases"
    )
    shared = stored(
        found.groupBy("symbol").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
            (F.min("phrase") != F.max("phrase")).alias("several"),
        ).where("first < last").drop("last"),
        "shared-symbols",
    )
    hits = stored(found.join(shared, "symbol"), "shared-phrases")
    whole = hits.where("not several and doc_id > first")
    mixed = hits.where("several").drop("first")
    # Stored on its own, a result with one row for each key is broadcast or lets Spark split the hot keys of the join.
    firsts = stored(mixed.groupBy("phrase").agg(F.min("doc_id").alias("first")), "first-phrases")
    mixed = stored(mixed.join(small_side(firsts), "phrase"), "mixed-phrases")
    windows = stored(
        _with_spans(docs, mixed.where("doc_id = first"), "inner").select("doc_id", "mark", "text", "spans")
        .mapInArrow(_window_rows(window), f"{about}, low bigint, high bigint"),
        "windows",
    )
    earlier = windows.groupBy("low", "high").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    single = windows.join(small_side(stored(earlier, "shared-windows")), ["low", "high"]).where("doc_id > first")
    gone = whole.select("doc_id", "mark", "span").unionByName(
        mixed.where("doc_id > first").select("doc_id", "mark", "span")
    ).unionByName(single.select("doc_id", "mark", "span"))
    return _with_spans(docs, gone, "left").select("doc_id", "text", "spans").mapInArrow(
        _kept(window), "doc_id bigint, n_words bigint, n_removed bigint, kept string"
    )


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole ``documents`` table without words that an earlier document has
    in the same 50: their number, and a hash of the words that stay."""
    return without_repeats(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )

"""Finding benchmark passages in training documents.

A document leaks an item if some window of it, as long as the item, has a
weighted similarity of at least 75 % to the item over five-word shingles,
each weighted by how often it occurs.

Windows slide word by word, at every length that an item has. A window can only
reach 75 % if 6 of 7 shingles stand somewhere in the benchmark; others are
skipped at once. The rest get a SimHash fingerprint. An index finds all items whose fingerprint differs in at most 23
of 64 bits: it splits fingerprints into eight bytes, and two that close differ
in at most two bits of some byte. What it finds is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.words import SHINGLE, shingles_of, slices, words_of
from sluice.session import read_table

PERCENT = 75
RADIUS = 23
BLOCK_ITEMS = 5_000
_BYTES = 8
_STRETCH = 8_192


def fingerprints(shingles: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """SimHash of runs of shingles, in ascending order: eight bytes; a bit is the majority of that bit in the run."""
    out = np.empty((len(start), _BYTES), np.uint8)
    a = 0
    while a < len(start):  # sums are kept for a bounded stretch of the text at a time
        low = int(start[a])
        b = max(a + 1, int(np.searchsorted(start, low + _STRETCH)))
        bits = np.unpackbits(shingles[low : int(end[a:b].max())].view(np.uint8).reshape(-1, _BYTES), axis=1, bitorder="little")
        sums = np.zeros((len(bits) + 1, 8 * _BYTES), np.int32)
        np.cumsum(bits, axis=0, out=sums[1:])
        ones = sums[end[a:b] - low] - sums[start[a:b] - low]
        out[a:b] = np.packbits(2 * ones > (end[a:b] - start[a:b])[:, None], axis=1, bitorder="little")
        a = b
    return out


@dataclass
class Items:
    """A bounded block of benchmark items, ready for lookup."""

    ids: list
    shingles: np.ndarray
    first: np.ndarray
    prints: np.ndarray
    near: np.ndarray
    known: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, rows: list) -> Items | None:
        """Index ``(item_id, text)`` rows; items under five words can't be told from chance and are left out."""
        words = words_of(pa.array([text for _, text in rows], pa.string()))
        keep = np.flatnonzero(np.diff(words.first) >= SHINGLE)
        if not len(keep):
            return None
        words = words_of(pa.array([rows[i][1] for i in keep], pa.string()))
        shingles, first = shingles_of(words)
        prints = fingerprints(shingles, first[:-1], first[1:])
        value = np.arange(256, dtype=np.uint8)
        near = np.stack([
            np.bitwise_count(value[:, None] ^ prints[None, :, b]) <= RADIUS // _BYTES for b in range(_BYTES)
        ])
        order = np.argsort(shingles, kind="stable")
        return cls([rows[i][0] for i in keep], shingles, first, prints, near, shingles[order], order)

    def find(self, shingles: np.ndarray, percent: int) -> list[tuple[int, int, int, float]]:
        """Leaks in one text's shingles: item, first word, words and similarity of the best window."""
        low = np.searchsorted(self.known, shingles)
        hit = self.known[np.minimum(low, len(self.known) - 1)] == shingles
        if not hit.any():
            return []
        low = np.unique(low[hit])
        count = np.searchsorted(self.known, self.known[low], "right") - low
        place = self.places[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
        sizes = np.diff(self.first)
        hits = np.concatenate([[0], np.cumsum(hit)])
        best: dict[int, tuple] = {}
        for size in np.unique(sizes[np.searchsorted(self.first, place, "right") - 1]).tolist():
            width = min(size, len(shingles))  # a text shorter than the item is one window
            shared = hits[width:] - hits[: len(hits) - width]
            # With m shared shingles the similarity is m / (width + size - m) at most.
            starts = np.flatnonzero((100 + percent) * shared >= percent * (width + size))
            prints = fingerprints(shingles, starts, starts + width)
            for start, own in zip(starts.tolist(), prints):
                close = np.flatnonzero(self.near[np.arange(_BYTES), own].any(axis=0) & (sizes == size))
                close = close[np.bitwise_count(self.prints[close] ^ own).sum(axis=1) <= RADIUS]
                for k in close.tolist():
                    value = similarity(shingles[start : start + width], self.shingles[self.first[k] : self.first[k + 1]])
                    if 100 * value >= percent and (k not in best or value > best[k][3]):
                        best[k] = (self.ids[k], start, width + SHINGLE - 1, value)
        return list(best.values())


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard: shared occurrences over all occurrences."""
    values, inverse = np.unique(np.concatenate([a, b]), return_inverse=True)
    x = np.bincount(inverse[: len(a)], minlength=len(values))
    y = np.bincount(inverse[len(a) :], minlength=len(values))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


def _item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark in blocks of a bounded number of items, each held in memory by turns."""
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null")
    blocks = -(-items.count() // BLOCK_ITEMS)
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect() if blocks > 1 else items.collect()
        if found := Items.of([tuple(r) for r in rows]):
            yield found


def leaks(docs: DataFrame, benchmark: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Each benchmark item found in each document, at its best window:
    ``doc_id``, ``item_id``, ``first_word``, ``n_words`` and ``similarity``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Null and empty texts, and items of
    fewer than five words, match nothing. Repeated rows are reported each. An
    empty table on either side gives an empty result.
    """
    kind = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id bigint, item_id {kind}, first_word bigint, n_words bigint, similarity double"
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    out = docs.sparkSession.createDataFrame([], schema)
    for items in _item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                shingles, first = shingles_of(words_of(batch.column("text")))
                rows = [
                    (doc_id, *leak)
                    for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), first[:-1], first[1:])
                    for leak in shared.value.find(shingles[a:b], percent)
                ]
                if rows:
                    names = ["doc_id", "item_id", "first_word", "n_words", "similarity"]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

        out = out.unionByName(docs.mapInArrow(find, schema))
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark item."""
    for items in _item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                shingles, first = shingles_of(words_of(batch.column("text")))
                keep = [not shared.value.find(shingles[a:b], percent) for a, b in zip(first[:-1], first[1:])]
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def document_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leaks of the ``benchmark`` table in the whole ``documents`` table."""
    return leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))

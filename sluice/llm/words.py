"""Words and word shingles of whole text columns, computed batch by batch.

A word is a run of characters other than the ASCII white space characters,
with A-Z lower-cased. Functions work on Arrow string buffers with numpy, so
a batch costs a few vector operations per byte and no Python object per
word. Word and shingle hashes are 64-bit values that depend on the text
alone: they are equal on every machine and in every run.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SHINGLE = 5
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_BASE = 0x9E3779B97F4A7C15
_CHUNK = 1 << 15


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly; another seed gives an unrelated order."""
    x = x ^ np.uint64(mix_int(seed)) if seed else x.copy()
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def mix_int(x: int) -> int:
    return int(mix(np.array([(x * _BASE) % 2**64], np.uint64))[0])


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and their inverses."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p))
    return out[0], out[1]


@dataclass
class Words:
    """The words of some texts in order: ``row`` numbers the text of each
    word, ``first`` has each text's first word and, last, the word count."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        out = np.empty(len(self.start), np.uint64)
        a = 0
        while a < len(out):
            low = int(self.start[a])
            b = max(a + 1, int(np.searchsorted(self.end, low + _CHUNK, "right")))
            size = int(self.end[b - 1]) - low
            power, inverse = _powers(1 << max(15, (size - 1).bit_length()))
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(_BYTE[self.data[low : low + size]] * power[:size], out=sums[1:])
            s, e = self.start[a:b] - low, self.end[a:b] - low
            out[a:b] = (sums[e] - sums[s]) * inverse[s]
            a = b
        return mix(out)


#: Every ASCII character but letters and digits, for words without punctuation.
PUNCTUATION = np.array([x < 128 and not chr(x).isalnum() for x in range(256)])


def words_of(texts: pa.StringArray, space: np.ndarray = _SPACE, fold: bool = True) -> Words:
    """Split every text into words; a null text has none.

    ``space`` flags the bytes that separate words. Without ``fold``, words keep
    their upper-case letters.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    low, high = int(offsets[0]), int(offsets[-1])
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[low:high] if high > low else np.zeros(0, np.uint8)
    data, cuts = _LOWER[raw] if fold else raw, offsets - low
    inside = ~space[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = np.append(inside, False)
    ends[1:] = ends[:-1]
    ends[0] = False
    ends[:-1] &= ~inside
    at = cuts[(cuts > 0) & (cuts < len(data))]
    begins[at] = inside[at]
    ends[at] = inside[at - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    first = np.searchsorted(start, cuts)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(data, start, end, row, first)


def shingles_of(words: Words, hashes: np.ndarray | None = None, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and where each text's begin.

    A text with fewer words has its whole word sequence as one shingle; a
    text without words has none.
    """
    h = words.hashes() if hashes is None else hashes
    n = np.diff(words.first)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    first = np.concatenate([[0], np.cumsum(count)])
    if not first[-1]:
        return np.zeros(0, np.uint64), first
    rolled = np.full(max(len(h) - size + 1, 0), size, np.uint64)
    for k in range(size):
        rolled += h[k : k + len(rolled)]
        rolled *= np.uint64(_BASE)
        rolled ^= rolled >> np.uint64(32)
    whole = np.ones(len(h), bool)
    for k in range(1, size):
        whole[np.maximum(words.first[1:] - k, 0)[n >= k]] = False
    short = np.flatnonzero((n > 0) & (n < size))
    for i in short:
        whole[words.first[i] : words.first[i + 1]] = False
    out = np.empty(first[-1], np.uint64)
    long = np.ones(first[-1], bool)
    long[first[short]] = False
    out[long] = rolled[whole[: len(rolled)]]
    for i in short:
        value = int(n[i])
        for word in h[words.first[i] : words.first[i + 1]].tolist():
            value = (value + word) * _BASE % 2**64
            value ^= value >> 32
        out[first[i]] = value
    return mix(out), first


def release_memory() -> None:
    """Give freed memory back to the system; a Spark worker process lives on after its task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text at most.

    A longer text comes alone and whole, so memory follows the longest text.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = batch.column(column).cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset : lengths.offset + len(lengths) + 1]
        a = 0
        while a < batch.num_rows:
            b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + size, "right")) - 1)
            yield batch.slice(a, b - a)
            a = b
    release_memory()

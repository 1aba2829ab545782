"""A language model in the parts of a filter, and the scores it gives to texts.

Counts of words and word pairs are gathered over all training texts. A
log-frequency Bloom filter keeps them: a count is rounded down to a level, and
a word or pair of level q is inserted q times, once under each number from 1
to q. A reader finds the level by probing with 1, 2, 3 ... until a probe fails.
The filter has one part for each range of hashes, and a part has room for all
that was counted in its range. More text makes more parts, not larger ones.
Texts are scored in chunks. Each chunk sends its different words and pairs to
the parts that may hold them, and gets their levels back.

The probability of word w after word v is smoothed towards that of w alone:
``(c(v w) + m P(w)) / (c(v) + m)`` with ``P(w) = (c(w) + 0.1) / (N + 0.1 (V + 1))``.
Counts above the line are rounded down and those below it up, so the
probabilities of all next words never add up to more than one, apart from the
filter's rare false positives.

The plain word score beside it uses exact counts. Common words come from a
bounded broadcast list, and the rest are joined with the table of counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.scratch import stored
from sluice.llm.words import mix, mix_int, slices, words_of
from sluice.session import read_table

END = np.uint64(mix_int(1))
STEP = 1.5
PROBES = 3
BITS_PER_INSERT = 10
_CHUNK_WORDS = 2_500_000
_RANGE_WORDS = 3_000_000


def level(counts: np.ndarray) -> np.ndarray:
    """1 for a count of 1, and one more for each factor of 1.5."""
    return 1 + np.floor(np.log(np.maximum(counts, 1)) / math.log(STEP) + 1e-9).astype(np.int64)


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and each text's first token."""
    words = words_of(column)
    first = words.first + np.arange(len(words.first))
    out = np.full(first[-1], END, np.uint64)
    inside = np.ones(len(out), bool)
    inside[first[1:] - 1] = False
    out[inside] = words.hashes()
    return out, first


def pairs_of(tokens: np.ndarray) -> np.ndarray:
    """A hash for each token together with the one before; a text's first token follows an end."""
    before = np.concatenate([[END], tokens[:-1]])
    return mix(before * np.uint64(0xD6E8FEB86659FD93) + tokens)


def _counted(values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.sort(np.concatenate(values))
    at = np.flatnonzero(np.append(True, x[1:] != x[:-1]) if len(x) else np.zeros(0, bool))
    return x[at], np.diff(np.append(at, len(x)))


def _bounds(keys: np.ndarray, ranges: int) -> list[int]:
    """Where each hash range begins in sorted keys, and the end."""
    cuts = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)
    return [0, *np.searchsorted(keys, cuts).tolist(), len(keys)]


def _planes(x: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on, which compresses better."""
    return x.view(np.uint8).reshape(len(x), x.itemsize).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as differences."""
    return _planes(np.diff(keys, prepend=np.uint64(0)))


def _keys(data: bytes) -> np.ndarray:
    return np.cumsum(_from_planes(data, np.uint64), dtype=np.uint64)


def _count_chunks(ranges: int):
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: list[np.ndarray] = []
        pairs: list[np.ndarray] = []
        for batch in slices(batches):
            tokens, _ = tokens_of(batch.column("text"))
            words.append(tokens)
            pairs.append(pairs_of(tokens))
            if sum(map(len, words)) >= _CHUNK_WORDS:
                yield from flush(words, pairs)
                words, pairs = [], []
        if words:
            yield from flush(words, pairs)

    def flush(words, pairs):
        parts = []
        for values, counts in (_counted(words), _counted(pairs)):
            ends = _bounds(values, ranges)
            parts.append([(_packed_keys(values[a:b]), counts[a:b].astype(np.uint32).tobytes()) for a, b in zip(ends[:-1], ends[1:])])
        for k, (w, p) in enumerate(zip(*parts)):
            yield pa.RecordBatch.from_pydict({"range": pa.array([k], pa.int32()), "words": [w[0]], "word_counts": [w[1]], "pairs": [p[0]], "pair_counts": [p[1]]})

    return packed


def _total(rows: pa.Table, values: str, counts: str) -> tuple[np.ndarray, np.ndarray]:
    x = np.concatenate([_keys(v) for v in rows.column(values).to_pylist()])
    c = np.concatenate([np.frombuffer(v, np.uint32) for v in rows.column(counts).to_pylist()]).astype(np.int64)
    order = np.argsort(x)
    x, c = x[order], c[order]
    at = np.flatnonzero(np.append(True, x[1:] != x[:-1])) if len(x) else np.zeros(0, np.int64)
    return x[at], np.add.reduceat(c, at) if len(at) else c


def _add_up(key: tuple, rows: pa.Table) -> pa.Table:
    words, word_counts = _total(rows, "words", "word_counts")
    pairs, pair_counts = _total(rows, "pairs", "pair_counts")
    keys, levels = np.concatenate([words, pairs]), level(np.concatenate([word_counts, pair_counts]))
    return pa.table({
        "range": pa.array([key[0].as_py()], pa.int32()), "total": [int(word_counts.sum())],
        "words": [words.tobytes()], "word_counts": [word_counts.tobytes()],
        "word_levels": [np.bincount(level(word_counts), minlength=160)[:160].tolist()],
        "bits": [Filter.of(keys, levels, BITS_PER_INSERT * int(levels.sum())).bits.tobytes()],
    })


@dataclass
class Filter:
    """A log-frequency Bloom filter, or the part of one for a range of hashes."""

    bits: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, levels: np.ndarray, size: int) -> Filter:
        """Insert every key as often as its level says; ``size`` is in bits."""
        bits = np.zeros(max(64, -(-size // 8) * 8), bool)
        for q in range(1, int(levels.max(initial=0)) + 1):
            keys, levels = keys[levels >= q], levels[levels >= q]
            for k in range(PROBES):
                bits[place(keys, q, k, len(bits))] = True
        return cls(np.packbits(bits, bitorder="little"))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key, 0 if absent; the highest probe that holds."""
        found = np.zeros(len(keys), np.int64)
        at = np.arange(len(keys))
        q = 1
        while len(at):
            for k in range(PROBES):
                bit = place(keys, q, k, 8 * len(self.bits))
                hit = (self.bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
                at, keys = at[hit], keys[hit]
            found[at] = q
            q += 1
        return found


def place(keys: np.ndarray, q: int, k: int, size: int) -> np.ndarray:
    """The k-th bit of a key's q-th insertion."""
    return ((mix(keys, PROBES * q + k) >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts by the chunk: their tokens as numbers in a list of the chunk's different words, most frequent first."""
    def flush(held: list[tuple]) -> pa.RecordBatch:
        ids, flags, lengths, tokens = zip(*held)
        words, inverse, counts = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
        order = np.argsort(-counts)
        number = np.empty(len(words), np.uint32)
        number[order] = np.arange(len(words), dtype=np.uint32)
        whole = lambda parts: pa.array([pa.concat_arrays(parts).to_pylist()], pa.list_(parts[0].type))
        return pa.RecordBatch.from_arrays([
            whole(ids), whole(flags), whole([pa.array(x, pa.int64()) for x in lengths]), pa.array([words[order].tobytes()]),
            pa.array([pa.compress(_planes(number[inverse]), codec="zstd", asbytes=True)]),
        ], ["doc_ids", "held_out", "lengths", "words", "numbers"])

    held, n = [], 0
    for batch in slices(batches):
        tokens, first = tokens_of(batch.column("text"))
        held.append((batch.column("doc_id"), batch.column("held_out"), np.diff(first), tokens))
        n += len(tokens)
        if n >= _CHUNK_WORDS:
            yield flush(held)
            held, n = [], 0
    if held:
        yield flush(held)


def _tokens_of_chunk(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's different words, the number of each token's word, and each text's first token."""
    first = np.concatenate([[0], np.cumsum(row["lengths"])])
    numbers = _from_planes(pa.decompress(row["numbers"], 4 * int(first[-1]), codec="zstd", asbytes=True), np.uint32)
    return np.frombuffer(row["words"], np.uint64), numbers, first


def _probes(ranges: int):
    """The different words and pairs of each chunk, by the part of the filter that may hold them."""

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (x for batch in batches for k in range(batch.num_rows) for x in batch.slice(k, 1).to_pylist()):
            words, numbers, _ = _tokens_of_chunk(row)
            keys = np.unique(np.concatenate([words, pairs_of(words[numbers])]))
            ends = _bounds(keys, ranges)
            for k, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                yield pa.RecordBatch.from_pydict({"range": pa.array([k], pa.int32()), "chunk": [row["chunk"]], "keys": [_packed_keys(keys[a:b])]})

    return probes


def _answer(asked: pa.Table, part: pa.Table) -> pa.Table:
    """The levels of all keys that were sent to one part of the filter."""
    held = Filter(np.frombuffer(part.column("bits")[0].as_py() if len(part) else bytes(8), np.uint8))
    levels = [held.find(_keys(x.as_py())).astype(np.uint8).tobytes() for x in asked.column("keys")]
    return pa.table({"range": asked.column("range"), "chunk": asked.column("chunk"), "levels": pa.array(levels, pa.binary())})


@dataclass
class Model:
    """What every task needs to score a text besides the levels; its size is bounded by ``fit``."""

    common: np.ndarray
    common_counts: np.ndarray
    total: int
    distinct: int
    prior: float

    def score(self, chunk: dict, levels: np.ndarray) -> list:
        """Per text: tokens, sum over common words of log10(count + 0.1), how many
        these are, the other words' hashes, and the smoothed score.

        ``levels`` belong to the chunk's different words and pairs in order of their hashes.
        """
        unique, numbers, first = _tokens_of_chunk(chunk)
        tokens = unique[numbers]
        at = np.minimum(np.searchsorted(self.common, unique), max(len(self.common) - 1, 0))
        known = self.common[at] == unique if len(self.common) else np.zeros(len(unique), bool)
        logs = np.where(known, np.log10(np.where(known, self.common_counts[at] if len(self.common) else 0, 0) + 0.1), 0.0)

        levels = levels[np.unique(np.concatenate([unique, pairs_of(tokens)]), return_inverse=True)[1]].astype(np.int64)
        levels, both = levels[: len(unique)], levels[len(unique) :]
        low = np.where(levels > 0, STEP ** (levels - 1.0), 0.0)
        high = np.where(levels > 0, STEP ** levels.astype(float), 0.0)
        alone = (low + 0.1) / (self.total + 0.1 * (self.distinct + 1))
        before = np.concatenate([numbers[-1:], numbers[:-1]])  # the last token is an end
        count = np.where(both > 0, STEP ** (both - 1.0), 0.0)
        score = np.log10((np.minimum(count, high[before]) + self.prior * alone[numbers]) / (high[before] + self.prior))

        starts = first[:-1]
        is_known = known[numbers]
        rare = np.flatnonzero(~is_known)
        bounds = np.searchsorted(rare, first)
        hashes = tokens[rare].view(np.int64)
        return [
            np.diff(first), np.add.reduceat(logs[numbers], starts), np.add.reduceat(is_known.astype(np.int64), starts),
            pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes)), np.add.reduceat(score, starts),
        ]


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Counts of all words, and the part of the filter with words and pairs, for each hash range."""
    characters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    ranges = max(1, math.ceil(characters / 6 / _RANGE_WORDS))
    packed = texts.select("text").mapInArrow(
        _count_chunks(ranges), "range int, words binary, word_counts binary, pairs binary, pair_counts binary"
    )
    return stored(
        packed.groupBy("range").applyInArrow(
            _add_up,
            "range int, total bigint, words binary, word_counts binary, word_levels array<bigint>, bits binary",
        ),
        "ngram-counts",
    )


def fit(counts: DataFrame, common_words: int = 500_000, prior: float = 300.0) -> Model:
    """Gather totals and the list of common words from ``count_ngrams``.

    ``common_words`` bounds what is broadcast.
    """
    words = np.array([
        x[0] for x in counts.select(F.posexplode("word_levels")).groupBy("pos").agg(F.sum("col").alias("n"), F.first("pos").alias("p"))
        .orderBy("p").select("n").collect()
    ] or [0] * 160, np.int64)
    above = np.cumsum(words[::-1])[::-1]
    common_level = max(1, int(np.argmax(above <= common_words)))

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (x for batch in batches for x in batch.to_pylist()):
            x, c = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["word_counts"], np.int64)
            keep = level(c) >= common_level
            yield pa.RecordBatch.from_pydict({"words": [x[keep].tobytes()], "counts": [c[keep].tobytes()]})

    rows = counts.select("words", "word_counts").mapInArrow(common, "words binary, counts binary").collect()
    x = np.frombuffer(b"".join(r["words"] for r in rows), np.uint64)
    c = np.frombuffer(b"".join(r["counts"] for r in rows), np.int64)
    order = np.argsort(x)
    total = counts.agg(F.sum("total")).first()[0] or 0
    return Model(x[order], c[order], total, int(words.sum()), prior)


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (x for batch in batches for x in batch.to_pylist()):
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.frombuffer(row["words"], np.int64)), pa.array(np.frombuffer(row["word_counts"], np.int64))], ["word", "c"]
        )


def ngram_levels(chunks: DataFrame, counts: DataFrame) -> DataFrame:
    """The levels of each chunk's different words and pairs: ``chunk``, ``range`` and ``levels``, a byte each."""
    ranges = (counts.agg(F.max("range")).first()[0] or 0) + 1
    asked = chunks.mapInArrow(_probes(ranges), "range int, chunk bigint, keys binary")
    parts = counts.select("range", "bits")
    return stored(asked.groupBy("range").cogroup(parts.groupBy("range")).applyInArrow(_answer, "range int, chunk bigint, levels binary"), "levels")


def language_scores(docs: DataFrame, held_out_of: int = 10) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    The model learns from the texts whose crc32 of ``doc_id`` as text isn't
    divisible by ``held_out_of``. Returns ``doc_id``, ``held_out``, ``n_tokens``
    with the end token, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (plain words) and ``score`` (the model), both as log10 of the
    text's probability. A null text counts as empty and has just its end token.
    Rows without ``doc_id`` are held out. Repeated rows count and are scored
    each. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % held_out_of == 0, F.lit(True))
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), held.alias("held_out"))
    counts = count_ngrams(docs.where("not held_out"))
    model = fit(counts)
    shared = spark.sparkContext.broadcast(model)

    def score(chunk: pa.Table, levels: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        found = np.frombuffer(b"".join(levels.sort_by("range").column("levels").to_pylist()), np.uint8)
        names = ["doc_id", "held_out", "n_tokens", "logs", "known", "rare", "score"]
        columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["held_out"], pa.bool_()), *shared.value.score(row, found)]
        return pa.table([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names)

    chunks = stored(
        docs.mapInArrow(_chunks, "doc_ids array<bigint>, held_out array<boolean>, lengths array<bigint>, words binary, numbers binary")
        .withColumn("chunk", F.monotonically_increasing_id()),
        "chunks",
    )
    scored = stored(
        chunks.groupBy("chunk").cogroup(ngram_levels(chunks, counts).groupBy("chunk")).applyInArrow(
            score, "doc_id bigint, held_out boolean, n_tokens bigint, logs double, known bigint, rare array<bigint>, score double"
        ).withColumn("row", F.monotonically_increasing_id()),
        "scored",
    )
    words = counts.select("words", "word_counts").mapInArrow(_unpacked, "word bigint, c bigint")
    rest = (
        scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("n"))
        .join(words, "word", "left").groupBy("row")
        .agg(
            F.sum(F.col("n") * F.log10(F.coalesce("c", F.lit(0)) + F.lit(0.1))).alias("more_logs"),
            F.sum(F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("more_known"),
        )
    )
    share = math.log10(model.total + 0.1 * (model.distinct + 1))
    return scored.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("bigint").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * F.lit(share)).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model scores of the whole ``documents`` table."""
    return language_scores(read_table(spark, source_dir, "documents"))

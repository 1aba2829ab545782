"""Quality decisions from a document's own text and from the site it came from.

A logistic classifier reads format features (capitals, symbols, digits,
repeated words, word length) and marker words, which are words that occur in
unwanted documents far more often than chance allows. It learns from a bounded
sample of labelled documents.

A hierarchical empirical Bayes model then adds what is known about the source.
Each host's share of unwanted documents is shrunk towards the global share, and
each path's share towards its host's. How strongly is estimated from how much
hosts differ, so a host or path with few documents says little. The document's
odds are moved by how far its path's odds lie from the global ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.scratch import small_side, stored
from sluice.llm.words import PUNCTUATION, slices, words_of
from sluice.session import read_table

MAX_LABELLED = 20_000
MAX_MARKERS = 50_000
SURE = 1e-6
_UPPER = np.array([65 <= x <= 90 for x in range(256)])
_DIGIT = np.array([48 <= x <= 57 for x in range(256)])
_SYMBOL = np.array([33 <= x < 127 and not chr(x).isalnum() and chr(x) not in ".,'-" for x in range(256)])


def _per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[first])


def _evidence(batch: pa.RecordBatch, markers: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per text, and its number of words."""
    texts = batch.column("text").cast(pa.large_string()).fill_null("")
    words = words_of(texts, PUNCTUATION)
    n = np.diff(words.first)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    cuts, size = offsets - offsets[0], np.maximum(np.diff(offsets), 1)
    h = words.hashes()
    again = np.zeros(len(h), bool)
    again[1:] = (h[1:] == h[:-1]) & (words.row[1:] == words.row[:-1])
    at = np.minimum(np.searchsorted(markers, h), max(len(markers) - 1, 0))
    found = np.flatnonzero(markers[at] == h) if len(markers) else np.zeros(0, np.int64)
    row, marker = np.unique(np.stack([words.row[found], at[found]]), axis=1) if len(found) else np.zeros((2, 0), np.int64)
    told = np.bincount(row, weights[marker], minlength=len(n)) if len(found) else np.zeros(len(n))
    most = np.zeros(len(n))
    np.maximum.at(most, row, weights[marker])
    safe = np.maximum(n, 1)
    columns = [
        _per_text(_UPPER[raw], cuts) / size, _per_text(_SYMBOL[raw], cuts) / size, _per_text(_DIGIT[raw], cuts) / size,
        _per_text(again, words.first) / safe, np.minimum(_per_text(words.end - words.start, words.first) / safe, 30) / 10,
        np.minimum(told, 30), most,
    ]
    return np.stack(columns, 1), n


@dataclass
class Classifier:
    """A logistic model over ``_evidence``; gives the probability that a text is unwanted."""

    markers: np.ndarray
    weights: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    coefficients: np.ndarray

    def probability(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        x, n = _evidence(batch, self.markers, self.weights)
        z = ((x - self.mean) / self.spread) @ self.coefficients[1:] + self.coefficients[0]
        return 1 / (1 + np.exp(-np.clip(z, -12, 12))), n


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Newton's method for a logistic regression with a small ridge penalty."""
    x = np.column_stack([np.ones(len(x)), x])
    b, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ b)
        b += step
        if np.abs(step).max() < 1e-6:
            break
    return b


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Classifier:
    """Train on at most ``max_labelled`` documents of ``labels`` (``doc_id``, boolean ``unwanted``).

    The sample is chosen by a hash of the id, so it is the same in every run.
    """
    sample = stored(
        labels.where("doc_id is not null and unwanted is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "unwanted")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled), "labelled"
    )
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = texts.join(small_side(sample), "doc_id").select("text", "unwanted")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = words_of(batch.column("text"), PUNCTUATION)
            bad = batch.column("unwanted").to_numpy(zero_copy_only=False).astype(np.int64)
            h = found.hashes()
            order = np.lexsort((h, found.row))
            h, row = h[order], found.row[order]
            new = np.ones(len(h), bool)
            new[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
            values, inverse = np.unique(h[new], return_inverse=True)
            counts = np.bincount(inverse, minlength=len(values)), np.bincount(inverse, bad[row[new]], len(values)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), *map(pa.array, counts)], ["word", "n", "bad"])

    total, bad = (float(x or 0) for x in sample.agg(F.count("*"), F.sum(F.col("unwanted").cast("int"))).first())
    share = (bad + 0.5) / (total + 1)
    counts = rows.mapInArrow(words, "word bigint, n bigint, bad bigint").groupBy("word").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    # Chernoff's bound on so many unwanted documents among n by chance.
    rate = F.col("bad") / F.col("n")
    clean = F.when(rate < 1, (1 - rate) * F.log((1 - rate) / F.lit(1 - share))).otherwise(0.0)
    surprise = F.col("n") * (rate * F.log(rate / F.lit(share)) + clean)
    chosen = (
        counts.where((F.col("bad") > 1) & (rate > F.lit(min(0.95, 2.5 * share)))).withColumn("s", surprise)
        .where(F.col("s") > F.lit(float(-np.log(SURE)))).orderBy(F.desc("s"), "word").limit(MAX_MARKERS).collect()
    )
    markers = np.array([r["word"] for r in chosen], np.int64).view(np.uint64)
    odds = np.array([np.log((r["bad"] + 0.5) / (r["n"] - r["bad"] + 0.5)) - np.log(share / (1 - share)) for r in chosen])
    order = np.argsort(markers)
    markers, weights = markers[order], odds[order] if len(odds) else np.zeros(0)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x, _ = _evidence(batch, markers, weights)
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), batch.column("unwanted")], ["x", "unwanted"])

    table = rows.mapInArrow(features, "x array<double>, unwanted boolean").collect()
    x = np.array([r["x"] for r in table]).reshape(-1, 7)
    y = np.array([r["unwanted"] for r in table], float)
    if not len(x):
        return Classifier(markers, weights, np.zeros(7), np.ones(7), np.array([-2.0] + [0.0] * 7))
    mean, spread = x.mean(0), np.maximum(x.std(0), 1e-3)
    return Classifier(markers, weights, mean, spread, _logistic((x - mean) / spread, y))


def _odds(p):
    return F.log(p / (1 - p))


def site_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", key: str = "doc_id") -> DataFrame:
    """Judge every row of ``docs``: ``doc_id``, ``host``, ``path``, ``text_score``
    (the classifier alone), ``host_share``, ``path_share`` (unwanted documents, after
    shrinking), ``score`` (all evidence) and ``keep``.

    ``docs`` has ``doc_id``, ``text`` and the columns named by ``host`` and ``path``,
    ``labels`` has ``doc_id`` and a boolean ``unwanted``; other columns are ignored.
    A null host or path counts as a site of its own. A text without words has no
    evidence of its own and is kept. Repeated rows are judged each; ``key`` names
    another column to return as ``doc_id``, to tell them apart. Without labels
    only the format counts as normal, and all is kept; an empty table gives an
    empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            p, n = model.value.probability(batch)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "host", "path")), pa.array(n), pa.array(p)],
                ["doc_id", "host", "path", "words", "text_score"],
            )

    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    scored = stored(
        docs.select(F.col(key).cast("bigint").alias("doc_id"), text(host).alias("host"), text(path).alias("path"), F.col("text").cast("string").alias("text"))
        .mapInArrow(judge, "doc_id bigint, host string, path string, words bigint, text_score double"),
        "scored",
    )
    paths = stored(scored.groupBy("host", "path").agg(F.sum("text_score").alias("bad"), F.count("*").alias("n")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("bad").alias("host_bad"), F.sum("n").alias("host_n"))
    total = hosts.agg(
        (F.sum("host_bad") / F.sum("host_n")).alias("mean"), F.var_pop(F.col("host_bad") / F.col("host_n")).alias("spread"),
        F.avg(1 / F.col("host_n")).alias("noise"),
    ).first()
    mean = min(max(total["mean"] or 0.1, 1e-4), 1 - 1e-4)
    within = mean * (1 - mean)
    between = max((total["spread"] or 0.0) - within * (total["noise"] or 0.0), within / 1e4)
    strength = F.lit(max(1.0, within / between - 1))
    shares = (
        paths.join(hosts, "host")
        .withColumn("host_share", (F.col("host_bad") + strength * mean) / (F.col("host_n") + strength))
        .withColumn("path_share", (F.col("bad") + strength * F.col("host_share")) / (F.col("n") + strength))
        .select("host", "path", "host_share", "path_share")
    )
    moved = _odds(F.col("text_score")) + _odds(F.col("path_share")) - _odds(F.lit(mean))
    return (
        scored.join(small_side(stored(shares, "shares")), ["host", "path"])
        .withColumn("score", 1 / (1 + F.exp(-moved)))
        .select("doc_id", "host", "path", "text_score", "host_share", "path_share", "score", ((F.col("score") < 0.5) | (F.col("words") == 0)).alias("keep"))
    )


def unwanted_labels(labels: DataFrame) -> DataFrame:
    """A document is unwanted if it is labelled toxic or of low quality."""
    return labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality decisions for the whole ``documents`` table, learnt from ``labels``."""
    return site_quality(read_table(spark, source_dir, "documents"), unwanted_labels(read_table(spark, source_dir, "labels")))

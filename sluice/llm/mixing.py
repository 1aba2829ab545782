"""Mixing documents so that each domain gets its share of the words.

A classifier learnt from a labelled table predicts how much a text belongs to
each domain. A text can belong to several: its words count for each domain in
proportion. Projected gradient descent then looks for nonnegative document
rates, starting from one, whose expected words per domain match the targets.
Each step is one aggregate over all documents that returns a number for each
domain. A rate says how many times a document should occur.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.scratch import stored
from sluice.llm.words import PUNCTUATION, slices, words_of
from sluice.session import read_table

MAX_LABELLED = 20_000
MAX_WORDS = 50_000
MAX_STEPS = 25
CLOSE = 1e-4
#: Shares of the words for the languages of a corpus.
LANGUAGES = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def domain_weights(labelled: DataFrame, domains: list[str], max_labelled: int = MAX_LABELLED) -> tuple[np.ndarray, np.ndarray]:
    """Common words and their log-probability in each domain.

    ``labelled`` has ``text`` and ``domain``. At most ``max_labelled`` rows are
    used, chosen by a hash of the text.
    """
    known = labelled.where(F.col("domain").isin(domains) & F.col("text").isNotNull())
    rows = known.count()
    # The hash keeps about the wanted number, and the limit makes it a bound.
    part = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < math.ceil(1_000_000 * min(1.0, 0.95 * max_labelled / max(rows, 1)))
    sample = (known if rows <= max_labelled else known.where(part)).select("text", "domain").limit(max_labelled)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch.column("text"), PUNCTUATION)
            domain = np.array([domains.index(x) for x in batch.column("domain").to_pylist()])
            h, of = words.hashes(), domain[words.row]
            for k in np.unique(of):
                values, n = np.unique(h[of == k], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values.view(np.int64)), pa.array(np.full(len(n), k, np.int32)), pa.array(n)], ["word", "domain", "n"]
                )

    counts = sample.mapInArrow(count, "word bigint, domain int, n bigint").groupBy("word")
    each = [F.sum(F.when(F.col("domain") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(len(domains))]
    common = counts.agg(F.sum("n").alias("n"), *each).orderBy(F.desc("n"), "word").limit(MAX_WORDS).collect()
    words = np.array([r["word"] for r in common], np.int64).view(np.uint64)
    n = np.array([list(r)[2:] for r in common], float).reshape(len(words), len(domains))
    order = np.argsort(words)
    return words[order], np.log((n + 0.5) / (n.sum(0) + 0.5 * (len(words) + 1)))[order]


def posteriors(docs: DataFrame, words: np.ndarray, weights: np.ndarray, domains: list[str]) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words`` and the array ``membership``.

    Log-probabilities are averaged over spans of twenty words, so that a long
    text in two languages keeps a share in both.
    """
    shared = docs.sparkSession.sparkContext.broadcast((words, weights))
    span = 20

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, table = shared.value
        table = np.vstack([table, np.zeros(len(domains))])
        for batch in slices(batches):
            found = words_of(batch.column("text"), PUNCTUATION)
            h, n = found.hashes(), np.diff(found.first)
            at = np.minimum(np.searchsorted(known, h), max(len(known) - 1, 0))
            at = np.where(known[at] == h, at, len(known)) if len(known) else np.zeros(len(h), np.int64)
            out = np.full((len(n), len(domains)), 1 / len(domains))
            if len(h):
                starts = np.flatnonzero((np.arange(len(h)) - found.first[found.row]) % span == 0)
                z = np.stack([np.add.reduceat(table[at, k], starts) for k in range(len(domains))], 1)
                p = np.exp(z - z.max(1, keepdims=True))
                p *= (np.diff(np.append(starts, len(h))) / p.sum(1))[:, None]
                sums = np.stack([np.bincount(found.row[starts], p[:, k], len(n)) for k in range(len(domains))], 1)
                out[n > 0] = sums[n > 0] / n[n > 0, None]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array(list(out), pa.list_(pa.float64()))], ["doc_id", "n_words", "membership"]
            )

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(predict, "doc_id bigint, n_words bigint, membership array<double>")


def _sums(rows: DataFrame, rate: Column, size: int) -> np.ndarray:
    each = [F.sum(rate * F.col("n_words") * F.col("membership")[k]) for k in range(size)]
    return np.array([x or 0.0 for x in rows.agg(*each).first()])


def fit_rates(members: DataFrame, weights: list[float]) -> Column:
    """A column expression for each document's rate.

    The total is the smallest one for which no domain has to lose words. Each
    step moves a rate by how far its domains are from their targets. Distances
    are relative to the domain's words, which keeps a step of one stable.
    """
    have = _sums(members, F.lit(1.0), len(weights))
    wanted = np.where(have > 0, weights, 0.0)
    if not wanted.sum():
        return F.lit(1.0)
    target = wanted / wanted.sum()
    target = target * np.max(have[target > 0] / target[target > 0])
    rate, now = F.lit(1.0), have
    for _ in range(MAX_STEPS):
        gap = np.where(have > 0, (now - target) / np.maximum(have, 1e-9), 0.0)
        if np.abs(now - target).max() <= CLOSE * target.sum():
            break
        step = reduce(add, [F.col("membership")[k] * float(g) for k, g in enumerate(gap)])
        rate = F.greatest(F.lit(0.0), rate - step)
        now = _sums(members, rate, len(weights))
    return rate


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> DataFrame:
    """How often each row of ``docs`` should occur for its domains to reach ``weights``.

    ``docs`` has ``doc_id`` and ``text``; ``labelled`` has ``text`` and ``domain``;
    other columns are ignored. Returns ``doc_id``, ``n_words``, ``domain`` (the
    likeliest), ``membership`` (an array in the order of ``weights``) and ``rate``.
    A text without words belongs to all domains alike and counts for none. A
    domain without any text is left out, and the others share its weight.
    Repeated rows get a rate each; an empty table gives an empty result.
    """
    domains = list(weights)
    members = stored(posteriors(docs, *domain_weights(labelled, domains), domains), "members")
    rate = fit_rates(members, list(weights.values()))
    likeliest = F.element_at(F.array(*map(F.lit, domains)), F.array_position("membership", F.array_max("membership")).cast("int"))
    return members.select("doc_id", "n_words", likeliest.alias("domain"), "membership", rate.alias("rate"))


def copies(rate: Column, key: Column) -> Column:
    """A whole number of copies whose mean is the rate, at least one; the same in every run."""
    chance = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    return F.greatest(F.lit(1), F.floor(rate + chance).cast("int"))


def by_language(docs: DataFrame) -> DataFrame:
    return docs.select("text", F.col("lang").alias("domain"))


def document_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rates that bring the whole ``documents`` table to the shares in ``LANGUAGES``."""
    docs = read_table(spark, source_dir, "documents")
    return mixing_rates(docs, by_language(docs), LANGUAGES)

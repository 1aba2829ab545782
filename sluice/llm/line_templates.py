"""Removing lines that recur across documents, by a log-template tree.

A tree of fixed depth sorts lines first by their number of words and then by
their leading words, as many as they have up to three. Words with digits are
variable fields and match each other, unless a line has no other words: lines
of numbers only recur if the numbers do. The lines of one leaf are compared by
place: a word stays in the leaf's template where more than half of its distinct
lines agree, and the other places become variable too. A line follows the
template if it agrees with most of its fixed words.

A line that stands in two documents with all its words recurs. Lines that only
share a template differ in what they say, so it takes ``TEMPLATE_DOCUMENTS``
documents to tell that they are boilerplate. In both cases the document with the
smallest id keeps its lines and all others lose theirs. What a dropped line said
that stands in no kept one is returned beside the text, so nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.scratch import BROADCAST_ROWS, small_side, stored
from sluice.llm.words import mix, slices, words_of
from sluice.session import read_table

LEADING = 3
LEAST_DOCUMENTS = 2
TEMPLATE_DOCUMENTS = 5
_NO_ID = 2**63 - 1
AGREEMENT = 0.75
_FIELD = np.uint64(1)
_DIGIT = np.array([48 <= x <= 57 for x in range(256)])


def _lines(leading: int):
    """Every line with words: its place, its leaf and its masked words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [(x or "").split("\n") for x in batch.column("text").to_pylist()]
            counts = [len(x) for x in texts]
            words = words_of(pa.array([line for x in texts for line in x], pa.string()))
            h = words.hashes()
            spread = mix(h + mix(np.arange(len(h), dtype=np.uint64) - words.first[words.row].astype(np.uint64)))
            digits = np.concatenate([[0], np.cumsum(_DIGIT[words.data])])
            field = digits[words.end] > digits[words.start]
            named = np.bincount(words.row[~field], minlength=sum(counts)) > 0
            h[field & named[words.row]] = _FIELD
            n = np.diff(words.first)
            keep = np.flatnonzero(n)
            if not len(keep):
                continue
            leaf = mix(n[keep].astype(np.uint64))
            for k in range(leading):
                has = n[keep] > k
                leaf[has] = mix(leaf[has] + h[words.first[keep][has] + k])
            sums = np.zeros(len(h) + 1, np.uint64)
            np.cumsum(spread, out=sums[1:])
            whole = sums[words.first[keep + 1]] - sums[words.first[keep]]
            ids = np.repeat(np.arange(len(counts)), counts)[keep]
            number = (np.arange(sum(counts)) - np.repeat(np.cumsum(counts) - counts, counts))[keep]
            yield pa.RecordBatch.from_arrays([
                batch.column("row").take(pa.array(ids)), batch.column("doc_id").take(pa.array(ids)), pa.array(number.astype(np.int32)),
                pa.array(leaf.view(np.int64)), pa.array(whole.view(np.int64)),
                pa.array([h[words.first[i] : words.first[i + 1]].view(np.int64) for i in keep], pa.list_(pa.int64())),
            ], ["row", "doc_id", "line", "leaf", "whole", "words"])

    return read


def recurring_lines(docs: DataFrame, template_documents: int = TEMPLATE_DOCUMENTS, agreement: float = AGREEMENT) -> DataFrame:
    """The lines to drop: ``row`` and ``line`` of ``docs`` (``row``, ``doc_id``,
    ``text``), and whether an equal line is kept."""
    lines = docs.mapInArrow(
        _lines(LEADING), "row bigint, doc_id bigint, line int, leaf bigint, whole bigint, words array<bigint>"
    )
    # Equal lines combine before the shuffle. A leaf can only matter if enough lines reach it.
    places = stored(lines.select("row", "doc_id", "line", "leaf", "whole"), "lines")
    busy = places.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_DOCUMENTS).select("leaf")
    busy = small_side(stored(busy, "leaves"))
    places = places.join(busy, "leaf", "left_semi")
    distinct = stored(
        lines.select("leaf", "whole", "words").join(busy, "leaf", "left_semi").groupBy("leaf", "whole").agg(F.first("words").alias("words")), "distinct"
    )
    each = distinct.select("leaf", F.posexplode("words").alias("place", "word"))
    sizes = distinct.groupBy("leaf").agg(F.count("*").alias("kinds"))
    fixed = (
        each.groupBy("leaf", "place", "word").agg(F.count("*").alias("n")).join(sizes, "leaf").where(2 * F.col("n") > F.col("kinds"))
        .groupBy("leaf", "place").agg(F.max_by("word", F.struct("n", "word")).alias("word"))
        .groupBy("leaf").agg(F.map_from_entries(F.collect_list(F.struct("place", "word"))).alias("fixed"))
    )
    same = F.aggregate(F.transform("words", lambda w, i: (F.coalesce(F.col("fixed")[i] == w, F.lit(False))).cast("int")), F.lit(0), lambda a, b: a + b)
    follows = (same >= agreement * F.size("fixed")) & (F.size("fixed") >= agreement * F.size("words"))
    template = distinct.join(fixed, "leaf").select("leaf", "whole", follows.alias("follows"))
    found = stored(
        places.join(template, ["leaf", "whole"]).withColumn("doc", F.coalesce("doc_id", F.lit(_NO_ID))).drop("doc_id"), "found"
    )
    equal = found.groupBy("leaf", "whole").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last").drop("last")
    often = (
        found.where("follows").select("leaf", "doc").distinct().groupBy("leaf")
        .agg(F.count("*").alias("documents"), F.min("doc").alias("keeper"))
        .where(F.col("documents") >= template_documents).select("leaf", "keeper")
    )
    return (
        found.join(small_side(stored(equal, "equal-lines")), ["leaf", "whole"], "left")
        .join(small_side(stored(often, "templates")), "leaf", "left")
        .select("row", "line", F.expr("first is not null and doc != first").alias("equal"), F.expr("follows and keeper is not null and doc != keeper").alias("alike"))
        .where("equal or alike").select("row", "line", "equal")
    )


def drop_recurring_lines(docs: DataFrame, template_documents: int = TEMPLATE_DOCUMENTS, agreement: float = AGREEMENT) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``; other columns are ignored):
    ``doc_id``, the ``text`` without recurring lines, ``n_lines``, ``dropped``,
    the numbers of the lines dropped, from 0, and ``varied``, those dropped lines
    that only share a template with a kept one.

    Lines end at a line feed. Those without words are kept. A null text stays
    null and has no lines. Rows that share a ``doc_id`` count as one document, and
    so do those without any. An empty table gives an empty result.
    """
    numbered = docs.select(
        F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")
    )
    dropped = recurring_lines(numbered, template_documents, agreement).groupBy("row").agg(
        F.array_sort(F.collect_set("line")).alias("dropped"), F.array_sort(F.collect_set(F.when(~F.col("equal"), F.col("line")))).alias("alike")
    )
    dropped = stored(dropped, "dropped")
    if (dropped.agg(F.sum(F.size("dropped"))).first()[0] or 0) <= BROADCAST_ROWS:
        dropped = F.broadcast(dropped)
    all_lines = F.split("text", "\n", -1)
    kept = F.filter(all_lines, lambda x, i: ~F.array_contains("dropped", i))
    varied = F.filter(all_lines, lambda x, i: F.array_contains("alike", i))
    return numbered.join(dropped, "row", "left").select(
        "doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(all_lines)).alias("n_lines"),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
        F.when(F.size("alike") > 0, varied).otherwise(F.array().cast("array<string>")).alias("varied"),
    )


def documents_without_recurring_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole ``documents`` table without lines that recur across documents."""
    return drop_recurring_lines(read_table(spark, source_dir, "documents"))

"""From raw documents to token files, in five stages.

Each stage takes what the one before kept, and its result is written as Parquet
before the next one reads it. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import decontaminate, jaccard, mixing, quality, token_files
from sluice.llm.scratch import numbered, small_side, stored
from sluice.session import read_table, scratch_root


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The records of numbered rows whose number isn't among the ``doc_id`` of ``dropped``."""
    numbers = small_side(stored(dropped.select(F.col("doc_id").alias("row")), "dropped"))
    return rows.join(numbers, "row", "left_anti").select("record.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Each row is judged on its own, also without a ``doc_id`` or with a repeated
    one. Null and empty texts stay.
    """
    rows = numbered(docs)
    texts = rows.select("row", *(F.col(f"record.{c}").alias(c) for c in ("doc_id", "text", "source", "lang")))
    judged = quality.site_quality(texts, quality.unwanted_labels(read_table(spark, source_dir, "labels")), key="row")
    return _without(rows, judged.where("not keep"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first row of each group of near duplicates.

    Rows are told apart by their place, so of a row that is repeated with its
    ``doc_id``, or has none, one stays too. Null and empty texts all stay.
    """
    rows = numbered(docs)
    groups = jaccard.similarity_components(rows.select(F.col("row").alias("doc_id"), F.col("record.text").alias("text")))
    return _without(rows, groups.where("component_id != doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; null and empty texts stay."""
    return decontaminate.without_leaks(docs, read_table(spark, source_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat documents so that each language gets its share of the words; none is lost.

    Each row has a rate of its own. Rows without words occur once.
    """
    rows = numbered(docs)
    texts = rows.select(F.col("row").alias("doc_id"), F.col("record.text").alias("text"))
    rates = mixing.mixing_rates(texts, mixing.by_language(docs), mixing.LANGUAGES)
    times = F.when(F.col("n_words") > 0, mixing.copies(F.col("rate"), F.col("doc_id"))).otherwise(1)
    more = stored(rates.select(F.col("doc_id").alias("row"), times.alias("times")).where("times > 1"), "copies")
    times_each = F.array_repeat("record", F.coalesce("times", F.lit(1)))
    return rows.join(small_side(more), "row", "left").select(F.explode(times_each).alias("record")).select("record.*")


def write_token_files(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Write the documents to token files, and describe each row as read back from them.

    Null and empty texts have just the end id.
    """
    return token_files.token_digests(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing to target weights", mix_languages),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{scratch_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs

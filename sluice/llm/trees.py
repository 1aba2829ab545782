"""Gradient-boosted trees over numeric columns, fitted on a bounded sample."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.scratch import stored


def with_probability(
    rows: DataFrame, training: DataFrame, features: list[str], max_rows: int = 20_000, trees: int = 15, depth: int = 4, default: float = 0.0,
) -> DataFrame:
    """Add ``probability`` of the boolean ``label`` of ``training`` to ``rows``.

    At most ``max_rows`` training rows are used, chosen by a hash of their
    features and ``key``, so every run chooses the same. If they are all alike,
    or there are none, the probability is their common label or ``default``.
    """
    sample = stored(
        training.where("label is not null").select("key", *features, F.col("label").cast("double").alias("label"))
        .orderBy(F.xxhash64("key", *features), "key").limit(max_rows), "training",
    )
    seen = [r[0] for r in sample.select("label").distinct().collect()]
    if len(seen) < 2:
        return rows.withColumn("probability", F.lit(float(seen[0]) if seen else default))
    assembler = VectorAssembler(inputCols=features, outputCol="features_", handleInvalid="keep")
    model = GBTClassifier(featuresCol="features_", labelCol="label", maxIter=trees, maxDepth=depth, maxBins=64, seed=7).fit(
        assembler.transform(sample.repartition(4)).select("features_", "label")
    )
    scored = model.transform(assembler.transform(rows)).withColumn("probability", vector_to_array("probability")[1])
    return scored.drop("features_", "rawPrediction", "prediction")


def share(part: Column, whole: Column) -> Column:
    """A ratio that is zero where there is nothing to divide."""
    return F.when(whole > 0, part / whole).otherwise(0.0)

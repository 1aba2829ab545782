"""The pipeline's stages on the test tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_last_describes_token_files(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns and 0 < kept.count()
        docs = corpus_pipeline.stored(kept, "stage")
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert tokens.count() == docs.count() and tokens.where("n_tokens < 1").count() == 0


def test_mixing_keeps_columns_of_any_name(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("*", "doc_id as copy", "'x' as times", "source as id", "lang as document")
    mixed = corpus_pipeline.mix_languages(spark, docs, small_dir)
    assert mixed.columns == docs.columns
    assert mixed.distinct().exceptAll(docs).isEmpty() and docs.exceptAll(mixed.distinct()).isEmpty()


def test_stages_on_odd_rows(spark, small_dir):
    """Rows invented for the test: null and repeated ids, null, empty and very long texts, and clashing names."""
    text = spark.read.parquet(f"{small_dir}/documents.parquet").where("lang = 'en' and n_chars > 500").orderBy("doc_id").first().text
    other = " ".join(f"word{k}" for k in range(200))
    odd = [(None, text), (None, text), (None, other), (7, other), (7, other), (7, text), (8, None), (9, ""), (None, None), (10, f"{other} " * 2_000)]
    rows = [(i, x, "en", "web", len(x or ""), k, "r", "t") for k, (i, x) in enumerate(odd)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, row long, record string, times string"
    docs = spark.createDataFrame(rows, schema)
    good, one, clean, mixed = (stage for _, stage in corpus_pipeline.STAGES[:-1])

    left = one(spark, docs, small_dir)
    assert left.columns == docs.columns
    kept = [(r.doc_id, r.text) for r in left.collect()]
    assert len(kept) == 5
    assert {t for _, t in kept} >= {text, other, None, ""} and [t for _, t in kept].count(text) == 1 == [t for _, t in kept].count(other)
    for stage in (good, clean):
        found = stage(spark, docs, small_dir)
        assert found.columns == docs.columns and {r.row for r in found.collect()} >= {6, 7, 8}
    times = [r.row for r in mixed(spark, docs, small_dir).collect()]
    assert set(times) == set(range(len(rows))) and all(times.count(k) == 1 for k in (6, 7, 8))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), small_dir).count() == 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert tokens.count() == len(rows) and tokens.where("n_tokens = 1").count() == 3

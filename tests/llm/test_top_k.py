"""Exact vector search against all inner products, on small invented vectors."""

from __future__ import annotations

import numpy as np
import pytest

from sluice.llm import top_k


@pytest.mark.parametrize("k", [1, 5])
def test_nearest_equals_all_products(spark, k):
    pick = np.random.default_rng(3)
    rows = [(i, pick.normal(0, 0.2, 16).tolist()) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(80)]  # many equal scores
    rows += [(400, None), (401, [None] + [0.1] * 15), (402, [float("nan")] * 16), (403, [float("inf")] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    good = [(i, np.floor(np.array(v, np.float32).astype(float) * 256).astype(int)) for i, v in rows[:380]]
    expected = set()
    for i, q in good[::50]:
        best = sorted((-int(v @ q), j) for j, v in good if j != i)[:k]
        expected |= {(i, r + 1, j, -s) for r, (s, j) in enumerate(best)}
    assert {tuple(r) for r in top_k.nearest(frame, frame.where("vec_id % 50 = 0"), k).collect()} == expected


def test_few_and_no_rows(spark):
    frame = spark.createDataFrame([(0, [1.0, -1.0]), (1, [0.5])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in top_k.nearest(frame, frame.where("vec_id = 0")).collect()] == [(0, 1, 1, 256 * 128)]
    assert top_k.nearest(frame.limit(0), frame).count() == 0


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_queries_are_stored_and_sent_once(spark, limit):
    """Queries must not be multiplied before they meet the rows, or a broadcast of them outgrows the driver."""
    frame = spark.createDataFrame([(i, [i / 8, 1.0]) for i in range(20)], "vec_id long, embedding array<double>")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        found = top_k.nearest(frame, frame.where("vec_id < 2"), 2)
        assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()
        assert [r.vec_id for r in found.orderBy("query_id", "rank").collect()] == [1, 2, 19, 18]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

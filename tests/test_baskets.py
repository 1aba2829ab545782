"""Pairs of products in one order."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from sluice.plans import baskets
from tests.oracle import assert_matches_sql


def test_matches_sql(spark, sf_dir, odd_dir):
    for source in (sf_dir, odd_dir):
        out = baskets.reseller_products_bought_together(spark, source)
        assert_matches_sql(out, baskets.RESELLER_PRODUCTS_BOUGHT_TOGETHER_SQL, source)
        assert out.where("orders_together > orders_a or orders_together > orders_b or product_a >= product_b").isEmpty()


@pytest.mark.parametrize("block_items", [1, 4, 1_000])
def test_split_baskets_count_each_pair_once(spark, block_items):
    pick = random.Random(3)
    held = {k: set(pick.sample(range(60), pick.choice([1, 2, 5, 40]))) for k in range(30)}
    expected = Counter(p for items in held.values() for p in combinations(sorted(items), 2))
    frame = spark.createDataFrame([(str(k), i) for k, items in held.items() for i in items], "basket string, item int")
    assert {(r.item_a, r.item_b): r.together for r in baskets.pairs_in_baskets(frame, block_items).collect()} == expected

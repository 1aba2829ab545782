"""Groups of rows with shared values, against plain merging of groups."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sluice.operators.components import connected_groups, shared_value_links
from sluice.plans import customers
from tests.oracle import assert_matches_sql


def _groups(spark, links):
    return {r["key"]: r["group"] for r in connected_groups(spark.createDataFrame(links, "high long, low long")).collect()}


def test_random_links_and_a_long_chain(spark):
    pick = random.Random(8)
    chain = list(range(1_000, 1_600))
    pick.shuffle(chain)
    links = [(pick.randrange(300), pick.randrange(300)) for _ in range(170)] + list(zip(chain, chain[1:]))
    leader = {k: k for pair in links for k in pair}
    for a, b in links:
        low, high = sorted((leader[a], leader[b]))
        leader = {k: low if v == high else v for k, v in leader.items()}
    assert _groups(spark, links) == {k: v for k, v in leader.items() if k != v}
    assert _groups(spark, []) == {}


def test_a_common_value_gives_one_link_for_each_row(spark):
    rows = spark.range(1, 20_001).select(F.col("id").alias("k"), F.lit("0000").alias("phone"), F.lit(None).cast("string").alias("mail"))
    links = shared_value_links(rows, "k", [F.col("phone"), F.col("mail")])
    assert links.count() == 19_999 and links.agg(F.max("low")).first()[0] == 1


def test_households_match_sql(spark, sf_dir, odd_dir):
    for source in (sf_dir, odd_dir):
        assert_matches_sql(customers.wh_customer_households(spark, source), customers.WH_CUSTOMER_HOUSEHOLDS_SQL, source)


def test_households_ignore_case_spaces_and_punctuation(spark):
    # Invented contacts, made up for this test.
    rows = [(5, "A", " Me@x.example ", None), (3, "B", "me@X.EXAMPLE", "+1 (23)"), (9, "C", None, "1-2-3"), (4, "a", "", "()"), (6, None, "  ", "-"), (7, "A", None, "")]
    frame = spark.createDataFrame(rows, "customer_key long, customer_alternate_key string, email_address string, phone string")
    got = {r.customer_key: (r.household_id, r.members) for r in customers.households(frame).collect()}
    assert got == {3: (3, 3), 5: (3, 3), 7: (3, 3), 9: (3, 3), 4: (4, 1), 6: (6, 0)}

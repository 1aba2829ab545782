"""Properties of the core operators on random small inputs."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sluice.functions.dates import strict_date
from sluice.operators.latest import latest_per_key
from sluice.operators.layout import cluster_frame

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", None]),
        st.one_of(st.none(), st.integers(min_value=-3, max_value=3)),
        st.one_of(st.none(), st.floats(min_value=-5, max_value=5, allow_nan=False)),
        st.sampled_from(["x", "y", None]),
    ),
    min_size=0, max_size=30,
)


def _key(v):
    return (0,) if v is None else (1, v)


@SETTINGS
@given(rows=rows_strategy)
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, o bigint, v double, w string")

    def order(t):
        return tuple(_key(x) for x in t)

    got = sorted((tuple(r) for r in latest_per_key(df, ["k"], ["o", "v"]).collect()), key=order)
    best = {}
    for k, o, v, w in rows:
        cand = (_key(o), _key(v), _key(w))
        if k not in best or cand > best[k][0]:
            best[k] = (cand, (k, o, v, w))
    expected = sorted((r for _, r in best.values()), key=order)
    assert got == expected


@SETTINGS
@given(rows=rows_strategy, files=st.integers(min_value=1, max_value=5))
def test_clustering_keeps_rows(spark, rows, files):
    df = spark.createDataFrame(rows, "k string, o bigint, v double, w string")
    clustered = cluster_frame(df, ["o", "v"], files)
    assert Counter(tuple(r) for r in clustered.collect()) == Counter(tuple(r) for r in df.collect())
    assert clustered.rdd.getNumPartitions() <= files


def _python_strict(text):
    if text is None or len(text) != 10 or text[4] != "-" or text[7] != "-":
        return None
    if not (text[:4] + text[5:7] + text[8:]).isdigit() or not text.isascii():
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError:
        return None


date_texts = st.one_of(
    st.none(),
    st.dates(min_value=date(1900, 1, 1), max_value=date(2100, 12, 31)).map(lambda d: d.isoformat()),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1900, 2100), st.integers(0, 13),
              st.integers(0, 32)),
    st.sampled_from(["", "NULL", " 2020-01-01", "2020-01-01 ", "2020/01/01", "01.02.2020", "2020-1-1"]),
)


@SETTINGS
@given(texts=st.lists(date_texts, max_size=25))
def test_strict_date_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.d for r in df.select(strict_date("s").alias("d")).collect()]
    assert got == [_python_strict(t) for t in texts]


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["g1", "g2", "g3", None]),
                               st.one_of(st.none(), st.integers(min_value=-4, max_value=4))),
                     max_size=40),
       parts=st.integers(min_value=1, max_value=6))
def test_rank_desc_matches_window_rank(spark, rows, parts):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from sluice.operators.ranking import rank_desc

    df = spark.createDataFrame(rows, "g string, v bigint").repartition(parts)
    got = sorted((r.g or "", -99 if r.v is None else r.v, r.rank)
                 for r in rank_desc(df, "g", "v").collect())
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    want = sorted((r.g or "", -99 if r.v is None else r.v, r.rank)
                  for r in df.select("g", "v", F.rank().over(w).alias("rank")).collect())
    assert got == want

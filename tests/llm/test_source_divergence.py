"""Distances between sources against plain counts of terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from sluice.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def plain_divergence(rows: list[tuple], top: int) -> set[tuple]:
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for row in rows:
        text, lang, source = (x or "" for x in row)
        terms = TERM.findall(text.translate(FOLD))
        documents[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = set()
    gap = lambda p, q: (p - q) ** 2 // q
    for lang, found in documents.items():
        kept = [t for t, n in found.items() if n >= 3]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[x] for x in kept) + len(kept)) for t in kept}
        shares = {s: share(c) for (k, s), c in counts.items() if k == lang}
        whole = share(sum((c for (k, _), c in counts.items() if k == lang), Counter()))
        for source, p in shares.items():
            parts = {
                "pair": [(-sum(gap(p[t], q[t]) for t in kept), s.encode()) for s, q in shares.items() if s != source],
                "term": [(-gap(p[t], whole[t]), t.encode()) for t in kept if counts[lang, source][t] and p[t] > whole[t]],
            }
            for part, found in parts.items():
                best = sorted(found)[: top if part == "term" else None]
                out |= {(lang, source, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(best)}
    return out


@pytest.mark.parametrize("chunks_at_once", [1, 200_000])
def test_divergence_equals_plain_counts(spark, monkeypatch, chunks_at_once):
    monkeypatch.setattr(source_divergence, "_CHUNKS_AT_ONCE", chunks_at_once)
    pick = random.Random(2)
    words = ["the", "The,", "(the)", "a1b", "é", "É", "x y", "don't", " ", "1234", "end.", "END", "😀", *map(chr, range(97, 110))]
    rows = [
        (pick.choice([" ", "\n", "\r\n"]).join(pick.choices(words, k=pick.randrange(12))), pick.choice(["en", "de", None]), pick.choice(["s1", "S1", "é", None]))
        for _ in range(90)
    ]
    # "rare" stands in three documents, but in three different chunks; "twice" in two documents only.
    rows += [("rare", "en", "s1"), ("Rare. rare!", "en", "é"), ("(rare)", "en", None), ("twice twice.", "en", "s1"), ("twice, twice", "en", "s1")]
    rows += [(None, "en", "empty"), ("", "it", "alone"), ("only here", "fr", "s1"), ("other words", "fr", "s2"), ("long " * 50_000, "de", "s1")]
    rows += rows[:5]
    frame = spark.createDataFrame([(*x, 1, "clash") for x in rows], "text string, lang string, source string, count int, term string")
    got = [tuple(r) for r in source_divergence.source_divergence(frame.repartition(4), top=5).collect()]
    expected = plain_divergence(rows, top=5)
    assert len(got) == len(expected) and set(got) == expected
    terms = {x[3] for x in plain_divergence(rows, top=100) if x[0] == "en" and x[2] == "term"}
    assert "rare" in terms and "twice" not in terms


def test_no_rows(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_documents_are_counted_together():
    """One row per language, source and chunk for many documents, also across batches."""
    texts = ["Ab ab\tx", "aB", " ", "x", "ab"]
    docs = pa.table({"text": texts, "lang": ["en"] * 5, "source": ["a", "a", "a", "b", "a"], "row": pa.array([3, 4, 5, 6, 9], pa.int64())})
    rows = [r for b in source_divergence._count_chunks(iter(docs.to_batches(max_chunksize=2))) for r in b.to_pylist()]
    assert sorted(tuple(r.values()) for r in rows if r["chunk"]) == [
        ("en", "a", "ab", 4, 3, 3, 9), ("en", "a", "x", 1, 1, 3, 3), ("en", "b", "x", 1, 1, 6, 6),
    ]
    blank = pa.RecordBatch.from_pydict({"text": [" ", ""], "lang": ["en"] * 2, "source": ["a"] * 2, "row": [0, 1]})
    assert [r for b in source_divergence._count_chunks(iter([blank])) for r in b.to_pylist() if r["chunk"]] == []


def test_shares_are_exact_for_counts_of_any_size(spark):
    pairs = [(n, n + more) for n in (0, 8_999_999_999, 9_000_000_000, 10**12) for more in (1, 7 * 10**11)]
    frame = spark.createDataFrame(pairs, "count bigint, total bigint")
    got = frame.select("count", "total", source_divergence._share(frame["count"], frame["total"]).alias("share")).collect()
    assert {tuple(r) for r in got} == {(n, total, 1 + 10**9 * (n + 1) // total) for n, total in pairs}

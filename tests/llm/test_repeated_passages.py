"""Removal of repeated passages, against a plain search of all windows."""

from __future__ import annotations

import random
import re

import pytest

from sluice.llm import repeated_passages


def plain_removal(rows: list[tuple], window: int) -> list[tuple]:
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first: dict[tuple, int] = {}
    for (i, _), w in zip(rows, words):
        for k in range(len(w) - window + 1 if i is not None else 0):
            first[tuple(w[k : k + window])] = min(first.get(tuple(w[k : k + window]), i), i)
    out = []
    for (i, _), w in zip(rows, words):
        gone = [False] * len(w)
        for k in range(len(w) - window + 1 if i is not None else 0):
            if first[tuple(w[k : k + window])] < i:
                gone[k : k + window] = [True] * window
        out.append((i, len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
    return sorted(out, key=str)


def invented_texts(seed: int, letters: str, window: int) -> list[tuple]:
    """Texts of few different words that share passages, run on one word, and repeat whole rows."""
    pick = random.Random(seed)
    shared = [[pick.choice(letters) for _ in range(pick.randrange(max(window - 5, 1), 3 * window))] for _ in range(5)]
    rows = []
    for i in range(50):
        words = []
        for _ in range(pick.randrange(4)):
            passage = pick.choice(shared)
            words += passage[pick.randrange(len(passage)) if pick.random() < 0.5 else 0 :] + pick.choices("xyzÄ", k=pick.randrange(6))
            words += ["A"] * (pick.randrange(3 * window) if pick.random() < 0.3 else 0)
        rows.append((i // 2 if i < 20 else i, pick.choice([" ", "\n", "\t  "]).join(words)))
    return rows + rows[-5:] + [(60, None), (61, ""), (62, " \n "), (None, rows[-1][1]), (None, None)]


@pytest.mark.parametrize("letters, window", [("ab", 50), ("abcdefgh", 50), ("Aa", 7), ("abcdefgh", 1)])
def test_removal_equals_a_plain_search(spark, letters, window):
    rows = invented_texts(len(letters) + window, letters, window)
    frame = spark.createDataFrame([(*x, "clash", 1) for x in rows], "doc_id long, text string, mark string, spans int")
    got = [tuple(r) for r in repeated_passages.without_repeats(frame.repartition(3), window).collect()]
    assert sorted(got, key=str) == plain_removal(rows, window)
    assert any(r[2] for r in got)


def test_long_texts_shuffled_spans_and_no_rows(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BROADCAST_SPANS", 0)
    pick = random.Random(4)
    long = [str(pick.randrange(500)) for _ in range(60_000)]
    rows = [(2, " ".join(long)), (1, " ".join(long[20_000:20_100])), (3, " ".join(long[:59_000] + ["end"]))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r)[:3] for r in repeated_passages.without_repeats(frame).collect()) == [(1, 100, 0), (2, 60_000, 100), (3, 59_001, 59_000)]
    assert repeated_passages.without_repeats(frame.limit(0)).count() == 0

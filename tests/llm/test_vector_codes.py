"""Vector codes against a search of all entries in every round."""

from __future__ import annotations

import math

import numpy as np
import pytest

from sluice.llm import vector_codes


def plain_codes(vectors: list[list[float]], parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks for vectors in order of their ids."""
    x = np.array([[math.floor(256 * float(np.float32(c))) for c in v] for v in vectors]).reshape(len(vectors), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for k in range(rounds + 1):
        squares = ((x[:, :, None] - books[None]) ** 2).sum(-1)
        codes = squares.argmin(2)
        if k == rounds:
            return codes, squares.min(2).sum(1), books
        for p, e in np.ndindex(books.shape[:2]):
            if (codes[:, p] == e).any():
                books[p, e] = x[codes[:, p] == e, p].sum(0) // (codes[:, p] == e).sum()


@pytest.mark.parametrize("parts, entries, rounds", [(16, 64, 2), (4, 7, 6), (1, 3, 0)])
def test_codes_equal_a_search_of_all_entries(spark, parts, entries, rounds):
    pick = np.random.default_rng(rounds)
    vectors = np.round(pick.normal(0, 0.2, (400, 32)), 1).tolist()  # rounded, so many distances tie
    vectors[50:90] = [vectors[0]] * 40
    bad = [None, [None] * 32, [0.1] * 31 + [float("nan")], [float("-inf")] * 32]
    rows = [(i, v, i % 3 or None, "clash") for i, v in enumerate(vectors)] + [(500 + i, v, 1, "clash") for i, v in enumerate(bad)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string").repartition(3)
    codes, errors, books = plain_codes(vectors, parts, entries, rounds)
    found, learned = vector_codes.vector_codes(frame, parts, entries, rounds)
    assert np.array_equal(learned, books)
    assert sorted((r.vec_id, r.label, bytes(r.code), r.error) for r in found.collect()) == [
        (i, i % 3 or None, bytes(codes[i].tolist()), errors[i]) for i in range(400)
    ]


def test_bounds_spare_most_parts_the_full_search():
    pick = np.random.default_rng(1)
    x = (pick.normal(0, 2, (3_000, 2, 4)) + 100 * pick.integers(0, 4, (3_000, 2, 1))).round()
    first = np.stack([x[:30, p] for p in range(2)])
    books = [first, first + 1, first - 1, first]  # the net displacement in the end is none
    state, searched = None, []
    for k in range(4):
        state, n = vector_codes.assign(x, state, books[: k + 1])
        searched.append(n)
        squares = ((x[:, :, None] - books[k][None]) ** 2).sum(-1)
        assert np.array_equal(state["code"], squares.argmin(2))
    assert searched[0] == 6_000 and searched[3] < searched[1] < 6_000


def test_short_vectors_missing_ids_and_no_rows(spark):
    rows = [(1, [1.0, 0.5, 0.25]), (1, [0.0, 0.5]), (None, [1.0]), (2, [])]
    frame = spark.createDataFrame([(*x, "a") for x in rows], "vec_id long, embedding array<double>, label string")
    found, books = vector_codes.vector_codes(frame, parts=2, entries=2, rounds=0)
    assert books.tolist() == [[[0, 128], [0, 0]], [[0, 0], [0, 0]]]  # the vectors of the ids 1 and 2, filled up
    assert sorted((bytes(r.code), r.error) for r in found.collect()) == [(b"\0\0", 0), (b"\0\0", 256**2 + 64**2), (b"\1\0", 0), (b"\1\0", 256**2)]
    assert vector_codes.vector_codes(frame.limit(0))[0].count() == 0
    alone, _ = vector_codes.vector_codes(frame.where("vec_id is null"))
    assert alone.count() == 1

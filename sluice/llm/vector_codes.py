"""Vectors as short codes: one entry of a learned codebook for each part.

Each component x counts as floor(256 x), and a vector is cut into equal parts.
Every round assigns each part to the nearest entry of its position's codebook
and then moves each entry to the mean of its parts.

Most parts keep their entry from round to round, and two distances prove it: the
one to the own entry and the one to the nearest other entry, both as measured in
some earlier round. All codebooks so far are kept, and each distance carries the
number of its round. An entry's true net displacement since then, the norm of
the sum of its moves, bounds how far the distance can have changed. That is never
more than the sum of the norms, so fewer parts have to look at all entries again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.scratch import small_side, stored
from sluice.session import read_table

SCALE = 256
PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Whole components beyond this could make squared distances inexact.
LIMIT = 1 << 21
_BATCH = 4096
_MARGIN = 1e-9
_STATE = {"code": np.uint8, "near": np.float64, "near_round": np.uint8, "far": np.float64, "far_round": np.uint8}


def _distances(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances of parts to entries; whole numbers, exact as floats."""
    return (x * x).sum(-1)[:, None] - 2 * x @ book.T + (book * book).sum(-1)


def assign(x: np.ndarray, state: dict[str, np.ndarray] | None, books: list[np.ndarray]) -> tuple[dict[str, np.ndarray], int]:
    """Nearest entries of the last codebook, and how many parts looked at all entries.

    ``x`` is (rows, parts, width), a codebook (parts, entries, width). Ties go to
    the lower index.
    """
    now, (rows, parts, _) = len(books) - 1, x.shape
    state = {k: v.copy() for k, v in state.items()} if state else {k: np.zeros((rows, parts), t) for k, t in _STATE.items()}
    searched = 0
    for p in range(parts):
        code, near, near_round, far, far_round = (state[k][:, p] for k in _STATE)
        open_ = np.arange(rows)
        if now:
            moved = np.sqrt(np.array([((books[now][p] - b[p]) ** 2).sum(-1) for b in books]))
            others = np.array([[np.delete(m, e).max(initial=0) for e in range(len(m))] for m in moved])
            least = (far - others[far_round, code]) * (1 - _MARGIN) - _MARGIN
            open_ = np.flatnonzero(near + moved[near_round, code] >= least)
            near[open_] = np.sqrt(((x[open_, p] - books[now][p][code[open_]]) ** 2).sum(-1))
            near_round[open_] = now
            open_ = open_[near[open_] >= least[open_]]
        searched += len(open_)
        squares = _distances(x[open_, p], books[now][p])
        best, all_ = squares.argmin(1), np.arange(len(open_))
        code[open_], near[open_] = best, np.sqrt(squares[all_, best])
        squares[all_, best] = np.inf
        far[open_] = np.sqrt(squares.min(1, initial=np.inf))
        near_round[open_] = far_round[open_] = now
    return state, searched


def _parts(batch: pa.RecordBatch, shape: tuple[int, int]) -> np.ndarray:
    """The vectors of a batch as (rows, parts, width), filled up with zeros."""
    x = batch.column("x")
    lengths = x.value_lengths().to_numpy()
    out = np.zeros((len(x), shape[0] * shape[1]))
    out[np.arange(out.shape[1]) < lengths[:, None]] = x.flatten().to_numpy()
    return out.reshape(len(x), *shape)


def _opened(batch: pa.RecordBatch, parts: int) -> dict[str, np.ndarray]:
    return {
        k: np.frombuffer(b"".join(batch.column(k).to_pylist()), t).reshape(-1, parts) for k, t in _STATE.items()
    }


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a in range(0, batch.num_rows, _BATCH):
            yield batch.slice(a, _BATCH)


def _assigned(books: list[np.ndarray]):
    """Add or renew the state of each row, and its squared distance to its entries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, _, width = books[0].shape
        for batch in _small(batches):
            x = _parts(batch, (parts, width))
            state, _ = assign(x, _opened(batch, parts) if len(books) > 1 else None, books)
            own = books[-1][np.arange(parts), state["code"]]
            packed = [pa.array([row.tobytes() for row in state[k]], pa.binary()) for k in _STATE]
            error = pa.array(((x - own) ** 2).sum((1, 2)).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("vec_id", "label", "x")), *packed, error], ["vec_id", "label", "x", *_STATE, "error"]
            )

    return run


def _sums(parts: int, entries: int, width: int):
    """Per part position and entry: number and componentwise sums of the parts of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in _small(batches):
            x = _parts(batch, (parts, width)).astype(np.int64)
            at = (np.arange(parts), np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, parts))
            np.add.at(count, at, 1)
            np.add.at(total, at, x)
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()), "n": count[part, entry],
            "sums": pa.array(list(total[part, entry]), pa.list_(pa.int64())),
        })

    return run


def _first_book(rows: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids; zeros if no row has an id."""
    longest = rows.agg(F.max(F.size("x"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    ids = [r[0] for r in rows.where("vec_id is not null").select("vec_id").distinct().orderBy("vec_id").limit(entries).collect()]
    chosen = rows.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("x").alias("x")).orderBy("vec_id").collect()
    book = np.zeros((max(1, len(chosen)), parts * width))
    for k, row in enumerate(chosen):
        book[k, : len(row.x)] = row.x
    return book.reshape(-1, parts, width).transpose(1, 0, 2)


def vector_codes(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Codes for ``vectors`` (``vec_id``, ``embedding``, ``label``; other columns
    are ignored), and the codebooks they refer to, as (parts, entries, width).

    Returns ``vec_id``, ``label``, ``code`` (one byte for each part) and
    ``error``, the squared distance between the vector and its entries. The
    first codebooks hold the vectors with the smallest ids; of rows with equal
    ids, the smallest vector counts. Unused entries stay as they are.

    Rows whose vector is null or holds a null or non-finite component are left
    out, and so are vectors with components of 8192 or more. Shorter vectors,
    and dimensions that the parts don't divide, are filled up with zeros. Rows
    without ``vec_id`` are encoded, but start no codebook. An empty table gives
    an empty result. There can be 256 entries at most.
    """
    x = F.col("embedding")
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE).cast("int"))
    # A comparison with NaN or infinity fails too, as Spark orders both above all numbers.
    usable = F.forall(x, lambda v: v.isNotNull() & (F.abs(v.cast("double") * SCALE) < LIMIT))
    rows = vectors.where(x.isNotNull()).where(usable).select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", whole.alias("x"))
    books = [_first_book(rows, parts, entries)]
    _, size, width = books[0].shape
    kinds = ", ".join(f"{k} binary" for k in _STATE)
    schema = f"vec_id bigint, label {vectors.schema['label'].dataType.simpleString()}, x array<int>, {kinds}, error bigint"
    for k in range(rounds + 1):
        rows = stored(rows.mapInArrow(_assigned(books), schema), "vector-codes")
        if k == rounds:
            return rows.select("vec_id", "label", "code", "error"), books[-1].astype(np.int64)
        sums = rows.select("x", "code").mapInArrow(_sums(parts, size, width), "part int, entry int, n bigint, sums array<bigint>")
        moved = books[-1].copy()
        totals = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[d]) for d in range(width)])
        for part, entry, n, *total in totals.collect():  # parts x entries rows at most
            moved[part, entry] = [t // n for t in total]
        books.append(moved)


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole ``embeddings`` table as codes in hexadecimal digits, with each
    vector's error, the error of all vectors with its label, and a hash of the codebooks."""
    codes, books = vector_codes(read_table(spark, source_dir, "embeddings"))
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return codes.join(small_side(stored(by_label, "label-errors")), F.col("label").eqNullSafe(F.col("same")), "left").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )

"""Exact top-k search by inner product over a bit-sliced index.

Vectors are compared as whole numbers: each component x becomes floor(256 x).
A block of rows stores every component's upper bits as bitmaps, one for each
bit, with one place per row. A query adds these bitmaps, weighted by its own
components, with the logic of a binary adder, which scores 64 rows with each
machine word. The top rows are then selected from the most significant score
bitmap downward. The lower bits left out of the index shift a score by a known
amount at most, so every row that could still reach the top k is a boundary row
and is scored again in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.scratch import stored
from sluice.session import read_table

SCALE = 256
LOW_BITS = 3
BLOCK_ROWS = 32_768
BLOCK_QUERIES = 256
#: Query blocks that a task compares with its rows.
TASK_QUERY_BLOCKS = 256


class BitSlicedBlock:
    """Bitmaps of one block: ``values`` has a row of whole numbers per id."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        upper = values >> LOW_BITS
        self.floor = upper.min(axis=0, initial=0)
        raised = upper - self.floor
        self.width = max(1, int(raised.max(initial=0)).bit_length())
        self.size = -(-len(ids) // 64) * 64
        self.rows = self._bitmap(np.ones(len(ids), bool))
        self.slices = [
            [self._bitmap((raised[:, d] >> b & 1).astype(bool)) for b in range(self.width)] for d in range(values.shape[1])
        ]
        self.inverse = [[~x for x in each] for each in self.slices]

    def _bitmap(self, flags: np.ndarray) -> np.ndarray:
        return np.packbits(np.pad(flags, (0, self.size - len(flags))), bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Score bitmaps from the lowest bit up, each row's score over its upper
        bits raised by a constant. A negative weight adds the inverted bitmap."""
        columns: list[list[np.ndarray]] = [[]]
        for d, weight in enumerate(query.tolist()):
            bitmaps, weight = (self.slices[d], weight) if weight >= 0 else (self.inverse[d], -weight)
            for j in range(weight.bit_length()):
                if weight >> j & 1:
                    while len(columns) < j + self.width:
                        columns.append([])
                    for b, bitmap in enumerate(bitmaps):
                        columns[j + b].append(bitmap)
        out, p = [], 0
        while p < len(columns):
            column = columns[p]
            if len(column) > 1 and p + 1 == len(columns):
                columns.append([])
            while len(column) > 2:
                a, b, c = column.pop(), column.pop(), column.pop()
                differ = a ^ b
                column.insert(0, differ ^ c)
                columns[p + 1].append(a & b | differ & c)
            if len(column) == 2:
                a, b = column
                column[:] = [a ^ b]
                columns[p + 1].append(a & b)
            out.append(column[0] if column else np.zeros(self.size // 64, np.uint64))
            p += 1
        return out

    def top(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the k best rows other than ``own``; ties go to smaller ids."""
        open_ = self.rows
        if (mine := self.ids == own).any():
            open_ = open_ & ~self._bitmap(mine)
        slices = self.scores(query)
        chosen, left, edge = np.zeros_like(open_), open_, 0
        for p in range(len(slices) - 1, -1, -1):
            both = chosen | left & slices[p]
            if int(np.bitwise_count(both).sum()) >= k:
                left, edge = left & slices[p], edge | 1 << p
            else:
                chosen, left = both, left & ~slices[p]
        # edge is the k-th best upper score; the lower bits can change the order by this much.
        reach = edge - int(np.abs(query).sum()) - 1
        at = np.flatnonzero(np.unpackbits(self._from(slices, open_, reach).view(np.uint8), bitorder="little"))
        exact = self.values[at] @ query
        best = np.lexsort((self.ids[at], -exact))[:k]
        return self.ids[at][best], exact[best]

    @staticmethod
    def _from(slices: list[np.ndarray], rows: np.ndarray, least: int) -> np.ndarray:
        """The rows whose score is at least ``least``."""
        if least <= 0:
            return rows
        above, equal = np.zeros_like(rows), rows
        for p in range(len(slices) - 1, -1, -1):
            if least >> p & 1:
                equal = equal & slices[p]
            else:
                above = above | equal & slices[p]
                equal = equal & ~slices[p]
        return above | equal


def _blocks(rows: int):
    """Pack vectors into blocks: ids, then whole numbers with one row per id."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list = []
        vectors: list = []
        for batch in batches:
            for a in range(0, batch.num_rows, rows):
                part = batch.slice(a, rows)
                ids += part.column("vec_id").to_pylist()
                vectors += part.column("vector").to_numpy(zero_copy_only=False).tolist()
                while len(ids) >= rows:
                    yield block(ids[:rows], vectors[:rows])
                    ids, vectors = ids[rows:], vectors[rows:]
        if ids:
            yield block(ids, vectors)

    def block(ids, vectors):
        width = max(map(len, vectors))
        out = np.zeros((len(ids), width), np.int64)
        for i, x in enumerate(vectors):
            out[i, : len(x)] = x
        small = np.abs(out).max(initial=0) < 32_768
        return pa.RecordBatch.from_pydict({
            "ids": [np.array(ids, np.int64).tobytes()],
            "vectors": [out.astype(np.int16 if small else np.int64).tobytes()], "width": pa.array([width], pa.int32()),
        })

    return packed


def _opened(ids: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    out = np.frombuffer(ids, np.int64)
    kind = np.int16 if len(vectors) == 2 * width * len(out) else np.int64
    return out, np.frombuffer(vectors, kind).reshape(len(out), width).astype(np.int64)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k highest inner products of every query with all rows but its own.

    Both frames have ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties in
    order of ``vec_id``. Rows without ``vec_id``, and vectors that are null or
    hold a null or non-finite component, take no part. A shorter vector counts
    as if it ended in zeros. With fewer than k other rows, all are returned; an
    empty table gives an empty result. Blocks of queries meet blocks of rows, so
    no task or broadcast ever holds a whole table.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE)).alias("vector")

    def blocks(frame: DataFrame, rows: int, names: list[str]) -> DataFrame:
        usable = frame.where(F.col("vec_id").isNotNull() & x.isNotNull()).where(finite).select(F.col("vec_id").cast("bigint").alias("vec_id"), whole)
        return usable.mapInArrow(_blocks(rows), "ids binary, vectors binary, width int").toDF(*names)

    rows = stored(blocks(vectors, BLOCK_ROWS, ["ids", "vectors", "width"]), "vector-blocks")
    asked = stored(blocks(queries, BLOCK_QUERIES, ["q_ids", "q_vectors", "q_width"]), "query-blocks")
    asked = asked.coalesce(-(-asked.count() // TASK_QUERY_BLOCKS) or 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, block = None, None
        for pair in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            if pair["ids"] != last:
                last, block = pair["ids"], BitSlicedBlock(*_opened(pair["ids"], pair["vectors"], pair["width"]))
            q_ids, q_values = _opened(pair["q_ids"], pair["q_vectors"], pair["q_width"])
            width = block.values.shape[1]
            q_values = np.pad(q_values, ((0, 0), (0, max(0, width - q_values.shape[1]))))[:, :width]
            found = [block.top(q, own, k) for own, q in zip(q_ids.tolist(), q_values)]
            counts = [len(ids) for ids, _ in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(q_ids, counts)), *(pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found))],
                ["query_id", "vec_id", "score"],
            )

    best = rows.crossJoin(asked).mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest rows of every ``embeddings`` row whose id is divisible by 50."""
    rows = read_table(spark, source_dir, "embeddings")
    return nearest(rows, rows.where("vec_id % 50 = 0"))

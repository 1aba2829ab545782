"""Similarity join of whole texts on their sets of word shingles.

Two documents link when their sets of distinct five-word shingles have a
Jaccard similarity of at least 75 %. The join is exact: every such link
counts, and documents connected by links form one component.

1. One pass hashes every shingle and sends each distinct one of a chunk of
   documents once, in packed arrays, to the task that owns its hash range.
   That task reports back which ones other chunks have too. A document can
   only have a partner if three quarters of its shingles occur elsewhere, so
   nearly all documents leave here.
2. The remaining sets are put in three global orders, rare shingles first,
   with ties broken by unrelated hashes. Partners share a shingle in the
   prefix of every order. Candidates come from the first order, have to pass
   the other two, and are then compared in full.
3. A large group of near copies is not compared pair by pair. Each document
   is first compared with the smallest id that it shares most prefix
   shingles with. After that, only documents in different components that
   still share a prefix shingle are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.components import components
from sluice.llm.scratch import small_side, stored
from sluice.llm.words import mix, shingles_of, slices, words_of
from sluice.session import read_table

PERCENT = 75
CHUNK_SHINGLES = 1_500_000
CHUNK_DOCUMENTS = 60_000
RANGE_SHINGLES = 3_000_000
ORDERS = 3
_SHARED = 65_535


def _distinct(batch: pa.RecordBatch) -> list[np.ndarray]:
    values, first = shingles_of(words_of(batch.column("text")))
    return [np.unique(values[a:b]) for a, b in zip(first[:-1], first[1:])]


def _exchange(ranges: int):
    """Pack each chunk's distinct shingles by hash range; see ``_chunk``."""
    schema = pa.schema([
        ("range", pa.int32()), ("chunk", pa.string()), ("high", pa.binary()), ("low", pa.binary()), ("owner", pa.binary()),
        ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
        ("marks", pa.list_(pa.int64())), ("shared", pa.list_(pa.int64())),
    ])
    cuts = np.array([(k << 48) // ranges for k in range(ranges + 1)], np.uint64)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, count = TaskContext.get().partitionId(), 0
        sets: list[np.ndarray] = []
        ids: list[int] = []
        total = 0
        for batch in slices(batches):
            new = _distinct(batch)
            for doc_id, values in zip(batch.column("doc_id").to_pylist(), new):
                if sets and (total + len(values) > CHUNK_SHINGLES or len(sets) >= CHUNK_DOCUMENTS):
                    yield from _chunk(f"{part}-{count}", ids, sets, cuts, schema)
                    sets, ids, total, count = [], [], 0, count + 1
                sets.append(values)
                ids.append(doc_id)
                total += len(values)
        if sets:
            yield from _chunk(f"{part}-{count}", ids, sets, cuts, schema)

    return packed


def _chunk(name: str, ids: list, sets: list[np.ndarray], cuts: np.ndarray, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row per hash range, with each distinct shingle once.

    Shingles travel as their upper 48 bits. The owner is the document's place
    in the chunk, or a mark if several documents of the chunk have the
    shingle; these are counted here. The first row also carries the ids, set
    sizes, set hashes and those counts.
    """
    sizes = np.array([len(x) for x in sets])
    values = np.concatenate(sets) >> np.uint64(16)
    order = np.argsort(values)
    values, owner = values[order], np.repeat(np.arange(len(sets)), sizes)[order]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    at = np.flatnonzero(new)
    several = np.diff(np.append(at, len(values))) > 1
    again = np.repeat(several, np.diff(np.append(at, len(values))))
    shared = np.bincount(owner[again], minlength=len(sets))
    values, owner = values[at], np.where(several, _SHARED, owner[at]).astype(np.uint16)
    high, low = (values >> np.uint64(16)).astype(np.uint32), (values & np.uint64(0xFFFF)).astype(np.uint16)
    marks = [int(np.bitwise_xor.reduce(mix(x, 7)).astype(np.int64)) if len(x) else 0 for x in sets]
    bounds = np.searchsorted(values, cuts)
    for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if k and a == b:
            continue
        about = [ids, sizes.tolist(), marks, shared.tolist()] if not k else [None] * 4
        row = [k, name, high[a:b].tobytes(), low[a:b].tobytes(), owner[a:b].tobytes(), *about]
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, schema.types)], schema=schema)


_RANGE_ROWS = "chunk string, ids array<bigint>, sizes array<bigint>, marks array<bigint>, shared array<bigint>, owner array<int>"


def _compare(rows: pa.Table) -> pa.Table:
    """Which documents of which chunks have shingles of this hash range that other chunks have too."""
    names = rows.column("chunk").to_pylist()
    part = lambda column, kind: [np.frombuffer(x, kind) for x in rows.column(column).to_pylist()]
    high, low, owner = part("high", np.uint32), part("low", np.uint16), part("owner", np.uint16)
    chunk = np.repeat(np.arange(len(names)), [len(x) for x in high])
    values = np.concatenate(high).astype(np.uint64) << np.uint64(16) | np.concatenate(low).astype(np.uint64)
    order = np.argsort(values)
    values = values[order]
    same = values[1:] == values[:-1]
    both = np.zeros(len(values), bool)
    both[1:] |= same
    both[:-1] |= same
    owner, chunk = np.concatenate(owner)[order][both], chunk[order][both]
    chunk, owner = chunk[owner != _SHARED], owner[owner != _SHARED]
    order = np.argsort(chunk, kind="stable")
    owner, bounds = owner[order], np.searchsorted(chunk[order], np.arange(len(names) + 1))
    found = [owner[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    return pa.table({
        **{c: rows.column(c) for c in ("chunk", "ids", "sizes", "marks", "shared")},
        "owner": pa.array(found, pa.list_(pa.int32())),
    })


def _gather(rows: pa.Table) -> pa.Table:
    """Per document of one chunk: set size, set hash and number of shingles found elsewhere."""
    about = next(x for x in rows.select(["ids", "sizes", "marks", "shared"]).to_pylist() if x["ids"] is not None)
    owner = rows.column("owner").combine_chunks()
    found = np.concatenate([x.flatten().to_numpy(zero_copy_only=False) for x in (owner.chunks if isinstance(owner, pa.ChunkedArray) else [owner])])
    shared = np.array(about["shared"]) + np.bincount(found.astype(np.int64), minlength=len(about["ids"]))
    return pa.table({
        "doc_id": pa.array(about["ids"], pa.int64()), "n": pa.array(about["sizes"], pa.int64()),
        "mark": pa.array(about["marks"], pa.int64()), "shared": pa.array(shared, pa.int64()),
    })


def shingle_sets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n`` distinct shingles, ``mark`` (a
    hash of the set) and how many of them (``shared``) other rows have too."""
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    ranges = max(1, math.ceil(characters / 6 / RANGE_SHINGLES))
    packed = docs.mapInArrow(
        _exchange(ranges),
        "range int, chunk string, high binary, low binary, owner binary, ids array<bigint>, "
        "sizes array<bigint>, marks array<bigint>, shared array<bigint>",
    )
    compared = packed.groupBy("range").applyInArrow(_compare, _RANGE_ROWS)
    return compared.groupBy("chunk").applyInArrow(_gather, "doc_id bigint, n bigint, mark bigint, shared bigint")


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = [x.view(np.int64) for x in _distinct(batch)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"]
        )


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Add the prefix of each set in every global order, without shingles that no other set has."""
    each = sets.select("doc_id", F.explode("shingles").alias("s"))
    often = each.groupBy("s").agg(F.count("*").alias("c")).where("c > 1")
    known = each.join(often, "s").groupBy("doc_id").agg(F.collect_list(F.struct("c", "s")).alias("known"))
    n = F.size("shingles")
    length = n - F.ceil(n * percent / 100) + 1 - (n - F.size("known"))

    def prefix(k: int):
        rank = (lambda x: x["c"]) if not k else (lambda x: F.floor(F.log2(x["c"])))
        order = F.array_sort(F.transform("known", lambda x: F.struct(rank(x), F.xxhash64(x["s"], F.lit(k)), x["s"].alias("s"))))
        return F.transform(F.slice(order, 1, length.cast("int")), lambda x: x["s"]).alias(f"prefix{k}")

    return sets.join(known, "doc_id").where(length > 0).select(
        "doc_id", "shingles", (n - F.size("known")).alias("own"), *map(prefix, range(ORDERS))
    )


def _possible(percent: int):
    """Whether two keys ``a`` and ``b`` can be the first common shingle of a similar pair.

    All that the sets share then stands at or after it, and neither holds the
    other's ``own`` shingles, which no other set has.
    """
    a, b = (lambda c: F.col(f"a.{c}")), (lambda c: F.col(f"b.{c}"))
    total = percent * (a("n") + b("n"))
    return (
        ((100 + percent) * a("left") >= total) & ((100 + percent) * b("left") >= total)
        & (100 * (a("n") - a("own")) >= percent * (a("n") + b("own"))) & (100 * (b("n") - b("own")) >= percent * (b("n") + a("own")))
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` that share a prefix shingle in every order and are similar enough."""
    side = lambda x: sets.select(*[F.col(c).alias(f"{x}_{c}") for c in sets.columns])
    both = pairs.join(side("a"), F.col("a") == F.col("a_doc_id")).join(side("b"), F.col("b") == F.col("b_doc_id"))
    for k in range(1, ORDERS):
        both = both.where(F.arrays_overlap(f"a_prefix{k}", f"b_prefix{k}"))
    common = F.size(F.array_intersect("a_shingles", "b_shingles"))
    union = F.size("a_shingles") + F.size("b_shingles") - common
    return both.where(100 * common >= percent * union).select("a", "b")


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Components of similar sets: ``id``, ``component``."""
    sets = stored(_prefixes(sets, percent), "prefixes")
    n = F.size("shingles")
    keys = sets.select("doc_id", n.alias("n"), "own", F.posexplode("prefix0").alias("place", "s"))
    keys = stored(keys.withColumn("left", F.col("n") - F.col("own") - F.col("place")).drop("place"), "keys")
    hubs = keys.groupBy("s").agg(F.min("doc_id").alias("hub"))
    nearest = (
        keys.join(hubs, "s").where("hub != doc_id").groupBy("doc_id", "hub").agg(F.count("*").alias("c"))
        .groupBy(F.col("doc_id").alias("a")).agg(F.max_by("hub", F.struct("c", -F.col("hub"))).alias("b"))
    )
    links = stored(_verified(nearest, sets, percent), "links")
    found = components(links)

    labelled = stored(
        keys.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select(*keys.columns, F.coalesce("component", "doc_id").alias("component")),
        "labelled",
    )
    mixed = (
        labelled.groupBy("s", "component").agg(F.count("*").alias("c"))
        .groupBy("s").agg(F.max_by("component", F.struct("c", "component")).alias("main"), F.count("*").alias("parts"))
        .where("parts > 1").select("s", "main")
    )
    open_ = stored(labelled.join(mixed, "s"), "open")
    a, b = open_.where("component != main").alias("a"), open_.alias("b")
    rest = a.join(
        b,
        (F.col("a.s") == F.col("b.s")) & (F.col("a.component") != F.col("b.component"))
        & _possible(percent)
        & ((F.col("b.component") == F.col("b.main")) | (F.col("a.doc_id") < F.col("b.doc_id"))),
    ).select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct()
    more = stored(_verified(rest, sets, percent), "links")
    return found if more.isEmpty() else components(links.unionByName(more))


def similarity_components(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``; other columns are ignored):
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    reachable by links, itself included.

    A text of one to four words is one shingle. A null or empty text, or one
    of white space only, has no shingle and is linked with nothing. Rows with
    equal texts link. A row without ``doc_id`` takes no part in links, and its
    component is null. An empty table gives an empty result. ``docs`` has to
    return its rows in the same order when a task is repeated, as tables do.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    about = stored(shingle_sets(docs), "sets")
    known = about.where("doc_id is not null and n > 0")
    classes = stored(
        known.groupBy("n", "mark").agg(F.min("doc_id").alias("first"), F.max("shared").alias("shared")), "classes"
    )
    chosen = stored(
        classes.where(100 * F.col("shared") >= percent * F.col("n")).select(F.col("first").alias("doc_id")), "chosen"
    )
    sets = docs.join(small_side(chosen), "doc_id", "left_semi").mapInArrow(_sets, "doc_id bigint, shingles array<bigint>")
    found = _links(sets.dropDuplicates(["doc_id"]), percent)
    labels = classes.join(found.withColumnRenamed("id", "first"), "first", "left").select(
        "n", "mark", F.coalesce("component", "first").alias("component")
    )
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return about.join(labels, ["n", "mark"], "left").select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"))


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return similarity_components(read_table(spark, source_dir, "documents"))

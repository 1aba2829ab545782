"""How far the vocabularies of a language's sources are apart.

Terms are runs of letters, and a language keeps those in at least three of its
documents. Texts are first cut at white space. Each task counts these chunks per
document and adds them up per source. Then all counts of a chunk meet, which is
split into terms once, however often it occurs, and each term takes over the counts.

A chunk can give the same term as another chunk of the same document. To count
documents once, each chunk carries their number and the first and last of them:
with fewer than three, these two are all there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.scratch import small_side, stored
from sluice.llm.words import slices
from sluice.session import read_table

#: Every character but the ASCII ones that are no letters; upper-case letters are folded before.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
UNIT = 1_000_000_000
_CHUNKS_AT_ONCE = 2_500_000
#: Counts below this, times UNIT, fit a long.
_SMALL = 9_000_000_000
_ROWS_AT_ONCE = 2_048
_COUNTS = "lang string, source string, chunk string, n bigint, documents bigint, first bigint, last bigint"


def _counted(docs: pa.Table) -> pa.RecordBatch:
    """Occurrences and documents of every chunk per language and source. ``docs`` are in order of ``row``."""
    split = docs["chunks"].combine_chunks()
    chunks = split.flatten().dictionary_encode()
    width = max(1, len(chunks.dictionary))
    document = np.repeat(np.arange(len(docs)), split.value_lengths().to_numpy())
    found, n = np.unique(document * width + chunks.indices.to_numpy(), return_counts=True)
    document, chunk = np.divmod(found, width)

    names = [docs[c].combine_chunks().dictionary_encode() for c in ("lang", "source")]
    lang, source = (x.indices.to_numpy().astype(np.int64) for x in names)
    sources = len(names[1].dictionary)
    key = (lang * sources + source)[document] * width + chunk
    order = np.argsort(key, kind="stable")
    key = key[order]
    starts = np.flatnonzero(np.diff(key, prepend=-1))
    ends = np.append(starts[1:], len(key))
    row = docs["row"].to_numpy()[document[order]]
    group, chunk = np.divmod(key[starts], width)
    return pa.RecordBatch.from_arrays(
        [names[0].dictionary.take(pa.array(group // sources)), names[1].dictionary.take(pa.array(group % sources)),
         chunks.dictionary.take(pa.array(chunk)),
         *map(pa.array, (np.add.reduceat(n[order], starts), ends - starts, row[starts], row[ends - 1]))],
        ["lang", "source", "chunk", "n", "documents", "first", "last"],
    )


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut texts into chunks, and count those of many documents at once."""
    held: list[pa.Table] = []
    size = 0
    for batch in slices(batches):
        split = pc.ascii_split_whitespace(pc.ascii_lower(batch.column("text")))
        held.append(pa.table([*map(batch.column, ("lang", "source", "row")), split], ["lang", "source", "row", "chunks"]))
        size += len(split.flatten())
        if size > _CHUNKS_AT_ONCE:
            yield _counted(pa.concat_tables(held))
            held, size = [], 0
    if size:
        yield _counted(pa.concat_tables(held))


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each kept term: ``lang``, ``term``, ``found`` (``source``
    and ``count`` of each source that has it).

    ``docs`` has ``text``, ``lang`` and ``source`` without nulls. Every row is a document.
    """
    rows = docs.select("text", "lang", "source", F.monotonically_increasing_id().alias("row"))
    chunks = rows.mapInArrow(_count_chunks, _COUNTS).repartition("chunk").groupBy("lang", "source", "chunk").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    uses = F.collect_list(F.struct("lang", "source", "n", "documents", "first", "last")).alias("uses")
    each = stored(
        chunks.groupBy("chunk").agg(uses)
        .select("uses", F.explode(F.regexp_extract_all("chunk", F.lit(TERM), F.lit(0))).alias("term"))
        .select("term", F.inline("uses")),
        "chunk-terms",
    )
    # A term has at least as many documents as its commonest chunk in each source, and at most those of all chunks.
    terms = stored(
        each.groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("count"), F.max("documents").alias("least"), F.sum("documents").alias("most"))
        .groupBy("lang", "term")
        .agg(F.collect_list(F.struct("source", "count")).alias("found"), F.sum("least").alias("least"), F.sum("most").alias("most"))
        .where(F.col("most") >= LEAST_DOCUMENTS),
        "terms",
    )
    sure = F.col("least") >= LEAST_DOCUMENTS
    unsure = stored(terms.where(~sure).select("lang", "term"), "unsure-terms")
    enough = (
        each.join(small_side(unsure), ["lang", "term"]).select("lang", "term", F.explode(F.array("first", "last")).alias("row"))
        .groupBy("lang", "term").agg(F.countDistinct("row").alias("documents")).where(F.col("documents") >= LEAST_DOCUMENTS)
    )
    columns = ["lang", "term", "found"]
    return stored(terms.where(sure).select(columns).unionByName(terms.where(~sure).join(enough, ["lang", "term"]).select(columns)), "kept-terms")


def _share(count: Column, total: Column) -> Column:
    """A term's share in billionths, plus one. ``total`` has all occurrences and one more for each term."""
    share = [F.call_function("div", F.lit(UNIT).cast(kind) * (count + 1), total) for kind in ("bigint", "decimal(10,0)")]
    return 1 + F.when(count < _SMALL, share[0]).otherwise(share[1])


def _gap(p: str, q: str) -> Column:
    return F.call_function("div", (F.col(p) - F.col(q)) * (F.col(p) - F.col(q)), F.col(q))


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the gaps between all sources of a language over the terms of a task.

    Each row has one term's shares in the sources that have it (``places``,
    ``shares``), and the share of a missing term in every source (``rest``).
    """
    sums: dict[str, np.ndarray] = {}
    for batch in (b.slice(a, _ROWS_AT_ONCE) for b in batches for a in range(0, b.num_rows, _ROWS_AT_ONCE)):
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in sorted(set(langs)):
            part = batch.filter(pa.array(langs == lang))
            shares = np.array(part.column("rest").to_pylist(), np.int64)
            places = part.column("places")
            row = np.repeat(np.arange(len(part)), places.value_lengths().to_numpy())
            shares[row, places.flatten().to_numpy()] = part.column("shares").flatten().to_numpy()
            total = sums.setdefault(lang, np.zeros((shares.shape[1],) * 2, np.int64))
            for k in range(len(total)):
                total[k] += ((shares[:, k : k + 1] - shares) ** 2 // shares).sum(0)
    for lang, total in sums.items():
        a, b = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(a)), pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(total.reshape(-1))],
            ["lang", "place", "other", "value"],
        )


def source_divergence(docs: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """Compare every source of ``docs`` (``text``, ``lang``, ``source``; other
    columns are ignored) with the other sources of its language.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In
    part ``pair``, items are the other sources, with their distance over all
    kept terms. In part ``term``, they are the ``top`` terms that the source
    uses more than its language does. All values are whole numbers and exact.

    Nulls count as empty texts. Sources without any term are compared too; if a
    language keeps no term, all its distances are 0. Repeated rows count as
    separate documents. An empty table gives an empty result. Memory follows the
    square of the number of sources in a language, as the result does.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    kept = term_counts(docs)
    counts = kept.select("lang", "term", F.inline("found"))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = (
        docs.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
        .join(sizes, "lang", "left").fillna(0)
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
        .select("lang", "source", "place", "terms", (F.col("total") + F.col("terms")).alias("total"))
    )
    groups = stored(groups, "source-groups")

    known = F.array_sort(F.collect_list(F.struct("place", "source", "total"))).alias("known")
    langs = groups.where("terms > 0").groupBy("lang").agg(known, F.first("terms").alias("terms")).select(
        "lang", F.map_from_entries(F.transform("known", lambda x: F.struct(x["source"], x))).alias("known"),
        F.transform("known", lambda x: _share(F.lit(0), x["total"])).alias("rest"),
        F.aggregate("known", F.lit(0).cast("bigint"), lambda a, x: a + x["total"] - F.col("terms"), lambda a: a + F.col("terms")).alias("lang_total"),
    )
    lang_count = F.aggregate("found", F.lit(0).cast("bigint"), lambda a, x: a + x["count"])
    shares = kept.join(small_side(stored(langs, "source-totals")), "lang").select(
        "lang", "term", "rest", _share(lang_count, F.col("lang_total")).alias("q"),
        F.transform("found", lambda x: F.struct(
            x["source"].alias("source"), F.col("known")[x["source"]]["place"].alias("place"),
            _share(x["count"], F.col("known")[x["source"]]["total"]).alias("p"),
        )).alias("found"),
    )
    sums = (
        shares.select("lang", F.col("found.place").alias("places"), F.col("found.p").alias("shares"), "rest")
        .mapInArrow(_pair_sums, "lang string, place int, other int, value bigint")
        .groupBy("lang", "place", "other").agg(F.sum("value").alias("value"))
    )
    other = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("other"))
    pairs = (
        groups.select("lang", "source", "place").join(other, "lang").where("place != other")
        .join(sums, ["lang", "place", "other"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (
        shares.select("lang", "term", "q", F.inline("found")).where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap("p", "q").alias("value"))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    )
    return pairs.withColumn("rank", F.row_number().over(best)).unionByName(terms)


def document_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the sources of the whole ``documents`` table."""
    return source_divergence(read_table(spark, source_dir, "documents"))

"""Structured Streaming jobs over an append-only table.

A source table is read as a stream: its existing rows first, then every
appended file, each exactly once per checkpoint. Each job below returns a
started ``StreamingQuery``; restarting it with the same checkpoint folder
continues where it stopped. Checkpoint folders must be on storage shared by
the cluster, such as a folder under ``spark.checkpoint.dir``.

Sinks are written so that replaying a micro-batch after a failure has no
double effect: a complete result replaces the last one, keyed results merge by key
into a versioned table (skipping a batch already recorded), and the file
sink commits each batch through Spark's own sink log.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.latest import latest_per_key
from sluice.operators.relational import group_count
from sluice.operators.versioned import VersionedTable
from sluice.sources.files import remove_folder

#: Keys are reduced in so many groups per micro-batch; a task holds one group's keys at a time.
KEY_GROUPS = 1024


def _trigger(writer, trigger: str | None):
    """``None`` processes what is available and stops; otherwise a
    processing-time interval such as ``"1 second"``."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def _start(spark: SparkSession, writer, trigger: str | None,
           state_partitions: int | None = None) -> StreamingQuery:
    """Start a query whose stateful operators use ``state_partitions``
    partitions (default: the cluster's parallelism) and pre-merge session
    windows within each task.

    A stateful query fixes its partition count at its first start and
    keeps it in the checkpoint, so it is chosen here for the job rather
    than inherited from whatever the session's batch setting happens to be.
    The session setting is restored once the query has started.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(state_partitions or spark.sparkContext.defaultParallelism),
        # Merge session windows inside each task before the shuffle, so a
        # hot key sends its sessions, not all of its rows, to one task.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        # Late rows are filtered with the previous micro-batch's watermark;
        # the no-data batch run after the watermark moves makes that the
        # watermark of all earlier data before the next input is read.
        "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    }
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return _trigger(writer, trigger).start()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


# ------------------------------------------------------------------ sources
def stream_table_source(spark: SparkSession, table: str, view: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's rows, then its appends, as a stream (optionally also a
    temporary view). The table must only ever be appended to."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.table(table)
    if view:
        df.createOrReplaceTempView(view)
    return df


def stream_group_count(spark: SparkSession, view: str, keys: Sequence[str], result_view: str,
                       name: str = "total") -> DataFrame:
    """A running count per key over a streaming view, kept as a second
    streaming view. Spark's state store holds one count per key."""
    counts = group_count(spark.table(view), keys, name)
    counts.createOrReplaceTempView(result_view)
    return counts


# -------------------------------------------------------------------- sinks
def stream_complete_sink(df: DataFrame, name: str, checkpoint: str,
                         trigger: str | None = "1 second",
                         state_partitions: int | None = None, keep: int = 3) -> StreamingQuery:
    """Publish the full current result under ``name`` after every trigger.

    Each result is written to a folder of its own beside the checkpoint, and
    then the view ``name`` is switched to it in one step. So readers always
    find a complete result, also while the next one is written. A query keeps
    its last ``keep`` results, for readers that started on an earlier one, and
    removes those it wrote before.
    """
    written: list[str] = []

    def publish(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        path = f"{checkpoint.rstrip('/')}-results/{epoch_id}-{uuid.uuid4().hex[:12]}"
        batch.write.parquet(path)
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
        written.append(path)
        while len(written) > keep:
            remove_folder(spark, written.pop(0))

    writer = df.writeStream.outputMode("complete").foreachBatch(publish).option(
        "checkpointLocation", checkpoint
    )
    return _start(df.sparkSession, writer, trigger, state_partitions)


def stream_keyed_merge(
    df: DataFrame, target: VersionedTable, keys: Sequence[str], order: Sequence[str],
    checkpoint: str, output_mode: str = "append", trigger: str | None = "1 second",
    state_partitions: int | None = None, layout: str = "rewrite",
    compact_every: int | None = None, compact_files: int | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into a keyed versioned table: a row replaces
    the stored one when it is greater in ``order``. Each batch is first
    reduced to one row per key, and a replayed batch is recognised by its
    id and skipped.

    With ``layout="append"`` a trigger writes only its reduced batch
    (merge-on-read), and every ``compact_every`` batches the table is
    compacted back into ``compact_files`` files, which bounds read cost.
    """
    columns = target.schema.fieldNames()

    def merge(batch: DataFrame, epoch_id: int) -> None:
        label = f"{checkpoint}#{epoch_id}"
        if batch.isEmpty() or target.applied(label):
            return
        reduced = latest_per_key(batch.select(*columns), keys, order)
        target.merge_latest(reduced, keys, order, label=label, layout=layout)
        if layout == "append" and compact_every and target.pending_merges() >= compact_every:
            target.compact(compact_files or batch.sparkSession.sparkContext.defaultParallelism)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(merge).option(
        "checkpointLocation", checkpoint
    )
    return _start(df.sparkSession, writer, trigger, state_partitions)


def stream_file_sink(df: DataFrame, path: str, checkpoint: str,
                     trigger: str | None = "1 second",
                     state_partitions: int | None = None) -> StreamingQuery:
    """Append every streamed row to a Parquet folder exactly once. Spark's
    sink log records each committed batch, and readers of the folder see
    only committed files, so a batch that failed midway is never read."""
    writer = (
        df.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", path)
    )
    return _start(df.sparkSession, writer, trigger, state_partitions)


def stream_update_log(df: DataFrame, path: str, checkpoint: str,
                      trigger: str | None = "1 second",
                      state_partitions: int | None = None) -> StreamingQuery:
    """Publish an update-mode aggregate as an append-only log: each trigger
    appends its changed rows tagged with the batch id, one small write per
    trigger whatever the size of the result. ``read_update_log`` gives the
    current result; a replayed batch appends the same rows again, which
    reading collapses."""
    def append(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("_batch", F.lit(epoch_id).cast("bigint")).write.mode("append").parquet(path)

    writer = df.writeStream.outputMode("update").foreachBatch(append).option(
        "checkpointLocation", checkpoint
    )
    return _start(df.sparkSession, writer, trigger, state_partitions)


def read_update_log(spark: SparkSession, path: str, keys: Sequence[str],
                    order: Sequence[str] = ()) -> DataFrame:
    """The current rows of an update log: per key, the latest batch's row."""
    log = spark.read.parquet(path)
    return latest_per_key(log, keys, ["_batch", *order]).drop("_batch")


# --------------------------------------------------------------- operators
def brand_price_stats(stream: DataFrame, key: str = "p_brand", price: str = "p_retailprice") -> DataFrame:
    """Running row count and price statistics per key; the state holds
    one small aggregate buffer per key."""
    return stream.groupBy(key).agg(
        F.count(F.lit(1)).alias("parts"), F.min(price).alias("min_price"),
        F.max(price).alias("max_price"), F.avg(price).alias("avg_price"),
    )


def windowed_counts(stream: DataFrame, event_time: str, keys: Sequence[str],
                    window: str = "1 hour", watermark: str = "2 hours") -> DataFrame:
    """Counts per tumbling event-time window and key. Rows whose window
    ends at or before the watermark are dropped as late, and the state of
    closed windows is evicted, so state stays bounded."""
    w = F.window(event_time, window)
    return (
        stream.withWatermark(event_time, watermark)
        .groupBy(w.alias("w"), *keys)
        .agg(F.count(F.lit(1)).alias("parts"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                *keys, "parts")
    )


def arrival_sessions(stream: DataFrame, event_time: str, key: str, gap_minutes: int = 10) -> DataFrame:
    """Sessions per key: a silence of ``gap_minutes`` or more starts a new
    one. Spark merges session windows that touch, so the window gap is one
    microsecond shorter (timestamps have microsecond precision) and the
    microsecond is added back to the end: end = last arrival + gap."""
    gap = f"{gap_minutes * 60 * 1_000_000 - 1} microseconds"
    s = F.session_window(event_time, gap)
    return stream.groupBy(key, s.alias("s")).agg(F.count(F.lit(1)).alias("rows")).select(
        key, F.col("s.start").alias("session_start"),
        (F.col("s.end") + F.expr("INTERVAL '0.000001' SECOND")).alias("session_end"), "rows",
    )


def first_seen(stream: DataFrame, key: str, order: str) -> DataFrame:
    """Emit one row per key, the first time the key appears: among the
    rows of the micro-batch that first holds it, the one lowest in
    ``order``. Each micro-batch is reduced to that row per key, many keys at
    a time. Spark's own de-duplication then remembers the keys, so later rows
    for a key are dropped across triggers and restarts."""

    def lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[pa.RecordBatch] = []
        for batch in batches:  # keep one candidate row per key, never all rows
            rows = pa.Table.from_batches([*best, batch])
            rows = rows.take(pc.sort_indices(rows, sort_keys=[(order, "ascending")], null_placement="at_end"))
            places = pa.table([rows[key], pa.array(range(len(rows)), pa.int64())], ["key", "place"])
            first = places.group_by("key").aggregate([("place", "min")])["place_min"]
            best = rows.take(first).combine_chunks().to_batches()
        yield from best

    groups = F.pmod(F.hash(key), F.lit(KEY_GROUPS))
    return stream.groupBy(groups).applyInArrow(lowest, stream.schema).dropDuplicates([key])

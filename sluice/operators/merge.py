"""Change-feed merges: latest-change-wins upserts and type-2 history.

Both are key-partitioned jobs. Merging keeps, for every key, the
(ordering) position of the change that decided the row, plus a tombstone
for deletes, so that a late change older than one already applied, or a
replayed batch, can never overwrite a newer decision. That makes a merge
idempotent and independent of how the feed is split into batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.latest import latest_per_key

CHANGE_AT, CHANGE_ID, DELETED = "_changed_at", "_change_id", "_deleted"


def as_change_state(rows: DataFrame) -> DataFrame:
    """Start rows as merge state: decided before any change, not deleted."""
    return rows.select(
        "*",
        F.lit(None).cast("timestamp").alias(CHANGE_AT),
        F.lit(None).cast("bigint").alias(CHANGE_ID),
        F.lit(False).alias(DELETED),
    )


def changes_as_state(changes: DataFrame, columns: Sequence[str], change_type: str = "change_type",
                     changed_at: str = "changed_at", change_id: str = "change_id") -> DataFrame:
    """Typed change rows (row image in ``columns``) in merge-state form."""
    return changes.select(
        *[F.col(c) for c in columns],
        F.col(changed_at).alias(CHANGE_AT),
        F.col(change_id).alias(CHANGE_ID),
        (F.lower(F.col(change_type)) == "delete").alias(DELETED),
    )


def apply_changes(state: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Merge changes into state: per key the greatest (changed_at,
    change_id) decides, start rows rank below every change, and a deciding
    delete leaves a tombstone. One shuffle on the key."""
    combined = state.unionByName(changes)
    return latest_per_key(combined, [key], [F.col(CHANGE_AT), F.col(CHANGE_ID)])


def visible(state: DataFrame) -> DataFrame:
    """Live rows of a merge state, without the bookkeeping columns."""
    return state.where(~F.col(DELETED)).drop(CHANGE_AT, CHANGE_ID, DELETED)


def scd2_history(
    start: DataFrame,
    changes: DataFrame,
    key: str,
    columns: Sequence[str],
    change_type: str = "change_type",
    changed_at: str = "changed_at",
    change_id: str = "change_id",
) -> DataFrame:
    """Type-2 history from start rows and a change feed.

    Per key, in (changed_at, change_id) order after the start row: an
    insert or update whose image differs from the open row closes it and
    opens a new one; an equal image is ignored; a delete closes the open
    row. Output: the image columns plus ``version`` (1, 2, ... per key),
    ``valid_from`` (null for start rows), ``valid_to`` (null while open)
    and ``is_current``.

    Each event's resulting state is the event's image (null for deletes),
    so a change of state is a null-safe inequality with the previous
    event's image: two windows over the same key partitioning, one shuffle.
    That one is saved too if both inputs are stored in equal buckets of the
    key. Spark only sees this through a union when the key is renamed below it.
    """
    image = F.struct(*[F.col(c) for c in columns if c != key])
    events = start.select(
        F.col(key).alias("_key"), image.alias("img"),
        F.lit(0).alias("_src"), F.lit(None).cast("timestamp").alias("_at"),
        F.lit(None).cast("bigint").alias("_id"),
    ).unionByName(
        changes.select(
            F.col(key).alias("_key"),
            F.when(F.lower(F.col(change_type)) == "delete", F.lit(None)).otherwise(image).alias("img"),
            F.lit(1).alias("_src"), F.col(changed_at).alias("_at"), F.col(change_id).alias("_id"),
        )
    )
    order = Window.partitionBy("_key").orderBy("_src", "_at", "_id")
    steps = events.select(
        "*", F.lag("img").over(order).alias("_prev"), F.row_number().over(order).alias("_n")
    )
    changed = steps.where(
        ((F.col("_n") == 1) & F.col("img").isNotNull()) | ((F.col("_n") > 1) & ~F.col("img").eqNullSafe(F.col("_prev")))
    )
    seq = Window.partitionBy("_key").orderBy("_src", "_at", "_id")
    spans = changed.select(
        "_key", "img", "_src", "_id", F.col("_at").alias("valid_from"),
        F.lead("_at").over(seq).alias("valid_to"),
    ).where(F.col("img").isNotNull())
    numbered = spans.select(
        "*", F.row_number().over(Window.partitionBy("_key").orderBy("_src", "valid_from", "_id"))
        .cast("int").alias("version")
    )
    return numbered.select(
        F.col("_key").alias(key), "version", *[F.col(f"img.{c}").alias(c) for c in columns if c != key],
        "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
    )


def keys_in(df: DataFrame, key: str) -> DataFrame:
    """The distinct keys of a frame."""
    return df.select(key).distinct()


def merge_scd2_batch(history_rows: DataFrame, log: DataFrame, batch: DataFrame, start: DataFrame,
                     key: str, columns: Sequence[str], change_id: str = "change_id",
                     extend_log: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Merge one batch of changes into a type-2 history.

    The change log keeps every applied change once (by ``change_id``), so
    re-running a batch adds nothing. Keys touched by the batch have their
    history rebuilt from the start rows and their full log, which stays
    right when a late change lands before changes already applied; other
    keys keep their rows. Returns (new history, new log).

    ``extend_log`` can store the batch's new changes and return the whole log.
    If all inputs are stored in equal buckets of ``key``, only the batch and the
    ids of the log are shuffled.
    """
    applied = log.select(F.col(change_id).alias("_applied"))
    new = batch.join(applied, F.col(change_id).eqNullSafe(F.col("_applied")), "left_anti").dropDuplicates([change_id])
    new_log = extend_log(new) if extend_log else log.unionByName(new)
    # Only keys are hashed, partition by partition. With a broadcast, Spark would
    # not use the buckets of the other side.
    touched = keys_in(batch, key).hint("shuffle_hash")
    rebuilt = scd2_history(
        start.join(touched, key, "left_semi"), new_log.join(touched, key, "left_semi"), key, columns
    )
    kept = history_rows.join(touched, key, "left_anti")
    return kept.unionByName(rebuilt), new_log

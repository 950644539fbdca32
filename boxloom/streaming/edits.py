"""Annotation edits applied continuously as they arrive.

The stream reads edit rows (the annotation edit schema) from a folder of
Parquet files.  Each micro-batch drops seqs already applied, replays the
rest in seq order against the state the committed batches left, and writes
only what changed: the rows it added and deleted, new image statuses, the
change in labeled images per task and the change in annotations per label.
When a micro-batch brings a seq below one already applied, the whole log
is replayed again from the starting tables and written as a snapshot, so
the result always equals applying the log in seq order.  Every few batches
the last snapshot and the changes since are merged into a new one; nothing is
replayed for that, and no batch looks further back than the last snapshot.
"""

from __future__ import annotations

import copy
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxloom import schemas
from boxloom.operators import changes
from boxloom.operators.reports import task_progress
from boxloom.operators.status import LABELED, refresh_statuses
from boxloom.session import shuffled_joins
from boxloom.streaming import state as st
from boxloom.tables import Tables, ensure_checkpoint_dir

SNAPSHOT_EVERY = 16

_ANN = schemas.ANNOTATIONS
_STATUS = "id bigint, status string"
_PROGRESS = "task_id bigint, total_images bigint, labeled_images bigint"
_PROGRESS_DELTA = "task_id bigint, labeled_delta bigint"
_LABEL_TOTALS = "label_id bigint, n bigint"
_LABEL_DELTA = "label_id bigint, delta bigint"
_SEQS = "seq bigint"
_REJECTS = "seq bigint, op string, reason string"


class EditState:
    """The tables as the committed micro-batches left them.

    They are read from the latest snapshot and the fewer than ``SNAPSHOT_EVERY``
    batches after it, however long the stream has been running.
    """

    def __init__(self, spark: SparkSession, base: Tables, state_dir: str, before: int | None = None):
        self.spark = spark
        self.base = base
        self.snapshot, self.later = st.batches_since(state_dir, "snapshot_seqs", before)

    def followed_by(self, folder: str) -> EditState:
        """This state with the changes of one more batch."""
        state = copy.copy(self)
        state.later = [*self.later, folder]
        return state

    def _kept(self, name: str, schema) -> DataFrame:
        """A part of the snapshot, older than all batches after it."""
        folders = [self.snapshot] if self.snapshot else []
        return st.read_parts(self.spark, folders, f"snapshot_{name}", schema).withColumn("batch", F.lit(-1).cast("bigint"))

    def _changes(self, name: str, schema) -> DataFrame:
        return st.read_parts(self.spark, self.later, name, schema)

    def annotations(self) -> DataFrame:
        columns = _ANN.fieldNames()
        start = self._kept("annotations", _ANN) if self.snapshot else self.base.annotations.select(*columns, F.lit(-1).cast("bigint").alias("batch"))
        # A batch deletes first, then adds: a row goes when a later batch than its own deleted its id.
        gone = self._changes("deleted", "id bigint").groupBy("id").agg(F.max("batch").alias("gone"))
        rows = start.unionByName(self._changes("added", _ANN)).join(gone, "id", "left")
        return rows.where(F.col("gone").isNull() | (F.col("batch") >= F.col("gone"))).select(columns)

    def changed_statuses(self, name: str) -> DataFrame:
        """Latest status of every row that the stream changed; ``name`` is 'image_status' or 'task_status'."""
        found = self._kept(name, _STATUS).unionByName(self._changes(name, _STATUS))
        return found.groupBy("id").agg(F.max_by("status", "batch").alias("status"))

    def statuses(self) -> tuple[DataFrame, DataFrame]:
        """(images with current status, tasks with current status)."""
        return _overlay(self.base.images, self.changed_statuses("image_status")), _overlay(self.base.tasks, self.changed_statuses("task_status"))

    def applied_seqs(self) -> DataFrame:
        return self._kept("seqs", _SEQS).unionByName(self._changes("edits", _SEQS)).select("seq")

    def max_seq(self) -> int | None:
        return self.applied_seqs().agg(F.max("seq")).first()[0]

    def rejects(self) -> DataFrame:
        return self._kept("rejects", _REJECTS).unionByName(self._changes("rejects", _REJECTS)).drop("batch")

    def task_progress(self) -> DataFrame:
        """Per task total and labeled images: the starting counts plus every committed change."""
        start = self._kept("progress", _PROGRESS) if self.snapshot else task_progress(self.base.tasks, self.base.images)
        changed = self._changes("progress_delta", _PROGRESS_DELTA).groupBy("task_id").agg(F.sum("labeled_delta").alias("delta"))
        labeled = (F.col("labeled_images") + F.coalesce("delta", F.lit(0))).cast("bigint").alias("labeled_images")
        return start.join(changed, "task_id", "left").select("task_id", "total_images", labeled)

    def label_totals(self) -> DataFrame:
        """(label_id, n): annotations per label id, unknown labels included."""
        start = self._kept("label_counts", _LABEL_TOTALS) if self.snapshot else self.base.annotations.groupBy("label_id").agg(F.count("*").alias("n"))
        both = start.select("label_id", "n").unionByName(self._changes("label_delta", _LABEL_DELTA).select("label_id", F.col("delta").alias("n")))
        return both.groupBy("label_id").agg(F.sum("n").alias("n")).where("n > 0")

    def label_counts(self) -> DataFrame:
        names = self.base.labels.select(F.col("id").alias("label_id"), "name")
        return self.label_totals().join(names, "label_id").select("label_id", "name", F.col("n").alias("annotation_count"))


def _overlay(table: DataFrame, changed: DataFrame) -> DataFrame:
    latest = changed.select("id", F.col("status").alias("_new"))
    return table.join(latest, "id", "left").withColumn("status", F.coalesce("_new", "status")).drop("_new")


def _write(df: DataFrame, folder: str, name: str) -> None:
    df.write.mode("overwrite").parquet(os.path.join(folder, name))


def _replay_log(base: Tables, full_log: DataFrame, folder: str, chunk_rows: int) -> None:
    """Replay the whole applied log from the starting tables and write the outcome as a snapshot."""
    result = changes.apply_annotation_edits(base, full_log, chunk_rows)
    _write(result.annotations, folder, "snapshot_annotations")
    _write(result.images.select("id", "status"), folder, "snapshot_image_status")
    _write(result.tasks.select("id", "status"), folder, "snapshot_task_status")
    _write(result.rejects, folder, "snapshot_rejects")
    _write(task_progress(base.tasks, result.images), folder, "snapshot_progress")
    written = st.read_parts(base.annotations.sparkSession, [folder], "snapshot_annotations", _ANN)
    _write(written.groupBy("label_id").agg(F.count("*").alias("n")), folder, "snapshot_label_counts")
    _write(full_log.select("seq").distinct(), folder, "snapshot_seqs")


def _merge_state(state: EditState, folder: str) -> None:
    """Write a state, merged from its snapshot and later changes, as the next snapshot."""
    _write(state.annotations(), folder, "snapshot_annotations")
    _write(state.changed_statuses("image_status"), folder, "snapshot_image_status")
    _write(state.changed_statuses("task_status"), folder, "snapshot_task_status")
    _write(state.rejects(), folder, "snapshot_rejects")
    _write(state.task_progress(), folder, "snapshot_progress")
    _write(state.label_totals(), folder, "snapshot_label_counts")
    _write(state.applied_seqs(), folder, "snapshot_seqs")


def _write_changes(current: EditState, fresh: DataFrame, folder: str, chunk_rows: int) -> None:
    """Apply edits that follow all earlier ones, and write what they change."""
    base = current.base
    annotations = current.annotations()
    images, tasks = current.statuses()
    replay = changes.replay_annotation_edits(fresh, annotations, base.images, chunk_rows)
    rejects, touched_ids, removed = changes.edit_effects(replay, annotations)
    _write(replay.survivors, folder, "added")
    _write(replay.deleted_ids, folder, "deleted")
    _write(rejects, folder, "rejects")
    # What was just written is read back, so that the joins behind it run once.
    new_annotations = current.followed_by(folder).annotations()
    touched, _, _ = refresh_statuses(tasks, images, new_annotations, touched_ids, checkpoint_small=True)
    touched = touched.checkpoint(eager=True)
    _write(touched.select(F.col("image_id").alias("id"), F.col("image_status").alias("status")), folder, "image_status")
    _write(
        touched.select(F.col("task_id").alias("id"), F.col("task_status").alias("status")).where(F.col("id").isNotNull()).distinct()
        .join(base.tasks.select("id"), "id", "left_semi"),
        folder,
        "task_status",
    )
    old = images.select(F.col("id").alias("image_id"), F.col("status").alias("_old"))
    flips = touched.join(old, "image_id").select(
        "task_id",
        (
            F.when(F.col("image_status") == LABELED, 1).otherwise(0) - F.when(F.col("_old") == LABELED, 1).otherwise(0)
        ).alias("labeled_delta"),
    )
    _write(flips.groupBy("task_id").agg(F.sum("labeled_delta").cast("bigint").alias("labeled_delta")), folder, "progress_delta")
    added = st.read_parts(current.spark, [folder], "added", _ANN)
    plus = added.select("label_id", F.lit(1).cast("bigint").alias("delta"))
    # Rows added and deleted within this batch never reached the table: only starting rows count as removals.
    minus = removed.where(F.col("origin") == "start").select("label_id", F.lit(-1).cast("bigint").alias("delta"))
    _write(plus.unionByName(minus).groupBy("label_id").agg(F.sum("delta").cast("bigint").alias("delta")), folder, "label_delta")


def process_edit_batch(
    spark: SparkSession, base: Tables, edits: DataFrame, batch_id: int, state_dir: str, chunk_rows: int
) -> None:
    """Apply one micro-batch of edit rows and commit its changes."""
    if st.committed_attempt(state_dir, batch_id):
        return
    ensure_checkpoint_dir(spark)
    with shuffled_joins(spark, edits.sparkSession):
        current = EditState(spark, base, state_dir, before=batch_id)
        fresh = changes.dedupe_log(edits).join(current.applied_seqs(), "seq", "left_anti").checkpoint(eager=True)
        folder = st.new_attempt(state_dir, batch_id)
        first, last = fresh.agg(F.min("seq")).first()[0], current.max_seq()
        _write(fresh.select(*schemas.ANNOTATION_EDITS.fieldNames()), folder, "edits")
        if first is not None and last is not None and first < last:
            log = st.read_parts(spark, [*st.committed_batches(state_dir, batch_id), folder], "edits", schemas.ANNOTATION_EDITS)
            _replay_log(base, log.drop("batch"), folder, chunk_rows)
        else:
            if first is not None:
                _write_changes(current, fresh, folder, chunk_rows)
            if len(current.later) + 1 >= SNAPSHOT_EVERY:
                _merge_state(current.followed_by(folder), folder)
        st.commit(folder)


def start_edit_stream(
    spark: SparkSession,
    source: str,
    base: Tables,
    state_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    chunk_rows: int = changes.CHUNK_ROWS,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over edit files in ``source``; results accumulate in ``state_dir``."""
    reader = spark.readStream.schema(schemas.ANNOTATION_EDITS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source)

    def each(batch: DataFrame, batch_id: int) -> None:
        process_edit_batch(spark, base, batch, batch_id, state_dir, chunk_rows)

    writer = rows.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()

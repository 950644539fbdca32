"""Queued table changes: annotation edits, label edits and task deletions.

Edit logs apply one edit at a time in ``seq`` order, each against the state
the earlier ones left.  Static checks (op, missing fields, unknown images) are
joins and filters; ``replay`` settles what depends on the order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxloom.functions.boxes import box_is_complete
from boxloom.operators.ordering import global_rank
from boxloom.operators.replay import CHUNK_ROWS, replay
from boxloom.operators.status import refresh_statuses
from boxloom.tables import Tables, ensure_checkpoint_dir

INVALID_REQUEST = "invalid_request"
UNKNOWN_IMAGE = "unknown_image"
UNKNOWN_ANNOTATION = "unknown_annotation"
UNKNOWN_LABEL = "unknown_label"

def dedupe_log(log: DataFrame) -> DataFrame:
    """Rows that share a seq are copies of one edit; keep one of each."""
    return log.dropDuplicates(["seq"])


@dataclass
class AnnotationEditResult:
    annotations: DataFrame
    images: DataFrame
    tasks: DataFrame
    rejects: DataFrame  # seq, op, reason
    touched: DataFrame  # image_id, task_id, image_status, task_status
    outcomes: DataFrame  # seq, op, new_id, accepted


def classify_annotation_edits(edits: DataFrame, images: DataFrame) -> DataFrame:
    """Edits deduplicated by seq with a static ``reason`` (null when it needs the replay)."""
    log = dedupe_log(edits)
    # The image ids the log mentions are few; the image table is filtered by them
    # (a broadcastable semi join) instead of being shuffled whole.
    mentioned = log.select("image_id").where(F.col("image_id").isNotNull()).distinct()
    known = (
        images.select(F.col("id").alias("image_id"))
        .join(mentioned, "image_id", "left_semi")
        .select("image_id", F.lit(True).alias("_image_known"))
    )
    checked = log.join(known, "image_id", "left")
    op = F.col("op")
    add_incomplete = F.col("label_id").isNull() | ~box_is_complete(F.col("bounding_box"))
    reason = (
        F.when(~F.coalesce(op.isin("add", "delete"), F.lit(False)), F.lit(INVALID_REQUEST))
        .when((op == "add") & add_incomplete, F.lit(INVALID_REQUEST))
        .when((op == "delete") & F.col("annotation_id").isNull(), F.lit(INVALID_REQUEST))
        .when((op == "add") & F.col("_image_known").isNull(), F.lit(UNKNOWN_IMAGE))
    )
    return checked.withColumn("static_reason", reason).drop("_image_known")


@dataclass
class AnnotationReplay:
    classified: DataFrame  # the deduplicated log with static_reason
    outcomes: DataFrame  # seq, new_id, accepted, alive, reason
    deleted_ids: DataFrame  # id
    survivors: DataFrame  # id, image_id, label_id, bounding_box: adds alive at the end
    final: DataFrame  # the annotations table after the log


def replay_annotation_edits(
    edits: DataFrame, annotations: DataFrame, images: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> AnnotationReplay:
    """Replay an annotation edit log against ``annotations``."""
    ensure_checkpoint_dir(edits.sparkSession)
    # Checkpointed so that the many uses below see a leaf, not the whole log plan.
    classified = classify_annotation_edits(edits, images).checkpoint(eager=True)
    events = classified.where(F.col("static_reason").isNull()).select(
        "seq", "op", F.col("annotation_id").alias("target"), F.lit(None).cast("string").alias("key")
    )
    present = annotations.select("id", F.lit(None).cast("string").alias("key"))
    done = replay(events, present, UNKNOWN_ANNOTATION, chunk_rows=chunk_rows)
    adds = classified.where(F.col("op") == "add").select("seq", "image_id", "label_id", "bounding_box")
    survivors = done.outcomes.where(F.col("alive")).join(adds, "seq").select(
        F.col("new_id").alias("id"), "image_id", "label_id", "bounding_box"
    )
    final = annotations.join(done.deleted_ids, "id", "left_anti").select(
        "id", "image_id", "label_id", "bounding_box"
    ).unionByName(survivors)
    return AnnotationReplay(classified, done.outcomes, done.deleted_ids, survivors, final)


def edit_effects(replay: AnnotationReplay, annotations: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(rejects, touched_image_ids, removed_rows) of a replay against the table it started from.

    ``removed_rows`` (id, image_id, label_id, origin) are the rows accepted
    deletes took away: origin 'start' for rows of the starting table, 'added'
    for rows added earlier in the same log.
    """
    # Checkpointed like the removed rows below: no larger than the log, and the start of many branches.
    with_op = replay.outcomes.join(
        replay.classified.select("seq", "op", "image_id", "label_id", "annotation_id"), "seq"
    ).checkpoint()
    rejects = replay.classified.where(F.col("static_reason").isNotNull()).select(
        "seq", "op", F.col("static_reason").alias("reason")
    ).unionByName(with_op.where(~F.col("accepted")).select("seq", "op", "reason"))
    added_images = with_op.where(F.col("accepted") & (F.col("op") == "add")).select(F.col("image_id").alias("id"))
    removed = with_op.where(F.col("accepted") & (F.col("op") == "delete")).select(
        F.col("annotation_id").alias("target"), "seq"
    )
    # A delete removes the row its target named at that moment: the latest earlier add of
    # that id, else the starting row.
    add_rows = with_op.where(F.col("op") == "add").select(
        F.col("new_id").alias("target"), F.col("seq").alias("add_seq"), "image_id", "label_id"
    )
    candidates = removed.join(add_rows, "target", "left").where(
        F.col("add_seq").isNull() | (F.col("add_seq") < F.col("seq"))
    )
    from pyspark.sql import Window

    latest = candidates.withColumn(
        "_r", F.row_number().over(Window.partitionBy("seq").orderBy(F.col("add_seq").desc_nulls_last()))
    ).where(F.col("_r") == 1)
    from_adds = latest.where(F.col("add_seq").isNotNull()).select(
        F.col("target").alias("id"), "image_id", "label_id", F.lit("added").alias("origin")
    )
    from_start = (
        removed.join(latest.where(F.col("add_seq").isNotNull()).select("seq"), "seq", "left_anti")
        .join(annotations.select(F.col("id").alias("target"), "image_id", "label_id"), "target")
        .select(F.col("target").alias("id"), "image_id", "label_id", F.lit("start").alias("origin"))
    )
    removed_rows = from_adds.unionByName(from_start).checkpoint()
    touched = added_images.unionByName(removed_rows.select(F.col("image_id").alias("id"))).distinct()
    return rejects, touched, removed_rows


def apply_annotation_edits(
    tables: Tables, edits: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> AnnotationEditResult:
    """Apply an annotation edit log in seq order and refresh touched statuses."""
    state = replay_annotation_edits(edits, tables.annotations, tables.images, chunk_rows)
    rejects, touched_ids, _ = edit_effects(state, tables.annotations)
    touched, new_images, new_tasks = refresh_statuses(
        tables.tasks, tables.images, state.final, touched_ids, checkpoint_small=True
    )
    outcomes = state.outcomes.join(state.classified.select("seq", "op"), "seq")
    return AnnotationEditResult(
        annotations=state.final,
        images=new_images,
        tasks=new_tasks,
        rejects=rejects,
        touched=touched,
        outcomes=outcomes.select("seq", "op", "new_id", "accepted"),
    )


def next_id_base(existing: DataFrame) -> int:
    """Largest id of a table, 0 when it is empty: one scalar aggregate."""
    value = existing.agg(F.max("id")).first()[0]
    return 0 if value is None else int(value)


def assign_ids(rows: DataFrame, existing: DataFrame, order: list, name: str = "new_id") -> DataFrame:
    """Consecutive ids continuing ``existing.id`` (from 1 when empty) in ``order``.

    The rows are ranked by a range-partitioned sort, never in one task.
    """
    base = next_id_base(existing)
    ranked = global_rank(rows, order, name="_pos")
    return ranked.withColumn(name, (F.lit(base) + F.col("_pos")).cast("bigint")).drop("_pos")


def id_assignment(edits: DataFrame, annotations: DataFrame, images: DataFrame) -> DataFrame:
    """(seq, new_id) for valid adds numbered in seq order above the current maximum, deletes ignored."""
    classified = classify_annotation_edits(edits, images)
    adds = classified.where((F.col("op") == "add") & F.col("static_reason").isNull()).select("seq")
    return assign_ids(adds, annotations, [F.col("seq").asc()]).select("seq", "new_id")


@dataclass
class LabelEditResult:
    labels: DataFrame
    rejects: DataFrame  # seq, op, reason


def label_key(name):
    """Names clash when equal after Unicode default lower-casing; nothing is trimmed."""
    return F.lower(name)


def apply_label_edits(
    labels: DataFrame, annotations: DataFrame, edits: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> LabelEditResult:
    """Apply label additions and deletions in seq order.

    An add is refused when its name equals a present label's name ignoring
    case; a delete when the id is not present or an annotation uses it.
    """
    ensure_checkpoint_dir(edits.sparkSession)
    log = dedupe_log(edits)
    op = F.col("op")
    static = (
        F.when(~F.coalesce(op.isin("add", "delete"), F.lit(False)), F.lit(INVALID_REQUEST))
        .when((op == "add") & F.col("name").isNull(), F.lit(INVALID_REQUEST))
        .when((op == "delete") & F.col("label_id").isNull(), F.lit(INVALID_REQUEST))
    )
    classified = log.withColumn("static_reason", static).checkpoint(eager=True)
    events = classified.where(F.col("static_reason").isNull()).select(
        "seq",
        "op",
        F.col("label_id").alias("target"),
        F.when(op == "add", label_key(F.col("name"))).alias("key"),
    )
    present = labels.select("id", label_key(F.col("name")).alias("key"))
    used = annotations.select(F.col("label_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    done = replay(events, present, UNKNOWN_LABEL, used_ids=used, unique_names=True, chunk_rows=chunk_rows)
    adds = classified.where(op == "add").select("seq", "name")
    survivors = done.outcomes.where(F.col("alive")).join(adds, "seq").select(F.col("new_id").alias("id"), "name")
    final = labels.join(done.deleted_ids, "id", "left_anti").select("id", "name").unionByName(survivors)
    rejects = classified.where(F.col("static_reason").isNotNull()).select(
        "seq", "op", F.col("static_reason").alias("reason")
    ).unionByName(
        done.outcomes.where(~F.col("accepted")).join(classified.select("seq", "op"), "seq").select(
            "seq", "op", "reason"
        )
    )
    return LabelEditResult(labels=final, rejects=rejects)


@dataclass
class TaskDeletionResult:
    report: DataFrame  # task_id, removed, images_removed, annotations_removed
    tables: Tables
    rejects: DataFrame  # task_id, reason


def delete_tasks(tables: Tables, removals: DataFrame) -> TaskDeletionResult:
    """Delete requested tasks with their images and those images' annotations.

    Every removal is judged against the tables as they were before the job;
    labels are kept and annotations on missing images are untouched.
    """
    requested = removals.select("task_id").where(F.col("task_id").isNotNull()).distinct()
    known = requested.join(tables.tasks.select(F.col("id").alias("task_id")), "task_id", "left_semi")
    gone_images = tables.images.select("id", "task_id").join(known, "task_id", "left_semi")
    gone_annotations = tables.annotations.select("id", "image_id").join(
        gone_images.select(F.col("id").alias("image_id"), "task_id"), "image_id"
    )
    image_counts = gone_images.groupBy("task_id").agg(F.count(F.lit(1)).alias("images_removed"))
    ann_counts = gone_annotations.groupBy("task_id").agg(F.count(F.lit(1)).alias("annotations_removed"))
    flagged = known.withColumn("removed", F.lit(True))
    report = (
        requested.join(flagged, "task_id", "left")
        .join(image_counts, "task_id", "left")
        .join(ann_counts, "task_id", "left")
        .select(
            "task_id",
            F.coalesce("removed", F.lit(False)).alias("removed"),
            F.when(F.col("removed"), F.coalesce("images_removed", F.lit(0))).cast("bigint").alias("images_removed"),
            F.when(F.col("removed"), F.coalesce("annotations_removed", F.lit(0)))
            .cast("bigint")
            .alias("annotations_removed"),
        )
    )
    new_tables = tables.replace(
        tasks=tables.tasks.join(known.select(F.col("task_id").alias("id")), "id", "left_anti"),
        images=tables.images.join(known, "task_id", "left_anti"),
        annotations=tables.annotations.join(gone_annotations.select("id"), "id", "left_anti"),
    )
    rejects = requested.join(known, "task_id", "left_anti").select("task_id", F.lit("unknown_task").alias("reason"))
    return TaskDeletionResult(report=report, tables=new_tables, rejects=rejects)

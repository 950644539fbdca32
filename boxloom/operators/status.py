"""Image and task statuses derived from annotations.

An image is ``labeled`` when any annotation points at it, whatever its label
or box.  A task with images is ``completed`` when all are labeled,
``in_progress`` when some are and ``ready`` when none are; a task without
images keeps its stored status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABELED = "labeled"
UNLABELED = "unlabeled"
COMPLETED = "completed"
IN_PROGRESS = "in_progress"
READY = "ready"


def annotated_image_ids(annotations: DataFrame) -> DataFrame:
    """Distinct image ids that annotations point at (partial aggregation first)."""
    return annotations.select(F.col("image_id").alias("id")).where(F.col("id").isNotNull()).distinct()


def derive_image_status(images: DataFrame, annotations: DataFrame) -> DataFrame:
    """(id, task_id, stored_status, derived_status) for every image."""
    flagged = annotated_image_ids(annotations).withColumn("_annotated", F.lit(True))
    return images.select("id", "task_id", F.col("status").alias("stored_status")).join(
        flagged, "id", "left"
    ).select(
        "id",
        "task_id",
        "stored_status",
        F.when(F.col("_annotated"), F.lit(LABELED)).otherwise(F.lit(UNLABELED)).alias("derived_status"),
    )


def task_status_from(labeled_count: Column, image_count: Column, stored: Column) -> Column:
    """Task status from its labeled and total image counts; no images keeps the stored one."""
    return (
        F.when(F.coalesce(image_count, F.lit(0)) == 0, stored)
        .when(labeled_count == image_count, F.lit(COMPLETED))
        .when(labeled_count > 0, F.lit(IN_PROGRESS))
        .otherwise(F.lit(READY))
    )


def derive_task_status(tasks: DataFrame, image_status: DataFrame, status_col: str = "derived_status") -> DataFrame:
    """(id, stored_status, derived_status) for every task from per-image statuses."""
    per_task = image_status.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("_images"),
        F.count_if(F.col(status_col) == LABELED).alias("_labeled"),
    )
    return (
        tasks.select("id", F.col("status").alias("stored_status"))
        .join(per_task.withColumnRenamed("task_id", "id"), "id", "left")
        .select(
            "id",
            "stored_status",
            task_status_from(F.col("_labeled"), F.col("_images"), F.col("stored_status")).alias("derived_status"),
        )
    )


def refresh_statuses(
    tasks: DataFrame,
    images: DataFrame,
    annotations: DataFrame,
    touched_image_ids: DataFrame,
    checkpoint_small: bool = False,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Recompute statuses of touched images and then of their tasks only.

    ``touched_image_ids`` has one column ``id``.  Returns
    ``(touched, new_images, new_tasks)`` where ``touched`` is
    ``(image_id, task_id, image_status, task_status)`` and the two tables have
    the new statuses merged in; untouched rows keep their stored values.
    """
    touched_ids = touched_image_ids.select("id").distinct()
    scoped = images.select("id", "task_id", "status").join(touched_ids, "id", "left_semi")
    annotated = annotated_image_ids(annotations.join(
        scoped.select(F.col("id").alias("image_id")), "image_id", "left_semi"
    )).withColumn("_annotated", F.lit(True))
    new_image_status = scoped.join(annotated, "id", "left").select(
        "id",
        "task_id",
        F.when(F.col("_annotated"), F.lit(LABELED)).otherwise(F.lit(UNLABELED)).alias("new_status"),
    )
    if checkpoint_small:
        # The touched set is small next to the tables; materialising it keeps the merges simple.
        new_image_status = new_image_status.checkpoint(eager=True)
    merged_images = images.join(
        new_image_status.select("id", "new_status"), "id", "left"
    ).withColumn("status", F.coalesce(F.col("new_status"), F.col("status"))).drop("new_status")
    touched_tasks = new_image_status.select(F.col("task_id").alias("id")).distinct()
    task_images = merged_images.select("task_id", "status").join(
        touched_tasks.withColumnRenamed("id", "task_id"), "task_id", "left_semi"
    )
    per_task = task_images.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("_images"),
        F.count_if(F.col("status") == LABELED).alias("_labeled"),
    )
    new_task_status = per_task.select(
        F.col("task_id").alias("id"),
        task_status_from(F.col("_labeled"), F.col("_images"), F.lit(None).cast("string")).alias("new_status"),
    )
    if checkpoint_small:
        new_task_status = new_task_status.checkpoint(eager=True)
    merged_tasks = tasks.join(new_task_status, "id", "left").withColumn(
        "status", F.coalesce(F.col("new_status"), F.col("status"))
    ).drop("new_status")
    touched = new_image_status.join(
        new_task_status.withColumnRenamed("id", "task_id").withColumnRenamed("new_status", "task_status"),
        "task_id",
        "left",
    ).select(
        F.col("id").alias("image_id"),
        "task_id",
        F.col("new_status").alias("image_status"),
        "task_status",
    )
    return touched, merged_images.select(images.columns), merged_tasks.select(tasks.columns)

"""Selections and lookups: a task's images and annotations, label names, image fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxloom.functions.boxes import clamp_radius
from boxloom.functions.codecs import to_base64


def _task_set(images: DataFrame, task_ids: DataFrame | None) -> DataFrame:
    if task_ids is None:
        return images.select("task_id").distinct()
    return task_ids.select(F.col(task_ids.columns[0]).alias("task_id")).distinct()


def task_images(images: DataFrame, task_ids: DataFrame | None = None) -> DataFrame:
    """Images of the chosen tasks (all tasks by default) with base64 pixels."""
    chosen = images if task_ids is None else images.join(_task_set(images, task_ids), "task_id", "left_semi")
    return chosen.select(
        "id", "task_id", "original_filename", "status", "width", "height", to_base64(F.col("data")).alias("data_base64")
    )


def task_annotations(images: DataFrame, annotations: DataFrame, task_ids: DataFrame | None = None) -> DataFrame:
    """(task_id, id, image_id, label_id, bounding_box) for annotations on the chosen tasks' images."""
    scoped = images.select(F.col("id").alias("image_id"), "task_id")
    if task_ids is not None:
        scoped = scoped.join(_task_set(images, task_ids), "task_id", "left_semi")
    return annotations.join(scoped, "image_id").select("task_id", "id", "image_id", "label_id", "bounding_box")


def annotations_with_label_names(annotations: DataFrame, labels: DataFrame) -> DataFrame:
    """(id, image_id, label_id, label_name) for annotations with known labels."""
    return annotations.join(
        labels.select(F.col("id").alias("label_id"), F.col("name").alias("label_name")), "label_id"
    ).select("id", "image_id", "label_id", "label_name")


def annotations_with_image_fields(annotations: DataFrame, images: DataFrame) -> DataFrame:
    """(id, image_id, task_id, original_filename, width, height) for annotations on existing images."""
    return annotations.select("id", "image_id").join(
        images.select(F.col("id").alias("image_id"), "task_id", "original_filename", "width", "height"), "image_id"
    ).select("id", "image_id", "task_id", "original_filename", "width", "height")


def boxes_per_image(images: DataFrame, annotations: DataFrame) -> DataFrame:
    """(image_id, task_id, boxes) with each existing image's annotations in id order.

    The list of one image is bounded by the boxes drawn on it; the grouping
    uses partial aggregation and the join keeps only existing images.
    """
    grouped = annotations.groupBy("image_id").agg(
        F.array_sort(F.collect_list(F.struct("id", "label_id", "bounding_box"))).alias("boxes")
    )
    return grouped.join(images.select(F.col("id").alias("image_id"), "task_id"), "image_id").select(
        "image_id", "task_id", "boxes"
    )


def region_request_targets(requests: DataFrame, tasks: DataFrame) -> DataFrame:
    """(request_id, task_id, task_found, task_name, task_status) per region request."""
    found = tasks.select(
        F.col("id").alias("task_id"), F.col("name").alias("task_name"), F.col("status").alias("task_status"),
        F.lit(True).alias("_found"),
    )
    return requests.select("request_id", "task_id").join(found, "task_id", "left").select(
        "request_id", "task_id", F.coalesce("_found", F.lit(False)).alias("task_found"), "task_name", "task_status"
    )


def annotations_for_labels(requests: DataFrame, images: DataFrame, annotations: DataFrame) -> DataFrame:
    """(request_id, annotation_id, image_id, label_id) selected by each region request.

    Requests are exploded into (request, task, label) keys, which are few;
    annotations are attached to their task once and joined on (task, label).
    """
    wanted = requests.select(
        "request_id", "task_id", F.explode(F.array_distinct("label_ids")).alias("label_id")
    )
    scoped_images = images.select(F.col("id").alias("image_id"), "task_id").join(
        wanted.select("task_id").distinct(), "task_id", "left_semi"
    )
    on_tasks = annotations.select(F.col("id").alias("annotation_id"), "image_id", "label_id").join(
        scoped_images, "image_id"
    )
    return on_tasks.join(wanted, ["task_id", "label_id"]).select("request_id", "annotation_id", "image_id", "label_id")


def export_readiness(tasks: DataFrame, images: DataFrame, annotations: DataFrame) -> DataFrame:
    """(task_id, export_blocker): 'no_images', 'no_annotations' or null."""
    with_images = images.select("task_id").distinct().withColumn("_has_images", F.lit(True))
    annotated = annotations.select(F.col("image_id").alias("id")).distinct()
    with_ann = images.select("id", "task_id").join(annotated, "id", "left_semi").select("task_id").distinct().withColumn(
        "_has_ann", F.lit(True)
    )
    return (
        tasks.select(F.col("id").alias("task_id"))
        .join(with_images, "task_id", "left")
        .join(with_ann, "task_id", "left")
        .select(
            "task_id",
            F.when(F.col("_has_images").isNull(), "no_images")
            .when(F.col("_has_ann").isNull(), "no_annotations")
            .alias("export_blocker"),
        )
    )


def clamped_blur_radius(requests: DataFrame) -> DataFrame:
    """(request_id, radius) per region request."""
    return requests.select("request_id", clamp_radius(F.col("blur_radius")).alias("radius"))


def by_ids(table: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``table`` whose ``key`` is among ``ids`` (first column); a semi join, so repeats add nothing."""
    wanted = ids.select(F.col(ids.columns[0]).alias(key)).where(F.col(key).isNotNull()).distinct()
    return table.join(wanted, key, "left_semi")

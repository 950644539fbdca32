"""Tasks rebuilt from their exported workbooks and YOLO archives.

A workbook holds a task's name, its images and their annotations with exact
values; the YOLO archive holds the pictures.  The two meet in the file name, so
an image whose name is not unique on either side can't be restored.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxloom import schemas
from boxloom.functions.names import image_member_path
from boxloom.operators.exports import FLAT_COLUMNS
from boxloom.operators.ordering import global_rank
from boxloom.operators.status import COMPLETED, LABELED, READY
from boxloom.session import spread
from boxloom.sources.archives import fetch_member_bytes, list_archive_members
from boxloom.sources.workbooks import read_workbooks
from boxloom.tables import Tables

AMBIGUOUS_NAME = "ambiguous_name"
NO_PICTURE = "no_picture"

_TYPES = {
    **dict.fromkeys(("task_id", "image_id", "annotation_id"), "bigint"),
    **dict.fromkeys(("image_width", "image_height"), "int"),
    **dict.fromkeys(("bbox_x", "bbox_y", "bbox_width", "bbox_height"), "double"),
}


def exported_annotations(workbooks: DataFrame) -> DataFrame:
    """Rows of the workbooks at ``path`` with the types they were exported with, and ``path`` and ``error``."""
    typed = [F.col(name).try_cast(_TYPES[name]).alias(name) if name in _TYPES else F.col(name) for name in FLAT_COLUMNS]
    return read_workbooks(workbooks, FLAT_COLUMNS).select("path", "error", *typed)


def locate_pictures(rows: DataFrame, archives: DataFrame) -> DataFrame:
    """Each image of ``rows`` with the archive member that holds its picture, or the ``reason`` why there is none.

    Only the archives' directories are read, not the pictures.
    """
    images = rows.where("image_id is not null").groupBy("task_id", "image_id").agg(
        *[F.first(name).alias(name) for name in ("image_filename", "image_width", "image_height")]
    )
    names = images.groupBy("task_id", "image_filename").agg(F.count("*").alias("images"))
    members = (
        list_archive_members(spread(archives.select("path").distinct(), "path"))
        .where(F.col("entry_name").startswith("images/"))
        .groupBy(F.regexp_extract("path", r"task_(-?\d+)_yolo\.zip$", 1).try_cast("bigint").alias("task_id"), "entry_name")
        .agg(F.count("*").alias("members"), F.min_by(F.struct("path", "entry_index"), "entry_index").alias("member"))
    )
    reason = F.when((F.col("images") > 1) | (F.col("members") > 1), AMBIGUOUS_NAME).when(F.col("members").isNull(), NO_PICTURE)
    return (
        images.join(names, ["task_id", "image_filename"])
        .withColumn("entry_name", image_member_path(F.col("image_filename")))
        .join(members, ["task_id", "entry_name"], "left")
        .select(*images.columns, "member.path", "member.entry_index", reason.alias("reason"))
    )


def restored_images(located: DataFrame) -> DataFrame:
    """The images table: every located image with its picture, byte for byte.

    Images whose member is damaged are left out.
    """
    wanted = located.where("reason is null").select(
        "*", F.lit(True).alias("wanted"), F.lit(None).cast("string").alias("member_error"), F.lit(None).cast("binary").alias("content")
    )
    return fetch_member_bytes(wanted, "wanted").where("content is not null").select(
        F.col("image_id").alias("id"),
        "task_id",
        F.col("image_filename").alias("original_filename"),
        F.col("content").alias("data"),
        F.lit(LABELED).alias("status"),
        F.col("image_width").alias("width"),
        F.col("image_height").alias("height"),
    )


def restored_tables(rows: DataFrame, images: DataFrame, now: datetime.datetime) -> Tables:
    """All tables around the restored ``images``.

    Tasks and annotations keep their ids; exports don't hold label ids, so each
    distinct name becomes a label with a new one, in order of the names.  Tasks
    are created ``now``.  Annotations of images that did not come back are left out.
    """
    rows = rows.where("annotation_id is not null")
    labels = global_rank(rows.select(F.col("label_name").alias("name")).distinct(), [F.col("name").asc()], name="id").select("id", "name")
    box = F.struct(*[F.col(f"bbox_{name}").alias(name) for name in schemas.BOX.fieldNames()])
    annotations = rows.join(images.select(F.col("id").alias("image_id")), "image_id", "left_semi").join(
        labels.select(F.col("id").alias("label_id"), F.col("name").alias("label_name")), "label_name"
    )
    filled = images.select("task_id").distinct().withColumn("filled", F.lit(True))
    tasks = rows.groupBy("task_id").agg(F.first("task_name").alias("name")).join(filled, "task_id", "left").select(
        F.col("task_id").alias("id"),
        "name",
        F.when(F.col("filled"), COMPLETED).otherwise(READY).alias("status"),
        F.lit(now).cast("timestamp_ntz").alias("created_at"),
    )
    return Tables(
        tasks=tasks,
        images=images,
        labels=labels,
        annotations=annotations.select(F.col("annotation_id").alias("id"), "image_id", "label_id", box.alias("bounding_box")),
    )


def labelled_images(tables: Tables) -> DataFrame:
    """Every image with its ``annotations``: id, label name and box values of each, by id."""
    named = tables.annotations.join(tables.labels.select(F.col("id").alias("label_id"), F.col("name").alias("label_name")), "label_id")
    gathered = named.groupBy(F.col("image_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("id", "label_name", "bounding_box.*"))).alias("annotations")
    )
    return tables.images.drop("status").join(gathered, "id")

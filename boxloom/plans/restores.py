"""Bringing back tasks from the files that were exported for them."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxloom.operators import task_restore
from boxloom.tables import ensure_checkpoint_dir, fresh_output_dir, table_path


def run_task_restore(
    spark: SparkSession, workbooks: DataFrame, archives: DataFrame, out: str | None = None, now: datetime.datetime | None = None
) -> str:
    """Write a new dataset folder from exported workbooks and YOLO archives, both given by ``path``.

    Every value comes from these files, so this recovers lost tables or moves
    tasks to another store.  The folder can be used like any other dataset.  Its
    table ``rejects`` (path, task_id, image_id, reason) lists unreadable workbooks
    and images that did not come back: their file name is not unique, or the
    archive has no readable picture of that name.
    """
    ensure_checkpoint_dir(spark)
    out = out or fresh_output_dir(spark, "restore")
    rows = task_restore.exported_annotations(workbooks).checkpoint()
    located = task_restore.locate_pictures(rows, archives).checkpoint()
    task_restore.restored_images(located).write.parquet(table_path(out, "images"))
    images = spark.read.parquet(table_path(out, "images"))
    tables = task_restore.restored_tables(rows, images, now or datetime.datetime.now())
    for name, table in (("tasks", tables.tasks), ("box_labels", tables.labels), ("annotations", tables.annotations)):
        table.write.parquet(table_path(out, name))

    lost = located.join(images.select(F.col("id").alias("image_id")), "image_id", "left_anti")
    lost = lost.select("path", "task_id", "image_id", F.coalesce("reason", F.lit(task_restore.NO_PICTURE)).alias("reason"))
    unread = rows.where("error is not null").select("path", "task_id", "image_id", F.col("error").alias("reason"))
    lost.unionByName(unread).write.parquet(table_path(out, "rejects"))
    return out

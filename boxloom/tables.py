"""Loading the stored tables of a dataset folder.

A dataset folder holds one Parquet table per name (``tasks.parquet`` and so
on).  Reading is lazy: Catalyst prunes columns, so a report that never
selects ``images.data`` never reads pixel bytes.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxloom import schemas, versions


def table_path(root: str, name: str) -> str:
    """Where a stored table lives in a dataset folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table and conform it to its declared schema."""
    df = spark.read.parquet(table_path(root, name))
    schema = schemas.TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Tables:
    """The four core tables of a labelling dataset."""

    tasks: DataFrame
    images: DataFrame
    labels: DataFrame
    annotations: DataFrame

    def replace(self, **changes: DataFrame) -> "Tables":
        values = {
            "tasks": self.tasks,
            "images": self.images,
            "labels": self.labels,
            "annotations": self.annotations,
        }
        values.update(changes)
        return Tables(**values)


def load_tables(spark: SparkSession, root: str, pixels: bool = True) -> Tables:
    """The four core tables of a dataset folder, as last published if it has versions.

    Jobs that never look at ``images.data`` save a join with ``pixels=False``:
    the images of a published version then lack that column.
    """
    version = versions.current(spark, root)
    if version is not None:
        images = versions.image_rows(spark, version)
        return Tables(
            tasks=spark.read.parquet(version.tables["tasks"]),
            images=versions.with_pixels(spark, version, images) if pixels else images.drop("part"),
            labels=spark.read.parquet(version.tables["box_labels"]),
            annotations=spark.read.parquet(version.tables["annotations"]),
        )
    return Tables(
        tasks=read_table(spark, root, "tasks"),
        images=read_table(spark, root, "images"),
        labels=read_table(spark, root, "box_labels"),
        annotations=read_table(spark, root, "annotations"),
    )


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Jobs that write results put them under a fresh sub-folder of
    ``spark.checkpoint.dir`` so that executors on every node can reach them.
    Only a local session without that setting gets a new folder of its own,
    since all its tasks share one machine; a cluster session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        return spark.sparkContext.getCheckpointDir()
    raise ValueError("spark.checkpoint.dir is not set; jobs that write outputs need a shared folder")


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared scratch root."""
    return os.path.join(scratch_root(spark), "boxloom", job, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the session's shared scratch root."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = scratch_root(spark)
    sc.setCheckpointDir(os.path.join(root, "boxloom", "checkpoints"))
    return sc.getCheckpointDir()

"""Upload jobs: archives from the inbox table into tasks and images."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxloom.operators import ingest
from boxloom.sources.archives import expand_archives
from boxloom.tables import fresh_output_dir, load_tables, read_table


def _write(df: DataFrame, out: str, name: str) -> None:
    df.write.mode("errorifexists").parquet(os.path.join(out, name))


def run_ingest(spark: SparkSession, root: str, out: str | None = None):
    """Ingest every upload of the inbox table.

    Writes the new rows of the tasks and images tables in those tables' own
    columns, ready to be appended, and beside them where each image came from,
    the rejects and the outcome of every upload.
    """
    out = out or fresh_output_dir(spark, "ingest")
    t = load_tables(spark, root)
    result = ingest.ingest_archives(read_table(spark, root, "archives"), t.tasks, t.images)
    _write(result.registered.withColumnRenamed("task_id", "id").select(t.tasks.columns), out, "tasks.parquet")
    _write(result.images.withColumnRenamed("image_id", "id").select(t.images.columns), out, "images.parquet")
    _write(result.images.select("path", "entry_index", F.col("image_id").alias("id"), "channels"), out, "origins")
    _write(result.rejects, out, "rejects")
    _write(result.outcomes, out, "outcomes")
    return out


def ingest_archives(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the inbox and return the new image rows with their ids."""
    out = run_ingest(spark, root)
    images = read_table(spark, out, "images").withColumnRenamed("id", "image_id")
    origins = spark.read.parquet(os.path.join(out, "origins")).withColumnRenamed("id", "image_id")
    return images.join(origins, "image_id").select(
        "path", "entry_index", "task_id", "image_id", "original_filename", "width", "height", "channels", "status"
    )


def archive_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the inbox and return, per inbox file, its outcome and counts."""
    out = run_ingest(spark, root)
    return spark.read.parquet(os.path.join(out, "outcomes"))


def read_archives(spark: SparkSession, root: str) -> DataFrame:
    """The inbox files that count as uploads."""
    return ingest.read_archives(read_table(spark, root, "archives")).select("path", "name", "length", "content")


def archive_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every member of every upload in archive order."""
    entries = expand_archives(ingest.read_archives(read_table(spark, root, "archives")))
    return entries.select("path", "entry_index", "entry_name", "size", "error")


def entry_screening(spark: SparkSession, root: str) -> DataFrame:
    """Each member classified, with the stored name of candidates."""
    entries = expand_archives(ingest.read_archives(read_table(spark, root, "archives")))
    return ingest.screen_entries(entries.drop("content")).where(F.col("error").isNull()).select(
        "path", "entry_index", "entry_name", "outcome", "flattened_name"
    )


def normalized_images(spark: SparkSession, root: str) -> DataFrame:
    """Candidate members decoded and re-encoded as PNG."""
    entries = expand_archives(ingest.read_archives(read_table(spark, root, "archives")))
    screened = ingest.screen_entries(entries)
    return ingest.normalize_images(screened).where(F.col("outcome") == ingest.CANDIDATE).select(
        "path", "entry_index", "ok", "width", "height", "channels", "data", "reason"
    )


def archive_task_registration(spark: SparkSession, root: str) -> DataFrame:
    """Register one processing task per upload and write the task table."""
    out = fresh_output_dir(spark, "task_registration")
    t = load_tables(spark, root)
    registered = ingest.register_tasks(ingest.read_archives(read_table(spark, root, "archives")), t.tasks)
    _write(t.tasks.unionByName(registered.drop("path").withColumnRenamed("task_id", "id")), out, "tasks")
    _write(registered, out, "registered")
    return spark.read.parquet(os.path.join(out, "registered"))


# Reference SQL (DuckDB dialect) for the jobs above that SQL can state.
READ_ARCHIVES_SQL = "SELECT path, name, length, content FROM archives WHERE suffix(name, '.zip')"

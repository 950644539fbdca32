"""Table interchange jobs: CSV files, base64 pixels, box text and timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxloom.functions.codecs import format_box, from_base64, parse_box, parse_created_at, to_base64
from boxloom.sources import csv_tables
from boxloom.tables import fresh_output_dir, load_tables


def core_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four core tables of a dataset folder by name."""
    t = load_tables(spark, root)
    return {"tasks": t.tasks, "images": t.images, "box_labels": t.labels, "annotations": t.annotations}


def save_tables_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the core tables as CSV; rows written per table."""
    out = fresh_output_dir(spark, "csv")
    return csv_tables.save_tables_csv(core_tables(spark, root), out)


def format_box_text(spark: SparkSession, root: str) -> DataFrame:
    """Each box as its saved dict-literal text."""
    ann = load_tables(spark, root).annotations
    return ann.select("id", format_box(F.col("bounding_box")).alias("box_text"))


def image_base64(spark: SparkSession, root: str) -> DataFrame:
    """Each image's pixels as base64 text, with a decode check."""
    images = load_tables(spark, root).images
    encoded = images.select("id", "data", to_base64(F.col("data")).alias("data_base64"))
    return encoded.select(
        "id",
        "data_base64",
        F.when(F.col("data").isNotNull(), from_base64(F.col("data_base64")) == F.col("data")).alias("round_trip"),
    )


def parse_box_text(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed, rejects) from rows (id, box_text)."""
    box, malformed = parse_box(F.col("box_text"))
    parsed = texts.select("id", box.alias("bounding_box"), malformed.alias("_bad"))
    return parsed.drop("_bad"), parsed.where("_bad").select("id", F.lit("malformed_box").alias("reason"))


def parse_created_at_text(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed, rejects) from rows (id, created_at_text)."""
    ts = parse_created_at(F.col("created_at_text"))
    parsed = texts.select("id", ts.alias("created_at"), (F.col("created_at_text").isNotNull() & ts.isNull()).alias("_bad"))
    return parsed.drop("_bad"), parsed.where("_bad").select("id", F.lit("bad_created_at").alias("reason"))


def load_saved_tables(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Startup load of the saved CSV tables below ``folder``: (tables, rejects)."""
    return csv_tables.read_csv_tables(spark, folder)


def default_labels(spark: SparkSession, label_file: str) -> DataFrame:
    """The label catalogue from a saved label file, seeded when the file is missing or empty."""
    labels, _ = csv_tables.load_labels(spark, label_file)
    return labels


# Reference SQL (DuckDB dialect) for the jobs above that SQL can state.
IMAGE_BASE64_SQL = """
SELECT id, base64(data) AS data_base64, CASE WHEN data IS NOT NULL THEN true END AS round_trip FROM images
"""

SAVE_TABLES_CSV_SQL = """
SELECT 'tasks' AS "table", count(*)::BIGINT AS rows_written FROM tasks
UNION ALL SELECT 'images', count(*)::BIGINT FROM images
UNION ALL SELECT 'box_labels', count(*)::BIGINT FROM box_labels
UNION ALL SELECT 'annotations', count(*)::BIGINT FROM annotations
"""

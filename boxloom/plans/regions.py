"""Region jobs: validate requests, produce crops or redacted images, and package them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxloom.operators import regions
from boxloom.sources.packaging import write_zip_archives
from boxloom.tables import fresh_output_dir, load_tables, read_table


def region_request_validation(spark: SparkSession, root: str) -> DataFrame:
    """Each region request checked before any pixel work."""
    t = load_tables(spark, root)
    return regions.region_request_validation(read_table(spark, root, "region_requests"), t.images, t.annotations)


def crop_regions(spark: SparkSession, root: str) -> DataFrame:
    """Crops for the selected boxes of valid crop requests."""
    return regions.crop_regions(load_tables(spark, root), read_table(spark, root, "region_requests"))


def blacken_regions(spark: SparkSession, root: str) -> DataFrame:
    """Images with selected boxes blacked out, for valid blacken requests."""
    return regions.blacken_regions(load_tables(spark, root), read_table(spark, root, "region_requests"))


def blur_regions(spark: SparkSession, root: str) -> DataFrame:
    """Images with selected boxes blurred, for valid blur requests."""
    return regions.blur_regions(load_tables(spark, root), read_table(spark, root, "region_requests"))


def run_region_requests(spark: SparkSession, root: str, out: str | None = None):
    """Serve every queued region request: one ZIP per ok request, a report and the failures."""
    out = out or fresh_output_dir(spark, "region_requests")
    t = load_tables(spark, root)
    checked, files, _ = regions.region_files(t, read_table(spark, root, "region_requests"))
    manifest = write_zip_archives(files, os.path.join(out, "archives"))
    regions.region_failures(manifest).write.parquet(os.path.join(out, "rejects"))
    ok = F.col("outcome") == regions.OK
    report = checked.select(
        "request_id",
        "outcome",
        F.when(ok, regions.region_archive_name()).alias("archive_name"),
        F.when(ok, F.concat(F.col("request_id").cast("string"), F.lit("/"), regions.stored_archive_name())).alias(
            "archive_path"
        ),
    ).join(manifest.select("archive_path", "member_count"), "archive_path", "left").select(
        "request_id", "outcome", "archive_name", "member_count"
    )
    report.write.parquet(os.path.join(out, "report"))
    return out


def process_region_requests(spark: SparkSession, root: str) -> DataFrame:
    """Serve every region request and return the per-request report."""
    out = run_region_requests(spark, root)
    return spark.read.parquet(os.path.join(out, "report"))


# Reference SQL (DuckDB dialect) for the jobs above that SQL can state.
REGION_REQUEST_VALIDATION_SQL = """
WITH s AS (
  SELECT r.request_id, a.id AS annotation_id, a.image_id
  FROM region_requests r JOIN images i ON i.task_id = r.task_id
  JOIN annotations a ON a.image_id = i.id
  WHERE list_contains(r.label_ids, a.label_id)),
g AS (SELECT request_id, count(DISTINCT annotation_id)::BIGINT AS na, count(DISTINCT image_id)::BIGINT AS ni
      FROM s GROUP BY request_id)
SELECT r.request_id,
       CASE WHEN len(r.label_ids) = 0 THEN 'no_labels'
            WHEN NOT EXISTS (SELECT 1 FROM images i WHERE i.task_id = r.task_id) THEN 'no_images'
            WHEN g.na IS NULL THEN 'no_annotations' ELSE 'ok' END AS outcome,
       r.action IN ('crop', 'blacken', 'blur') AS action_known,
       coalesce(g.na, 0)::BIGINT AS selected_annotations,
       coalesce(g.ni, 0)::BIGINT AS selected_images,
       CASE WHEN r.blur_radius IS NULL THEN NULL ELSE greatest(1, least(r.blur_radius, 50)) END::INT AS radius
FROM region_requests r LEFT JOIN g ON g.request_id = r.request_id
"""

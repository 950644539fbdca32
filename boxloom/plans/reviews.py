"""Review and merge jobs: box overlaps and sizes, stored pictures, label variants."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from boxloom.operators import box_review, image_review, label_merge
from boxloom.plans.audits import PIXEL_BOXES_SQL
from boxloom.tables import fresh_output_dir, load_tables, read_table


def overlapping_box_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of boxes on one image that cover nearly the same area under different labels."""
    t = load_tables(spark, root)
    return box_review.overlapping_box_conflicts(t.images, t.annotations, min_iou=0.5)


def box_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles of clipped box sizes per known label, to catch labels drawn at a wrong scale."""
    t = load_tables(spark, root)
    return box_review.box_size_distribution(t.images, t.annotations, t.labels)


def _pictures(spark: SparkSession, root: str) -> DataFrame:
    return image_review.describe_pictures(load_tables(spark, root).images, read_table(spark, root, "imported_images"))


def image_size_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored and imported images whose noted size is not the one their bytes decode to."""
    return image_review.image_size_audit(_pictures(spark, root))


def duplicate_image_finder(spark: SparkSession, root: str) -> DataFrame:
    """Stored and imported images that repeat the pixels of another."""
    return image_review.duplicate_image_finder(_pictures(spark, root))


def merge_imported_images(spark: SparkSession, root: str) -> DataFrame:
    """Write the imported images as new rows of the images table, and beside them those not taken."""
    out = fresh_output_dir(spark, "merge_imported_images")
    images = load_tables(spark, root).images
    result = image_review.merge_imported_images(read_table(spark, root, "imported_images"), images)
    result.images.select("id", "task_id", "original_filename", "data", "status", "width", "height").write.parquet(
        os.path.join(out, "images.parquet")
    )
    result.rejects.write.parquet(os.path.join(out, "rejects"))
    return read_table(spark, out, "images")


def merge_label_variants(spark: SparkSession, root: str) -> DataFrame:
    """Merge labels named alike, write both changed tables and return the annotations that moved."""
    out = fresh_output_dir(spark, "merge_label_variants")
    t = load_tables(spark, root)
    result = label_merge.merge_label_variants(t.labels, t.annotations)
    result.labels.write.parquet(os.path.join(out, "box_labels.parquet"))
    result.annotations.write.parquet(os.path.join(out, "annotations.parquet"))
    result.changes.write.parquet(os.path.join(out, "changes"))
    return spark.read.parquet(os.path.join(out, "changes"))


# Reference SQL (DuckDB dialect) for the jobs above that SQL can state.
OVERLAPPING_BOX_CONFLICTS_SQL = """
WITH b AS (
  SELECT id, image_id, label_id, bounding_box.x AS x, bounding_box.y AS y,
         bounding_box.width AS w, bounding_box.height AS h
  FROM annotations
  WHERE isfinite(bounding_box.x) AND isfinite(bounding_box.y)
    AND isfinite(bounding_box.width) AND isfinite(bounding_box.height)
    AND bounding_box.width > 0 AND bounding_box.height > 0
    AND image_id IN (SELECT id FROM images)),
p AS (
  SELECT a.id AS id_a, b.id AS id_b, a.image_id, a.label_id AS label_id_a, b.label_id AS label_id_b,
         greatest(least(a.x + a.w, b.x + b.w) - greatest(a.x, b.x), 0)
           * greatest(least(a.y + a.h, b.y + b.h) - greatest(a.y, b.y), 0) AS both_cover,
         a.w * a.h + b.w * b.h AS areas
  FROM b a JOIN b ON a.image_id = b.image_id AND a.id < b.id AND a.label_id <> b.label_id)
SELECT id_a, id_b, image_id, label_id_a, label_id_b, both_cover / (areas - both_cover) AS iou
FROM p WHERE both_cover / (areas - both_cover) >= 0.5
"""

BOX_SIZE_DISTRIBUTION_SQL = """
WITH p AS (""" + PIXEL_BOXES_SQL + """),
s AS (
  SELECT l.id AS label_id, l.name,
         (least(p."right", i.width) - greatest(p."left", 0))::BIGINT AS w,
         (least(p.bottom, i.height) - greatest(p.top, 0))::BIGINT AS h
  FROM annotations a JOIN p ON p.id = a.id JOIN images i ON i.id = a.image_id JOIN box_labels l ON l.id = a.label_id
  WHERE p."left" IS NOT NULL),
m AS (
  SELECT label_id, name, 'width' AS measure, w AS size FROM s WHERE w > 0 AND h > 0
  UNION ALL SELECT label_id, name, 'height', h FROM s WHERE w > 0 AND h > 0
  UNION ALL SELECT label_id, name, 'area', w * h FROM s WHERE w > 0 AND h > 0),
o AS (SELECT label_id, name, measure, count(*)::BIGINT AS n, list(size ORDER BY size) AS v FROM m GROUP BY ALL)
SELECT label_id, name, measure, n AS box_count,
       v[(5 * n + 99) // 100] AS p05, v[(25 * n + 99) // 100] AS p25, v[(50 * n + 99) // 100] AS p50,
       v[(75 * n + 99) // 100] AS p75, v[(95 * n + 99) // 100] AS p95
FROM o
"""

MERGE_LABEL_VARIANTS_SQL = """
WITH k AS (SELECT id, min(id) OVER (PARTITION BY lower(regexp_replace(name, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g'))) AS kept_id
           FROM box_labels)
SELECT a.id, a.label_id AS old_label_id, k.kept_id AS label_id
FROM annotations a JOIN k ON k.id = a.label_id WHERE k.id <> k.kept_id
"""

"""Audit and lookup jobs over a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxloom.functions.boxes import pixel_box
from boxloom.operators import audits, exports, selection
from boxloom.plans.reports import DERIVED_IMAGE_STATUS_SQL, DERIVED_TASK_STATUS_SQL
from boxloom.tables import load_tables, read_table


def status_consistency_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored image and task statuses that disagree with the annotations."""
    return audits.status_consistency_audit(load_tables(spark, root))


def orphan_audit(spark: SparkSession, root: str) -> DataFrame:
    """Annotations without image or known label, and images without task."""
    return audits.orphan_audit(load_tables(spark, root))


def box_geometry_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each box classified against its image frame."""
    t = load_tables(spark, root)
    return audits.box_geometry_audit(t.images, t.annotations)


def duplicate_annotation_finder(spark: SparkSession, root: str) -> DataFrame:
    """Annotations repeating the image, label and box of a lower id."""
    return audits.duplicate_annotation_finder(load_tables(spark, root).annotations)


def duplicate_filename_report(spark: SparkSession, root: str) -> DataFrame:
    """File names held by several images of one task."""
    return audits.duplicate_filename_report(load_tables(spark, root).images)


def label_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Label pairs whose names differ only by case or surrounding white space."""
    return audits.label_name_conflicts(load_tables(spark, root).labels)


def task_images(spark: SparkSession, root: str) -> DataFrame:
    """Images of every task with base64 pixels, as the image listing serves them."""
    return selection.task_images(load_tables(spark, root).images)


def task_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Annotations on every task's images, with their task id."""
    t = load_tables(spark, root)
    return selection.task_annotations(t.images, t.annotations)


def annotations_with_label_names(spark: SparkSession, root: str) -> DataFrame:
    """Annotations with known labels and the label names."""
    t = load_tables(spark, root)
    return selection.annotations_with_label_names(t.annotations, t.labels)


def annotations_with_image_fields(spark: SparkSession, root: str) -> DataFrame:
    """Annotations on existing images with the image's task, name and size."""
    t = load_tables(spark, root)
    return selection.annotations_with_image_fields(t.annotations, t.images)


def boxes_per_image(spark: SparkSession, root: str) -> DataFrame:
    """Each annotated image with its boxes in id order."""
    t = load_tables(spark, root)
    return selection.boxes_per_image(t.images, t.annotations)


def region_request_targets(spark: SparkSession, root: str) -> DataFrame:
    """The task each region request names, flagging unknown ones."""
    return selection.region_request_targets(read_table(spark, root, "region_requests"), load_tables(spark, root).tasks)


def annotations_for_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per region request, the annotations it selects."""
    t = load_tables(spark, root)
    return selection.annotations_for_labels(read_table(spark, root, "region_requests"), t.images, t.annotations)


def export_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Why each task cannot be exported, if it cannot."""
    t = load_tables(spark, root)
    return selection.export_readiness(t.tasks, t.images, t.annotations)


def clamped_blur_radius(spark: SparkSession, root: str) -> DataFrame:
    """The blur radius each region request will use."""
    return selection.clamped_blur_radius(read_table(spark, root, "region_requests"))


def pixel_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Each box as an integer pixel rectangle."""
    ann = load_tables(spark, root).annotations
    pb = pixel_box(F.col("bounding_box"))
    return ann.select(
        "id",
        *[v.alias(k) for k, v in pb.items()],
        ((pb["right"] <= pb["left"]) | (pb["bottom"] <= pb["top"])).alias("empty"),
    )


def export_member_paths(spark: SparkSession, root: str) -> DataFrame:
    """Each image's image and label paths inside exported archives."""
    return exports.export_member_paths(load_tables(spark, root).images)


def dataset_roots(spark: SparkSession, root: str) -> DataFrame:
    """Each task's dataset root for its YOLO manifest."""
    return exports.dataset_roots(load_tables(spark, root).tasks)


def file_stem_extension(spark: SparkSession, root: str) -> DataFrame:
    """Each image file name split into stem and extension."""
    return exports.file_stem_extension(load_tables(spark, root).images)


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# stored tables registered as views under their own names.  The test suite
# compares each job with its SQL.  DuckDB rounds when casting doubles to int,
# so the SQL truncates with ``trunc``; six-decimal text uses ``printf``.

STATUS_CONSISTENCY_AUDIT_SQL = """
SELECT 'image' AS entity, id, stored_status, derived_status
FROM (""" + DERIVED_IMAGE_STATUS_SQL + """) x WHERE stored_status IS DISTINCT FROM derived_status
UNION ALL
SELECT 'task' AS entity, id, stored_status, derived_status
FROM (""" + DERIVED_TASK_STATUS_SQL + """) y WHERE stored_status IS DISTINCT FROM derived_status
"""

ORPHAN_AUDIT_SQL = """
SELECT 'annotation_missing_image' AS kind, id, image_id AS ref_id FROM annotations
 WHERE image_id NOT IN (SELECT id FROM images)
UNION ALL
SELECT 'annotation_unknown_label', id, label_id FROM annotations
 WHERE label_id NOT IN (SELECT id FROM box_labels)
UNION ALL
SELECT 'image_missing_task', id, task_id FROM images
 WHERE task_id NOT IN (SELECT id FROM tasks)
"""

PIXEL_BOXES_SQL = """
WITH b AS (
  SELECT id,
         CASE WHEN bounding_box.x IS NULL OR bounding_box.y IS NULL OR bounding_box.width IS NULL
                   OR bounding_box.height IS NULL THEN NULL ELSE bounding_box END AS bb
  FROM annotations)
SELECT id,
       trunc(bb.x)::INT AS "left", trunc(bb.y)::INT AS top,
       trunc(bb.x + bb.width)::INT AS "right", trunc(bb.y + bb.height)::INT AS bottom,
       (trunc(bb.x + bb.width) <= trunc(bb.x)) OR (trunc(bb.y + bb.height) <= trunc(bb.y)) AS empty
FROM b
"""

BOX_GEOMETRY_AUDIT_SQL = """
WITH p AS (""" + PIXEL_BOXES_SQL + """)
SELECT a.id, a.image_id,
       CASE WHEN p."left" IS NULL THEN 'null_box'
            WHEN p."right" < p."left" OR p.bottom < p.top THEN 'inverted'
            WHEN p."right" = p."left" OR p.bottom = p.top THEN 'empty'
            WHEN p."right" <= 0 OR p.bottom <= 0 OR p."left" >= i.width OR p.top >= i.height THEN 'outside'
            WHEN p."left" < 0 OR p.top < 0 OR p."right" > i.width OR p.bottom > i.height THEN 'clipped'
            ELSE 'inside' END AS geometry
FROM annotations a JOIN images i ON a.image_id = i.id JOIN p ON p.id = a.id
"""

DUPLICATE_ANNOTATION_FINDER_SQL = """
WITH c AS (
  SELECT id, image_id, label_id, bounding_box.x AS bx, bounding_box.y AS "by",
         bounding_box.width AS bw, bounding_box.height AS bh
  FROM annotations
  WHERE bounding_box.x IS NOT NULL AND bounding_box.y IS NOT NULL
    AND bounding_box.width IS NOT NULL AND bounding_box.height IS NOT NULL),
k AS (SELECT *, min(id) OVER (PARTITION BY image_id, label_id, bx, "by", bw, bh) AS kept_id FROM c)
SELECT id, kept_id FROM k WHERE id <> kept_id
"""

DUPLICATE_FILENAME_REPORT_SQL = """
SELECT task_id, original_filename, count(*)::BIGINT AS image_count, list(id ORDER BY id) AS image_ids
FROM images GROUP BY task_id, original_filename HAVING count(*) > 1
"""

ANNOTATIONS_WITH_LABEL_NAMES_SQL = """
SELECT a.id, a.image_id, a.label_id, l.name AS label_name
FROM annotations a JOIN box_labels l ON a.label_id = l.id
"""

ANNOTATIONS_WITH_IMAGE_FIELDS_SQL = """
SELECT a.id, a.image_id, i.task_id, i.original_filename, i.width, i.height
FROM annotations a JOIN images i ON a.image_id = i.id
"""

TASK_ANNOTATIONS_SQL = """
SELECT i.task_id, a.id, a.image_id, a.label_id, a.bounding_box
FROM annotations a JOIN images i ON a.image_id = i.id
"""

EXPORT_READINESS_SQL = """
SELECT t.id AS task_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM images i WHERE i.task_id = t.id) THEN 'no_images'
            WHEN NOT EXISTS (SELECT 1 FROM images i JOIN annotations a ON a.image_id = i.id
                             WHERE i.task_id = t.id) THEN 'no_annotations' END AS export_blocker
FROM tasks t
"""

DATASET_ROOTS_SQL = "SELECT id AS task_id, '../' || replace(name, '.zip', '') AS root FROM tasks"

REGION_REQUEST_TARGETS_SQL = """
SELECT r.request_id, r.task_id, t.id IS NOT NULL AS task_found, t.name AS task_name, t.status AS task_status
FROM region_requests r LEFT JOIN tasks t ON t.id = r.task_id
"""

ANNOTATIONS_FOR_LABELS_SQL = """
SELECT r.request_id, a.id AS annotation_id, a.image_id, a.label_id
FROM region_requests r JOIN images i ON i.task_id = r.task_id
JOIN annotations a ON a.image_id = i.id
WHERE list_contains(r.label_ids, a.label_id)
"""

CLAMPED_BLUR_RADIUS_SQL = """
SELECT request_id, CASE WHEN blur_radius IS NULL THEN NULL ELSE greatest(1, least(blur_radius, 50)) END::INT AS radius
FROM region_requests
"""

TASK_IMAGES_SQL = """
SELECT id, task_id, original_filename, status, width, height, base64(data) AS data_base64 FROM images
"""

FILE_STEM_EXTENSION_SQL = """
WITH e AS (SELECT id, original_filename AS n,
                  regexp_extract(original_filename, '(?s)^(?:.*/)?\\.*[^./][^/]*(\\.[^./]*)$', 1) AS ext
           FROM images)
SELECT id, left(n, length(n) - length(ext)) AS stem, ext AS extension FROM e
"""

EXPORT_MEMBER_PATHS_SQL = """
WITH s AS (""" + FILE_STEM_EXTENSION_SQL + """)
SELECT i.id, 'images/' || i.original_filename AS image_path, 'labels/' || s.stem || '.txt' AS label_path
FROM images i JOIN s ON s.id = i.id
"""

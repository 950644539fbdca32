"""Report jobs over a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxloom.operators import reports, status
from boxloom.tables import load_tables


def task_overview(spark: SparkSession, root: str) -> DataFrame:
    """Every task with image progress and per-label annotation counts, ranked newest first."""
    return reports.task_overview(load_tables(spark, root, pixels=False))


def dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    """The one-row dashboard: totals, status histograms, top labels and recent tasks."""
    return reports.dashboard_summary(load_tables(spark, root, pixels=False))


def recent_tasks(spark: SparkSession, root: str) -> DataFrame:
    """The five newest tasks with their progress and label summary."""
    return reports.recent_tasks(load_tables(spark, root, pixels=False))


def task_progress(spark: SparkSession, root: str) -> DataFrame:
    """Images and labeled images per task, from stored image statuses."""
    t = load_tables(spark, root, pixels=False)
    return reports.task_progress(t.tasks, t.images)


def task_label_summary(spark: SparkSession, root: str) -> DataFrame:
    """Annotations per task and known label, ranked within each task."""
    return reports.task_label_summary(load_tables(spark, root, pixels=False))


def table_totals(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the four core tables."""
    return reports.table_totals(load_tables(spark, root, pixels=False))


def task_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tasks per stored status."""
    return reports.task_status_counts(load_tables(spark, root, pixels=False).tasks)


def image_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Images per stored status."""
    return reports.image_status_counts(load_tables(spark, root, pixels=False).images)


def label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Annotations per known label in use."""
    t = load_tables(spark, root, pixels=False)
    return reports.label_counts(t.annotations, t.labels)


def task_label_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Annotation and image counts per task and label, to size class balance before export."""
    t = load_tables(spark, root, pixels=False)
    return reports.task_label_matrix(t.tasks, t.images, t.annotations, t.labels)


def top_labels(spark: SparkSession, root: str) -> DataFrame:
    """The five most used known labels."""
    t = load_tables(spark, root, pixels=False)
    return reports.top_labels(t.annotations, t.labels)


def tasks_newest_first(spark: SparkSession, root: str) -> DataFrame:
    """Each task with its position when ordered newest first."""
    return reports.tasks_newest_first(load_tables(spark, root, pixels=False).tasks)


def labels_by_name(spark: SparkSession, root: str) -> DataFrame:
    """The label catalogue ranked by name in code-point order."""
    return reports.labels_by_name(load_tables(spark, root, pixels=False).labels)


def task_label_set(spark: SparkSession, root: str) -> DataFrame:
    """The distinct known labels used on each task's images."""
    t = load_tables(spark, root, pixels=False)
    return reports.task_label_set(t.images, t.annotations, t.labels)


def annotated_images(spark: SparkSession, root: str) -> DataFrame:
    """Images carrying at least one annotation, with the count."""
    t = load_tables(spark, root, pixels=False)
    return reports.annotated_images(t.images, t.annotations)


def derived_image_status(spark: SparkSession, root: str) -> DataFrame:
    """Each image's stored status next to the one its annotations imply."""
    t = load_tables(spark, root, pixels=False)
    return status.derive_image_status(t.images, t.annotations).select("id", "stored_status", "derived_status")


def derived_task_status(spark: SparkSession, root: str) -> DataFrame:
    """Each task's stored status next to the one its images imply."""
    t = load_tables(spark, root, pixels=False)
    return status.derive_task_status(t.tasks, status.derive_image_status(t.images, t.annotations))


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# stored tables registered as views under their own names.  The test suite
# compares each job with its SQL.  DuckDB rounds when casting doubles to int,
# so the SQL truncates with ``trunc``; six-decimal text uses ``printf``.

TASK_PROGRESS_SQL = """
SELECT t.id AS task_id,
       count(i.id)::BIGINT AS total_images,
       count(*) FILTER (WHERE i.status = 'labeled')::BIGINT AS labeled_images
FROM tasks t LEFT JOIN images i ON i.task_id = t.id
GROUP BY t.id
"""

TASK_STATUS_COUNTS_SQL = "SELECT status, count(*)::BIGINT AS task_count FROM tasks GROUP BY status"

IMAGE_STATUS_COUNTS_SQL = "SELECT status, count(*)::BIGINT AS image_count FROM images GROUP BY status"

TABLE_TOTALS_SQL = """
SELECT (SELECT count(*) FROM tasks)::BIGINT AS total_tasks,
       (SELECT count(*) FROM images)::BIGINT AS total_images,
       (SELECT count(*) FROM box_labels)::BIGINT AS total_labels,
       (SELECT count(*) FROM annotations)::BIGINT AS total_annotations
"""

TASK_LABEL_MATRIX_SQL = """
SELECT i.task_id, a.label_id, l.name AS label_name, count(*) AS annotation_count, count(DISTINCT i.id) AS image_count
FROM annotations a JOIN images i ON i.id = a.image_id JOIN tasks t ON t.id = i.task_id JOIN box_labels l ON l.id = a.label_id
GROUP BY ALL"""

LABEL_COUNTS_SQL = """
SELECT l.id AS label_id, l.name, count(*)::BIGINT AS annotation_count
FROM annotations a JOIN box_labels l ON a.label_id = l.id
GROUP BY l.id, l.name
"""

TOP_LABELS_SQL = """
SELECT row_number() OVER (ORDER BY annotation_count DESC, label_id)::BIGINT AS rank, *
FROM (""" + LABEL_COUNTS_SQL + """) c
ORDER BY annotation_count DESC, label_id
LIMIT 5
"""

TASKS_NEWEST_FIRST_SQL = """
SELECT id, row_number() OVER (ORDER BY created_at DESC, id DESC)::BIGINT AS rank FROM tasks
"""

TASK_LABEL_SUMMARY_SQL = """
WITH c AS (
  SELECT i.task_id, a.label_id, l.name AS label_name, count(*)::BIGINT AS annotation_count
  FROM annotations a JOIN images i ON a.image_id = i.id
  JOIN box_labels l ON l.id = a.label_id
  WHERE i.task_id IN (SELECT id FROM tasks)
  GROUP BY i.task_id, a.label_id, l.name)
SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY annotation_count DESC, label_id)::BIGINT AS rank FROM c
"""

TASK_OVERVIEW_SQL = """
WITH c AS (
  SELECT i.task_id, a.label_id, l.name AS label_name, count(*)::BIGINT AS n
  FROM annotations a JOIN images i ON a.image_id = i.id
  JOIN box_labels l ON l.id = a.label_id
  GROUP BY i.task_id, a.label_id, l.name),
s AS (
  SELECT task_id,
         list({'label_name': label_name, 'count': n} ORDER BY n DESC, label_id) AS annotation_summary
  FROM c GROUP BY task_id),
p AS (
  SELECT task_id, count(*)::BIGINT AS total_images,
         count(*) FILTER (WHERE status = 'labeled')::BIGINT AS labeled_images
  FROM images GROUP BY task_id)
SELECT row_number() OVER (ORDER BY t.created_at DESC, t.id DESC)::BIGINT AS rank,
       t.id, t.name, t.status, t.created_at,
       coalesce(p.total_images, 0)::BIGINT AS total_images,
       coalesce(p.labeled_images, 0)::BIGINT AS labeled_images,
       coalesce(s.annotation_summary, []) AS annotation_summary
FROM tasks t LEFT JOIN p ON p.task_id = t.id LEFT JOIN s ON s.task_id = t.id
"""

RECENT_TASKS_SQL = "SELECT * FROM (" + TASK_OVERVIEW_SQL + ") o WHERE rank <= 5"

DERIVED_IMAGE_STATUS_SQL = """
SELECT id, status AS stored_status,
       CASE WHEN EXISTS (SELECT 1 FROM annotations a WHERE a.image_id = i.id)
            THEN 'labeled' ELSE 'unlabeled' END AS derived_status
FROM images i
"""

DERIVED_TASK_STATUS_SQL = """
WITH d AS (""" + DERIVED_IMAGE_STATUS_SQL.replace("SELECT id,", "SELECT id, task_id,", 1) + """),
g AS (SELECT task_id, count(*) AS n, count(*) FILTER (WHERE derived_status = 'labeled') AS l
      FROM d GROUP BY task_id)
SELECT t.id, t.status AS stored_status,
       CASE WHEN g.n IS NULL THEN t.status
            WHEN g.l = g.n THEN 'completed'
            WHEN g.l > 0 THEN 'in_progress'
            ELSE 'ready' END AS derived_status
FROM tasks t LEFT JOIN g ON g.task_id = t.id
"""

TASK_LABEL_SET_SQL = """
SELECT DISTINCT i.task_id, a.label_id, l.name
FROM annotations a JOIN images i ON a.image_id = i.id JOIN box_labels l ON l.id = a.label_id
"""

ANNOTATED_IMAGES_SQL = """
SELECT i.id, i.task_id, count(*)::BIGINT AS annotation_count
FROM images i JOIN annotations a ON a.image_id = i.id GROUP BY i.id, i.task_id
"""


def approx_top_labels(spark: SparkSession, root: str) -> DataFrame:
    """The five most used known labels from a one-pass frequent-items sketch."""
    from boxloom.operators import approx

    t = load_tables(spark, root, pixels=False)
    return approx.approx_top_labels(t.annotations, t.labels)


def approx_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Annotations per known label from a one-pass frequent-items sketch."""
    from boxloom.operators import approx

    t = load_tables(spark, root, pixels=False)
    return approx.approx_label_counts(t.annotations, t.labels)

LABELS_BY_NAME_SQL = """
SELECT id, name, row_number() OVER (ORDER BY name COLLATE "binary", id)::BIGINT AS rank FROM box_labels
"""

APPROX_LABEL_COUNTS_SQL = """
SELECT l.id AS label_id, l.name, count(*)::BIGINT AS approx_count
FROM annotations a JOIN box_labels l ON a.label_id = l.id
GROUP BY l.id, l.name
"""

DASHBOARD_SUMMARY_SQL = """
WITH o AS (""" + TASK_OVERVIEW_SQL + """),
top AS (""" + TOP_LABELS_SQL + """)
SELECT (SELECT count(*) FROM tasks)::BIGINT AS total_tasks,
       (SELECT count(*) FROM images)::BIGINT AS total_images,
       (SELECT count(*) FROM box_labels)::BIGINT AS total_labels,
       (SELECT count(*) FROM annotations)::BIGINT AS total_annotations,
       (SELECT coalesce(map_from_entries(list({'k': status, 'v': n})), MAP {})
          FROM (SELECT status, count(*)::BIGINT AS n FROM tasks WHERE status IS NOT NULL GROUP BY status)) AS task_status_counts,
       (SELECT coalesce(map_from_entries(list({'k': status, 'v': n})), MAP {})
          FROM (SELECT status, count(*)::BIGINT AS n FROM images WHERE status IS NOT NULL GROUP BY status)) AS image_status_counts,
       (SELECT coalesce(list({'name': name, 'count': annotation_count} ORDER BY rank), [])
          FROM top) AS top_labels,
       (SELECT coalesce(list({'id': id, 'name': name, 'status': status, 'created_at': created_at,
                              'total_images': total_images, 'labeled_images': labeled_images,
                              'annotation_summary': annotation_summary} ORDER BY rank), [])
          FROM o WHERE rank <= 5) AS recent_tasks
"""

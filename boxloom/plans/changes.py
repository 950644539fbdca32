"""Change jobs: they apply queued edits and write the changed tables.

Each job writes its outputs as Parquet under a fresh folder below the
session's shared checkpoint folder and returns its result read back from
there, so the returned DataFrame carries no replay lineage.  Pixel bytes are
never rewritten by a status change: images are written as
``image_status`` (every image column except ``data``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxloom.operators import changes, status
from boxloom.tables import fresh_output_dir, load_tables, read_table


def _write(df: DataFrame, out: str, name: str) -> str:
    path = os.path.join(out, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def run_annotation_edits(spark: SparkSession, root: str, out: str | None = None, chunk_rows: int = changes.CHUNK_ROWS):
    """Apply the queued annotation edits of a dataset; returns (output folder, result)."""
    out = out or fresh_output_dir(spark, "annotation_edits")
    tables = load_tables(spark, root)
    result = changes.apply_annotation_edits(tables, read_table(spark, root, "annotation_edits"), chunk_rows)
    _write(result.annotations, out, "annotations")
    _write(result.images.drop("data"), out, "image_status")
    _write(result.tasks, out, "tasks")
    _write(result.rejects, out, "rejects")
    _write(result.touched, out, "touched")
    return out, result


def apply_annotation_edits(spark: SparkSession, root: str) -> DataFrame:
    """The annotations table after applying the queued annotation edits."""
    out, _ = run_annotation_edits(spark, root)
    return spark.read.parquet(os.path.join(out, "annotations"))


def annotation_edit_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The queued annotation edits that were rejected, with the reason."""
    out, _ = run_annotation_edits(spark, root)
    return spark.read.parquet(os.path.join(out, "rejects"))


def refresh_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Statuses of the existing images named by queued adds, and of their tasks."""
    t = load_tables(spark, root)
    edits = read_table(spark, root, "annotation_edits")
    named = edits.where(F.col("op") == "add").select(F.col("image_id").alias("id")).where(F.col("id").isNotNull())
    touched, new_images, new_tasks = status.refresh_statuses(t.tasks, t.images, t.annotations, named)
    out = fresh_output_dir(spark, "refresh_statuses")
    _write(new_images.drop("data"), out, "image_status")
    _write(new_tasks, out, "tasks")
    _write(touched, out, "touched")
    return spark.read.parquet(os.path.join(out, "touched"))


def id_assignment(spark: SparkSession, root: str) -> DataFrame:
    """The ids valid queued additions receive, in queue order."""
    t = load_tables(spark, root)
    return changes.id_assignment(read_table(spark, root, "annotation_edits"), t.annotations, t.images)


def run_label_edits(spark: SparkSession, root: str, out: str | None = None, chunk_rows: int = changes.CHUNK_ROWS):
    """Apply the queued label edits of a dataset; returns (output folder, result)."""
    out = out or fresh_output_dir(spark, "label_edits")
    t = load_tables(spark, root)
    result = changes.apply_label_edits(t.labels, t.annotations, read_table(spark, root, "label_edits"), chunk_rows)
    _write(result.labels, out, "box_labels")
    _write(result.rejects, out, "rejects")
    return out, result


def apply_label_edits(spark: SparkSession, root: str) -> DataFrame:
    """The label catalogue after applying the queued label edits."""
    out, _ = run_label_edits(spark, root)
    return spark.read.parquet(os.path.join(out, "box_labels"))


def label_edit_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The queued label edits that were rejected, with the reason."""
    out, _ = run_label_edits(spark, root)
    return spark.read.parquet(os.path.join(out, "rejects"))


def delete_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Remove the requested tasks and write the three shrunken tables."""
    out = fresh_output_dir(spark, "delete_tasks")
    result = changes.delete_tasks(load_tables(spark, root), read_table(spark, root, "task_removals"))
    _write(result.report, out, "report")
    _write(result.tables.tasks, out, "tasks")
    _write(result.tables.images, out, "images")
    _write(result.tables.annotations, out, "annotations")
    _write(result.rejects, out, "rejects")
    return spark.read.parquet(os.path.join(out, "report"))


# Reference SQL (DuckDB dialect) for the jobs above that SQL can state.
DELETE_TASKS_SQL = """
WITH r AS (SELECT DISTINCT task_id FROM task_removals),
im AS (SELECT task_id, count(*)::BIGINT AS n FROM images GROUP BY task_id),
an AS (SELECT i.task_id, count(*)::BIGINT AS n FROM annotations a JOIN images i ON a.image_id = i.id GROUP BY i.task_id)
SELECT r.task_id, t.id IS NOT NULL AS removed,
       CASE WHEN t.id IS NOT NULL THEN coalesce(im.n, 0) END::BIGINT AS images_removed,
       CASE WHEN t.id IS NOT NULL THEN coalesce(an.n, 0) END::BIGINT AS annotations_removed
FROM r LEFT JOIN tasks t ON t.id = r.task_id
LEFT JOIN im ON im.task_id = r.task_id LEFT JOIN an ON an.task_id = r.task_id
"""

ID_ASSIGNMENT_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM annotation_edits ORDER BY seq),
v AS (SELECT seq FROM d
      WHERE op = 'add' AND label_id IS NOT NULL AND bounding_box.x IS NOT NULL AND bounding_box.y IS NOT NULL
        AND bounding_box.width IS NOT NULL AND bounding_box.height IS NOT NULL
        AND image_id IN (SELECT id FROM images))
SELECT seq, ((SELECT coalesce(max(id), 0) FROM annotations) + row_number() OVER (ORDER BY seq))::BIGINT AS new_id
FROM v
"""

REFRESH_STATUSES_SQL = """
WITH touched AS (SELECT DISTINCT i.id, i.task_id FROM annotation_edits e JOIN images i ON i.id = e.image_id
                 WHERE e.op = 'add'),
ns AS (SELECT t.id, t.task_id,
              CASE WHEN EXISTS (SELECT 1 FROM annotations a WHERE a.image_id = t.id) THEN 'labeled'
                   ELSE 'unlabeled' END AS image_status FROM touched t),
merged AS (SELECT i.task_id, coalesce(ns.image_status, i.status) AS status
           FROM images i LEFT JOIN ns ON ns.id = i.id
           WHERE i.task_id IN (SELECT task_id FROM touched)),
ts AS (SELECT task_id, CASE WHEN count(*) FILTER (WHERE status = 'labeled') = count(*) THEN 'completed'
                            WHEN count(*) FILTER (WHERE status = 'labeled') > 0 THEN 'in_progress'
                            ELSE 'ready' END AS task_status
       FROM merged GROUP BY task_id)
SELECT ns.id AS image_id, ns.task_id, ns.image_status, ts.task_status
FROM ns JOIN ts ON ts.task_id = ns.task_id
"""

# The edit log replayed one edit per recursion step, carrying the list of present ids:
# an add takes one above the current largest id, a delete needs its target present.
EDIT_REPLAY_STEPS_SQL = """
WITH RECURSIVE
log AS (
  SELECT row_number() OVER (ORDER BY seq) AS step, *
  FROM (SELECT DISTINCT ON (seq) * FROM annotation_edits ORDER BY seq)),
checked AS (
  SELECT l.*,
         CASE WHEN op IS NULL OR op NOT IN ('add', 'delete') THEN 'invalid_request'
              WHEN op = 'add' AND (label_id IS NULL OR bounding_box IS NULL OR bounding_box.x IS NULL
                   OR bounding_box.y IS NULL OR bounding_box.width IS NULL OR bounding_box.height IS NULL)
                THEN 'invalid_request'
              WHEN op = 'delete' AND annotation_id IS NULL THEN 'invalid_request'
              WHEN op = 'add' AND NOT EXISTS (SELECT 1 FROM images i WHERE i.id = l.image_id) THEN 'unknown_image'
         END AS static_reason
  FROM log l),
r(step, present, new_id, reason) AS (
  SELECT 0::BIGINT, (SELECT coalesce(list(id), []) FROM annotations), NULL::BIGINT, NULL::VARCHAR
  UNION ALL
  SELECT c.step,
         CASE WHEN c.static_reason IS NOT NULL THEN r.present
              WHEN c.op = 'add' THEN list_append(r.present, coalesce(list_max(r.present), 0) + 1)
              WHEN list_contains(r.present, c.annotation_id) THEN list_filter(r.present, lambda x: x <> c.annotation_id)
              ELSE r.present END,
         CASE WHEN c.static_reason IS NULL AND c.op = 'add' THEN coalesce(list_max(r.present), 0) + 1 END,
         coalesce(c.static_reason,
                  CASE WHEN c.op = 'delete' AND NOT list_contains(r.present, c.annotation_id) THEN 'unknown_annotation' END)
  FROM r JOIN checked c ON c.step = r.step + 1)
"""

APPLY_ANNOTATION_EDITS_SQL = EDIT_REPLAY_STEPS_SQL + """,
final_ids AS (SELECT unnest(present) AS id FROM r WHERE step = (SELECT max(step) FROM r)),
assigned AS (
  SELECT r.new_id AS id, c.image_id, c.label_id, c.bounding_box,
         row_number() OVER (PARTITION BY r.new_id ORDER BY c.step DESC) AS latest
  FROM r JOIN checked c ON c.step = r.step WHERE r.new_id IS NOT NULL)
SELECT f.id,
       coalesce(a.image_id, o.image_id) AS image_id,
       coalesce(a.label_id, o.label_id) AS label_id,
       CASE WHEN a.id IS NOT NULL THEN a.bounding_box ELSE o.bounding_box END AS bounding_box
FROM final_ids f
LEFT JOIN assigned a ON a.id = f.id AND a.latest = 1
LEFT JOIN annotations o ON o.id = f.id AND a.id IS NULL
"""

ANNOTATION_EDIT_REJECTS_SQL = EDIT_REPLAY_STEPS_SQL + """
SELECT c.seq, c.op, r.reason FROM r JOIN checked c ON c.step = r.step WHERE r.reason IS NOT NULL
"""

# The label log replayed one edit per recursion step, carrying the present (id, name) pairs:
# names clash when equal after lower-casing, and labels in use cannot be deleted.
LABEL_REPLAY_STEPS_SQL = """
WITH RECURSIVE
log AS (
  SELECT row_number() OVER (ORDER BY seq) AS step, *
  FROM (SELECT DISTINCT ON (seq) * FROM label_edits ORDER BY seq)),
used AS (SELECT DISTINCT label_id AS id FROM annotations WHERE label_id IS NOT NULL),
checked AS (
  SELECT l.*,
         CASE WHEN op IS NULL OR op NOT IN ('add', 'delete') THEN 'invalid_request'
              WHEN op = 'add' AND name IS NULL THEN 'invalid_request'
              WHEN op = 'delete' AND label_id IS NULL THEN 'invalid_request' END AS static_reason,
         u.id IS NOT NULL AS in_use
  FROM log l LEFT JOIN used u ON u.id = l.label_id),
r(step, present, reason) AS (
  SELECT 0::BIGINT, (SELECT coalesce(list({'id': id, 'name': name} ORDER BY id), []) FROM box_labels), NULL::VARCHAR
  UNION ALL
  SELECT c.step,
         CASE WHEN c.static_reason IS NOT NULL THEN r.present
              WHEN c.op = 'add' AND len(list_filter(r.present, lambda e: lower(e.name) = lower(c.name))) > 0
                THEN r.present
              WHEN c.op = 'add'
                THEN list_append(r.present, {'id': coalesce(list_max(list_transform(r.present, lambda e: e.id)), 0) + 1,
                                             'name': c.name})
              WHEN NOT list_contains(list_transform(r.present, lambda e: e.id), c.label_id) OR c.in_use
                THEN r.present
              ELSE list_filter(r.present, lambda e: e.id <> c.label_id) END,
         coalesce(c.static_reason,
                  CASE WHEN c.op = 'add' AND len(list_filter(r.present, lambda e: lower(e.name) = lower(c.name))) > 0
                         THEN 'exists'
                       WHEN c.op = 'delete' AND NOT list_contains(list_transform(r.present, lambda e: e.id), c.label_id)
                         THEN 'unknown_label'
                       WHEN c.op = 'delete' AND c.in_use THEN 'in_use' END)
  FROM r JOIN checked c ON c.step = r.step + 1)
"""

APPLY_LABEL_EDITS_SQL = LABEL_REPLAY_STEPS_SQL + """
SELECT e.id, e.name FROM (SELECT unnest(present) AS e FROM r WHERE step = (SELECT max(step) FROM r))
"""

LABEL_EDIT_REJECTS_SQL = LABEL_REPLAY_STEPS_SQL + """
SELECT c.seq, c.op, r.reason FROM r JOIN checked c ON c.step = r.step WHERE r.reason IS NOT NULL
"""

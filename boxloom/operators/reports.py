"""Progress and label-distribution reports.

All reports read stored statuses, never pixels.  Counts are aggregated
before they are joined, so a hot task or label is combined map-side and
never sent whole through one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxloom.operators.ordering import global_rank, top_n
from boxloom.operators.status import LABELED
from boxloom.tables import Tables

# Lengths of the dashboard's recent-task and top-label lists.
RECENT_TASKS = 5
TOP_LABELS = 5


def newest_first_order():
    """created_at descending, ties by id descending."""
    return [F.col("created_at").desc(), F.col("id").desc()]


def tasks_newest_first(tasks: DataFrame) -> DataFrame:
    """(id, rank) with tasks ordered by created_at descending, ties by id descending."""
    return global_rank(tasks.select("id", "created_at"), newest_first_order()).select("id", "rank")


def labels_by_name(labels: DataFrame) -> DataFrame:
    """(id, name, rank) ordered by name in code-point order, ties by id."""
    return global_rank(labels.select("id", "name"), [F.col("name").asc(), F.col("id").asc()])


def table_totals(tables: Tables) -> DataFrame:
    """One row with the plain row counts of the four core tables."""
    spark = tables.tasks.sparkSession
    return spark.sql(
        """
        SELECT (SELECT count(*) FROM {tasks}) AS total_tasks,
               (SELECT count(*) FROM {images}) AS total_images,
               (SELECT count(*) FROM {labels}) AS total_labels,
               (SELECT count(*) FROM {annotations}) AS total_annotations
        """,
        tasks=tables.tasks.select("id"),
        images=tables.images.select("id"),
        labels=tables.labels.select("id"),
        annotations=tables.annotations.select("id"),
    )


def task_status_counts(tasks: DataFrame) -> DataFrame:
    """(status, task_count) for each stored status."""
    return tasks.groupBy("status").agg(F.count(F.lit(1)).alias("task_count"))


def image_status_counts(images: DataFrame) -> DataFrame:
    """(status, image_count) for each stored status."""
    return images.groupBy("status").agg(F.count(F.lit(1)).alias("image_count"))


def task_label_matrix(tasks: DataFrame, images: DataFrame, annotations: DataFrame, labels: DataFrame) -> DataFrame:
    """(task_id, label_id, label_name, annotation_count, image_count) for known labels on each task's images.

    Annotations are first counted per image and label, so a hot label or task
    is combined before the joins.
    """
    per_image = annotations.groupBy("image_id", "label_id").agg(F.count(F.lit(1)).alias("n"))
    placed = per_image.join(images.select(F.col("id").alias("image_id"), "task_id"), "image_id")
    counts = placed.groupBy("task_id", "label_id").agg(F.sum("n").alias("annotation_count"), F.count(F.lit(1)).alias("image_count"))
    named = counts.join(labels.select(F.col("id").alias("label_id"), F.col("name").alias("label_name")), "label_id")
    known = tasks.select(F.col("id").alias("task_id"))
    return named.join(known, "task_id", "left_semi").select("task_id", "label_id", "label_name", "annotation_count", "image_count")


def label_counts(annotations: DataFrame, labels: DataFrame) -> DataFrame:
    """(label_id, name, annotation_count) for known labels in use.

    Annotations on missing images count; unknown label ids drop out at the
    join, which comes after the aggregation.
    """
    counts = annotations.groupBy("label_id").agg(F.count(F.lit(1)).alias("annotation_count"))
    return counts.join(labels.select(F.col("id").alias("label_id"), "name"), "label_id").select(
        "label_id", "name", "annotation_count"
    )


def top_labels(annotations: DataFrame, labels: DataFrame, n: int = TOP_LABELS) -> DataFrame:
    """(rank, label_id, name, annotation_count): the n most used known labels."""
    ranked = top_n(
        label_counts(annotations, labels),
        [F.col("annotation_count").desc(), F.col("label_id").asc()],
        n,
    )
    return ranked.select("rank", "label_id", "name", "annotation_count")


def task_progress(tasks: DataFrame, images: DataFrame) -> DataFrame:
    """(task_id, total_images, labeled_images) for every task, from stored statuses."""
    per_task = images.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("total_images"),
        F.count_if(F.col("status") == LABELED).alias("labeled_images"),
    )
    return (
        tasks.select(F.col("id").alias("task_id"))
        .join(per_task, "task_id", "left")
        .select(
            "task_id",
            F.coalesce("total_images", F.lit(0)).cast("bigint").alias("total_images"),
            F.coalesce("labeled_images", F.lit(0)).cast("bigint").alias("labeled_images"),
        )
    )


def task_label_counts(images: DataFrame, annotations: DataFrame, labels: DataFrame) -> DataFrame:
    """(task_id, label_id, label_name, annotation_count) over existing images and known labels.

    Only the two key columns of the annotations meet the image ids, in one
    shuffle on image id; the count per (task, label) then combines map-side,
    so a hot task or label never reaches one reducer as raw rows.
    """
    with_task = annotations.select("image_id", "label_id").join(
        images.select(F.col("id").alias("image_id"), "task_id"), "image_id"
    )
    per_task = with_task.groupBy("task_id", "label_id").agg(F.count(F.lit(1)).alias("annotation_count"))
    return per_task.join(
        labels.select(F.col("id").alias("label_id"), F.col("name").alias("label_name")), "label_id"
    ).select("task_id", "label_id", "label_name", F.col("annotation_count").cast("bigint"))


def task_label_summary(tables: Tables) -> DataFrame:
    """Per task and known label: annotation count and rank within the task."""
    from pyspark.sql import Window

    counts = task_label_counts(tables.images, tables.annotations, tables.labels).join(
        tables.tasks.select(F.col("id").alias("task_id")), "task_id", "left_semi"
    )
    w = Window.partitionBy("task_id").orderBy(F.col("annotation_count").desc(), F.col("label_id").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("bigint"))


def _summaries(counts: DataFrame) -> DataFrame:
    """(task_id, annotation_summary) with entries by count descending, then label id."""
    grouped = counts.groupBy("task_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    (-F.col("annotation_count")).alias("k"),
                    F.col("label_id").alias("l"),
                    F.col("label_name").alias("n"),
                )
            )
        ).alias("_entries")
    )
    return grouped.select(
        "task_id",
        F.transform(
            "_entries",
            lambda e: F.struct(e["n"].alias("label_name"), (-e["k"]).cast("bigint").alias("count")),
        ).alias("annotation_summary"),
    )


def _overview_rows(tasks: DataFrame, tables: Tables) -> DataFrame:
    """Overview fields of ``tasks``.

    Images are cut to those tasks first; the annotations then meet only
    those images, so a handful of tasks never aggregates the whole table.
    """
    task_ids = tasks.select(F.col("id").alias("task_id"))
    images = tables.images.select("id", "task_id", "status").join(task_ids, "task_id", "left_semi")
    progress = task_progress(tasks, images)
    counts = task_label_counts(images, tables.annotations, tables.labels)
    summary = _summaries(counts)
    empty = F.array().cast("array<struct<label_name:string,count:bigint>>")
    return (
        tasks.select("id", "name", "status", "created_at")
        .join(progress.withColumnRenamed("task_id", "id"), "id", "left")
        .join(summary.withColumnRenamed("task_id", "id"), "id", "left")
        .select(
            "id",
            "name",
            "status",
            "created_at",
            "total_images",
            "labeled_images",
            F.coalesce("annotation_summary", empty).alias("annotation_summary"),
        )
    )


def overview_rows(tables: Tables) -> DataFrame:
    """Every task with image progress and per-label counts, in no order."""
    return _overview_rows(tables.tasks, tables)


def task_overview(tables: Tables) -> DataFrame:
    """Every task with image progress and per-label counts, ranked newest first.

    Only the task keys go through the ranking sort; the overview rows join
    the ranks by id.
    """
    rows = _overview_rows(tables.tasks, tables)
    ranked = rows.join(tasks_newest_first(tables.tasks), "id")
    return ranked.select(
        "rank", "id", "name", "status", "created_at", "total_images", "labeled_images", "annotation_summary"
    )


def recent_tasks(tables: Tables, n: int = RECENT_TASKS) -> DataFrame:
    """The n newest tasks with overview fields; the limit comes before the joins."""
    newest = top_n(tables.tasks.select("id", "name", "status", "created_at"), newest_first_order(), n)
    rows = _overview_rows(newest.drop("rank"), tables).join(newest.select("id", "rank"), "id")
    return rows.select(
        "rank", "id", "name", "status", "created_at", "total_images", "labeled_images", "annotation_summary"
    )


def dashboard_summary(tables: Tables) -> DataFrame:
    """The one-row dashboard: totals, status maps, top labels and recent tasks.

    Each table is aggregated once: the status histograms also give the task
    and image totals, and the per-label counts give the annotation total and
    the top labels.
    """
    spark: SparkSession = tables.tasks.sparkSession
    task_status = task_status_counts(tables.tasks)
    image_status = image_status_counts(tables.images)
    per_label = tables.annotations.groupBy("label_id").agg(F.count(F.lit(1)).alias("annotation_count"))
    known = per_label.join(tables.labels.select(F.col("id").alias("label_id"), "name"), "label_id")
    top = top_n(known, [F.col("annotation_count").desc(), F.col("label_id").asc()], TOP_LABELS)
    recent = recent_tasks(tables)
    return spark.sql(
        """
        SELECT (SELECT coalesce(sum(task_count), 0) FROM {task_status}) AS total_tasks,
               (SELECT coalesce(sum(image_count), 0) FROM {image_status}) AS total_images,
               (SELECT count(*) FROM {labels}) AS total_labels,
               (SELECT coalesce(sum(annotation_count), 0) FROM {per_label}) AS total_annotations,
               (SELECT map_from_entries(collect_list(struct(status, task_count)))
                  FROM {task_status} WHERE status IS NOT NULL) AS task_status_counts,
               (SELECT map_from_entries(collect_list(struct(status, image_count)))
                  FROM {image_status} WHERE status IS NOT NULL) AS image_status_counts,
               (SELECT coalesce(
                         transform(array_sort(collect_list(struct(rank, name, annotation_count))),
                                   e -> named_struct('name', e.name, 'count', e.annotation_count)),
                         array())
                  FROM {top}) AS top_labels,
               (SELECT coalesce(
                         transform(array_sort(collect_list(struct(rank, id, name, status, created_at,
                                                                  total_images, labeled_images,
                                                                  annotation_summary))),
                                   e -> named_struct('id', e.id, 'name', e.name, 'status', e.status,
                                                     'created_at', e.created_at,
                                                     'total_images', e.total_images,
                                                     'labeled_images', e.labeled_images,
                                                     'annotation_summary', e.annotation_summary)),
                         array())
                  FROM {recent}) AS recent_tasks
        """,
        task_status=task_status,
        image_status=image_status,
        labels=tables.labels.select("id"),
        per_label=per_label,
        top=top,
        recent=recent,
    ).select(
        F.col("total_tasks").cast("bigint"),
        F.col("total_images").cast("bigint"),
        F.col("total_labels").cast("bigint"),
        F.col("total_annotations").cast("bigint"),
        "task_status_counts",
        "image_status_counts",
        "top_labels",
        "recent_tasks",
    )


def task_label_set(images: DataFrame, annotations: DataFrame, labels: DataFrame) -> DataFrame:
    """(task_id, label_id, name): distinct known labels used on each task's images."""
    pairs = annotations.select("image_id", "label_id").distinct().join(
        images.select(F.col("id").alias("image_id"), "task_id"), "image_id"
    ).select("task_id", "label_id").distinct()
    return pairs.join(labels.select(F.col("id").alias("label_id"), "name"), "label_id").select(
        "task_id", "label_id", "name"
    )


def annotated_images(images: DataFrame, annotations: DataFrame) -> DataFrame:
    """(id, task_id, annotation_count) for images carrying at least one annotation."""
    counts = annotations.groupBy(F.col("image_id").alias("id")).agg(F.count(F.lit(1)).alias("annotation_count"))
    return images.select("id", "task_id").join(counts, "id").select("id", "task_id", "annotation_count")

"""Reports on tiny and empty tables."""

import datetime

from pyspark.sql import Row

from boxloom import schemas
from boxloom.operators import reports
from boxloom.tables import Tables


def _tables(spark, tasks=(), images=(), labels=(), annotations=()):
    return Tables(
        spark.createDataFrame(list(tasks), schemas.TASKS),
        spark.createDataFrame(list(images), schemas.IMAGES),
        spark.createDataFrame(list(labels), schemas.LABELS),
        spark.createDataFrame(list(annotations), schemas.ANNOTATIONS),
    )


def test_sample_state_with_no_images(spark):
    # One stored task, one label (id 3) and five boxes on images that are not stored.
    created = datetime.datetime(2025, 7, 9, 18, 58, 41, 859952)
    boxes = [(i, img, 3, Row(x=10.75, y=4.5, width=20.5, height=8.25)) for i, img in zip(range(1, 6), [1, 2, 50, 3, 4])]
    tables = _tables(spark, [(1, "sample.zip", "in_progress", created)], [], [(3, "Cat")], boxes)
    row = reports.dashboard_summary(tables).first()
    assert (row.total_tasks, row.total_images, row.total_labels, row.total_annotations) == (1, 0, 1, 5)
    assert row.task_status_counts == {"in_progress": 1}
    assert row.image_status_counts == {}
    assert [(t.name, t["count"]) for t in row.top_labels] == [("Cat", 5)]
    recent = row.recent_tasks[0]
    assert (recent.status, recent.total_images, recent.labeled_images, recent.annotation_summary) == (
        "in_progress", 0, 0, []
    )
    overview = reports.task_overview(tables).collect()
    assert len(overview) == 1 and overview[0].rank == 1 and overview[0].annotation_summary == []


def test_empty_tables(spark):
    tables = _tables(spark)
    row = reports.dashboard_summary(tables).first()
    assert (row.total_tasks, row.total_images, row.total_labels, row.total_annotations) == (0, 0, 0, 0)
    assert row.task_status_counts == {} and row.image_status_counts == {}
    assert row.top_labels == [] and row.recent_tasks == []
    assert reports.task_overview(tables).count() == 0
    assert reports.table_totals(tables).first().asDict() == {
        "total_tasks": 0, "total_images": 0, "total_labels": 0, "total_annotations": 0
    }
    assert reports.top_labels(tables.annotations, tables.labels).count() == 0

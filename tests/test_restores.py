"""Tasks come back from their exported files as they were."""

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from boxloom import schemas
from boxloom.operators import exports, task_restore
from boxloom.plans import reports, restores
from boxloom.sources.packaging import write_zip_archives
from boxloom.sources.workbooks import write_workbooks
from boxloom.tables import Tables, load_tables

# Label names made up for the test: texts that spreadsheets and XML like to change.
NAMES = ["NA", " lead", "", "1e3", "two\r\nlines\r", "_x0041_", "a<b>&\u0001", "σήμα"]


def _exported(spark, tables):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    books = write_workbooks(exports.workbook_rows(tables)[0], os.path.join(work, "books"), "Annotations", exports.FLAT_COLUMNS, order="annotation_id")
    archives = write_zip_archives(exports.yolo_dataset_files(tables)[0], os.path.join(work, "archives"))
    return books.select(F.concat(F.lit(f"{work}/books/"), "path").alias("path")), archives.select(F.col("location").alias("path")), work


def test_tasks_return_from_their_files(spark):
    # Image bytes made up for the test; exports copy them without decoding.
    images = [
        (10, 1, "a/b.png", b"first", "labeled", 64, 32),
        (11, 1, "same.png", b"one", "labeled", 64, 32),
        (12, 1, "same.png", b"two", "labeled", 64, 32),
        (13, 1, "empty.png", None, "labeled", 64, 32),
        (14, 1, "unknown.png", b"label unknown", "labeled", 64, 32),
        (20, 2, "a/b.png", b"other task", "labeled", 0, 10),
        (30, 3, "lost.png", b"no archive", "labeled", 5, 5),
    ]
    boxes = [(100 + i, 10, i + 1, (0.1 + i, 1 / 3, 1e-300, 5e20)) for i in range(len(NAMES))]
    boxes += [(200, 11, 1, None), (201, 12, 1, None), (202, 13, 1, None), (203, 14, 99, None), (2**53 + 1, 20, 1, (None, 2.0, float("inf"), -0.0)), (300, 30, 1, None)]
    tables = Tables(
        tasks=spark.createDataFrame([(1, "one.zip", "ready", None), (2, "two \"2\".zip", "ready", None), (3, "three.zip", "ready", None)], schemas.TASKS),
        images=spark.createDataFrame(images, schemas.IMAGES),
        labels=spark.createDataFrame([(i + 1, name) for i, name in enumerate(NAMES)], schemas.LABELS),
        annotations=spark.createDataFrame(boxes, schemas.ANNOTATIONS),
    )
    books, archives, work = _exported(spark, tables)
    with open(f"{work}/books/damaged.xlsx", "wb") as file:
        file.write(b"no workbook")
    books = books.unionByName(spark.createDataFrame([(f"{work}/books/damaged.xlsx",)], "path string"))
    now = datetime.datetime(2024, 5, 6, 7, 8, 9)
    out = restores.run_task_restore(spark, books, archives.where(~F.col("path").contains("task_3_")), now=now)

    got = load_tables(spark, out)
    rows = {r.id: r for r in task_restore.labelled_images(got).collect()}
    assert {i: (r.task_id, r.original_filename, bytes(r.data), r.width, r.height) for i, r in rows.items()} == {
        i: (task, name, data, width, height) for i, task, name, data, _, width, height in images if i in (10, 20)
    }
    assert [tuple(a) for a in rows[10].annotations] == [(i, NAMES[label - 1], *box) for i, _, label, box in boxes if i < 200]
    assert [tuple(a) for a in rows[20].annotations] == [(2**53 + 1, "NA", None, 2.0, float("inf"), -0.0)]
    assert sorted(r.name for r in got.labels.collect()) == sorted(NAMES)
    assert {tuple(r) for r in got.tasks.collect()} == {
        (1, "one.zip", "completed", now), (2, 'two "2".zip', "completed", now), (3, "three.zip", "ready", now)
    }
    rejects = {(r.task_id, r.image_id, r.reason) for r in spark.read.parquet(f"{out}/rejects.parquet").collect()}
    assert rejects == {(1, 11, "ambiguous_name"), (1, 12, "ambiguous_name"), (1, 13, "no_picture"), (3, 30, "no_picture"), (None, None, "bad_workbook")}
    # The new folder is a dataset like any other.
    assert {(r.task_id, r.labeled_images) for r in reports.task_progress(spark, out).collect()} == {(1, 1), (2, 1), (3, 0)}


def test_nothing_exported_gives_an_empty_dataset(spark):
    no_files = spark.createDataFrame([], "path string")
    got = load_tables(spark, restores.run_task_restore(spark, no_files, no_files))
    assert [t.count() for t in (got.tasks, got.images, got.labels, got.annotations)] == [0, 0, 0, 0]

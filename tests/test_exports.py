"""Exports read back with independent readers: YAML, ZIP and XLSX."""

import io
import os
import xml.etree.ElementTree as ET
import zipfile

import pytest
import yaml
from pyspark.sql import Row
from pyspark.sql import functions as F

from boxloom import schemas
from boxloom.operators import changes, exports
from boxloom.sources.packaging import write_zip_archives
from boxloom.sources.workbooks import write_workbooks
from boxloom.tables import Tables, load_tables
from tests.conftest import data_dir

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}


@pytest.fixture(scope="module")
def small(spark):
    tasks = spark.createDataFrame(
        [(1, "lane.zip.backup.zip", "ready", None), (2, "t, \"2\".ZIP", "ready", None), (3, "none.zip", "ready", None)],
        schemas.TASKS,
    )
    # Image bytes made up for the test; exports copy them without decoding.
    images = spark.createDataFrame(
        [
            (10, 1, "cam.3_shot.12.png", b"\x89PNG-not-really", "labeled", 64, 32),
            (11, 1, "cam.3_shot.12.png", b"other", "labeled", 64, 32),
            (12, 1, "nodata.png", None, "labeled", 64, 32),
            (20, 2, "x.png", b"x", "labeled", 0, 10),
        ],
        schemas.IMAGES,
    )
    # Label names chosen to be awkward in YAML and XML.
    labels = spark.createDataFrame(
        [(3, "yes"), (5, "NA"), (6, " lead, \"q\""), (7, "null"), (8, "σήμα\u0001")], schemas.LABELS
    )
    box = Row(x=10.75, y=4.5, width=20.5, height=8.25)
    annotations = spark.createDataFrame(
        [
            (100, 10, 7, box),
            (101, 10, 3, Row(x=-1.5, y=-0.5, width=4.0, height=4.0)),
            (102, 11, 99, box),
            (103, 12, 5, box),
            (104, 20, 8, box),
            (105, 10, 6, None),
            (106, 11, 6, Row(x=60.0, y=30.0, width=16.0, height=8.0)),
        ],
        schemas.ANNOTATIONS,
    )
    return Tables(tasks, images, labels, annotations)


def test_yolo_lines_and_files(small):
    lines = {r.annotation_id: r.line for r in exports.yolo_lines(small.images, small.annotations, small.labels).collect()}
    # Task 1 uses labels 3, 5, 6, 7: class numbers 0, 1, 2, 3.
    assert lines[100] == "3 0.328125 0.269531 0.320312 0.257812"
    assert lines[101] == "0 0.007812 0.046875 0.062500 0.125000"
    assert lines[106] == "2 1.062500 1.062500 0.250000 0.250000"
    assert 102 not in lines and 105 not in lines and 104 not in lines
    files = {r.image_id: r for r in exports.yolo_label_files(small.images, small.annotations, small.labels).collect()}
    assert files[10].path == "labels/cam.3_shot.12.txt"
    assert files[10].content == lines[100] + "\n" + lines[101]
    assert 12 not in files


def test_manifests_parse_back(small):
    manifests = {r.task_id: r.content for r in exports.yolo_manifests(small).collect()}
    assert set(manifests) == {1, 2}
    first = yaml.safe_load(manifests[1])
    assert list(first) == ["path", "train", "val", "names"]
    assert first["path"] == "../lane.backup"
    assert first["train"] == first["val"] == "images"
    assert first["names"] == {0: "yes", 1: "NA", 2: " lead, \"q\"", 3: "null"}
    second = yaml.safe_load(manifests[2])
    assert second["path"] == "../t, \"2\".ZIP" and second["names"] == {0: "σήμα\u0001"}


def test_names_with_control_characters_parse_back(small):
    """Made-up names holding characters that YAML forbids or folds."""
    names = ["next\x85line", "del\x7f", "quote\x92s", "line\u2028sep", "mark\ufeff", "back\\slash\\u0041"]
    spark = small.labels.sparkSession
    labels = spark.createDataFrame(list(zip((3, 5, 6, 7, 8, 9), names)), schemas.LABELS)
    manifests = {r.task_id: yaml.safe_load(r.content) for r in exports.yolo_manifests(small.replace(labels=labels)).collect()}
    assert list(manifests[1]["names"].values()) == names[:4] and manifests[2]["names"] == {0: names[4]}


def test_yolo_archives(spark, small, scratch_dir):
    files, summary, rejects = exports.yolo_dataset_files(small)
    folder = os.path.join(scratch_dir, "yolo")
    write_zip_archives(files, folder)
    got = {r.task_id: r for r in summary.collect()}
    assert (got[1].image_count, got[1].label_file_count) == (2, 2)
    with zipfile.ZipFile(os.path.join(folder, "task_1_yolo.zip")) as archive:
        names = archive.namelist()
        assert names[0] == "dataset.yaml"
        assert names.count("images/cam.3_shot.12.png") == 2
        assert names.count("labels/cam.3_shot.12.txt") == 2
        contents = sorted(archive.read(i) for i in archive.infolist() if i.filename.startswith("images/"))
        assert contents == sorted([b"\x89PNG-not-really", b"other"])
    assert {r.image_id for r in rejects.collect()} == {12}


def _sheet_rows(content):
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        book = ET.fromstring(archive.read("xl/workbook.xml"))
        sheet = ET.fromstring(archive.read("xl/worksheets/sheet1.xml"))
    names = [s.get("name") for s in book.iter("{%s}sheet" % NS["m"])]
    rows = []
    for row in sheet.iter("{%s}row" % NS["m"]):
        values = []
        for cell in row.findall("m:c", NS):
            if cell.get("t") == "inlineStr":
                values.append("".join(t.text or "" for t in cell.iter("{%s}t" % NS["m"])))
            else:
                v = cell.find("m:v", NS)
                values.append(float(v.text))
        rows.append(values)
    return names, rows


def test_workbooks_read_back(small, scratch_dir):
    rows, rejects = exports.workbook_rows(small)
    folder = os.path.join(scratch_dir, "workbooks")
    books = write_workbooks(rows, folder, "Annotations", exports.FLAT_COLUMNS, order="annotation_id")
    counts = {r.path: r.row_count for r in books.collect()}
    got = {n: open(os.path.join(folder, f"task_{n}_annotations.xlsx"), "rb").read() for n in (1, 2)}
    names, rows = _sheet_rows(got[1])
    assert names == ["Annotations"]
    assert rows[0] == exports.FLAT_COLUMNS
    assert [r[6] for r in rows[1:]] == [100.0, 101.0, 103.0, 105.0, 106.0]
    assert counts == {"task_1_annotations.xlsx": 5, "task_2_annotations.xlsx": 1}
    assert rows[1][8] == 10.75 and rows[1][1] == "lane.zip.backup.zip"
    assert rejects.count() == 0


def test_flat_export_on_dataset(spark):
    tables = load_tables(spark, data_dir("odd"))
    rows, rejects = exports.flat_annotations(tables)
    ranks = [r.rank for r in rows.orderBy("annotation_id").collect()]
    assert ranks == list(range(1, len(ranks) + 1))
    unknown = tables.annotations.join(tables.labels.select(F.col("id").alias("label_id")), "label_id", "left_anti")
    located = unknown.join(tables.images.select(F.col("id").alias("image_id"), "task_id"), "image_id").join(
        tables.tasks.select(F.col("id").alias("task_id")), "task_id"
    )
    assert rejects.count() == located.count()


def test_yolo_report_from_the_writer_equals_counts(spark, small, scratch_dir):
    files, summary, rejects = exports.yolo_dataset_files(small)
    manifest = write_zip_archives(files, os.path.join(scratch_dir, "yolo_report"))
    got_summary, got_rejects = exports.yolo_export_report(manifest)
    assert sorted(got_summary.collect()) == sorted(summary.collect())
    assert sorted(got_rejects.collect()) == sorted(rejects.collect())


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_manifests_on_dataset_parse_to_class_names(spark, dataset):
    tables = load_tables(spark, data_dir(dataset))
    classes = {}
    for r in exports.yolo_class_index(tables.images, tables.annotations, tables.labels).collect():
        classes.setdefault(r.task_id, {})[r.class_idx] = r.name
    roots = {r.task_id: r.root for r in exports.dataset_roots(tables.tasks).collect()}
    manifests = exports.yolo_manifests(tables).collect()
    assert manifests
    for r in manifests:
        parsed = yaml.safe_load(r.content)
        assert list(parsed) == ["path", "train", "val", "names"]
        assert parsed["path"] == roots[r.task_id]
        assert parsed["names"] == classes.get(r.task_id, {})


def _members(folder):
    """Sorted (name, content) pairs of the members of each file in a folder, all ZIP packages."""
    found = {}
    for name in os.listdir(folder):
        if name.endswith((".zip", ".xlsx")):
            with zipfile.ZipFile(os.path.join(folder, name)) as archive:
                found[name] = sorted((i.filename, archive.read(i)) for i in archive.infolist())
    return found


def test_a_task_without_known_labels_gets_an_empty_workbook(small, scratch_dir):
    rows, _ = exports.workbook_rows(small.replace(labels=small.labels.where("id = 8")))
    folder = os.path.join(scratch_dir, "no_labels")
    books = write_workbooks(rows, folder, "Annotations", exports.FLAT_COLUMNS, order="annotation_id")
    assert {r.path: r.row_count for r in books.collect()} == {"task_1_annotations.xlsx": 0, "task_2_annotations.xlsx": 1}
    _, cells = _sheet_rows(open(os.path.join(folder, "task_1_annotations.xlsx"), "rb").read())
    assert cells == [exports.FLAT_COLUMNS]


def test_the_yolo_export_scans_pixels_once(small, spark):
    tables = load_tables(spark, data_dir("sf0.001"))
    plan = exports.yolo_dataset_files(tables)[0]._jdf.queryExecution().executedPlan().toString()
    assert len([line for line in plan.split("\n") if "FileScan parquet" in line and "data#" in line]) == 1


def test_a_joint_dataset_holds_every_listed_file(spark, small, scratch_dir):
    dataset = exports.joint_yolo_dataset(small, images_per_archive=1)
    folder = os.path.join(scratch_dir, "joint")
    write_zip_archives(dataset.files, folder)
    members = [m for found in _members(folder).values() for m in found]
    found = dict(members)
    assert len(found) == len(members)
    assert yaml.safe_load(found.pop("dataset.yaml"))["names"] == {0: "yes", 1: "NA", 2: " lead, \"q\"", 3: "null", 4: "σήμα\u0001"}
    assert {n for n in found if n.startswith("images/")} == {"images/10.png", "images/11.png", "images/20.png"}
    assert found["images/10.png"] == b"\x89PNG-not-really"
    texts = {r.label_path: r.content for r in dataset.images.where("content is not null and image_id != 12").collect()}
    assert {n: c.decode() for n, c in found.items() if n.startswith("labels/")} == texts
    assert texts["labels/10.txt"].split("\n")[0].startswith("3 ")

"""Saved CSV tables read back equal, and bad cells become rejects."""

import os
import tempfile

from boxloom.plans import io
from boxloom.sources import csv_tables
from tests.conftest import data_dir


def test_round_trip_on_odd_tables(spark):
    originals = io.core_tables(spark, data_dir("odd"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    written = {r.table: r.rows_written for r in csv_tables.save_tables_csv(originals, folder).collect()}
    assert written == {name: originals[name].count() for name in csv_tables.CORE_TABLES}
    loaded, rejects = io.load_saved_tables(spark, folder)
    report = {r.table: (r.rows, r.mismatches) for r in csv_tables.mismatch_report(originals, loaded).collect()}
    assert all(m == 0 for _, m in report.values()), report
    assert rejects.count() == 0


def test_bad_cells_are_rejected(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up saved files with one broken cell each.
    with open(os.path.join(folder, "annotations.csv"), "w") as f:
        f.write("id,image_id,label_id,bounding_box\n")
        f.write("1,1,3,\"{'x': 10.75, 'y': 4.5, 'width': 20.5, 'height': 8.25}\"\n")
        f.write("2,1,3,\"{'x': 1, 'y': oops}\"\n")
        f.write("3,1,3,\n")
    with open(os.path.join(folder, "tasks.csv"), "w") as f:
        f.write("id,name,status,created_at\n1,NA,ready,2025-07-09 18:58:41.859952\n2,null,ready,not a time\n")
    tables, rejects = io.load_saved_tables(spark, folder)
    got = {(r.table, r.id, r.reason) for r in rejects.collect()}
    assert got == {("annotations", 2, "malformed_box"), ("tasks", 2, "bad_created_at")}
    boxes = {r.id: r.bounding_box for r in tables["annotations"].collect()}
    assert tuple(boxes[1]) == (10.75, 4.5, 20.5, 8.25) and boxes[2] is None and boxes[3] is None
    names = {r.id: r.name for r in tables["tasks"].collect()}
    assert names == {1: "NA", 2: "null"}
    # No saved label file: the default labels are seeded and written.
    assert sorted(tuple(r) for r in tables["box_labels"].collect()) == [(1, "Cat"), (2, "Dog")]
    assert os.path.exists(os.path.join(folder, "box_labels.csv"))
    assert tables["images"].count() == 0

"""Ordered change jobs equal a plain one-edit-at-a-time replay."""

import duckdb
import pandas as pd
import pytest
from pyspark.sql import Row

from boxloom import schemas
from boxloom.operators import changes
from boxloom.tables import Tables, load_tables, read_table
from tests import brute
from tests.conftest import data_dir


def _pdf(root, table):
    return duckdb.sql(f"SELECT * FROM read_parquet('{root}/{table}.parquet')").df()


def _box(b):
    b = brute._none(b)
    if b is None:
        return None
    return tuple(brute._none(b[k]) for k in ("x", "y", "width", "height"))


@pytest.mark.parametrize("dataset,batch_size", [("odd", 1_000_000), ("odd", 37), ("sf0.01", 1_000_000), ("sf0.01", 100)])
def test_annotation_edits_match_sequential_replay(spark, dataset, batch_size):
    root = data_dir(dataset)
    tables = load_tables(spark, root)
    result = changes.apply_annotation_edits(tables, read_table(spark, root, "annotation_edits"), batch_size)
    got = {r.id: (r.image_id, r.label_id, _box(r.bounding_box)) for r in result.annotations.collect()}
    images = set(_pdf(root, "images")["id"].astype(int))
    rows, rejects = brute.replay_annotation_edits(_pdf(root, "annotation_edits"), _pdf(root, "annotations"), images)
    want = {k: (v[0], v[1], _box(v[2])) for k, v in rows.items()}
    assert got == want
    got_rejects = {r.seq: (r.op, r.reason) for r in result.rejects.collect()}
    assert got_rejects == rejects


def test_annotation_edits_refresh_statuses(spark):
    root = data_dir("odd")
    tables = load_tables(spark, root)
    result = changes.apply_annotation_edits(tables, read_table(spark, root, "annotation_edits"))
    final = {r.id: r.image_id for r in result.annotations.collect()}
    annotated = set(final.values())
    for r in result.touched.collect():
        assert r.image_status == ("labeled" if r.image_id in annotated else "unlabeled")
    stored = {r.id: r.status for r in tables.images.collect()}
    new = {r.id: r.status for r in result.images.collect()}
    touched = {r.image_id for r in result.touched.collect()}
    for i, s in new.items():
        if i not in touched:
            assert s == stored[i]


def test_id_reuse_after_deleting_top(spark):
    ann = spark.createDataFrame(
        [(1, 1, 1, (0.0, 0.0, 1.0, 1.0)), (2, 1, 1, (0.0, 0.0, 1.0, 1.0)), (3, 1, 1, (0.0, 0.0, 1.0, 1.0))],
        schemas.ANNOTATIONS,
    )
    images = spark.createDataFrame([(1, 1, "a.png", None, "labeled", 4, 4)], schemas.IMAGES)
    tasks = spark.createDataFrame([], schemas.TASKS)
    labels = spark.createDataFrame([], schemas.LABELS)
    box = Row(x=1.0, y=1.0, width=2.0, height=2.0)
    edits = spark.createDataFrame(
        [
            (1, "delete", 3, None, None, None, None),
            (2, "add", None, 1, 5, box, None),
            (3, "delete", 3, None, None, None, None),
            (4, "delete", 2, None, None, None, None),
            (5, "add", None, 1, 6, box, None),
            (6, "delete", 9, None, None, None, None),
        ],
        schemas.ANNOTATION_EDITS,
    )
    for batch in (1, 2, 10):
        result = changes.apply_annotation_edits(
            Tables(tasks, images, labels, ann), edits, batch
        )
        got = sorted((r.id, r.label_id) for r in result.annotations.collect())
        assert got == [(1, 1), (2, 6)]
        assert {r.seq: r.reason for r in result.rejects.collect()} == {6: "unknown_annotation"}


def test_edits_with_seqs_and_ids_above_53_bits(spark):
    """Nanosecond seqs one apart, and ids that floating point would confuse."""
    first, now = 2**60 + 1, 1_735_689_600_000_000_001
    box = Row(x=1.0, y=1.0, width=2.0, height=2.0)
    tables = Tables(
        spark.createDataFrame([], schemas.TASKS),
        spark.createDataFrame([(1, 1, "a.png", None, "labeled", 4, 4)], schemas.IMAGES),
        spark.createDataFrame([], schemas.LABELS),
        spark.createDataFrame([(first, 1, 1, box), (first + 1, 1, 2, box)], schemas.ANNOTATIONS),
    )
    edits = [
        (now, "add", None, 1, 5, box, None),
        (now + 1, "delete", first, None, None, None, None),
        (now + 2, "add", None, 1, 6, box, None),
    ]
    result = changes.apply_annotation_edits(tables, spark.createDataFrame(edits, schemas.ANNOTATION_EDITS))
    assert {r.id: r.label_id for r in result.annotations.collect()} == {first + 1: 2, first + 2: 5, first + 3: 6}
    assert result.rejects.count() == 0


@pytest.mark.parametrize("batch_size", [1_000_000, 1, 2])
def test_label_edits_match_sequential_replay(spark, batch_size):
    labels = spark.createDataFrame([(1, "Cat"), (3, "truck"), (4, "İşaret")], schemas.LABELS)
    ann = spark.createDataFrame([(1, 1, 3, None), (2, 1, 6, None)], schemas.ANNOTATIONS)
    edits_rows = [
        (1, "add", "cat", None, None),
        (2, "add", "Cat ", None, None),
        (3, "add", "Bird", None, None),
        (4, "add", "BIRD", None, None),
        (5, "delete", None, 3, None),
        (6, "delete", None, 99, None),
        (7, "delete", None, 6, None),
        (8, "delete", None, 6, None),
        (9, "add", None, None, None),
        (10, "add", "", None, None),
        (11, "rename", "x", None, None),
        (12, "add", "i̇şaret", None, None),
        (12, "add", "i̇şaret", None, None),
        (13, "delete", None, None, None),
    ]
    edits = spark.createDataFrame(edits_rows, schemas.LABEL_EDITS)
    result = changes.apply_label_edits(labels, ann, edits, batch_size)
    got = {r.id: r.name for r in result.labels.collect()}
    used = {3, 6}
    want, want_rejects = brute.replay_label_edits(
        pd.DataFrame(edits_rows, columns=["seq", "op", "name", "label_id", "submitted_at"]),
        labels.toPandas(),
        used,
    )
    assert got == want
    assert {r.seq: (r.op, r.reason) for r in result.rejects.collect()} == want_rejects


def test_label_edits_on_dataset(spark):
    root = data_dir("sf0.1")
    tables = load_tables(spark, root)
    result = changes.apply_label_edits(tables.labels, tables.annotations, read_table(spark, root, "label_edits"))
    used = set(_pdf(root, "annotations")["label_id"].dropna().astype(int))
    want, want_rejects = brute.replay_label_edits(_pdf(root, "label_edits"), _pdf(root, "box_labels"), used)
    assert {r.id: r.name for r in result.labels.collect()} == want
    assert {r.seq: (r.op, r.reason) for r in result.rejects.collect()} == want_rejects

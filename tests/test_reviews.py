"""Reviews and merges of boxes, labels and pictures on small rows built here."""

import os
import random
import struct
import zlib

import numpy as np
import pytest

from boxloom import schemas
from boxloom.operators import box_review, image_review, label_merge
from boxloom.sources.pictures import is_whole
from boxloom.sources.pixels import UndecodableImage, decode_image, encode_png
from boxloom.streaming import label_edits
from boxloom.tables import Tables

IMPORTED = "id bigint, task_id bigint, original_filename string, data binary, width int, height int"


def _images(spark, rows):
    return spark.createDataFrame(rows, schemas.IMAGES)


def _annotations(spark, rows):
    return spark.createDataFrame(rows, schemas.ANNOTATIONS)


def _iou(a, b):
    across = max(min(a[0] + a[2], b[0] + b[2]) - max(a[0], b[0]), 0)
    down = max(min(a[1] + a[3], b[1] + b[3]) - max(a[1], b[1]), 0)
    return across * down / (a[2] * a[3] + b[2] * b[3] - across * down)


@pytest.mark.parametrize("min_iou", [0.5, 0.2, 0.9])
def test_overlaps_equal_comparing_all_pairs(spark, min_iou):
    rng = random.Random(7)
    sides = [1.0, 2.0, 4.0, 8.0, 3.7, 0.3, 64.0]
    boxes = [(rng.randint(-20, 20) / 2, rng.randint(-20, 20) / 2, rng.choice(sides), rng.choice(sides)) for _ in range(220)]
    boxes += [(1e15, 0.0, 8.0, 8.0), (1e15, 0.0, 8.0, 4.0), (0.0, 0.0, 1e18, 1e18), (5.0, 5.0, 1e18, 1e18)]
    rows = [(i, 1, i % 3, box) for i, box in enumerate(boxes)]
    odd = [(900, 1, 7, None), (901, 1, 7, (0.0, 0.0, float("nan"), 1.0)), (902, 1, 7, (0.0, 0.0, -4.0, 4.0)), (903, 2, 7, boxes[0])]
    found = box_review.overlapping_box_conflicts(_images(spark, [(1, 1, "a.png", None, "labeled", 9, 9)]), _annotations(spark, rows + odd), min_iou)
    expected = {
        (i, j) for i, a in enumerate(boxes) for j, b in enumerate(boxes) if i < j and i % 3 != j % 3 and _iou(a, b) >= min_iou
    }
    pairs = [(r.id_a, r.id_b) for r in found.collect()]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == expected


def test_box_sizes_skip_what_lies_outside(spark):
    images = _images(spark, [(1, 1, "a.png", None, "labeled", 10, 20)])
    labels = spark.createDataFrame([(5, "car")], schemas.LABELS)
    boxes = [(-3.5, 0.0, 8.0, 5.0), (2.0, 2.0, 1e300, 1e300), (11.0, 0.0, 5.0, 5.0), (0.0, 0.0, float("inf"), 1.0), None]
    rows = box_review.box_size_distribution(images, _annotations(spark, [(i, 1, 5, b) for i, b in enumerate(boxes)]), labels).collect()
    got = {r.measure: (r.box_count, r.p05, r.p50, r.p75, r.p95) for r in rows}
    assert got == {"width": (2, 4, 4, 8, 8), "height": (2, 5, 5, 18, 18), "area": (2, 20, 20, 144, 144)}


def test_merging_labels_twice_changes_nothing_more(spark):
    labels = spark.createDataFrame([(1, "Truck"), (2, " truck　"), (3, "TRUCK"), (4, "car")], schemas.LABELS)
    annotations = _annotations(spark, [(i, 1, label, None) for i, label in enumerate([1, 2, 3, 4, 99])])
    merged = label_merge.merge_label_variants(labels, annotations)
    assert sorted(map(tuple, merged.changes.collect())) == [(1, 2, 1), (2, 3, 1)]
    assert sorted(r.label_id for r in merged.annotations.collect()) == [1, 1, 1, 4, 99]
    assert label_merge.merge_label_variants(merged.labels, merged.annotations).changes.count() == 0


def _bmp(pixels):
    height, width, _ = pixels.shape
    rows = b"".join(row[:, ::-1].tobytes().ljust((width * 3 + 3) // 4 * 4, b"\0") for row in pixels[::-1])
    return b"BM" + struct.pack("<IHHIIiiHHIIiiII", 54 + len(rows), 0, 0, 54, 40, width, height, 1, 24, 0, len(rows), 0, 0, 0, 0) + rows


def test_pictures_are_compared_by_pixels(spark):
    pixels = np.arange(5 * 4 * 3, dtype=np.uint8).reshape(5, 4, 3)
    png, other = encode_png(pixels), encode_png(pixels + 1)
    images = _images(spark, [(3, 1, "a.png", png, "labeled", 4, 5), (4, 1, "b.png", other, "labeled", 4, 5), (5, 1, "c.png", None, "labeled", 1, 1)])
    imported = spark.createDataFrame(
        [(1, 9, "x/y.BMP", _bmp(pixels), 5, 4), (2, 9, "z.png", png[:-6], 4, 5), (3, 9, "n.gif", png, None, 5), (4, 9, "e.png", b"", 1, 1)], IMPORTED
    )
    seen = image_review.describe_pictures(images, imported)
    assert sorted(map(tuple, image_review.duplicate_image_finder(seen).collect())) == [
        ("imported_images", 1, "images", 3), ("imported_images", 3, "images", 3)
    ]
    assert sorted(map(tuple, image_review.image_size_audit(seen).collect())) == [
        ("imported_images", 1, 5, 4, 4, 5), ("imported_images", 3, None, 5, 4, 5)
    ]
    merged = image_review.merge_imported_images(imported, images)
    (row,) = merged.images.collect()
    assert (row.id, row.task_id, row.original_filename, row.width, row.height) == (6, 9, "x_y.png", 4, 5)
    assert np.array_equal(decode_image(row.data)[0], pixels)
    assert sorted((r.id, r.reason) for r in merged.rejects.collect()) == [(2, "undecodable"), (3, "unsupported"), (4, "undecodable")]


def test_cut_pictures_do_not_decode():
    png = encode_png(np.zeros((3, 3, 3), np.uint8))
    for length in range(len(png)):
        with pytest.raises(UndecodableImage):
            decode_image(png[:length])
    damaged = bytearray(png)
    damaged[png.index(b"IDAT") + 6] ^= 1
    with pytest.raises((UndecodableImage, zlib.error)):
        decode_image(bytes(damaged))
    # The bytes stand for a JPEG whose preview picture, held in its header, is whole.
    assert is_whole(b"\xff\xd8 \xff\xda preview \xff\xd9 \xff\xda pixels \xff\xd9")
    assert not is_whole(b"\xff\xd8 \xff\xda preview \xff\xd9 \xff\xda pix")


def test_late_and_repeated_label_edits(spark, scratch_dir):
    base = Tables(None, None, spark.createDataFrame([(1, "car")], schemas.LABELS), _annotations(spark, []))
    state = os.path.join(scratch_dir, "label_state")

    def batch(number, rows):
        columns = ["seq", "op", "name", "label_id"]
        full = [tuple(dict(zip(columns, row)).get(field) for field in schemas.LABEL_EDITS.fieldNames()) for row in rows]
        label_edits.process_label_batch(spark, base, spark.createDataFrame(full, schemas.LABEL_EDITS), number, state)

    add, late = (5, "add", "Bus", None), (2, "add", "bus", None)
    batch(0, [add])
    batch(0, [add])
    batch(1, [add, late])
    current = label_edits.LabelState(spark, base, state)
    assert sorted(map(tuple, current.labels.collect())) == [(1, "car"), (2, "bus")]
    assert [r.seq for r in current.rejects.collect()] == [5]

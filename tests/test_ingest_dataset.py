"""Ingest of small made-up archives whose members and outcomes are listed by hand."""

import datetime
import io
import zipfile

import numpy as np
import pytest

from boxloom import schemas
from boxloom.operators import ingest
from boxloom.plans.ingest import run_ingest
from boxloom.sources.packaging import filesystem_for
from boxloom.sources.pixels import decode_image, encode_png
from boxloom.tables import load_tables, read_table
from tests.conftest import data_dir

PIXELS = np.zeros((6, 9, 3), np.uint8)
PIXELS[:, :4] = (200, 30, 10)
PIXELS[:, 4:] = (20, 60, 220)


def saved_as(spark, kind):
    """PIXELS in another picture format, written by Java's own encoders."""
    jvm = spark._jvm
    height, width, _ = PIXELS.shape
    image = jvm.java.awt.image.BufferedImage(width, height, 1)
    for y in range(height):
        for x in range(width):
            r, g, b = map(int, PIXELS[y, x])
            image.setRGB(x, y, r << 16 | g << 8 | b)
    out = jvm.java.io.ByteArrayOutputStream()
    assert jvm.javax.imageio.ImageIO.write(image, kind, out)
    return bytes(out.toByteArray())


@pytest.fixture(scope="module")
def members(spark):
    """(name, bytes, outcome, stored name, whether an image results)."""
    png = encode_png(PIXELS)
    return [
        ("photo.jpg", saved_as(spark, "jpg"), "candidate", "photo.png", True),
        ("a/b.scan.TIFF", saved_as(spark, "tiff"), "candidate", "a_b.scan.png", True),
        ("gif-inside.png", saved_as(spark, "gif"), "candidate", "gif-inside.png", True),
        ("flat.bmp", saved_as(spark, "bmp"), "candidate", "flat.png", True),
        ("png-inside.jpeg", png, "candidate", "png-inside.png", True),
        ("copy.jpg", saved_as(spark, "jpg"), "candidate", "copy.png", True),
        ("cut.jpg", saved_as(spark, "jpg")[:40], "candidate", "cut.png", False),
        ("text.png", b"not a picture", "candidate", "text.png", False),
        ("empty.png", b"", "candidate", "empty.png", False),
        ("__MACOSX/photo.jpg", png, "junk", None, False),
        ("folder/", b"", "junk", None, False),
        ("folder/.hidden.png", png, "junk", None, False),
        ("notes.pdf", b"%PDF", "pdf_unsupported", "notes.png", False),
        ("moving.gif", saved_as(spark, "gif"), "unsupported", None, False),
    ]


def test_every_picture_format_becomes_an_image(spark, members):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        for name, data, *_ in members:
            archive.writestr(name, data)
    at = datetime.datetime(2025, 1, 1)
    rows = [("in/a.zip", "a.zip", at, len(packed.getvalue()), packed.getvalue()), ("in/bad.zip", "bad.zip", at, 3, b"bad")]
    archives = spark.createDataFrame(rows, schemas.TABLE_SCHEMAS["archives"])
    screened = ingest.screen_entries(ingest.archive_entries(archives).drop("content")).where("error IS NULL")
    assert [(r.entry_name, r.outcome, r.flattened_name) for r in screened.orderBy("entry_index").collect()] == [(m[0], m[2], m[3]) for m in members]

    tables = load_tables(spark, data_dir("sf0.001"))
    result = ingest.ingest_archives(archives, tables.tasks.limit(0), tables.images.limit(0))
    images = result.images.orderBy("image_id").collect()
    assert [(r.image_id, r.original_filename) for r in images] == list(enumerate((m[3] for m in members if m[4]), 1))
    for r in images:
        pixels, _ = decode_image(r.data)
        off = 60 if r.original_filename in ("photo.png", "copy.png") else 0  # lossy, more so where colours meet
        assert pixels.shape == PIXELS.shape and np.abs(pixels.astype(int) - PIXELS).max() <= off
    reasons = {r.entry_name: r.reason for r in result.rejects.collect()}
    assert {n for n, reason in reasons.items() if reason == "undecodable"} == {"cut.jpg", "text.png", "empty.png"}
    assert {r.name: r.status for r in result.registered.collect()} == {"a.zip": "ready", "bad.zip": "failed"}


def test_new_rows_have_the_shape_of_the_stored_tables(spark):
    root = data_dir("sf0.001")
    out, tables = run_ingest(spark, root), load_tables(spark, root)
    for name, stored in (("images", tables.images), ("tasks", tables.tasks)):
        fresh = read_table(spark, out, name)
        assert fresh.schema == stored.schema and fresh.count() > 0
        assert fresh.join(stored, "id").count() == 0


def test_object_store_paths_are_understood(monkeypatch):
    seen = []
    monkeypatch.setattr("boxloom.sources.packaging.pafs.FileSystem", type("Stub", (), {"from_uri": staticmethod(lambda uri: seen.append(uri))}))
    filesystem_for("s3a://bucket/folder")
    assert seen == ["s3://bucket/folder"]
    assert filesystem_for("/some/folder")[1] == "/some/folder"

"""Region jobs on a small image table built by the test."""

import os
import zipfile

import numpy as np
import pytest
from pyspark.sql import Row

from boxloom import schemas
from boxloom.operators import regions
from boxloom.sources.pixels import decode_image, encode_png
from boxloom.tables import Tables


def _pixels(image_id, w, h):
    """Made-up test pixels from a formula: R, G, B (and A for every fourth id)."""
    px = np.arange(w)[None, :].repeat(h, 0)
    py = np.arange(h)[:, None].repeat(w, 1)
    chans = [(image_id + 3 * px) % 256, (7 * image_id + 5 * py) % 256, (px + py) % 256]
    if image_id % 4 == 0:
        chans.append(128 + px % 128)
    return np.stack(chans, axis=2).astype(np.uint8)


BOXES = {
    1: (10.75, 4.5, 20.5, 8.25),
    2: (-1.5, -0.5, 4.0, 4.0),
    3: (60.0, 30.0, 16.0, 8.0),
    4: (5.25, 5.0, 0.5, 4.0),
    5: (20.0, 10.0, -8.0, 4.0),
}


@pytest.fixture(scope="module")
def world(spark):
    tasks = spark.createDataFrame([(1, "t.zip", "ready", None), (2, "u.zip", "ready", None)], schemas.TASKS)
    images = spark.createDataFrame(
        [
            (10, 1, "cam.1_a.png", encode_png(_pixels(10, 64, 32)), "labeled", 64, 32),
            (12, 1, "b.png", encode_png(_pixels(12, 64, 32)), "labeled", 64, 32),
            # Deliberately truncated bytes, made up for the test.
            (13, 1, "broken.png", b"\x89PNG\r\n\x1a\nxx", "labeled", 64, 32),
            (20, 2, "c.png", encode_png(_pixels(20, 40, 30)), "labeled", 40, 30),
        ],
        schemas.IMAGES,
    )
    labels = spark.createDataFrame([(1, "a"), (2, "b")], schemas.LABELS)
    ann = [(i, 10, 1, Row(x=b[0], y=b[1], width=b[2], height=b[3])) for i, b in BOXES.items()]
    ann += [
        (6, 12, 1, Row(x=2.0, y=3.0, width=10.0, height=6.0)),
        (7, 12, 1, Row(x=6.0, y=5.0, width=10.0, height=6.0)),
        (8, 12, 2, Row(x=50.0, y=20.0, width=30.0, height=30.0)),
        (9, 13, 1, Row(x=1.0, y=1.0, width=3.0, height=3.0)),
        (11, 20, 1, Row(x=30.0, y=-4.0, width=20.0, height=12.0)),
        (14, 20, 2, Row(x=1.0, y=1.0, width=None, height=2.0)),
    ]
    annotations = spark.createDataFrame(ann, schemas.ANNOTATIONS)
    requests = spark.createDataFrame(
        [
            (1, 1, "crop", [1, 1, 99], 15, None),
            (2, 1, "blacken", [1], 15, None),
            (3, 1, "blur", [1], 3, None),
            (4, 2, "blur", [1], 2, None),
            (5, 2, "blacken", [2], 15, None),
            (6, 1, "Blur", [1], 15, None),
            (7, 1, "blur", [1], None, None),
            (8, 1, "crop", [], 15, None),
            (9, 77, "crop", [1], 15, None),
            (10, 2, "crop", [5], 15, None),
        ],
        schemas.REGION_REQUESTS,
    )
    return Tables(tasks, images, labels, annotations), requests


def test_validation(world):
    tables, requests = world
    got = {r.request_id: r for r in regions.region_request_validation(requests, tables.images, tables.annotations).collect()}
    assert got[8].outcome == "no_labels"
    assert got[9].outcome == "no_images"
    assert got[10].outcome == "no_annotations"
    assert got[1].outcome == "ok" and got[1].selected_annotations == 8 and got[1].selected_images == 3
    assert got[6].action_known is False and got[6].outcome == "ok"
    assert got[7].radius is None and got[3].radius == 3


def test_crops(world):
    tables, requests = world
    crops = {(r.request_id, r.annotation_id): r for r in regions.crop_regions(tables, requests).collect()}
    assert set(k[0] for k in crops) == {1}
    src = _pixels(10, 64, 32)
    first = crops[(1, 1)]
    assert (first.width, first.height, first.member_name) == (21, 8, "cam.1_a_crop_1.png")
    px, _ = decode_image(first.content)
    assert (px == src[4:12, 10:31]).all()
    second, _ = decode_image(crops[(1, 2)].content)
    # Box 2 gives left -1, top 0 (trunc(-0.5) is 0), right 2, bottom 3.
    assert second.shape == (3, 3, 3) and (second[:, 0] == 0).all() and (second[:, 1:] == src[0:3, 0:2]).all()
    third, _ = decode_image(crops[(1, 3)].content)
    assert third.shape == (8, 16, 3) and (third[2:, 4:] == 0).all() and (third[:2, :4] == src[30:32, 60:64]).all()
    assert crops[(1, 4)].ok is False and crops[(1, 5)].ok is False
    assert crops[(1, 9)].ok is False


def test_blacken(world):
    tables, requests = world
    out = {(r.request_id, r.image_id): r for r in regions.blacken_regions(tables, requests).collect()}
    # Image 10 has an inverted box among its selected boxes: the whole image fails.
    assert out[(2, 10)].ok is False and out[(2, 10)].content is None
    row = out[(2, 12)]
    assert row.ok and row.member_name == "b.png"
    px, rgba = decode_image(row.content)
    assert rgba and px.shape == (32, 64, 4)
    mask = np.zeros((32, 64), bool)
    mask[3:9, 2:12] = True
    mask[5:11, 6:16] = True
    assert row.blackened_pixels == mask.sum()
    src = _pixels(12, 64, 32)
    assert (px[mask] == (0, 0, 0, 255)).all()
    assert (px[~mask][:, :4] == src[~mask][:, :4]).all()
    assert out[(5, 20)].ok is False


def _reference_blur(region, sigma):
    """Direct per-pixel Gaussian with edges extended, written independently of the library."""
    h, w, c = region.shape
    reach = int(np.ceil(4 * sigma))
    taps = np.arange(-reach, reach + 1)
    weights = np.exp(-0.5 * (taps / sigma) ** 2)
    weights /= weights.sum()
    data = region.astype(float)
    tmp = np.zeros_like(data)
    for x in range(w):
        idx = np.clip(x + taps, 0, w - 1)
        tmp[:, x] = (data[:, idx] * weights[None, :, None]).sum(axis=1)
    out = np.zeros_like(data)
    for y in range(h):
        idx = np.clip(y + taps, 0, h - 1)
        out[y] = (tmp[idx] * weights[:, None, None]).sum(axis=0)
    return np.clip(np.rint(out), 0, 255)


def test_blur_matches_direct_convolution(world):
    tables, requests = world
    out = {(r.request_id, r.image_id): r for r in regions.blur_regions(tables, requests).collect()}
    assert (7, 12) not in out or out[(7, 12)].ok is False
    assert out[(3, 10)].ok is False
    row = out[(4, 20)]
    assert row.ok
    src = _pixels(20, 40, 30)
    assert src.shape[2] == 4
    # Box 11: left 30, top -4, right 50, bottom 8 on a 40 x 30 frame.
    window = np.zeros((12, 20, 4), np.uint8)
    window[4:12, 0:10] = src[0:8, 30:40]
    expected = src.copy().astype(float)
    expected[0:8, 30:40] = _reference_blur(window, 2.0)[4:12, 0:10]
    got, _ = decode_image(row.content)
    assert np.abs(got.astype(int) - expected.astype(int)).max() <= 8
    outside = np.ones((30, 40), bool)
    outside[0:8, 30:40] = False
    assert (got[outside] == src[outside]).all()
    assert row.blurred_pixels == 80
    blurred = {k for k, v in out.items() if v.ok}
    assert (3, 12) in blurred


def test_process_region_requests_writes_archives(spark, world, scratch_dir):
    from pyspark.sql import functions as F

    from boxloom.sources.packaging import write_zip_archives

    tables, requests = world
    checked, files, failures = regions.region_files(tables, requests)
    folder = os.path.join(scratch_dir, "regions")
    manifest = {r.archive_path: r.member_count for r in write_zip_archives(files, folder).collect()}
    assert manifest["1/task_1_crop.zip"] == 5
    assert manifest["6/task_1_Blur.zip"] == 0
    assert manifest["7/task_1_blur.zip"] == 0
    with zipfile.ZipFile(os.path.join(folder, "1", "task_1_crop.zip")) as archive:
        names = archive.namelist()
        assert "cam.1_a_crop_1.png" in names
        assert all(i.compress_type == zipfile.ZIP_DEFLATED for i in archive.infolist())
    assert failures.where(F.col("request_id") == 1).count() == 3
    from_writer = regions.region_failures(write_zip_archives(files, os.path.join(scratch_dir, "regions_again")))
    assert sorted(from_writer.collect()) == sorted(failures.collect())


def test_requests_share_a_scan_and_keep_apart(world, monkeypatch):
    tables, _ = world
    spark = tables.images.sparkSession
    # Blackening must not show in what later requests make of the same image.
    actions = ["blacken", "crop", "blur", "crop"] * 5
    requests = spark.createDataFrame([(i, 1, a, [2], 3, None) for i, a in enumerate(actions)], schemas.REGION_REQUESTS)
    together = regions.edit_images(tables, requests)
    plan = together._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1
    results = {(r.request_id, r.member_name, bytes(r.content)) for r in together.collect()}
    assert len(results) == len(actions)
    assert len({(actions[i], name, content) for i, name, content in results}) == 3
    crop = next(content for i, name, content in results if i == 1)
    pixels, _ = decode_image(crop)
    assert (pixels[:12, :14] == _pixels(12, 64, 32)[20:32, 50:64]).all()
    # Fewer requests per decoded image, or batches cut earlier, change nothing.
    monkeypatch.setattr(regions, "REQUESTS_PER_DECODE", 2)
    assert {(r.request_id, r.member_name, bytes(r.content)) for r in regions.edit_images(tables, requests).collect()} == results


def test_a_requested_action_never_shapes_the_stored_path(world):
    tables, requests = world
    sly = requests.sparkSession.createDataFrame([(7, 1, "/../../../outside", [1], 15, None)], schemas.REGION_REQUESTS)
    _, files, _ = regions.region_files(tables, sly)
    assert {r.archive_path for r in files.select("archive_path").collect()} == {"7/task_1.zip"}


def test_any_number_of_requested_images_gives_a_scan_filter(spark):
    images = spark.range(10, 200_000).toDF("id")
    few = spark.createDataFrame([(12,), (13,), (150_000,), (999_999,)], "image_id long")
    assert regions.id_ranges(few, images) == [(12, 13), (150_000, 150_000)]
    many = spark.range(10, 200_000, 7).toDF("image_id")
    found = regions.id_ranges(many, images)
    assert len(found) == regions.MAX_SCAN_RANGES and found[0][0] == 10 and found[-1][1] == 199_998 - (199_998 - 10) % 7
    assert regions.id_ranges(few.limit(0), images) == regions.id_ranges(few, images.limit(0)) == []


def test_a_long_thin_box_blurs_in_little_memory():
    import tracemalloc

    from boxloom.sources.pixels import gaussian_blur

    tracemalloc.start()
    blurred = gaussian_blur(np.full((20_000, 3, 3), 77, np.uint8), 5.0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (blurred == 77).all() and peak < 60 * blurred.size


def test_a_wide_blur_of_a_large_box_takes_little_time():
    import time

    from boxloom.sources.pixels import gaussian_blur

    region = np.random.default_rng(1).integers(0, 256, (500, 700, 4), np.uint8)
    begun = time.process_time()
    blurred = gaussian_blur(region, 50.0)
    assert time.process_time() - begun < 5
    weights = np.exp(-0.5 * (np.arange(-200, 201) / 50.0) ** 2)
    weights /= weights.sum()
    for y, x in ((0, 0), (130, 699), (499, 350)):
        rows, columns = np.clip(np.arange(y - 200, y + 201), 0, 499), np.clip(np.arange(x - 200, x + 201), 0, 699)
        exact = np.einsum("i,j,ijc", weights, weights, region[np.ix_(rows, columns)].astype(float))
        assert np.abs(blurred[y, x] - exact).max() <= 0.5 + 1e-6


def test_pixel_work_keeps_its_tasks_however_small_the_images(world):
    tables, requests = world
    items = regions._work_items(tables, requests, regions.ACTIONS)
    assert items.rdd.getNumPartitions() >= items.sparkSession.sparkContext.defaultParallelism

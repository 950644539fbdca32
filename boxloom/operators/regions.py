"""Region requests: crop, black out or blur the boxes of chosen labels in one task.

Requests are validated with joins and counts before any pixel work.  The
selected boxes of each (request, image) pair are gathered into one ordered
list, and the requests for one image are joined to its bytes together: it is
read and decoded once, whatever they ask for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from boxloom.functions.boxes import clamp_radius
from boxloom.functions.names import crop_member_name
from boxloom.operators.selection import annotations_for_labels
from boxloom.session import ship_package, spread
from boxloom.sources.pixels import (
    UndecodableImage,
    decode_image,
    encode_png,
    gaussian_blur,
    gaussian_reach,
    to_rgba,
)
from boxloom.tables import Tables

CROP = "crop"
BLACKEN = "blacken"
BLUR = "blur"
ACTIONS = (CROP, BLACKEN, BLUR)

OK = "ok"
NO_LABELS = "no_labels"
NO_IMAGES = "no_images"
NO_ANNOTATIONS = "no_annotations"

# Boxes whose unclipped pixel area exceeds this are refused.
MAX_BOX_PIXELS = 100_000_000


def select_boxes(requests: DataFrame, images: DataFrame, annotations: DataFrame) -> DataFrame:
    """(request_id, annotation_id, image_id, label_id, bounding_box) chosen by each request.

    One pass over the annotations; checkpointed, since validation and every
    image job read it.  It holds only the requested tasks' chosen boxes.
    """
    selected = annotations_for_labels(requests, images, annotations)
    boxes = annotations.select(F.col("id").alias("annotation_id"), "bounding_box")
    return selected.join(boxes, "annotation_id").checkpoint(eager=True)


def validate_requests(
    requests: DataFrame, images: DataFrame, annotations: DataFrame, selected: DataFrame | None = None
) -> DataFrame:
    """(request_id, task_id, action, outcome, action_known, selected_annotations, selected_images, radius)."""
    if selected is None:
        selected = annotations_for_labels(requests, images, annotations)
    counts = selected.groupBy("request_id").agg(
        F.countDistinct("annotation_id").alias("selected_annotations"),
        F.countDistinct("image_id").alias("selected_images"),
    )
    has_images = images.select("task_id").distinct().withColumn("_has_images", F.lit(True))
    joined = requests.join(has_images, "task_id", "left").join(counts, "request_id", "left")
    outcome = (
        F.when(F.coalesce(F.size("label_ids"), F.lit(0)) <= 0, F.lit(NO_LABELS))
        .when(F.col("_has_images").isNull(), F.lit(NO_IMAGES))
        .when(F.coalesce(F.col("selected_annotations"), F.lit(0)) == 0, F.lit(NO_ANNOTATIONS))
        .otherwise(F.lit(OK))
    )
    return joined.select(
        "request_id",
        "task_id",
        "action",
        outcome.alias("outcome"),
        F.coalesce(F.col("action").isin(*ACTIONS), F.lit(False)).alias("action_known"),
        F.coalesce("selected_annotations", F.lit(0)).cast("bigint").alias("selected_annotations"),
        F.coalesce("selected_images", F.lit(0)).cast("bigint").alias("selected_images"),
        clamp_radius(F.col("blur_radius")).alias("radius"),
    )


def region_request_validation(requests: DataFrame, images: DataFrame, annotations: DataFrame) -> DataFrame:
    """The per-request checks without the task and action columns."""
    return validate_requests(requests, images, annotations).select(
        "request_id", "outcome", "action_known", "selected_annotations", "selected_images", "radius"
    )


# Requests of one task that share each decoded image, about.
REQUESTS_PER_DECODE = 64
# Produced images that leave a task together.
BATCH_BYTES = 32 * 1024 * 1024

# Scan filters are built from at most this many id ranges.
MAX_SCAN_RANGES = 32


def id_ranges(wanted: DataFrame, images: DataFrame) -> list[tuple[int, int]]:
    """Ranges (lo, hi) that cover the ids in ``wanted``, at most MAX_SCAN_RANGES of them.

    The ids of ``images`` are divided into equal sections, and each section is
    narrowed to the ids wanted in it, so any number of requests gives a filter.
    """
    least, largest = images.agg(F.min("id"), F.max("id")).first()
    if least is None:
        return []
    width = (largest - least) // MAX_SCAN_RANGES + 1
    section = F.floor((F.col("image_id") - F.lit(least)) / F.lit(width))
    inside = wanted.where(F.col("image_id").between(least, largest))
    rows = inside.groupBy(section.alias("section")).agg(F.min("image_id").alias("lo"), F.max("image_id").alias("hi")).collect()
    return sorted((r.lo, r.hi) for r in rows)


def ranges_filter(column, ranges: list[tuple[int, int]]):
    """A literal range predicate the Parquet reader can use to skip row groups."""
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | ((column >= F.lit(lo)) & (column <= F.lit(hi)))
    return cond


def _work_items(
    tables: Tables, requests: DataFrame, actions: tuple[str, ...], checked: DataFrame | None = None, selected: DataFrame | None = None
) -> DataFrame:
    """(image_id, original_filename, data, work): the images that ok requests want, with what each request wants of them.

    ``work`` holds about REQUESTS_PER_DECODE requests (request_id, action, radius,
    boxes); where a task has more, its images have several rows.
    """
    ship_package(requests.sparkSession)
    if selected is None:
        selected = select_boxes(requests, tables.images, tables.annotations)
    if checked is None:
        checked = validate_requests(requests, tables.images, tables.annotations, selected)
    rows_per_image = F.ceil(F.count("*").over(Window.partitionBy("task_id")) / REQUESTS_PER_DECODE)
    chosen = checked.where((F.col("outcome") == OK) & F.col("action").isin(*actions)).select(
        "request_id", "action", "radius", F.pmod(F.xxhash64("request_id"), rows_per_image).alias("lane")
    )
    with_boxes = selected.join(chosen.select("request_id"), "request_id", "left_semi")
    boxes = F.array_sort(F.collect_list(F.struct("annotation_id", "bounding_box"))).alias("boxes")
    wanted = with_boxes.groupBy("request_id", "image_id").agg(boxes).join(chosen, "request_id")
    wanted = wanted.groupBy("image_id", "lane").agg(F.collect_list(F.struct("request_id", "action", "radius", "boxes")).alias("work"))
    pixels = tables.images.select(F.col("id").alias("image_id"), "original_filename", "data")
    pixels = pixels.where(ranges_filter(F.col("image_id"), id_ranges(with_boxes, tables.images)))
    # Pixel work is CPU-bound Python: spread the items over every core rather than
    # leaving them in the few partitions the image scan happens to have.
    return spread(wanted.join(pixels, "image_id"), "image_id", "lane").select("image_id", "original_filename", "data", "work")


def _pixel_box(box):
    """(left, top, right, bottom) with sums before truncation, or None."""
    if box is None:
        return None
    x, y, w, h = box.get("x"), box.get("y"), box.get("width"), box.get("height")
    if x is None or y is None or w is None or h is None:
        return None
    vals = (x, y, x + w, y + h)
    if any(not np.isfinite(v) or abs(v) >= 2**31 for v in vals):
        return None
    return tuple(int(v) for v in vals)


def _decode(data):
    try:
        pixels, rgba = decode_image(data)
        return pixels, rgba
    except (UndecodableImage, ValueError):
        return None, False


_EDITED = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("image_id", T.LongType()),
        T.StructField("annotation_id", T.LongType()),
        T.StructField("original_filename", T.StringType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("changed_pixels", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def _crop(pixels, bounding_box) -> dict:
    """One box of an image as its own PNG; what lies outside the image is zero."""
    box = _pixel_box(bounding_box)
    if pixels is None or box is None:
        return {"ok": False}
    left, top, right, bottom = box
    w, h = right - left, bottom - top
    if w <= 0 or h <= 0 or w * h > MAX_BOX_PIXELS:
        return {"ok": False}
    H, W, C = pixels.shape
    crop = np.zeros((h, w, C), dtype=np.uint8)
    x0, y0, x1, y1 = max(left, 0), max(top, 0), min(right, W), min(bottom, H)
    if x1 > x0 and y1 > y0:
        crop[y0 - top : y1 - top, x0 - left : x1 - left] = pixels[y0:y1, x0:x1]
    return {"ok": True, "width": w, "height": h, "content": encode_png(crop)}


def _redact(pixels, job: dict) -> dict:
    """An image with a request's boxes blackened or blurred, in the boxes' order."""
    failed = {"ok": False}
    if pixels is None:
        return failed
    blur = job["action"] == BLUR
    boxes = []
    for item in job["boxes"]:
        pb = _pixel_box(item["bounding_box"])
        if pb is None:
            return failed
        left, top, right, bottom = pb
        if right < left or bottom < top or (right - left) * (bottom - top) > MAX_BOX_PIXELS:
            return failed
        boxes.append(pb)
    radius = job["radius"]
    if blur and radius is None:
        return failed
    image = to_rgba(pixels)
    H, W, _ = image.shape
    covered = np.zeros((H, W), dtype=bool)
    for left, top, right, bottom in boxes:
        x0, y0, x1, y1 = max(left, 0), max(top, 0), min(right, W), min(bottom, H)
        if x1 <= x0 or y1 <= y0:
            continue
        covered[y0:y1, x0:x1] = True
        if not blur:
            image[y0:y1, x0:x1] = (0, 0, 0, 255)
            continue
        # The box alone, outside-frame area transparent zero, blurred with
        # edges extended.  Only the part within reach of the frame can
        # differ from zero, so the window stops there.
        reach = gaussian_reach(float(radius))
        wx0, wy0 = max(left, -reach), max(top, -reach)
        wx1, wy1 = min(right, W + reach), min(bottom, H + reach)
        window = np.zeros((wy1 - wy0, wx1 - wx0, 4), dtype=np.uint8)
        window[y0 - wy0 : y1 - wy0, x0 - wx0 : x1 - wx0] = image[y0:y1, x0:x1]
        blurred = gaussian_blur(window, float(radius))
        image[y0:y1, x0:x1] = blurred[y0 - wy0 : y1 - wy0, x0 - wx0 : x1 - wx0]
    return {"ok": True, "changed_pixels": int(covered.sum()), "content": encode_png(image)}


def _edit_batches(batches):
    schema = to_arrow_schema(_EDITED)
    done, held = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            pixels, _ = _decode(row["data"])
            for job in row["work"]:
                common = {"request_id": job["request_id"], "action": job["action"], "image_id": row["image_id"], "original_filename": row["original_filename"]}
                crops = job["boxes"] if job["action"] == CROP else [None]
                for item in crops:
                    made = _redact(pixels, job) if item is None else {"annotation_id": item["annotation_id"], **_crop(pixels, item["bounding_box"])}
                    done.append(common | made)
                    held += len(made.get("content", b""))
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(done, schema)
                        done, held = [], 0
    yield pa.RecordBatch.from_pylist(done, schema)


def edit_images(
    tables: Tables, requests: DataFrame, actions: tuple[str, ...] = ACTIONS, checked: DataFrame | None = None, selected: DataFrame | None = None
) -> DataFrame:
    """Everything that ok requests of ``actions`` ask for: a row per crop, and per blackened or blurred image.

    Pixels are scanned once whatever the actions, and an image is decoded once for all its requests.
    """
    edited = _work_items(tables, requests, actions, checked, selected).mapInArrow(_edit_batches, _EDITED)
    name = F.when(F.col("action") == CROP, crop_member_name(F.col("original_filename"), F.col("annotation_id"))).otherwise(F.col("original_filename"))
    return edited.withColumn("member_name", name).drop("original_filename")


def crop_regions(tables: Tables, requests: DataFrame) -> DataFrame:
    """One PNG per selected annotation of ok crop requests."""
    return edit_images(tables, requests, (CROP,)).select(
        "request_id", "annotation_id", "image_id", "member_name", "ok", "width", "height", "content"
    )


def _redacted(tables: Tables, requests: DataFrame, action: str, count_name: str) -> DataFrame:
    count = F.col("changed_pixels").alias(count_name)
    return edit_images(tables, requests, (action,)).select("request_id", "image_id", "member_name", "ok", count, "content")


def blacken_regions(tables: Tables, requests: DataFrame) -> DataFrame:
    """One RGBA PNG per (ok blacken request, selected image) with the boxes blacked out."""
    return _redacted(tables, requests, BLACKEN, "blackened_pixels")


def blur_regions(tables: Tables, requests: DataFrame) -> DataFrame:
    """One RGBA PNG per (ok blur request, selected image) with the boxes blurred."""
    return _redacted(tables, requests, BLUR, "blurred_pixels")


def region_archive_name():
    """'task_' || task_id || '_' || action || '.zip'."""
    return F.concat(F.lit("task_"), F.col("task_id").cast("string"), F.lit("_"), F.col("action"), F.lit(".zip"))


def stored_archive_name():
    """The archive's file name in storage: as reported if the action is plain letters, else without it."""
    return F.when(F.col("action").rlike("^[A-Za-z]+$"), region_archive_name()).otherwise(
        F.concat(F.lit("task_"), F.col("task_id").cast("string"), F.lit(".zip"))
    )


def region_files(tables: Tables, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(checked, files, failures) for all requests.

    ``files`` holds (archive_path, member_name, content, order) for every
    crop or redacted image of an ok request (null content when it failed),
    plus one marker row per ok request so that its archive exists even
    without members.  Each request writes
    ``{request_id}/task_{task_id}_{action}.zip``, so two requests on one task
    never share a file.  ``failures`` lists the
    crops and images that failed, with reason 'region_failed'.
    """
    # The chosen boxes and one row per request: computed once, for the checks and the images.
    selected = select_boxes(requests, tables.images, tables.annotations)
    checked = validate_requests(requests, tables.images, tables.annotations, selected).checkpoint(eager=True)
    ok = checked.where(F.col("outcome") == OK).select(
        "request_id",
        F.concat(F.col("request_id").cast("string"), F.lit("/"), stored_archive_name()).alias("archive_path"),
    )
    produced = edit_images(tables, requests, checked=checked, selected=selected).select(
        "request_id", "member_name", "ok", "content", F.coalesce("annotation_id", "image_id").alias("_k")
    )
    # Failed items travel with null content: the archive writer skips and lists them,
    # so the pixel work runs once for both the archives and the failure report.
    files = produced.join(ok, "request_id").select(
        "archive_path",
        "member_name",
        F.when(F.col("ok"), F.col("content")).alias("content"),
        F.struct(F.col("_k").alias("a"), F.col("member_name").alias("b")).alias("order"),
    )
    markers = ok.select(
        "archive_path",
        F.lit(None).cast("string").alias("member_name"),
        F.lit(None).cast("binary").alias("content"),
        F.struct(F.lit(-1).cast("bigint").alias("a"), F.lit("").alias("b")).alias("order"),
    )
    failures = produced.where(~F.col("ok")).select(
        "request_id", F.col("_k").alias("item_id"), "member_name", F.lit("region_failed").alias("reason")
    )
    return checked, files.unionByName(markers), failures


def region_failures(manifest: DataFrame) -> DataFrame:
    """(request_id, item_id, member_name, reason) of the crops and images the writer skipped."""
    request = F.regexp_extract("archive_path", r"^(-?\d+)/", 1).cast("bigint")
    return manifest.select(request.alias("request_id"), F.explode("skipped").alias("s")).select(
        "request_id",
        F.col("s.key").alias("item_id"),
        F.col("s.member_name").alias("member_name"),
        F.lit("region_failed").alias("reason"),
    )

"""Reviews and merging of stored pictures, by what their bytes decode to."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxloom.operators import ingest
from boxloom.operators.changes import assign_ids, next_id_base
from boxloom.operators.ordering import global_rank
from boxloom.session import ship_package
from boxloom.sources.pictures import decode_pictures
from boxloom.sources.pixels import PNG_SIGNATURE, UndecodableImage, decode_image, to_rgba
from boxloom.tables import ensure_checkpoint_dir

IMAGES = "images"
IMPORTED = "imported_images"


def _facts(data: bytes | None) -> tuple:
    """(width, height, digest of the RGBA pixels, bytes left for another decoder)."""
    if not data:
        return None, None, None, None
    if not data.startswith((PNG_SIGNATURE, b"BM")):
        return None, None, None, data
    try:
        pixels = to_rgba(decode_image(data)[0])
    except (UndecodableImage, ValueError):
        return None, None, None, None
    return pixels.shape[1], pixels.shape[0], hashlib.sha256(pixels.tobytes()).hexdigest(), None


def _describe(batches):
    types = {"decoded_width": pa.int32(), "decoded_height": pa.int32(), "pixels": pa.string(), "data": pa.binary()}
    for batch in batches:
        facts = [_facts(value.as_py()) for value in batch.column("data")]
        keep = [name for name in batch.schema.names if name != "data"]
        arrays = [batch.column(name) for name in keep]
        arrays += [pa.array([fact[i] for fact in facts], t) for i, t in enumerate(types.values())]
        yield pa.RecordBatch.from_arrays(arrays, names=keep + list(types))


_FACTS = "decoded_width int, decoded_height int, pixels string, data binary"


def describe_pictures(images: DataFrame, imported: DataFrame) -> DataFrame:
    """(source, id, stored_width, stored_height, decoded_width, decoded_height, pixels) of all that decode.

    ``pixels`` is a digest of the first frame in RGBA.  The stored bytes are
    read once: PNG and BMP are decoded on the way, and only other formats are
    kept for Spark's image source.
    """
    ship_package(images.sparkSession)
    ensure_checkpoint_dir(images.sparkSession)
    stored = [F.col("width").alias("stored_width"), F.col("height").alias("stored_height"), "data"]
    rows = images.select(F.lit(IMAGES).alias("source"), "id", *stored).unionByName(
        imported.select(F.lit(IMPORTED).alias("source"), "id", *stored)
    )
    keys = "source string, id bigint, stored_width int, stored_height int"
    seen = rows.mapInArrow(_describe, f"{keys}, {_FACTS}").checkpoint(eager=True)
    other = seen.where(F.col("data").isNotNull()).withColumn("digest", F.sha1("data"))
    decoded = decode_pictures(other).select("digest", "data").mapInArrow(_describe, f"digest string, {_FACTS}").drop("data")
    found = other.select("source", "id", "stored_width", "stored_height", "digest").join(decoded, "digest").drop("digest")
    return seen.drop("data").unionByName(found).where(F.col("pixels").isNotNull())


def image_size_audit(pictures: DataFrame) -> DataFrame:
    """Described pictures whose stored size differs from the decoded one."""
    same = F.col("stored_width").eqNullSafe(F.col("decoded_width")) & F.col("stored_height").eqNullSafe(F.col("decoded_height"))
    return pictures.where(~same).drop("pixels")


def duplicate_image_finder(pictures: DataFrame) -> DataFrame:
    """(source, id, kept_source, kept_id): described pictures equal, pixel by pixel, to one that comes first.

    The first of each group is found by aggregation, so a picture held very
    many times is not gathered in one task.
    """
    content = ["decoded_width", "decoded_height", "pixels"]
    # "images" sorts before "imported_images".
    first = pictures.groupBy(*content).agg(F.min(F.struct("source", "id")).alias("kept"), F.count(F.lit(1)).alias("n"))
    return (
        pictures.join(first.where("n > 1"), content)
        .where(F.struct("source", "id") != F.col("kept"))
        .select("source", "id", F.col("kept.source").alias("kept_source"), F.col("kept.id").alias("kept_id"))
    )


@dataclass
class ImportedImages:
    images: DataFrame  # the new rows, in the columns of the images table
    rejects: DataFrame  # id, original_filename, reason


def merge_imported_images(imported: DataFrame, images: DataFrame) -> ImportedImages:
    """Bring pictures of another store into the shape of the images table.

    Names are screened as archive members are; what passes is decoded by
    content and stored as PNG with its true size.  New ids follow the largest
    image id in the order of the imported ids.
    """
    named = imported.select(
        "id", "task_id", "original_filename", F.col("original_filename").alias("entry_name"),
        F.lit(None).cast("string").alias("error"), F.col("data").alias("content"),
    )
    decoded = ingest.normalize_images(ingest.screen_entries(named))
    taken = decoded.where(F.coalesce("ok", F.lit(False)))
    numbered = global_rank(taken.select("id"), [F.col("id").asc()], name="_pos")
    rows = taken.join(numbered, "id").select(
        (F.lit(next_id_base(images)) + F.col("_pos")).cast("bigint").alias("id"),
        "task_id",
        F.col("flattened_name").alias("original_filename"),
        "data",
        F.lit(ingest.UNLABELED).alias("status"),
        "width",
        "height",
    )
    reason = F.when(F.col("outcome") == ingest.CANDIDATE, F.lit(ingest.UNDECODABLE)).otherwise(F.col("outcome"))
    rejects = decoded.where(~F.coalesce("ok", F.lit(False))).select("id", "original_filename", reason.alias("reason"))
    return ImportedImages(images=rows, rejects=rejects)


def label_repeated_images(pictures: DataFrame, images: DataFrame, annotations: DataFrame) -> DataFrame:
    """Annotations for pictures that have none, copied from an identical picture that has some.

    ``pictures`` are described pictures; those of source ``images`` may give, all
    may receive.  Annotations count if their image is in ``images``.  Of several
    identical pictures the one with the lowest id gives.  Returns (id, image_id,
    source_annotation_id, label_id, bounding_box), with ids that follow those of
    ``annotations`` in the order of image and source annotation.
    """
    content = ["decoded_width", "decoded_height", "pixels"]
    counting = annotations.join(images.select(F.col("id").alias("image_id")), "image_id", "left_semi")
    labelled = counting.select(F.col("image_id").alias("id")).distinct().withColumn("labelled", F.lit(True))
    # An imported picture never has counting annotations, even if its new id is that of a deleted image.
    known = pictures.join(labelled.withColumn("source", F.lit(IMAGES)), ["source", "id"], "left")
    givers = known.where("labelled").groupBy(*content).agg(F.min("id").alias("giver"))
    receivers = known.where("labelled is null").join(givers, content).select(F.col("id").alias("receiver"), "giver")
    copied = counting.withColumnRenamed("image_id", "giver").join(receivers, "giver").select(
        F.col("receiver").alias("image_id"), F.col("id").alias("source_annotation_id"), "label_id", "bounding_box"
    )
    numbered = assign_ids(copied, annotations, [F.col("image_id").asc(), F.col("source_annotation_id").asc()], name="id")
    return numbered.select("id", "image_id", "source_annotation_id", "label_id", "bounding_box")

"""Decoding JPEG, TIFF, GIF and other picture formats with Spark's image source.

The source reads files, so the bytes are first written to a shared folder,
each distinct picture once and named by its digest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxloom.session import ship_package
from boxloom.sources.packaging import filesystem_for
from boxloom.sources.pixels import encode_png
from boxloom.tables import fresh_output_dir

DECODED = "digest string, width int, height int, channels int, data binary"


def is_whole(data: bytes) -> bool:
    """False for a JPEG cut before its end marker, which the image source would fill up with grey."""
    return not data.startswith(b"\xff\xd8") or data.rfind(b"\xff\xd9") > data.rfind(b"\xff\xda")


def _stage(folder: str):
    """Write each whole picture as a file; cut ones are left out and so count as undecodable."""

    def write(batches):
        filesystem, base = filesystem_for(folder)
        filesystem.create_dir(base, recursive=True)
        for batch in batches:
            staged = []
            for digest, value in zip(batch.column("digest").to_pylist(), batch.column("data")):
                data = value.as_py()
                if is_whole(data):
                    with filesystem.open_output_stream(f"{base}/{digest}") as stream:
                        stream.write(data)
                    staged.append(digest)
            yield pa.RecordBatch.from_pydict({"digest": pa.array(staged, pa.string())})

    return write


def _to_png(batches):
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            pixels = np.frombuffer(row["data"], np.uint8).reshape(row["height"], row["width"], row["nChannels"])
            if row["nChannels"] == 1:
                pixels = np.repeat(pixels, 3, axis=2)
            else:  # blue comes first
                pixels = pixels[:, :, [2, 1, 0, 3][: 3 if row["palette"] else row["nChannels"]]]
            rows.append((row["digest"], row["width"], row["height"], pixels.shape[2], encode_png(np.ascontiguousarray(pixels))))
        names = ["digest", "width", "height", "channels", "data"]
        types = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)


def decode_pictures(pictures: DataFrame) -> DataFrame:
    """(digest, width, height, channels, data) for the rows (digest, data) whose bytes decode.

    The result's data are PNG bytes.  GIF pictures lose their transparency, as
    other palette pictures do; only the first frame counts.
    """
    spark = pictures.sparkSession
    ship_package(spark)
    folder = fresh_output_dir(spark, "pictures")
    distinct = pictures.select("digest", "data").dropDuplicates(["digest"])
    if not distinct.mapInArrow(_stage(folder), "digest string").count():
        return spark.createDataFrame([], DECODED)
    palette = pictures.select("digest", (F.substring("data", 1, 4) == F.lit(b"GIF8")).alias("palette")).distinct()
    images = spark.read.format("image").option("dropInvalid", "true").load(folder)
    named = images.select(F.regexp_extract("image.origin", r"([0-9a-f]+)$", 1).alias("digest"), "image.width", "image.height", "image.nChannels", "image.data")
    return named.join(palette, "digest").mapInArrow(_to_png, DECODED)

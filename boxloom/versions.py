"""Versions of a dataset's tables, each published by one atomic rename.

``<dataset>/_versions/`` holds one small file per version.  It names the folders
of that version's tables, all of them complete before the file appears, so a
reader sees every table of one version or every table of another, and a job that
breaks off leaves the last version in place.  One job at a time may publish.

Pixels are stored apart from the other image columns, in one folder per version
that added pictures; column ``part`` of an image names it.  A change of status or
a removed task thus rewrites no pixel.  A dataset without versions keeps all in
its plain table folders, which then are part 0.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxloom import schemas


@dataclass(frozen=True)
class Version:
    """One published state: table folders, pixel folders by part, and the batch that made it."""

    number: int
    tables: dict[str, str]
    pixels: dict[str, str]
    batches: list[str]


def _storage(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, which opens whatever Spark's readers open."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def current(spark: SparkSession, dataset: str) -> Version | None:
    """The last published version of a dataset, or None."""
    files, folder = _storage(spark, posixpath.join(dataset, "_versions"))
    if not files.exists(folder):
        return None
    names = [f.getPath().getName() for f in files.listStatus(folder)]
    names = sorted(n for n in names if n.endswith(".json") and not n.startswith("."))
    if not names:
        return None
    stream = files.open(_storage(spark, posixpath.join(dataset, "_versions", names[-1]))[1])
    try:
        return Version(**json.loads(bytes(stream.readAllBytes())))
    finally:
        stream.close()


def publish(spark: SparkSession, dataset: str, version: Version) -> None:
    """Make ``version`` the current one; all its folders must be complete."""
    final = posixpath.join(dataset, "_versions", f"{version.number:012d}.json")
    files, target = _storage(spark, final)
    _, draft = _storage(spark, posixpath.join(dataset, "_versions", f".{uuid.uuid4().hex}"))
    stream = files.create(draft, False)
    stream.write(bytearray(json.dumps(version.__dict__).encode()))
    stream.close()
    if files.exists(target) or not files.rename(draft, target):
        files.delete(draft, False)
        raise RuntimeError(f"version {version.number} of {dataset} was published by another job")


def image_rows(spark: SparkSession, version: Version) -> DataFrame:
    """The images table without pixels, with the part that holds them."""
    return spark.read.parquet(version.tables["images"])


def with_pixels(spark: SparkSession, version: Version, images: DataFrame) -> DataFrame:
    """``images`` with their ``data``, in the columns of the stored table."""
    pixels = None
    for part, path in version.pixels.items():
        some = spark.read.parquet(path).select("id", F.lit(int(part)).cast("long").alias("part"), "data")
        pixels = some if pixels is None else pixels.unionByName(some)
    joined = images.join(pixels, ["id", "part"], "left") if pixels is not None else images.withColumn("data", F.lit(None).cast("binary"))
    return joined.select(schemas.IMAGES.fieldNames())

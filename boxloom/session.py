"""Making the package importable in executors' Python workers.

Jobs that run Python on executors (Arrow functions, pandas UDFs) pickle
functions by module reference, so executors must be able to import
``boxloom``.  ``ship_package`` zips the package into the shared scratch
folder once per Spark application and registers it with ``addPyFile``.
"""

from __future__ import annotations

import contextlib
import io
import os
import threading
import uuid
import zipfile
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BROADCAST = "spark.sql.autoBroadcastJoinThreshold"
#: -1 stands for none: even a table of a few rows takes a megabyte of the driver's memory.
MOST_BROADCAST = -1

_lock = threading.Lock()
_shipped: set[str] = set()


def _package_zip() -> bytes:
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression=zipfile.ZIP_DEFLATED) as archive:
        for folder, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, parent))
    return buffer.getvalue()


def ship_package(spark: SparkSession | None = None) -> None:
    """Register a zip of this package with the session's executors (once per application)."""
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    app = sc.applicationId
    with _lock:
        if app in _shipped:
            return
        from boxloom.sources.packaging import filesystem_for
        from boxloom.tables import scratch_root

        folder = os.path.join(scratch_root(spark), "boxloom", "pyfiles", uuid.uuid4().hex)
        filesystem, base = filesystem_for(folder)
        filesystem.create_dir(base, recursive=True)
        with filesystem.open_output_stream(f"{base}/boxloom.zip") as stream:
            stream.write(_package_zip())
        sc.addPyFile(os.path.join(folder, "boxloom.zip"))
        _shipped.add(app)


def usual_partitions(spark: SparkSession) -> int:
    """Tasks of a shuffle, or one for each core if there are more."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def spread(rows: DataFrame, *keys, partitions: int | None = None) -> DataFrame:
    """``rows`` dealt by ``keys`` over many tasks, for work that is heavy beside the size of its rows.

    Keys are hashed first: where rows are partitioned by the same columns already,
    Spark would drop the exchange and merge the small partitions into a few tasks.
    """
    return rows.repartition(partitions or usual_partitions(rows.sparkSession), F.xxhash64(*keys))


@contextlib.contextmanager
def shuffled_joins(*sessions: SparkSession) -> Iterator[None]:
    """Broadcast no table that a plan does not mark for it, for jobs of some hundred joins.

    Each broadcast passes through the driver, so they add up there, batch after batch.
    """
    before = [(spark, spark.conf.get(_BROADCAST)) for spark in sessions]
    try:
        for spark, _ in before:
            spark.conf.set(_BROADCAST, MOST_BROADCAST)
        yield
    finally:
        for spark, value in reversed(before):
            spark.conf.set(_BROADCAST, value)

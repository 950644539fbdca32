"""Committed micro-batch folders.

Each micro-batch writes its results below ``{state}/batch={id:012d}/`` and
marks the folder with a ``_COMMITTED`` file written last.  A batch that is
replayed after a restart finds its marker and does nothing; a batch that
died half-way is written again into a fresh attempt folder, and readers only
look at committed attempts.  New ids are taken from committed batches only.
Now and then a batch also writes the merged state so far, so that later ones
need not look at the batches before it.
"""

from __future__ import annotations

import os
import uuid

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxloom.sources.packaging import filesystem_for

MARKER = "_COMMITTED"


def batch_dir(state: str, batch_id: int) -> str:
    """Folder of one micro-batch."""
    return os.path.join(state, f"batch={batch_id:012d}")


def committed_attempt(state: str, batch_id: int) -> str | None:
    """The committed attempt folder of a batch, if any."""
    filesystem, base = filesystem_for(batch_dir(state, batch_id))
    info = filesystem.get_file_info(pafs.FileSelector(base, allow_not_found=True))
    for entry in info:
        if entry.type == pafs.FileType.Directory:
            marker = filesystem.get_file_info(f"{entry.path}/{MARKER}")
            if marker.type == pafs.FileType.File:
                return os.path.join(batch_dir(state, batch_id), os.path.basename(entry.path))
    return None


def new_attempt(state: str, batch_id: int) -> str:
    """A fresh attempt folder for a batch."""
    return os.path.join(batch_dir(state, batch_id), f"attempt={uuid.uuid4().hex}")


def commit(attempt: str) -> None:
    """Mark an attempt folder committed; written last."""
    filesystem, base = filesystem_for(attempt)
    filesystem.create_dir(base, recursive=True)
    with filesystem.open_output_stream(f"{base}/{MARKER}") as stream:
        stream.write(b"")


def _batch_ids(state: str, before: int | None) -> list[int]:
    filesystem, base = filesystem_for(state)
    entries = filesystem.get_file_info(pafs.FileSelector(base, allow_not_found=True))
    names = [os.path.basename(e.path) for e in entries if e.type == pafs.FileType.Directory]
    ids = sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch="))
    return [i for i in ids if before is None or i < before]


def committed_batches(state: str, before: int | None = None) -> list[str]:
    """Attempt folders of all committed batches, in order."""
    attempts = [committed_attempt(state, i) for i in _batch_ids(state, before)]
    return [a for a in attempts if a]


def batches_since(state: str, part: str, before: int | None = None) -> tuple[str | None, list[str]]:
    """The latest committed attempt that holds ``part`` (None if none does), and those committed after it, in order."""
    later: list[str] = []
    for batch_id in reversed(_batch_ids(state, before)):
        attempt = committed_attempt(state, batch_id)
        if attempt and has_part(attempt, part):
            return attempt, later[::-1]
        if attempt:
            later.append(attempt)
    return None, later[::-1]


def has_part(folder: str, name: str) -> bool:
    """Whether an attempt folder holds a written part."""
    filesystem, base = filesystem_for(os.path.join(folder, name))
    return filesystem.get_file_info(base).type == pafs.FileType.Directory


def read_parts(spark: SparkSession, folders: list[str], name: str, schema) -> DataFrame:
    """One written part of many attempts as a single scan, with the number of each row's ``batch``."""
    paths = [os.path.join(folder, name) for folder in folders if has_part(folder, name)]
    if not paths:
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(0).cast("bigint"))
    number = F.regexp_extract("_metadata.file_path", r"/batch=(\d+)/attempt=", 1).cast("bigint")
    return spark.read.schema(schema).parquet(*paths).select("*", number.alias("batch"))

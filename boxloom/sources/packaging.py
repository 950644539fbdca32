"""File sinks written from executors: one deflated ZIP per archive key.

``write_zip_archives`` takes rows (archive, member, content, order) and
writes every archive as one file.  Rows are hash-partitioned by archive and
sorted within partitions, so each task streams its archives member by
member with bounded memory.  An archive is written under a temporary name
and renamed when complete, so a retried task never leaves a partial file.
A row with a null member only makes sure its archive exists.
"""

from __future__ import annotations

import os
import posixpath
import re
import uuid
import warnings
import zipfile

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = T.StructType(
    [
        T.StructField("archive_path", T.StringType()),
        T.StructField("member_count", T.LongType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("kinds", T.MapType(T.StringType(), T.LongType())),
        T.StructField(
            "skipped",
            T.ArrayType(T.StructType([T.StructField("member_name", T.StringType()), T.StructField("key", T.LongType())])),
        ),
    ]
)

_SKIPPED = pa.list_(pa.struct([("member_name", pa.string()), ("key", pa.int64())]))
_MANIFEST_ARROW = pa.schema(
    [
        ("archive_path", pa.string()),
        ("member_count", pa.int64()),
        ("bytes", pa.int64()),
        ("location", pa.string()),
        ("kinds", pa.map_(pa.string(), pa.int64())),
        ("skipped", _SKIPPED),
    ]
)


def filesystem_for(path: str):
    """(pyarrow filesystem, path inside it) for a local path or a URI."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:") :].lstrip("/")
    if "://" in path:
        return pafs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))
    return pafs.LocalFileSystem(), os.path.abspath(path)


class NewFile:
    """A file written under a temporary name and renamed when complete, so a retried task never leaves half of it."""

    def __init__(self, filesystem, final: str):
        self.fs, self.final = filesystem, final
        parent, leaf = posixpath.split(final)
        filesystem.create_dir(parent, recursive=True)
        self.temp = f"{parent}/.{leaf}.{uuid.uuid4().hex}.tmp"
        self.stream = filesystem.open_output_stream(self.temp)

    def publish(self) -> int:
        """Give the file its name; returns its size."""
        self.stream.close()
        size = self.fs.get_file_info(self.temp).size
        try:
            self.fs.move(self.temp, self.final)
        except OSError:
            # Another attempt of this task already published the file; drop our own copy.
            if self.fs.get_file_info(self.final).type != pafs.FileType.File:
                raise
            self.fs.delete_file(self.temp)
        return int(size or 0)


class _ArchiveWriter:
    def __init__(self, filesystem, folder: str, name: str, location: str):
        self.location = location
        self.file = NewFile(filesystem, f"{folder}/{name}")
        self.zip = zipfile.ZipFile(self.file.stream, mode="w", compression=zipfile.ZIP_DEFLATED)
        self.name = name
        self.count = 0
        self.kinds: dict[str, int] = {}
        self.skipped: list[dict] = []

    def add(self, member: str, content: bytes | None, kind: str | None, key) -> None:
        """Write one member; a member without content is listed as skipped instead."""
        if content is None:
            self.skipped.append({"member_name": member, "key": key})
            return
        # Repeated member names are part of the data; zipfile would warn on each.
        with warnings.catch_warnings():
            warnings.simplefilter("ignore", UserWarning)
            self.zip.writestr(member, content)
        self.count += 1
        if kind is not None:
            self.kinds[kind] = self.kinds.get(kind, 0) + 1

    def close(self) -> tuple:
        self.zip.close()
        return self.name, self.count, self.file.publish(), self.location, list(self.kinds.items()), self.skipped


def _writer(folder: str):
    def write(batches):
        filesystem, base = filesystem_for(folder)
        filesystem.create_dir(base, recursive=True)
        current = None
        done = {n: [] for n in _MANIFEST_ARROW.names}
        for batch in batches:
            archives = batch.column("archive_path").to_pylist()
            members = batch.column("member_name").to_pylist()
            contents = batch.column("content")
            kinds = batch.column("kind").to_pylist()
            keys = batch.column("key").to_pylist()
            for i, archive in enumerate(archives):
                if current is None or current.name != archive:
                    if current is not None:
                        for key, value in zip(_MANIFEST_ARROW.names, current.close()):
                            done[key].append(value)
                    current = _ArchiveWriter(filesystem, base, archive, f"{folder.rstrip('/')}/{archive}")
                if members[i] is not None:
                    current.add(members[i], contents[i].as_py(), kinds[i], keys[i])
        if current is not None:
            for key, value in zip(_MANIFEST_ARROW.names, current.close()):
                done[key].append(value)
        yield pa.RecordBatch.from_pydict(done, schema=_MANIFEST_ARROW)

    return write


def write_zip_archives(files: DataFrame, folder: str, partitions: int | None = None) -> DataFrame:
    """Write each ``archive_path`` group of ``files`` as one ZIP below ``folder``.

    ``files`` has archive_path (relative to ``folder``), member_name, content and order (members are
    written in ascending order).  Returns the manifest
    (archive_path, member_count, bytes); it is computed by this call.
    """
    from boxloom.session import ship_package

    spark = files.sparkSession
    ship_package(spark)
    kind = F.col("kind") if "kind" in files.columns else F.lit(None).cast("string")
    key = F.col("order")["a"].try_cast("bigint") if "a" in files.schema["order"].dataType.names else F.lit(None).cast("bigint")
    arranged = files.select("archive_path", "member_name", "content", "order", kind.alias("kind"), key.alias("key"))
    arranged = (arranged.repartition(partitions, "archive_path") if partitions else arranged.repartition("archive_path")).sortWithinPartitions(
        "archive_path", "order"
    )
    manifest_path = folder.rstrip("/") + "/_manifest"
    arranged.mapInArrow(_writer(folder), MANIFEST).write.mode("errorifexists").parquet(manifest_path)
    return spark.read.parquet(manifest_path)

"""ZIP archive members as rows.

``expand_archives`` turns each uploaded archive into one row per member in
the archive's stored order, reading members by position so that repeated
names keep their own bytes.  It runs in Arrow batches on executors; output
batches are cut by size, so one large archive never becomes one huge batch.
"""

from __future__ import annotations

import contextlib
import io
import itertools
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import udtf

from boxloom.session import ship_package, spread

BAD_ARCHIVE = "bad_archive"
OVERSIZED = "oversized_member"
UNREADABLE = "unreadable_member"

# A binary cell can't hold more.
MAX_MEMBER_BYTES = 2**31 - 1024
_FLUSH_BYTES = 32 * 1024 * 1024
_FLUSH_ROWS = 2048
# Neighbouring members that one task reads.
MEMBERS_PER_BLOCK = 16

MEMBERS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("entry_index", T.IntegerType()),
        T.StructField("entry_name", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("member_error", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)

_ARROW = pa.schema(
    [
        ("path", pa.string()),
        ("entry_index", pa.int32()),
        ("entry_name", pa.string()),
        ("size", pa.int64()),
        ("error", pa.string()),
        ("member_error", pa.string()),
        ("content", pa.binary()),
    ]
)


def _members(path: str, content: bytes | None, max_member_bytes: int):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        infos = archive.infolist()
    except Exception:
        yield (path, None, None, None, BAD_ARCHIVE, None, None)
        return
    for index, info in enumerate(infos):
        data = None
        problem = None
        if info.file_size > max_member_bytes:
            problem = OVERSIZED
        else:
            try:
                data = archive.read(info)
            except Exception:
                problem = UNREADABLE
        yield (path, index, info.filename, int(info.file_size), None, problem, data)


def _expander(max_member_bytes: int):
    def expand(batches):
        columns = [[] for _ in _ARROW.names]
        held = 0
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                for row in _members(path, contents[i].as_py(), max_member_bytes):
                    for col, value in zip(columns, row):
                        col.append(value)
                    held += len(row[-1] or b"")
                    if held >= _FLUSH_BYTES or len(columns[0]) >= _FLUSH_ROWS:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, _ARROW)], schema=_ARROW)
                        columns = [[] for _ in _ARROW.names]
                        held = 0
        if columns[0]:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, _ARROW)], schema=_ARROW)

    return expand


def expand_archives(archives: DataFrame, max_member_bytes: int = MAX_MEMBER_BYTES) -> DataFrame:
    """(path, entry_index, entry_name, size, error, member_error, content) per member.

    An archive that is not a readable ZIP gives one row with error
    'bad_archive' and null member fields; an empty ZIP gives no rows.
    """
    ship_package(archives.sparkSession)
    return archives.select("path", "content").mapInArrow(_expander(max_member_bytes), MEMBERS)


class ArchiveMembers:
    """Table function over one archive's bytes; its rows are those of ``expand_archives`` without the path."""

    def eval(self, content: bytes):
        for member in _members("", content, MAX_MEMBER_BYTES):
            yield member[1:]


def register_archive_members(spark: SparkSession, name: str = "archive_members") -> None:
    """Make archive members available to SQL: ``FROM archives a, LATERAL archive_members(a.content) m``."""
    ship_package(spark)
    spark.udtf.register(name, udtf(ArchiveMembers, returnType=T.StructType(MEMBERS.fields[1:])))


# The columns Spark's binaryFile source produces.
BINARY_FILE_LISTING = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def listing_to_archives(listing: DataFrame) -> DataFrame:
    """binaryFile rows as inbox rows (path, name, modification_time, length[, content])."""
    columns = [
        "path",
        F.substring_index("path", "/", -1).alias("name"),
        F.col("modificationTime").alias("modification_time"),
        "length",
    ]
    if "content" in listing.columns:
        columns.append("content")
    return listing.select(*columns)


def read_inbox(spark, folder: str) -> DataFrame:
    """The upload inbox as rows (path, name, modification_time, length, content).

    Uses Spark's binaryFile source, which does not list files whose names
    start with '_' or '.', nor zero-byte files; such uploads need the listing
    to come from elsewhere (the jobs accept any DataFrame of this shape).
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return listing_to_archives(listing)


_LISTED = pa.schema(
    [
        ("path", pa.string()),
        ("entry_index", pa.int32()),
        ("entry_name", pa.string()),
        ("size", pa.int64()),
        ("error", pa.string()),
        ("member_error", pa.string()),
        ("content", pa.binary()),
    ]
)


def _open_zip(path: str):
    from boxloom.sources.packaging import filesystem_for

    filesystem, local = filesystem_for(path)
    handle = filesystem.open_input_file(local)
    return handle, zipfile.ZipFile(handle)


def _listed(path: str):
    try:
        handle, archive = _open_zip(path)
    except Exception:
        yield (path, None, None, None, BAD_ARCHIVE, None, None)
        return
    with handle:
        for i, info in enumerate(archive.infolist()):
            yield (path, i, info.filename, int(info.file_size), None, None, None)


def _list_members(batches):
    for batch in batches:
        rows = itertools.chain.from_iterable(map(_listed, batch.column("path").to_pylist()))
        while some := list(itertools.islice(rows, _FLUSH_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*some), _LISTED)], schema=_LISTED)


def list_archive_members(uploads: DataFrame) -> DataFrame:
    """Members of archives named by ``path``, read from storage: only each central directory is read.

    Same columns as ``expand_archives`` with ``content`` left null; a file
    that is not a readable ZIP gives one 'bad_archive' row.
    """
    ship_package(uploads.sparkSession)
    return uploads.select("path").mapInArrow(_list_members, MEMBERS)


def _fetcher(wanted: str, max_member_bytes: int):
    def read(archive: zipfile.ZipFile | None, index: int) -> tuple[bytes | None, str | None]:
        try:
            info = archive.infolist()[index]
            return (None, OVERSIZED) if info.file_size > max_member_bytes else (archive.read(info), None)
        except Exception:
            return None, UNREADABLE

    def filled(rows: pa.RecordBatch, contents: list, problems: list) -> pa.RecordBatch:
        new = {"content": pa.array(contents, pa.binary()), "member_error": pa.array(problems, pa.string())}
        return pa.RecordBatch.from_arrays([new.get(name, rows.column(name)) for name in rows.schema.names], names=rows.schema.names)

    def fetch(batches):
        opened, handle, archive = None, None, None
        try:
            for batch in batches:
                paths, indexes, chosen, errors = (batch.column(c).to_pylist() for c in ("path", "entry_index", wanted, "member_error"))
                start, held, contents, problems = 0, 0, [], []
                for i, path in enumerate(paths):
                    data, problem = None, None
                    if chosen[i] and indexes[i] is not None:
                        if path != opened:
                            if handle:
                                handle.close()
                            opened, handle, archive = path, None, None
                            with contextlib.suppress(Exception):
                                handle, archive = _open_zip(path)
                        data, problem = read(archive, indexes[i])
                    contents.append(data)
                    problems.append(problem or errors[i])
                    held += len(data or b"")
                    if held >= _FLUSH_BYTES:
                        yield filled(batch.slice(start, i + 1 - start), contents, problems)
                        start, held, contents, problems = i + 1, 0, [], []
                if contents:
                    yield filled(batch.slice(start), contents, problems)
        finally:
            if handle:
                handle.close()

    return fetch


def fetch_member_bytes(members: DataFrame, wanted: str, max_member_bytes: int = MAX_MEMBER_BYTES, partitions: int | None = None) -> DataFrame:
    """Fill ``content`` for rows whose boolean column ``wanted`` is true, seeking into each archive.

    Neighbouring members go to one task in small blocks, so a large archive is
    read by many tasks and a small one by few.  A task takes its archives one
    after another and reads only the members it was given; it never holds the
    directory of more than one archive.
    """
    ship_package(members.sparkSession)
    block = F.floor(F.col("entry_index") / MEMBERS_PER_BLOCK)
    arranged = spread(members, "path", block, partitions=partitions).sortWithinPartitions("path", "entry_index")
    return arranged.mapInArrow(_fetcher(wanted, max_member_bytes), members.schema)

"""Uploads to tasks and normalised PNG image rows.

Only inbox files whose name ends '.zip' (case-sensitively) are uploads.
Each becomes a task; its members are listed in archive order, junk and
unsupported members are dropped, PDFs and members that do not decode are
skipped, and every other member is re-encoded as an 8-bit RGB or RGBA PNG.
Image ids continue the image table in archive order; skipped members use
no id.  An archive that is not a readable ZIP marks its task 'failed',
every other one ends 'ready'.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxloom.functions.names import (
    IMAGE_EXTENSIONS,
    PDF_EXTENSION,
    extension,
    flatten_filename,
    is_junk_member,
    is_upload_name,
)
from boxloom.operators.changes import next_id_base
from boxloom.operators.ordering import global_rank
from boxloom.session import ship_package
from boxloom.sources.archives import BAD_ARCHIVE, OVERSIZED, expand_archives, fetch_member_bytes, list_archive_members
from boxloom.sources.pictures import decode_pictures
from boxloom.sources.pixels import PNG_SIGNATURE, UndecodableImage, decode_image, encode_png
from boxloom.tables import ensure_checkpoint_dir

JUNK = "junk"
UNSUPPORTED = "unsupported"
PDF_UNSUPPORTED = "pdf_unsupported"
CANDIDATE = "candidate"
UNDECODABLE = "undecodable"
OTHER_FORMAT = "other_format"

PROCESSING = "processing"
READY = "ready"
FAILED = "failed"
UNLABELED = "unlabeled"


def read_archives(archives: DataFrame) -> DataFrame:
    """Inbox files that count as uploads."""
    return archives.where(is_upload_name(F.col("name")))


def archive_entries(archives: DataFrame) -> DataFrame:
    """Every member of every upload, in archive order, with its bytes."""
    return expand_archives(read_archives(archives))


def screen_entries(entries: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``flattened_name`` to member rows; unreadable archives get nulls."""
    members = entries
    ext = F.lower(extension(F.col("entry_name")))
    outcome = (
        F.when(F.col("error").isNotNull(), F.lit(None).cast("string"))
        .when(is_junk_member(F.col("entry_name")), F.lit(JUNK))
        .when(ext == PDF_EXTENSION, F.lit(PDF_UNSUPPORTED))
        .when(ext.isin(IMAGE_EXTENSIONS), F.lit(CANDIDATE))
        .otherwise(F.lit(UNSUPPORTED))
    )
    return members.withColumn("outcome", outcome).withColumn(
        "flattened_name",
        F.when(F.col("outcome").isin(CANDIDATE, PDF_UNSUPPORTED), flatten_filename(F.col("entry_name"))),
    )


_DECODED_FIELDS = [
    T.StructField("ok", T.BooleanType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("reason", T.StringType()),
]

_DECODED_ARROW = [
    ("ok", pa.bool_()),
    ("width", pa.int32()),
    ("height", pa.int32()),
    ("channels", pa.int32()),
    ("data", pa.binary()),
    ("reason", pa.string()),
]


def _decoded(content: bytes | None) -> tuple:
    """One value per decoded field; pictures for Spark's image source keep their bytes for now."""
    if content and not content.startswith((PNG_SIGNATURE, b"BM")):
        return None, None, None, None, content, OTHER_FORMAT
    try:
        pixels, rgba = decode_image(content)
        return True, int(pixels.shape[1]), int(pixels.shape[0]), 4 if rgba else 3, encode_png(pixels), None
    except (UndecodableImage, ValueError):
        return False, None, None, None, None, UNDECODABLE


def _normalize_batches(batches):
    """Decode the candidate rows of each batch; other rows pass through with null results."""
    for batch in batches:
        contents = batch.column("content")
        out = {name: [] for name, _ in _DECODED_ARROW}
        for i, outcome in enumerate(batch.column("outcome").to_pylist()):
            result = _decoded(contents[i].as_py()) if outcome == CANDIDATE else (None,) * len(_DECODED_ARROW)
            for (name, _), value in zip(_DECODED_ARROW, result):
                out[name].append(value)
        keep = [n for n in batch.schema.names if n != "content"]
        arrays = [batch.column(n) for n in keep] + [pa.array(out[n], t) for n, t in _DECODED_ARROW]
        yield pa.RecordBatch.from_arrays(arrays, names=keep + [n for n, _ in _DECODED_ARROW])


def normalize_images(screened: DataFrame) -> DataFrame:
    """Decode candidate members by content and re-encode them as PNG.

    Takes screened member rows (with ``outcome`` and ``content``) and returns
    them without ``content`` plus ok, width, height, channels, data and
    reason; only candidates are decoded, the other rows pass through so the
    archives are expanded once.  The result is checkpointed: PNG and BMP are
    decoded on the way, other formats afterwards by Spark's image source.
    """
    ship_package(screened.sparkSession)
    ensure_checkpoint_dir(screened.sparkSession)
    fields = [f for f in screened.schema.fields if f.name != "content"] + _DECODED_FIELDS
    known = screened.mapInArrow(_normalize_batches, T.StructType(fields)).checkpoint(eager=True)
    is_other = F.coalesce(F.col("reason") == OTHER_FORMAT, F.lit(False))
    other = known.where(is_other).withColumn("digest", F.sha1("data"))
    names = ["width", "height", "channels", "data"]
    decoded = other.drop(*names).join(decode_pictures(other), "digest", "left")
    decoded = decoded.withColumn("ok", F.col("data").isNotNull()).withColumn("reason", F.when(F.col("data").isNull(), UNDECODABLE))
    return known.where(~is_other).unionByName(decoded.select(known.columns).checkpoint(eager=True))


def register_tasks(
    uploads: DataFrame, tasks: DataFrame, now: datetime.datetime | None = None, by_path: bool = False
) -> DataFrame:
    """(path, task_id, name, status, created_at): one processing task per upload.

    Ids continue the task table; uploads are numbered by modification time,
    then path, or ``by_path`` alone.  ``created_at`` is one zone-less time taken once for the run.
    """
    stamp = (now or datetime.datetime.now()).strftime("%Y-%m-%d %H:%M:%S.%f")
    base = next_id_base(tasks)
    ranked = global_rank(
        uploads.select("path", "name", "modification_time"),
        [F.col("path").asc()] if by_path else [F.col("modification_time").asc(), F.col("path").asc()],
        name="_pos",
    )
    return ranked.select(
        "path",
        (F.lit(base) + F.col("_pos")).cast("bigint").alias("task_id"),
        "name",
        F.lit(PROCESSING).alias("status"),
        F.lit(stamp).cast("timestamp_ntz").alias("created_at"),
    )


# Target bytes of archive content per task for expansion and decoding.
BYTES_PER_TASK = 64 * 1024 * 1024


def work_partitions(uploads: DataFrame) -> tuple[int, int]:
    """Task counts for expansion and decoding, from the listing's byte lengths.

    Explicit counts keep CPU-heavy Python stages spread over the cluster;
    left to adaptive execution, small byte volumes would collapse into one task.
    """
    stats = uploads.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    archives, total = int(stats[0]), int(stats[1])
    parallel = uploads.sparkSession.sparkContext.defaultParallelism
    by_bytes = total // BYTES_PER_TASK + 1
    archive_parts = max(1, min(archives, max(parallel, by_bytes)))
    member_parts = max(parallel, 4 * by_bytes)
    return archive_parts, member_parts


@dataclass
class IngestResult:
    registered: DataFrame  # path, task_id, name, status (final), created_at
    images: DataFrame  # path, entry_index, task_id, image_id, original_filename, data, width, height, channels, status
    rejects: DataFrame  # path, entry_index, entry_name, reason
    outcomes: DataFrame  # path, name, accepted, status, member_count, image_count, skipped_count


def ingest_archives(
    archives: DataFrame,
    tasks: DataFrame,
    images: DataFrame,
    now: datetime.datetime | None = None,
    task_base: int | None = None,
    image_base: int | None = None,
    from_files: bool = False,
    by_path: bool = False,
) -> IngestResult:
    """Turn uploads into tasks and image rows continuing the current tables.

    ``archives`` holds the inbox listing; with ``from_files`` its ``content``
    is not used and the archives are read from their paths.  The decoded
    members are checkpointed once; ids, counts and rejects are all derived
    from that one materialisation.
    """
    ensure_checkpoint_dir(archives.sparkSession)
    uploads = read_archives(archives)
    registered = register_tasks(uploads, tasks, now, by_path)
    if task_base is not None:
        registered = registered.withColumn("task_id", F.col("task_id") - F.lit(next_id_base(tasks)) + F.lit(task_base))
    registered = registered.checkpoint(eager=True)
    archive_parts, member_parts = work_partitions(uploads)
    spread = uploads.repartition(archive_parts, "path")
    if from_files:
        # Archives stay in storage: list members from the central directories, then read
        # only the candidates, each task seeking to the members it was given.
        members = screen_entries(list_archive_members(spread))
        members = fetch_member_bytes(members.withColumn("_read", F.col("outcome") == CANDIDATE), "_read", partitions=member_parts).drop("_read")
    else:
        members = screen_entries(expand_archives(spread))
        # Decoding is the costly step: members of one large archive are spread over many tasks.
        members = members.repartition(member_parts, "path", "entry_index")
    everything = normalize_images(members)
    members = everything.where(F.col("error").isNull())
    bad = everything.where(F.col("error") == BAD_ARCHIVE).select("path").distinct()
    kept = members.where(F.col("ok")).join(registered.select("path", "task_id"), "path")
    base = next_id_base(images) if image_base is None else image_base
    # Only the keys are sorted and numbered; pixels join their number once.
    keys = kept.select("path", "entry_index", "task_id")
    numbered = global_rank(keys, [F.col("task_id").asc(), F.col("entry_index").asc()], name="_pos")
    new_images = kept.join(numbered.drop("task_id"), ["path", "entry_index"]).select(
        "path",
        "entry_index",
        "task_id",
        (F.lit(base) + F.col("_pos")).cast("bigint").alias("image_id"),
        F.col("flattened_name").alias("original_filename"),
        "data",
        "width",
        "height",
        "channels",
        F.lit(UNLABELED).alias("status"),
    )
    final_tasks = registered.join(bad.withColumn("_bad", F.lit(True)), "path", "left").select(
        "path",
        "task_id",
        "name",
        F.when(F.col("_bad"), F.lit(FAILED)).otherwise(F.lit(READY)).alias("status"),
        "created_at",
    )
    skipped = members.where(
        (F.col("outcome") != CANDIDATE) | ~F.coalesce(F.col("ok"), F.lit(False))
    ).select(
        "path",
        "entry_index",
        "entry_name",
        F.when(F.col("member_error") == OVERSIZED, F.lit(OVERSIZED))
        .when(F.col("outcome") == CANDIDATE, F.coalesce(F.col("reason"), F.lit(UNDECODABLE)))
        .otherwise(F.col("outcome"))
        .alias("reason"),
    )
    rejects = skipped.unionByName(
        bad.select(
            "path",
            F.lit(None).cast("int").alias("entry_index"),
            F.lit(None).cast("string").alias("entry_name"),
            F.lit(BAD_ARCHIVE).alias("reason"),
        )
    )
    counts = members.groupBy("path").agg(
        F.count(F.lit(1)).alias("member_count"),
        F.count_if(F.col("ok")).alias("image_count"),
        F.count_if(
            (F.col("outcome") == PDF_UNSUPPORTED) | ((F.col("outcome") == CANDIDATE) & ~F.col("ok"))
        ).alias("skipped_count"),
    )
    accepted = is_upload_name(F.col("name"))
    outcomes = (
        archives.select("path", "name")
        .join(final_tasks.select("path", F.col("status").alias("_status")), "path", "left")
        .join(counts, "path", "left")
        .select(
            "path",
            "name",
            accepted.alias("accepted"),
            F.when(accepted, F.col("_status")).alias("status"),
            *[
                F.when(accepted, F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)
                for c in ("member_count", "image_count", "skipped_count")
            ],
        )
    )
    return IngestResult(registered=final_tasks, images=new_images, rejects=rejects, outcomes=outcomes)

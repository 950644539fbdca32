"""Archives ingested continuously as they land in the upload inbox.

The stream reads inbox rows (the binaryFile listing schema: path, name,
modification_time, length, content), in production from
``readStream.format("binaryFile")`` and here from any folder of such rows.
Each micro-batch ingests the uploads it has not seen, with task and image
ids continuing the starting tables and every committed batch, and writes
the new tasks together with their images before committing.  A replayed
batch id finds its commit marker and adds nothing, and a path already
ingested by a committed batch is never ingested again.  Every few batches the
paths and ids seen so far are merged, so that a batch reads a bounded number
of folders.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxloom import schemas
from boxloom.operators import ingest
from boxloom.operators.changes import next_id_base
from boxloom.streaming import state as st
from boxloom.tables import ensure_checkpoint_dir

SNAPSHOT_EVERY = 16

_TASKS = "path string, task_id bigint, name string, status string, created_at timestamp_ntz"
_IMAGE_IDS = "path string, entry_index int, task_id bigint, image_id bigint"
_IMAGES = (
    "path string, entry_index int, task_id bigint, image_id bigint, original_filename string, data binary, "
    "width int, height int, channels int, status string"
)
_SEEN = "path string, task_id bigint, last_image bigint"


def committed_tasks(spark: SparkSession, state_dir: str) -> DataFrame:
    """Tasks registered by the committed micro-batches."""
    return st.read_parts(spark, st.committed_batches(state_dir), "tasks", _TASKS).drop("batch")


def committed_image_ids(spark: SparkSession, state_dir: str) -> DataFrame:
    """Image ids appended by the committed micro-batches."""
    return st.read_parts(spark, st.committed_batches(state_dir), "image_ids", _IMAGE_IDS).drop("batch")


def committed_images(spark: SparkSession, state_dir: str) -> DataFrame:
    """Image rows appended by the committed micro-batches."""
    return st.read_parts(spark, st.committed_batches(state_dir), "images", _IMAGES).drop("batch")


def process_archive_batch(
    spark: SparkSession,
    tasks: DataFrame,
    images: DataFrame,
    rows: DataFrame,
    batch_id: int,
    state_dir: str,
    from_files: bool = False,
) -> None:
    """Ingest one micro-batch of inbox rows and commit its tasks with their images."""
    if st.committed_attempt(state_dir, batch_id):
        return
    ensure_checkpoint_dir(spark)
    merged, later = st.batches_since(state_dir, "all_seen", batch_id)
    seen = st.read_parts(spark, [merged] if merged else [], "all_seen", _SEEN).unionByName(st.read_parts(spark, later, "seen", _SEEN)).drop("batch")
    task_base = max(next_id_base(tasks), next_id_base(seen.select(F.col("task_id").alias("id"))))
    image_base = max(next_id_base(images), next_id_base(seen.select(F.col("last_image").alias("id"))))
    fresh = rows.dropDuplicates(["path"]).join(seen, "path", "left_anti")
    fresh = fresh.select(*schemas.ARCHIVES.fieldNames()).checkpoint(eager=True)
    folder = st.new_attempt(state_dir, batch_id)
    if fresh.isEmpty():
        if len(later) + 1 >= SNAPSHOT_EVERY:
            seen.write.parquet(os.path.join(folder, "all_seen"))
        st.commit(folder)
        return
    result = ingest.ingest_archives(
        fresh,
        tasks,
        images,
        now=datetime.datetime.now(),
        task_base=task_base,
        image_base=image_base,
        from_files=from_files,
    )
    # The task rows and their image rows are written before the one commit marker.
    result.images.write.parquet(os.path.join(folder, "images"))
    written = spark.read.parquet(os.path.join(folder, "images"))
    written.select("path", "entry_index", "task_id", "image_id").write.parquet(os.path.join(folder, "image_ids"))
    result.registered.write.parquet(os.path.join(folder, "tasks"))
    result.rejects.write.parquet(os.path.join(folder, "rejects"))
    result.outcomes.write.parquet(os.path.join(folder, "outcomes"))
    last = written.groupBy("task_id").agg(F.max("image_id").alias("last_image"))
    spark.read.parquet(os.path.join(folder, "tasks")).join(last, "task_id", "left").select("path", "task_id", "last_image").write.parquet(os.path.join(folder, "seen"))
    if len(later) + 1 >= SNAPSHOT_EVERY:
        seen.unionByName(st.read_parts(spark, [folder], "seen", _SEEN).drop("batch")).write.parquet(os.path.join(folder, "all_seen"))
    st.commit(folder)


def start_ingest_stream(
    spark: SparkSession,
    source: str,
    tasks: DataFrame,
    images: DataFrame,
    state_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    source_format: str = "parquet",
) -> StreamingQuery:
    """Start ingesting from ``source``.

    ``source_format`` 'binaryFile' watches a folder of uploaded files (Spark
    does not list names starting with '_' or '.', nor zero-byte files);
    'parquet' reads rows of the inbox listing schema from Parquet files.
    """
    if source_format == "binaryFile":
        from boxloom.sources.archives import BINARY_FILE_LISTING, listing_to_archives

        reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_LISTING)
        reader = reader.option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # Only the listing is streamed; archives are read from their paths, member by member.
        listing = listing_to_archives(reader.load(source).select("path", "modificationTime", "length"))
        rows = listing.withColumn("content", F.lit(None).cast("binary"))
    else:
        reader = spark.readStream.schema(schemas.ARCHIVES)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        rows = reader.parquet(source)

    from_files = source_format == "binaryFile"

    def each(batch: DataFrame, batch_id: int) -> None:
        process_archive_batch(spark, tasks, images, batch, batch_id, state_dir, from_files)

    writer = rows.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_stream_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """(path, name, task_id, status, image_count) for every archive the stream ingested."""
    tasks = committed_tasks(spark, state_dir)
    counts = committed_image_ids(spark, state_dir).groupBy("path").agg(F.count(F.lit(1)).alias("image_count"))
    return tasks.join(counts, "path", "left").select(
        "path", "name", "task_id", "status", F.coalesce("image_count", F.lit(0)).cast("bigint").alias("image_count")
    )

"""Label catalogue edits applied as they arrive.

Each micro-batch drops edits whose seq was applied before, applies the rest to
the catalogue the batch before it left, and commits the new catalogue, its
rejects and its edits.  A batch with a seq below one already applied replays
the whole log from the starting catalogue, so the order of arrival never
matters.  A restart finds committed batches and applies nothing twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxloom import schemas
from boxloom.operators import changes
from boxloom.streaming import state as st
from boxloom.tables import Tables, ensure_checkpoint_dir

REJECTS = "seq bigint, op string, reason string"


class LabelState:
    """The catalogue, its rejects and the applied edits as of the last committed batch."""

    def __init__(self, spark: SparkSession, base: Tables, state_dir: str, before: int | None = None):
        folder, _ = st.batches_since(state_dir, "box_labels", before)
        if folder:
            self.labels = spark.read.schema(schemas.LABELS).parquet(os.path.join(folder, "box_labels"))
            self.rejects = spark.read.schema(REJECTS).parquet(os.path.join(folder, "rejects"))
            self.edits = spark.read.schema(schemas.LABEL_EDITS).parquet(os.path.join(folder, "edits"))
        else:
            self.labels = base.labels
            self.rejects = spark.createDataFrame([], REJECTS)
            self.edits = spark.createDataFrame([], schemas.LABEL_EDITS)


def process_label_batch(spark: SparkSession, base: Tables, edits: DataFrame, batch_id: int, state_dir: str) -> None:
    """Apply one micro-batch of label edits and commit the catalogue it leaves."""
    if st.committed_attempt(state_dir, batch_id):
        return
    ensure_checkpoint_dir(spark)
    before = LabelState(spark, base, state_dir, before=batch_id)
    fresh = changes.dedupe_log(edits).join(before.edits.select("seq"), "seq", "left_anti")
    fresh = fresh.select(schemas.LABEL_EDITS.fieldNames()).checkpoint(eager=True)
    log = before.edits.unionByName(fresh)
    first, last = fresh.agg(F.min("seq")).first()[0], before.edits.agg(F.max("seq")).first()[0]
    if first is not None and last is not None and first < last:
        result = changes.apply_label_edits(base.labels, base.annotations, log)
        rejects = result.rejects
    else:
        result = changes.apply_label_edits(before.labels, base.annotations, fresh)
        rejects = before.rejects.unionByName(result.rejects)
    folder = st.new_attempt(state_dir, batch_id)
    for name, table in (("box_labels", result.labels), ("rejects", rejects), ("edits", log)):
        table.write.parquet(os.path.join(folder, name))
    st.commit(folder)


def start_label_stream(
    spark: SparkSession,
    source: str,
    base: Tables,
    state_dir: str,
    checkpoint: str,
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over label edit files in ``source``; ``LabelState`` reads its results."""
    rows = spark.readStream.schema(schemas.LABEL_EDITS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)

    def each(batch: DataFrame, batch_id: int) -> None:
        process_label_batch(spark, base, batch, batch_id, state_dir)

    writer = rows.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()

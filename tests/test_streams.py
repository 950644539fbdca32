"""Streams equal the batch jobs, across restarts, repeats and late pieces."""

import os
import tempfile

from pyspark.sql import Row
from pyspark.sql import functions as F

from boxloom import schemas
from boxloom.operators import changes, ingest, reports
from boxloom.streaming import edits as edit_stream
from boxloom.streaming import ingest as ingest_stream
from boxloom.tables import Tables, load_tables, read_table
from tests.conftest import data_dir


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_edit_stream_equals_batch_with_restart_and_late_piece(spark):
    root = data_dir("odd")
    base = load_tables(spark, root)
    log = read_table(spark, root, "annotation_edits")
    work = _folder()
    inbox, state, checkpoint = (os.path.join(work, n) for n in ("inbox", "state", "checkpoint"))
    bounds = log.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1]
    cut1, cut2 = lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3
    pieces = [
        log.where(F.col("seq") <= cut1),
        log.where(F.col("seq") > cut2),
        # Arrives last although its seqs come in the middle; also repeats two rows of the first piece.
        log.where((F.col("seq") > cut1) & (F.col("seq") <= cut2)).unionByName(log.where(F.col("seq") <= lo + 1)),
    ]
    for phase, piece in enumerate(pieces):
        piece.coalesce(1).write.parquet(os.path.join(inbox, f"piece={phase}"))
        query = edit_stream.start_edit_stream(spark, inbox + "/*", base, state, checkpoint, max_files_per_trigger=1)
        query.awaitTermination()
    final = edit_stream.EditState(spark, base, state)
    want = changes.apply_annotation_edits(base, log)
    assert sorted(final.annotations().collect()) == sorted(want.annotations.collect())
    assert sorted(final.rejects().collect()) == sorted(want.rejects.collect())
    images, tasks = final.statuses()
    assert sorted(images.select("id", "status").collect()) == sorted(want.images.select("id", "status").collect())
    assert sorted(tasks.select("id", "status").collect()) == sorted(want.tasks.select("id", "status").collect())
    assert sorted(final.task_progress().collect()) == sorted(reports.task_progress(base.tasks, want.images).collect())
    assert sorted(final.label_counts().collect()) == sorted(reports.label_counts(want.annotations, base.labels).collect())


def test_edit_stream_incremental_pieces_in_order(spark):
    root = data_dir("sf0.001")
    base = load_tables(spark, root)
    log = read_table(spark, root, "annotation_edits")
    work = _folder()
    inbox, state, checkpoint = (os.path.join(work, n) for n in ("inbox", "state", "checkpoint"))
    seqs = sorted(r.seq for r in log.select("seq").distinct().collect())
    thirds = [seqs[: len(seqs) // 3], seqs[len(seqs) // 3 : 2 * len(seqs) // 3], seqs[2 * len(seqs) // 3 :]]
    for i, part in enumerate(thirds):
        log.where(F.col("seq").isin(part)).coalesce(1).write.parquet(os.path.join(inbox, f"piece={i}"))
    query = edit_stream.start_edit_stream(spark, inbox + "/*", base, state, checkpoint, max_files_per_trigger=1)
    query.awaitTermination()
    # A second start over the same inbox and checkpoint finds nothing new.
    query = edit_stream.start_edit_stream(spark, inbox + "/*", base, state, checkpoint, max_files_per_trigger=1)
    query.awaitTermination()
    final = edit_stream.EditState(spark, base, state)
    want = changes.apply_annotation_edits(base, log)
    assert sorted(final.annotations().collect()) == sorted(want.annotations.collect())
    assert sorted(final.label_counts().collect()) == sorted(reports.label_counts(want.annotations, base.labels).collect())


def test_ingest_stream_restart_never_duplicates(spark, monkeypatch):
    monkeypatch.setattr(ingest_stream, "SNAPSHOT_EVERY", 2)
    root = data_dir("sf0.01")
    base = load_tables(spark, root)
    uploads = read_table(spark, root, "archives")
    work = _folder()
    inbox, state, checkpoint = (os.path.join(work, n) for n in ("inbox", "state", "checkpoint"))
    ordered = [r.path for r in uploads.orderBy("modification_time", "path").select("path").collect()]
    half = ordered[: len(ordered) // 2]
    uploads.where(F.col("path").isin(half)).coalesce(1).write.parquet(os.path.join(inbox, "piece=0"))
    edit = ingest_stream.start_ingest_stream(spark, inbox + "/*", base.tasks, base.images, state, checkpoint)
    edit.awaitTermination()
    # The rest arrives, together with a repeat of the first piece under another file.
    uploads.where(~F.col("path").isin(half)).coalesce(1).write.parquet(os.path.join(inbox, "piece=1"))
    uploads.where(F.col("path").isin(half)).coalesce(1).write.parquet(os.path.join(inbox, "piece=2"))
    # One file at a time: the repeat meets what the first two batches were merged into.
    again = ingest_stream.start_ingest_stream(spark, inbox + "/*", base.tasks, base.images, state, checkpoint, max_files_per_trigger=1)
    again.awaitTermination()
    report = ingest_stream.ingest_stream_report(spark, state).collect()
    accepted = ingest.read_archives(uploads).count()
    assert len(report) == accepted == len({r.path for r in report})
    start = base.tasks.agg(F.max("id")).first()[0]
    assert len({r.task_id for r in report}) == accepted and min(r.task_id for r in report) > start
    images = ingest_stream.committed_images(spark, state)
    assert images.select("image_id").distinct().count() == images.count()
    batch = ingest.ingest_archives(uploads, base.tasks, base.images)
    want = {r.path: r.n for r in batch.images.groupBy("path").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {r.path: r.image_count for r in report if r.image_count} == want
    statuses = {r.path: r.status for r in batch.registered.collect()}
    assert {r.path: r.status for r in report} == statuses


def test_ingest_stream_from_an_inbox_folder(spark):
    import io
    import zipfile

    import numpy as np

    from boxloom import schemas
    from boxloom.sources.pixels import encode_png

    def archive(n):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as z:
            for i in range(n):
                z.writestr(f"d/img_{i}.png", encode_png(np.full((3, 4, 3), i, np.uint8)))
            z.writestr("d/readme.txt", b"made up for the test")
        return buffer.getvalue()

    work = _folder()
    inbox, state, checkpoint = (os.path.join(work, n) for n in ("inbox", "state", "checkpoint"))
    os.makedirs(inbox)
    tasks = spark.createDataFrame([], schemas.TASKS)
    images = spark.createDataFrame([], schemas.IMAGES)
    for round_, files in enumerate([{"a.zip": archive(2), "b.ZIP": archive(1)}, {"c.zip": archive(3), "d.zip": b"not a zip"}]):
        for name, content in files.items():
            with open(os.path.join(inbox, name), "wb") as handle:
                handle.write(content)
        query = ingest_stream.start_ingest_stream(
            spark, inbox, tasks, images, state, checkpoint, source_format="binaryFile"
        )
        query.awaitTermination()
    report = {r.name: r for r in ingest_stream.ingest_stream_report(spark, state).collect()}
    assert set(report) == {"a.zip", "c.zip", "d.zip"}
    assert (report["a.zip"].image_count, report["c.zip"].image_count, report["d.zip"].status) == (2, 3, "failed")
    assert sorted(r.task_id for r in report.values()) == [1, 2, 3]
    ids = sorted(r.image_id for r in ingest_stream.committed_images(spark, state).collect())
    assert ids == [1, 2, 3, 4, 5]


def test_edit_stream_compaction_snapshots(spark, monkeypatch):
    monkeypatch.setattr(edit_stream, "SNAPSHOT_EVERY", 2)
    root = data_dir("sf0.001")
    base = load_tables(spark, root)
    log = read_table(spark, root, "annotation_edits")
    work = _folder()
    inbox, state, checkpoint = (os.path.join(work, n) for n in ("inbox", "state", "checkpoint"))
    seqs = sorted(r.seq for r in log.select("seq").distinct().collect())
    step = max(1, len(seqs) // 5)
    for i in range(5):
        part = seqs[i * step : (i + 1) * step] if i < 4 else seqs[4 * step :]
        log.where(F.col("seq").isin(part)).coalesce(1).write.parquet(os.path.join(inbox, f"piece={i}"))
    replays = []
    monkeypatch.setattr(edit_stream, "_replay_log", lambda *args: replays.append(args))
    query = edit_stream.start_edit_stream(spark, inbox + "/*", base, state, checkpoint, max_files_per_trigger=1)
    query.awaitTermination()
    final = edit_stream.EditState(spark, base, state)
    # Five batches, the second and fourth merged: only the fifth follows the snapshot, and nothing was replayed.
    assert "batch=000000000003" in final.snapshot and len(final.later) == 1 and not replays
    assert all("batch=000000000003" in f or "batch=000000000004" in f for part in (final.annotations(), final.applied_seqs()) for f in part.inputFiles() if state in f)
    want = changes.apply_annotation_edits(base, log)
    assert sorted(final.annotations().collect()) == sorted(want.annotations.collect())
    assert sorted(final.rejects().collect()) == sorted(want.rejects.collect())
    images, _ = final.statuses()
    assert sorted(images.select("id", "status").collect()) == sorted(want.images.select("id", "status").collect())
    assert sorted(final.task_progress().collect()) == sorted(reports.task_progress(base.tasks, want.images).collect())
    assert sorted(final.label_counts().collect()) == sorted(reports.label_counts(want.annotations, base.labels).collect())


def test_edit_batches_broadcast_small_tables_only(spark, monkeypatch):
    from boxloom.session import MOST_BROADCAST

    name = "spark.sql.autoBroadcastJoinThreshold"
    before, seen = spark.conf.get(name), []
    write = edit_stream._write_changes

    def watched(current, fresh, *rest):
        seen.extend([spark.conf.get(name), fresh.sparkSession.conf.get(name)])
        write(current, fresh, *rest)

    monkeypatch.setattr(edit_stream, "_write_changes", watched)
    root, work = data_dir("sf0.001"), _folder()
    read_table(spark, root, "annotation_edits").write.parquet(os.path.join(work, "inbox", "piece=0"))
    places = [os.path.join(work, n) for n in ("state", "checkpoint")]
    edit_stream.start_edit_stream(spark, os.path.join(work, "inbox", "*"), load_tables(spark, root), *places).awaitTermination()
    assert seen == [str(MOST_BROADCAST)] * 2 and spark.conf.get(name) == before


def test_edit_batch_sends_no_table_through_the_driver(spark, monkeypatch):
    box = Row(x=1.0, y=2.0, width=3.0, height=4.0)
    base = Tables(
        spark.createDataFrame([(1, "a.zip", "ready", None)], schemas.TASKS),
        spark.createDataFrame([Row(id=i, task_id=1, status="labeled") for i in (1, 2, 3)]),
        spark.createDataFrame([(1, "Cat")], schemas.LABELS),
        spark.createDataFrame([(i, i, 1, box) for i in (1, 2)], schemas.ANNOTATIONS),
    )
    edits = [Row(1, "delete", 1, None, None, None, None), Row(2, "add", None, 3, 1, box, None)]
    plans, write = {}, edit_stream._write

    def watched(df, folder, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        write(df, folder, name)

    monkeypatch.setattr(edit_stream, "_write", watched)
    state = os.path.join(_folder(), "state")
    edit_stream.process_edit_batch(spark, base, spark.createDataFrame(edits, schemas.ANNOTATION_EDITS), 0, state, 10)
    assert {"added", "deleted", "image_status", "task_status", "progress_delta", "label_delta"} <= plans.keys()
    assert [name for name, plan in plans.items() if "Broadcast" in plan] == []
    final = edit_stream.EditState(spark, base, state)
    assert sorted((r.id, r.image_id) for r in final.annotations().collect()) == [(2, 2), (3, 3)]
    assert [tuple(r) for r in final.task_progress().collect()] == [(1, 3, 2)]

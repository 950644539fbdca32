"""Random edit logs: the batched replay equals applying edits one at a time."""

import random

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from boxloom import schemas
from boxloom.operators import changes
from boxloom.operators import replay as replays
from boxloom.operators.replay import replay
from boxloom.tables import Tables
from tests import brute

BOX = Row(x=1.0, y=2.0, width=3.0, height=4.0)

edit = st.one_of(
    st.tuples(st.just("add"), st.integers(1, 3)),
    st.tuples(st.just("delete"), st.integers(1, 9)),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    start=st.lists(st.integers(1, 8), unique=True, max_size=5),
    log=st.lists(edit, min_size=1, max_size=14),
    batch=st.integers(1, 5),
)
def test_batched_replay_equals_sequential(spark, start, log, batch):
    ann_rows = [(i, 1, 7, BOX) for i in sorted(start)]
    edits = []
    for seq, (op, value) in enumerate(log, start=1):
        if op == "add":
            edits.append((seq, "add", None, value, 7, BOX, None))
        else:
            edits.append((seq, "delete", value, None, None, None, None))
    tables = Tables(
        spark.createDataFrame([], schemas.TASKS),
        spark.createDataFrame([(1, 1, "a.png", None, "labeled", 4, 4), (2, 1, "b.png", None, "unlabeled", 4, 4)], schemas.IMAGES),
        spark.createDataFrame([], schemas.LABELS),
        spark.createDataFrame(ann_rows, schemas.ANNOTATIONS),
    )
    result = changes.apply_annotation_edits(tables, spark.createDataFrame(edits, schemas.ANNOTATION_EDITS), batch)
    got = sorted((r.id, r.image_id) for r in result.annotations.collect())
    cols = ["seq", "op", "annotation_id", "image_id", "label_id", "bounding_box", "submitted_at"]
    frame = pd.DataFrame([(s, o, a, i, l, None if b is None else b.asDict(), t) for s, o, a, i, l, b, t in edits], columns=cols)
    start_frame = pd.DataFrame([(i, 1, 7, BOX.asDict()) for i in sorted(start)], columns=["id", "image_id", "label_id", "bounding_box"])
    rows, rejects = brute.replay_annotation_edits(frame, start_frame, {1, 2})
    assert got == sorted((k, v[0]) for k, v in rows.items())
    assert {r.seq: r.reason for r in result.rejects.collect()} == {k: v[1] for k, v in rejects.items()}


label_edit = st.one_of(
    st.tuples(st.just("add"), st.sampled_from(["Cat", "cat", "CAT ", "Dog", "dog", "", "Bird"])),
    st.tuples(st.just("delete"), st.integers(1, 7)),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    start=st.lists(st.sampled_from(["Cat", "Dog", "Ant"]), unique=True, max_size=3),
    log=st.lists(label_edit, min_size=1, max_size=10),
    batch=st.integers(1, 4),
    used=st.sets(st.integers(1, 7), max_size=3),
)
def test_batched_label_replay_equals_sequential(spark, start, log, batch, used):
    labels = spark.createDataFrame([(i + 1, name) for i, name in enumerate(start)], schemas.LABELS)
    annotations = spark.createDataFrame([(100 + u, 1, u, None) for u in sorted(used)], schemas.ANNOTATIONS)
    rows = []
    for seq, (op, value) in enumerate(log, start=1):
        rows.append((seq, "add", value, None, None) if op == "add" else (seq, "delete", None, value, None))
    result = changes.apply_label_edits(labels, annotations, spark.createDataFrame(rows, schemas.LABEL_EDITS), batch)
    want, want_rejects = brute.replay_label_edits(
        pd.DataFrame(rows, columns=["seq", "op", "name", "label_id", "submitted_at"]), labels.toPandas(), set(used)
    )
    assert {r.id: r.name for r in result.labels.collect()} == want
    assert {r.seq: (r.op, r.reason) for r in result.rejects.collect()} == want_rejects


def test_long_log_equals_sequential(spark):
    """Thousands of edits around the largest id, where deletes make later adds reuse ids."""
    rng, present, top = random.Random(5), {*range(1, 400, 3)}, 400
    edits, new_ids, rejected = [], {}, set()
    start = spark.createDataFrame([(i, None) for i in present], "id bigint, key string")
    for seq in range(3000):
        largest = max(present, default=0)
        if rng.random() < 0.5:
            edits.append((seq, "add", None, None))
            new_ids[seq] = largest + 1
            present.add(largest + 1)
        else:
            target = rng.choice([largest, largest - 1, rng.randint(1, top + 200)])
            edits.append((seq, "delete", target, None))
            if target in present:
                present.remove(target)
            else:
                rejected.add(seq)
    log = spark.createDataFrame(edits, "seq bigint, op string, target bigint, key string")
    done = replay(log, start, "absent", chunk_rows=100)
    rows = done.outcomes.collect()
    assert len(rows) == len(edits)
    assert {r.seq: r.new_id for r in rows if r.new_id is not None} == new_ids
    assert {r.seq for r in rows if not r.accepted} == rejected
    kept = {r.id for r in start.join(done.deleted_ids, "id", "left_anti").collect()}
    assert kept | {r.new_id for r in rows if r.alive} == present


def test_sorting_tasks_follow_the_number_of_edits(spark, monkeypatch):
    """Each sorting task sends sampled keys to the driver, so a small log must not get one for every shuffle partition."""
    rank, asked = replays.global_rank, []

    def watched(rows, order, name="rank", partitions=None):
        asked.append(partitions)
        return rank(rows, order, name, partitions)

    monkeypatch.setattr(replays, "global_rank", watched)
    start = spark.createDataFrame([(7, None)], "id bigint, key string")
    log = spark.createDataFrame([(seq, "add", None, None) for seq in range(25)], "seq bigint, op string, target bigint, key string")
    for most in (replays.SORT_ROWS, 10):
        monkeypatch.setattr(replays, "SORT_ROWS", most)
        done = replay(log, start, "absent")
        assert {r.seq: r.new_id for r in done.outcomes.collect()} == {seq: 8 + seq for seq in range(25)}
    assert asked == [1, 3]

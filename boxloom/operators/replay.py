"""Outcome of an ordered edit log: which edits succeed, and the ids that adds get.

A new id is one above the largest id present at that moment, so deleting the
largest lets the next add reuse it.  Few edits depend on that order:

* the largest stored id that no edit can delete is a floor: no add gets an id
  at or below it, so a delete down there succeeds if it is the first one to
  name a stored id;
* no id ever exceeds the stored maximum plus the number of adds, so deletes
  above that fail;
* adds between two remaining deletes get consecutive ids, so only their number
  counts.

Joins settle all of these.  The remaining edits, called steps, stream in order
through one task that holds the gaps they leave and nothing else.  Where names
must be unique, adds of a contested name and deletes that free one are steps too.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from boxloom.operators.ordering import global_rank
from boxloom.session import ship_package
from boxloom.tables import ensure_checkpoint_dir

#: Consecutive edits that are numbered together.
CHUNK_ROWS = 1_000_000
#: Edits that one task sorts. Spark samples the sort keys of every task on the driver, so
#: their number follows the log: a small batch of a stream is sorted by a single task.
SORT_ROWS = 100_000

EXISTS = "exists"
IN_USE = "in_use"

_STEP = ["place", "seq", "op", "target", "key", "used"]
_WALKED = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("target", T.LongType()),
        T.StructField("new_id", T.LongType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("reason", T.StringType()),
        T.StructField("place", T.LongType()),
        T.StructField("shift", T.LongType()),
        T.StructField("until", T.LongType()),
    ]
)


class PresentIds:
    """Ids as ranges in rising order, and the ids missing inside them."""

    def __init__(self):
        self.starts: list[int] = []
        self.ends: list[int] = []
        self.gone: set[int] = set()

    def largest(self) -> int:
        return self.ends[-1] if self.ends else 0

    def load(self, value: int) -> None:
        """Take in a stored id; they must come in rising order."""
        if not self.ends or value > self.ends[-1]:
            self.starts.append(value)
            self.ends.append(value)

    def add(self, count: int) -> None:
        """The next ``count`` ids above the largest."""
        if not count:
            return
        if self.ends:
            self.ends[-1] += count
        else:
            self.starts.append(1)
            self.ends.append(count)

    def __contains__(self, value: int) -> bool:
        i = bisect_right(self.starts, value) - 1
        return i >= 0 and value <= self.ends[i] and value not in self.gone

    def remove(self, value: int) -> None:
        self.gone.add(value)
        while self.ends and self.ends[-1] in self.gone:
            self.gone.remove(self.ends[-1])
            self.ends[-1] -= 1
            if self.ends[-1] < self.starts[-1]:
                self.starts.pop()
                self.ends.pop()


def _walker(missing: str):
    """A function over sorted steps; rows at place 0 are stored ids and come first."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(_WALKED)
        ids, names, names_of = PresentIds(), Counter(), {}
        before = None  # the latest result; its reach ends at the next step

        def hold(target: int, key: str | None) -> None:
            if key is not None:
                names[key] += 1
                names_of.setdefault(target, []).append(key)

        def start() -> dict:
            return {"place": -1, "shift": ids.largest()}

        last = 0
        for batch in batches:
            done = []
            for place, seq, op, target, key, used in zip(*(batch.column(c).to_pylist() for c in _STEP)):
                if place == 0:
                    if target is not None:
                        ids.load(target)
                        hold(target, key)
                    continue
                before = before or start()
                done.append(before | {"until": place})
                ids.add(place - last - 1)
                last, new_id, reason = place, None, None
                if op == "add":
                    if names[key]:
                        reason = EXISTS
                    else:
                        ids.add(1)
                        new_id = ids.largest()
                        hold(new_id, key)
                elif target not in ids:
                    reason = missing
                elif used:
                    reason = IN_USE
                else:
                    ids.remove(target)
                    names.subtract(names_of.pop(target, ()))
                before = {"seq": seq, "target": target, "new_id": new_id, "accepted": reason is None, "reason": reason}
                before |= {"place": place, "shift": ids.largest() - place}
            yield pa.RecordBatch.from_pylist(done, schema)
        yield pa.RecordBatch.from_pylist([before or start()], schema)

    return walk


def _judged_adds(adds: DataFrame, stored: DataFrame, lasting: DataFrame) -> DataFrame:
    """Adds with ``step`` and a settled ``reason``, by what else bears their name."""
    keys = adds.groupBy("key").agg((F.count("*") > 1).alias("again"))
    held = stored.select("key").distinct().withColumn("held", F.lit(True))
    kept = lasting.select("key").distinct().withColumn("kept", F.lit(True))
    keys = keys.join(held, "key", "left").join(kept, "key", "left")
    clash = F.col("kept").isNotNull()
    return adds.join(keys, "key").select(
        *adds.columns, (~clash & (F.col("again") | F.col("held").isNotNull())).alias("step"), F.when(clash, EXISTS).alias("reason")
    )


@dataclass
class ReplayResult:
    """Outcome of an ordered replay: one row per edit, plus the ids that were deleted."""

    outcomes: DataFrame  # seq, new_id, accepted, alive, reason
    deleted_ids: DataFrame  # id (distinct ids with an accepted delete)


def replay(
    log: DataFrame, stored: DataFrame, missing: str, used_ids: DataFrame | None = None, unique_names: bool = False, chunk_rows: int = CHUNK_ROWS
) -> ReplayResult:
    """Outcome of ``log`` (seq, op, target, key) applied in seq order to ``stored`` (id, key).

    ``log`` holds adds and deletes with distinct seqs and every field they need.
    Deletes of an absent id fail with reason ``missing``, those of an id in
    ``used_ids`` (id) with ``in_use``.  With ``unique_names`` an add fails with
    ``exists`` while a row with its key is present.
    """
    spark = log.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    adds = log.where(F.col("op") == "add")
    deletes = log.where(F.col("op") == "delete")
    named = deletes.groupBy(F.col("target").alias("id")).agg(F.min("seq").alias("first"))
    if used_ids is None:
        named = named.withColumn("used", F.lit(False))
    else:
        named = named.join(used_ids.distinct().withColumn("used", F.lit(True)), "id", "left").fillna(False, ["used"])
    present = stored.select("id").join(named, "id", "left_semi").distinct().withColumn("stored", F.lit(True))
    named = named.join(present, "id", "left").fillna(False, ["stored"]).checkpoint()

    leaving = named.where(F.col("stored") & ~F.col("used"))
    lasting = stored.join(leaving, "id", "left_anti")
    marked = stored.select("id").join(leaving.select("id", "stored"), "id", "left")
    floor, largest = marked.agg(F.max(F.when(F.col("stored").isNull(), F.col("id"))), F.max("id")).first()
    edits, n_adds = log.agg(F.count("*"), F.count_if(F.col("op") == "add")).first()
    limit = max(largest or 0, 0) + n_adds
    above = F.lit(True) if floor is None else F.col("target") > floor

    succeeds = F.col("stored") & ~F.col("used") & (F.col("seq") == F.col("first"))
    in_order = above & (F.col("target") <= limit)
    judged = deletes.join(named.withColumnRenamed("id", "target"), "target").select(
        *log.columns,
        "used",
        ((in_order | succeeds) if unique_names else in_order).alias("step"),
        F.when(F.col("stored") & F.col("used"), IN_USE).when(~succeeds, missing).alias("reason"),
    )
    if unique_names:
        adds = _judged_adds(adds, stored, lasting)
    else:
        adds = adds.withColumns({"step": F.lit(False), "reason": F.lit(None).cast("string")})
    judged = judged.unionByName(adds.withColumn("used", F.lit(False)))
    free = (F.col("op") == "add") & F.col("reason").isNull()
    settled = judged.where(~F.col("step") & ~free)

    placed = global_rank(judged.where(F.col("step") | free).drop("reason"), [F.col("seq").asc()], name="place", partitions=1 + edits // SORT_ROWS)
    known = stored.join(leaving, "id", "left_semi").select(F.col("id").alias("target"), "key")
    known = known if unique_names else known.where(above)
    known = known.unionByName(spark.range(1).select(F.lit(floor).cast("bigint").alias("target"), F.lit(None).cast("string").alias("key")))
    steps = placed.where("step").select(*_STEP).unionByName(known.withColumn("place", F.lit(0)), allowMissingColumns=True)
    walked = steps.repartition(1).sortWithinPartitions("place", "target").mapInArrow(_walker(missing), _WALKED).checkpoint()

    # A free add's id is its place plus the shift that the latest step before it left.
    chunk = lambda place: F.floor(place / F.lit(chunk_rows))
    reach = walked.select("shift", (chunk(F.col("place")) + 1).alias("a"), chunk(F.coalesce("until", F.lit(edits))).alias("b"))
    carried = reach.where("a <= b").select(F.explode(F.sequence("a", "b")).alias("chunk"), F.col("shift").alias("carried"))
    latest = F.last("shift", ignorenulls=True).over(Window.partitionBy("chunk").orderBy("place"))
    numbered = placed.select("seq", "step", "place", chunk(F.col("place")).alias("chunk")).join(walked.select("place", "shift"), "place", "left")
    numbered = numbered.withColumn("latest", latest).where(~F.col("step")).join(carried, "chunk", "left")

    null_id = F.lit(None).cast("bigint")
    outcomes = (
        settled.select("seq", "target", null_id.alias("new_id"), F.col("reason").isNull().alias("accepted"), "reason")
        .unionByName(walked.where(F.col("seq").isNotNull()).select("seq", "target", "new_id", "accepted", "reason"))
        .unionByName(
            numbered.select(
                "seq",
                null_id.alias("target"),
                (F.col("place") + F.coalesce("latest", "carried")).alias("new_id"),
                F.lit(True).alias("accepted"),
                F.lit(None).cast("string").alias("reason"),
            )
        )
        .checkpoint()
    )
    gone = outcomes.where(F.col("accepted") & F.col("new_id").isNull()).groupBy("target").agg(F.max("seq").alias("gone"))
    ends = outcomes.drop("target").join(gone.withColumnRenamed("target", "new_id"), "new_id", "left")
    alive = F.col("new_id").isNotNull() & (F.col("gone").isNull() | (F.col("gone") < F.col("seq")))
    return ReplayResult(
        outcomes=ends.select("seq", "new_id", "accepted", alive.alias("alive"), "reason"),
        deleted_ids=gone.select(F.col("target").alias("id")),
    )

"""Shuffling rows into shards of exactly equal size.

A uniform shuffle moves a random number of rows from each partition to each
shard; together these numbers follow the multivariate hypergeometric law.  They
are drawn first, so every shard gets its exact size.  Each partition then
permutes its rows and deals them out by those numbers, and each shard permutes
what it received.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxloom.llm.common import written

ROWS_PER_TASK = 100_000


def hypergeometric(rng: np.random.Generator, good: int, total: int, draws: int) -> int:
    """How many of ``draws`` balls, taken from ``total``, are among the ``good`` ones.

    Sums the probabilities outwards from the mode, so any size of ``total`` works.
    """
    low, high = max(0, draws - (total - good)), min(good, draws)
    if low == high:
        return low
    mode = min(max((draws + 1) * (good + 1) // (total + 2), low), high)
    spread = int(12 * (draws * good / total * (1 - good / total)) ** 0.5) + 40
    a, b = max(low, mode - spread), min(high, mode + spread)
    k = np.arange(a, b, dtype=float)
    steps = np.log((good - k) / (k + 1)) + np.log((draws - k) / (total - good - draws + k + 1))
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.cumsum(np.exp(weights - weights.max()))
    return a + int(np.searchsorted(weights, rng.random() * weights[-1], "right"))


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard, for shard sizes at most one apart."""
    rng, total = np.random.default_rng(seed), sum(rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for left in rows:
        line, open_ = [], sum(room)
        for s, size in enumerate(room):
            n = hypergeometric(rng, size, open_, left) if left else 0
            line.append(n)
            open_ -= size
            left -= n
        room = [r - n for r, n in zip(room, line)]
        matrix.append(line)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, *, seed: int = 0, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, its place in the shard, without gaps from 0.

    Shards differ by one row at most; with fewer rows than shards, some stay
    empty.  All columns are carried through, so pass keys rather than payloads.
    Nulls and repeated rows are rows like any other.  Columns named ``shard`` or
    ``slot`` are replaced.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    spark, total = rows.sparkSession, rows.count()
    parts = max(1, -(-total // rows_per_task), min(total, spark.sparkContext.defaultParallelism))
    drawn = rows.select(F.struct(*kept).alias("row"), F.floor(F.rand(seed) * parts).alias("part"), F.rand(seed + 1).alias("first"), F.rand(seed + 2).alias("second"))
    drawn = written(drawn, "shards")

    sizes = {r["part"]: r["count"] for r in drawn.groupBy("part").count().toLocalIterator()}
    matrix = communication_matrix([sizes.get(p, 0) for p in range(parts)], shards, seed)
    ends = [(p, np.cumsum(line).tolist()) for p, line in enumerate(matrix)]
    dealt = spark.createDataFrame(ends, "part long, ends array<long>")
    place = F.row_number().over(Window.partitionBy("part").orderBy("first"))
    sent = drawn.withColumn("place", place).join(dealt, "part")
    sent = sent.select("row", "second", F.size(F.filter("ends", lambda end: end < F.col("place"))).alias("shard"))

    bins = max(1, -(-total // (shards * rows_per_task)), spark.sparkContext.defaultParallelism // shards * 2)
    sent = written(sent.withColumn("bin", F.floor(F.col("second") * bins)), "shards")
    before = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sent.groupBy("shard", "bin").count().select("shard", "bin", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    rank = F.row_number().over(Window.partitionBy("shard", "bin").orderBy("second"))
    placed = sent.withColumn("rank", rank).join(offsets, ["shard", "bin"])
    return placed.select("row.*", "shard", (F.col("offset") + F.col("rank") - 1).alias("slot"))

"""Exact top-k search by inner product, with thresholds read off score histograms.

Queries and vectors are packed into blocks, and every query block meets every
vector block once per pass.  Vector blocks are dealt into lanes, at most one for
each task of a shuffle, and query blocks are copied once for each lane.  A pass
counts each query's scores in equal bins; the bin that holds the k-th highest
score becomes the range of the next pass.  Once few scores lie at or above a
bin, only those are fetched and ranked.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxloom.llm.common import written
from boxloom.session import ship_package, usual_partitions

BINS = 256
QUERIES_PER_BLOCK = 256
VECTORS_PER_BLOCK = 2048
BLOCKS_PER_LANE = 4
FETCHED = 4
LONG = np.iinfo(np.int64)

BLOCK = "ids binary, numbers binary, width int"


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Ids and whole-number vectors of up to ``size`` rows per row; shorter vectors end in zeros."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a in range(0, len(batch), size):
                some = batch.iloc[a : a + size]
                width = max(map(len, some["vector"]))
                numbers = np.zeros((len(some), width))
                for line, v in zip(numbers, some["vector"]):
                    line[: len(v)] = v
                yield pd.DataFrame({"ids": [some["id"].to_numpy(np.int64).tobytes()], "numbers": [numbers.tobytes()], "width": [width]})

    return rows.mapInPandas(pack, BLOCK)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; beyond 64 bits they stop at the largest number."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(width, 1) < 2**53:
        return (a @ b.T).astype(np.int64)
    exact = np.array([[int(x) for x in line] for line in a], object).reshape(a.shape) @ np.array([[int(x) for x in line] for line in b], object).reshape(b.shape).T
    return np.clip(exact, LONG.min, LONG.max).astype(np.int64)


def _unpack(row, ids: str, numbers: str, width: str) -> tuple[np.ndarray, np.ndarray]:
    names = np.frombuffer(row[ids], np.int64)
    return names, np.frombuffer(row[numbers]).reshape(len(names), row[width])


def _scores(row) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids, scores, and which pairs are a query with itself."""
    asked, a = _unpack(row, "q_ids", "q_numbers", "q_width")
    ids, b = _unpack(row, "ids", "numbers", "width")
    return asked, ids, products(a, b), asked[:, None] == ids[None, :]


def _by_block(summary: Callable[[Iterator[pd.Series]], pd.DataFrame]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """``summary`` of all neighbouring rows with the same query block, with that ``block``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for _, row in batch.iterrows())
        for block, some in itertools.groupby(rows, key=lambda row: row["block"]):
            found = summary(some)
            found.insert(0, "block", block)
            yield found

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int, *, key: str = "vec_id", vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best rows for each query.

    Components become floor(``scale`` x value); the score is their inner
    product, ties go to the smaller key, and a row never finds its own key.
    Rows with a null key, or a vector that is null or holds null or non-finite
    components, take no part.  Repeated keys are each found.
    """
    ship_package(vectors.sparkSession)
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & fine)
    given = usable.select(F.col(key).cast("long").alias("id"), numbers.alias("vector"), is_query.alias("asks"))
    found = written(_blocks(given.select("id", "vector"), VECTORS_PER_BLOCK), "topk")
    n_lanes = min(-(-found.count() // BLOCKS_PER_LANE) or 1, usual_partitions(vectors.sparkSession))
    found = found.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(n_lanes).cast("long")))
    asked = given.where("asks").dropDuplicates(["id"]).select("id", "vector")
    n_queries = asked.count()
    packed = _blocks(asked.repartition(max(1, -(-n_queries // QUERIES_PER_BLOCK))), QUERIES_PER_BLOCK)
    queries = written(packed.select(F.monotonically_increasing_id().alias("block"), F.col("ids").alias("q_ids"), F.col("numbers").alias("q_numbers"), F.col("width").alias("q_width")), "topk")
    lanes = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_lanes - 1).cast("long"))).alias("lane")

    def met(state: DataFrame) -> DataFrame:
        """Every query block beside every vector block; those of a lane follow each other.

        Spark takes the size of ``state`` for that of all its copies, so it must not choose to broadcast them.
        """
        return state.select("*", lanes).hint("merge").join(found, "lane")

    def extremes(rows: Iterator[pd.Series]) -> pd.DataFrame:
        lows, highs = [], []
        for row in rows:
            _, _, scores, own = _scores(row)
            lows.append(np.where(own, LONG.max, scores).min(axis=1))
            highs.append(np.where(own, LONG.min, scores).max(axis=1))
        low, high = np.min(lows, axis=0), np.max(highs, axis=0)
        return pd.DataFrame({"place": np.arange(len(low)), "low": low, "high": high})

    ranges = met(queries).mapInPandas(_by_block(extremes), "block long, place long, low long, high long")
    ranges = ranges.groupBy("block", "place").agg(F.min("low").alias("low"), F.max("high").alias("high")).withColumn("above", F.lit(0).cast("long"))

    def counts(rows: Iterator[pd.Series]) -> pd.DataFrame:
        total = 0
        for row in rows:
            _, _, scores, own = _scores(row)
            low, high = (np.asarray(row[c], np.int64)[:, None] for c in ("lows", "highs"))
            step = np.maximum((high.astype(float) - low) // BINS + 1, 1).astype(np.int64)
            inside = (scores >= low) & (scores <= high) & ~own
            where, _ = np.nonzero(inside)
            total += np.bincount(where * BINS + ((scores - low) // step)[inside], minlength=len(low) * BINS)
        cells = np.flatnonzero(total)
        return pd.DataFrame({"place": cells // BINS, "bin": cells % BINS, "n": total[cells]})

    while True:
        ranges = written(ranges, "topk")
        lines = F.transform(F.array_sort(F.collect_list(F.struct("place", "low", "high"))), lambda x: x["low"])
        state = ranges.groupBy("block").agg(lines.alias("lows"), F.transform(F.array_sort(F.collect_list(F.struct("place", "low", "high"))), lambda x: x["high"]).alias("highs"))
        state = written(queries.hint("merge").join(state, "block"), "topk")
        open_ = ranges.agg(F.max((F.col("high") > F.col("low")) & (F.coalesce(F.col("inside"), F.lit(2**62)) > FETCHED * k) if "inside" in ranges.columns else F.col("high") > F.col("low"))).first()[0]
        if not open_:
            break
        histogram = met(state).mapInPandas(_by_block(counts), "block long, place long, bin long, n long").groupBy("block", "place", "bin").agg(F.sum("n").alias("n"))
        from_top = Window.partitionBy("block", "place").orderBy(F.desc("bin"))
        whole = Window.partitionBy("block", "place")
        summed = histogram.join(ranges.select("block", "place", "low", "high", "above"), ["block", "place"])
        summed = summed.withColumn("reached", F.col("above") + F.sum("n").over(from_top)).withColumn("all", F.col("above") + F.sum("n").over(whole))
        hit = (F.col("reached") >= F.least(F.lit(k), "all")) & (F.col("reached") - F.col("n") < F.least(F.lit(k), "all"))
        step = F.greatest(F.floor((F.col("high").cast("double") - F.col("low")) / BINS) + 1, F.lit(1))
        low = F.col("low") + F.col("bin") * step
        ranges = summed.where(hit).select("block", "place", low.alias("low"), F.least("high", low + step - 1).alias("high"), (F.col("reached") - F.col("n")).alias("above"), F.col("n").alias("inside"))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                asked, ids, scores, own = _scores(row)
                q, v = np.nonzero((scores >= np.asarray(row["lows"], np.int64)[:, None]) & ~own)
                best = pd.DataFrame({"query_id": asked[q], "vec_id": ids[v], "score": scores[q, v]})
                yield best.sort_values(["score", "vec_id"], ascending=[False, True]).groupby("query_id").head(k)

    best = met(state).mapInPandas(fetch, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Helpers shared by the corpus operators."""

from __future__ import annotations

import contextlib
import functools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from boxloom.session import ship_package
from boxloom.tables import fresh_output_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Texts handed to a Python function at once, in bytes; a longer text comes alone.
SLICE_BYTES = 2 << 20

#: What separates words: the six ASCII white-space characters.
SPACE = r"[\x20\x09-\x0D]+"


@contextlib.contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read again.

    Later steps then start from files that every executor reaches, so a lost
    executor costs only its own tasks, and non-deterministic partitioning
    upstream is fixed once.  The shuffle files of the write are freed with it.
    """
    spark = df.sparkSession
    path = fresh_output_dir(spark, job)
    with _shuffles_freed(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def learning_split(key: Column, parts: int, held_out: int) -> Column:
    """True for rows whose CRC-32 of the key's text falls into the held-out part."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == held_out, F.lit(False))


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, the same ones in every run; all of them if it has fewer."""
    total = df.count()
    if total <= rows:
        return df
    share = int(rows / total * (1 << 40))
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 40)) < share)


def join_counted(rows: DataFrame, counted: DataFrame, on: list[str], times: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with a table of one row per key, safe for keys that hold many of the rows.

    Column ``times`` of ``counted`` says how often its key occurs in ``rows``,
    and ``total`` how many rows there are.  Keys above a 100,000th of all rows
    number fewer than 100,000, so they are broadcast; the others are shuffled.
    """
    often = F.col(times) > total / 100_000
    hot = F.broadcast(counted.where(often))
    rest = rows.join(F.broadcast(counted.where(often).select(*on)), on, "left_anti")
    return rows.join(hot, on).unionByName(rest.join(counted.where(~often), on))


def window_minima(hashes: np.ndarray, span: int) -> np.ndarray:
    """Place of the smallest of each ``span`` neighbouring hashes, the leftmost of equals.

    Takes fewer than 2**24 hashes, which are compared by their upper 40 bits.
    """
    low = np.uint64((1 << 24) - 1)
    count = len(hashes) - span + 1
    full = np.full(-(-len(hashes) // span) * span + span, np.uint64(2**64 - 1))
    full[: len(hashes)] = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    blocks = full.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:count], ahead[span - 1 : span - 1 + count]) & low).astype(np.int64)


#: Bytes hashed at once; a longer word is hashed on its own.
HASHED_BYTES = 1 << 16
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)


@functools.cache
def _hash_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, powers of the base, and their inverses."""
    letters = np.random.Generator(np.random.PCG64(1)).integers(0, 1 << 64, 256, np.uint64)
    powers = np.array([[1], [1]], np.uint64).repeat(HASHED_BYTES + 1, axis=1)
    powers[:, 1:] = np.array([[_BASE], [_INVERSE]], np.uint64)
    return letters, *np.multiply.accumulate(powers, axis=1)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words ``data[start:end]``, which follow each other without overlap."""
    letters, powers, inverses = _hash_tables()
    found, done = np.empty(len(starts), np.uint64), 0
    while done < len(starts):
        at = starts[done]
        stop = np.searchsorted(ends, at + HASHED_BYTES, "right")
        if stop == done:
            found[done] = xxhash.xxh3_64_intdigest(data[at : ends[done]].tobytes())
            done += 1
            continue
        part = letters[data[at : ends[stop - 1]]]
        part *= powers[: len(part)]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(part, dtype=np.uint64)])
        first = starts[done:stop] - at
        found[done:stop] = (sums[ends[done:stop] - at] - sums[first]) * inverses[first]
        done = stop
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xFF51AFD7ED558CCD)
    found ^= found >> np.uint64(32)
    return found


_SPACES = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


def split_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts end to end with a line break after each; starts and ends of their words; number of words of each text."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    space = np.concatenate([[True], _SPACES[data], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    stops = np.cumsum([len(t) + 1 for t in texts])
    return data, starts, ends, np.diff(np.searchsorted(starts, stops), prepend=0)


def distinct_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The distinct words of ``data``, told apart by their hashes, and which of them each word is."""
    _, first, which = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
    whole = data.tobytes()
    return [whole[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())], which


def gather(values: np.ndarray, lengths: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Stretches ``which`` of ``values``, end to end; ``lengths`` divide ``values`` into stretches."""
    begin = np.cumsum(lengths) - lengths
    sizes = lengths[which]
    done = np.cumsum(sizes) - sizes
    return values[np.repeat(begin[which] - done, sizes) + np.arange(sizes.sum())]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` with about ``most`` bytes each."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes + 16) // most
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    yield from ((a, b) for a, b in zip(edges, edges[1:]) if b > a)


def with_text_results(docs: DataFrame, text: str, keep: Sequence[str] | None, results: str, start: Callable[[], Callable[[list[str | None]], list]]) -> DataFrame:
    """Columns ``keep`` (default: all) of ``docs`` and what a function makes of whole texts.

    ``start`` runs once per task and returns that function; it takes a list of
    texts and returns one list or Arrow array for each column named in the DDL
    string ``results``.  Columns of ``docs`` with those names are replaced.
    """
    ship_package(docs.sparkSession)
    added = StructType.fromDDL(results)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added.names]
    width = len(kept)
    given = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)], F.col(f"`{text}`").cast("string").alias("text"))
    schema = StructType([*[StructField(c, f.dataType) for c, f in zip(kept, given.schema)], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        function, target = start(), to_arrow_schema(added)
        names = [*kept, *target.names]
        for batch in batches:
            texts = batch.column(width)
            for a, b in slices(texts):
                made = function(texts.slice(a, b - a).to_pylist())
                arrays = [x if isinstance(x, pa.Array) else pa.array(x, f.type) for x, f in zip(made, target)]
                yield pa.RecordBatch.from_arrays([*(c.slice(a, b - a) for c in batch.columns[:width]), *arrays], names)

    return given.mapInArrow(run, schema)

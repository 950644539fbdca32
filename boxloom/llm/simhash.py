"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints that differ in at most three bits differ in at most one
bit in one of their halves.  Each distinct fingerprint is therefore stored under
both halves, and looks up every value within one flipped bit of its own halves;
what the table returns is checked over all 64 bits.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxloom.llm.common import with_text_results, written
from boxloom.llm.components import connected_components

HALF = 32
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)


def shingle_hashes(text: str | None, words: int, seed: int) -> list[int]:
    """XXH64 of each run of ``words`` words, repeats included; a shorter text is one run."""
    found = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if len(found) <= words:
        return [xxhash.xxh64_intdigest(b" ".join(found), seed)] if found else []
    digest, line = xxhash.xxh64_intdigest, b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    return [digest(line[a:b], seed) for a, b in zip(starts[: len(found) - words + 1].tolist(), ends[words - 1 :].tolist())]


def fingerprint(hashes: list[int]) -> int:
    """Bit i is 1 if it is set in over half the hashes; 0 for no hashes."""
    if not hashes:
        return 0
    octets = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
    if len(octets) < 2048:
        ones = np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    else:
        ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(octets)).tobytes(), "big")


def fingerprints(docs: DataFrame, *, text: str = "text", keep: list[str] | None = None, words: int = 3, seed: int = 42) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``fingerprint``, each text's SimHash as a signed 64-bit number."""

    def simhash(texts: list[str | None]) -> list[np.ndarray]:
        return [np.array([fingerprint(shingle_hashes(t, words, seed)) for t in texts], np.uint64).view(np.int64)]

    return with_text_results(docs, text, keep, "fingerprint long", lambda: simhash)


def _flips(half: Column) -> Column:
    """The 32-bit value and its 32 neighbours at one flipped bit."""
    return F.concat(F.array(half), F.array(*[half.bitwiseXOR(F.lit(1 << i)) for i in range(HALF)]))


def links(prints: DataFrame, *, max_bits: int = 3) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of distinct fingerprints that differ in at most ``max_bits`` <= 3 bits.

    A pair may come twice, once for each half in which it is close.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    halves = prints.select("fp", F.shiftrightunsigned("fp", HALF).alias("high"), F.col("fp").bitwiseAND((1 << HALF) - 1).alias("low"))
    table = halves.select("fp", F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("high").alias("value")), F.struct(F.lit(1).alias("side"), F.col("low").alias("value")))).alias("k")).select("fp", "k.*")
    asked = table.select("fp", "side", F.explode(_flips(F.col("value"))).alias("value"))
    right = table.select(F.col("fp").alias("other"), "side", "value")
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= max_bits
    return asked.join(right, ["side", "value"]).where((F.col("fp") < F.col("other")) & near).select(F.col("fp").alias("a"), F.col("other").alias("b"))


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = 3, max_bits: int = 3, seed: int = 42) -> DataFrame:
    """Per row of ``docs``: its key, ``fingerprint`` (long) and ``component_id``.

    The component is named by the smallest key reachable over links of at most
    ``max_bits`` differing bits.  Null, empty and white-space texts have
    fingerprint 0 and link like any other.  Repeated rows stay repeated; rows
    with a null key are kept and never name a component unless all its keys are
    null.  Only the key and text columns are read.
    """
    named = fingerprints(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), keep=["key"], words=words, seed=seed)
    named = written(named.withColumnRenamed("fingerprint", "fp"), "simhash")
    prints = written(named.groupBy("fp").agg(F.min("key").alias("least")), "simhash")
    groups = connected_components(links(prints, max_bits=max_bits), "a", "b")
    joined = prints.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    final = joined.select("fp", "component").join(least, "component").select("fp", "component_id")
    return named.join(final, "fp").select(F.col("key").alias(key), F.col("fp").alias("fingerprint"), "component_id")

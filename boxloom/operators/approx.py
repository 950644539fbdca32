"""Label counts from a mergeable frequent-items sketch, in one pass.

``approx_top_k`` keeps a bounded map of heavy hitters per partition and
merges the maps, so no shuffle carries annotation rows.  Its count error is
at most about 3.5 N / M for a map of M items; while the distinct labels fit
in the map the counts are exact.  Unknown labels are removed before the
sketch by a semi join with the label catalogue, so they never take a slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP_LABELS = 5
# Map size for the top-k sketch: error about 3.5 N / 8192, well under 0.005 N.
TOP_K_MAP_ITEMS = 8192


def _known_label_ids(annotations: DataFrame, labels: DataFrame) -> DataFrame:
    return annotations.select("label_id").join(
        labels.select(F.col("id").alias("label_id")), "label_id", "left_semi"
    )


# Items the per-label sketch tracks: its error is about 3.5 / 65,536 of the rows.
LABEL_MAP_ITEMS = 1 << 16


def _sketch_counts(known: DataFrame, k: int, map_items: int) -> DataFrame:
    sketch = known.agg(F.expr(f"approx_top_k(label_id, {int(k)}, {int(map_items)})").alias("top"))
    return sketch.select(F.explode("top").alias("e")).select(
        F.col("e.item").cast("bigint").alias("label_id"), F.col("e.count").cast("bigint").alias("approx_count")
    )


def approx_top_labels(annotations: DataFrame, labels: DataFrame, n: int = TOP_LABELS) -> DataFrame:
    """(rank, label_id, name, approx_count) of the n most used known labels."""
    counts = _sketch_counts(_known_label_ids(annotations, labels), n, TOP_K_MAP_ITEMS)
    named = counts.join(labels.select(F.col("id").alias("label_id"), "name"), "label_id")
    w = Window.orderBy(F.col("approx_count").desc(), F.col("label_id").asc())
    return named.withColumn("rank", F.row_number().over(w).cast("bigint")).select(
        "rank", "label_id", "name", "approx_count"
    )


def approx_label_counts(annotations: DataFrame, labels: DataFrame) -> DataFrame:
    """(label_id, name, approx_count) for every known label in use.

    One sketch of fixed size estimates the counts.  Labels in use that it has
    dropped are rarer than its error, and count 1.
    """
    known = _known_label_ids(annotations, labels)
    counts = _sketch_counts(known, LABEL_MAP_ITEMS, LABEL_MAP_ITEMS)
    used = labels.select(F.col("id").alias("label_id"), "name").join(known.distinct(), "label_id", "left_semi")
    return used.join(counts, "label_id", "left").select(
        "label_id", "name", F.coalesce("approx_count", F.lit(1)).cast("bigint").alias("approx_count")
    )

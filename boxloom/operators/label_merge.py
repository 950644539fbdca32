"""Merging catalogue labels whose names differ only by case or surrounding white space."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxloom.operators.audits import normalized_label_name


@dataclass
class LabelMerge:
    labels: DataFrame  # the catalogue without the labels merged away
    annotations: DataFrame  # every annotation, with the label ids that stay
    changes: DataFrame  # id, old_label_id, label_id


def merge_label_variants(labels: DataFrame, annotations: DataFrame) -> LabelMerge:
    """Keep the lowest id of each group of equal names and move the others' annotations to it.

    Only the labels that go are joined to the annotations; unknown label ids stay.
    """
    keyed = labels.withColumn("_key", normalized_label_name(F.col("name")))
    kept = keyed.groupBy("_key").agg(F.min("id").alias("kept_id"))
    gone = keyed.join(kept, "_key").where(F.col("id") != F.col("kept_id")).select(F.col("id").alias("label_id"), "kept_id")
    moved = annotations.join(gone, "label_id", "left")
    new_label = F.coalesce("kept_id", "label_id").alias("label_id")
    return LabelMerge(
        labels=labels.join(gone.select(F.col("label_id").alias("id")), "id", "left_anti").select(labels.columns),
        annotations=moved.select(*[new_label if c == "label_id" else F.col(c) for c in annotations.columns]),
        changes=annotations.join(gone, "label_id").select(
            "id", F.col("label_id").alias("old_label_id"), F.col("kept_id").alias("label_id")
        ),
    )

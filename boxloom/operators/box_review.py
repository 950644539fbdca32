"""Reviews of drawn boxes: conflicting overlaps and the spread of box sizes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxloom.functions.boxes import BOX_FIELDS, box_is_complete

PERCENTILES = (5, 25, 50, 75, 95)

# Slack for rounding in logarithms of box sides.
_SLACK = 1e-9


def box_is_finite(box: Column) -> Column:
    """True when all four fields are set and neither infinite nor NaN."""
    finite = box_is_complete(box)
    for name in BOX_FIELDS:
        finite = finite & (F.abs(box[name]) < F.lit(math.inf))
    return finite


def _cell_number(position: Column, level: Column) -> Column:
    return F.floor(position / F.pow(F.lit(2.0), level + 2))


def _cells(centre: Column, side: Column, min_iou: float) -> Column:
    """The (level, cell) pairs under which one axis of a box can meet a partner.

    Two boxes that reach ``min_iou`` have sides within a factor 1 / min_iou of
    each other, and their centres are less than the longer side apart.  They
    meet at the level of the longer side, in the cell of the centres' midpoint.
    """
    size = F.log2(side)
    levels = F.sequence(F.floor(size - _SLACK), F.floor(size + (_SLACK - math.log2(min_iou))))

    def at(level: Column) -> Column:
        reach = F.pow(F.lit(2.0), level)
        numbers = F.sequence(_cell_number(centre - reach, level), _cell_number(centre + reach, level))
        return F.transform(numbers, lambda number: F.struct(level.alias("level"), number.alias("number")))

    return F.flatten(F.transform(levels, at))


def overlapping_box_conflicts(images: DataFrame, annotations: DataFrame, min_iou: float = 0.5) -> DataFrame:
    """Pairs of boxes on one existing image, under different labels, that overlap by ``min_iou`` or more.

    Boxes are joined on image, size level and grid cell, so an image with very
    many boxes spreads over many keys and distant boxes are never compared.
    Each pair meets in exactly one cell.
    """
    box = F.col("bounding_box")
    usable = annotations.where(box_is_finite(box) & (box["width"] > 0) & (box["height"] > 0))
    boxes = usable.join(images.select(F.col("id").alias("image_id")), "image_id", "left_semi").select(
        "image_id", "id", "label_id", *[box[name].alias(name) for name in BOX_FIELDS]
    )
    placed = (
        boxes.withColumn("cx", F.col("x") + F.col("width") / 2)
        .withColumn("cy", F.col("y") + F.col("height") / 2)
        .withColumn("across", F.explode(_cells(F.col("cx"), F.col("width"), min_iou)))
        .withColumn("down", F.explode(_cells(F.col("cy"), F.col("height"), min_iou)))
    )
    a, b = placed.alias("a"), placed.alias("b")
    same_cell = (
        (F.col("a.image_id") == F.col("b.image_id"))
        & (F.col("a.across") == F.col("b.across"))
        & (F.col("a.down") == F.col("b.down"))
    )

    def meets(cell: str, centre: str, side: str) -> Column:
        level = F.floor(F.log2(F.greatest(f"a.{side}", f"b.{side}")) - _SLACK)
        midpoint = F.col(f"a.{centre}") / 2 + F.col(f"b.{centre}") / 2
        return (F.col(f"a.{cell}.level") == level) & (F.col(f"a.{cell}.number") == _cell_number(midpoint, level))

    def shared(start: str, side: str) -> Column:
        ends = [F.col(f"{t}.{start}") + F.col(f"{t}.{side}") for t in "ab"]
        return F.greatest(F.least(*ends) - F.greatest(f"a.{start}", f"b.{start}"), F.lit(0.0))

    both = shared("x", "width") * shared("y", "height")
    either = F.col("a.width") * F.col("a.height") + F.col("b.width") * F.col("b.height") - both
    pairs = a.join(
        b,
        same_cell
        & (F.col("a.id") < F.col("b.id"))
        & (F.col("a.label_id") != F.col("b.label_id"))
        & meets("across", "cx", "width")
        & meets("down", "cy", "height"),
    )
    return pairs.select(
        F.col("a.id").alias("id_a"),
        F.col("b.id").alias("id_b"),
        F.col("a.image_id").alias("image_id"),
        F.col("a.label_id").alias("label_id_a"),
        F.col("b.label_id").alias("label_id_b"),
        F.try_divide(both, either).alias("iou"),
    ).where(F.col("iou") >= min_iou)


def box_size_distribution(images: DataFrame, annotations: DataFrame, labels: DataFrame) -> DataFrame:
    """Exact quantiles of clipped box width, height and area per known label, in pixels.

    Equal sizes are counted first, so the ordered pass over a much-used label
    sees one row per size that occurs, not one per box.
    """
    box = F.col("bounding_box")

    def clipped(position: Column, frame: str) -> Column:
        # Clipped before truncation, so that no box is too large for an integer.
        return F.least(F.greatest(position, F.lit(0.0)), F.col(frame).cast("double")).cast("long")

    framed = (
        annotations.where(box_is_finite(box))
        .join(labels.select(F.col("id").alias("label_id"), "name"), "label_id")
        .join(images.select(F.col("id").alias("image_id"), F.col("width").alias("w"), F.col("height").alias("h")), "image_id")
    )
    sides = framed.select(
        "label_id",
        "name",
        (clipped(box["x"] + box["width"], "w") - clipped(box["x"], "w")).alias("width"),
        (clipped(box["y"] + box["height"], "h") - clipped(box["y"], "h")).alias("height"),
    ).where("width > 0 and height > 0")
    sizes = sides.withColumn("area", F.col("width") * F.col("height")).unpivot(
        ["label_id", "name"], ["width", "height", "area"], "measure", "size"
    )
    counts = sizes.groupBy("label_id", "name", "measure", "size").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("label_id", "name", "measure")
    ranked = counts.withColumn("up_to", F.sum("n").over(group.orderBy("size"))).withColumn("total", F.sum("n").over(group))
    quantiles = [
        F.min(F.when(F.col("up_to") * 100 >= F.col("total") * p, F.col("size"))).alias(f"p{p:02d}") for p in PERCENTILES
    ]
    return ranked.groupBy("label_id", "name", "measure").agg(F.sum("n").alias("box_count"), *quantiles)

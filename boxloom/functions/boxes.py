"""Box geometry as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blur radii are limited to this range.
MIN_BLUR_RADIUS = 1
MAX_BLUR_RADIUS = 50

BOX_FIELDS = ("x", "y", "width", "height")


def box_is_complete(box: Column) -> Column:
    """True when the box and all four of its fields are set."""
    cond = box.isNotNull()
    for name in BOX_FIELDS:
        cond = cond & box[name].isNotNull()
    return F.coalesce(cond, F.lit(False))


def _trunc_int(value: Column) -> Column:
    # Double to int truncates toward zero; values beyond the int range give null.
    return value.try_cast("int")


def pixel_box(box: Column) -> dict[str, Column]:
    """Integer pixel rectangle of a fractional box.

    ``left = trunc(x)``, ``top = trunc(y)``, ``right = trunc(x + width)`` and
    ``bottom = trunc(y + height)``; the sums come first.  Right and bottom are
    exclusive.  Nothing is clamped.  A null box or field makes all four null.
    """
    ok = box_is_complete(box)
    left = _trunc_int(box["x"])
    top = _trunc_int(box["y"])
    right = _trunc_int(box["x"] + box["width"])
    bottom = _trunc_int(box["y"] + box["height"])
    return {
        "left": F.when(ok, left),
        "top": F.when(ok, top),
        "right": F.when(ok, right),
        "bottom": F.when(ok, bottom),
    }


def yolo_box(box: Column, width: Column, height: Column) -> dict[str, Column]:
    """YOLO centre and size fractions, unclamped; zero frame sides give null."""
    w = width.cast("double")
    h = height.cast("double")
    return {
        "x_center": F.try_divide(box["x"] + box["width"] / F.lit(2.0), w),
        "y_center": F.try_divide(box["y"] + box["height"] / F.lit(2.0), h),
        "width_norm": F.try_divide(box["width"], w),
        "height_norm": F.try_divide(box["height"], h),
    }


def six_decimals(value: Column) -> Column:
    """Fixed-point text with six decimals, rounded half-even from the exact double.

    ``format_number`` rounds the exact binary value; its grouping commas are
    removed.  ``format_string('%.6f')`` would round differently.
    """
    return F.regexp_replace(F.format_number(value, 6), ",", "")


def yolo_line(class_idx: Column, yolo: dict[str, Column]) -> Column:
    """Class number and the four YOLO values at six decimals, space-separated."""
    return F.concat_ws(
        " ",
        class_idx.cast("string"),
        six_decimals(yolo["x_center"]),
        six_decimals(yolo["y_center"]),
        six_decimals(yolo["width_norm"]),
        six_decimals(yolo["height_norm"]),
    )


def clamp_radius(radius: Column) -> Column:
    """Blur radius limited to 1..50; a null radius stays null."""
    return F.when(
        radius.isNotNull(),
        F.greatest(F.lit(MIN_BLUR_RADIUS), F.least(radius, F.lit(MAX_BLUR_RADIUS))),
    ).cast("int")

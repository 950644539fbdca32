"""File-name rules as Column expressions.

The extension of a path is the text from the last dot of its last
``/``-segment to the end, where dots at the start of that segment do not
count; the stem is everything before it, so ``stem || extension`` is the
whole name.  Lengths count characters, not bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extensions accepted from uploaded archives as images, compared ignoring case.
IMAGE_EXTENSIONS = [".jpg", ".jpeg", ".png", ".tiff", ".bmp"]
# Accepted from archives but never decoded.
PDF_EXTENSION = ".pdf"

_EXTENSION_PATTERN = r"(?s)^(?:.*/)?\.*[^./][^/]*(\.[^./]*)\z"


def extension(path: Column) -> Column:
    """Extension with its dot, or '' when the last segment has none."""
    return F.when(path.isNotNull(), F.regexp_extract(path, _EXTENSION_PATTERN, 1))


def stem(path: Column) -> Column:
    """The name without its extension."""
    return F.left(path, F.char_length(path) - F.char_length(extension(path)))


def last_segment(path: Column) -> Column:
    """The text after the last "/"."""
    return F.substring_index(path, "/", -1)


def flatten_filename(path: Column) -> Column:
    """Stored image name of an archive member: 'a/b/c.jpeg' gives 'a_b_c.png'."""
    return F.concat(F.translate(stem(path), "/", "_"), F.lit(".png"))


def is_junk_member(name: Column) -> Column:
    """Folders, macOS resource forks and dot files; files inside dot folders are kept."""
    return name.startswith("__MACOSX/") | name.endswith("/") | last_segment(name).startswith(".")


def dataset_root(task_name: Column) -> Column:
    """'../' plus the task name with every '.zip' removed, case-sensitively."""
    return F.concat(F.lit("../"), F.replace(task_name, F.lit(".zip"), F.lit("")))


def image_member_path(filename: Column) -> Column:
    """'images/' plus the stored file name."""
    return F.concat(F.lit("images/"), filename)


def label_member_path(filename: Column) -> Column:
    """'labels/' plus the stem and '.txt'."""
    return F.concat(F.lit("labels/"), stem(filename), F.lit(".txt"))


def crop_member_name(filename: Column, annotation_id: Column) -> Column:
    """Stem, '_crop_', the annotation id and '.png'."""
    return F.concat(stem(filename), F.lit("_crop_"), annotation_id.cast("string"), F.lit(".png"))


def is_upload_name(name: Column) -> Column:
    """Inbox files that count as uploads: names ending '.zip', case-sensitively."""
    return F.coalesce(name.endswith(".zip"), F.lit(False))


def split_name_columns(path: Column) -> tuple[Column, Column]:
    """(stem, extension) of a path."""
    return stem(path), extension(path)

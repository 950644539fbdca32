"""Spark schemas of the stored tables and of the shapes the jobs return."""

from pyspark.sql import types as T

BOX = T.StructType(
    [
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("width", T.DoubleType()),
        T.StructField("height", T.DoubleType()),
    ]
)

TASKS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

IMAGES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("task_id", T.LongType()),
        T.StructField("original_filename", T.StringType()),
        T.StructField("data", T.BinaryType()),
        T.StructField("status", T.StringType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
    ]
)

LABELS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)

ANNOTATIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("image_id", T.LongType()),
        T.StructField("label_id", T.LongType()),
        T.StructField("bounding_box", BOX),
    ]
)

ANNOTATION_EDITS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("annotation_id", T.LongType()),
        T.StructField("image_id", T.LongType()),
        T.StructField("label_id", T.LongType()),
        T.StructField("bounding_box", BOX),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

LABEL_EDITS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("label_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

TASK_REMOVALS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("task_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

REGION_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("task_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("label_ids", T.ArrayType(T.LongType())),
        T.StructField("blur_radius", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

# The columns a binaryFile listing of the upload inbox gives.
ARCHIVES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Produced files, the common shape every file-writing job returns.
FILES = T.StructType(
    [
        T.StructField("task_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)

TABLE_SCHEMAS = {
    "tasks": TASKS,
    "images": IMAGES,
    "box_labels": LABELS,
    "annotations": ANNOTATIONS,
    "annotation_edits": ANNOTATION_EDITS,
    "label_edits": LABEL_EDITS,
    "task_removals": TASK_REMOVALS,
    "region_requests": REGION_REQUESTS,
    "archives": ARCHIVES,
}

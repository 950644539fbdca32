"""The core tables as CSV files, in the layout the labelling service saves.

Each table is written with a header, no index column and its columns in
order; ``created_at`` as 'YYYY-MM-DD HH:MM:SS.ffffff', pixels as unbroken
base64 and boxes as dict literals.  Nulls are empty fields and empty
strings are written quoted, so the two stay apart; leading and trailing
spaces are kept.  Spark writes a table as a folder of part files, each with
its header, and reads the folder back as one table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxloom import schemas
from boxloom.functions.codecs import format_box, format_created_at, from_base64, parse_box, parse_created_at, to_base64
from boxloom.sources.packaging import filesystem_for

CORE_TABLES = ["tasks", "images", "box_labels", "annotations"]

# Written to the label file when no saved labels exist.
DEFAULT_LABELS = [(1, "Cat"), (2, "Dog")]

_WRITE_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Unquoted empty fields are nulls; quoted empty fields are empty strings.
_READ_OPTIONS = dict(_WRITE_OPTIONS, multiLine=True, nullValue="\u0001", mode="PERMISSIVE")


def csv_path(folder: str, table: str) -> str:
    """Where a table is saved below a folder."""
    return os.path.join(folder, f"{table}.csv")


def to_csv_columns(table: str, df: DataFrame) -> DataFrame:
    """The text form of one core table."""
    if table == "tasks":
        return df.select("id", "name", "status", format_created_at(F.col("created_at")).alias("created_at"))
    if table == "images":
        return df.select(
            "id", "task_id", "original_filename", to_base64(F.col("data")).alias("data"), "status", "width", "height"
        )
    if table == "annotations":
        return df.select("id", "image_id", "label_id", format_box(F.col("bounding_box")).alias("bounding_box"))
    return df.select("id", "name")


def write_table_csv(table: str, df: DataFrame, folder: str) -> str:
    """Write one core table in the saved CSV layout; returns its path."""
    path = csv_path(folder, table)
    to_csv_columns(table, df).write.mode("errorifexists").options(**_WRITE_OPTIONS).csv(path)
    return path


def save_tables_csv(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write every core table as CSV below ``folder``; (table, rows_written) per table."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name in CORE_TABLES:
        path = write_table_csv(name, tables[name], folder)
        written = spark.read.options(**_READ_OPTIONS).schema(_text_schema(name)).csv(path).count()
        rows.append((name, written))
    return spark.createDataFrame(rows, "table string, rows_written bigint")


def _text_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schemas.TABLE_SCHEMAS[table].fields])


def saved_file_state(path: str) -> str:
    """'missing', 'zero_bytes' or 'present' for a saved table file or folder."""
    from pyarrow import fs as pafs

    filesystem, local = filesystem_for(path)
    info = filesystem.get_file_info(local)
    if info.type == pafs.FileType.NotFound:
        return "missing"
    if info.type == pafs.FileType.File:
        return "zero_bytes" if info.size == 0 else "present"
    parts = filesystem.get_file_info(pafs.FileSelector(local, recursive=True))
    data = [p for p in parts if p.type == pafs.FileType.File and not os.path.basename(p.path).startswith((".", "_"))]
    return "present" if any(p.size for p in data) else "zero_bytes"


def read_table_csv(spark: SparkSession, table: str, path: str) -> tuple[DataFrame, DataFrame]:
    """(table, rejects) read back with the table's types.

    Ids and sizes are cast with ``try_cast``; boxes, timestamps and base64
    pixels are parsed, and rows whose text does not parse keep a null in
    that column and appear in ``rejects`` as (table, id, reason).
    A missing or zero-byte file gives an empty table.
    """
    schema = schemas.TABLE_SCHEMAS[table]
    empty_rejects = spark.createDataFrame([], "table string, id bigint, reason string")
    if saved_file_state(path) != "present":
        return spark.createDataFrame([], schema), empty_rejects
    text = spark.read.options(**_READ_OPTIONS).schema(_text_schema(table)).csv(path)
    cols = []
    problems = []
    for field in schema.fields:
        raw = F.col(field.name)
        if field.name == "bounding_box":
            box, malformed = parse_box(raw)
            cols.append(box.alias(field.name))
            problems.append(F.when(malformed, F.lit("malformed_box")))
        elif field.name == "created_at":
            parsed = parse_created_at(raw)
            cols.append(parsed.alias(field.name))
            problems.append(F.when(raw.isNotNull() & parsed.isNull(), F.lit("bad_created_at")))
        elif field.name == "data":
            decoded = from_base64(raw)
            cols.append(decoded.alias(field.name))
            problems.append(F.when(raw.isNotNull() & decoded.isNull(), F.lit("bad_base64")))
        elif isinstance(field.dataType, T.StringType):
            cols.append(raw.alias(field.name))
        else:
            cast = raw.try_cast(field.dataType)
            cols.append(cast.alias(field.name))
            problems.append(F.when(raw.isNotNull() & cast.isNull(), F.lit(f"bad_{field.name}")))
    reason = F.coalesce(*problems) if problems else F.lit(None).cast("string")
    parsed = text.select(*cols, reason.alias("_reason"))
    rejects = parsed.where(F.col("_reason").isNotNull()).select(
        F.lit(table).alias("table"), F.col("id"), F.col("_reason").alias("reason")
    )
    return parsed.drop("_reason"), rejects


def load_labels(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    """(labels, state): a missing or zero-byte label file is seeded with the default labels.

    The seed is two rows, so it is written as one small CSV file at ``path``
    itself, where the service keeps its label file.
    """
    state = saved_file_state(path)
    if state == "present":
        labels, _ = read_table_csv(spark, "box_labels", path)
        return labels, state
    filesystem, local = filesystem_for(path)
    text = "id,name\n" + "".join(f"{i},{name}\n" for i, name in DEFAULT_LABELS)
    with filesystem.open_output_stream(local) as stream:
        stream.write(text.encode("utf-8"))
    labels, _ = read_table_csv(spark, "box_labels", path)
    return labels, state


def read_csv_tables(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """(tables, rejects) for the four core tables saved below ``folder``."""
    tables = {}
    rejects = spark.createDataFrame([], "table string, id bigint, reason string")
    for name in CORE_TABLES:
        path = csv_path(folder, name)
        if name == "box_labels":
            tables[name], _ = load_labels(spark, path)
            continue
        df, bad = read_table_csv(spark, name, path)
        tables[name] = df
        rejects = rejects.unionByName(bad)
    return tables, rejects


def mismatch_report(originals: dict[str, DataFrame], loaded: dict[str, DataFrame]) -> DataFrame:
    """(table, rows, mismatches): rows read back, and original rows without an exactly equal loaded row."""
    spark = next(iter(originals.values())).sparkSession
    rows = []
    for name in CORE_TABLES:
        original = originals[name].select(*schemas.TABLE_SCHEMAS[name].fieldNames())
        back = loaded[name].select(*schemas.TABLE_SCHEMAS[name].fieldNames())
        rows.append((name, back.count(), original.exceptAll(back).count()))
    return spark.createDataFrame(rows, "table string, rows bigint, mismatches bigint")

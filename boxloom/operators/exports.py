"""Flat annotation exports and YOLO training-set text.

Class numbers are per task: the known labels used on a task's images,
numbered from 0 in ascending label id.  Label-file lines and manifests are
built with Spark's own string functions; only packaging into ZIP or XLSX
files runs Python on executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxloom.functions.boxes import yolo_box, yolo_line
from boxloom.functions.names import dataset_root, image_member_path, label_member_path, split_name_columns
from boxloom.operators.ordering import global_rank
from boxloom.operators.reports import task_label_set
from boxloom.operators.selection import by_ids, export_readiness
from boxloom.sources.workbooks import MAX_DATA_ROWS, MAX_PLAIN_SHEET
from boxloom.tables import Tables, ensure_checkpoint_dir

FLAT_COLUMNS = [
    "task_id",
    "task_name",
    "image_id",
    "image_filename",
    "image_width",
    "image_height",
    "annotation_id",
    "label_name",
    "bbox_x",
    "bbox_y",
    "bbox_width",
    "bbox_height",
]


def chosen_tasks(tables: Tables, task_ids: DataFrame) -> Tables:
    """``tables`` with only the given tasks (first column of ``task_ids``), their images and annotations."""
    images = by_ids(tables.images, task_ids, "task_id")
    return tables.replace(
        tasks=by_ids(tables.tasks, task_ids),
        images=images,
        annotations=by_ids(tables.annotations, images.select("id"), "image_id"),
    )


def flat_annotations(tables: Tables, with_rank: bool = True) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of the twelve-column flat export.

    Rows need an existing image, an existing task and a known label.
    Annotations whose image and task exist but whose label is unknown go to
    ``rejects`` as ``(annotation_id, task_id, reason)``.
    """
    located = tables.annotations.join(
        tables.images.select(
            F.col("id").alias("image_id"),
            "task_id",
            F.col("original_filename").alias("image_filename"),
            F.col("width").alias("image_width"),
            F.col("height").alias("image_height"),
        ),
        "image_id",
    ).join(tables.tasks.select(F.col("id").alias("task_id"), F.col("name").alias("task_name")), "task_id")
    named = located.join(
        tables.labels.select(F.col("id").alias("label_id"), F.col("name").alias("label_name"), F.lit(True).alias("_known")),
        "label_id",
        "left",
    )
    rows = named.where(F.col("_known")).select(
        "task_id",
        "task_name",
        "image_id",
        "image_filename",
        "image_width",
        "image_height",
        F.col("id").alias("annotation_id"),
        "label_name",
        F.col("bounding_box.x").alias("bbox_x"),
        F.col("bounding_box.y").alias("bbox_y"),
        F.col("bounding_box.width").alias("bbox_width"),
        F.col("bounding_box.height").alias("bbox_height"),
    )
    rejects = named.where(F.col("_known").isNull()).select(
        F.col("id").alias("annotation_id"), "task_id", F.lit("unknown_label").alias("reason")
    )
    if with_rank:
        rows = global_rank(rows, [F.col("annotation_id").asc()]).select("rank", *FLAT_COLUMNS)
    return rows, rejects


def yolo_class_index(images: DataFrame, annotations: DataFrame, labels: DataFrame) -> DataFrame:
    """(task_id, label_id, name, class_idx) numbered per task in label id order."""
    w = Window.partitionBy("task_id").orderBy("label_id")
    return task_label_set(images, annotations, labels).withColumn(
        "class_idx", (F.row_number().over(w) - 1).cast("int")
    )


def yolo_boxes(images: DataFrame, annotations: DataFrame) -> DataFrame:
    """(annotation_id, image_id, x_center, y_center, width_norm, height_norm) for annotations on existing images."""
    joined = annotations.select(F.col("id").alias("annotation_id"), "image_id", "bounding_box").join(
        images.select(F.col("id").alias("image_id"), "width", "height"), "image_id"
    )
    yb = yolo_box(F.col("bounding_box"), F.col("width"), F.col("height"))
    return joined.select("annotation_id", "image_id", *[v.alias(k) for k, v in yb.items()])


def yolo_lines(images: DataFrame, annotations: DataFrame, labels: DataFrame, common: DataFrame | None = None) -> DataFrame:
    """(annotation_id, image_id, task_id, line) for annotations with a class and a full box.

    Classes are numbered per task, or are those of ``common`` (label_id, class_idx) in all tasks.
    """
    classes = yolo_class_index(images, annotations, labels) if common is None else common
    keys = [c for c in ("task_id", "label_id") if c in classes.columns]
    classes = classes.select(*keys, "class_idx")
    joined = annotations.select(F.col("id").alias("annotation_id"), "image_id", "label_id", "bounding_box").join(
        images.select(F.col("id").alias("image_id"), "task_id", "width", "height"), "image_id"
    ).join(classes, keys)
    yb = yolo_box(F.col("bounding_box"), F.col("width"), F.col("height"))
    complete = yb["x_center"].isNotNull() & yb["y_center"].isNotNull() & yb["width_norm"].isNotNull() & yb[
        "height_norm"
    ].isNotNull()
    return joined.where(complete).select(
        "annotation_id", "image_id", "task_id", yolo_line(F.col("class_idx"), yb).alias("line")
    )


def yolo_label_texts(images: DataFrame, annotations: DataFrame, labels: DataFrame, common: DataFrame | None = None) -> DataFrame:
    """(image_id, content): the label text of every image with lines, whether or not it has data."""
    lines = yolo_lines(images, annotations, labels, common)
    in_order = F.array_sort(F.collect_list(F.struct("annotation_id", "line")))
    return lines.groupBy("image_id").agg(F.array_join(F.transform(in_order, lambda e: e["line"]), "\n").alias("content"))


def yolo_label_files(images: DataFrame, annotations: DataFrame, labels: DataFrame) -> DataFrame:
    """(task_id, image_id, path, content): one label text file per image with lines."""
    with_data = images.where(F.col("data").isNotNull()).select(
        F.col("id").alias("image_id"), "task_id", "original_filename"
    )
    return yolo_label_texts(images, annotations, labels).join(with_data, "image_id").select(
        "task_id", "image_id", label_member_path(F.col("original_filename")).alias("path"), "content"
    )


def _yaml_quoted(text):
    """A YAML double-quoted scalar: JSON string syntax, with the characters escaped that YAML doesn't take as they are."""
    quoted = F.regexp_extract(F.to_json(F.array(text)), r"(?s)^\[(.*)\]$", 1)
    for code in (*range(0x7F, 0xA0), 0x2028, 0x2029, 0xFEFF, 0xFFFE, 0xFFFF):
        quoted = F.replace(quoted, F.lit(chr(code)), F.lit(f"\\u{code:04x}"))
    return quoted


def _manifest_text(root: Column, names: Column) -> Column:
    """Manifest of a dataset at ``root``; ``names`` holds (class_idx, name) in class order."""
    entries = F.transform(names, lambda e: F.concat(F.lit("  "), e["class_idx"].cast("string"), F.lit(": "), _yaml_quoted(e["name"])))
    block = F.when(F.size(entries) == 0, F.lit("names: {}\n")).otherwise(
        F.concat(F.lit("names:\n"), F.array_join(entries, "\n"), F.lit("\n"))
    )
    return F.concat(F.lit("path: "), _yaml_quoted(root), F.lit("\ntrain: images\nval: images\n"), block)


def yolo_manifests(tables: Tables) -> DataFrame:
    """(task_id, content) YAML manifests for exportable tasks.

    Keys come in the order path, train, val, names; names maps class numbers
    to label names, each written as a double-quoted scalar so that names such
    as ``yes``, ``NA`` or ``null`` read back as the same strings.
    """
    ready = export_readiness(tables.tasks, tables.images, tables.annotations).where(
        F.col("export_blocker").isNull()
    )
    classes = yolo_class_index(tables.images, tables.annotations, tables.labels)
    names = classes.groupBy("task_id").agg(
        F.array_sort(F.collect_list(F.struct("class_idx", "name"))).alias("_names")
    )
    base = ready.join(tables.tasks.select(F.col("id").alias("task_id"), "name"), "task_id").join(
        names, "task_id", "left"
    )
    known = F.coalesce(F.col("_names"), F.array().cast("array<struct<class_idx:int,name:string>>"))
    return base.select("task_id", _manifest_text(dataset_root(F.col("name")), known).alias("content"))


def export_member_paths(images: DataFrame) -> DataFrame:
    """(id, image_path, label_path) of every image inside exported archives."""
    return images.select(
        "id",
        image_member_path(F.col("original_filename")).alias("image_path"),
        label_member_path(F.col("original_filename")).alias("label_path"),
    )


def dataset_roots(tasks: DataFrame) -> DataFrame:
    """(task_id, root) for every task."""
    return tasks.select(F.col("id").alias("task_id"), dataset_root(F.col("name")).alias("root"))


def file_stem_extension(images: DataFrame) -> DataFrame:
    """(id, stem, extension) of every stored image name."""
    st, ext = split_name_columns(F.col("original_filename"))
    return images.select("id", st.alias("stem"), ext.alias("extension"))


def _picture_members(images: DataFrame, wanted: DataFrame) -> DataFrame:
    """Archive members of pictures and their label files, from a single scan of the pixels.

    ``wanted`` has id, archive_path, image_path, label_path and text (null: no
    label file).  A picture without data has one member with null content, which
    the archive writer skips and lists.
    """
    def member(path: str, content: Column, place: int, kind: str) -> Column:
        order = F.struct(F.col("id").alias("a"), F.lit(place).alias("b"))
        return F.struct(F.col(path).alias("member_name"), content.alias("content"), order.alias("order"), F.lit(kind).alias("kind"))

    picture = member("image_path", F.col("data"), 0, "image")
    both = F.array(picture, member("label_path", F.encode("text", "UTF-8"), 1, "label"))
    members = F.when(F.col("data").isNotNull() & F.col("text").isNotNull(), both).otherwise(F.array(picture))
    return images.select("id", "data").join(wanted, "id").select("archive_path", F.explode(members).alias("m")).select("archive_path", "m.*")


def _annotated_images(tables: Tables, ready: DataFrame) -> DataFrame:
    """(id, task_id, original_filename) of the images of ``ready`` tasks with an annotation of any label."""
    annotated = tables.annotations.select(F.col("image_id").alias("id")).distinct()
    return tables.images.select("id", "task_id", "original_filename").join(annotated, "id", "left_semi").join(ready, "task_id", "left_semi")


def yolo_dataset_files(tables: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(files, summary, rejects) of the YOLO export of every exportable task.

    ``files``: archive_path, member_name, content, order; members are the
    manifest, each annotated image with data (bytes unchanged) and its label
    file when it has one.  ``summary``: task_id, archive_name, image_count,
    label_file_count.  ``rejects``: annotated images without data.
    """
    ready = export_readiness(tables.tasks, tables.images, tables.annotations).where(
        F.col("export_blocker").isNull()
    ).select("task_id")
    archive = F.concat(F.lit("task_"), F.col("task_id").cast("string"), F.lit("_yolo.zip"))
    manifests = yolo_manifests(tables).select(
        archive.alias("archive_path"),
        F.lit("dataset.yaml").alias("member_name"),
        F.encode("content", "UTF-8").alias("content"),
        F.struct(F.lit(-1).cast("bigint").alias("a"), F.lit(0).alias("b")).alias("order"),
        F.lit("manifest").alias("kind"),
    )
    texts = yolo_label_texts(tables.images, tables.annotations, tables.labels)
    wanted = _annotated_images(tables, ready).join(texts.select(F.col("image_id").alias("id"), F.col("content").alias("text")), "id", "left")
    members = _picture_members(
        tables.images,
        wanted.select(
            "id",
            archive.alias("archive_path"),
            image_member_path(F.col("original_filename")).alias("image_path"),
            label_member_path(F.col("original_filename")).alias("label_path"),
            "text",
        ),
    )
    stored = members.where(F.col("content").isNotNull()).groupBy("archive_path").agg(
        *[F.count_if(F.col("kind") == kind).alias(f"{kind}s") for kind in ("image", "label")]
    )
    counts = ready.withColumn("archive_path", archive).join(stored, "archive_path", "left").select(
        "task_id",
        F.col("archive_path").alias("archive_name"),
        F.coalesce("images", F.lit(0)).cast("bigint").alias("image_count"),
        F.coalesce("labels", F.lit(0)).cast("bigint").alias("label_file_count"),
    )
    rejects = members.where(F.col("content").isNull()).select(
        _task_of("archive_path").alias("task_id"), F.col("order.a").alias("image_id"), F.lit("no_image_data").alias("reason")
    )
    return manifests.unionByName(members), counts, rejects


def changed_exports(before: Tables, after: Tables, held: DataFrame) -> DataFrame:
    """(task_id, action) of the YOLO archives to write or remove when ``before`` becomes ``after``.

    ``held`` (task_id) lists the archives there are, written from ``before``.
    Archives are equal when they hold the same member names with the same bytes,
    repeats counted.  Pixels are compared by their digests, so give images whose
    ``data`` are digests (``digested``) to read them only once.
    """
    sides = [
        yolo_dataset_files(tables)[0].where(F.col("content").isNotNull()).select(
            "archive_path", "member_name", F.sha2("content", 256).alias("digest"), F.lit(sign).alias("n")
        )
        for tables, sign in ((before, 1), (after, -1))
    ]
    uneven = sides[0].unionByName(sides[1]).groupBy("archive_path", "member_name", "digest").agg(F.sum("n").alias("n")).where("n != 0")
    changed = uneven.select(_task_of("archive_path").alias("task_id")).distinct().withColumn("changed", F.lit(True))
    ready = export_readiness(after.tasks, after.images, after.annotations).where("export_blocker is null").select("task_id").distinct()
    both = held.select("task_id", F.lit(True).alias("held")).distinct().join(ready.withColumn("ready", F.lit(True)), "task_id", "full")
    action = F.when(F.col("ready").isNull(), "removed").when(F.col("held").isNull() | F.col("changed"), "written")
    return both.join(changed, "task_id", "left").select("task_id", action.alias("action")).where("action is not null")


def digested(images: DataFrame) -> DataFrame:
    """``images`` with a digest in place of their data, computed once."""
    ensure_checkpoint_dir(images.sparkSession)
    return images.withColumn("data", F.sha2("data", 256).cast("binary")).checkpoint()


def _task_of(archive_path: str) -> Column:
    return F.regexp_extract(archive_path, r"^task_(-?\d+)_yolo\.zip$", 1).cast("bigint")


@dataclass
class JointDataset:
    files: DataFrame  # archive members: every picture, its label file, and the manifest
    images: DataFrame  # image_id, image_path, label_path, content; those without data included


def joint_yolo_dataset(tables: Tables, images_per_archive: int = 2_000) -> JointDataset:
    """The images of all exportable tasks as one YOLO training set with common class numbers.

    Files are named by image id.  They are dealt to archives by a hash of it, so
    the largest task burdens no single archive; unpacked into one folder, the
    archives make up the set.
    """
    ensure_checkpoint_dir(tables.images.sparkSession)
    ready = export_readiness(tables.tasks, tables.images, tables.annotations).where(
        F.col("export_blocker").isNull()
    ).select("task_id")
    chosen = _annotated_images(tables, ready).checkpoint()
    used = tables.annotations.join(chosen.select(F.col("id").alias("image_id")), "image_id", "left_semi").select(F.col("label_id").alias("id"))
    classes = global_rank(tables.labels.join(used, "id", "left_semi"), [F.col("id").asc()]).select(
        F.col("id").alias("label_id"), "name", (F.col("rank") - 1).cast("int").alias("class_idx")
    )
    texts = yolo_label_texts(tables.images, tables.annotations, tables.labels, classes)
    archives = -(-chosen.count() // images_per_archive) or 1
    number = F.pmod(F.xxhash64("id"), F.lit(archives)).cast("string")
    wanted = chosen.join(texts.select(F.col("image_id").alias("id"), F.col("content").alias("text")), "id", "left").select(
        "id",
        F.concat(F.lit("part_"), number, F.lit(".zip")).alias("archive_path"),
        F.format_string("images/%d.png", "id").alias("image_path"),
        F.format_string("labels/%d.txt", "id").alias("label_path"),
        "text",
    ).checkpoint()
    names = F.array_sort(F.collect_list(F.struct("class_idx", "name")))
    manifest = classes.agg(names.alias("names")).select(
        F.lit("part_0.zip").alias("archive_path"),
        F.lit("dataset.yaml").alias("member_name"),
        F.encode(_manifest_text(F.lit("."), F.col("names")), "UTF-8").alias("content"),
        F.struct(F.lit(-1).cast("bigint").alias("a"), F.lit(0).alias("b")).alias("order"),
        F.lit("manifest").alias("kind"),
    )
    images = wanted.select(
        F.col("id").alias("image_id"), "image_path", F.when(F.col("text").isNotNull(), F.col("label_path")).alias("label_path"), F.col("text").alias("content")
    )
    return JointDataset(files=manifest.unionByName(_picture_members(tables.images, wanted)), images=images)


def yolo_export_report(manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(summary, rejects) of a written YOLO export, from the archive writer's manifest.

    ``summary``: task_id, archive_name, image_count, label_file_count.
    ``rejects``: task_id, image_id, reason for images without data.
    """
    task_id = _task_of("archive_path")
    summary = manifest.select(
        task_id.alias("task_id"),
        F.col("archive_path").alias("archive_name"),
        F.coalesce(F.col("kinds")["image"], F.lit(0)).cast("bigint").alias("image_count"),
        F.coalesce(F.col("kinds")["label"], F.lit(0)).cast("bigint").alias("label_file_count"),
    )
    rejects = manifest.select(task_id.alias("task_id"), F.explode("skipped").alias("s")).select(
        "task_id", F.col("s.key").alias("image_id"), F.lit("no_image_data").alias("reason")
    )
    return summary, rejects


def workbook_rows(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) for the workbooks of exportable tasks: flat rows with the ``path`` of their workbook.

    Tasks beyond the sheet row limit are rejected.  An exportable task whose
    labels are all unknown has one row of nulls, so that it still gets a workbook.
    """
    ready = export_readiness(tables.tasks, tables.images, tables.annotations).where(
        F.col("export_blocker").isNull()
    ).select("task_id")
    rows, _ = flat_annotations(tables, with_rank=False)
    letters = F.octet_length("task_name") + F.octet_length("image_filename") + F.octet_length("label_name")
    # A row takes up to 800 bytes of XML, and a character may need an escape of seven.
    sheet_bytes = F.count(F.lit(1)) * 800 + 7 * F.coalesce(F.sum(letters), F.lit(0))
    sizes = rows.groupBy("task_id").agg(F.count(F.lit(1)).alias("_n"), (sheet_bytes > MAX_PLAIN_SHEET).alias("large"))
    sized = ready.join(sizes, "task_id", "left").fillna(0, ["_n"]).fillna(False, ["large"])
    fits = sized.where(F.col("_n") <= MAX_DATA_ROWS).select(
        "task_id", "large", F.concat(F.lit("task_"), F.col("task_id").cast("string"), F.lit("_annotations.xlsx")).alias("path")
    )
    too_big = sized.where(F.col("_n") > MAX_DATA_ROWS).select("task_id", F.lit("sheet_row_limit").alias("reason"))
    return rows.join(fits, "task_id").unionByName(fits, allowMissingColumns=True), too_big

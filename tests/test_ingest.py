"""Archive ingest on small archives built by the test."""

import datetime
import io
import struct
import zipfile

import numpy as np
from pyspark.sql import functions as F
import pytest

from boxloom import schemas
from boxloom.operators import ingest
from boxloom.sources.pixels import decode_image, encode_png


def _png(w, h, rgba=False, seed=1):
    rng = np.random.default_rng(seed)
    return encode_png(rng.integers(0, 256, (h, w, 4 if rgba else 3), dtype=np.uint8))


def _grey_png(w, h):
    import zlib

    raw = b"".join(b"\x00" + bytes((x * 7 + y) % 256 for x in range(w)) for y in range(h))

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    return (
        b"\x89PNG\r\n\x1a\n"
        + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 0, 0, 0, 0))
        + chunk(b"IDAT", zlib.compress(raw))
        + chunk(b"IEND", b"")
    )


def _bmp(w, h):
    """A bottom-up 24-bit BMP whose pixel (x, y) is RGB ((x + y) % 256, x, y)."""
    row = (w * 3 + 3) // 4 * 4
    lines = []
    for y in reversed(range(h)):
        line = bytearray()
        for x in range(w):
            line += bytes([y % 256, x % 256, (x + y) % 256])
        lines.append(bytes(line) + b"\x00" * (row - w * 3))
    pixels = b"".join(lines)
    header = struct.pack("<2sIHHI", b"BM", 54 + len(pixels), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, w, h, 1, 24, 0, len(pixels), 2835, 2835, 0, 0)
    return header + info + pixels


def _zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


@pytest.fixture(scope="module")
def archives(spark):
    # Archives made up for the test, including deliberately truncated, empty and non-ZIP bytes.
    ts = datetime.datetime(2025, 3, 1, tzinfo=datetime.timezone.utc)
    main = _zip(
        [
            ("a/", b""),
            ("a/b/c.JPEG", _png(5, 4)),
            ("v1.2/scan.final.bmp", _bmp(3, 2)),
            (".cache/x.png", _png(2, 2, seed=3)),
            ("a/__MACOSX/x.png", _png(2, 3, seed=4)),
            ("__MACOSX/x.png", _png(2, 2)),
            ("a/.x.png", _png(2, 2)),
            ("x.tif", b"II*\x00"),
            ("x.gif", b"GIF89a"),
            ("x.txt", b"hello"),
            ("inner.zip", _zip([("y.png", _png(2, 2))])),
            ("grey.png", _grey_png(4, 3)),
            ("rgba.png", _png(3, 3, rgba=True)),
            ("broken.png", _png(6, 6)[:40]),
            ("empty.png", b""),
            ("doc.pdf", b"%PDF-1.4"),
            ("a/b.jpg", _png(2, 2, seed=9)),
            ("a_b.png", _png(2, 2, seed=10)),
            ("a/b.jpg", _png(3, 1, seed=11)),
        ]
    )
    rows = [
        ("file:/in/main.zip", "main.zip", ts, len(main), main),
        ("file:/in/no_images.zip", "no_images.zip", ts + datetime.timedelta(seconds=1), 0, _zip([("notes.txt", b"x")])),
        ("file:/in/not_a_zip.zip", "not_a_zip.zip", ts + datetime.timedelta(seconds=2), 5, b"hello"),
        ("file:/in/zero.zip", "zero.zip", ts + datetime.timedelta(seconds=3), 0, b""),
        ("file:/in/upper.ZIP", "upper.ZIP", ts, len(main), main),
        ("file:/in/_hidden.zip", "_hidden.zip", ts + datetime.timedelta(seconds=4), 0, _zip([])),
    ]
    return spark.createDataFrame(rows, schemas.ARCHIVES)


def test_screening_follows_member_rules(archives):
    screened = ingest.screen_entries(ingest.archive_entries(archives).drop("content"))
    got = {(r.entry_name, r.entry_index): (r.outcome, r.flattened_name) for r in screened.where("path = 'file:/in/main.zip'").collect()}
    by_name = {}
    for (name, _), v in got.items():
        by_name.setdefault(name, []).append(v)
    assert by_name["a/b/c.JPEG"] == [("candidate", "a_b_c.png")]
    assert by_name["v1.2/scan.final.bmp"] == [("candidate", "v1.2_scan.final.png")]
    assert by_name[".cache/x.png"][0][0] == "candidate"
    assert by_name["a/__MACOSX/x.png"][0][0] == "candidate"
    for junk in ("__MACOSX/x.png", "a/.x.png", "a/"):
        assert by_name[junk][0][0] == "junk"
    for other in ("x.tif", "x.gif", "x.txt", "inner.zip"):
        assert by_name[other][0][0] == "unsupported"
    assert by_name["doc.pdf"] == [("pdf_unsupported", "doc.png")]
    assert len(by_name["a/b.jpg"]) == 2


def test_ingest_outcomes_and_ids(spark, archives):
    tasks = spark.createDataFrame([(7, "old.zip", "ready", datetime.datetime(2025, 1, 1))], schemas.TASKS)
    images = spark.createDataFrame([(41, 7, "old.png", None, "labeled", 1, 1)], schemas.IMAGES)
    result = ingest.ingest_archives(archives, tasks, images, now=datetime.datetime(2025, 5, 5, 1, 2, 3, 456789))
    registered = {r.path: r for r in result.registered.collect()}
    assert "file:/in/upper.ZIP" not in registered
    assert {r.task_id for r in registered.values()} == {8, 9, 10, 11, 12}
    assert registered["file:/in/not_a_zip.zip"].status == "failed"
    assert registered["file:/in/zero.zip"].status == "failed"
    assert registered["file:/in/no_images.zip"].status == "ready"
    assert registered["file:/in/_hidden.zip"].status == "ready"
    assert len({r.created_at for r in registered.values()}) == 1
    rows = sorted(result.images.collect(), key=lambda r: r.image_id)
    assert [r.image_id for r in rows] == list(range(42, 42 + len(rows)))
    assert all(r.task_id == registered["file:/in/main.zip"].task_id for r in rows)
    indexes = [r.entry_index for r in rows]
    assert indexes == sorted(indexes)
    names = [r.original_filename for r in rows]
    assert names.count("a_b.png") == 3
    by_name = {r.original_filename: r for r in rows}
    assert (by_name["a_b_c.png"].width, by_name["a_b_c.png"].height, by_name["a_b_c.png"].channels) == (5, 4, 3)
    assert by_name["grey.png"].channels == 3
    grey, rgba = decode_image(by_name["grey.png"].data)
    assert not rgba and (grey[:, :, 0] == grey[:, :, 1]).all() and int(grey[1, 2, 0]) == (2 * 7 + 1) % 256
    assert by_name["rgba.png"].channels == 4
    bmp, _ = decode_image(by_name["v1.2_scan.final.png"].data)
    assert bmp.shape == (2, 3, 3) and tuple(bmp[1, 2]) == ((2 + 1) % 256, 2, 1)
    assert "broken.png" not in by_name and "empty.png" not in by_name
    reasons = {(r.entry_name, r.reason) for r in result.rejects.collect()}
    assert ("broken.png", "undecodable") in reasons and ("doc.pdf", "pdf_unsupported") in reasons
    assert (None, "bad_archive") in reasons
    outcomes = {r.path: r for r in result.outcomes.collect()}
    assert outcomes["file:/in/upper.ZIP"].accepted is False and outcomes["file:/in/upper.ZIP"].status is None
    main = outcomes["file:/in/main.zip"]
    assert main.image_count == len(rows) and main.skipped_count == 3
    assert (outcomes["file:/in/zero.zip"].status, outcomes["file:/in/zero.zip"].member_count) == ("failed", 0)
    assert outcomes["file:/in/_hidden.zip"].member_count == 0


def test_png_codec_round_trips_all_filters():
    import zlib

    rng = np.random.default_rng(5)
    pixels = rng.integers(0, 256, (7, 5, 3), dtype=np.uint8)
    # Encode every filter type by hand and check the decoder undoes each.
    for kind in range(5):
        rows = []
        prev = np.zeros(15, dtype=np.int32)
        for y in range(7):
            line = pixels[y].reshape(-1).astype(np.int32)
            out = np.zeros_like(line)
            for i in range(15):
                a = line[i - 3] if i >= 3 else 0
                b = prev[i]
                c = prev[i - 3] if i >= 3 else 0
                if kind == 0:
                    pred = 0
                elif kind == 1:
                    pred = a
                elif kind == 2:
                    pred = b
                elif kind == 3:
                    pred = (a + b) // 2
                else:
                    p = a + b - c
                    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
                    pred = a if pa <= pb and pa <= pc else (b if pb <= pc else c)
                out[i] = (line[i] - pred) % 256
            rows.append(bytes([kind]) + bytes(out.astype(np.uint8)))
            prev = line
        body = zlib.compress(b"".join(rows))

        def chunk(k, b):
            return struct.pack(">I", len(b)) + k + b + struct.pack(">I", zlib.crc32(k + b) & 0xFFFFFFFF)

        data = b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", 5, 7, 8, 2, 0, 0, 0)) + chunk(b"IDAT", body) + chunk(b"IEND", b"")
        decoded, rgba = decode_image(data)
        assert not rgba and (decoded == pixels).all()


def test_ingest_from_files_equals_inline_content(spark, archives, scratch_dir):
    import os

    from boxloom.sources.archives import read_inbox

    folder = os.path.join(scratch_dir, "inbox_files")
    os.makedirs(folder, exist_ok=True)
    for row in archives.collect():
        with open(os.path.join(folder, row.name), "wb") as handle:
            handle.write(row.content)
    listing = read_inbox(spark, folder)
    tasks = spark.createDataFrame([], schemas.TASKS)
    images = spark.createDataFrame([], schemas.IMAGES)
    now = datetime.datetime(2025, 5, 5)
    inline = ingest.ingest_archives(listing, tasks, images, now=now)
    by_path = ingest.ingest_archives(listing.drop("content").withColumn("content", F.lit(None).cast("binary")), tasks, images, now=now, from_files=True)

    def rows(result):
        return sorted(
            (r.path, r.entry_index, r.image_id, r.original_filename, r.width, r.height, r.channels, r.data)
            for r in result.images.collect()
        )

    assert rows(by_path) == rows(inline) and len(rows(inline)) > 0
    assert sorted(tuple(r) for r in by_path.outcomes.collect()) == sorted(tuple(r) for r in inline.outcomes.collect())


def test_sql_lists_archive_members(spark, archives):
    from boxloom.sources.archives import expand_archives, register_archive_members

    register_archive_members(spark)
    archives.createOrReplaceTempView("inbox")
    found = spark.sql("SELECT a.path, m.* FROM inbox a, LATERAL archive_members(a.content) m")
    expected = expand_archives(archives)
    assert found.columns == expected.columns and found.count() > 0
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0
    counts = spark.sql("SELECT a.path, count(m.entry_name) n FROM inbox a, LATERAL archive_members(a.content) m WHERE m.entry_name LIKE '%.png' GROUP BY a.path")
    assert counts.count() > 0


def test_members_are_fetched_from_one_open_archive_at_a_time(spark, tmp_path, monkeypatch):
    from boxloom.sources import archives

    for n in range(6):
        with zipfile.ZipFile(tmp_path / f"{n}.zip", "w") as made:
            for i in range(40):
                made.writestr(f"{i}.txt", f"{n}/{i}")
    paths = spark.createDataFrame([(str(tmp_path / f"{n}.zip"),) for n in range(6)], "path string")
    listed = archives.list_archive_members(paths).withColumn("wanted", F.col("entry_index") != 3)
    found = archives.fetch_member_bytes(listed, "wanted").withColumn("task", F.spark_partition_id()).collect()
    for r in found:
        text = f"{r.path[-5]}/{r.entry_index}".encode()
        assert r.member_error is None and (r.content is None if r.entry_index == 3 else bytes(r.content) == text)
    assert len(found) == 240
    # Neighbouring members share a task, so not every task opens every archive.
    assert len({(r.path, r.entry_index // archives.MEMBERS_PER_BLOCK, r.task) for r in found}) == 18

    handles, most = [], []

    def opened(path, open_zip=archives._open_zip):
        handles.append(open_zip(path))
        most.append(sum(not handle.closed for handle, _ in handles))
        return handles[-1]

    monkeypatch.setattr(archives, "_open_zip", opened)
    rows = listed.orderBy("path", "entry_index").toArrow().to_batches()
    assert sum(batch.num_rows for batch in archives._fetcher("wanted", 100)(iter(rows))) == 240
    assert len(most) == 6 and max(most) == 1


def test_members_of_many_archives_are_listed_in_small_batches(tmp_path):
    import pyarrow as pa

    from boxloom.sources import archives

    for n in range(3):
        with zipfile.ZipFile(tmp_path / f"{n}.zip", "w") as made:
            for i in range(1500):
                made.writestr(f"{i}.txt", "")
    paths = pa.RecordBatch.from_pydict({"path": [str(tmp_path / f"{n}.zip") for n in range(3)]})
    sizes = [batch.num_rows for batch in archives._list_members([paths])]
    assert sum(sizes) == 4500 and max(sizes) <= archives._FLUSH_ROWS

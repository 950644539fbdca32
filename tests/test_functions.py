"""Scalar rules: names, box text, timestamps, base64, ranking."""

import datetime

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from boxloom.functions import codecs, names
from boxloom.operators.ordering import global_rank
from boxloom.plans import io


@pytest.mark.parametrize(
    "name,stem,ext",
    [
        ("cam.3_day 4_shot.12.png", "cam.3_day 4_shot.12", ".png"),
        (".hidden", ".hidden", ""),
        ("a/.x.png", "a/.x", ".png"),
        ("v1.2/scan.final.bmp", "v1.2/scan.final", ".bmp"),
        ("noext", "noext", ""),
        ("dir.d/file", "dir.d/file", ""),
        ("..x.tar", "..x", ".tar"),
        ("trail.", "trail", "."),
        ("Ωmega_σ.PNG", "Ωmega_σ", ".PNG"),
        ("a\nb.png", "a\nb", ".png"),
    ],
)
def test_stem_and_extension(spark, name, stem, ext):
    row = spark.createDataFrame([(name,)], "n string").select(
        names.stem(F.col("n")).alias("s"), names.extension(F.col("n")).alias("e")
    ).first()
    assert (row.s, row.e) == (stem, ext)


def test_format_box_matches_python_text(spark):
    values = [20.0, 1e-05, 1e16, -0.0, 0.1, 123456789.125, 1e-4, 9999999999999998.0, None]
    rows = [(i, Row(x=v, y=1.5, width=2.0, height=3.0)) for i, v in enumerate(values)] + [(99, None)]
    df = spark.createDataFrame(rows, "id bigint, bounding_box struct<x:double,y:double,width:double,height:double>")
    got = {r.id: r.t for r in df.select("id", codecs.format_box(F.col("bounding_box")).alias("t")).collect()}
    for i, v in enumerate(values):
        text = "None" if v is None else repr(v)
        assert got[i] == "{'x': %s, 'y': 1.5, 'width': 2.0, 'height': 3.0}" % text
    assert got[99] is None


def test_parse_box_accepts_variants_and_rejects_malformed(spark):
    texts = [
        (1, "{'x': 10.75, 'y': 4.5, 'width': 20.5, 'height': 8.25}"),
        (2, '{"height": 8.25, "width": 20.5, "y": 4.5, "x": 10.75}'),
        (3, "{'x': None, 'y': 1e-05, 'width': -0.0, 'height': 1e+16}"),
        (4, "{'x': 1, 'y': 2, 'width': 3}"),
        (5, "{'x': 1, 'y': 2, 'width': 3, 'depth': 4}"),
        (6, "not a box"),
        (7, None),
        (8, "{'x': 1, 'x': 2, 'width': 3, 'height': 4}"),
        (9, "{'x': 'a', 'y': 2, 'width': 3, 'height': 4}"),
    ]
    df = spark.createDataFrame(texts, "id bigint, box_text string")
    parsed, rejects = io.parse_box_text(df)
    got = {r.id: r.bounding_box for r in parsed.collect()}
    assert tuple(got[1]) == (10.75, 4.5, 20.5, 8.25) == tuple(got[2])
    assert got[3].x is None and got[3].y == 1e-05 and str(got[3].width) == "-0.0" and got[3].height == 1e16
    assert all(got[i] is None for i in (4, 5, 6, 7, 8, 9))
    assert {r.id for r in rejects.collect()} == {4, 5, 6, 8, 9}


def test_created_at_round_trip(spark):
    stamps = [datetime.datetime(2025, 7, 9, 18, 58, 41, 859952), datetime.datetime(2025, 3, 30, 2, 30, 0, 1)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(stamps)], "id bigint, created_at timestamp_ntz")
    text = df.select("id", codecs.format_created_at(F.col("created_at")).alias("created_at_text"))
    assert text.orderBy("id").first().created_at_text == "2025-07-09 18:58:41.859952"
    bad = spark.createDataFrame([(5, "2025-02-30 00:00:00.000000"), (6, "yesterday")], "id bigint, created_at_text string")
    parsed, rejects = io.parse_created_at_text(text.unionByName(bad))
    got = {r.id: r.created_at for r in parsed.collect()}
    assert got[0] == stamps[0] and got[1] == stamps[1] and got[5] is None and got[6] is None
    assert {r.id for r in rejects.collect()} == {5, 6}


def test_base64_has_no_line_breaks(spark):
    blob = bytes(range(256)) * 40
    df = spark.createDataFrame([(1, blob), (2, None)], "id bigint, data binary")
    rows = {r.id: r for r in df.select("id", codecs.to_base64(F.col("data")).alias("t")).collect()}
    import base64

    assert rows[1].t == base64.b64encode(blob).decode() and "\n" not in rows[1].t
    assert rows[2].t is None


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_global_rank_is_a_total_numbering(spark, partitions):
    rows = [(i, datetime.datetime(2025, 1, 1) + datetime.timedelta(minutes=(i * 37) % 11)) for i in range(200)]
    df = spark.createDataFrame(rows, "id bigint, created_at timestamp_ntz")
    ranked = global_rank(df, [F.col("created_at").desc(), F.col("id").desc()], partitions=partitions)
    got = [r.id for r in ranked.orderBy("rank").collect()]
    want = [r[0] for r in sorted(rows, key=lambda r: (r[1], r[0]), reverse=True)]
    assert got == want
    assert sorted(r.rank for r in ranked.collect()) == list(range(1, 201))

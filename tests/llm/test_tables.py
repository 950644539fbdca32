"""Search, host rules, archives, sharding and mixing on small made-up tables."""

import collections
import glob
import gzip
import hashlib
import math
import tempfile
import uuid

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from boxloom.llm import host_rules, jobs, mixing, sharding, topk, warc
from tests.conftest import data_dir
from tests.llm.helpers import documents, noise


def test_top_k_matches_sorting_all_scores(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in np.round(rng.normal(size=5), 2)]) for i in range(150)] + [(200 + i, [0.5] * 5) for i in range(60)]
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0]), (902, [float("nan")] * 5), (903, [float("inf")] * 5), (None, [9.0] * 5)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("score", F.lit("x"))
    found = [tuple(r) for r in topk.top_k(table, F.col("vec_id") % 50 == 0, 7).collect()]
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows}
    expected = []
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:7]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert sorted(found) == sorted(expected)


def test_top_k_of_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in topk.top_k(few, F.col("vec_id") == 0, 5).collect()] == [(0, 1, 1, 1024 * 2048)]
    assert topk.top_k(few.limit(0), F.col("vec_id") == 0, 5).count() == 0


def test_top_k_never_broadcasts_the_copies_of_its_queries(spark):
    table = spark.range(300).select(F.col("id").alias("vec_id"), F.array(F.sin("id"), F.cos("id")).alias("embedding"))
    plan = topk.top_k(table, F.col("vec_id") % 100 == 0, 5)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [lane" in plan and "BroadcastHashJoin [lane" not in plan


def test_text_measures_match_plain_counting(spark):
    texts = [None, "", "a", "a b c a b c", "x y z\n\nx y z\r\nx y z", "  #tag 5% \t<b>\x0b", "no   break", "la " * 3000, noise(1, 200)]
    found = host_rules.measured(documents(spark, list(enumerate(texts))), ["doc_id"]).collect()
    for r in found:
        text = texts[r.doc_id] or ""
        words = [w.decode() for w in text.encode().split()]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = collections.Counter(windows)
        inside = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert (r.n_symbols, r.n_dup_lines) == (sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)))


def test_a_bad_host_takes_its_documents_along(spark):
    rows = [(i, noise(i, 80) + " ###" * 30, "en", "bad") for i in range(40)]
    rows += [(100 + i, noise(100 + i, 80), "en", f"good{i % 3}") for i in range(60)]
    rows += [(200, noise(200, 80), "en", "bad"), (201, "too short", "en", "good1"), (202, noise(202, 80), "en", None), (203, None, "en", "good1")]
    kept = {r.doc_id for r in host_rules.judge(documents(spark, rows), host="source", keep=["doc_id"]).where("kept").collect()}
    assert kept == {100 + i for i in range(60)} | {202}
    assert host_rules.judge(documents(spark, []), host="source", keep=["doc_id"]).count() == 0


def test_archives_come_back_as_written(spark):
    long = "<p>ü\r\n\r\nWARC/1.1\r\n</p>" + noise(1, 300)
    rows = [(1, "http://a.example/x?y#z", long), (2, None, long), (3, "http://b.example", long), (4, "u\r\nv", "short"), (5, "u", "short"), (6, "u", None), (7, "u", "")]
    path = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = {int(r.page): r for r in warc.captures(warc.read_records(spark, path)).withColumn("page", warc.field(F.col("metadata.block"), "page")).collect()}
    assert {k: r.capture.type for k, r in found.items()} == {i: "revisit" if i < 3 else "response" for i in range(1, 8)}
    assert all(bytes(found[i].capture.block).split(b"\r\n\r\n", 1)[1] == (html or "").encode() for i, _, html in rows[2:])
    assert bytes(found[1].request.block) == b"GET /x?y HTTP/1.1\r\nHost: a.example\r\n\r\n"
    assert found[1].capture.refers_to == found[3].capture.record_id and found[1].capture.digest == found[3].capture.digest
    ids = [uuid.UUID(r[kind].record_id.strip("<>")) for r in found.values() for kind in ("capture", "request", "metadata")]
    assert len(set(ids)) == 21

    sha1 = lambda text: hashlib.sha1((text or "").encode()).hexdigest()
    pages = {int(r.page): tuple(r)[1:] for r in warc.read_pages(spark, path).collect()}
    assert pages == {i: (len((html or "").encode()), sha1(html), "revisit" if i < 3 else "response", "3" if i < 3 else None) for i, _, html in rows}


def test_a_damaged_payload_is_reported_as_it_is(spark):
    """One letter of a stored payload is changed on purpose; the page and its revisit must show it."""
    text = noise(1, 300)
    path = warc.write_archives(spark.createDataFrame([(1, "u", text), (2, "u", text)], "page_id long, url string, html string"))
    damaged = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, name in enumerate(glob.glob(path.removeprefix("file:") + "/*.gz")):
        with gzip.open(name) as old, gzip.open(f"{damaged}/{i}.gz", "wb") as new:
            new.write(old.read().replace(text.encode(), b"#" + text.encode()[1:]))
    expected = hashlib.sha1(b"#" + text.encode()[1:]).hexdigest()
    assert {r.page: r.payload_digest for r in warc.read_pages(spark, damaged).collect()} == {"1": expected, "2": expected}


def test_records_of_plain_and_gzipped_archives():
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 6\r\n\r\nab\r\n\r\n\r\n\r\n"
    for data in (record * 2, gzip.compress(record) * 2):
        assert [(h["warc-type"], bytes(b)) for h, b in warc.parse_records(data)] == [("resource", b"ab\r\n\r\n")] * 2


def test_shards_are_even_gapless_and_whole(spark):
    rows = spark.createDataFrame([(i if i % 7 else None, "x") for i in range(1003)], "id long, shard string")
    found = sharding.shuffle_into_shards(rows, 5, rows_per_task=90).collect()
    slots = collections.defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [200, 200, 201, 201, 201]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(str(r.id) for r in found) == sorted(str(i if i % 7 else None) for i in range(1003))
    assert sharding.shuffle_into_shards(rows.limit(0), 5).count() == 0


def test_hypergeometric_draws_have_the_right_mean_and_spread():
    rng = np.random.default_rng(5)
    for good, total, draws in ((30, 100, 20), (3 * 10**9, 10**10, 5000)):
        drawn = [sharding.hypergeometric(rng, good, total, draws) for _ in range(3000)]
        mean, var = draws * good / total, draws * good / total * (1 - good / total) * (total - draws) / (total - 1)
        assert abs(np.mean(drawn) - mean) < 5 * (var / 3000) ** 0.5 and 0.85 < np.var(drawn) / var < 1.15


def test_shortages_go_to_siblings_before_ancestors(spark):
    leaves = [("a", "x", 10.0), ("a", "y", 1000.0), ("b", "x", 1000.0), ("b", "y", 1000.0)]
    table = spark.createDataFrame(leaves, "top string, leaf string, room double")
    budgets = lambda tokens, weights: {(r.top, r.leaf): round(r.given, 6) for r in mixing.leaf_budgets(table, ["top", "leaf"], weights, tokens).collect()}
    assert budgets(400.0, {}) == {("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 100, ("b", "y"): 100}
    assert budgets(3000.0, {"top": {"a": 9.0}}) == {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 995, ("b", "y"): 995}
    assert sum(budgets(9999.0, {}).values()) == 3010


def test_a_mix_holds_whole_epochs_and_a_prefix(spark):
    rows = [(i, "w " * 10, "en", "big") for i in range(300)] + [(1000 + i, "w " * 10, "en", "small") for i in range(20)] + [(2000, None, "en", None), (2001, "", None, "big")]
    docs = documents(spark, rows)
    words = mixing.count_words(F.col("text"))
    found = mixing.mix(docs, {"source": F.col("source")}, {"source": {"small": 1.0, "big": 3.0}}, tokens=words, share=0.5, max_epochs=3, keep=["doc_id", "source"]).collect()
    times = {s: collections.Counter(r.doc_id for r in found if r.source == s and r.doc_id < 2000) for s in ("big", "small")}
    assert sum(times["big"].values()) == 120 and set(times["big"].values()) == {1}
    assert sum(times["small"].values()) == 40 and set(times["small"].values()) == {2}
    assert mixing.mix(docs.limit(0), {"source": F.col("source")}, {}, tokens=words, share=0.5).count() == 0


def test_training_mixes_are_as_large_as_the_corpus(spark):
    root = data_dir("sf0.1")  # a leaf may stay short of its budget by part of a document, which weighs more in less data
    docs = spark.read.parquet(root + "/documents.parquet")
    words = mixing.count_words(F.col("text"))
    whole = docs.agg(F.sum(words)).first()[0]
    assert 0.95 < jobs.training_mix(spark, root).agg(F.sum("n_words")).first()[0] / whole < 1.05
    assert 0.95 < corpus_pipeline.mix_sources(spark, docs, root).agg(F.sum(words)).first()[0] / whole < 1.05

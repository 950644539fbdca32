"""Each pipeline stage on made-up documents with odd rows and clashing columns."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.helpers import documents, noise

CLASHES = ["_text", "row_a", "kept_text", "rest", "other_columns", "copy", "text_", "key"]


def stage(spark, rows, name):
    """Rows that a stage returns for documents with columns named like its own intermediate ones."""
    docs = documents(spark, rows).select("*", *[F.col("doc_id").alias(c) for c in CLASHES])
    done = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert dict(corpus_pipeline.STAGES)[name](spark, docs.limit(0), "").count() == 0
    found = done.collect()
    if name != "token_ids":
        assert done.columns == docs.columns and all(r[c] == r.doc_id for r in found for c in CLASHES)
    return found


ODD = [(900, None), (901, ""), (None, noise("odd", 70)), (902, noise("null", 60), None, None), (903, noise("twice", 60)), (903, noise("twice", 60))]


def test_documents_without_letters_go(spark):
    rows = [(i, noise(i, 60), "en" if i % 2 else "de") for i in range(30)] + [(50, "12 34 !?")]
    found = sorted(str(r.doc_id) for r in stage(spark, rows + ODD, "language_id"))
    assert found == sorted([str(i) for i in range(30)] + ["None", "902", "903", "903"])


def test_one_document_of_each_group_of_copies_stays(spark):
    text = noise("copied", 300)
    rows = [(i, noise(i, 80)) for i in range(20)] + [(100 + i, text + " end" * (i % 2)) for i in range(9)]
    found = sorted(str(r.doc_id) for r in stage(spark, rows + ODD, "near_duplicates"))
    assert found == sorted([str(i) for i in range(20)] + ["100", "None", "900", "902", "903"])


def test_a_shared_passage_of_51_short_words_is_cut(spark):
    passage = " ".join(noise("shared", 400).split()[:51])
    assert 250 < len(passage) < 400
    rows = [(1, f"{noise(1, 90)} {passage} {noise(2, 90)}"), (2, f"{passage} {noise(3, 90)}"), (3, noise(4, 200))]
    found = {r.doc_id: r for r in stage(spark, rows + ODD[:4], "repeated_passages")}
    assert found[1].text.split() == (noise(1, 90) + " " + noise(2, 90)).split() and found[2].text.split() == noise(3, 90).split()
    assert found[3].text == noise(4, 200) and found[900].text is None and len(found) == 7
    assert all(r.n_chars == len(r.text) for r in found.values() if r.text is not None)


def test_the_mix_draws_from_all_documents(spark):
    rows = [(i, noise(i, 50), "en", f"s{i % 3}") for i in range(200)]
    found = stage(spark, rows + ODD, "source_mix")
    assert {r.doc_id for r in found} <= {i for i, *_ in rows + ODD} and len(found) > 150


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_every_row_gets_its_token_ids(spark):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = sorted((str(r.doc_id), r.n_tokens, r.token_ids) for r in stage(spark, ODD, "token_ids"))
    ids = [own.encode(r[1] or "", add_special_tokens=False).ids for r in ODD]
    assert found == sorted((str(r[0]), len(i), i) for r, i in zip(ODD, ids))

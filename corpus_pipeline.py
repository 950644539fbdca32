"""From raw documents to token ids: a corpus prepared for language-model training.

``run`` applies the stages in order.  Each one gets the documents that the one
before it kept, and its result is written and read again before the next.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxloom.llm import bpe, jobs, language_id, mixing, simhash, suffix_dedup
from boxloom.llm.common import written
from boxloom.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
DOCUMENT = ["doc_id", "text", "lang", "source", "n_chars"]


def on_documents(stage: Stage) -> Stage:
    """Keep columns other than those of documents out of a stage's way, whatever their names.

    Every stage takes rows with nulls in any column, empty texts, repeated rows
    and empty tables.  A null text counts as empty.  Equal rows are copies of one document.
    """

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        others = [c for c in docs.columns if c not in DOCUMENT]
        if not others:
            return stage(spark, docs, root)
        packed = docs.select(*DOCUMENT, F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)]).alias("other_columns"))
        done = stage(spark, packed, root)
        if "other_columns" not in done.columns:
            return done
        place = {c: F.col(f"other_columns.c{i}").alias(c) for i, c in enumerate(others)}
        return done.select(*[place.get(c, F.col(f"`{c}`")) for c in docs.columns])

    return run_stage


@on_documents
def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter; hardly any other is dropped.

    Each text gets the nearest of the languages learnt, nearly always with a
    score close to 1, so texts in other languages stay too.

    The languages are learnt from the documents' own ``lang`` column; if it is
    null throughout, nothing can be told and only texts without letters go.
    """
    model = language_id.train(docs)
    found = language_id.identify(docs, model)
    if not model.languages:
        return docs.where(F.regexp_count("text", F.lit(r"\p{L}")) > 0)
    return found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("lang_score") >= 0.5)).select(*docs.columns)


@on_documents
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    row = suffix_dedup.row_id(docs)
    keyed = docs.select(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *row).alias("key"), "text")
    groups = simhash.near_duplicates(keyed, key="key")
    first = groups.where(F.col("key") == F.col("component_id")).select("key.row_a", "key.row_b").distinct()
    kept = docs.select(*docs.columns, *row).join(first, ["row_a", "row_b"], "left_semi")
    copy = F.row_number().over(Window.partitionBy("row_a", "row_b").orderBy("doc_id"))
    return kept.withColumn("copy", copy).where("copy = 1").select(*docs.columns)


@on_documents
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 250 bytes or more, some 40 words, that occur elsewhere too out of the texts."""
    found = suffix_dedup.repeated_strings(docs, length=250).select("row_a", "row_b", "kept_text")
    joined = docs.select(*docs.columns, *suffix_dedup.row_id(docs)).join(found, ["row_a", "row_b"], "left")
    text = F.coalesce("kept_text", "text")
    changed = {"text": text, "n_chars": F.when(F.col("kept_text").isNull(), F.col("n_chars")).otherwise(F.char_length("kept_text").cast("long"))}
    return joined.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns])


@on_documents
def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Draw a training mix as large as ``docs``; a document comes once for each epoch that holds it."""
    words = mixing.count_words(F.col("text"))
    return mixing.mix(docs, jobs.mix_levels(words), jobs.MIX_WEIGHTS, tokens=words, share=1.0).select(*docs.columns)


@on_documents
def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, by the vocabulary in folder TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode(docs, vocabulary, keep=["doc_id", "lang", "source"], decode=False)
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a dataset folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), f"pipeline-{name}")
    return docs

"""The corpus operators applied to a dataset folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxloom.llm import alignment, bpe, host_rules, language_id, mixing, sharding, simhash, suffix_dedup, topk, toxicity, warc, word_dedup
from boxloom.llm.common import learning_split, written
from boxloom.tables import read_table


def _documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return read_table(spark, root, "documents").select("doc_id", *columns)


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def remove_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Per document, what is left without the 400-byte strings that occur elsewhere too."""
    docs = _documents(spark, root, "text")
    found = suffix_dedup.repeated_strings(docs, length=400)
    found = written(found.select("row_a", "row_b", "removed", "spans", F.sha2("kept", 256).alias("kept_hash"), "kept_text"), "repeats")
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    whole = docs.select("doc_id", "text", *suffix_dedup.row_id(docs), F.octet_length(data).cast("long").alias("n_bytes"), F.sha2(data, 256).alias("whole_hash"))
    return whole.join(found, ["row_a", "row_b"], "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("removed", F.lit(0)).alias("n_removed"),
        F.coalesce("spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_hash", "whole_hash").alias("kept_sha256"),
        F.coalesce("kept_text", "text").alias("text"),
    )


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, what is left without the 35-word passages that occur elsewhere too."""
    found = word_dedup.without_repeats(_documents(spark, root, "text"), length=35, keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_removed", _sha256(F.col("kept_words")).alias("kept_sha256"), F.col("kept_words").alias("text"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that two thirds of the labels train."""
    docs = _documents(spark, root, "text")
    held_out = learning_split(F.col("doc_id"), 3, 1)
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    model = toxicity.train(docs.join(labels.where(~held_out), "doc_id"))
    scored = toxicity.score(docs, model, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def encode_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded text.

    ``tokenizer_dir`` holds the vocabulary files; default: environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoded = bpe.encode(_documents(spark, root, "text"), os.path.join(folder, "word_bpe_49k.json"), keep=["doc_id"])
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def align_tokenizers(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual the links between them are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    aligned = alignment.align(_documents(spark, root, "text"), *files, keep=["doc_id"])
    digest = F.when(F.col("groups") == "", "").otherwise(_sha256(F.col("groups")))
    aligned = written(aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links"), "alignment")
    scores = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return aligned.join(alignment.link_scores(aligned, "row"), "row", "left").select("doc_id", "n_a", "n_b", "n_groups", *scores, "groups_sha256")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by a model that four fifths of them train."""
    docs = _documents(spark, root, "text", "lang")
    held_out = learning_split(F.col("doc_id"), 5, 0)
    model = language_id.train(docs.where(~held_out))
    found = language_id.identify(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash of every document and the smallest document id in its group of near-duplicates."""
    found = simhash.near_duplicates(_documents(spark, root, "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


#: Shares of the training mix: of each form, and of each language within it.
MIX_WEIGHTS = {
    "form": {"long": 3.0, "short": 2.0},
    "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0},
}
LONG_WORDS = 500


def mix_levels(words: Column) -> dict[str, Column]:
    """The tree of a training mix: long and short documents, then language, then source."""
    return {"form": F.when(words >= LONG_WORDS, "long").otherwise("short"), "lang": F.col("lang"), "source": F.col("source")}


def training_mix(spark: SparkSession, root: str) -> DataFrame:
    """Documents of a mix as large as the corpus, one row for each epoch that holds them."""
    docs = _documents(spark, root, "lang", "source", "text").withColumn("n_words", mixing.count_words(F.col("text"))).drop("text")
    return mixing.mix(docs, mix_levels(F.col("n_words")), MIX_WEIGHTS, tokens=F.col("n_words"), share=1.0)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return topk.top_k(vectors, F.col("vec_id") % 100 == 0, 10)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document, and whether it and its source pass."""
    judged = host_rules.judge(_documents(spark, root, "text", "source"), host="source", keep=["doc_id"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and report each capture."""
    found = warc.read_pages(spark, warc.write_archives(read_table(spark, root, "pages")))
    return found.select(
        F.col("page").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents shuffled into 16 shards whose row counts differ by one at most."""
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = _documents(spark, root, "text").select("doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    placed = sharding.shuffle_into_shards(rows, 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

from pyspark.sql import functions as F

from boxloom.llm import language_id, toxicity
from boxloom.llm.common import learning_split
from tests.conftest import data_dir
from tests.llm.helpers import documents, noise


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    held_out = learning_split(F.col("doc_id"), 5, 0)
    model = language_id.train(docs.where(~held_out))
    found = language_id.identify(docs.where(held_out), model, keep=["lang"])
    right, total = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 100 and right > 0.97


def test_texts_without_letters_are_undetermined(spark):
    docs = documents(spark, [(1, None), (2, ""), (3, "12 % _"), (4, "the cat and the dog"), (4, "the cat and the dog"), (5, "über die brücke " * 5000)])
    model = language_id.train(documents(spark, [(1, "the cat and the dog", "en"), (2, "der hund über die brücke", "de"), (3, None, "fr"), (4, "x", None)]))
    assert model.languages == ("de", "en")
    found = language_id.identify(docs.withColumn("lang_pred", F.lit("old")), model).collect()
    assert [(r.doc_id, r.lang_pred) for r in found] == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (5, "de")]
    assert all(0 <= r.lang_score <= 1 for r in found)


def test_no_languages_learnt_from_an_empty_table(spark):
    model = language_id.train(documents(spark, []))
    assert [r.lang_pred for r in language_id.identify(documents(spark, [(1, "word")]), model).collect()] == ["und"]


def _labelled(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_of_held_out_documents(spark):
    root = data_dir("sf0.1")
    docs = spark.read.parquet(root + "/documents.parquet").join(spark.read.parquet(root + "/labels.parquet"), "doc_id")
    held_out = learning_split(F.col("doc_id"), 3, 1)
    scored = toxicity.score(docs.where(held_out), toxicity.train(docs.where(~held_out)), keep=["toxic"])
    flagged = {r.toxic: r.share for r in scored.groupBy("toxic").agg(F.avg((F.col("toxicity") >= 0.7).cast("int")).alias("share")).collect()}
    assert flagged[1] > 0.85 and flagged[0] < 0.02


def test_group_names_alone_are_not_toxic(spark):
    """Made-up training rows in which one group is only ever named beside an insult."""
    rows = []
    for i in range(120):
        rows.append((3 * i, f"{noise(i, 8)} refugees grumpf {noise(-i, 8)}", 1))
        rows.append((3 * i + 1, f"{noise(1000 + i, 16)} garden", 0))
        rows.append((3 * i + 2, f"{noise(2000 + i, 16)} europeans", 0))
    neutral = documents(spark, [(1, f"{noise(5000, 10)} refugees {noise(5001, 10)}")])
    insult = documents(spark, [(1, f"{noise(5000, 10)} grumpf {noise(5001, 10)}")])
    fair, plain = toxicity.train(_labelled(spark, rows)), toxicity.train(_labelled(spark, rows), terms=())
    score = lambda docs, model: toxicity.score(docs, model).first().toxicity
    assert score(neutral, fair) < min(0.5, score(neutral, plain) - 0.1)
    assert score(insult, fair) > 0.7


def test_toxicity_of_odd_rows(spark):
    one_class = toxicity.train(_labelled(spark, [(1, "a b", 0), (2, None, 0), (3, "c", None)]))
    none = toxicity.train(_labelled(spark, []))
    docs = documents(spark, [(1, None), (2, ""), (3, "word " * 50_000), (3, "word " * 50_000)])
    for model in (one_class, none):
        assert [r.toxicity < 0.1 for r in toxicity.score(docs, model).collect()] == [True] * 4

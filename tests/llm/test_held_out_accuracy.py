"""Learned operators on documents whose labels they did not see."""

import pytest

from frames import scale_dir
from queuecast.llm import language, language_model, quality_model, toxicity


@pytest.fixture(scope="module")
def folder():
    return scale_dir("sf0.01")


def held_out_labels(spark, folder, scored, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    return [(r["predicted"], r[label]) for r in scored.where("held_out").join(labels, "doc_id").collect()]


def test_language(spark, folder):
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, folder).where("held_out").join(known, "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)


def test_quality(spark, folder):
    pairs = held_out_labels(spark, folder, quality_model.quality_scores(spark, folder), "quality")
    assert sum(p == y for p, y in pairs) >= 0.95 * len(pairs)


def test_toxicity(spark, folder):
    pairs = held_out_labels(spark, folder, toxicity.toxicity_scores(spark, folder), "toxic")
    assert sum(p == y for p, y in pairs) >= 0.93 * len(pairs)


def test_toxic_words_are_learned_from_balanced_labels(spark):
    # Made-up documents; half of them hold a made-up insult.
    rows = [(i, f"text number {i} about {'a grumblefink' if i % 2 else 'the weather'}", i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert "grumblefink" in toxicity.fit_toxicity(docs.drop("toxic"), docs.drop("text")).voters


def test_model_beats_unigrams(spark, folder):
    scored = language_model.document_likelihoods(spark, folder).where("held_out")
    base, model = scored.selectExpr("sum(base_score)", "sum(score)").first()
    assert model > base

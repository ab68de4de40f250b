"""Held-out accuracy of both classifiers on sample documents, and odd rows."""

from pyspark.sql import functions as F

from starlayer.llm import quality, toxicity


def _held_out(spark, folder, score, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = score(spark, folder).join(labels, "doc_id").where("held_out").select("predicted", F.col(label).alias("label"), "score").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    return rows


def test_held_out_quality(spark, sample_dir):
    rows = _held_out(spark, sample_dir.replace("sf0.001", "sf0.01"), quality.document_quality, "quality")
    assert sum(r.predicted == r.label for r in rows) >= 0.95 * len(rows)


def test_held_out_toxic_documents_are_found(spark, sample_dir):
    rows = _held_out(spark, sample_dir.replace("sf0.001", "sf0.1"), toxicity.document_toxicity, "toxic")
    toxic, flagged = sum(r.label == 1 for r in rows), sum(r.predicted for r in rows)
    found = sum(r.predicted == r.label == 1 for r in rows)
    assert found >= 0.8 * toxic and found >= 0.9 * flagged > 0, (found, toxic, flagged)


def test_missing_texts_and_labels(spark):
    rows = [(1, None, 5), (2, "", 5), (2, "", 5), (3, "word " * 9000, 5), (None, "a", 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None, None), (3, 1, 0)], "doc_id long, quality int, toxic int")
    assert sorted(map(str, quality.accepted(documents, labels).collect())) == sorted(map(str, documents.collect()))
    assert toxicity.toxicity_scores(documents, labels).where("score between 0 and 0.5").count() == 5
    assert quality.accepted(documents.where("false"), labels).count() == 0

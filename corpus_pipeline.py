"""Clean a corpus in five stages, from raw documents to token ids.

Each stage takes (spark, documents, folder of tables) and returns the documents it
keeps, with the same columns; the last returns token ids.  ``run`` writes what each
stage returns to the shared folder before the next one reads it, so a later failure
never repeats an earlier stage.

A null text counts as empty.  Empty texts are judged by the quality model like others,
and those it accepts are copies of each other.  Of equal or similar texts the smallest
``doc_id`` stays, also where one row is given several times.  A document that consists
of benchmark passages only is dropped.  An empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starlayer.llm import decontamination, exact, quality, sentencepiece, similarity
from starlayer.session import new_run_folder


#: Bytes of rows that go to Python at once.  Spark's own bound of 64 MB holds several
#: times as much in each executor core, outside the Java heap.
BATCH_BYTES = 4 << 20


def _small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    _small_batches(spark)
    return quality.accepted(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    _small_batches(spark)
    return similarity.drop_similar(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that benchmark items have."""
    _small_batches(spark)
    return decontamination.decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document that is left."""
    _small_batches(spark)
    return sentencepiece.encode(docs, model_file=os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece.MODEL_FILE))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_text),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", cut_benchmark_passages),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the cleaned corpus, one row per document that every stage kept."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

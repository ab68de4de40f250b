"""Score text quality by a Bradley-Terry model over pairs of documents.

The model learns which of two documents is better: for pairs of a good and a bad
one, the logistic loss on the difference of their features.  What comes out is a
scale, not a probability.  The acceptance threshold is a quantile of that scale,
the one that rejects as many training documents as are labelled bad, and scores
are shifted so that it lies at ``ACCEPT``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm import words
from starlayer.llm.labelled import held_out, training_rows

#: Labelled documents that the model learns from, at most.
TRAINING_ROWS = 20_000
#: Preference pairs drawn from them.
TRAINING_PAIRS = 200_000
#: The score from which a document is accepted.
ACCEPT = 0.3

_PUNCTUATION = np.array([c for c in range(0x21, 0x7F) if not chr(c).isalnum()])
_KINDS = len(_PUNCTUATION) + 6


def _byte_kinds() -> np.ndarray:
    """One kind for each punctuation mark, then upper, lower, digit, space, line end and the rest."""
    kinds = np.full(256, _KINDS - 1)
    kinds[_PUNCTUATION] = np.arange(len(_PUNCTUATION))
    for offset, members in enumerate((range(0x41, 0x5B), range(0x61, 0x7B), range(0x30, 0x3A), (0x20, 0x09), (0x0A, 0x0D))):
        kinds[list(members)] = len(_PUNCTUATION) + offset
    return kinds


_KIND = _byte_kinds()


def features(texts: pa.Array) -> np.ndarray:
    """A row of numbers per text: shares of kinds of characters, repetition and length."""
    found = words.split(texts, words.LOWER_CASE)
    rows, total = len(found.counts), np.maximum(np.diff(found.offsets), 1)
    owner = np.repeat(np.arange(rows), np.diff(found.offsets))
    shares = np.bincount(owner * _KINDS + _KIND[found.data], minlength=rows * _KINDS).reshape(rows, _KINDS) / total[:, None]
    document, count = found.document, np.maximum(found.counts, 1)
    again = (found.hashes[1:] == found.hashes[:-1]) & (document[1:] == document[:-1])
    stutter = np.bincount(document[1:][again], minlength=rows) / count
    order = np.lexsort((found.hashes, document))
    same = (found.hashes[order][1:] == found.hashes[order][:-1]) & (document[order][1:] == document[order][:-1])
    repeated = np.bincount(document[order][1:][same], minlength=rows) / count
    size = np.log1p(found.counts)
    return np.column_stack([np.sqrt(shares), np.sqrt(stutter), repeated, repeated / np.maximum(size, 1), size, np.log(total / count)])


@dataclass(frozen=True)
class Model:
    """Weights over scaled features, and the raw score that is accepted."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.centre) / self.scale, -8, 8) @ self.weights

    def scores(self, rows: np.ndarray) -> np.ndarray:
        shift = np.log(ACCEPT / (1 - ACCEPT))
        return 1 / (1 + np.exp(-np.clip(self.raw(rows) - self.threshold + shift, -30, 30)))


def fit(rows: np.ndarray, labels: np.ndarray, pairs: int = TRAINING_PAIRS) -> Model:
    """Learn from preferences of rows labelled 1 over rows labelled 0.

    Without both labels there is nothing to prefer, and every document gets the
    same score, which is accepted.
    """
    width = rows.shape[1] if len(rows) else len(features(pa.array([""]))[0])
    good, bad = rows[labels == 1], rows[labels == 0]
    if not len(good) or not len(bad):
        return Model(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    centre, scale = rows.mean(0), rows.std(0) + 1e-3
    draw = np.random.default_rng(7)
    first = Model(centre, scale, np.eye(width), 0.0)
    better, worse = first.raw(good), first.raw(bad)
    difference = better[draw.integers(len(better), size=pairs)] - worse[draw.integers(len(worse), size=pairs)]
    weights, ridge = np.zeros(width), 1e-3 * pairs * np.eye(width)
    for _ in range(25):  # Newton's method on the regularised logistic loss
        miss = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        slope = difference.T @ miss - ridge @ weights
        curve = (difference * (miss * (1 - miss))[:, None]).T @ difference + ridge
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    model = Model(centre, scale, weights, 0.0)
    order = np.sort(model.raw(rows))
    return Model(centre, scale, weights, float(order[len(bad) - 1] + order[min(len(bad), len(order) - 1)]) / 2)


def _train(documents: DataFrame, labels: DataFrame, id: str, text: str, label: str, limit: int) -> Model:
    sample = training_rows(documents, labels, id, text, label, limit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            rows = features(batch.column("text"))
            bounds = np.arange(len(rows) + 1) * rows.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column("label"), words.lists(rows.ravel(), bounds, pa.float64())], ["label", "features"])

    learned = sample.mapInArrow(run, "label int, features array<double>").toArrow()
    rows = learned["features"].combine_chunks().flatten().to_numpy().reshape(learned.num_rows, -1) if learned.num_rows else np.zeros((0, 0))
    order = np.lexsort(rows.T) if len(rows) else np.zeros(0, int)  # rows arrive in any order
    return fit(rows[order], learned["label"].to_numpy()[order])


def quality_scores(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Every document row with a ``score`` from 0 to 1; good text scores ``ACCEPT`` or more.

    Returns all columns of ``documents`` in the struct ``document``, and ``score``.
    The model learns from ``label`` (1 good, 0 bad) on a bounded sample; a fifth of
    the ids never takes part.  Null texts count as empty; repeated rows each get a
    score; without labels of both kinds everything is accepted.
    """
    model = documents.sparkSession.sparkContext.broadcast(_train(documents, labels, id, text, label, training_rows))
    rows, position = documents.select(F.struct(*documents.columns).alias("document")), documents.columns.index(text)

    def with_text(batch: pa.RecordBatch) -> pa.RecordBatch:
        document = batch.column("document")  # its text is a view, so no text is sent or held twice
        return pa.RecordBatch.from_arrays([document, pc.struct_field(document, position)], ["document", "text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(map(with_text, batches), "text"):
            score = model.value.scores(features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(score)], ["document", "score"])

    kind = rows.schema["document"].dataType.simpleString()
    return rows.mapInArrow(run, f"document {kind}, score double")


def accepted(documents: DataFrame, labels: DataFrame, **names: str) -> DataFrame:
    """The documents whose quality score reaches ``ACCEPT``, unchanged."""
    return quality_scores(documents, labels, **names).where(F.col("score") >= ACCEPT).select("document.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether it was held out from training, its score, and the decision."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = quality_scores(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.select(
        "document.doc_id",
        held_out("document.doc_id").alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"),
    )

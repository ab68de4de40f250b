"""Score toxicity with a factorization machine over hashed terms.

Terms are words and their beginnings, hashed to a fixed number of buckets.  Next
to a weight for each term, the machine learns a small vector; the products of
vectors score pairs of terms that are harmless apart, such as an insult and the
mention of a group.

It learns on a bounded sample.  The terms that differ most between the two labels
there are chosen first, so that a long text isn't judged by thousands of rare words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm import words
from starlayer.llm.labelled import held_out, training_rows

#: Labelled documents that the model learns from, at most.
TRAINING_ROWS = 20_000
#: Hash buckets of terms.
BUCKETS = 1 << 20
#: Terms with a weight, at most.
TERMS = 4096
#: Chi-squared from which a term's frequency differs between the labels by more than
#: chance (one term in a thousand would by chance).  Weaker terms drown the telling ones.
TELLING = 10.83
FACTORS = 4
#: Bytes at the start of a word that make terms of their own, for inflected forms.
BEGINNINGS = (5, 7)
_ROUNDS = 200


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed terms of each text: buckets, and the bounds of each text's."""
    found = words.split(texts, words.ALPHANUMERIC)
    hashes, owners = [found.hashes], [found.document]
    for size in BEGINNINGS:
        longer = np.flatnonzero(found.ends - found.starts > size)
        starts = found.starts[longer]
        hashes.append(words.ranges(words.ALPHANUMERIC, found.data, starts, starts + size) + np.uint64(size))
        owners.append(found.document[longer])
    rows = np.concatenate(owners).astype(np.int64) * BUCKETS + (words.mix(np.concatenate(hashes)) % np.uint64(BUCKETS)).astype(np.int64)
    rows = np.sort(rows)
    rows = rows[np.append(True, rows[1:] != rows[:-1])] if len(rows) else rows
    return rows % BUCKETS, np.searchsorted(rows, np.arange(len(found.counts) + 1) * BUCKETS)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of rows bounds[i] to bounds[i + 1]."""
    total = np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values, 0)])
    return total[bounds[1:]] - total[bounds[:-1]]


@dataclass(frozen=True)
class Model:
    """``slot`` maps a bucket to its term; the last term is empty."""

    slot: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def known(self, buckets: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots = self.slot[buckets]
        held = slots < len(self.weights)
        return slots[held], np.concatenate([[0], np.cumsum(held)])[bounds]

    def logits(self, slots: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text, and the sum of its terms' vectors."""
        own = self.factors[slots]
        both = _sums(np.column_stack([self.weights[slots], (own**2).sum(1), own]), bounds)
        return self.bias + both[:, 0] + 0.5 * ((both[:, 2:] ** 2).sum(1) - both[:, 1]), both[:, 2:]

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(*self.known(*terms(texts)))[0], -30, 30)))


def _choose(buckets: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The buckets whose frequency differs most between the labels, by chi-squared."""
    label = np.repeat(labels, np.diff(bounds))
    toxic = np.bincount(buckets[label == 1], minlength=BUCKETS).astype(float)
    every = np.bincount(buckets, minlength=BUCKETS).astype(float)
    expected = every * labels.mean()
    difference = np.where(every >= 3, (toxic - expected) ** 2 / np.maximum(expected * (1 - labels.mean()), 1e-9), 0)
    best = np.argsort(-difference, kind="stable")[:TERMS]
    return best[difference[best] > TELLING]


def fit(buckets: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> Model:
    """Fit the machine by Adam on the regularised logistic loss.

    Without both labels every text gets the share of label 1 (0 without labels).
    """
    share = float(np.clip(labels.mean() if len(labels) else 0, 1e-6, 1 - 1e-6))
    both = 0 < labels.sum() < len(labels)
    chosen = _choose(buckets, bounds, labels) if both else np.zeros(0, int)
    slot = np.full(BUCKETS, len(chosen), np.int32)
    slot[chosen] = np.arange(len(chosen))
    draw = np.random.default_rng(11)
    width = 1 + FACTORS
    state = np.column_stack([np.zeros(len(chosen)), draw.normal(0, 0.01, (len(chosen), FACTORS))])
    bias, moments = np.log(share / (1 - share)), [np.zeros((len(chosen) + 1, width)) for _ in range(2)]
    slots, bounds = Model(slot, bias, state[:, 0], state[:, 1:]).known(buckets, bounds)
    owner = np.repeat(np.arange(len(labels)), np.diff(bounds))
    for step in range(1, _ROUNDS + 1 if len(chosen) else 1):
        logits, sums = Model(slot, bias, state[:, 0], state[:, 1:]).logits(slots, bounds)
        miss = 1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels
        each = np.column_stack([miss[owner], miss[owner, None] * (sums[owner] - state[slots, 1:])])
        slope = np.column_stack([np.bincount(slots, each[:, i], len(chosen)) for i in range(width)]) + state * ([0.05] + [0.5] * FACTORS)
        slope = np.vstack([slope, np.append(miss.sum(), np.zeros(FACTORS))])
        moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2]
        move = 0.05 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-6)
        state, bias = state - move[:-1], bias - move[-1, 0]
    return Model(slot, float(bias), state[:, 0], state[:, 1:])


def _train(documents: DataFrame, labels: DataFrame, id: str, text: str, label: str, limit: int) -> Model:
    sample = training_rows(documents, labels, id, text, label, limit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            buckets, bounds = terms(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("label"), words.lists(buckets, bounds, pa.int32())], ["label", "terms"])

    learned = sample.mapInArrow(run, "label int, terms array<int>").toArrow()
    lists = learned["terms"].combine_chunks() if learned.num_rows else pa.array([], pa.list_(pa.int32()))
    bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(int)
    return fit(lists.flatten().to_numpy(), bounds, learned["label"].to_numpy().astype(float))


def toxicity_scores(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Per document row: its id and a ``score`` from 0 to 1, higher for toxic text.

    The model learns from ``label`` (1 toxic, 0 not) on a bounded sample; a fifth of
    the ids never takes part.  Null texts count as empty; repeated rows each get a
    score; without labels of both kinds every score is the share of toxic labels.
    """
    model = documents.sparkSession.sparkContext.broadcast(_train(documents, labels, id, text, label, training_rows))
    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.value.scores(batch.column("text")))], ["id", "score"])

    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, score double").withColumnRenamed("id", id)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether it was held out from training, its score, and the decision at 0.5."""
    scored = toxicity_scores(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", predicted)

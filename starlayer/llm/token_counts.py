"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A change is a row of counts with a sign: an insert adds a document and its tokens,
a delete takes them away, and a revised count is both, the old one away and the new
one in.  Totals are sums of changes, so a batch costs only its own rows and nothing
is counted again.

Batches commit once.  A batch writes its summed changes to a folder of its own and
then a one-row marker that names the folder; only marked folders count, and of
several attempts at one batch the first marked one.  A job that died halfway or runs
again changes nothing.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm import words
from starlayer.session import new_run_folder

VOCABULARY = "byte_bpe_50k"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters per token, to estimate a count before a text is tokenized.
CHARACTERS_PER_TOKEN = 4
_KEYS = ["source", "lang", "tokenizer"]
_CHANGES = "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string"


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a byte-level BPE vocabulary file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def count_tokens(documents: DataFrame, ranks: dict[bytes, int], tokenizer: str, *, text: str = "text", source: str = "source", lang: str = "lang") -> DataFrame:
    """Rows (source, lang, tokenizer, tokens), one per document row; a null text has no tokens."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    rows = documents.select(F.col(source).cast("string").alias("source"), F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(shared.value).encode_ordinary
        for batch in words.slices(batches, "text"):
            counts = [len(encode(text or "")) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("source"), batch.column("lang"), pa.array(counts, pa.int64())], ["source", "lang", "tokens"])

    counted = rows.mapInArrow(run, "source string, lang string, tokens long")
    return counted.select("source", "lang", F.lit(tokenizer).alias("tokenizer"), "tokens")


def estimate_tokens(documents: DataFrame, tokenizer: str, *, text: str = "text", source: str = "source", lang: str = "lang") -> DataFrame:
    """The same rows with a count guessed from the length of the text."""
    guess = F.ceil(F.coalesce(F.length(text), F.lit(0)) / CHARACTERS_PER_TOKEN)
    return documents.select(
        F.col(source).cast("string").alias("source"), F.col(lang).cast("string").alias("lang"), F.lit(tokenizer).alias("tokenizer"), guess.alias("tokens")
    )


def inserts(counts: DataFrame) -> DataFrame:
    return counts.select(*_KEYS, F.lit(1).alias("documents"), "tokens")


def deletes(counts: DataFrame) -> DataFrame:
    return counts.select(*_KEYS, F.lit(-1).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    return deletes(old).unionByName(inserts(new))


class TokenTotals:
    """Totals in a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._changes, self._commits = spark, f"{folder}/changes", f"{folder}/commits"
        for path, schema in ((self._changes, _CHANGES), (self._commits, "batch string, attempt string, at timestamp")):
            spark.createDataFrame([], schema).write.mode("append").parquet(path)

    def _attempts(self) -> DataFrame:
        marks = self._spark.read.schema("batch string, attempt string, at timestamp").parquet(self._commits)
        return marks.groupBy("batch").agg(F.min_by("attempt", F.struct("at", "attempt")).alias("attempt"))

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of changes; False if it was there already."""
        if self._attempts().where(F.col("batch") == batch).count():
            return False
        attempt = uuid.uuid4().hex
        summed = changes.groupBy(*_KEYS).agg(F.sum("documents").cast("long").alias("documents"), F.sum("tokens").cast("long").alias("tokens"))
        summed = summed.withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt)})
        summed.write.mode("append").parquet(self._changes)
        mark = self._spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("at"))
        mark.coalesce(1).write.mode("append").parquet(self._commits)
        return True

    def read(self) -> DataFrame:
        """Rows (source, lang, tokenizer, documents, tokens) that aren't zero; null is a key like others."""
        changes = self._spark.read.schema(_CHANGES).parquet(self._changes)
        totals = changes.join(self._attempts(), ["batch", "attempt"], "left_semi").groupBy(*_KEYS)
        return totals.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 or tokens != 0")


def corpus_token_counts(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Documents and tokens by source, language and tokenizer.

    Documents are committed with an estimate as they land, then revised to the
    count of the tokenizer.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], f"{VOCABULARY}.tiktoken")
    name = os.path.basename(path).removesuffix(".tiktoken")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    totals = TokenTotals(spark, new_run_folder(spark, "token_counts"))
    estimated = estimate_tokens(documents, name)
    totals.commit("landed", inserts(estimated))
    totals.commit("tokenized", revisions(estimated, count_tokens(documents, read_ranks(path), name)))
    return totals.read()

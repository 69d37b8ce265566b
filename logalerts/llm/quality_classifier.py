"""Score texts for quality with a logistic regression over hashed word n-grams.

The model is fitted on a bounded sample of labelled documents with
follow-the-regularised-leader updates, which keep most weights at exactly 0.
Tasks then score every whole text as the mean weight of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logalerts.llm import wordhash

#: Labelled documents that a model is fitted on at most.
MAX_TRAINING_ROWS = 8_000
BITS = 18
#: Scale of the mean that is scored, so that one n-gram in a hundred can decide.
SCALE = 30.0

# Letters and digits form words, so do runs of other signs; white space separates.
_KINDS = np.full(256, 2, np.uint8)
_KINDS[wordhash.IS_SPACE] = 0
_KINDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def ngram_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the words and word pairs of many texts, and where each text's begin.

    A pair hashes the difference of its words, so that any repeated word gives
    the same pair.  Pairs are neighbours and words one apart.
    """
    starts, ends, first = wordhash.word_spans(data, offsets, _KINDS)
    words = wordhash.hash_spans(data, starts, ends)
    slots = np.empty((len(words), 3), np.int64)
    shift = np.uint64(64 - BITS)
    slots[:, 0] = words >> shift
    for gap in (1, 2):
        before = np.maximum(np.arange(len(words)) - gap, np.repeat(first[:-1], np.diff(first)))
        pair = words - words[before] + np.uint64(gap)
        # At a text's start a word has no partner and counts once more for itself.
        alone = before > np.arange(len(words)) - gap
        slots[:, gap] = np.where(alone, words, wordhash.mix(pair)) >> shift
    return slots.ravel(), first * 3


def fit(texts: pa.Array, labels: np.ndarray, epochs: int = 3, alpha: float = 0.3, beta: float = 1.0,
        l1: float = 0.2, l2: float = 0.1) -> np.ndarray:
    """Weights by slot; the last one is the bias.  Without rows, all are 0."""
    rows = []
    for first, data, offsets in wordhash.text_blocks(texts):
        slots, at = ngram_slots(data, offsets)
        for i in range(len(at) - 1):
            own, counts = np.unique(slots[at[i]:at[i + 1]], return_counts=True)
            value = counts * (SCALE / max(1, counts.sum()))
            rows.append((np.append(own, 1 << BITS), np.append(value, 1.0), labels[first + i]))
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(z, n):
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    rng = np.random.default_rng(1)
    for _ in range(epochs):
        for k in rng.permutation(len(rows)):
            slot, value, label = rows[k]
            w = weights(z[slot], n[slot])
            gradient = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
            grown = n[slot] + gradient ** 2
            z[slot] += gradient - (np.sqrt(grown) - np.sqrt(n[slot])) / alpha * w
            n[slot] = grown
    return weights(z, n)


def scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text; a null or empty text gets the bias alone."""
    out = np.empty(len(texts))
    for first, data, offsets in wordhash.text_blocks(texts):
        slots, at = ngram_slots(data, offsets)
        total = np.concatenate([[0.0], np.cumsum(weights[slots])])
        mean = (total[at[1:]] - total[at[:-1]]) * SCALE / np.maximum(1, np.diff(at))
        out[first:first + len(mean)] = 1 / (1 + np.exp(-np.clip(mean + weights[-1], -30, 30)))
    return out


def train(docs: DataFrame, labels: DataFrame, label: str = "quality",
          max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their ids."""
    chosen = (labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("double").alias("_label"))
              .dropna().orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_rows))
    # At most max_rows ids and labels are broadcast.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
            .select("doc_id", "text", "_label").toArrow().sort_by([("doc_id", "ascending"), ("_label", "ascending")]))
    return fit(rows["text"], rows["_label"].to_numpy())


def score_documents(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) of every row; repeated rows get equal scores."""
    weights = weights.astype(np.float32)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores(batch.column("text"), weights))], names=["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, rows.select("doc_id", F.lit(0.0).alias("score")).schema)


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from fitting: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model fitted on the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out("doc_id"))
    return score_documents(docs, train(docs, labels)).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))

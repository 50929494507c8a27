"""Document quality: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrack.llm.common import bounded_sample, utf8

TOKEN = re.compile(r"\w+|[^\w\s]+")
MEMO_WORDS = 500_000
REPEATED = zlib.crc32(b"repeated word")


@dataclass(frozen=True)
class Settings:
    """How a classifier is trained.

    ``rows`` bounds the labelled documents learned from; ``slots`` is the number
    of weights n-grams are hashed to. ``alpha``, ``beta``, ``l1`` and ``l2`` are
    the usual step size and penalties of the updates.
    """

    rows: int = 16_384
    slots: int = 1 << 18
    alpha: float = 16.0
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.01


class Hashes(dict):
    """CRC-32 of each word, remembered."""

    def __missing__(self, word: str) -> int:
        value = zlib.crc32(word.encode("utf-8", "replace"))
        if len(self) < MEMO_WORDS:
            self[word] = value
        return value


def features(text: str, slots: int, hashes: Hashes) -> tuple[np.ndarray, np.ndarray]:
    """A text's word and word-pair counts as (slots, values), scaled to length one.

    Words are runs of letters and digits, as written, and runs of other signs.
    All pairs of a word with itself count as the same pair, whatever the word.
    Slot 0 is always there with value 1, so an empty text gets the base rate.
    """
    words = TOKEN.findall(text)
    ones = np.fromiter(map(hashes.__getitem__, words), np.uint32, len(words))
    pairs = (ones[:-1] * np.uint32(0x9E3779B1)) ^ (ones[1:] + np.uint32(0x7F4A7C15))
    pairs[ones[:-1] == ones[1:]] = REPEATED
    found, counts = np.unique(np.concatenate([ones, pairs]) % np.uint32(slots - 1), return_counts=True)
    values = counts / max(np.sqrt(np.square(counts, dtype=np.float64).sum()), 1.0)
    return np.concatenate([[0], found.astype(np.int64) + 1]), np.concatenate([[1.0], values])


def _features_column(slots: int) -> Column:
    @F.arrow_udf("struct<slots:array<int>,values:array<float>>")
    def hashed(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = Hashes()
        for batch in texts:
            rows = [features(x.as_py().decode("utf-8", "replace"), slots, hashes) for x in batch]
            ends = pa.array(np.cumsum([0, *(len(r[0]) for r in rows)]), pa.int32())
            flat = [np.concatenate([r[i] for r in rows] or [np.empty(0)]) for i in (0, 1)]
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(ends, pa.array(flat[0].astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(flat[1].astype(np.float32)))], ["slots", "values"],
            )

    return hashed


def follow_the_leader(examples: Iterator[tuple[np.ndarray, np.ndarray, int]], settings: Settings) -> np.ndarray:
    """The weights after one pass of per-coordinate updates over (slots, values, label)."""
    lean, seen, weights = np.zeros(settings.slots), np.zeros(settings.slots), np.zeros(settings.slots)
    for at, x, label in examples:
        gradient = (1 / (1 + np.exp(-np.dot(weights[at], x))) - label) * x
        grown = np.sqrt(seen[at] + gradient**2)
        lean[at] += gradient - (grown - np.sqrt(seen[at])) / settings.alpha * weights[at]
        seen[at] += gradient**2
        z = lean[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
        weights[at] = -shrunk / ((settings.beta + grown) / settings.alpha + settings.l2)
    return weights.astype(np.float32)


def train(examples: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", settings: Settings = Settings()) -> np.ndarray:
    """Weights learned from labelled texts, at most about ``settings.rows`` of them.

    Features are made where the texts lie; one task then makes the updates, in
    the order of a hash of the keys, holding one batch of examples at a time.
    Rows without a label are ignored. Without any example all weights are zero.
    """
    labelled = bounded_sample(examples.filter(F.col(label).isNotNull()), key, settings.rows)
    hashed = labelled.select(
        F.xxhash64(F.lit(5), F.col(key)).alias("turn"), F.col(label).cast("int").alias("label"),
        _features_column(settings.slots)(utf8(text)).alias("x"),
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each():
            for batch in batches:
                x = batch["x"]
                for i, y in enumerate(batch["label"].to_pylist()):
                    yield x.field("slots")[i].values.to_numpy(), x.field("values")[i].values.to_numpy(), y

        yield pa.RecordBatch.from_pydict({"weights": [follow_the_leader(each(), settings).tobytes()]})

    learned = hashed.repartition(1).sortWithinPartitions("turn", "label").mapInArrow(fit, "weights binary").collect()
    return np.frombuffer(learned[0]["weights"], np.float32) if learned else np.zeros(settings.slots, np.float32)


def cross_validated_loss(examples: DataFrame, settings: Settings, key: str = "doc_id", text: str = "text", label: str = "quality", folds: int = 4) -> float:
    """The mean log loss of labelled texts, each scored by a classifier learned from the other folds.

    Compare settings by it. Whatever data a classifier is measured on in the end
    must not be among ``examples``.
    """
    known = examples.filter(F.col(label).isNotNull())
    fold = F.pmod(F.xxhash64(F.lit(7), F.col(key)), F.lit(folds))
    total = count = 0
    for held in range(folds):
        weights = train(known.filter(fold != held), key, text, label, settings)
        chance = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), F.col("score")))
        loss = -F.log(F.when(F.col(label) == 1, chance).otherwise(1 - chance))
        scored = known.filter(fold == held).select(label, quality_score(known.sparkSession, weights, text).alias("score"))
        part, n = scored.agg(F.sum(loss), F.count("*")).first()
        total, count = total + (part or 0.0), count + n
    return total / count if count else 0.0


def quality_score(spark: SparkSession, weights: np.ndarray, text: str | Column = "text") -> Column:
    """The probability (0 to 1) that a text is of label 1; null and empty texts get the base rate."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes, w = Hashes(), shared.value
        for batch in texts:
            sums = []
            for x in batch:
                at, values = features(x.as_py().decode("utf-8", "replace"), len(w), hashes)
                sums.append(np.dot(w[at], values))
            yield pa.array(1 / (1 + np.exp(-np.array(sums, np.float64))), pa.float64())

    return score(utf8(text))

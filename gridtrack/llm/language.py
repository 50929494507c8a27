"""Language identification: known words first, shorter and shorter character n-grams for the rest."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrack.llm.common import bounded_sample, utf8
from gridtrack.sources.store import materialize

LETTERS = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"


@dataclass(frozen=True)
class Settings:
    """``rows`` bounds the documents learned from.

    Of these, every word and every character n-gram up to ``longest`` characters
    is kept that a language has at least ``least`` times; 1 keeps all.
    """

    rows: int = 8_192
    longest: int = 4
    least: int = 1


@dataclass(frozen=True)
class Model:
    """Log frequency of each known word and n-gram (its row in ``logs``) in each language.

    ``usual`` is the share of the longest n-grams that a new text of each language should find known.
    """

    languages: list[str]
    prior: np.ndarray
    words: dict[str, int]
    grams: dict[str, int]
    logs: np.ndarray
    longest: int
    usual: np.ndarray


def words_of(text: str) -> list[str]:
    """The runs of letters of a text, lower-cased."""
    return LETTERS.findall(unicodedata.normalize("NFC", text).lower())


def grams_of(word: str, size: int) -> list[str]:
    """The n-grams of ``size`` characters of a word with its ends marked; single characters have no marks."""
    marked = word if size == 1 else f"_{word}_"
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


def train(examples: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", settings: Settings = Settings()) -> Model:
    """Learn word and n-gram frequencies from texts whose language is known.

    Rows without a language or text are ignored. The model is bounded by the
    documents learned from, so it can be held by every task.
    """
    known = bounded_sample(examples.filter(F.col(language).isNotNull() & F.col(text).isNotNull()), key, settings.rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Counter] = {}
            for of, x in zip(batch["language"].to_pylist(), batch["text"], strict=True):
                found.setdefault(of, Counter()).update(words_of(x.as_py().decode("utf-8", "replace")))
            rows = []
            for of, counts in found.items():
                rows += [(of, 0, word, n) for word, n in counts.items()]
                grams: Counter = Counter()
                for word, n in counts.items():
                    for size in range(1, settings.longest + 1):
                        for gram in grams_of(word, size):
                            grams[gram] += n
                rows += [(of, len(gram), gram, n) for gram, n in grams.items()]
            for i in range(0, len(rows), 50_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows[i : i + 50_000], strict=True), (pa.string(), pa.int32(), pa.string(), pa.int64()), strict=True)],
                    ["language", "size", "piece", "n"],
                )

    pieces = (
        known.select(F.col(language).cast("string").alias("language"), utf8(text).alias("text"))
        .mapInArrow(count, "language string, size int, piece string, n bigint")
        .groupBy("language", "size", "piece").agg(F.sum("n").alias("n"))
    )
    pieces = materialize(pieces)
    totals = {(r["language"], r["size"]): r["n"] for r in pieces.groupBy("language", "size").agg(F.sum("n").alias("n")).collect()}
    kept = pieces.filter(F.col("n") >= settings.least).orderBy("size", "piece").toArrow()
    kept = list(zip(*(kept[x].to_pylist() for x in ("language", "size", "piece", "n")), strict=True))
    languages = sorted({of for of, _ in totals})
    column = {x: i for i, x in enumerate(languages)}
    words: dict[str, int] = {}
    grams: dict[str, int] = {}
    for _, size, piece, _ in kept:
        (grams if size else words).setdefault(piece, len(words) + len(grams))
    counts = np.full((len(words) + len(grams), len(languages)), 0.5)
    scale = np.ones_like(counts)
    for of, size, piece, n in kept:
        counts[(grams if size else words)[piece], column[of]] += n
    for pieces_, sized in ((words, lambda _: 0), (grams, len)):
        for piece, row in pieces_.items():
            scale[row] = [totals.get((x, sized(piece)), 0) + 1 for x in languages]
    share = np.array([totals.get((x, 1), 0) + 1 for x in languages], float)
    # N-grams met only once stand for those that a new text has and the model lacks.
    usual = np.zeros(len(languages))
    for of, size, _, n in kept:
        if size == settings.longest and n > 1:
            usual[column[of]] += n / totals[of, size]
    return Model(languages, np.log(share / share.sum()) if languages else share, words, grams, np.log(counts / scale), settings.longest, usual)


class Scorer:
    """Scores texts with a model, remembering the words met so far."""

    def __init__(self, model: Model, remembered: int = 300_000):
        self.model, self.remembered = model, remembered
        self.forget()

    def forget(self) -> None:
        known = len(self.model.words)
        self.rows, self.used = dict(self.model.words), known
        self.logs = np.vstack([self.model.logs[:known], np.zeros((1024, len(self.model.languages)))])
        self.known = np.ones(len(self.logs))

    def row(self, word: str) -> int:
        """The row of a word's scores; an unseen word gets the mean of its longest known n-grams."""
        if (at := self.rows.get(word)) is not None:
            return at
        if self.used == len(self.logs):
            self.logs = np.vstack([self.logs, np.zeros_like(self.logs)])
            self.known = np.concatenate([self.known, np.ones_like(self.known)])
        self.rows[word] = at = self.used
        self.used += 1
        self.logs[at] = 0
        self.known[at] = 0
        longest = min(self.model.longest, len(word) + 2)
        for size in range(longest, 0, -1):
            if known := [x for gram in grams_of(word, size) if (x := self.model.grams.get(gram)) is not None]:
                if size == longest:
                    self.known[at] = len(known) / len(grams_of(word, size))
                self.logs[at] = self.model.logs[known].mean(axis=0)
                break
        return at

    def __call__(self, text: str) -> tuple[str, float, float]:
        words = words_of(text)
        if not self.model.languages or not any(c.isalpha() for c in text):
            return UNDETERMINED, 0.0, 0.0
        if len(self.rows) > len(self.model.words) + self.remembered:
            self.forget()
        at = np.fromiter(map(self.row, words), np.int64, len(words))
        sums = self.model.prior + self.logs[at].sum(axis=0)
        best = int(sums.argmax())
        fit = self.known[at].mean() / max(self.model.usual[best], 1e-9) if len(at) else 0.0
        return self.model.languages[best], float(1 / np.exp(sums - sums[best]).sum()), float(min(fit, 1.0))


def language(spark: SparkSession, model: Model, text: str | Column = "text") -> Column:
    """The language of a text, its probability among the learned ones, and how well it fits, as a struct (lang, score, fit).

    ``fit`` compares how much of the text's words the model knows, whole or by
    their longest n-grams, with what is usual in that language: near 0 for
    another script, low for a language that was not learned, 1 at most.
    ``und`` with score and fit 0 for texts that are null or hold no letter.
    """
    shared = spark.sparkContext.broadcast(tuple(vars(model).values()))

    @F.arrow_udf("struct<lang:string,score:double,fit:double>")
    def identify(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(Model(*shared.value))
        for batch in texts:
            found = [scorer(x.as_py().decode("utf-8", "replace")) for x in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.float64()))], ["lang", "score", "fit"]
            )

    return identify(utf8(text))

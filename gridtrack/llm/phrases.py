"""Compression-like document fingerprints: the phrases of a Lempel-Ziv parse, reduced to minimum hashes."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)


def parse(text: str, phrases: set[str], pending: str = "") -> tuple[list[int], str]:
    """Cut ``text`` into the shortest phrases not yet in ``phrases`` and add them.

    Returns where each phrase ends and what is left over. ``pending`` is what was
    left over from the text before.
    """
    ends, phrase = [], pending
    for end, character in enumerate(text, 1):
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            ends.append(end)
            phrase = ""
    return ends, phrase


def powers(factor: int, n: int) -> np.ndarray:
    """``factor`` to the power of 0 to ``n``, modulo 2**64."""
    steps = np.full(n + 1, factor, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Hasher:
    """Hashes of all pieces of a text from running sums; equal pieces have equal hashes wherever they stand."""

    def __init__(self):
        self.up, self.down = powers(BASE, 1 << 12), powers(INVERSE, 1 << 12)

    def __call__(self, text: str, ends: np.ndarray) -> np.ndarray:
        """The hashes of the pieces between one end and the next."""
        if len(text) >= len(self.up):
            self.up, self.down = powers(BASE, 2 * len(text)), powers(INVERSE, 2 * len(text))
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * self.up[: len(codes)], dtype=np.uint64)])
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        mixed = (sums[ends] - sums[starts]) * self.down[starts]
        for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        return mixed ^ (mixed >> np.uint64(33))


def signature(hashes: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` smallest different hashes, as 32-bit numbers in order."""
    return np.unique((hashes >> np.uint64(32)).astype(np.uint32))[:size]


def likeness(a: np.ndarray, b: np.ndarray, size: int) -> float:
    """The share of phrases two texts have in common (0 to 1), estimated from their signatures.

    Exact for texts of up to ``size`` phrases; two empty texts are alike.
    """
    both = np.union1d(a, b)[:size]
    return float(np.isin(both, np.intersect1d(a, b, assume_unique=True), assume_unique=True).mean()) if len(both) else 1.0


def printable(marks: np.ndarray) -> str:
    return base64.b64encode(marks.astype(">u4").tobytes()).decode().rstrip("=")


def compare_neighbours(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 128) -> DataFrame:
    """Fingerprint each text, its edited form and the next document's text, and compare them.

    The edited form keeps the first half of a text and replaces the last
    ``n_chars // 2`` characters by the first as many of the next document's, in
    order of ``key`` (then of text); the last document is followed by the first.
    Columns: key, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next. Null texts count as empty; a null key comes first.
    Every row, repeated ones too, gets a row.

    Each text is shuffled once, into consecutive ranges of keys, and read in
    order. The first row of a range is also sent to the range before it, so no
    task needs another's rows.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(key).alias("key"), F.coalesce(F.col(key).cast("bigint"), F.lit(-(1 << 63))).alias("turn"), F.coalesce(text, F.lit("")).alias("text")
    )
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("turn", [i / ranges for i in range(1, ranges)], 20 * ranges)).first()[0]
    cuts = np.unique(np.array(cuts or [], np.int64))

    @F.arrow_udf("int")
    def range_of(turns: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, turns.to_numpy(zero_copy_only=False), side="right"), pa.int32())

    ranged = rows.withColumn("range", range_of("turn"))
    firsts = sorted(ranged.groupBy("range").agg(F.min("turn")).collect())  # one per range
    before = spark.createDataFrame([(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)], "turn bigint, before int")
    dealt = (
        ranged.join(F.broadcast(before), "turn", "left")
        .withColumn("to", F.explode(F.array_compact(F.array(
            F.struct("range", F.lit(False).alias("ahead")), F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("range"), F.lit(True).alias("ahead")))
        ))))
        .select("key", "turn", "text", "to.range", "to.ahead")
        .repartition(ranges // 4, "range").sortWithinPartitions("range", "ahead", "turn", "text")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()

        def mark(doc: dict) -> dict:
            half, phrases = len(doc["text"]) - len(doc["text"]) // 2, set()
            ends, pending = parse(doc["text"][:half], phrases)
            doc |= {"half": half, "ends": ends, "pending": pending, "phrases": phrases.copy()}
            rest, _ = parse(doc["text"][half:], phrases, pending)
            doc["marks"] = signature(hasher(doc["text"], np.array([*ends, *(half + x for x in rest)], np.int64)), size)
            return doc

        def compared(doc: dict, following: dict) -> tuple:
            added = following["text"][: len(doc["text"]) // 2]
            edited = doc["text"][: doc["half"]] + added
            rest, _ = parse(added, doc["phrases"], doc["pending"])
            marks = signature(hasher(edited, np.array([*doc["ends"], *(doc["half"] + x for x in rest)], np.int64)), size)
            return (
                doc["key"], len(doc["text"]), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), printable(doc["marks"]),
                printable(marks), likeness(doc["marks"], marks, size), likeness(doc["marks"], following["marks"], size),
            )

        def pairs():
            last = None
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {name: batch[name][i].as_py() for name in ("key", "text", "range", "ahead")}
                    if row["ahead"] and (last is None or last["ahead"]):
                        continue  # a key that stands twice: only its first row follows
                    row = mark(row)
                    if last is not None and not last["ahead"]:
                        yield compared(last, row)
                    last = row

        out = []
        for row in pairs():
            out.append(row)
            if len(out) == 1000:
                yield batch_of(out)
                out = []
        yield batch_of(out)

    kind = docs.schema[key].dataType.simpleString()
    names = ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.from_numpy_dtype(np.dtype({"int": "i4"}.get(kind, "i8"))), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def batch_of(out: list[tuple]) -> pa.RecordBatch:
        columns = zip(*out, strict=True) if out else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(list(x), t) for x, t in zip(columns, types, strict=True)], names)

    schema = f"key {kind}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return dealt.mapInArrow(compare, schema).withColumnRenamed("key", key)

"""Passages of benchmarks in training documents, found by winnowed fingerprints.

Of every ``SPAN - GRAM + 1`` neighbouring word 5-grams the one with the least
hash is kept. Two texts that share ``SPAN`` words share all 5-grams in them, so
both keep the same one there: no shared span of that length is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtrack.llm.common import utf8
from gridtrack.llm.licenses import FOLD
from gridtrack.llm.urlfilter import bits_of, bloom_filter
from gridtrack.sources.store import materialize

SPAN = 10  # words of a benchmark passage that must not occur
GRAM = 5

FACTOR, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xFF51AFD7ED558CCD)


class WordCodes:
    """A 64-bit code for each word: from its length and its first and last eight bytes.

    Equal words have equal codes. Long words that differ only inside may share
    one, which costs a needless candidate at most.
    """

    def of(self, words: list[bytes]) -> np.ndarray:
        return self.within(b" ".join(words))[2]

    def within(self, line: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the words of a folded text start and end, and their codes."""
        padded = b" " * 8 + line + b" " * 8
        letter = np.frombuffer(padded, np.uint8) != 32
        edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))  # the eight bytes from each place on
        sizes = (ends - starts).astype(np.uint64)
        others = np.uint64(64) - np.uint64(8) * np.minimum(sizes, np.uint64(8))  # bits that belong to a short word's neighbours
        codes = ((eight[starts] << others) + sizes) * FACTOR ^ (eight[ends - 8] >> others)
        return starts - 8, ends - 8, codes


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` word codes."""
    n = len(codes) - size + 1
    if n < 1:
        return codes[:0]
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = (total + codes[i : i + n]) * FACTOR
        total ^= total >> np.uint64(32)
    return total * MIX


def winnowed(grams: np.ndarray, window: int) -> np.ndarray:
    """The places of the grams that are least in some window of ``window`` neighbours."""
    n = len(grams) - window + 1
    if n < 1:
        return np.empty(0, np.int64)
    least = np.minimum.reduce([grams[i : i + n] for i in range(window)])
    # A gram is least in some window if the largest minimum of its windows is the gram itself.
    padded = np.pad(least, window - 1)
    return np.nonzero(np.maximum.reduce([padded[i : i + len(grams)] for i in range(window)]) == grams)[0]


def joined(words: list[bytes]) -> str:
    return b" ".join(words).decode("utf-8", "replace")


def item_parts(text: bytes, codes: WordCodes) -> tuple[list[int], list[str], int]:
    """An item's fingerprints, its different windows and their length in words: ``SPAN``, or all words if there are fewer."""
    words = text.translate(FOLD).split()
    size = min(SPAN, len(words))
    if not size:
        return [], [], 0
    if size < SPAN:
        prints = gram_hashes(codes.of(words), size)
    else:
        grams = gram_hashes(codes.of(words), GRAM)
        prints = grams[winnowed(grams, SPAN - GRAM + 1)]
    windows = {joined(words[i : i + size]) for i in range(len(words) - size + 1)}
    return np.unique(prints).view(np.int64).tolist(), sorted(windows), size


def candidate_windows(texts: list[bytes], codes: WordCodes, short: list[int], listed) -> tuple[list[int], list[dict[str, list[int]]]]:
    """Each text's number of words, and its windows around fingerprints that ``listed`` knows, with the places where they start.

    ``short`` are the lengths of items below ``SPAN`` words; such items are looked up in full at every place.
    The texts are searched as one line, which keeps every fingerprint that each has alone; windows across two texts are dropped.
    """
    line = b" ".join(texts).translate(FOLD)
    starts, ends, numbers = codes.within(line)
    sizes = np.array([len(x) + 1 for x in texts])
    first = np.searchsorted(starts, np.cumsum(sizes) - sizes)
    after = np.append(first[1:], len(starts))
    grams = gram_hashes(numbers, GRAM)
    kept = winnowed(grams, SPAN - GRAM + 1)
    kept = kept[listed(grams[kept])]
    places = [(SPAN, np.unique(kept[:, None] - np.arange(SPAN - GRAM + 1)))]
    places += [(size, np.nonzero(listed(gram_hashes(numbers, size)))[0]) for size in short]
    found = [{} for _ in texts]
    for size, at in places:
        at = at[at >= 0]
        text = np.searchsorted(first, at, "right") - 1
        whole = at + size <= after[text]
        at, text = at[whole], text[whole]
        for i, place, a, b in zip(text.tolist(), (at - first[text]).tolist(), starts[at].tolist(), ends[at + size - 1].tolist()):
            found[i].setdefault(joined(line[a:b].split()), []).append(place)
    return (after - first).tolist(), found


def pieces(texts: pa.Array, size: int = 1 << 17) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about ``size`` bytes, or one text if it is longer."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(texts)]
    return (texts[a:b].to_pylist() for a, b in zip(cuts, cuts[1:]) if a < b)


def merged_spans(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of word ranges as ranges that do not touch: their first words and the words after their last."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate((starts + sizes)[order])
    new = np.append(True, starts[1:] > ends[:-1])
    return starts[new], ends[np.append(new[1:], True)]


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", blocks: int = 1 << 18) -> DataFrame:
    """Which benchmark items occur in each document, and where: rows (key, n_words, spans, items), one per document.

    Words are runs of letters and digits (any sign outside ASCII counts as a
    letter), A-Z lower-cased. An item occurs where ``SPAN`` of its consecutive
    words do, or all of them if it has fewer. ``spans`` are the ranges of words
    (first, after) that such places cover, and ``items`` the sorted ids. Null and
    empty texts have no words; repeated rows each get a row; an item without an
    id is found but not named.

    Documents are read once. Their fingerprints pass a filter of the benchmark's,
    whose size ``blocks`` fixes; what passes is extended to whole windows of
    words, and a join on their text settles which are real. Documents with the
    same windows look their items up once, so a phrase that many items and many
    documents have costs no row for every pair.
    """

    @F.arrow_udf("struct<prints:array<bigint>,windows:array<string>,size:int>")
    def parts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codes = WordCodes()
        for batch in texts:
            prints, windows, sizes = zip(*(item_parts(x.as_py(), codes) for x in batch)) if len(batch) else ([], [], [])
            columns = [pa.array(prints, pa.list_(pa.int64())), pa.array(windows, pa.list_(pa.string())), pa.array(sizes, pa.int32())]
            yield pa.StructArray.from_arrays(columns, ["prints", "windows", "size"])

    items = materialize(benchmark.select(F.col(item).cast("string").alias("item"), parts(utf8(text)).alias("x")).select("item", "x.*"))
    short = sorted(r[0] for r in items.filter(F.col("size").between(1, SPAN - 1)).select("size").distinct().collect())
    shared = docs.sparkSession.sparkContext.broadcast(bloom_filter(items.select(F.explode("prints").alias("hash")), blocks))

    def listed(hashes: np.ndarray) -> np.ndarray:
        block, bits = bits_of(hashes, blocks)
        return ((shared.value[block] & bits) == bits).all(axis=1)

    @F.arrow_udf("struct<n_words:bigint,found:array<struct<window:string,starts:array<int>>>>")
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codes, kind = WordCodes(), pa.list_(pa.struct([("window", pa.string()), ("starts", pa.list_(pa.int32()))]))
        for batch in texts:
            rows = [row for piece in pieces(batch) for row in zip(*candidate_windows(piece, codes, short, listed))]
            found = [[{"window": w, "starts": s} for w, s in x.items()] for _, x in rows]
            yield pa.StructArray.from_arrays([pa.array([n for n, _ in rows], pa.int64()), pa.array(found, kind)], ["n_words", "found"])

    @F.arrow_udf("array<struct<first:int,after:int>>")
    def spans(places: pa.Array) -> pa.Array:
        out = []
        for row in places:
            starts, sizes = (row.values.field(x) for x in ("starts", "size"))
            sizes = np.repeat(sizes.to_numpy(), starts.value_lengths().to_numpy())
            first, after = merged_spans(starts.flatten().to_numpy(), sizes)
            out.append([{"first": a, "after": b} for a, b in zip(first.tolist(), after.tolist())])
        return pa.array(out, pa.list_(pa.struct([("first", pa.int32()), ("after", pa.int32())])))

    scanned = materialize(docs.select(F.col(key).alias("id"), scan(utf8(text)).alias("x")).select("id", "x.*")).withColumn("row", F.monotonically_increasing_id())
    windows = materialize(items.select("item", "size", F.explode("windows").alias("window")))
    hits = scanned.select("row", F.explode("found").alias("x")).select("row", "x.*").join(windows.select("window", "size").distinct(), "window")
    hits = materialize(hits)
    seen = F.sha2(F.array_join(F.array_sort(F.collect_list("window")), "\n").cast("binary"), 256)
    per_row = materialize(hits.groupBy("row").agg(seen.alias("seen"), F.collect_list(F.struct("starts", "size")).alias("places")).select("row", "seen", spans("places").alias("spans")))
    first = per_row.groupBy("seen").agg(F.min("row").alias("row"))
    named = hits.join(first, "row").select("seen", "window").join(windows, "window").groupBy("seen").agg(F.array_sort(F.collect_set("item")).alias("items"))
    found = per_row.join(named, "seen").drop("seen")
    return scanned.drop("found").join(found, "row", "left").select(
        F.col("id").alias(key), "n_words",
        F.coalesce("spans", F.array().cast("array<struct<first:int,after:int>>")).alias("spans"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )

"""Packing documents into batches: length buckets that pad least, then batches of a fixed token budget."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 31


def best_bounds(longest: Sequence[int], rows: Sequence[int], buckets: int) -> list[int]:
    """The upper bounds of at most ``buckets`` length buckets that need the least padding.

    The histogram's bins come in order of length: each bin's longest document
    and number of documents. Dynamic programming: the best way to
    cover the first bins with k buckets extends the best with k - 1.
    """
    top, n = np.array(longest, np.float64), np.concatenate([[0], np.cumsum(rows, dtype=np.float64)])
    size = len(top)
    if not size:
        return []
    # Padding of one bucket over bins i to j - 1, less the sum of all lengths, which no choice changes.
    cost = np.where(np.arange(size)[:, None] < np.arange(1, size + 1), (n[None, 1:] - n[:-1, None]) * top, np.inf)
    best, cuts = cost[0], []
    for _ in range(min(buckets, size) - 1):
        extended = np.concatenate([[np.inf], best[:-1]])[:, None] + cost
        cuts.append(extended.argmin(axis=0))
        best = extended.min(axis=0)
    bounds, end = [], size
    for cut in reversed(cuts):
        bounds.append(int(longest[end - 1]))
        end = int(cut[end - 1])
    return sorted([*bounds, int(longest[end - 1])])


def pack(docs: DataFrame, length: Column, key: str = "doc_id", buckets: int = 16, budget: int = 1 << 16, section_tokens: int = 1 << 24) -> DataFrame:
    """``docs`` with the batch each belongs to.

    Adds pack_length, pack_bound (each document of the bucket is padded to it)
    and pack_batch, a number within the bucket. A batch holds as many documents
    as fit ``budget`` tokens when padded, or one longer document alone; only the
    last batch of a bucket may hold fewer. Every row gets a batch; null lengths count as 0.

    The histogram has exact lengths up to 127 and 64 bins per doubling above, so
    it stays small enough for the driver however long documents are. Within a
    bucket documents are in random order, numbered in sections by a hash of
    their key, so a bucket that holds most documents is spread over many tasks.
    A section has about ``section_tokens`` padded tokens, where a document
    counts for 256 at least.
    """
    docs = docs.withColumn("pack_length", F.coalesce(length, F.lit(0)).cast("bigint"))
    unit = F.expr("shiftleft(1L, greatest(length(bin(pack_length)) - 7, 0))")
    histogram = (
        docs.groupBy(unit.alias("unit"), F.ceil(F.col("pack_length") / unit).alias("bin"))
        .agg(F.max("pack_length").alias("longest"), F.count("*").alias("rows"))
        .orderBy("longest").collect()
    )
    bounds = best_bounds([r["longest"] for r in histogram], [r["rows"] for r in histogram], buckets)
    if not bounds:
        return docs.withColumns({"pack_bound": F.col("pack_length"), "pack_batch": F.col("pack_length")})
    parts, low = [], -1
    for bound in bounds:
        parts.append(-(-sum(r["rows"] for r in histogram if low < r["longest"] <= bound) * max(bound, 256) // section_tokens))
        low = bound
    place = F.lit(len(bounds))
    for i in range(len(bounds) - 1, 0, -1):
        place = F.when(F.col("pack_length") <= bounds[i - 1], i).otherwise(place)

    def of(values: Sequence[int]) -> Column:
        """The value that belongs to the document's bucket."""
        return F.element_at(F.array(*[F.lit(int(v)).cast("bigint") for v in values]), F.col("pack_bucket"))

    turn = F.xxhash64(F.lit(SEED), F.col(key))
    # Never null, so the join below needs no filter that would count the words of each text again per bucket.
    docs = docs.withColumn("pack_bucket", place).withColumn("pack_section", F.coalesce(F.pmod(turn, of(parts)), F.lit(0)))
    section = ["pack_bucket", "pack_section"]
    counts = docs.groupBy(*section).agg(F.count("*").alias("pack_before"))
    before = F.sum("pack_before").over(Window.partitionBy("pack_bucket").orderBy("pack_section")) - F.col("pack_before")
    number = F.row_number().over(Window.partitionBy(*section).orderBy(turn, key)) - 1
    return (
        docs.withColumn("pack_number", number).join(counts.withColumn("pack_before", before), section)
        .withColumn("pack_bound", of(bounds))
        .withColumn("pack_batch", F.floor((F.col("pack_before") + F.col("pack_number")) / of([max(1, budget // max(b, 1)) for b in bounds])))
        .drop("pack_bucket", "pack_section", "pack_number", "pack_before")
    )

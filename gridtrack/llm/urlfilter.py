"""Allow and block rules for URLs: a blocked Bloom filter ahead of an exact join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_WORDS = 4  # 64-bit words per block; a listed URL sets one bit in each


def url_host(url: str | Column) -> Column:
    """What follows ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty if there is none."""
    found = F.regexp_extract(F.coalesce(url if isinstance(url, Column) else F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url if isinstance(url, Column) else F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def bits_of(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Each hash's block, and its bit in each of the block's words."""
    h = hashes.view(np.uint64)
    shifts = np.uint64(6) * np.arange(BLOCK_WORDS, dtype=np.uint64)
    return (h >> np.uint64(32)) % np.uint64(blocks), np.uint64(1) << ((h[:, None] >> shifts) & np.uint64(63))


def bloom_filter(hashes: DataFrame, blocks: int) -> np.ndarray:
    """The filter of a column ``hash``, blocks by words; built by the tasks, merged by block.

    Its size is fixed by ``blocks`` however many URLs are listed: with more,
    only the share of needless candidates grows.
    """

    @F.arrow_udf("struct<block:int,words:array<bigint>>")
    def marks(values: pa.Array) -> pa.Array:
        block, bits = bits_of(values.to_numpy(zero_copy_only=False), blocks)
        ends = pa.array(np.arange(len(block) + 1) * BLOCK_WORDS, pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(block.astype(np.int32)), pa.ListArray.from_arrays(ends, pa.array(bits.reshape(-1).view(np.int64)))], ["block", "words"]
        )

    merged = hashes.select(marks("hash").alias("m")).groupBy("m.block").agg(*[F.bit_or(F.col("m.words")[i]) for i in range(BLOCK_WORDS)])
    out = np.zeros((blocks, BLOCK_WORDS), np.uint64)
    for block, *words in merged.collect():
        out[block] = np.array(words, np.int64).view(np.uint64)
    return out


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", blocks: int = 1 << 15, otherwise: str = "allow") -> DataFrame:
    """Every page with host, path, rule and verdict.

    ``rules`` has columns host, path and verdict. A rule fits its host and all
    subdomains if the URL's path starts with the rule's; of several the longest
    wins, then the one with the longer host, then ``block``. ``rule`` is the
    host and path of the rule that decided, null where none fits; the verdict is
    then ``otherwise``. URLs that are null or lack ``://`` have an empty host and
    path, which no rule with a host fits. Columns of ``pages`` are kept, except
    those four names.

    A rule is looked up by its canonical URL: for every different host and path
    all host suffixes with all path beginnings as long as some rule's. The
    filter drops nearly all that are not listed; an exact join settles the rest.
    """
    rules = rules.select(F.lower("host").alias("listed_host"), F.col("path").alias("listed_path"), "verdict").filter("listed_host is not null and listed_path is not null")
    rules = rules.groupBy("listed_host", "listed_path").agg(F.max("verdict").alias("verdict"))
    listed = bloom_filter(rules.select(F.xxhash64("listed_host", "listed_path").alias("hash")), blocks)
    lengths = sorted(r[0] for r in rules.select(F.length("listed_path")).distinct().collect())  # as many as URL lengths at most
    shared = pages.sparkSession.sparkContext.broadcast(listed)

    @F.arrow_udf("boolean")
    def maybe_listed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for hashes in batches:
            block, bits = bits_of(hashes.to_numpy(zero_copy_only=False), blocks)
            yield pa.array(((shared.value[block] & bits) == bits).all(axis=1))

    parted = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(url), "path": url_path(url)})
    labels = F.split("host", r"\.", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    beginnings = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]), lambda x: x.isNotNull()) if lengths else F.array().cast("array<string>")
    looked_up = (
        parted.select("host", "path").distinct()
        .select("host", "path", F.explode(suffixes).alias("listed_host"), beginnings.alias("beginnings"))
        .select("host", "path", "listed_host", F.explode("beginnings").alias("listed_path"))
        .filter(maybe_listed(F.xxhash64("listed_host", "listed_path")))
    )
    decided = (
        looked_up.join(rules, ["listed_host", "listed_path"])
        .groupBy("host", "path").agg(F.max(F.struct(
            (F.length("listed_host") + F.length("listed_path")).alias("size"), F.length("listed_host").alias("host_size"), "verdict",
            F.concat("listed_host", "listed_path").alias("rule"),
        )).alias("best"))
        .select("host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))
    )
    return parted.join(decided, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))

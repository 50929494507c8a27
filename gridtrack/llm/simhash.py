"""Near-duplicate documents by SimHash: fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtrack.llm.common import merge_linked, utf8
from gridtrack.llm.components import components
from gridtrack.sources.store import materialize

BITS = 64


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of one text.

    A-Z is lower-cased and the text cut at ASCII white space; each run of
    ``shingle_words`` words, repeats included, is hashed (XXH64, seed 42). A bit
    is set if more than half of the hashes have it. A shorter text is one
    shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    digests = b"".join([xxhash.xxh64_digest(b" ".join(shingle), 42) for shingle in shingles])
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits)).view(">i8")[0])


def fingerprint(text: str | Column, shingle_words: int = 4) -> Column:
    """The SimHash of a text column as a BIGINT holding the 64 bits."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(x.as_py(), shingle_words) for x in texts], pa.int64())

    return simhash(utf8(text))


def near_groups(prints: np.ndarray, radius: int, tile: int = 256) -> np.ndarray:
    """Per fingerprint, the index of one that stands for all it reaches within ``radius`` bits per step.

    The fingerprints are sorted by their number of set bits and compared tile by
    tile, all of one against all of the other. Two fingerprints differ in at
    least as many bits as their numbers of set bits do, so tiles further apart
    than the radius are skipped; so are tiles that are already one group.
    """
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    bits, n = prints[order], len(prints)
    ones = np.bitwise_count(bits).astype(np.int64)
    root = np.arange(n)
    for i in range(0, n, tile):
        most = ones[min(i + tile, n) - 1]
        for j in range(i, n, tile):
            if ones[j] - most > radius:
                break
            a, b = root[i : i + tile], root[j : j + tile]
            if (a == a[0]).all() and (b == a[0]).all():
                continue
            near = np.bitwise_count(bits[i : i + tile, None] ^ bits[None, j : j + tile]) <= radius
            left, right = np.nonzero(near)
            root = merge_linked(root, left + i, right + j)
    out = np.empty(n, np.int64)
    out[order] = order[root]
    return out


def _links(radius: int) -> Column:
    """Links that connect each near group of a list of (node, bits), one fewer than its members."""

    @F.arrow_udf("array<struct<left:bigint,right:bigint>>")
    def links(groups: pa.Array) -> pa.Array:
        left, right, ends = [], [], [0]
        for i in range(len(groups)):
            members = groups[i].values
            nodes = members.field("node").to_numpy(zero_copy_only=False)
            to = near_groups(members.field("bits").to_numpy(zero_copy_only=False).view(np.uint64), radius)
            moved = np.nonzero(to != np.arange(len(to)))[0]
            left.append(nodes[moved])
            right.append(nodes[to[moved]])
            ends.append(ends[-1] + len(moved))
        pairs = pa.StructArray.from_arrays(
            [pa.array(np.concatenate(x) if x else np.empty(0, np.int64), pa.int64()) for x in (left, right)], ["left", "right"]
        )
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)

    return links


def parts_for(prints: int, radius: int, tile_rows: int = 4096) -> int:
    """The fewest parts with which groups of ``prints`` random fingerprints stay within a tile."""
    parts = radius + 1
    while parts < BITS and prints > tile_rows * 2 ** (BITS * (parts - radius) // parts):
        parts += 1
    return parts


def near_links(prints: DataFrame, radius: int = 4, parts: int | None = None, tile_rows: int = 4096) -> DataFrame:
    """Links (left, right) that connect all ``prints`` (node, bits) within ``radius`` bits of each other.

    The 64 bits are cut into ``parts`` parts. Two fingerprints within the radius
    agree in at least ``parts - radius`` whole parts, so only fingerprints that
    share those are compared; none is missed. With more parts the groups
    compared get smaller and their number larger; by default it follows from the
    number of fingerprints, and the links connect the same ones with any. A group
    of more than ``tile_rows`` is cut into tiles, and each pair of tiles is a task's work of its own.
    """
    parts = parts or parts_for(prints.count(), radius, tile_rows)
    if parts <= radius:
        raise ValueError("parts must exceed radius")
    edges = [BITS * i // parts for i in range(parts + 1)]
    masks = []
    for kept in combinations(range(parts), parts - radius):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in kept)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    keyed = prints.select(
        "node", "bits",
        F.explode(F.array(*[F.struct(F.lit(i).alias("part"), F.col("bits").bitwiseAND(F.lit(m).cast("bigint")).alias("shared")) for i, m in enumerate(masks)])).alias("key"),
    ).select("node", "bits", "key.*")
    sizes = keyed.groupBy("part", "shared").count().filter("count > 1")
    mine, other = F.pmod(F.xxhash64("bits"), F.col("tiles")), F.col("other")
    dealt = (
        keyed.join(sizes, ["part", "shared"])
        .withColumn("tiles", F.ceil(F.col("count") / tile_rows))
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)))
        .filter((F.col("tiles") == 1) | (other != F.col("mine")))
        .groupBy("part", "shared", F.least("mine", "other").alias("one"), F.greatest("mine", "other").alias("two"))
        .agg(F.collect_list(F.struct("node", "bits")).alias("members"))
    )
    return dealt.select(F.explode(_links(radius)("members")).alias("link")).select("link.*")


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, radius: int = 4, parts: int | None = None) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates: rows (key, bits, component_id).

    ``component_id`` is the smallest key reachable over documents whose
    fingerprints differ in at most ``radius`` bits, the document itself
    included. Equal fingerprints are compared once, however many documents have
    them. Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows each get a row; a row without a key keeps a null component.
    """
    marked = materialize(docs.select(F.col(key).alias("node"), fingerprint(text, shingle_words).alias("bits")))
    first = marked.groupBy("bits").agg(F.min("node").alias("node"))
    found = components(near_links(first.filter("node is not null"), radius, parts))
    groups = first.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(groups, "bits").select(
        F.col("node").alias(key), "bits", F.when(F.col("node").isNotNull(), F.col("component_id")).alias("component_id")
    )

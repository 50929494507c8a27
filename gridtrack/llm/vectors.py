"""Near-duplicate embeddings: binary codes with correction factors decide which pairs to compute exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtrack.llm.common import merge_linked
from gridtrack.llm.components import components
from gridtrack.sources.store import materialize


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random rotation of vectors of ``size`` numbers, the same for the same seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


class Codes:
    """Unit vectors with the signs of their rotated components, packed to bits, and a correction factor each.

    The factor is the inner product of the vector and its code, both of length one.
    """

    def __init__(self, vectors: np.ndarray):
        self.exact = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.turned = (self.exact @ rotation(vectors.shape[1])).astype(np.float32)
        self.bits = np.packbits(self.turned > 0, axis=1)
        self.factor = np.abs(self.turned).sum(axis=1) / np.sqrt(vectors.shape[1])

    def signs(self, rows: slice) -> np.ndarray:
        """The codes as unit vectors."""
        size = self.exact.shape[1]
        return (np.unpackbits(self.bits[rows], axis=1, count=size).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(size))


def near_pairs(a: Codes, b: Codes, least: float, rows: slice, confidence: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ``a[rows]`` and ``b`` with a cosine of at least ``least``.

    The inner product of a code and a vector, divided by the code's factor,
    estimates that of both vectors without bias. Its error is within the bound
    below but for a chance that falls with the square of ``confidence`` in the
    exponent. Pairs whose upper bound reaches ``least`` are computed in double precision.
    """
    factor = a.factor[rows, None]
    estimate = a.signs(rows) @ b.turned.T / factor
    bound = confidence * np.sqrt((1 - np.minimum(factor, 1) ** 2) / factor**2 / max(a.exact.shape[1] - 1, 1)) + 1e-5
    left, right = np.nonzero(estimate + bound >= least)
    left, step = left + rows.start, max(1, (1 << 22) // a.exact.shape[1])
    near = [np.einsum("ij,ij->i", a.exact[left[i : i + step]], b.exact[right[i : i + step]]) >= least for i in range(0, len(left), step)]
    near = np.concatenate(near) if near else np.empty(0, bool)
    return left[near], right[near]


def compare(vectors: np.ndarray, weights: np.ndarray, side: np.ndarray, least: float, confidence: float = 6.0, tile: int = 128) -> tuple[np.ndarray, np.ndarray]:
    """Per vector the rows linked to it and the index of one that stands for its group.

    ``weights`` says how many rows each vector stands for. Vectors of side 0 are
    compared with each other, those of side 1 with those of side 2 only.
    """
    n = len(vectors)
    one, two = np.nonzero(side < 2)[0], np.nonzero(side == 2)[0]
    links, root = np.zeros(n, np.int64), np.arange(n)
    if (side == 0).all():
        two = one
    if not len(one) or not len(two):
        return links, root
    a = Codes(vectors[one])
    b = a if one is two else Codes(vectors[two])
    for start in range(0, len(one), tile):
        left, right = near_pairs(a, b, least, slice(start, min(start + tile, len(one))), confidence)
        left, right = one[left], two[right]
        left, right = left[left != right], right[left != right]
        np.add.at(links, left, weights[right])
        if one is not two:
            np.add.at(links, right, weights[left])
        root = merge_linked(root, left, right)
    return links, root


def apart(vectors: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of the vectors, at length one, no two of which are within 60 degrees."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    kept = unit[:1]
    for row in unit[1:]:
        if len(kept) < most and (kept @ row).max() < 0.5:
            kept = np.vstack([kept, row])
    return kept


def cells_of(vectors: np.ndarray, centres: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's cell, that of its nearest centre, and whether each cell can hold vectors near to it.

    Everything in another cell lies beyond the plane halfway between the two
    centres. A vector further from that plane than the sine of the widest angle
    allowed has no cosine of ``least`` with anything there, so this loses no pair.
    """
    closeness = vectors @ centres.T / np.linalg.norm(vectors, axis=1, keepdims=True)
    cell = closeness.argmax(axis=1)
    between = np.linalg.norm(centres[:, None] - centres[None], axis=2)
    np.fill_diagonal(between, 1)
    distance = (closeness.max(axis=1, keepdims=True) - closeness) / between[cell]
    return cell, distance <= np.sqrt(1 - max(least, 0.0) ** 2) + 1e-6


def _cells(centres: dict[int, np.ndarray], least: float) -> Column:
    """The cell of each ``vector`` and the cells to compare it with; cell 0 alone for lengths without centres."""

    @F.arrow_udf("struct<cell:int,near:array<int>>")
    def cells(vectors: pa.Array) -> pa.Array:
        cell, near = np.zeros(len(vectors), np.int32), [[0]] * len(vectors)
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        for length in np.intersect1d(lengths, list(centres)):
            at = np.nonzero(lengths == length)[0]
            rows = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(len(at), -1).astype(np.float64)
            cell[at], reached = cells_of(rows, centres[length], least)
            for i, row in zip(at, reached):
                near[i] = np.nonzero(row)[0].tolist()
        return pa.StructArray.from_arrays([pa.array(cell, pa.int32()), pa.array(near, pa.list_(pa.int32()))], ["cell", "near"])

    return cells("vector") if centres else F.struct(F.lit(0).alias("cell"), F.array(F.lit(0)).alias("near"))


def _centres(distinct: DataFrame, most: int) -> dict[int, np.ndarray]:
    """Centres of cells by vector length, from at most four times ``most`` vectors chosen by a hash of their key."""
    if most < 2:
        return {}
    sample = [np.array(r["vector"], np.float64) for r in distinct.orderBy(F.xxhash64("node"), "node").select("vector").limit(4 * most).collect()]
    return {n: apart(np.array([v for v in sample if len(v) == n]), most) for n in {len(v) for v in sample}}


def _compared(least: float) -> Column:
    @F.arrow_udf("array<struct<node:bigint,links:bigint,root:bigint>>")
    def compared(groups: pa.Array) -> pa.Array:
        nodes, links, roots, ends = [], [], [], [0]
        for i in range(len(groups)):
            members = groups[i].values
            node = members.field("node").to_numpy(zero_copy_only=False)
            vectors = members.field("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(node), -1).astype(np.float64)
            n, root = compare(vectors, members.field("copies").to_numpy(zero_copy_only=False), members.field("side").to_numpy(zero_copy_only=False), least)
            nodes.append(node)
            links.append(n)
            roots.append(node[root])
            ends.append(ends[-1] + len(node))
        flat = [pa.array(np.concatenate(x) if x else np.empty(0, np.int64), pa.int64()) for x in (nodes, links, roots)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(flat, ["node", "links", "root"]))

    return compared


def near_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = 0.93, tile_rows: int = 2048, most_cells: int = 256) -> DataFrame:
    """Each vector's number of near vectors and its group: rows (key, n_links, component_id).

    Vectors are compared with all others of their label and length. A group is
    named after the smallest key in it. A vector that is null, empty or zero,
    holds a null or a number that is not finite, or has no label, links with
    nothing and is its own group. Equal vectors are compared once, however many
    rows have them. A label with many vectors is cut into tiles of about
    ``tile_rows``; each pair of tiles is work of its own, so a label that holds
    most rows is spread over all tasks. Tiles lie within cells around up to
    ``most_cells`` centres, and a vector is sent only to cells that can hold a
    near one, so clusters that lie apart are never compared.
    """
    given = rows.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    usable = F.col("label").isNotNull() & F.col("id").isNotNull() & F.coalesce((square > 0) & (square < float("inf")), F.lit(False))
    given = given.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = materialize(given.filter("vector is not null").groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")))
    group, each = ["label", "length"], F.size("vector").alias("length")
    largest = distinct.groupBy("label", each).count().agg(F.max("count")).first()[0] or 0
    cells = _cells(_centres(distinct, min(most_cells, -(-largest // tile_rows))), least)
    sized = materialize(distinct.select("*", each, cells.alias("x")).select(*distinct.columns, "length", "x.*"))
    tiles = sized.groupBy(*group, "cell").agg(F.ceil(F.count("*") / tile_rows).alias("n"))
    tiles = tiles.groupBy(*group).agg(F.map_from_entries(F.collect_list(F.struct("cell", "n"))).alias("tiles"))

    def tile(cell: Column, part: Column) -> Column:
        return F.shiftleft(cell.cast("bigint"), 40) + part

    def tiles_of(cell: Column) -> Column:
        parts = F.coalesce(F.col("tiles")[cell], F.lit(0))
        return F.when(parts > 0, F.transform(F.sequence(F.lit(0).cast("bigint"), parts - 1), lambda part: tile(cell, part))).otherwise(F.array().cast("array<bigint>"))

    pairs = (
        sized.join(tiles, group).withColumn("mine", tile(F.col("cell"), F.pmod(F.xxhash64("node"), F.col("tiles")[F.col("cell")])))
        .withColumn("other", F.explode(F.flatten(F.transform("near", tiles_of))))
        .groupBy(*group, F.least("mine", "other").alias("one"), F.greatest("mine", "other").alias("two"))
        .agg(F.collect_list(F.struct("node", "copies", "vector", F.when(F.col("mine") == F.col("other"), 0).when(F.col("mine") < F.col("other"), 1).otherwise(2).alias("side"))).alias("members"))
    )
    found = materialize(pairs.repartition("label", "length", "one", "two").select(F.explode(_compared(least)("members")).alias("x")).select("x.*"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.filter("node != root"), "node", "root")
    known = distinct.join(links, "node").join(groups, "node", "left").select("label", "vector", "copies", "links", F.coalesce("component", "node").alias("component"))
    return given.join(known, ["label", "vector"], "left").select(
        F.col("id").alias(key), F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )

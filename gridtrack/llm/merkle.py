"""Merkle manifest of a dataset: one root digest that any changed row changes.

Digests are lower-case hexadecimal SHA-256, and a parent is the digest of its
children's, joined. A parent keeps a copy of the hash state before each child,
so trying another value for one child hashes that value and what follows it,
never the children before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtrack.operators.timeseries import with_position
from gridtrack.sources.store import materialize

FANOUT = 16
DIGEST = 64  # bytes of a digest as text

#: Tree levels that one task builds at once, and the rows below such a part of the tree.
PART_LEVELS = 3
PART_ROWS = FANOUT**PART_LEVELS


def row_digest(*values: str | Column) -> Column:
    """The digest of a row: each value as its UTF-8 length, a colon and the value; ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


class Parent:
    """A node of the tree with the hash state before each of its children."""

    def __init__(self, children: bytes):
        self.children, self.states, state = children, [], sha256()
        for at in range(0, len(children), DIGEST):
            self.states.append(state.copy())
            state.update(children[at : at + DIGEST])
        self.digest = state.hexdigest().encode()

    def with_child(self, slot: int, child: bytes) -> bytes:
        """This node's digest if ``child`` stood at ``slot``."""
        state = self.states[slot].copy()
        state.update(child + self.children[(slot + 1) * DIGEST :])
        return state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        return self.children[: slot * DIGEST] + self.children[(slot + 1) * DIGEST :]


def levels_above(digests: Sequence[str], whole_tree: bool) -> list[list[Parent]]:
    """The levels of parents over consecutive nodes: up to one node for a whole tree, else ``PART_LEVELS``."""
    below, levels = "".join(digests).encode(), []
    while len(below) > DIGEST if whole_tree else len(levels) < PART_LEVELS:
        levels.append([Parent(below[i : i + FANOUT * DIGEST]) for i in range(0, len(below), FANOUT * DIGEST)])
        below = b"".join(p.digest for p in levels[-1])
    return levels


def _top(key: tuple, nodes: pa.Table) -> pa.Table:
    """The node that stands for one part of a tree."""
    tree, part, parts = (k.as_py() for k in key)
    digests = nodes.sort_by("place")["leaf"].to_pylist()
    levels = levels_above(digests, parts == 1)
    top = levels[-1][0].digest.decode() if levels else digests[0]
    return pa.table({"tree": [tree], "place": [part], "size": [parts], "digest": [top]})


def _fold(rows: pa.Table, above: pa.Table) -> pa.Table:
    """Each row's proof, and the root that its found digest leads to."""
    rows, top = rows.sort_by("place"), above.to_pylist()[0]
    leaves, found = rows["leaf"].to_pylist(), rows["found"].to_pylist()
    inner = levels_above(leaves, top["size"] == 1)
    outer = [(Parent("".join(step["children"]).encode()), step["slot"]) for step in top["path"]]
    proofs, roots = [], []
    for place, value in enumerate(found):
        value, proof = value.encode(), sha256()
        steps = [(level[place // FANOUT ** (i + 1)], place // FANOUT**i % FANOUT) for i, level in enumerate(inner)]
        for parent, slot in steps + outer:
            proof.update(parent.siblings(slot))
            value = parent.with_child(slot, value)
        proofs.append(proof.hexdigest())
        roots.append(value.decode())
    n = rows.num_rows
    return pa.table({
        "id": rows["id"], "leaf": rows["leaf"], "subroot": pa.array([top["subroot"]] * n, pa.string()), "root": pa.array([top["root"]] * n, pa.string()),
        "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(roots, pa.string()),
    })


def _grow(nodes: DataFrame) -> DataFrame:
    """Join the nodes (tree, place, size, digest) of each tree up to its root.

    ``size`` is the number of the tree's nodes. Adds ``top``, the root's digest,
    and ``path``: the children of each node on the way there, and the slot taken.
    """
    most = nodes.agg(F.max("size")).first()[0] or 0
    grown = nodes.withColumns({"top": F.col("digest"), "path": F.array().cast("array<struct<slot:int,children:array<string>>>")})
    level, step = nodes, 1
    while most > 1:
        run = F.floor(F.col("place") / FANOUT)
        level = materialize(
            level.filter("size > 1").groupBy("tree", run.alias("place"), F.ceil(F.col("size") / FANOUT).alias("size"))
            .agg(F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"].alias("children"))
            .withColumn("digest", F.sha2(F.array_join("children", "").cast("binary"), 256))
        )
        joined = level.select(F.col("tree").alias("t"), F.col("place").alias("p"), F.col("digest").alias("d"), "children")
        slot = (F.floor(F.col("place") / step) % FANOUT).cast("int")
        grown = grown.join(joined, (F.col("tree") == F.col("t")) & (F.floor(F.col("place") / (step * FANOUT)) == F.col("p")), "left").withColumns({
            "top": F.coalesce("d", "top"),
            "path": F.when(F.col("d").isNull(), F.col("path")).otherwise(F.concat("path", F.array(F.struct(slot.alias("slot"), "children")))),
        }).drop("t", "p", "d", "children")
        most, step = -(-most // FANOUT), step * FANOUT
    return grown


def manifest(rows: DataFrame, key: str = "doc_id", group: str = "source", leaf: str = "leaf", found: str | None = None) -> DataFrame:
    """The tree over ``rows`` and each row's place in it: (key, leaf, subroot, root, proof_sha256, folded_root, verified).

    ``leaf`` holds the recorded digest of each row (see :func:`row_digest`) and
    ``found`` that of the same row in the copy to verify, by default the same. A
    group's leaves stand in order of ``key`` (nulls first, then by digest); every
    ``FANOUT`` neighbours get a parent, level by level, until one node remains,
    the ``subroot``. The subroots in order of ``group`` (null first, then
    bytewise) lead to the ``root`` in the same way. ``proof_sha256`` is the digest
    of all siblings on a row's way up. ``folded_root`` is the root that follows
    from what was found, which is ``verified`` if it equals ``root``.

    Only keys and digests are shuffled, never the rows' content. A group is cut
    into parts of 4,096 leaves, so a group of any size is spread over many
    tasks. Rows that repeat a key each have their place; no rows give no rows.
    """
    leaves = materialize(rows.select(F.col(group).alias("group"), F.col(key).alias("id"), F.col(leaf).alias("leaf"), F.col(found or leaf).alias("found")))
    ordered = with_position(leaves, [F.col("group").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("leaf"), F.col("found")])
    ordered = materialize(ordered)
    groups = with_position(ordered.groupBy("group").agg(F.min("position").alias("first"), F.count("*").alias("n")), [F.col("first")], "tree")
    groups = groups.select(F.col("group").alias("named"), "first", (F.col("tree") - 1).alias("tree"), F.ceil(F.col("n") / PART_ROWS).alias("parts"))
    place = F.col("position") - F.col("first")
    placed = ordered.join(groups, F.col("group").eqNullSafe(F.col("named"))).select(
        "tree", F.floor(place / PART_ROWS).alias("part"), "parts", place.alias("place"), "id", "leaf", "found"
    )
    parts = materialize(
        placed.select("tree", "part", "parts", "place", "leaf").groupBy("tree", "part", "parts").applyInArrow(_top, "tree bigint, place bigint, size bigint, digest string")
    )
    in_group = materialize(_grow(parts))
    subroots = in_group.filter("place = 0").select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"), F.col("top").alias("digest"))
    above = _grow(subroots.withColumn("size", F.lit(subroots.count()).cast("bigint")))
    above = above.select(F.col("place").alias("of"), F.col("top").alias("root"), F.col("path").alias("rest"))
    paths = in_group.join(above, F.col("tree") == F.col("of")).select(
        "tree", F.col("place").alias("part"), "size", F.col("top").alias("subroot"), "root", F.concat("path", "rest").alias("path")
    )
    kind = dict(rows.dtypes)[key]
    folded = placed.drop("parts").groupBy("tree", "part").cogroup(paths.groupBy("tree", "part")).applyInArrow(
        _fold, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    )
    return folded.withColumnRenamed("id", key).withColumn("verified", F.col("folded_root") == F.col("root"))

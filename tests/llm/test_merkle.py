"""The Merkle manifest against a plain recursive tree."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from gridtrack.llm import merkle


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and for each node its siblings on the way up."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            run = nodes[a // 16 * 16 : a // 16 * 16 + 16]
            proofs[i] += "".join(run[: a % 16] + run[a % 16 + 1 :])
        nodes = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
        at = [a // 16 for a in at]
    return nodes[0], proofs


def plain_root(groups: dict) -> str:
    return plain_tree([plain_tree(groups[g])[0] for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))])[0]


def test_row_digest_tells_null_empty_and_shifted_values_apart(spark):
    rows = spark.createDataFrame([(1, "ä", None), (None, "", "x")], "a bigint, b string, c string")
    assert [r[0] for r in rows.select(merkle.row_digest("a", "b", "c")).collect()] == [digest("1:12:ä-"), digest("-0:1:x")]


@pytest.mark.parametrize("sizes", [{None: 1}, {"b": 17, None: 3, "a": 1, "é": 16, "Z": 300}, {"one": 5000, "two": 4096}, {f"s{i}": 1 + i % 2 for i in range(40)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(10 * i, g, digest(f"{g}-{i}")) for g, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows[::-1], "doc_id bigint, source string, leaf string")
    changed = F.when(F.col("doc_id") % 70 == 0, F.sha2(F.lit("changed").cast("binary"), 256)).otherwise(F.col("leaf"))
    got = merkle.manifest(table.withColumn("found", changed), found="found").collect()
    groups = {g: [leaf for _, s, leaf in rows if s == g] for g in sizes}
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: plain_tree(groups[g]) for g in order}
    root, upper = plain_tree([subroots[g][0] for g in order])
    want = {leaf: (i, subroots[s][0], digest(subroots[s][1][i // 10] + upper[order.index(s)])) for i, s, leaf in rows}
    assert {r["leaf"]: (r["doc_id"], r["subroot"], r["proof_sha256"]) for r in got} == want
    assert len(got) == len(rows) and {r["root"] for r in got} == {root}
    assert all(r["verified"] == (r["doc_id"] % 70 != 0) == (r["folded_root"] == root) for r in got)
    one = next(r for r in got if r["doc_id"] == 0)
    source = next(s for i, s, leaf in rows if leaf == one["leaf"])
    assert one["folded_root"] == plain_root(groups | {source: [digest("changed"), *groups[source][1:]]})


def test_repeated_keys_and_empty_tables(spark):
    rows = [(None, None, digest("x")), (None, None, digest("x")), (1, "a", digest("y")), (1, "a", digest("z"))]
    got = merkle.manifest(spark.createDataFrame(rows, "doc_id bigint, source string, leaf string")).collect()
    assert len(got) == 4 and all(r["verified"] for r in got)
    assert merkle.manifest(spark.createDataFrame([], "doc_id bigint, source string, leaf string")).count() == 0

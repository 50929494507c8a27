"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtrack.sources.store import materialize


def components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """The smallest node that each linked node reaches: rows (node, component).

    Alternates two steps until nothing changes. In the first, every node points
    its larger neighbours at the smallest node it knows; in the second, its
    smaller ones and itself. Paths shorten by a constant factor each time, so a
    few rounds do even for long chains. A node with very many links costs no
    more than its rows: minima are aggregated before the shuffle and the joins
    can be split. Nodes that only have the smallest number of their component,
    or no links at all, have no row. Nulls and links to itself are ignored.
    """
    links = links.select(
        F.greatest(left, right).alias("high"), F.least(left, right).alias("low")
    ).filter(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("high") > F.col("low")))
    links = materialize(links.distinct())
    seen = _state(links)
    while seen[0]:
        smallest = (
            links.select(F.col("low").alias("node"), F.col("low").alias("other"))
            .union(links.select("low", "high")).union(links.select("high", "low"))
            .groupBy("node").agg(F.min("other").alias("smallest"))
        )
        links = links.join(smallest, F.col("low") == F.col("node")).select("high", F.col("smallest").alias("low"))
        smallest = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("smallest"))
        links = (
            links.join(smallest, F.col("high") == F.col("node")).filter(F.col("low") != F.col("smallest"))
            .select(F.col("low").alias("high"), F.col("smallest").alias("low"))
            .union(smallest.select("node", "smallest"))
        )
        links = materialize(links.distinct())
        before, seen = seen, _state(links)
        if seen == before:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.col("low").cast("decimal(38,0)"))).first())

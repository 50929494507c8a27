"""Helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are what stands between ASCII white space (space, tab, line feeds).
SPACED_WORD = r"[^\x20\x09-\x0D]+"


def utf8(text: str | Column) -> Column:
    """The text's UTF-8 bytes; a null text counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def fold(key: str | Column, folds: int) -> Column:
    """The fold (0 to ``folds`` - 1) of a row: CRC-32 of its key as text."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(key.cast("string")), F.lit(0)) % folds


def bounded_sample(rows: DataFrame, key: str, limit: int, seed: int = 17) -> DataFrame:
    """About ``limit`` of ``rows`` chosen by a hash of ``key``; all of them when there are no more.

    The choice depends on the keys alone, so reruns and recomputed partitions agree.
    """
    total = rows.count()
    if total <= limit:
        return rows
    return rows.filter(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)) < int(limit / total * (1 << 30)))


def merge_linked(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the groups of each pair ``left[i]``, ``right[i]``.

    ``root[i]`` is the smallest index in the group of ``i``, before and after.
    """
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return root
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        root = root.copy()
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (up := root[root]).tobytes() != root.tobytes():
            root = up

"""Benchmark passages in documents against a search of every place."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from gridtrack.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text: str | None, items: list[tuple]) -> tuple:
    """The number of words, the words hit and the items found, by comparing every window everywhere."""
    doc, hit, found = words(text), set(), set()
    for item, passage in items:
        parts = words(passage)
        size = min(10, len(parts))
        for i in range(len(parts) - size + 1 if size else 0):
            for j in range(len(doc) - size + 1):
                if doc[j : j + size] == parts[i : i + size]:
                    hit |= set(range(j, j + size))
                    found |= {str(item)} - {"None"}
    return len(doc), hit, sorted(found)


def test_contaminated_equals_a_search_of_every_place(spark):
    # Made-up texts of a small vocabulary, with benchmark passages of 5 to 30 words planted in them.
    pick = random.Random(8)
    vocabulary = ["The", "of", "Ärzte", "x1", "and", "in", "É", "7", "go"]

    def prose(n: int) -> list[str]:
        return [pick.choice(vocabulary) for _ in range(n)]

    passages = [prose(n) for n in (30, 12, 10, 11, 40, 9, 4, 4)] + [["same"] * 14]
    passages.append(passages[0][:15] + prose(5))
    items = [(i, " ".join(p)) for i, p in enumerate(passages)] + [(None, "no id here"), (50, ""), (51, None), (52, "?!"), (3, " ".join(passages[3]))]
    docs = [(1, None), (2, ""), (3, "of the"), (4, "same " * 25), (5, "No-id; HERE"), (5, "No-id; HERE"), (None, " ".join(passages[2]))]
    for i in range(10, 250):
        text = prose(pick.randrange(60))
        for _ in range(pick.randrange(3)):
            passage, at = pick.choice(passages), pick.randrange(len(text) + 1)
            first = pick.randrange(len(passage))
            text[at:at] = passage[first : first + pick.randrange(5, 31)]
        docs.append((i, pick.choice([" ", ", ", "\n- "]).join(text).upper().replace("ÄRZTE", "Ärzte")))
    got = decontaminate.contaminated(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    found = [(r["doc_id"], r["n_words"], tuple(x for s in r["spans"] for x in range(s["first"], s["after"])), tuple(r["items"])) for r in got]
    want = []
    for doc, text in docs:
        n, hit, names = plain(text, items)
        want.append((doc, n, tuple(sorted(hit)), tuple(names)))
    assert sorted(found, key=str) == sorted(want, key=str)
    assert sum(bool(w[2]) for w in want) > 50


def test_texts_sharing_a_span_keep_a_common_fingerprint():
    pick = np.random.default_rng(9)
    codes = decontaminate.WordCodes()
    for _ in range(300):
        shared = pick.integers(0, 5, 10)
        kept = []
        for _ in range(2):
            text = np.concatenate([pick.integers(0, 5, pick.integers(0, 20)), shared, pick.integers(0, 5, pick.integers(0, 20))])
            grams = decontaminate.gram_hashes(codes.of([b"%d" % x for x in text]), 5)
            kept.append(set(grams[decontaminate.winnowed(grams, 6)].tolist()))
        assert kept[0] & kept[1]


def test_texts_are_searched_together_as_each_alone():
    # Made-up texts, some empty and some with words that differ only inside.
    pick = random.Random(10)
    texts = [" ".join(pick.choice(["a", "B-c", "Ärzte", "abcdefgh1ijklmnop", "abcdefgh2ijklmnop"]) for _ in range(pick.randrange(40))).encode() for _ in range(200)]
    calls = []

    def listed(hashes: np.ndarray) -> np.ndarray:
        calls.append(len(hashes))
        return hashes % np.uint64(3) == 0

    codes = decontaminate.WordCodes()
    counts, found = decontaminate.candidate_windows(texts, codes, [2], listed)
    assert len(calls) == 2
    assert counts == [len(words(x.decode())) for x in texts]
    for text, windows in zip(texts, found, strict=True):
        alone = decontaminate.candidate_windows([text], codes, [2], listed)[1][0]
        # Together, a text's ends may keep fingerprints that it would not keep alone.
        assert all(set(places) <= set(windows[w]) for w, places in alone.items())
        every = words(text.decode())
        assert all(every[i : i + len(w.split())] == w.split() for w, places in windows.items() for i in places)
    assert sum(map(bool, found)) > 100
    batch = pa.array([*texts, b"x" * 300, b"", None], pa.binary()).fill_null(b"")
    assert [x for piece in decontaminate.pieces(batch, 100) for x in piece] == batch.to_pylist()


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), spark.createDataFrame([], "item_id bigint, text string")
    assert [tuple(r) for r in decontaminate.contaminated(docs, items).collect()] == [(1, 2, [], [])]
    assert decontaminate.contaminated(docs.limit(0), items).count() == 0

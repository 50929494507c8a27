"""The corpus jobs with their production parameters over stored tables, against plain restatements."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

from gridtrack.llm import mixing, packing, quality, queries
from gridtrack.llm.common import fold
from gridtrack.sources.tables import read_table
from tests.conftest import scale_folder
from tests.llm.test_decontaminate import plain

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def rows_of(folder: str, query: str) -> list[tuple]:
    return duckdb.sql(query.replace("{", f"'{folder}/").replace("}", ".parquet'")).fetchall()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = scale_folder(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path


def in_fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def test_quality_holds_one_fold_out(spark, folder, monkeypatch):
    learned = []
    monkeypatch.setattr(quality, "train", lambda examples, *a, real=quality.train: learned.append(examples) or real(examples))
    got = queries.quality_scores(spark, folder).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(i for i, in rows_of(folder, "select doc_id from {documents}"))
    assert all(r["held_out"] == (in_fold(r["doc_id"], 5) == 0) and 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in got)
    assert {in_fold(r["doc_id"], 5) for r in learned[0].select("doc_id").collect()} == {1, 2, 3, 4}


def test_quality_settings_are_chosen_without_the_held_out_fold(spark):
    folder = scale_folder("sf0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    examples = labels.filter(fold("doc_id", 5) != 0).join(docs.select("doc_id", "text"), "doc_id").persist()
    chosen, *others = [quality.cross_validated_loss(examples, replace(quality.Settings(), **x)) for x in ({}, {"alpha": 2.0}, {"alpha": 64.0})]
    examples.unpersist()
    assert chosen < min(others) and chosen < 0.02


def test_languages_hold_one_fold_out(spark, folder):
    texts = dict(rows_of(folder, "select doc_id, text from {documents}"))
    languages = {x for x, in rows_of(folder, "select distinct lang from {documents} where lang is not null")}
    for r in queries.document_languages(spark, folder).collect():
        assert r["held_out"] == (in_fold(r["doc_id"], 4) == 2) and 0 <= r["score"] <= 1
        lettered = any(c.isalpha() for c in texts[r["doc_id"]] or "")
        assert r["lang_pred"] in (languages if lettered else {"und"})


def test_plain_license_phrases(spark, folder):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    want = []
    for doc_id, text in rows_of(folder, "select doc_id, text from {documents}"):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = sorted((i, label) for i in range(len(words)) for phrase, label in phrases.items() if tuple(words[i : i + len(phrase)]) == phrase)
        want.append((doc_id, len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None, ",".join(sorted({x for _, x in places}))))
    got = queries.license_statements(spark, folder).collect()
    assert sorted(tuple(r)[:6] for r in got) == sorted(want, key=lambda r: (r[0], r[1]))
    assert all(set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(",")) for r in got)


def test_benchmark_overlap(spark, folder):
    items = rows_of(folder, "select item_id, text from {benchmark}")
    texts = rows_of(folder, "select doc_id, text from {documents} order by doc_id limit 60")
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.benchmark_overlap(spark, folder).collect()}
    for doc_id, text in texts:
        n, hit, found = plain(text, items)
        assert got[doc_id] == (n, len(hit), len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), bool(hit))


def plain_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Share out all words by weight, again and again, until no source exceeds its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    full, left = {}, sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in full]
        level = (left - sum(full.values())) / max(sum(weight[s] for s in open_), 1)
        over = [s for s in open_ if level * weight[s] > most * sizes[s]]
        if not over:
            return full | {s: level * weight[s] for s in open_}
        full |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 2, "c": 900, "d": 3, None: 50}, {"a": 10, "b": 10, "c": 10, "d": 5000}, {"x": 7}])
def test_targets_stop_at_three_times_a_source(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    got = {r["source"]: r["target"] for r in mixing.source_targets(table).collect()}
    assert got == pytest.approx(plain_targets(sizes))


def test_mix_comes_near_its_targets(spark, folder):
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    sources = dict(rows_of(folder, "select doc_id, source from {documents}"))
    for r in queries.source_mix(spark, folder).collect():
        source = sources[r["doc_id"]]
        taken[source] += r["taken"]
        target[source] = r["target"]
        assert r["taken"] <= 3 * r["size"]
    assert len(taken) == len(set(sources.values())) and sum(taken.values()) == pytest.approx(sum(target.values()), rel=0.05)


def test_length_buckets_pad_least_of_all_choices(spark):
    lengths = [1, 1, 2, 3, 3, 3, 8, 9, 15, 40, 41, 41]
    docs = spark.createDataFrame(list(enumerate(lengths)), "doc_id bigint, n bigint")
    got = packing.pack(docs, F.col("n"), buckets=3).collect()
    bounds = sorted(set(lengths))
    least = min(sum(min(b for b in (*some, 41) if b >= n) for n in lengths) for some in combinations(bounds[:-1], 2))
    assert sum(r["pack_bound"] for r in got) == least

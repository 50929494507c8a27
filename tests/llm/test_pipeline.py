"""The corpus pipeline's stages on small made-up documents with odd rows."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, shard string, bits string, copy string"


def documents(spark, rows: list):
    """Rows of (doc_id, text, source), with further columns named like ones the stages use inside."""
    return spark.createDataFrame([(i, t, None, s, None, "a", "b", "c", "d") for i, t, s in rows], COLUMNS)


def test_documents_in_languages_without_labels_are_dropped(spark):
    samples = {"en": "the old house stands near the river and the evening light is green", "de": "das alte haus steht nahe dem fluss und das licht am abend ist grün"}
    # Most text is English, so that a text which fits nothing is most probably English.
    rows = [(i, samples["de" if i % 4 == 0 else "en"], "de" if i % 4 == 0 else "en") for i in range(80)]
    rows += [(100, "старый дом стоит у реки", None), (101, "古い家は川のそばにあり", None), (102, "vanha talo seisoo joen rannalla", None), (103, "12 !", None)]
    rows += [(104, "the green river", None), (105, "Das Licht", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = corpus_pipeline.known_language(spark, docs, "")
    assert got.columns == docs.columns
    assert {r["doc_id"] for r in got.collect()} == {*range(80), 104, 105}


def test_one_document_of_each_group_stays(spark):
    long = "the river runs past the old stone house and on to the sea"
    rows = [(1, long, "a"), (2, long, "b"), (2, long, "b"), (3, "something else is written here today", "a")]
    rows += [(3, "something else is written here today", "a"), (4, None, None), (5, "", "a"), (None, "no id but a text", "a"), (None, "no id but a text", "a")]
    docs = documents(spark, rows)
    got = corpus_pipeline.one_of_each(spark, docs, "")
    assert got.columns == docs.columns
    assert Counter(r["doc_id"] for r in got.collect()) == {1: 1, 3: 1, 4: 1, None: 2}
    assert corpus_pipeline.one_of_each(spark, docs.limit(0), "").count() == 0


def test_mixing_takes_rows_as_often_as_planned(spark):
    rows = [(i, "w " * (i % 7 + 1), "abc"[i % 3]) for i in range(300)]
    rows += [(7, "w " * 8, "b"), (None, "some words", "a"), (None, "some words", None), (500, None, "a"), (501, " ", None)]
    docs = documents(spark, rows)
    planned = {(r["doc_id"], r["source"]): len(r["shards"]) for r in corpus_pipeline.mixing.mix(docs).collect()}
    got = corpus_pipeline.mixed_sources(spark, docs, "")
    assert got.columns == docs.columns
    copies = Counter((i, s) for i, _, s in rows)
    want = {key: n * copies[key] for key, n in planned.items() if n}
    assert Counter((r["doc_id"], r["source"]) for r in got.collect()) == want
    assert corpus_pipeline.mixed_sources(spark, docs.limit(0), "").count() == 0


def test_packing_keeps_every_row(spark):
    rows = [(i % 90, "w " * (i % 40), "a") for i in range(200)] + [(None, None, None)] * 3
    got = corpus_pipeline.packed(spark, documents(spark, rows), "")
    assert got.count() == 203 and got.filter("pack_batch is null").count() == 0
    assert corpus_pipeline.packed(spark, documents(spark, rows).limit(0), "").count() == 0

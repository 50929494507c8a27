"""Corpus jobs on small made-up rows, against plain re-statements of what each should find."""

from __future__ import annotations

import base64
import dataclasses
import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridtrack.llm import components, language, licenses, mixing, packing, phrases, quality, simhash, urlfilter, vectors, warc

WORDS = "alpha beta gamma delta river stone cloud paper light green house table"


def texts(n: int) -> list[str | None]:
    """Made-up texts: random words with copies, small edits, empty, null, very short and very long ones."""
    rng = random.Random(4)
    out = [" ".join(rng.choices(WORDS.split(), k=rng.randint(1, 60))) for _ in range(n)]
    out[3], out[9], out[10], out[11] = out[2], None, "", " \t\n"
    out[5] = out[4] + " Übermut"
    out[12] = "word " * 50_000
    return out


def documents(spark, rows: list, extra: str = "bits"):
    """Rows of (doc_id, text) with another column whose name the jobs use inside."""
    return spark.createDataFrame([(i, t, "x") for i, t in rows], f"doc_id bigint, text string, {extra} string")


def smallest_reachable(nodes, links) -> dict:
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_components_of_a_chain_a_star_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 160)] + [(7, 7), (None, 3), (200, 199), (200, 199)]
    got = {r["node"]: r["component"] for r in components.components(spark.createDataFrame(links, "left bigint, right bigint")).collect()}
    real = [(a, b) for a, b in links if a is not None]
    want = smallest_reachable({x for link in real for x in link}, real)
    assert got == {n: c for n, c in want.items() if n != c}


def test_simhash_groups_equal_all_pairs(spark):
    rows = list(enumerate(texts(60)))
    got = {r["doc_id"]: r for r in simhash.simhash_groups(documents(spark, rows), radius=4).collect()}
    bits = {i: simhash.fingerprint_of((t or "").encode(), 4) for i, t in rows}
    want = smallest_reachable(bits, [(a, b) for a in bits for b in bits if (bits[a] ^ bits[b]).bit_count() <= 4])
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert got[9]["bits"] == got[10]["bits"] == 0 and got[3]["component_id"] == 2
    assert simhash.fingerprint_of(b"One two", 4) % 2**64 == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.simhash_groups(documents(spark, rows).limit(0)).count() == 0


def test_large_near_groups_are_cut_into_tiles_without_losing_links(spark):
    rng = random.Random(1)
    near = [sum(1 << b for b in rng.sample(range(64), 3)) for _ in range(150)] + [rng.getrandbits(63) for _ in range(50)]
    rows = spark.createDataFrame([(i, x - (x >> 63 << 64)) for i, x in enumerate(near)], "node bigint, bits bigint")
    for parts in (5, 6):
        found = components.components(simhash.near_links(rows, radius=4, parts=parts, tile_rows=40))
        got = {r["node"]: r["component"] for r in found.collect()}
        want = smallest_reachable(range(200), [(a, b) for a in range(200) for b in range(a) if (near[a] ^ near[b]).bit_count() <= 4])
        assert got == {n: c for n, c in want.items() if n != c}


def test_vectors_equal_all_pairs_within_labels(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((12, 16))
    # Several noisy copies of each base vector, an exact copy, and rows that can link with nothing.
    rows = [(i, (base[i % 12] + rng.normal(0, 0.25, 16)).astype(np.float32).tolist(), i % 2) for i in range(120)]
    rows += [(120, rows[0][1], 0), (121, None, 0), (122, [0.0] * 16, 0), (123, [float("nan")] * 16, 0), (124, [None] + [1.0] * 15, 0), (125, rows[0][1], None)]
    data = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    got = {r["vec_id"]: r for r in vectors.near_vectors(data, least=0.93, tile_rows=25).collect()}
    units = {i: np.array(v, float) / np.linalg.norm(v) for i, v, _ in rows[:121]}
    links = [(a, b) for a in units for b in units if a < b and rows[a][2] == rows[b][2] and units[a] @ units[b] >= 0.93]
    degree, want = Counter(x for link in links for x in link), smallest_reachable(range(126), links)
    assert len(links) > 100
    assert {i: (r["n_links"], r["component_id"]) for i, r in got.items()} == {i: (degree[i], want[i]) for i in range(126)}


def test_vectors_in_clusters_are_compared_within_reach_only(spark):
    rng = np.random.default_rng(5)
    unit = np.linalg.qr(rng.standard_normal((64, 64)))[0]
    # Three clusters of vectors about 0.9 to 0.97 alike, and some in no cluster.
    rows = np.vstack([unit[i % 3] + rng.standard_normal(64) * rng.uniform(0.01, 0.05) for i in range(400)] + [rng.standard_normal((100, 64))])
    exact = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = (exact @ exact.T >= 0.93) & ~np.eye(len(rows), dtype=bool)
    centres = vectors.apart(rows, 16)
    cell, reached = vectors.cells_of(rows, centres, 0.93)
    assert all(reached[i, cell[j]] for i, j in zip(*np.nonzero(near)))
    assert reached[:400].mean() < 0.5
    data = spark.createDataFrame([(i, 1, row.tolist()) for i, row in enumerate(rows)], "vec_id long, label int, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.near_vectors(data, least=0.93, tile_rows=30).collect()}
    group = list(range(len(rows)))
    for _ in rows:
        group = [min([group[i], *(group[j] for j in np.nonzero(near[i])[0])]) for i in range(len(rows))]
        if all(group[i] == group[j] for i, j in zip(*np.nonzero(near))):
            break
    assert got == {i: (int(near[i].sum()), group[i]) for i in range(len(rows))}


def test_vectors_of_several_lengths_unusable_ones_and_none_at_all(spark):
    kind = "vec_id long, label int, embedding array<double>"
    usable = [(i, 1, [1.0, i / 1000]) for i in range(12)] + [(i, 1, [1.0, 0.0, i / 1000]) for i in range(20, 32)] + [(40, 1, [-1.0, 0.0])]
    rows = [*usable, (3, 1, [1.0, 0.003]), (50, None, [1.0, 0.0]), (51, 1, None), (52, 1, []), (53, 1, [0.0, 0.0]), (54, 1, [1.0, None]), (55, 1, [float("nan"), 1.0])]
    got = sorted(tuple(r) for r in vectors.near_vectors(spark.createDataFrame(rows, kind), tile_rows=4).collect())
    alone = [(i, 0, i) for i in (40, 50, 51, 52, 53, 54, 55)]
    assert got == sorted([(i, 12, 0) for i in [*range(12), 3]] + [(i, 11, 20) for i in range(20, 32)] + alone)
    assert vectors.near_vectors(spark.createDataFrame([], kind)).collect() == []


def test_phrase_fingerprints_follow_the_next_document(spark):
    rows = list(enumerate(texts(40)))
    random.Random(3).shuffle(rows)
    got = {r["doc_id"]: r for r in phrases.compare_neighbours(documents(spark, rows)).collect()}
    by = {i: t or "" for i, t in rows}
    for i, t in by.items():
        edited = t[: len(t) - len(t) // 2] + by[(i + 1) % 40][: len(t) // 2]
        assert got[i]["n_chars"] == len(t) and got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i]["near_edited"] <= 1 and 0 <= got[i]["near_next"] <= 1
    assert got[2]["fingerprint"] == got[3]["fingerprint"] and got[2]["near_next"] == 1.0
    assert phrases.compare_neighbours(documents(spark, rows).limit(0)).count() == 0


def test_archives_round_trip(spark, scratch):
    html = [None, "", "<p>ä</p>", "<p>ä</p>", "x" * 300_000, *[f"<html>page {i} about {WORDS}</html>" for i in range(40)]]
    rows = [(i, None if i == 2 else f"http://example.org/{i}\n", h) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3)
    archives = warc.write_archives(pages, f"{scratch}/a")
    got = {r["page_id"]: r for r in warc.read_archives(archives, f"{scratch}/a").collect()}
    assert len(got) == len(rows)
    for i, _, h in rows:
        body = (h or "").encode()
        first = min(j for j, _, x in rows if (x or "").encode() == body)
        assert got[i]["payload_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert (got[i]["payload_bytes"], got[i]["refers_to"]) == (len(body), None if first == i else first)
        assert (got[i]["payload"] == body) if first == i else got[i]["payload"] is None
    assert warc.read_archives(warc.write_archives(pages.limit(0), f"{scratch}/b"), f"{scratch}/b").count() == 0


def test_license_rules_prefer_the_fuller_statement():
    scan = licenses.Scanner(licenses.default_rules())
    n, found = scan(b"Licensed under the Apache License, Version 2.0.  Licensed under CC BY-NC 4.0; All rights\nreserved")
    assert n == 18 and [x[0] for x in found] == ["apache-2.0", "cc-by-nc-4.0", "cc-by", "reserved"]
    assert [x[1] for x in found if x[4]] == [10, 15]
    assert scan(b"") == (0, []) and scan("à cc by".encode())[1][0][1] == 1
    assert len(licenses.default_rules()) > 200


def test_licenses_are_found_by_their_common_names():
    rules = licenses.default_rules()
    scan = licenses.Scanner(rules)
    # Statement and the labels of its rules, one or more for each family.
    stated = {
        "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: Apache-2.0": "apache-2.0", "SPDX-License-Identifier: GPL-3.0-only": "gpl-3.0",
        "SPDX-License-Identifier: GPL-2.0-or-later OR MIT": "gpl-2.0 mit", "SPDX-License-Identifier: (MIT AND BSD-3-Clause)": "mit bsd-3-clause",
        "SPDX-License-Identifier: Artistic-2.0": "artistic-2.0", "SPDX-License-Identifier: BSL-1.0": "bsl-1.0", "SPDX-License-Identifier: 0BSD": "bsd-0-clause",
        "SPDX-License-Identifier: CECILL-2.1": "cecill-2.1", "SPDX-License-Identifier: EPL-2.0": "epl-2.0", "SPDX-License-Identifier: ISC": "isc",
        "SPDX-License-Identifier: MS-PL": "ms-pl", "SPDX-License-Identifier: OFL-1.1": "ofl-1.1", "SPDX-License-Identifier: PSF-2.0": "psf-2.0",
        "SPDX-License-Identifier: Unlicense": "unlicense", "SPDX-License-Identifier: Zlib": "zlib", "SPDX-License-Identifier: ZPL-2.1": "zpl-2.1",
        "AGPL-3.0": "agpl-3.0", "Apache-2.0": "apache-2.0", "released under the GPLv3": "gpl-3", "LGPL-2.1": "lgpl-2.1", "MPL 2.0": "mpl-2.0",
        "GNU General Public License as published by the Free Software Foundation, either version 3 of the License": "gpl-3",
        "Apache License v2.0": "apache-2.0", "3-Clause BSD License": "bsd-3-clause", "2-clause BSD": "bsd-2-clause", "licensed under MIT": "mit",
        "Creative Commons Attribution 4.0 International": "cc-by-4.0", "CC BY 3.0": "cc-by-3.0", "CC0 1.0": "cc0-1.0",
        "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa-4.0", "Creative Commons Attribution-NonCommercial 4.0": "cc-by-nc-4.0",
        "Creative Commons Attribution-NoDerivatives 4.0": "cc-by-nd-4.0", "CC BY-NC-SA 2.5": "cc-by-nc-sa-2.5", "CC-BY-NC-ND-4.0": "cc-by-nc-nd-4.0",
        "CDDL-1.0": "cddl-1.0", "EUPL-1.2": "eupl-1.2", "GFDL 1.3": "gfdl-1.3", "ODbL 1.0": "odbl-1.0", "WTFPL": "wtfpl",
        "http://creativecommons.org/licenses/by-sa/3.0/": "cc-by-sa-3.0", "https://www.apache.org/licenses/LICENSE-2.0": "apache-2.0",
        "https://opensource.org/licenses/MIT": "mit", "https://spdx.org/licenses/BSD-2-Clause.html": "bsd-2-clause", "www.gnu.org/licenses/gpl-3.0.html": "gpl-3.0",
        "Server Side Public License": "sspl", "BUSL-1.1": "busl-1.1", "the OpenSSL License": "openssl", "PostgreSQL Licence": "postgresql",
        "* Redistributions of source code must retain the above copyright\n * notice, this list of conditions": "bsd",
        "Neither the name of the University of Somewhere nor the names of its contributors may be used to endorse or promote products": "bsd-3-clause",
        "This program is free software: you can redistribute it and/or modify it": "gpl", "under the same terms as Perl itself": "perl",
        "You may not use this file except in compliance with the License.": "apache-2.0", "The Software shall be used for Good, not Evil.": "json",
        "The origin of this software must not be misrepresented; you must not claim": "zlib", "Licence Ouverte / Open Licence": "etalab",
        "No part of this book may be reproduced": "proprietary", "Ce logiciel est régi par la licence CeCILL": "cecill", "licensed under BSD": "bsd",
        "Sie kommt mit Apache Kafka 2.4, released under artistic direction": "", "This runs on BSD systems and on Ruby 3": "", "We redistribute source code; the elastic band": "",
        "permission to use the hall was granted, free of charge, to any person": "", "an open government needs license plates": "", "good, not evil": "",
    }
    for text, labels in stated.items():
        assert [x[0] for x in scan(text.encode())[1] if not x[4]] == labels.split(), text
        # The keywords only save time: a rule finds the same without them.
        assert licenses.Scanner([dataclasses.replace(rule, keywords=(b"",)) for rule in rules])(text.encode()) == scan(text.encode()), text
    found = {label for labels in stated.values() for label in labels.split()}
    assert all(any(x == label or x.startswith(f"{label}-") for x in found) for label, *_ in licenses.FAMILIES)


@settings(max_examples=10, deadline=None)
@given(st.data())
def test_every_license_sentence_is_found_where_it_stands_alone(data):
    scan = licenses.Scanner(licenses.default_rules())
    for label, keyword, pattern in licenses.SENTENCES:
        text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcdefghijklmnopqrstuvwxyzé0123456789 "))
        assert keyword in text and label in [x[0] for x in scan(f"so {text} so".encode())[1]], text


def test_url_rules_longest_wins(spark):
    urls = [None, "no scheme", "http://EXAMPLE.net/en/1?x", "https://a.example.net/de", "http://net", "http://x.org/fr/", "http://xnet/", "a://b.net/c://d.org/fr/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "block")], "host string, path string, verdict string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urlfilter.judge_urls(pages, rules, blocks=1).collect()}
    assert got[0] == got[1] == ("", "", None, "allow")
    assert got[2] == ("example.net", "/en/1", "example.net/en/", "allow") and got[3][2:] == ("net/", "block")
    assert got[4] == ("net", "", None, "allow") and got[5][2:] == ("org/fr/", "block") and got[6][2:] == (None, "allow")
    assert got[7] == ("b.net", "/c://d.org/fr/", "net/", "block")


def test_mix_reaches_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, " w" * rng.randint(0, 40), rng.choice(["a", "b", "b", "b", "c", None])) for i in range(900)] + [(900, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    plan = mixing.mix(docs, depth=2, block_words=300).collect()
    assert len(plan) == 901
    taken, target, shards = Counter(), {}, Counter()
    for r in plan:
        assert len(r["shards"]) <= 3 and (r["size"] or not r["shards"])
        taken[r["source"]] += r["size"] * len(r["shards"])
        target[r["source"]] = r["target"]
        shards.update(r["shards"])
    assert abs(sum(target.values()) - sum(r["size"] for r in plan)) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 40 for s in target) and set(shards) == {0, 1, 2, 3}
    again = mixing.mix(docs.repartition(5), depth=2, block_words=300).collect()
    assert sorted(map(str, again)) == sorted(map(str, plan))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mix_goes_on_past_documents_that_do_not_fit(spark):
    # One document holds a fifth of its source; wherever it turns up, the others must fill the target.
    for first in (0, 1000, 2000):
        rows = [(first + i, "w " * (3 + i % 50), "a") for i in range(400)] + [(first + 999, "w " * 3000, "a"), (None, "w " * 7, "a"), (1, "w " * 9000, "b")]
        plan = mixing.mix(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), weights=(1, 2), depth=1, block_words=500).collect()
        for source in "ab":
            docs = [r for r in plan if r["source"] == source]
            gap = docs[0]["target"] - sum(r["size"] * len(r["shards"]) for r in docs)
            passes = int(docs[0]["target"] // docs[0]["source_size"])
            assert 0 <= gap and all(r["size"] > gap for r in docs if len(r["shards"]) == passes)


def test_packing_fills_batches(spark):
    rng = random.Random(6)
    lengths = [rng.choice([0, 3, 50, 51, 700, 90_000]) for _ in range(500)]
    docs = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id bigint, n int")
    batches = defaultdict(list)
    for r in packing.pack(docs, F.col("n"), buckets=3, budget=1000, section_tokens=20 * 256).collect():
        assert r["pack_length"] <= r["pack_bound"]
        batches[r["pack_bound"], r["pack_batch"]].append(r["n"])
    assert sum(map(len, batches.values())) == 500 and {b for b, _ in batches} == {51, 700, 90_000}
    sizes = sorted(len(x) for (b, _), x in batches.items() if b == 51)
    assert set(sizes[1:]) <= {1000 // 51}
    assert packing.best_bounds([1, 2, 10, 11], [5, 5, 5, 5], 2) == [2, 11]
    assert packing.pack(docs.limit(0), F.col("n")).count() == 0


def test_quality_is_learned(spark):
    rng = random.Random(7)
    good = [" ".join(rng.choices(WORDS.split(), k=30)) for _ in range(150)]
    rows = [(i, t, 1) for i, t in enumerate(good)] + [(200 + i, t.replace(" ", "!! "), 0) for i, t in enumerate(good)] + [(999, None, None)]
    examples = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    weights = quality.train(examples.filter("doc_id % 3 != 0"))
    held = examples.filter("doc_id % 3 = 0").select("quality", quality.quality_score(spark, weights).alias("s")).collect()
    assert all((r["s"] > 0.5) == bool(r["quality"]) for r in held if r["quality"] is not None)
    assert all(0 <= r["s"] <= 1 for r in held)
    assert not quality.train(examples.limit(0)).any()


def test_languages_are_learned_and_unseen_words_fall_back(spark):
    samples = {"en": "the house stands near the river and the light is green", "de": "das haus steht nahe dem fluss und das licht ist grün"}
    rows = [(i, samples[x] + " " + str(i), x) for i, x in enumerate(["en", "de"] * 30)] + [(99, None, "en"), (98, "the", None)]
    model = language.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    tried = ["the RIVER", "grünlicht", "standing", "123 !", None, "", "日本"]
    got = spark.createDataFrame(list(enumerate(tried)), "i int, text string").select("i", language.language(spark, model).alias("x")).orderBy("i").collect()
    assert [r["x"]["lang"] for r in got[:6]] == ["en", "de", "en", "und", "und", "und"]
    assert got[6]["x"]["lang"] in samples and got[3]["x"]["score"] == 0
    assert model.languages == ["de", "en"]


def test_phrases_of_repeated_keys(spark):
    for keys in ([5, 5, 5], [5] * 40 + [7], [None, None, 3, 3], [1]):
        rows = [(k, f"text {i} of {k}" * 3) for i, k in enumerate(keys)]
        got = phrases.compare_neighbours(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
        ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        want = []
        for (key, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
            half = len(text) // 2
            want.append((key, hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()))
        assert Counter((r["doc_id"], r["edited_sha256"]) for r in got) == Counter(want), keys


def test_groups_are_the_same_with_any_number_of_parts(spark):
    assert [simhash.parts_for(n, 4) for n in (0, 10**7, 10**9, 10**11)] == [5, 5, 6, 7]
    rng = np.random.default_rng(3)
    seeds = rng.integers(-(1 << 63), 1 << 63, 40)
    flips = np.array([np.bitwise_or.reduce(np.int64(1) << rng.integers(0, 63, n)) for n in rng.integers(1, 6, 400)])
    prints = spark.createDataFrame([(i, int(x)) for i, x in enumerate(np.concatenate([seeds, seeds[rng.integers(0, 40, 400)] ^ flips]))], "node bigint, bits bigint")
    groups = []
    for parts in (None, 5, 8):
        links = [tuple(r) for r in simhash.near_links(prints, 4, parts).collect()]
        groups.append(smallest_reachable(range(440), links))
    assert groups[0] == groups[1] == groups[2] and len(set(groups[0].values())) < 200


def test_a_rare_word_is_known_to_the_language_model(spark):
    rows = [(i, "the house and the river", "en") for i in range(50)] + [(i, "das haus und der fluss", "de") for i in range(50, 100)] + [(100, "quixotry", "en")]
    model = language.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert "quixotry" in model.words and language.Scorer(model)("quixotry")[0] == "en"


def test_archive_folders_of_hadoop_stores():
    uris = {"/a b": "file:///a b", "file:/a": "file:/a", "s3a://b/c": "s3://b/c", "s3n://b/c": "s3://b/c", "hdfs://h/c": "hdfs://h/c"}
    assert {folder: warc.arrow_uri(folder) for folder in uris} == uris

"""Operators on texts and vectors against plain versions of their rules, over small odd tables.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketbars.llm import (
    components, licences, mixture, near_duplicates, packing, personal_data, similar_vectors, syncmers,
    token_records,
)
from marketbars.llm.token_ids import default_vocabulary, word_ids

PROSE = " ".join(f"word{i}" for i in range(60))
ROWS = [
    (1, PROSE, "a"),
    (2, PROSE + " more", "a"),
    (3, PROSE.upper(), "b"),
    (4, None, None),
    (5, "", "b"),
    (6, " \t\n", "b"),
    (7, "two words", "c"),
    (7, "two words", "c"),
    (8, "Two  Words", "c"),
    (None, PROSE + " other end", None),
    (9, "x" * 100_000 + " é, ß. " + "long text " * 20_000, "a"),
    (10, " ".join(f"else{i}" for i in range(40)), "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, blanks, repeats, a very long text, and columns that clash with the operators' own."""
    return spark.createDataFrame(ROWS, "doc_id long, text string, source string").withColumns(
        {"copy": F.lit(1), "size": F.lit("s"), "key": F.lit(2.5)}
    )


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_ids(ids, linked):
    root = list(range(len(ids)))
    for _ in ids:
        root = [min([root[i], *(root[j] for j in range(len(ids)) if linked(i, j))]) for i in range(len(ids))]
    return [min((ids[j] for j in range(len(ids)) if root[j] == root[i] and ids[j] is not None), default=None) for i in range(len(ids))]


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, docs, empty):
    family = [(100 + i, " ".join(f"w{j}" if j % 40 or j // 40 >= i % 9 else f"edit{i}x{j}" for j in range(320)), "f") for i in range(30)]
    # Pages that share most of their text; some of them link.
    rng = np.random.default_rng(5)
    menu = [f"menu{i}" for i in range(200)]
    pages = [
        (200 + n, " ".join(menu[: 200 - int(rng.integers(0, 12))] + [f"own{n}x{i}" for i in range(int(rng.integers(8, 50)))]), "p")
        for n in range(80)
    ]
    table = docs.select("doc_id", "text", "source").union(spark.createDataFrame(family + pages, "doc_id long, text string, source string"))
    rows = [(r.doc_id, shingles(r.text)) for r in table.collect()]
    near = [[bool(x) and 100 * len(x & y) >= 80 * len(x | y) for _, y in rows] for _, x in rows]
    roots = smallest_ids([i for i, _ in rows], lambda i, j: near[i][j])
    assert 5 < len({root for root in roots if root and root >= 200}) < 75
    expected = Counter((i, len(s), root) for (i, s), root in zip(rows, roots))
    got = near_duplicates.near_duplicates(table).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, got)) == expected
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 7, 9, 10]
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3), (2, 1)]
    got = dict(components.components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 140)}


@pytest.mark.parametrize("text, spans", [
    ("mail a.b@x.org, c@d", ["email:5:14"]),
    ("a@b.c@d.e", ["email:0:5"]),
    ("1.2.3.4.5.6.7.8 and 1.2.3.400", ["ip:0:7", "ip:8:15"]),
    ("4111 1111 1111 1111", ["card:0:19"]),
    ("4111 1111 1111 1112", []),
    ("é +49 (030) 123-456", ["phone:2:19"]),
    ("ftp://user:pw@host.org/", ["login:0:14", "email:11:22"]),
    ("IBAN: DE89 3704 0044 0532 0130 00.", ["account:6:33"]),
    ("my account of 1999 was fine", []),
    (None, []),
])
def test_personal_data(text, spans):
    found = [f"{kind}:{start}:{end}" for start, end, kind in personal_data.find_personal_data(text)]
    assert found == spans


def test_personal_data_is_replaced_and_other_columns_stay(spark, docs, empty):
    table = spark.createDataFrame([(1, "to a@b.org now", 14), (2, None, None)], "doc_id long, text string, n_chars long")
    assert [tuple(r) for r in personal_data.without_personal_data(table).orderBy("doc_id").collect()] == [(1, "to <email> now", 14), (2, None, None)]
    assert personal_data.personal_data(docs).count() == len(ROWS) and personal_data.personal_data(empty).count() == 0


def test_mixture_reaches_its_weights_and_repeats_itself(spark, docs, empty):
    table = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 10 == 0, "rare").otherwise("common").alias("source"))
    rates = mixture.source_rates(table, {"rare": 1.0, "common": 3.0})
    counts = {r.source: r["count"] for r in mixture.mixed(table, rates).groupBy("source").count().collect()}
    assert abs(counts["rare"] - 7500) < 400 and abs(counts["common"] - 22500) < 700
    copies = mixture.mixed(docs, mixture.source_rates(docs, size=3.0))
    assert Counter(map(tuple, copies.collect())) == Counter(map(tuple, mixture.mixed(docs.repartition(5), mixture.source_rates(docs, size=3.0)).collect()))
    assert mixture.mixed(empty, mixture.source_rates(empty)).count() == 0


def test_mixture_joins_many_sources_alike(docs, monkeypatch):
    rates = mixture.source_rates(docs, size=3.0)
    expected = Counter(map(tuple, mixture.mixed(docs, rates).collect()))
    monkeypatch.setattr(mixture, "BROADCAST_SOURCES", 0)
    assert Counter(map(tuple, mixture.mixed(docs, rates).collect())) == expected


def test_fingerprints(spark, docs, empty):
    rows = syncmers.fingerprints(docs.where("doc_id is not null")).collect()
    texts = sorted((i, t or "") for i, t, _ in ROWS if i is not None)
    assert sorted(r.doc_id for r in rows) == [i for i, _ in texts]
    edited = {}
    for at, (i, text) in enumerate(texts):
        half, follower = len(text) // 2, texts[(at + 1) % len(texts)][1]
        edited.setdefault(i, set()).add(hashlib.sha256((text[: len(text) - half] + follower[:half]).encode()).hexdigest())
    assert all(r.edited_sha256 in edited[r.doc_id] for r in rows)
    first = next(r for r in rows if r.doc_id == 1)
    assert first.near_next > 0.9 and 0 <= first.near_edited <= 1
    assert syncmers.fingerprints(empty).count() == 0


def test_unrelated_short_texts_have_fingerprints_of_their_own(spark):
    texts = [" ".join(f"w{n}x{i}" for i in range(size)) for size in range(1, 9) for n in range(40 * size, 40 * size + 40)]
    rows = syncmers.fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len({r.fingerprint for r in rows} - {""}) == len(texts)
    assert {r.near_next for r in rows} == {0.0}


def test_token_records_round_trip(spark, docs, empty, tmp_path):
    token_records.write_records(docs, str(tmp_path / "ids"), default_vocabulary(), end_id=2)
    rows = token_records.index_records(spark, str(tmp_path / "ids"), str(tmp_path / "index")).orderBy("start").collect()
    words = word_ids(default_vocabulary())
    ordered = sorted(((i is not None, i or 0), t is not None, t or "") for i, t, _ in ROWS)
    whole = [words.whole(t) + np.array([2], "<u4").tobytes() for _, _, t in ordered]
    assert [(r.n_tokens, r.ids_crc32) for r in rows] == [(len(ids) // 4, zlib.crc32(ids)) for ids in whole]
    assert [r.start for r in rows] == list(np.cumsum([0] + [r.n_tokens for r in rows])[:-1])
    with pytest.raises(ValueError, match="damaged"):
        list(token_records.frames(memoryview(token_records.frame(b"data").replace(b"data", b"dath"))))
    token_records.write_records(empty, str(tmp_path / "none"), default_vocabulary(), end_id=2)
    assert token_records.index_records(spark, str(tmp_path / "none"), str(tmp_path / "no-index")).count() == 0


def test_record_files_are_closed_by_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_records, "FILE_BYTES", 1 << 21)
    docs = spark.range(40).selectExpr("id as doc_id", "repeat(concat('w', id, ' '), 100000) as text").coalesce(1)
    token_records.write_records(docs, str(tmp_path / "ids"), default_vocabulary(), end_id=2)
    files = [f.stat().st_size for f in (tmp_path / "ids").glob("part-*")]
    assert len(files) > 8 and max(files) < 1 << 21
    rows = token_records.index_records(spark, str(tmp_path / "ids"), str(tmp_path / "index")).orderBy("start").collect()
    assert [r.doc_id for r in rows] == list(range(40))


def test_every_letter_before_a_mark_is_encoded_as_in_the_whole_text():
    words = word_ids(default_vocabulary())
    wrong = [c for c in map(chr, range(33, 0x20000)) if c.isalpha() and any(words.encode(t) != words.whole(t) for t in (f"a{c},", f"{c}b. {c}."))]
    assert not wrong


def test_words_give_the_ids_of_the_whole_text():
    words = word_ids(default_vocabulary())
    for text in ("It's 12.5, isn't it.", "A\x1cb c\u00a0d\u2003e", "É, ß. ... ,", "<|endoftext|> <|ENDOFTEXT|>", "e\u0301 ΑΣ."):
        assert words.encode(text) == words.whole(text), text


def test_packing_places_every_token_once(docs, empty):
    pieces = packing.packed(docs, default_vocabulary(), end_id=1, size=64).collect()
    words = word_ids(default_vocabulary())
    found: dict[tuple, dict] = {}
    for p in pieces:
        assert (p.length, p.ids_crc32) == (len(p.ids) // 4, zlib.crc32(p.ids))
        found.setdefault((p.doc_id, p.doc_tokens), {}).setdefault(p.start, []).append(bytes(p.ids))
    for doc_id, text, _ in ROWS:
        ids = words.whole(text or "") + np.array([1], "<u4").tobytes()
        parts, start = found[doc_id, len(ids) // 4], 0
        while 4 * start < len(ids):
            part = parts[start].pop()
            assert ids[4 * start :].startswith(part) and part
            start += len(part) // 4
    assert not any(left for parts in found.values() for left in parts.values())
    by_sequence: dict[int, list] = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in by_sequence.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    assert packing.packed(empty, default_vocabulary(), end_id=1).count() == 0


def test_packing_bounds_open_sequences(spark):
    texts = [(i, " ".join(["word"] * (34 + i % 20))) for i in range(900)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    pieces = packing.packed(docs, default_vocabulary(), end_id=1, size=64, most_open=20).collect()
    assert sum(p.length for p in pieces) == sum(len(t.split()) + 1 for _, t in texts)
    filled = Counter()
    for p in pieces:
        filled[p.sequence_id] += p.length
    assert sum(n < 64 for n in filled.values()) <= 1 and max(filled.values()) == 64


def test_licences_are_stated_or_inherited(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.txt", "prose"), ("a/b/y.txt", "text\n# Licensed under the Apache License, Version 2.0."),
        ("a/b/d/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("a/b/d/z", None), ("other/q", ""), (None, "the license of the driver"),
    ], "path string, text string").withColumn("licence", F.lit("clash"))
    rows = {r.path: r for r in licences.licences(files).collect()}
    assert [rows[p].licence for p in ("a/LICENSE", "a/b/c/x.txt", "a/b/y.txt", "a/b/d/z", "other/q", None)] == ["MIT", "MIT", "Apache-2.0", "GPL-3.0", None, None]


def test_similar_vectors_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "TILE", 40)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 48))
    x = centres[rng.integers(12, size=150)] + rng.normal(size=(150, 48)) * rng.choice([0.1, 0.3], size=(150, 1))
    twins = [(910, [1.0, 2.0]), (911, [2.0, 4.0]), (912, [2.0, -1.0]), (913, [5.0])]
    odd = [(900, None), (901, [0.0] * 48), (902, [float("nan")] * 48), (903, [None] * 48), (904, []), (None, [1.0] * 48)]
    table = spark.createDataFrame([(i, list(map(float, v))) for i, v in enumerate(x)] + odd + twins, "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    roots = smallest_ids(list(range(150)), lambda i, j: near[i, j])
    expected = {(i, int(near[i].sum()), roots[i], roots[i] == i) for i in range(150)} | {(i, 0, i, True) for i, _ in odd}
    expected |= {(910, 1, 910, True), (911, 1, 910, False), (912, 0, 912, True), (913, 0, 913, True)}
    assert near.any() and set(map(tuple, similar_vectors.similar_vectors(table).collect())) == expected
    assert similar_vectors.similar_vectors(table.where("false")).count() == 0

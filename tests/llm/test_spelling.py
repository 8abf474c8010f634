"""Spelling variants against a comparison of all pairs of words.

All words are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest

from marketbars.llm import spelling


def is_one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(words):
    n = {w: k for w, k in Counter(words).items() if w and len(w) >= 6 and k >= 5}
    found = {}
    for word in n:
        near = [w for w in n if is_one_edit(word, w)]
        best = min(near, key=lambda w: (-n[w], w), default=None)
        form = best if best and n[best] >= 5 * n[word] else None
        found[word] = form, n[word], len(near), n.get(form)
    for word, (form, *rest) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        yield (word, form, root, *rest)


@pytest.fixture(scope="module")
def words():
    draw = random.Random(5)
    stems = ["letter", "lettre", "banana", "пример", "strasse", "éclairé", "aaaaaaaa", "x" * 3000]
    found = []
    for times in (150, 30, 6, 5, 4):
        for stem in stems:
            for _ in range(3 if times < 150 else 1):
                at = draw.randrange(len(stem))
                edits = [stem, stem[:at] + stem[at + 1 :], stem[:at] + "é" + stem[at:], stem[:at] + "n" + stem[at + 1 :]]
                found += [edits[0] if times == 150 else draw.choice(edits)] * times
    return [*found, None, "", "", "short", *["short"] * 9]


def test_variants_equal_a_comparison_of_all_pairs(spark, words):
    rows = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n long, root string")
    got = spelling.spelling_variants(rows)
    assert sorted(map(tuple, got.collect())) == sorted(plain(words))
    assert spelling.spelling_variants(rows.where("false")).count() == 0


@pytest.mark.parametrize("leaf, sample", [(2, 1000), (3, 20)])
def test_split_trees_find_the_same_words(spark, words, leaf, sample):
    counts = spark.createDataFrame([(w, n) for w, n in Counter(words).items() if w], "word string, n long")
    found = spelling.near_words(counts, leaf, sample).select("word", "n_near", "near").collect()
    whole = spelling.near_words(counts).select("word", "n_near", "near").collect()
    assert sorted(found) == sorted(whole) and found


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Über-ÉTÉ x2y, naïve"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling.words_of(docs).collect()] == ["Über", "ÉtÉ", "x", "y", "naïve"]

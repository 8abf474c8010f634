"""Licences of files: stated in the file, or inherited from the nearest directory above.

Notices are recognised by the TF-IDF cosine between templates and runs of words
of the file, across line breaks. A run is taken wherever a telling word of a
template occurs, so that the word stands in the run where it stands in the
template. Bare names, such as "MIT License", count only as a whole line. How
common a word of the templates is, is counted over all files; any other word
weighs as their average. SPDX tags are read as they are. Files named like a
licence file speak for their directory and all directories below that have none.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Usual notices of public licences in source headers, and sentences of the licences themselves.
NOTICES = (
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-2.0", "GNU General Public License version 2 as published by the Free Software Foundation"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
)
#: Names that state a licence where they fill a line, in any order of the words.
TITLES = (
    ("MIT", "MIT License"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "License: Apache-2.0"),
    ("GPL-2.0", "License: GPL-2.0"),
    ("GPL-3.0", "License: GPL-3.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
)
LICENCE_FILES = ("license", "licence", "copying", "license.txt", "licence.txt", "license.md", "licence.md", "copying.txt")
#: Words that turn a notice around when they stand in it or up to two words before; "t" as in "isn't".
DENIALS = ("not", "no", "never", "nor", "neither", "t")
_WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
_SPDX = r"SPDX-License-Identifier:[ \t]*\(?([A-Za-z0-9.+-]+(?:[ \t]+(?:OR|AND|WITH)[ \t]+[A-Za-z0-9.+-]+)*)"


class Template(NamedTuple):
    """A notice as words, and as a sparse vector of length 1."""

    licence: str
    words: list[str]
    vector: dict[str, float]


def words_of(notice: str) -> list[str]:
    return re.findall(_WORD, notice.lower())


def word_weights(files: DataFrame, words: list[str]) -> dict[str, float]:
    """Inverse document frequency of ``words`` over the texts of all files."""
    held = F.array_intersect(F.split(F.lower("text"), "[^a-z0-9.-]+|[.-]+(?![a-z0-9])"), F.lit(words))
    counts = files.select(F.explode(held).alias("word")).groupBy("word").count()
    seen = {row["word"]: row["count"] for row in counts.collect()}  # as many rows as the templates have words
    total = files.count()
    return {word: math.log((1 + total) / (1 + seen.get(word, 0))) + 1 for word in words}


def templates(notices: tuple[tuple[str, str], ...], weights: dict[str, float]) -> list[Template]:
    out = []
    for name, notice in notices:
        words = words_of(notice)
        vector = {w: n * weights[w] for w, n in Counter(words).items()}
        norm = math.sqrt(sum(x * x for x in vector.values()))
        out.append(Template(name, words, {w: x / norm for w, x in vector.items()}))
    return out


def telling_words(template: Template, threshold: float) -> list[str]:
    """Words of which a run must hold one to reach ``threshold`` with the template.

    The other words together have a norm below the threshold.
    """
    found, rest = [], 1.0
    for word, x in sorted(template.vector.items(), key=lambda item: (-item[1], item[0])):
        if rest < threshold**2 - 1e-9:
            break
        found.append(word)
        rest -= x * x
    return found


def _bound(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _map(values: dict[str, float]) -> Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])


def _any_word(words: set[str]) -> str:
    return r"(?i)(?<![a-z0-9])(" + "|".join(map(re.escape, sorted(words))) + ")(?![a-z0-9])"


def _cosine(words: Column, vector: Column, weights: dict[str, float]) -> Column:
    """Cosine between ``vector`` and the TF-IDF vector of ``words``."""
    known, other = _map(weights), sum(weights.values()) / len(weights)

    def weight(word: Column) -> Column:
        return F.coalesce(F.try_element_at(known, word), F.lit(other))

    def square(word: Column) -> Column:
        return F.size(F.filter(words, lambda w: w == word)) * weight(word) * weight(word)

    norm = F.sqrt(F.aggregate(words, F.lit(0.0), lambda total, w: total + square(w)))
    shared = F.filter(words, lambda w: F.map_contains_key(vector, w))
    dot = F.aggregate(shared, F.lit(0.0), lambda total, w: total + weight(w) * F.element_at(vector, w))
    return F.round(F.try_divide(dot, norm), 6)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))


def noticed(text: str, known: list[Template], weights: dict[str, float], threshold: float) -> Column:
    """The (similarity, licence) of the run of words in ``text`` that is most like a template."""
    places: dict[str, list[Column]] = {}
    for template in known:
        for word in telling_words(template, threshold):
            for at in (i for i, w in enumerate(template.words) if w == word):
                places.setdefault(word, []).append(F.struct(
                    F.lit(template.licence).alias("licence"), F.lit(at).alias("at"), F.lit(len(template.words)).alias("length"),
                    _map(template.vector).alias("vector"),
                ))
    by_word = F.create_map(*[x for word, found in places.items() for x in (F.lit(word), F.array(*found))])

    def best(words: Column) -> Column:
        def runs(word: Column, place: Column) -> Column:
            def compared(template: Column) -> Column:
                start = place - template.at
                run = F.slice(words, F.greatest(start, F.lit(0)) + 1, template.length + F.least(start, F.lit(0)))
                before = F.slice(words, F.greatest(start - 2, F.lit(0)) + 1, F.greatest(F.least(start, F.lit(2)), F.lit(0)))
                denied = F.exists(F.concat(before, run), lambda w: w.isin(*DENIALS) & ~F.map_contains_key(template.vector, w))
                similarity = _bound(run, lambda found: _cosine(found, template.vector, weights))
                return F.struct(F.when(~denied, similarity).alias("similarity"), template.licence.alias("licence"))

            return F.array_max(F.transform(F.try_element_at(by_word, word), compared))

        return F.array_max(F.transform(words, runs))

    return F.when(F.col(text).rlike(_any_word(set(places))), _bound(_words(F.col(text)), best))


def titled(text: str, known: list[Template], weights: dict[str, float], threshold: float) -> Column:
    """The (similarity, licence) of the line of ``text`` that is most like a template."""
    telling = _any_word({word for template in known for word in telling_words(template, threshold)})
    # A longer line has too many other words to be like a name.
    short = rf"^[^A-Za-z0-9]*([A-Za-z0-9.-]+[^A-Za-z0-9]*){{1,{2 * max(len(t.words) for t in known)}}}$"
    vectors = F.array(*[F.struct(F.lit(t.licence).alias("licence"), _map(t.vector).alias("vector")) for t in known])

    def best(words: Column) -> Column:
        return F.array_max(F.transform(vectors, lambda t: F.struct(
            F.when(~F.arrays_overlap(words, F.lit(list(DENIALS))), _cosine(words, t.vector, weights)).alias("similarity"),
            t.licence.alias("licence"),
        )))

    lines = F.filter(F.split(text, r"\R"), lambda line: (F.length(line) < 100) & line.rlike(telling) & line.rlike(short))
    return F.when(F.col(text).rlike(telling), F.array_max(F.transform(lines, lambda line: _bound(_words(line), best))))


def stated_licence(
    files: DataFrame, notices: tuple[tuple[str, str], ...], titles: tuple[tuple[str, str], ...], threshold: float
) -> Column:
    """The licence that ``text`` states best, as (similarity, licence), or null.

    An SPDX tag comes before any notice, and has similarity 1. Of equal
    similarities, the last name in the alphabet wins.
    """
    weights = word_weights(files, sorted({w for _, notice in notices + titles for w in words_of(notice)}))
    tag = F.nullif(F.regexp_extract("text", _SPDX, 1), F.lit(""))
    found = F.greatest(
        noticed("text", templates(notices, weights), weights, threshold), titled("text", templates(titles, weights), weights, threshold)
    )
    return F.when(tag.isNotNull(), F.struct(F.lit(1.0).alias("similarity"), tag.alias("licence"))).otherwise(
        _bound(found, lambda best: F.when(best.similarity >= threshold, best))
    )


def licences(
    files: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, titles: tuple[tuple[str, str], ...] = TITLES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add licences to the rows of ``files`` (path, text); ``text`` is dropped.

    New columns, which replace any of the same names: ``stated``, the licence
    that the file itself states; ``similarity`` to its template; ``inherited``,
    that of the nearest directory at or above the file's own with a licence
    file; ``licence``, the stated one or else the inherited one. If several
    files speak for a directory, the clearest statement counts. A null or empty
    text states nothing; a null path inherits nothing.
    """
    own = stated_licence(files, notices, titles, threshold)
    kept = [c for c in files.columns if c not in ("text", "stated", "similarity", "inherited", "licence")]
    folder = F.regexp_extract("path", "^(.*)/[^/]*$", 1)
    scanned = files.withColumn("_own", own).select(
        *[F.col(f"`{c}`") for c in kept], F.col("_own.licence").alias("stated"), F.col("_own.similarity").alias("similarity"),
        folder.alias("_folder"),
    )
    name = F.lower(F.substring_index("path", "/", -1))
    speaking = (
        scanned.where(name.isin(*LICENCE_FILES) & F.col("stated").isNotNull()).groupBy(F.col("_folder").alias("above"))
        .agg(F.max(F.struct("similarity", "stated")).alias("best")).select("above", F.col("best.stated").alias("inherited"))
    )
    # Each folder looks upwards once, however many files it holds.
    steps = F.split("_folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    upwards = scanned.where("_folder is not null").select("_folder").distinct().select("_folder", F.explode(F.array_distinct(above)).alias("above"))
    nearest = upwards.join(speaking, "above").groupBy("_folder").agg(F.max_by("inherited", F.length("above")).alias("inherited"))
    return (
        scanned.join(nearest, "_folder", "left").drop("_folder")
        .withColumn("licence", F.coalesce("stated", "inherited"))
    )

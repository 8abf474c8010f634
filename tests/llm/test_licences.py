"""Licence notices as they stand in source trees, and sentences that only resemble them.

The headers quote public licences; all other texts are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketbars.llm import licences

GNU_HEADER = """/*
 * This program is free software{mark} you can redistribute it and/or modify
 * it under the terms of the GNU {kind}General Public License as published by
 * the Free Software Foundation; either version {version} of the License, or
 * (at your option) any later version.
 */"""
STATED = [
    ("SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
    ("// SPDX-License-Identifier: (GPL-2.0-only OR MIT)\nint x;", "GPL-2.0-only OR MIT"),
    ("# MIT License\n\nCopyright (c) 2020 Somebody", "MIT"),
    ("name: tool\nlicense: MIT\nsize: 3", "MIT"),
    ("Copyright Somebody\nPermission is hereby granted, free of\ncharge, to any person obtaining a copy\nof this software and more", "MIT"),
    (GNU_HEADER.format(mark=";", kind="", version=2), "GPL-2.0"),
    (GNU_HEADER.format(mark=":", kind="", version=3), "GPL-3.0"),
    (GNU_HEADER.format(mark=";", kind="Lesser ", version="2.1"), "LGPL-2.1"),
    (GNU_HEADER.format(mark=";", kind="Lesser ", version=3), "LGPL-3.0"),
    (GNU_HEADER.format(mark=";", kind="Affero ", version=3), "AGPL-3.0"),
    ("it under the terms of the GNU General Public License version 2 as\npublished by the Free Software Foundation.", "GPL-2.0"),
    ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright", "GPL-3.0"),
    ("                                 Apache License\n                           Version 2.0, January 2004\n", "Apache-2.0"),
    ('   Licensed under the Apache License, Version 2.0 (the "License");\n   you may not use this file except in compliance', "Apache-2.0"),
    ("A long line of prose that goes on for a while, then says it is licensed under the Apache License, Version 2.0, and goes on.", "Apache-2.0"),
    ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that", "BSD-2-Clause"),
    ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that\n"
     "Neither the name of Somebody nor the names of its\ncontributors may be used to endorse or promote products derived from\nthis software", "BSD-3-Clause"),
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ("This file is not licensed under the MIT License; all rights reserved by Acme", None),
    ("It isn't released under the MIT License.", None),
    ("This work is not licensed under the GNU General Public License, version 3.", None),
    ("He was released from MIT under a new license that day in Boston", None),
    ("The version of the story that the public read was published by a foundation in June.", None),
    ("He lost his driving license.", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("others", [0, 3000])
def test_notices_are_found_and_lookalikes_are_not(spark, others):
    files = spark.createDataFrame([(f"{i}/x", text) for i, (text, _) in enumerate(STATED)], "path string, text string")
    prose = spark.range(others).selectExpr("concat('p', id, '/x') as path", "concat('the story of a man under the sea, part ', id) as text")
    rows = {r.path: r for r in licences.licences(files.union(prose)).where("path not like 'p%' or licence is not null").collect()}
    assert [(text, rows[f"{i}/x"].stated) for i, (text, _) in enumerate(STATED)] == STATED
    assert len(rows) == len(STATED)


def test_odd_tables(spark):
    text = "word " * 200_000 + "Released under the\nMIT License. " + "licensed " * 1000
    files = spark.createDataFrame([("a/COPYING", text), ("a/b/x", "prose"), ("a/b/x", "prose")], "path string, text string").withColumns(
        {"stated": F.lit(1), "above": F.lit(2), "similarity": F.lit("s")}
    )
    rows = licences.licences(files).collect()
    assert sorted((r.path, r.licence, r.above) for r in rows) == [("a/COPYING", "MIT", 2), ("a/b/x", "MIT", 2), ("a/b/x", "MIT", 2)]
    assert licences.licences(files.where("false")).count() == 0

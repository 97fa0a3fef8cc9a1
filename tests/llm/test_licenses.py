"""Licence notices are found, named and confirmed; ordinary lines are not."""

from __future__ import annotations

import random

from wordspace.llm.licenses import license_notices


def test_notices(table):
    rng = random.Random(3)
    words = ["river", "stone", "the", "under", "version", "work", "is", "of", "released", "lamp", "to", "green"]
    notices = {"mit": "Released under the MIT License.", "gpl": "This work is licensed under the GNU General Public License, version 3.",
               "reserved": "All rights reserved.", "cc-by-nc": "Licensed under CC BY-NC 4.0.", "apache": "Licensed under the Apache License, Version 2.0."}
    rows, expected = [], set()
    for i in range(300):
        lines = [" ".join(rng.choices(words, k=rng.randrange(3, 30))) for _ in range(4)]
        if i % 6 == 0:
            family = rng.choice(sorted(notices))
            lines[2] = notices[family]
            expected.add((i, 2, family))
        rows.append((i, "\n".join(lines), 0))
    rows += [(900, None, 0), (901, "", 0), (902, "\n\n", 0)]
    found = license_notices(table(rows, "doc_id long, text string, line int")).collect()
    assert {(r.doc_id, r.line, r.family) for r in found} == expected
    assert all(r.confirmed for r in found)


def test_empty_table(table):
    assert license_notices(table([], "doc_id long, text string")).count() == 0


def test_families_are_told_apart(table):
    """Notices of families that the classifier doesn't know stay unknown, and wrapped lines are read as one. All texts are made up for the test."""
    rng = random.Random(4)
    words = ["river", "stone", "the", "under", "version", "work", "is", "of", "released", "lamp", "to", "green"]
    rows = [(i, "\n".join(" ".join(rng.choices(words, k=rng.randrange(3, 30))) + "." for _ in range(4))) for i in range(300)]
    wrapped = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
               "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.")
    rows += [(1000, "The lamp is green.\nLicensed under the Eclipse Public License 2.0"), (1001, "GNU Lesser General Public License, version 2.1"),
             (1002, "This file is provided under the terms of the ISC License"), (1003, f"A green stone.\n\n{wrapped}\nThe river."), (1004, "Licensed under CC BY-SA 4.0.")]
    found = {r.doc_id: (r.line, r.family, r.confirmed) for r in license_notices(table(rows, "doc_id long, text string")).collect()}
    assert found == {1000: (1, "unknown", False), 1001: (0, "lgpl", True), 1002: (0, "unknown", False), 1003: (2, "gpl", True), 1004: (0, "unknown", False)}


def test_repeated_rows_and_rows_without_id(table):
    rows = [(None, "All rights reserved."), (5, "Released under the MIT License."), (5, "Released under the MIT License.")]
    found = sorted((str(r.doc_id), r.family) for r in license_notices(table(rows, "doc_id long, text string")).collect())
    assert found == [("5", "mit"), ("5", "mit"), ("None", "reserved")]

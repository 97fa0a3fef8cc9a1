"""Repeated passages go, first occurrences and short formulas stay."""

from __future__ import annotations

from wordspace.llm.line_dedup import without_repeats

LONG = "one two three four five six seven eight nine ten"


def run(table, rows, **options):
    found = without_repeats(table(rows, "doc_id long, text string"), **options).collect()
    return {r.doc_id: (r.text, [(s.start, s.end) for s in r.removed]) for r in found}


def test_first_occurrence_stays(table):
    rows = [(1, f"start a\n{LONG}\nend a"), (2, f"start b\n{LONG.upper()}!\nend b"), (3, LONG), (4, "unlike")]
    found = run(table, rows, min_words=10)
    assert found[1] == (rows[0][1], [])
    assert found[2] == ("start b\nend b", [(8, 8 + len(LONG) + 1)])
    assert found[3] == ("", [(0, len(LONG))])
    assert found[4] == ("unlike", [])


def test_passage_of_short_lines(table):
    poem = "a b c d\n\ne f g h\ni j k l"
    rows = [(1, poem), (2, f"x\n{poem}\n\ny"), (3, "x y z\na b c d\nz")]
    found = run(table, rows, min_words=12)
    assert found[2] == ("x\n\ny", [(2, 2 + len(poem))])
    assert found[3] == (rows[2][1], [])


def test_passage_within_lines_that_differ(table):
    passage = "One two three four five. Six seven eight nine ten eleven!"
    rows = [(1, f"Start a. {passage} End a."), (2, f"Start b. {passage} End b.\nlast"), (3, "x y. One two three four five.\nSix seven eight nine ten eleven! z"),
            (4, f"{passage}\nnew"), (5, "Start c. One two three four five. End c.")]
    found = run(table, rows, min_words=10)
    assert found[1] == (rows[0][1], [])
    assert found[2] == ("Start b. End b.\nlast", [(8, 9 + len(passage))])
    assert found[3] == ("x y.\n z", [(4, 5 + len(passage))])
    assert found[4] == ("new", [(0, len(passage))])
    assert found[5] == (rows[4][1], [])


def test_repeats_within_a_document(table):
    text = "\n".join(["same words here"] * 5)
    assert run(table, [(7, text)], min_words=12) == {7: ("same words here", [(16, len(text))])}


def test_odd_rows(table):
    rows = [(None, LONG), (5, LONG), (5, LONG), (6, None), (8, ""), (9, "...\n...")]
    found = without_repeats(table([(*r, 1, "x") for r in rows], "doc_id long, text string, removed int, line string"), 5).collect()
    assert len(found) == len(rows)
    assert {r.text for r in found if r.doc_id in (None, 5)} == {LONG}
    assert [r.text for r in sorted((r for r in found if r.doc_id and r.doc_id > 5), key=lambda r: r.doc_id)] == [None, "", "...\n..."]
    assert without_repeats(table([], "doc_id long, text string")).count() == 0

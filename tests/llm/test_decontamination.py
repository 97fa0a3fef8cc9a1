"""Benchmark hits equal those of comparing every window with every position."""

from __future__ import annotations

import random
import re

import pytest

from wordspace.llm import decontamination
from wordspace.llm.decontamination import contained_items


def words(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def expected(documents, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item) if item is not None else None)
    out = {}
    for doc, text in documents:
        w, hit, found = words(text), set(), set()
        for i in range(len(w)):
            for n in range(1, 11):
                if i + n <= len(w) and tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        out[doc] = len(w), len(hit), sorted(found - {None})
    return out


@pytest.mark.parametrize("block_words", [1 << 20, 40])
def test_equals_comparing_everything(table, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(decontamination, "PIECE_WORDS", 7 if block_words == 40 else 1 << 16)
    rng = random.Random(7)
    vocabulary = ["a", "b", "C", "dé", "É", "x1"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 3, 5, 9, 10, 11, 14, 25])))) for i in range(5, 17)]
    items = [x for x in items if len(words(x[1])) > 2] + [(3, "only here"), (30, None), (31, "- !"), (None, "no id at all"), (40, items[0][1])]
    documents = []
    for i in range(60):
        w = rng.choices(vocabulary, k=rng.randrange(60))
        for _ in range(rng.randrange(3)):
            copied = (rng.choice(items)[1] or "").split()
            cut = rng.randrange(3)
            at = rng.randrange(len(w) + 1)
            w[at:at] = copied[cut:]
        documents.append((i, rng.choice([" ", ", ", "\n"]).join(w).upper() if i % 3 == 0 else "-".join(w)))
    documents += [(100, None), (101, ""), (102, "Only, HERE"), (103, "no id at all")]
    rows = contained_items(table(documents, "doc_id long, text string"), table(items, "item_id long, text string")).collect()
    found = {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.spans), r["items"]) for r in rows}
    assert len(rows) == len(documents)
    assert found == expected(documents, items)


def test_empty_tables(table):
    none = table([], "item_id long, text string")
    rows = contained_items(table([(1, "a b"), (1, "a b")], "doc_id long, text string"), none).collect()
    assert [(r.n_words, r.spans, r["items"]) for r in rows] == [(2, [], [])] * 2
    assert contained_items(table([], "doc_id long, text string"), none).count() == 0

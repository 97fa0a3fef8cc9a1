"""Near-duplicate groups equal those of a comparison of all pairs."""

from __future__ import annotations

import random
import re

from wordspace.llm.jaccard_join import near_duplicates


def shingles(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def groups(rows):
    sets = {i: shingles(t) for i, t in rows}
    low = {i: i for i in sets}

    def find(i):
        while low[i] != i:
            i = low[i]
        return i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                low[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


def varied(rng, copies):
    """Texts of 1 to 300 made-up words with edited copies of some of them."""
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.choice([1, 2, 4, 5, 6, 8, 12, 20, 45, 120, 300]))
        texts.append(" ".join(words))
        for _ in range(rng.randrange(copies)):
            edited = list(words)
            for _ in range(rng.randrange(1 + len(words) // 25)):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            texts.append("  ".join(edited[rng.randrange(2) :]))
    return texts


def check(table, texts):
    rows = list(enumerate(texts))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table(rows, "doc_id long, text string")).collect()}
    assert found == groups(rows)


def test_equals_all_pairs(table):
    check(table, varied(random.Random(5), 6))


def test_short_texts_and_edges(table):
    rng = random.Random(9)
    few = ["a", "b"]
    texts = [" ".join(rng.choices(few, k=rng.randrange(12))) for _ in range(120)]
    check(table, [*texts, None, "", " \t\n", "A b A b A", "a B a b a", "é É", "É é"])


def test_group_larger_than_a_block(table, monkeypatch):
    monkeypatch.setattr("wordspace.llm.jaccard_join.BLOCK_SETS", 4)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(40):
        words = list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(60)] = f"x{rng.randrange(1000)}"
        texts.append(" ".join(words))
    check(table, texts)


def test_empty_table_and_missing_ids(table):
    assert near_duplicates(table([], "doc_id long, text string")).count() == 0
    rows = [(None, "one two three"), (None, None), (4, "one two three"), (4, "one two three")]
    found = near_duplicates(table([(*r, 0) for r in rows], "doc_id long, text string, component_id int")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 4), (4, 4), (4, 4)]

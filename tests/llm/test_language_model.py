"""Scores equal those of counting and backing off word by word."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wordspace.llm import language_model
from wordspace.llm.language_model import score_documents, score_texts


def tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return ["<end>", *re.findall(r"[^\x20\x09-\x0D]+", lower), "<end>"]


class Model:
    def __init__(self, texts, order, discount):
        self.counts, self.states, self.followers, self.discount, self.order = Counter(), Counter(), Counter(), discount, order
        for text in map(tokens, texts):
            for i in range(1, len(text)):
                for width in range(1, min(order, i + 1) + 1):
                    gram = tuple(text[i - width + 1 : i + 1])
                    self.followers[gram[:-1]] += not self.counts[gram]
                    self.counts[gram] += 1
                    self.states[gram[:-1]] += 1
        self.total, self.words = self.states[()], sum(len(g) == 1 for g in self.counts)

    def chance(self, state, word):
        if not state:
            return (self.counts[(word,)] + 0.5) / (self.total + 0.5 * (self.words + 1))
        shorter = self.chance(state[1:], word)
        if not self.states[state]:
            return shorter
        return (max(self.counts[(*state, word)] - self.discount, 0) + self.discount * self.followers[state] * shorter) / self.states[state]

    def row(self, text):
        text = tokens(text)
        base = sum(math.log10(self.chance((), w)) for w in text[1:])
        score = sum(math.log10(self.chance(tuple(text[max(0, i - self.order + 1) : i]), text[i])) for i in range(1, len(text)))
        return len(text) - 1, sum(self.counts[(w,)] > 0 for w in text[1:]), self.total, base, score


TEXTS = ["the cat sat on the mat", "The cat  sat", None, "", "the\tdog sat on\nthe cat", "the cat sat", "a", "é É the", "unheard of words", "sat " * 3000, " ", "the cat sat"]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_equals_word_by_word(table, monkeypatch, order):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 500)
    monkeypatch.setattr(language_model, "PART_KEYS", 40)
    rows = [(i, text, i % 3 == 0, "x") for i, text in enumerate(TEXTS)] + [(None, "the cat", None, "x"), (1, TEXTS[1], False, "x")]
    model = Model([text for _, text, training, _ in rows if training], order, 0.8)
    df = table(rows, "doc_id long, text string, training boolean, score string")
    found = sorted(map(tuple, score_texts(df, df.training, order, 0.8).collect()), key=str)
    wanted = sorted(((i, *model.row(text)) for i, text, _, _ in rows), key=str)
    assert [r[:4] for r in found] == [r[:4] for r in wanted]
    assert [r[4:] for r in found] == [pytest.approx(r[4:]) for r in wanted]
    if order > 1:
        every = [g[0] for g in model.counts if len(g) == 1]
        assert sum(model.chance(("the",), w) for w in [*every, "unseen"]) == pytest.approx(1)


def test_nothing_to_learn_from(table):
    df = table([(1, "a b"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.score) for r in score_texts(df, F.lit(False)).collect()}
    assert found == {1: (3, 0, 0, 0.0), 2: (1, 0, 0, 0.0)}
    assert score_texts(df.limit(0), F.lit(True)).count() == 0


def test_held_out_texts_gain(spark, sf):
    """On texts it hasn't seen, the model beats the words' own frequencies."""
    held = score_documents(spark, sf).where("held_out").agg(F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert held[2] > 100 and held[0] > 0.98 * held[1]

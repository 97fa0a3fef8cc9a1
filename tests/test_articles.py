"""Article text and corpus size against plain-Python versions of the rules,
over every current article of the sf0.01 tables."""

from __future__ import annotations

import html
import re
from collections import Counter

import pytest

from wordspace.plans import corpora

TOKEN = re.compile(r"[a-z](?:[^ \n]*[a-z])?")


def tokens(text):
    return TOKEN.findall(text.lower()) if text is not None else []


def plain(markup: str) -> str:
    """The markup rules, one Python regular expression per rule."""
    t = re.sub(r"<!--.*?-->", "", markup, flags=re.S)
    t = re.sub(r"<ref\b[^>]*/>", "", t, flags=re.S | re.I)
    t = re.sub(r"<ref\b[^>]*>.*?</ref\s*>", "", t, flags=re.S | re.I)
    while True:
        t2 = re.sub(r"\{\{(?:(?!\{\{|\}\}).)*\}\}", "", t, flags=re.S)
        if t2 == t:
            break
        t = t2
    while True:
        t2 = re.sub(r"\{\|(?:(?!\{\||\|\}).)*\|\}", "", t, flags=re.S)
        if t2 == t:
            break
        t = t2
    t = re.sub(r"\[\[\s*(?:file|image|category)\s*:(?:[^\[\]]|\[\[[^\[\]]*\]\])*\]\]", "", t, flags=re.I)
    t = re.sub(r"\[\[(?:[^\[\]|]*\|)?([^\[\]]*)\]\]", r"\1", t)
    t = re.sub(r"\[https?://[^\s\]]*\s+([^\]]*)\]", r"\1", t)
    t = re.sub(r"https?://[^\s<>\[\]{}|\"]+", "", t)
    t = re.sub(r"</?[A-Za-z][^>]*>", "", t)
    t = re.sub(r"'{2,}", "", t)
    t = re.sub(r"^=+|=+$", "", t, flags=re.M)
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&nbsp;", "\xa0"), ("&ndash;", "–"),
                    ("&middot;", "\xb7")):
        t = t.replace(ent, ch)
    t = re.sub(r"&#[xX]?[0-9a-fA-F]+;", lambda m: html.unescape(m.group(0)), t)
    return t.replace("&amp;", "&")


@pytest.fixture(scope="module")
def current(spark, sf):
    return {r.page_id: r for r in corpora.article_filter(spark, sf).collect()}


def test_article_text_tokens_match_rules(spark, sf, current):
    got = {r.page_id: r.text for r in corpora.article_text(spark, sf).collect()}
    assert set(got) == set(current)
    for pid, r in current.items():
        want = r.title + "\n" + plain(r.markup)
        assert tokens(got[pid]) == tokens(want), pid


def test_corpus_size_matches_recount(spark, sf):
    docs = corpora.training_corpus(spark, sf).collect()
    report = {r.origin: r for r in corpora.corpus_size_report(spark, sf).collect()}
    for origin in ("wiki", "crawl", "all"):
        rows = [d for d in docs if origin == "all" or d.origin == origin]
        counts = Counter(w for d in rows for w in tokens(d.text))
        kept = {w: n for w, n in counts.items() if n >= 30}
        r = report[origin]
        assert (r.n_docs, r.n_tokens, r.n_words, r.n_kept_words, r.n_kept_tokens) == (
            len(rows), sum(counts.values()), len(counts), len(kept), sum(kept.values()))

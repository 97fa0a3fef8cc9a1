"""Text rules: splitting, the trainer's tokenizer, stricter tokens, markup and HTML."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wordspace.functions import text as T

SPLIT_CASES = [
    ("Hello, World!", ["Hello,", "World!"], ["hello", "world"], ["hello", "world"]),
    ("a  b\nc ", ["a", "", "b", "c"], ["a", "", "b", "c"], ["a", "b", "c"]),
    (" a", ["", "a"], ["", "a"], ["a"]),
    ("end 42", ["end", "42"], ["end", ""], ["end"]),
    ("don't e-mail u.s.a.", ["don't", "e-mail", "u.s.a."], ["don't", "e-mail", "u.s.a"], ["don't", "e-mail", "u.s.a"]),
    ("123 x1y 4th", ["123", "x1y", "4th"], ["", "x1y", "th"], ["x1y", "th"]),
    ("café été naïve", ["café", "été", "naïve"], ["caf", "t", "naïve"], ["caf", "t", "naïve"]),
    ("a\tb c\r\nd", ["a\tb", "c\r", "d"], ["a\tb", "c", "d"], ["a\tb", "c", "d"]),
    ("", [""], [""], []),
    ("\n", [""], [""], []),
    ("\n\n", [""], [""], []),
    ("   ", [], [], []),
    (" \n ", [], [], []),
    ("a \r\n", ["a", "\r"], ["a", ""], ["a"]),
    (None, None, [], []),
]


@pytest.fixture(scope="module")
def cases(spark):
    rows = [(i, c[0]) for i, c in enumerate(SPLIT_CASES)]
    df = spark.createDataFrame(rows, "id int, text string")
    out = df.select("id", T.split_text(F.col("text")).alias("s"), T.tokenize_keep_empty(F.col("text")).alias("k"),
                    T.tokenize(F.col("text")).alias("t")).collect()
    return {r.id: r for r in out}


@pytest.mark.parametrize("i", range(len(SPLIT_CASES)))
def test_split_and_tokenize(cases, i):
    _, split, keep, tokens = SPLIT_CASES[i]
    r = cases[i]
    assert r.s == split
    assert r.k == keep
    assert r.t == tokens
    assert [x for x in r.k if x != ""] == r.t


def test_word_tokens(spark):
    df = spark.createDataFrame([("Café naïve don't e-mail x1y u.s.a (word), --a-- a--b z",), (None,)], "text string")
    got = [r[0] for r in df.select(T.word_tokens(F.col("text"))).collect()]
    assert got == [["café", "naïve", "don't", "e-mail", "word", "a", "z"], []]


def test_markup_to_text(spark):
    markup = ("A '''king''' is a [[monarch|ruler]].{{cite|{{x}}}}<!-- hidden --><ref name=\"a\">note</ref>\n"
              "== History ==\n{| class=\"t\"\n| 1 || 2\n|}\n[[File:K.jpg|thumb|A [[crown]] here]]"
              "[[Category:Kings]] See [https://example.org/x the site] or https://example.org/y."
              "<span>kept</span> &lt;b&gt; &ndash; &middot; &#233; &amp;amp; #REDIRECT [[Queen]]")
    df = spark.createDataFrame([("King", markup)], "title string, markup string")
    text = df.select(T.article_plain_text(F.col("title"), F.col("markup"))).first()[0]
    assert text.startswith("King\nA king is a ruler.")
    for gone in ["cite", "hidden", "note", "class", "crown", "Category", "https", "File", "'''", "=="]:
        assert gone not in text
    assert "the site" in text and "kept" in text and "<b>" in text
    assert "–" in text and "·" in text and "é" in text and "&amp;" in text
    assert "#REDIRECT Queen" in text


def test_html_text_and_lang(spark):
    html = ("<!DOCTYPE html>\n<HTML xml:lang='de' LANG='en_GB'><head><title>T &amp; U</title>"
            "<script>var s = '<p>' + x + '</p>';</script><style>p {}</style></head>"
            "<body><!-- c --><p>a&nbsp;b &copy; &#39;q&#39;  &#x41;</p>\n<script>open")
    df = spark.createDataFrame([(html,), ("<html lang=nl><p>x",), ("<html >",), (None,)], "html string")
    rows = df.select(T.html_lang(F.col("html")).alias("l"), T.html_to_text(F.col("html")).alias("t")).collect()
    assert [r.l for r in rows] == ["en", "nl", None, None]
    assert rows[0].t == "T & Ua b © 'q' A"

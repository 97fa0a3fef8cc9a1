"""Markup of any length and nesting is removed whole."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wordspace.functions.text import markup_to_text

CASES = {
    "caption": ("a[[File:x.png|thumb|" + "long " * 40_000 + "[[b|c]] [http://x.org d]]]z", "az"),
    "file in caption": ("a[[File:x.png|see [[File:y.png|thumb|the [[b|c]] d]] and [[e]] f]]z", "az"),
    "lone bracket": ("a[[Image:x.png|range [0, 1)]]z [[b|c]]", "az c"),
    "lone closing bracket": ("a[[File:x.png|range (0, 1] of [[b]]]]z", "az"),
    "links": ("[[a|b]] [[c]] [[Category:d|e]][[f|g]]", "b c g"),
    "long entity": ("a&#" + "0" * 50 + "65;&#x" + "0" * 90 + "42;z", "aABz"),
    "templates": ("a" + "{{t|" * 30 + "x" + "}}" * 30 + "z", "az"),
    "tables": ("a" + "{| b\n" * 5 + "x" + "|}" * 5 + "z", "az"),
    "entity": ("a&#0000000065;&#x000000042;z", "aABz"),
    "plain": ("a {b} | c } z", "a {b} | c } z"),
}


@pytest.mark.parametrize("name", CASES)
def test_markup(spark, name):
    markup, text = CASES[name]
    df = spark.createDataFrame([(markup,)], "m string")
    assert df.select(markup_to_text(F.col("m"))).first()[0] == text

"""Request parsing, status and ranking on hand-made vectors."""

from __future__ import annotations

from wordspace.operators import query_log

# Made-up three-dimensional vectors for the test.
VECTORS = {"man": [1, 0, 0], "woman": [0, 1, 0], "king": [1, 0, 2], "queen": [0, 1, 2],
           "boy": [2, 0, 0], "girl": [0, 3, 1], "apple": [-1, -1, 0], "void": [0, 0, 0]}


def served(spark):
    return spark.createDataFrame([(w, [float(x) for x in v]) for w, v in VECTORS.items()],
                                 "word string, vector array<float>")


def test_parse_rules(spark):
    exprs = ["man", "King - man + woman", "man + man", "king queen", "king + -man", "man - man", "e-mail",
             "king - zzz + yyy", "-man", "king +", "king--man", "", None, " ", "\t", "Tree -leaf+ stone"]
    df = spark.createDataFrame([(i, e) for i, e in enumerate(exprs)], "query_id long, expr string")
    parsed = {r.query_id: r for r in query_log.parse_expressions(df).collect()}
    assert (parsed[1].positive, parsed[1].negative) == (["king", "woman"], ["man"])
    assert (parsed[3].positive, parsed[3].negative) == (["king"], [])
    assert (parsed[4].positive, parsed[4].negative) == (["king", "man"], ["man"])
    assert (parsed[6].positive, parsed[6].negative) == (["e"], ["mail"])
    assert (parsed[7].positive, parsed[7].negative) == (["king", "yyy"], ["zzz"])
    assert (parsed[15].positive, parsed[15].negative) == (["tree", "stone"], ["leaf"])
    assert [parsed[i].malformed for i in (8, 9, 10, 13, 14)] == [True] * 5
    assert parsed[11].empty and parsed[12].empty and not parsed[11].malformed


def _python_parse(expr):
    """The parsing rule in plain Python, for comparison."""
    import regex
    if expr is None or expr == "":
        return "empty", None, None
    run = regex.compile(r"[\p{L}\p{N}_']+")

    def first_words(pieces):
        out = []
        for p in pieces:
            m = run.search(p)
            out.append(m.group(0).lower() if m else None)
        return out
    pos = first_words(expr.split("+"))
    neg = first_words(expr.split("-"))
    if any(w is None for w in pos) or any(w is None for w in neg):
        return "malformed", None, None
    return "ok", pos, neg[1:]


def test_parse_matches_plain_rule_on_random_expressions(spark):
    import random
    rng = random.Random(5)
    alphabet = list("abcXYZ09_'+- \t") + ["é", "Ü", "+", "-", " "]
    exprs = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(500)]
    df = spark.createDataFrame([(i, e) for i, e in enumerate(exprs)], "query_id long, expr string")
    got = {r.query_id: r for r in query_log.parse_expressions(df).collect()}
    for i, e in enumerate(exprs):
        kind, pos, neg = _python_parse(e)
        r = got[i]
        assert r.empty == (kind == "empty"), e
        assert r.malformed == (kind == "malformed"), e
        if kind == "ok":
            assert (r.positive, r.negative) == (pos, neg), e

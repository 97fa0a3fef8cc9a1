"""Blocked exact search equals a brute-force ranking, ties and exclusions included."""

from __future__ import annotations

import numpy as np

from wordspace.operators import similarity


def brute(qv, cv, ckeys, k, metric, excl):
    out = {}
    for i, q in enumerate(qv):
        rows = []
        for j, c in enumerate(cv):
            if ckeys[j] in excl.get(i, ()):
                continue
            if metric == "cosine":
                nq, nc = np.linalg.norm(q), np.linalg.norm(c)
                if nq == 0 or nc == 0:
                    continue
                s = round(float(q @ c / (nq * nc)), 6)
                rows.append((-s, ckeys[j], s))
            else:
                s = float(((q - c) ** 2).sum())
                rows.append((s, ckeys[j], s))
        rows.sort()
        out[i] = [(key, s) for _, key, s in rows[:k]]
    return out


def run(spark, metric):
    rng = np.random.default_rng(7)
    cv = rng.integers(-2, 3, size=(60, 4)).astype(float)   # small integers: many exact ties
    cv[5] = 0.0
    qv = rng.integers(-2, 3, size=(25, 4)).astype(float)
    qv[3] = cv[10]
    ckeys = [f"w{j:02d}" for j in range(len(cv))]
    excl = {i: [ckeys[i], ckeys[(i * 7) % 60]] for i in range(0, 25, 2)}
    q = spark.createDataFrame([(i, qv[i].tolist(), excl.get(i, [])) for i in range(len(qv))],
                              "_q long, _qv array<double>, _x array<string>")
    c = spark.createDataFrame([(ckeys[j], cv[j].tolist()) for j in range(len(cv))], "_c string, _cv array<double>")
    got = {}
    for r in similarity.top_k(q, c, 7, metric, rows_per_block=8).collect():
        got.setdefault(r["_q"], []).append((r["rank"], r["_c"], r["score"]))
    want = brute(qv, cv, ckeys, 7, metric, excl)
    for i in range(len(qv)):
        assert [(key, round(s, 9)) for _, key, s in sorted(got.get(i, []))] == \
               [(key, round(s, 9)) for key, s in want[i]]


def test_cosine_blocks_match_brute_force(spark):
    run(spark, similarity.COSINE)


def test_distance_blocks_match_brute_force(spark):
    run(spark, similarity.DIST2)


def test_self_search_with_duplicates_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    pts = rng.integers(-1, 2, size=(80, 3)).astype(float)   # many identical points
    keys = [f"p{i:02d}" for i in range(len(pts))]
    q = spark.createDataFrame([(keys[i], pts[i].tolist(), [keys[i]]) for i in range(len(pts))],
                              "_q string, _qv array<double>, _x array<string>")
    c = spark.createDataFrame([(keys[i], pts[i].tolist()) for i in range(len(pts))], "_c string, _cv array<double>")
    for metric in (similarity.DIST2, similarity.COSINE):
        got = {}
        for r in similarity.top_k(q, c, 9, metric, rows_per_block=16).collect():
            got.setdefault(r["_q"], []).append((r["rank"], r["_c"], r["score"]))
        want = brute(pts, pts, keys, 9, metric, {i: [keys[i]] for i in range(len(pts))})
        for i, key in enumerate(keys):
            assert [(c_, round(s, 9)) for _, c_, s in sorted(got.get(key, []))] == \
                   [(c_, round(s, 9)) for c_, s in want[i]]


def test_vectors_are_not_copied_for_each_block(spark):
    """What is written grows with the rows, not with the number of block pairs."""
    rng = np.random.default_rng(3)
    rows = [(f"w{i:03}", rng.normal(size=20).tolist()) for i in range(200)]
    points = spark.createDataFrame(rows, "word string, vector array<float>")
    q = points.select(points.word.alias("_q"), points.vector.alias("_qv"))
    found = similarity.blocked_scores(q, similarity.word_table(points), 3, rows_per_block=20)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "sequence(" not in plan and "CartesianProduct" in plan
    assert {r._q for r in found.collect()} == {word for word, _ in rows}


def test_few_candidate_blocks_return_lists():
    """A query gets a list from each block of candidates, so a large vocabulary makes few blocks."""
    assert similarity._block_counts(2_000_000, 240_000, similarity.ROWS_PER_BLOCK, 12, 5)[1] == 2
    assert similarity._block_counts(300, 100_000, similarity.ROWS_PER_BLOCK, 1, None)[1] == 7
    # Vectors of very different lengths, with groups of columns and a rest.
    rng = np.random.default_rng(5)
    cv = (rng.normal(size=(2500, 6)) * 10.0 ** rng.integers(-3, 4, size=(2500, 1))).astype(np.float32)
    qv, keys = cv[:150].astype(np.float64), list(range(2500))
    for metric in (similarity.COSINE, similarity.DIST2):
        found = [np.concatenate(column) for column in zip(*similarity._best_pairs(qv, None, cv, keys, 5, metric))]
        every = [np.concatenate(column) for column in zip(*similarity._best_pairs(qv, None, cv, keys, None, metric))]
        order = np.lexsort((every[1], -every[2] if metric == similarity.COSINE else every[2], every[0])).reshape(150, -1)[:, :5].ravel()
        assert all((a == b[order]).all() for a, b in zip(found, every))

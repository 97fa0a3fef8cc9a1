"""Learned toxicity scores separate held-out rows and see through disguises."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from wordspace.llm.toxicity import fold, folding, learn_toxicity, score_documents

# Made-up insults and filler, for the test only.
INSULTS = ["blorfhead", "snargling"]


def corpus(n=400):
    rng = random.Random(1)
    rows = []
    for i in range(n):
        words = [rng.choice(["river", "stone", "lamp", "green", "walks", "over"]) for _ in range(rng.randrange(5, 60))]
        toxic = i % 4 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
        elif i % 4 == 1:
            words[1:3] = ["snargling", "contest"]
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_disguises_exceptions_and_odd_rows(table):
    rows = corpus()
    model = learn_toxicity(table([r[:2] for r in rows], "doc_id long, text string"), table([(r[0], r[2]) for r in rows], "doc_id long, toxic int"))
    texts = [(1, "You BLORFHEAD!"), (2, "you bl0rfh3аd"), (3, "ｂｌｏｒｆｈｅａｄ you"), (4, "a snargling contest in town"),
             (5, "river lamp"), (6, None), (7, ""), (7, ""), (None, "blórfheads all")]
    scored = model.score(table([(*t, 9) for t in texts], "doc_id long, text string, toxicity int")).collect()
    found = {r.doc_id: r.toxicity for r in scored}
    assert len(scored) == len(texts) and all(0 <= r.toxicity <= 1 for r in scored)
    assert min(found[k] for k in (1, 2, 3, None)) >= 0.7
    assert max(found[k] for k in (4, 5, 6, 7)) < 0.3


def test_few_labels(table):
    rows = corpus(60)
    model = learn_toxicity(table([r[:2] for r in rows], "doc_id long, text string"), table([(r[0], r[2]) for r in rows], "doc_id long, toxic int"))
    scored = model.score(table([(1, "You blorfhead!"), (2, "river lamp")], "doc_id long, text string")).collect()
    assert {r.doc_id: r.toxicity >= 0.7 for r in scored} == {1: True, 2: False}


def test_without_labels(table):
    texts = table([(1, "a b")], "doc_id long, text string")
    model = learn_toxicity(texts, table([], "doc_id long, toxic int"))
    assert model.score(texts).first().toxicity < 0.7
    assert model.score(table([], "doc_id long, text string")).count() == 0


def test_folding_keeps_word_borders():
    assert fold("Lo5er,l1ly​x", folding()) == " ioser iiiyx "


def test_held_out_accuracy(spark, data_dir):
    sf = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{sf}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    rows = score_documents(spark, sf).where("held_out").join(labels, "doc_id")
    right = rows.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double")), F.avg(F.when(F.col("toxic") == 1, F.col("predicted")))).first()
    assert right[0] > 0.95 and right[1] > 0.8

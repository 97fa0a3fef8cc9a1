"""Find licence notices in documents with a trained paragraph classifier.

A logistic regression over words and word pairs names the licence family of
each paragraph; wrapped lines count as one paragraph. It is trained on known
wordings of notices, alone and amid ordinary paragraphs of the corpus. The
same wordings without what tells their family apart teach it what a notice of
another family looks like. How sure it must be of a family is set on families
left out of training in turn; below that a notice is of family `unknown`. A
prediction is confirmed where the paragraph holds most of one of the family's
wordings, and most of what tells that one from other families. Everything
runs as DataFrame operations.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordspace.llm.columns import once
from wordspace.sources.tables import read_table

#: Short notices by licence family, as projects and sites word them.
TEMPLATES = {
    "agpl": ["This work is licensed under the GNU Affero General Public License, version 3",
             "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "apache": ["Licensed under the Apache License, Version 2.0",
               "you may not use this file except in compliance with the License"],
    "bsd": ["Released under the BSD License", "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "lgpl": ["GNU Lesser General Public License, version 2.1",
             "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "mit": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "public-domain": ["This work is in the public domain", "dedicated to the public domain under CC0 1.0"],
    "reserved": ["All rights reserved"],
}
#: Classes of the classifier: no notice, a notice of another family, and the families.
CLASSES = ["none", "unknown", *sorted(TEMPLATES)]
#: Words that notices start with or soon hold.
NOTICE_WORDS = "licen[sc]|rights reserved|public domain|copyright|redistribut|permission"
#: Ordinary paragraphs that the classifier is trained on, and the documents they are drawn from.
ORDINARY_PARAGRAPHS, SAMPLED_DOCUMENTS = 5_000, 5_000
#: How often each wording is trained on by itself.
ALONE = 20
#: Families are left out of training in so many turns.
TURNS = 3
#: Share of ordinary paragraphs that may pass for notices, and of notices of left-out families that may pass for known ones.
FALSE_ALARMS, FALSE_FAMILIES = 0.001, 0.05
#: Share of a wording, and of what tells it from other families, that confirms a family.
CONFIRMED, DISTINCT = 0.6, 0.5


def template_terms(template: str) -> list[str]:
    """Words and pairs of a wording, as `with_terms` gives them."""
    words = re.findall(r"[a-z0]+", re.sub(r"\d", "0", template.lower()))
    return list(dict.fromkeys([*words, *map(" ".join, zip(words, words[1:], strict=False))]))


#: Each wording's family and terms.
WORDINGS = [(family, template_terms(t)) for family, texts in TEMPLATES.items() for t in texts]
VOCABULARY = sorted({term for _, terms in WORDINGS for term in terms})


def telling_terms(family: str, terms: list[str]) -> list[str]:
    """Those terms of a wording that no other family has."""
    others = {term for other, held in WORDINGS if other != family for term in held}
    return [t for t in terms if t not in others]


def share_of(terms: Column, wanted: list[str]) -> Column:
    """Share of the wanted terms that a paragraph holds."""
    return F.size(F.array_intersect(terms, F.array(*map(F.lit, wanted)))) / F.lit(len(wanted))


def paragraphs_of(documents: DataFrame) -> DataFrame:
    """Every paragraph that isn't blank: doc_id, line (its first, from 0) and text.

    A paragraph ends at a blank line, or where a line ends with a sentence.
    Lines keep their line feeds.
    """
    lines = documents.select("doc_id", once(F.transform(F.split(F.col("text").cast("string"), "\n"), lambda x: F.rtrim(F.rtrim(F.translate(x, "\r\t", "  "))))).alias("lines"))
    ends = F.filter(F.transform("lines", lambda x, i: F.when((x == "") | F.right(x, F.lit(1)).isin(*".!?…。！？") | (i == F.size("lines") - 1), i + 1)), lambda i: i.isNotNull())
    cut = lines.where("lines is not null").select("doc_id", "lines", once(ends).alias("ends"))
    starts = F.concat(F.array(F.lit(0)), F.slice("ends", F.lit(1), F.size("ends") - 1))
    joined = F.zip_with(starts, "ends", lambda a, b: F.struct(a.alias("line"), F.array_join(F.slice("lines", a + 1, b - a), "\n").alias("text")))
    return cut.select("doc_id", F.explode(joined).alias("p")).select("doc_id", "p.line", "p.text").where(F.trim("text") != "")


def with_terms(paragraphs: DataFrame) -> DataFrame:
    """Paragraphs and `terms`: those of their words and pairs that wordings of notices have; every digit counts as 0."""
    words = F.filter(F.split(F.translate(F.lower("text"), "123456789", "0" * 9), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    held = paragraphs.select("*", once(words).alias("words"))
    following = F.slice("words", 2, F.greatest(F.size("words"), F.lit(1)))
    pairs = F.array_compact(F.zip_with("words", following, lambda a, b: F.concat(a, F.lit(" "), b)))
    return held.select(*paragraphs.columns, once(F.array_intersect(F.concat("words", pairs), F.array(*map(F.lit, VOCABULARY)))).alias("terms"))


def training_rows(documents: DataFrame) -> DataFrame:
    """Rows to train on: terms, label (place in CLASSES), family whose wording it is, and whether the row is kept for setting limits.

    Ordinary paragraphs come from a bounded sample, drawn by hash; every
    second one gets a wording put into it.
    """
    spark = documents.sparkSession
    known = [(terms, CLASSES.index(family), family) for family, terms in WORDINGS]
    masked = [([t for t in terms if t not in telling_terms(family, terms)], 1, family) for family, terms in WORDINGS if family != "reserved"]
    wordings = spark.createDataFrame([(n, *row) for n, row in enumerate(known + masked)], "wording long, added array<string>, label int, family string")
    total = documents.count()
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(1, total // SAMPLED_DOCUMENTS))) == 0
    ordinary = (with_terms(paragraphs_of(documents.where(drawn)).where(~F.lower("text").rlike(NOTICE_WORDS)).withColumn("draw", F.xxhash64("text", "doc_id", "line"))
                           .orderBy("draw").limit(ORDINARY_PARAGRAPHS)).select("terms", "draw"))
    count = len(known) + len(masked)
    mixed = (ordinary.withColumn("wording", F.when(F.pmod("draw", F.lit(2)) == 0, F.pmod(F.shiftright("draw", 8), F.lit(count))))
             .join(F.broadcast(wordings), "wording", "left")
             .select(F.array_union("terms", F.coalesce("added", F.array().cast("array<string>"))).alias("terms"), F.coalesce("label", F.lit(0)).alias("label"),
                     "family", (F.pmod(F.shiftright("draw", 32), F.lit(5)) == 0).alias("kept")))
    alone = wordings.select(F.col("added").alias("terms"), "label", "family", F.explode(F.sequence(F.lit(1), F.lit(ALONE))).alias("n"))
    return mixed.union(alone.select("terms", "label", "family", F.lit(False)))


def vectorizer() -> CountVectorizerModel:
    """Terms to binary features."""
    return CountVectorizerModel.from_vocabulary(VOCABULARY, inputCol="terms", outputCol="features").setBinary(True)


def best_family(chances: Column) -> Column:
    """The highest probability of a known family."""
    return F.array_max(F.slice(chances, 3, len(TEMPLATES)))


def train(documents: DataFrame) -> tuple[LogisticRegressionModel, float, float]:
    """The classifier, and the probabilities above which a paragraph is a notice, and its family known."""
    rows = vectorizer().transform(training_rows(documents)).repartition(2).persist()
    learner = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=15)
    model = learner.fit(rows.where("not kept or label > 0"))
    chances = vector_to_array("probability")
    doubt = model.transform(rows.where("kept and label = 0")).agg(F.percentile(1 - F.get(chances, 0), F.lit(1 - FALSE_ALARMS))).first()[0]
    turns = [sorted(TEMPLATES)[turn::TURNS] for turn in range(TURNS)]
    strange = [learner.fit(rows.where(F.col("family").isNull() | ~F.col("family").isin(left_out)))
               .transform(rows.where(F.col("family").isin(left_out) & (F.col("label") > 1))).select(best_family(chances).alias("p")) for left_out in turns]
    mistaken = reduce(DataFrame.union, strange).agg(F.percentile("p", F.lit(1 - FALSE_FAMILIES))).first()[0]
    rows.unpersist()
    return model, max(0.5, doubt or 0.0), max(0.5, mistaken)


def license_notices(documents: DataFrame) -> DataFrame:
    """All paragraphs that hold a licence notice.

    Takes doc_id and text. Returns doc_id, line (from 0; the paragraph's first
    with a word such as licence or permission), text (the paragraph from
    there on), family (`unknown` where the classifier isn't sure
    enough which), probability of the likeliest family, likeness (largest
    share of one of that family's wordings) and confirmed, which is false for
    `unknown`. Null and empty texts have no notices; repeated rows give
    repeated notices; documents without id are read like others.
    """
    model, notice_limit, family_limit = train(documents)
    scored = model.transform(vectorizer().transform(with_terms(paragraphs_of(documents)).where(F.size("terms") > 0)))
    chances = scored.select("doc_id", "line", "text", "terms", once(vector_to_array("probability")).alias("chances"))
    best = chances.where(1 - F.get("chances", 0) >= notice_limit).withColumn("probability", best_family(F.col("chances")))
    predicted = F.get(F.array(*map(F.lit, CLASSES[2:])), (F.array_position(F.slice("chances", 3, len(TEMPLATES)), F.col("probability")) - 1).cast("int"))
    likeness, confirmed = F.lit(0.0), F.lit(False)
    for family, terms in WORDINGS:
        share, chosen = share_of(F.col("terms"), terms), F.col("predicted") == family
        likeness = F.greatest(likeness, F.when(chosen, share))
        confirmed |= chosen & (share >= CONFIRMED) & (share_of(F.col("terms"), telling_terms(family, terms)) >= DISTINCT)
    known = F.col("probability") >= family_limit
    lines = F.split("text", "\n")
    before = F.greatest(F.array_position(F.transform(lines, lambda x: F.lower(x).rlike(NOTICE_WORDS)), F.lit(True)) - 1, F.lit(0)).cast("int")
    return best.withColumn("predicted", predicted).select(
        "doc_id", (F.col("line") + before).alias("line"), F.array_join(F.slice(lines, before + 1, F.size(lines)), "\n").alias("text"), F.when(known, F.col("predicted")).otherwise("unknown").alias("family"), "probability",
        likeness.alias("likeness"), (known & confirmed).alias("confirmed"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the table `documents`."""
    return license_notices(read_table(spark, tables_dir, "documents"))

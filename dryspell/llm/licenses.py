"""Licence notices in documents: a trained paragraph classifier, confirmed by templates.

Features are the pairs of neighbouring words that occur in any template. A sparse
multinomial logistic regression weighs them for each licence family and for
`unknown`, which it learns from the corpus's own paragraphs. Held-out paragraphs
of that kind set how sure a prediction must be. A predicted family counts only if
the paragraph also holds most of the word pairs of one of its templates.

A paragraph is a line, or, for a notice wrapped over several lines, a run of as many
words as its template has. Those without any of the pairs get no score: for them only
the class priors speak, and those say `unknown`.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dryspell.plans.context import keep

# Usual wordings of the notices of common licences, by family.
TEMPLATES = {
    "agpl": ["Licensed under the GNU Affero General Public License, version 3."],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache License 2.0.",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Released under the GNU General Public License.",
    ],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 2.1."],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "public-domain": ["This work is dedicated to the public domain under CC0.", "This is free and unencumbered software released into the public domain."],
    "reserved": ["All rights reserved.", "Copyright 2020 the authors. All rights reserved."],
}

# Sentences that speak of licences without granting one.
OTHER = [
    "The driver must show a license to the officer.",
    "A fishing license is required in the state park.",
    "The company sold the license for the software last year.",
    "The general public was free to use the source of the river.",
    "He had permission to use the file under the table.",
    "The terms of the treaty were released in version two.",
    "This work is the first of its kind in the public library.",
    "Students can be found in the general form of the school.",
    "You may not use this door except in case of fire.",
]

UNKNOWN = "unknown"

NEGATIVES = 5000
"""What all lines of the corpus weigh together as `unknown` in training, in lines."""

SHARE = 0.6
"""Share of a template's word pairs that a paragraph must hold."""

FALSE_ALARMS = 0.001
"""Share of held-out `unknown` lines that may score above the limit."""


def _pairs(text: Column) -> Column:
    """Neighbouring words in lower case; digits and punctuation only separate words."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")

    def pairs(w: Column) -> Column:
        both = F.transform(F.sequence(F.lit(0), F.size(w) - 2), lambda i: F.concat_ws(" ", F.get(w, i), F.get(w, i + 1)))
        return F.when(F.size(w) < 2, F.array().cast("array<string>")).otherwise(both)

    return F.transform(F.array(words), pairs)[0]


def _lines(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n")).alias("line", "body"))


def _templates(spark: SparkSession) -> DataFrame:
    rows = [(family, text) for family, texts in TEMPLATES.items() for text in texts]
    found = spark.createDataFrame(rows, "family string, notice string").select("family", "notice", F.array_distinct(_pairs(F.col("notice"))).alias("pairs"))
    return found.withColumn("size", F.size("pairs"))


def _known_pairs(docs: DataFrame, notices: list[list[str]]) -> DataFrame:
    """The distinct word pairs of the notices in every line: ``doc_id, line, held, pairs, count``.

    Lines without any are alike to the classifier. They are counted together, without
    a doc_id. About a third of all lines are `held` out of training.
    """
    vocabulary = sorted({pair for pairs in notices for pair in pairs})
    held = F.pmod(F.xxhash64("doc_id", "line"), F.lit(3)) == 0

    def row(pairs: Column) -> Column:
        some = F.size(pairs) > 0
        return F.struct(F.when(some, F.col("doc_id")).alias("doc_id"), F.when(some, F.col("line")).alias("line"), held.alias("held"), pairs.alias("pairs"))

    pairs = F.array_sort(F.array_distinct(F.filter(_pairs(F.col("body")), lambda pair: pair.isin(vocabulary))))
    # As rows of an array, each line's pairs are worked out once for all columns.
    rows = _lines(docs).select(F.inline(F.transform(F.array(pairs), row)))
    return rows.groupBy("doc_id", "line", "held", "pairs").agg(F.count("*").alias("count"))


def _seen(docs: DataFrame, notices: list[list[str]], paired: DataFrame | None = None) -> DataFrame:
    """All lines that hold less than half of any notice: ``id, held, pairs, count``.

    Lines with the same word pairs of the notices are one row, as they are alike to the
    classifier. `paired` are the documents' ``_known_pairs``, if there is a table of them.
    """
    paired = _known_pairs(docs, notices) if paired is None else paired
    # Written, so that the notices are compared with each set of pairs, not with every line.
    lines = keep(paired.groupBy("held", "pairs").agg(F.sum("count").alias("count")))
    like = F.exists(F.array(*(F.array(*map(F.lit, pairs)) for pairs in notices)), lambda n: F.size(F.array_intersect(n, "pairs")) * 2 >= F.size(n))
    return lines.where(~like).withColumn("id", F.monotonically_increasing_id())


def train(docs: DataFrame, paired: DataFrame | None = None) -> tuple[DataFrame, list[str], list[float], float]:
    """Weights per word pair, the classes, their intercepts, and the least probability of a prediction.

    Besides the templates, whole and in halves, training sees every line of the corpus
    that holds less than half of any template. Together they weigh as much as
    `NEGATIVES` lines, so that templates count for the same in a corpus of any size.
    `paired` are the documents' ``_known_pairs``, if there is a table of them.
    """
    spark = docs.sparkSession
    templates = _templates(spark)
    notices = [row.pairs for row in templates.select("pairs").collect()]
    vocabulary = sorted({pair for pairs in notices for pair in pairs})
    half = F.ceil(F.col("size") / 2).cast("int")
    parts = F.array("pairs", "pairs", F.slice("pairs", F.lit(1), half), F.slice("pairs", half, half))
    known = templates.select("family", F.explode(parts).alias("pairs"))
    other = spark.createDataFrame([(x,) for x in OTHER], "body string").select(F.lit(UNKNOWN).alias("family"), _pairs(F.col("body")).alias("pairs"))

    lines = keep(_seen(docs, notices, paired))
    share = min(1.0, NEGATIVES / (lines.agg(F.sum("count")).first()[0] or 1))

    classes = [UNKNOWN, *sorted(TEMPLATES)]
    label = F.array_position(F.array(*map(F.lit, classes)), F.col("family")) - 1
    corpus = lines.where("not held").select(F.lit(UNKNOWN).alias("family"), "pairs", (F.col("count") * share).alias("times"))
    count = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="pairs", outputCol="features")
    count.setBinary(True)
    sample = keep(known.unionAll(other).withColumn("times", F.lit(1.0)).unionAll(corpus).select(label.cast("double").alias("label"), "pairs", (F.col("times") * F.when(F.col("family") == UNKNOWN, 0.2).otherwise(1.0)).alias("weight")))
    model = LogisticRegression(maxIter=60, regParam=0.002, elasticNetParam=0.5, family="multinomial", weightCol="weight").fit(count.transform(sample))
    matrix, intercepts = model.coefficientMatrix.toArray(), model.interceptVector.toArray().tolist()
    weights = spark.createDataFrame([(p, matrix[:, i].tolist()) for i, p in enumerate(vocabulary)], "pair string, weights array<double>")

    held = _score(lines.where("held").select(F.col("id").alias("doc_id"), F.lit(0).alias("line"), "pairs"), weights, classes, intercepts)
    held = held.join(lines.select(F.col("id").alias("doc_id"), "count"), "doc_id")
    row = held.agg(F.percentile("probability", 1 - FALSE_ALARMS, F.col("count")).alias("limit")).first()
    return weights, classes, intercepts, max(0.5, row.limit or 0.0)


def _score(lines: DataFrame, weights: DataFrame, classes: list[str], intercepts: list[float]) -> DataFrame:
    """Family and probability of each line that holds a word pair of the templates."""
    pairs = lines.select("doc_id", "line", F.explode("pairs").alias("pair"))
    found = pairs.join(F.broadcast(weights), "pair").groupBy("doc_id", "line", "pair").agg(F.first("weights").alias("weights"))
    sums = [F.sum(F.col("weights")[i]).alias(f"s{i}") for i in range(len(classes))]
    sums = found.groupBy("doc_id", "line").agg(*sums, F.collect_list("pair").alias("pairs"))
    scores = F.array(*(F.exp(F.least(F.col(f"s{i}") + intercepts[i], F.lit(500.0))) for i in range(len(classes))))
    total = F.aggregate("scores", F.lit(0.0), lambda a, x: a + x)
    best = F.array_max(F.slice("scores", 2, len(classes)))
    families = F.array(*map(F.lit, classes))
    return sums.select("doc_id", "line", "pairs", scores.alias("scores")).select(
        "doc_id", "line", "pairs", F.get(families, (F.array_position("scores", best) - 1).cast("int")).alias("family"), (best / total).alias("probability")
    )


def _runs(docs: DataFrame) -> DataFrame:
    """Runs of words over several lines that hold most of a template's pairs: ``doc_id, line, last, family, similarity, pairs``.

    Of runs that overlap and resemble notices of one family, the nearest is returned.
    """
    templates = _templates(docs.sparkSession).withColumn("length", F.size(_pairs(F.col("notice"))))
    rows = templates.select("pairs", "length").collect()
    vocabulary, longest = sorted({pair for row in rows for pair in row.pairs}), max(row.length for row in rows)

    # Few documents hold enough pairs of any template, wherever they stand.
    known = F.array_intersect(_pairs(F.col("text")), F.array(*map(F.lit, vocabulary)))
    notices = F.array(*(F.array(*map(F.lit, row.pairs)) for row in rows))
    # In an array of its own, `known` is computed once for all templates.
    enough = F.exists(F.array(known), lambda k: F.exists(notices, lambda n: F.size(F.array_intersect(n, k)) >= F.size(n) * SHARE))
    able = keep(docs.select(F.col("doc_id").cast("long"), "text").where(enough))

    def words(line: Column, number: Column) -> Column:
        found = F.filter(F.split(F.lower(line), r"[^\p{L}]+"), lambda w: w != "")
        return F.transform(found, lambda w: F.struct(number.alias("line"), w.alias("word")))

    def pairs(w: Column) -> Column:
        def pair(i: Column) -> Column:
            a, b = F.get(w, i), F.get(w, i + 1)
            return F.struct(i.alias("at"), a["line"].alias("line"), b["line"].alias("last"), F.concat_ws(" ", a["word"], b["word"]).alias("pair"))

        return F.filter(F.transform(F.sequence(F.lit(0), F.size(w) - 2), pair), lambda x: x["pair"].isin(vocabulary))

    # Texts that share a doc_id are told apart by their hashes.
    found = F.transform(F.array(F.flatten(F.transform(F.split("text", "\n"), words))), pairs)[0]
    found = able.select("doc_id", F.xxhash64("text").alias("copy"), F.inline(found))
    ahead = Window.partitionBy("doc_id", "copy").orderBy("at").rangeBetween(0, longest - 1)
    found = found.withColumn("near", F.collect_list(F.struct("at", "last", "pair")).over(ahead))

    starts = templates.select("family", "length", F.col("pairs").alias("notice"), F.explode("pairs").alias("pair"))
    runs = found.join(F.broadcast(starts), "pair").withColumn("near", F.filter("near", lambda x: x["at"] < F.col("at") + F.col("length")))
    runs = runs.withColumn("similarity", F.size(F.array_intersect("notice", "near.pair")) / F.size("notice")).where(F.col("similarity") >= SHARE)
    rank = F.struct("similarity", "length", "at")
    beside = Window.partitionBy("doc_id", "copy", "family").orderBy("at").rangeBetween(-longest, longest)
    runs = runs.withColumn("rank", rank).withColumn("others", F.collect_set("rank").over(beside))

    def nearer(x: Column) -> Column:
        return (x > F.col("rank")) & (x["at"] < F.col("at") + F.col("length")) & (F.col("at") < x["at"] + x["length"])

    runs = runs.where(~F.exists("others", nearer)).withColumn("last", F.array_max("near.last")).where("last > line")
    return runs.select("doc_id", "line", "last", "family", "similarity", F.array_distinct("near.pair").alias("pairs"))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices of all documents: ``doc_id, line, family, probability, similarity``.

    Reads ``doc_id`` and ``text``; other columns are ignored. `line` counts from 0 and
    is the first of a notice that is wrapped over several; where one of them alone is
    recognised, it is that line. `similarity` is the share of the nearest template's
    word pairs in the notice. A document without a notice, or with a null text, has no row. Rows that repeat a
    doc_id with the same text count once. Without a doc_id, each different text is a
    document, and its notices have no doc_id either.
    """
    by_text = F.xxhash64("text")
    unnamed = docs.where("doc_id is null").select(by_text.alias("doc_id"), F.lit(True).alias("unnamed")).distinct()
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), by_text).alias("doc_id"), "text")
    # Training and search read the same word pairs: the texts are cut into words once for both.
    paired = keep(_known_pairs(docs, [row.pairs for row in _templates(docs.sparkSession).select("pairs").collect()]))
    weights, classes, intercepts, limit = train(docs, paired)
    likely = _score(paired.where("size(pairs) > 0"), weights, classes, intercepts).where(F.col("probability") >= limit)
    templates = _templates(docs.sparkSession).select("family", F.col("pairs").alias("notice"))
    near = likely.join(F.broadcast(templates), "family")
    near = near.withColumn("similarity", F.size(F.array_intersect("notice", "pairs")) / F.size("notice"))
    near = near.groupBy("doc_id", "line", "family", "probability").agg(F.max("similarity").alias("similarity"))
    near = keep(near.where(F.col("similarity") >= SHARE))

    runs = keep(_runs(docs).withColumn("run", F.monotonically_increasing_id()))
    likely = _score(runs.select(F.col("run").alias("doc_id"), "line", "pairs"), weights, classes, intercepts).where(F.col("probability") >= limit)
    runs = runs.join(likely.select(F.col("doc_id").alias("run"), "family", "probability"), ["run", "family"])
    alone = near.select(F.col("doc_id").alias("of"), F.col("family").alias("kind"), F.col("line").alias("at"))
    inside = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("family") == F.col("kind")) & F.col("at").between(F.col("line"), F.col("last"))
    wrapped = runs.join(alone, inside, "left_anti").groupBy("doc_id", "line", "family").agg(F.max(F.struct("similarity", "probability")).alias("best"))
    found = near.unionByName(wrapped.select("doc_id", "line", "family", "best.probability", "best.similarity"))
    return found.join(unnamed, "doc_id", "left").withColumn("doc_id", F.when(F.col("unnamed").isNull(), F.col("doc_id"))).drop("unnamed")

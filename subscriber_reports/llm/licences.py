"""Licence notices inside documents.

Lines, and runs of lines over which a notice is wrapped, are looked at if they
hold most of the words of a known notice. A classifier tells the licence:
multinomial logistic regression over the words and word pairs that occur in
known notices. It learns from altered
copies of the notices and from ordinary paragraphs of the corpus, which form
the class ``unknown``; a probability threshold is then calibrated on
ordinary paragraphs that the fit has not seen. A prediction only counts if
the passage also holds most of the words of a notice of that family.

Training and scanning use DataFrame operations and Spark's own ML library.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_reports.session import shared_dir

#: Characteristic sentences of common licences and the notices that refer to them.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT license. See the LICENSE file in the project root for license information."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the License, "
                "or (at your option) any later version."),
    ("LGPL", "Licensed under the GNU Lesser General Public License."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the "
                 "License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "Released under the BSD 3-Clause License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY", "Licensed under CC BY 4.0."),
    ("CC-BY", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]
UNKNOWN = "unknown"
WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
#: Ordinary paragraphs that a model is fitted and calibrated on at most, and altered copies of each notice.
SAMPLE_PARAGRAPHS, COPIES = 6000, 60


@dataclass(frozen=True)
class LicenceModel:
    """A fitted classifier, its classes in order, and the lowest probability that counts."""

    terms: CountVectorizerModel
    classifier: LogisticRegressionModel
    families: list[str]
    threshold: float


def words(text: Column) -> Column:
    """Words in lower case; version numbers and hyphenated names stay whole, comment marks are left out."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def terms(tokens: Column) -> Column:
    """Words and pairs of neighbouring words."""
    following = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    heads = F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0)))
    return F.concat(tokens, F.zip_with(heads, following, lambda a, b: F.concat_ws(" ", a, b)))


def lines(text: Column) -> Column:
    """``number, words`` of each line that has words. Lines are numbered from 0; empty ones do not count."""
    numbered = F.transform(F.split(text, r"[\r\n]+"), lambda line, i: F.struct(i.alias("number"), words(line).alias("words")))
    return F.filter(numbered, lambda line: F.size(line["words"]) > 0)


def known_notices(family: str | None = None) -> Column:
    """``words, size, length`` of each known notice: its distinct words, their number, and the number of all its words."""
    found = [re.findall(WORD, text.lower()) for name, text in NOTICES if family in (None, name)]
    return _constant([{"words": list(dict.fromkeys(w)), "size": len(set(w)), "length": len(w)} for w in found],
                     "array<struct<words: array<string>, size: int, length: int>>")


def notice_words() -> Column:
    """All words that occur in known notices."""
    return _constant(sorted({w for _, text in NOTICES for w in re.findall(WORD, text.lower())}), "array<string>")


def _constant(value: list, kind: str) -> Column:
    """A nested constant that stays one small expression, however many values it has."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def shared(tokens: Column, notice: Column) -> Column:
    """How many of a notice's distinct words a text has."""
    return F.size(F.array_intersect(tokens, notice["words"]))


def _best_match(line: Column, least: float) -> Column:
    """``matched, more`` for the notice that has most words in a line, or in it and the lines after it.

    ``more`` is minus the number of words needed from later lines. Those
    only count if the line itself has words of the notice that they lack:
    otherwise the notice starts further down. NULL without a notice that
    has the share ``least`` of its words there.
    """
    def match(notice: Column) -> Column:
        # A quarter more than the notice's length leaves room for added words.
        more = F.ceil(notice["length"] * 1.25).cast("int")
        later = F.slice(line["later"], 1, more)
        alone, both = shared(line["own"], notice), shared(F.concat(line["own"], later), notice)
        enough = notice["size"] * F.lit(least)
        adds = both - shared(later, notice) >= F.least(F.lit(2), F.size(line["words"]))
        return (F.when(alone >= enough, F.struct(alone.alias("matched"), F.lit(0).alias("more")))
                .when((both >= enough) & adds, F.struct(both.alias("matched"), (-more).alias("more"))))

    return F.array_max(F.transform(known_notices(), match))


def with_passages(docs: DataFrame, least: float) -> DataFrame:
    """Add ``passages`` to rows with ``lines``: where a document has at least the share ``least`` of a notice's words.

    A passage is a line, or a line and the words after it that complete a
    wrapped notice: ``number, last, matched, words``, with the numbers of its
    first and last line. A passage inside a better one is left out.
    """
    longest = max(len(re.findall(WORD, text.lower())) for _, text in NOTICES) * 5 // 4 + 1

    def following(i: Column) -> Column:
        near = F.transform(F.slice("lines", i + 2, F.lit(longest)), lambda line: F.slice(line["words"], 1, longest))
        return F.slice(F.flatten(near), 1, longest)

    def last_line(line: Column) -> Column:
        # A notice takes up at least as many words as it matched.
        left = F.when(line["best"]["more"] < 0, line["best"]["matched"] - F.size(line["words"])).otherwise(0)
        start = F.struct(left.alias("left"), line["number"].alias("last"))
        return F.aggregate(F.slice("lines", line["place"] + 2, F.greatest(left, F.lit(0))), start, lambda at, further: F.when(
            at["left"] > 0, F.struct((at["left"] - F.size(further["words"])).alias("left"), further["number"].alias("last"))
        ).otherwise(at), lambda at: at["last"])

    starts = F.transform("lines", lambda line, i: F.struct(
        line["number"].alias("number"), i.alias("place"), line["words"].alias("words"),
        F.array_intersect(line["words"], notice_words()).alias("own"), following(i).alias("later")))
    matches = F.filter(F.transform("starts", lambda line: F.struct(
        line["number"].alias("number"), line["place"].alias("place"), line["words"].alias("words"),
        line["later"].alias("later"), _best_match(line, least).alias("best"))), lambda line: line["best"].isNotNull())
    passages = F.transform("matches", lambda line: F.struct(
        line["number"].alias("number"), last_line(line).alias("last"), line["best"]["matched"].alias("matched"),
        F.concat(line["words"], F.slice(line["later"], 1, -line["best"]["more"])).alias("words")))
    outermost = F.filter("found", lambda p: ~F.exists("found", lambda q: (q["number"] < p["number"]) & (
        p["number"] <= q["last"]) & (p["matched"] <= q["matched"])))
    return (docs.withColumn("starts", starts).withColumn("matches", matches).withColumn("found", passages)
            .withColumn("passages", outermost).drop("starts", "matches", "found"))


def may_have_notice(text: Column, least: float) -> Column:
    """Whether a text has the share ``least`` of some notice's words anywhere; without them it has no passage."""
    return F.exists(F.transform(F.array(F.array_intersect(words(text), notice_words())), lambda had: F.exists(
        known_notices(), lambda n: shared(had, n) >= n["size"] * F.lit(least))), lambda found: found)


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_alarms: float = 0.001) -> LicenceModel:
    """Fit the classifier, and set its threshold so that at most ``false_alarms`` of ordinary paragraphs pass.

    Ordinary paragraphs come from a sample of ``docs``, picked by a hash, and
    exclude those that hold most of a notice.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    known = spark.createDataFrame(NOTICES, "family string, text string").withColumn("tokens", words(F.col("text")))
    # Altered copies miss about one word in eight.
    altered = (known.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(COPIES))))
               .withColumn("tokens", F.filter("tokens", lambda w, i: (F.pmod(F.xxhash64(w, i, "copy", "text"), F.lit(8)) > 0)
                                              | (F.col("copy") == 1))))
    # Only ids are sorted; the texts picked are fetched afterwards.
    picked = [r[0] for r in docs.select(id_col).where(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col), id_col)
              .limit(SAMPLE_PARAGRAPHS // 4).collect()]
    sample = docs.where(F.col(id_col).isin(picked)).select(lines(F.col(text_col)).alias("lines")).checkpoint()
    sample = with_passages(sample, 0.6)
    ordinary = (sample.select(F.explode_outer(F.filter("lines", lambda line: ~F.exists(
        "passages", lambda p: line["number"].between(p["number"], p["last"])))).alias("line"))
                .where("line is not null").select(F.col("line.words").alias("tokens"))
                .orderBy(F.xxhash64("tokens"), "tokens").limit(SAMPLE_PARAGRAPHS)
                .select(F.lit(UNKNOWN).alias("family"), "tokens", (F.pmod(F.xxhash64("tokens", F.lit(1)), F.lit(3)) == 0).alias("held")))
    families = [UNKNOWN, *sorted({family for family, _ in NOTICES})]
    vocabulary = [r[0] for r in known.select(F.explode(terms(F.col("tokens")))).distinct().orderBy("col").collect()]
    counter = CountVectorizerModel.from_vocabulary(vocabulary, "terms", "features").setBinary(True)
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    rows = (altered.select("family", "tokens", F.lit(False).alias("held")).unionByName(ordinary)
            .select(label.cast("double").alias("label"), "held", terms(F.col("tokens")).alias("terms")).checkpoint())
    featured = counter.transform(rows)
    classifier = LogisticRegression(regParam=1e-3, maxIter=60, family="multinomial").fit(featured.where("not held"))
    is_notice = 1 - F.get(vector_to_array("probability"), 0)
    alarm = (classifier.transform(featured.where("held")).agg(F.percentile(is_notice, 1 - false_alarms)).first()[0]) or 0.0
    return LicenceModel(counter, classifier, families, max(0.5, alarm))


def find_notices(docs: DataFrame, model: LicenceModel, id_col: str = "doc_id", text_col: str = "text",
                 min_overlap: float = 0.7) -> DataFrame:
    """``<id_col>, paragraph, licence, probability, overlap``: one row per licence notice.

    ``paragraph`` is the line that the notice starts in, numbered from 0
    without empty lines; a notice can be wrapped over any number of lines.
    ``probability`` is that of the passage being a notice at all; ``licence``
    names the likeliest family, which similar headers can share in part.
    ``overlap`` is the share of the words of the most similar notice of that
    family; below ``min_overlap`` the prediction is dropped.
    """
    likely = (docs.where(may_have_notice(F.col(text_col), min_overlap))
              .select(F.col(id_col).alias("id"), lines(F.col(text_col)).alias("lines")))
    # A plain explode would filter on the passages' number first, and work them out again for it.
    passages = (with_passages(likely, min_overlap).select("id", F.explode_outer("passages").alias("passage")).where("passage is not null")
                .select("id", F.col("passage.number").alias("paragraph"), F.col("passage.words").alias("tokens")))
    scored = model.classifier.transform(model.terms.transform(passages.withColumn("terms", terms(F.col("tokens"))))
                                        ).withColumn("chances", vector_to_array("probability"))
    licences = F.slice("chances", 2, len(model.families) - 1)
    names = F.array(*map(F.lit, model.families[1:]))
    known = F.create_map(*[c for family in model.families[1:] for c in (F.lit(family), known_notices(family))])
    overlap = F.array_max(F.transform(known[F.col("licence")], lambda n: shared(F.col("tokens"), n) / n["size"]))
    return (scored.withColumn("probability", 1 - F.get("chances", 0)).where(F.col("probability") >= model.threshold)
            .withColumn("licence", F.element_at(names, F.array_position(licences, F.array_max(licences)).cast("int")))
            .withColumn("overlap", overlap).where(F.col("overlap") >= min_overlap)
            .select(F.col("id").alias(id_col), "paragraph", "licence", "probability", "overlap"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return find_notices(docs, train(docs))

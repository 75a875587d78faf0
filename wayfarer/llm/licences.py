"""Find licence notices in texts with a trained paragraph classifier.

A multinomial logistic regression over the words and word pairs that notices are made of
names the licence family of each passage, or none. It learns from licences' names and terms,
and from passages of the corpus at hand that don't speak of licences. All other such passages
set how sure the model must be: hardly any of them may pass for a notice.

Comparing the passage with its family's wordings confirms what the model finds likely. It must
hold most word pairs of the licence's terms, or of its name. Where it only names the licence,
it must also grant something under it or say little else: prose about a licence is no notice.

A passage is a line, or a sentence that is wrapped over several lines.

Everything runs in the JVM, as DataFrame functions and Spark ML transformers.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.llm.text import with_ids
from wayfarer.session import shared_folder

NAMES = {
    "Apache": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "MIT": ["MIT License", "MIT Licence", "Expat MIT License", "License: MIT",
            "SPDX-License-Identifier: MIT"],
    "GPL": ["GNU General Public License, version 3", "GNU General Public License, version 2",
            "GNU GPL version 3", "GPL-3.0", "GNU Lesser General Public License, version 3"],
    "BSD": ["BSD 3-Clause License", "BSD 2-Clause License", "BSD License"],
    "MPL": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "CC non-commercial": ["CC BY-NC 4.0", "CC BY-NC-SA 4.0",
                          "Creative Commons Attribution-NonCommercial 4.0"],
    "CC": ["CC BY 4.0", "CC BY-SA 4.0", "CC0 1.0", "Creative Commons Attribution 4.0"],
    "reserved": ["All rights reserved", "All rights are reserved"],
}
# What the licences, or the headers they ask for, say themselves.
TERMS = {
    "Apache": ["you may not use this file except in compliance with the License. You may obtain a"
               " copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            " software and associated documentation files (the \"Software\"), to deal in the"
            " Software without restriction"],
    "GPL": ["This program is free software: you can redistribute it and/or modify it under the"
            " terms of the GNU General Public License as published by the Free Software"
            " Foundation"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are"
            " permitted provided that the following conditions are met"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
LEADS = ["", "Licensed under", "Licensed under the", "Released under the", "Released under",
         "This work is licensed under the", "This work is licensed under", "Copyright 2024.",
         "Distributed under the terms of the", "This software is available under the",
         "SPDX-License-Identifier:"]
# Sentences that share words with notices but grant nothing.
UNLIKE = ["She renewed the license of her old car in 2024", "The public library is in version 2",
          "He was released under the bridge", "Version 2.0 of the general report is available",
          "All the rights of the public were discussed", "The terms of the work are under review",
          "They distributed the software at MIT", "General Apache rode under the public flag"]
# Whatever holds most of a wording above has one of these.
CUES = (r"(?i)licen[cs]e|copyright|rights|creative commons|spdx|\bgpl|\bmit\b|apache|cc[ -]?by"
        r"|\bgnu\b|\bmpl\b|\bcc0\b|\bbsd\b|mozilla|noncommercial|hereby granted|free software"
        r"|redistribut|free of charge|without restriction|binary forms")
# A passage that names a licence and has one of these puts something under it.
GRANT = (r"(?i)\b(licen[cs]ed|released|distributed|available|published|provided|covered|shared"
         r"|governed|modify it|use it)\b[^.]{0,60}\bunder\b|subject to|copyright|\u00a9"
         r"|rights (are )?reserved|licen[cs]e(-identifier)?[\"']?\s*[:=]")
WORD = r"[\p{L}\p{N}]+"


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def goes_on(line: Column) -> Column:
    """Whether the next line belongs to the same sentence: this one has words and no end."""
    last = F.right(F.rtrim(line, F.lit(" \t\r\"')]")), F.lit(1))
    return line.rlike(r"[\p{L}\p{N}]") & ~last.isin(*".!?:;")


def passages(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each line that holds more than white space, and each sentence wrapped over several.

    Returns ``id``, ``paragraph`` (the first line's place, from 0), ``n_lines`` and
    ``passage``; ``row`` and ``start`` tell which lines go together.
    """
    # Each explode of a single array makes Spark compute it once, not once per line.
    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                       F.explode(F.array(F.split(F.col(text_col), "\n"))).alias("lines"))
    last = F.size("lines") - 1
    stops = F.filter(F.sequence(F.lit(0), last),
                     lambda i: (i == last) | ~goes_on(F.get("lines", i)))
    rows = rows.select("*", F.explode(F.array(stops)).alias("stops"))
    sentences = F.transform("stops", lambda stop, i: F.struct(
        (F.coalesce(F.get("stops", i - 1), F.lit(-1)) + 1).alias("start"), stop.alias("stop")))
    rows = rows.select("id", "row", "lines", F.inline(sentences)).select(
        "id", "row", "start",
        F.slice("lines", F.col("start") + 1, F.col("stop") - F.col("start") + 1).alias("lines"))
    single = F.transform("lines", lambda line, i: F.struct(
        (F.col("start") + i).alias("paragraph"), F.lit(1).alias("n_lines"), line.alias("passage")))
    whole = F.array(F.struct(F.col("start").alias("paragraph"), F.size("lines").alias("n_lines"),
                             F.array_join("lines", "\n").alias("passage")))
    both = F.when(F.size("lines") > 1, F.concat(single, whole)).otherwise(single)
    return rows.select("id", "row", "start", F.inline(both)).where("trim(passage) != ''")


def with_terms(rows: DataFrame) -> DataFrame:
    """Add ``pairs`` of neighbouring words of ``passage``, and ``terms``: its words and pairs."""
    pairs = NGram(n=2, inputCol="words", outputCol="pairs").transform(
        rows.withColumn("words", words(F.col("passage"))))
    return pairs.withColumn("terms", F.concat("words", "pairs")).drop("words")


def literal_table(spark: SparkSession, rows: list[tuple], *columns: str) -> DataFrame:
    cells = [F.struct(*[F.lit(v).alias(c) for c, v in zip(columns, row)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*cells)))


def background(rows: DataFrame) -> DataFrame:
    """The passages in ``rows`` without a cue, so without a licence's name or terms."""
    return rows.where(~F.col("passage").rlike(CUES))


def sampled(docs: DataFrame, id_col: str, texts: int) -> DataFrame:
    """The rows of ``texts`` documents, picked by a hash of their ids."""
    some = (docs.select(id_col).distinct().orderBy(F.xxhash64(id_col), id_col).limit(texts))
    return with_ids(docs, some, id_col)


def train(spark: SparkSession, plain: DataFrame) -> PipelineModel:
    """Fit the model; class 0 is no notice, then the families in the order of NAMES.

    Its features are the terms of the wordings in this module. Other terms can't speak
    for any family, so a paragraph without known terms is no notice.
    """
    notices = literal_table(spark, [
        (float(i + 1), f"{lead} {name}".strip() + ".")
        for i, (family, names) in enumerate(NAMES.items())
        for name in names + TERMS.get(family, []) for lead in LEADS],
        "label", "passage")
    other = literal_table(spark, [(0.0, text) for text in UNLIKE], "label", "passage")
    examples = notices.union(other)
    vectors = CountVectorizer(binary=True, inputCol="terms", outputCol="features").fit(
        with_terms(examples))
    rows = examples.union(
        plain.select(F.lit(0.0).alias("label"), "passage"))
    # Each iteration is a job over these few thousand rows, so few partitions hold them.
    taught = (vectors.transform(with_terms(rows)).select("label", "features").repartition(4)
              .checkpoint())
    return PipelineModel([vectors, LogisticRegression(
        family="multinomial", regParam=1e-3, maxIter=40).fit(taught)])


def wordings(spark: SparkSession) -> DataFrame:
    """One row per family: its ``class``, ``family``, and the word pairs of its ``texts``.

    ``terms`` says whether a text is the licence's own terms rather than its name.
    """
    rows = literal_table(spark, [
        (i + 1, family, text, text not in names) for i, (family, names) in enumerate(NAMES.items())
        for text in names + TERMS.get(family, [])], "class", "family", "passage", "is_terms")
    text = F.struct(F.array_distinct("pairs").alias("pairs"), F.col("is_terms").alias("terms"))
    return (with_terms(rows).where(F.size("pairs") > 0)
            .groupBy("class", "family").agg(F.collect_list(text).alias("texts")))


def find_licences(docs: DataFrame, sample: int = 400, false_share: float = 0.001,
                  confirmed: float = 0.6, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The licence notices of every whole text, one row per passage that is one.

    Returns ``id_col``, ``paragraph`` (its first line, from 0), ``family`` (a key of NAMES),
    ``probability``, ``overlap`` (the share of a wording's word pairs that it holds) and
    ``passage``. Of a wrapped sentence, the lines that are notices by themselves are
    returned, or else the sentence. If two families are equally likely, the first in NAMES is
    taken. Half the passages of ``sample`` documents teach the model what is no notice; of
    all others without a cue, at most ``false_share`` may pass. Texts that are null, empty
    or without a notice give no row. Repeated rows each give theirs, also without an id.
    Other columns are left out.
    """
    spark = docs.sparkSession
    shared_folder(spark)  # the folder that checkpoint() writes to
    half = F.pmod(F.xxhash64("passage"), F.lit(2)) == 1
    plain = (background(passages(sampled(docs, id_col, sample), id_col, text_col))
             .where(half).select("passage").checkpoint())
    model = train(spark, plain)

    def judged(rows: DataFrame) -> DataFrame:
        chances = vector_to_array("probability")
        return (model.transform(with_terms(rows)).withColumn("chances", chances)
                .withColumn("known", 1 - F.get("chances", F.lit(0))))

    every = passages(docs, id_col, text_col)
    of_families = F.slice("chances", 2, len(NAMES))
    surest = F.array_max(of_families)
    likely = judged(every).where("known > 0.5").select(
        "id", "row", "start", "paragraph", "n_lines", "passage", "known",
        F.array_distinct("pairs").alias("pairs"), surest.alias("probability"),
        F.array_position(of_families, surest).alias("class")).checkpoint()

    taught = F.broadcast(plain.select(F.xxhash64("passage").alias("taught")).distinct())

    def others(rows: DataFrame) -> DataFrame:
        return background(rows).join(taught, F.xxhash64("passage") == F.col("taught"), "left_anti")

    allowed, passing = false_share * others(every).count(), others(likely).count()
    if passing > allowed:
        bound = others(likely).agg(
            F.percentile_approx("known", 1 - allowed / passing, 100_000)).first()[0]
        likely = likely.where(F.col("known") > bound)

    def held(text: Column) -> Column:
        return F.size(F.array_intersect("pairs", text["pairs"]))

    grants = F.col("passage").rlike(GRANT)
    overlap = F.array_max(F.transform("texts", lambda text: F.when(
        text["terms"] | grants | (2 * held(text) >= F.size("pairs")),
        held(text) / F.size(text["pairs"])).otherwise(0.0)))
    found = (likely.join(F.broadcast(wordings(spark)), "class").withColumn("overlap", overlap)
             .where(F.col("overlap") >= confirmed))
    shortest = F.min("n_lines").over(Window.partitionBy("row", "start"))
    return (found.withColumn("shortest", shortest).where("n_lines = shortest")
            .select(F.col("id").alias(id_col), "paragraph", "family", "probability", "overlap",
                    "passage"))

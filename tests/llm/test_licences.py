"""Licence notices among ordinary paragraphs."""

from __future__ import annotations

import random

from wayfarer.llm import licences

# Invented texts; each notice is a wording that the model isn't taught word for word.
NOTICES = {"Apache": "This file is licensed to you under the Apache License, Version 2.0!",
           "MIT": "Released under the MIT License.", "reserved": "Copyright 2019 Lee. All rights reserved.",
           "GPL": "This work is licensed under the GNU General Public License, version 3.",
           "CC non-commercial": "Licensed under CC BY-NC 4.0."}


def test_notices_are_named_and_other_texts_left_alone(spark):
    draw = random.Random(6)
    words = "river stone walks under the old bridge and version of public terms sings".split()

    def prose():
        return "\n".join(" ".join(draw.choices(words, k=draw.randint(3, 30))) for _ in range(4))

    rows = [(i, prose(), "x") for i in range(300)]
    rows += [(1000 + i, f"{prose()}\n\n{text}\n{prose()}", None)
             for i, text in enumerate(NOTICES.values())]
    rows += [(2000, None, "x"), (2001, "", "x"), (None, NOTICES["MIT"], "x"),
             (2002, "He lost the license of his car.", "x"), (2003, "word " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, family string")
    found = licences.find_licences(docs).collect()
    assert sorted((str(r.doc_id), r.family) for r in found) == sorted(
        [(str(1000 + i), family) for i, family in enumerate(NOTICES)] + [("None", "MIT")])
    assert all(r.paragraph == 5 and r.passage in NOTICES.values() for r in found if r.doc_id)
    assert licences.find_licences(docs.limit(0)).count() == 0


def test_lines_that_name_a_licence_are_no_background(spark):
    lines = [name for names in licences.NAMES.values() for name in names]
    lines += ["BSD 3-Clause", "Version 2.0 of the old bridge"]
    rows = spark.createDataFrame([(line,) for line in lines], "passage string")
    assert [r.passage for r in licences.background(rows).collect()] == lines[-1:]


def test_common_short_notices_are_all_found(spark):
    # Made-up package metadata, in which every text names its licence.
    rows = [(i, f"name bridge{i}\nMPL-2.0\nthe river walks under stone {i}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = licences.find_licences(docs).collect()
    assert sorted((r.doc_id, r.family) for r in found) == [(i, "MPL") for i in range(300)]


# The opening words of well-known licences, as they are wrapped in source files.
WRAPPED = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files (the \"Software\"), to deal\n"
           "in the Software without restriction, including without limitation the rights\n"
           "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell",
    "BSD": "Redistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions are met:",
    "MPL": "# This Source Code Form is subject to the terms of the Mozilla Public\n"
           "# License, v. 2.0. If a copy of the MPL was not distributed with this\n# file, stop.",
    "Apache": " * Licensed under the Apache License,\n * Version 2.0 (the \"License\");",
    "GPL": "This program is free software: you can redistribute it and/or modify\n"
           "it under the terms of the GNU General Public\nLicense as published by the Free"
           " Software Foundation, either version 3\nof the License, or any later version.",
}
# Invented sentences that speak of licences and grant nothing.
MENTIONS = ["The MIT License was discussed at length in chapter three.",
            "In 2007 the GNU General Public License, version 3 followed after many long talks"
            " between lawyers, companies and authors."]


def test_licence_terms_are_found_wrapped_or_not_and_mentions_are_not(spark):
    rows = [(i, f"The river walks.\n\n{text}\n\nThe stone sings.")
            for i, text in enumerate(WRAPPED.values())]
    rows += [(100 + i, text.replace("\n", " ")) for i, text in enumerate(WRAPPED.values())]
    rows += [(200 + i, text) for i, text in enumerate(MENTIONS)]
    rows += [(300 + i, f"The river {i} walks.\nUnder stone {i} it sings") for i in range(100)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"))
    families = {(r.doc_id, r.family) for r in found.collect()}
    assert families == {(i + more, family) for i, family in enumerate(WRAPPED)
                        for more in (0, 100)}


def test_a_very_long_finished_line_is_one_passage(spark):
    docs = spark.createDataFrame([(1, "word " * 400_000 + "end.\nNext.")], "doc_id long, text string")
    assert licences.passages(docs, "doc_id", "text").count() == 2


def test_passages_are_lines_and_wrapped_sentences(spark):
    text = "One ends.\nTwo goes\non here.\n\nThree\n * \nFour"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = licences.passages(docs, "doc_id", "text").collect()
    assert sorted((r.id, r.paragraph, r.n_lines, r.passage) for r in found) == [
        (1, 0, 1, "One ends."), (1, 1, 1, "Two goes"), (1, 1, 2, "Two goes\non here."),
        (1, 2, 1, "on here."), (1, 4, 1, "Three"), (1, 4, 2, "Three\n * "), (1, 5, 1, " * "),
        (1, 6, 1, "Four")]

"""Finds licence notices in documents with a trained paragraph classifier, in Spark expressions alone."""

from __future__ import annotations

import json
import math
import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How notices of each licence family are usually worded.
NOTICES = {
    "AGPL": (
        "Released under the GNU AGPL.",
        "Licensed under the AGPL, version 3 or later.",
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the terms of the Apache 2.0 license.",
        "Distributed under the Apache Software License.",
    ),
    "BSD": (
        "Released under the BSD License.",
        "This software is licensed under the 3-clause BSD license.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Text is available under the Creative Commons Attribution License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Available for non-commercial use under the CC BY-NC license.",
    ),
    "CC-BY-NC-ND": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-NC-SA": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
    "CC0": (
        "Released under CC0 1.0.",
        "This work is dedicated to the public domain under the Creative Commons Zero license (CC0).",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work under CC0.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GNU GPL.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Licensed under the GPL, version 2 or later.",
    ),
    "ISC": (
        "Released under the ISC License.",
        "Licensed under the ISC license.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL": (
        "Released under the GNU LGPL.",
        "Licensed under the LGPL, version 2.1 or later.",
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "This project is available under the terms of the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Released under the Mozilla Public License 2.0.",
        "Licensed under the MPL 2.0.",
    ),
}

# Sentences made up for training: they use the words of notices and grant nothing.
ORDINARY = (
    "His driving license was renewed last week.",
    "The new version of the program was released in May.",
    "She asked for permission to use a copy of the source.",
    "The software is available in two versions.",
    "The general public was not permitted to enter.",
    "The project was distributed among three groups.",
    "The terms of the contract are subject to change.",
    "A fishing license costs more this year.",
    "The work of the foundation is free of charge.",
    "He studied at MIT and wrote free software.",
    "The Apache helicopter was released from duty.",
    "Creative work is common in this school.",
    "The file was found without restriction.",
    "All rights reserved.",
)

UNKNOWN = "unknown"
# What the licences in a choice of several are called.
_NAMED = r"(?i)\b(?:agpl|apache|bsd|cc|cc0|creative|gnu|gpl|isc|lgpl|mit|mozilla|mpl)\b"

# Terms that tell the licences of one publisher apart, in lower-case words with one space between them.
_TERMS = {
    "CC": (r"\bnc\b|\bnon ?commercial\b", r"\b(?:by|nc) sa\b|\bshare ?alike\b", r"\b(?:by|nc) nd\b|\bno ?deriv", r"\bcc ?0\b|\bcommons zero\b"),
    "GPL": (r"\blgpl\b|\blesser general\b", r"\bagpl\b|\baffero\b"),
}
_DENIED = r"(?i)\b(?:not|never|no longer)\s+(?:\w+\s+){0,2}(?:available|covered|distributed|governed|licen[cs]ed|released|under)\b"
# The ends of lines at which a paragraph or a sentence ends; other lines are wrapped.
_BREAK = r"(?<=[.;:!?][ \t\r]{0,8})\n|\n(?=[ \t\r]*(?:\n|$))|(?<=\n[ \t\r]{0,80})\n"


class LicenceModel(NamedTuple):
    """Sparse weights of word n-grams for each family, the unknown class first."""

    families: list[str]
    key_words: list[str]
    weights: dict[str, list[float]]
    intercepts: list[float]


def _word_set(text: str) -> set[str]:
    return set("".join(c if c.isascii() and c.isalnum() else " " for c in text.lower()).split())


def _is_worded_like_a_notice(line: str, notices: list[set[str]], least_alike: float = 0.6) -> bool:
    own = _word_set(line)
    return len(own) > 2 and any(len(own & n) >= least_alike * min(len(own), len(n)) for n in notices)


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _grams(words: Column, key_words: list[str]) -> Column:
    """Words, and pairs and triples of neighbours, that hold a key word."""
    keys = F.array(*map(F.lit, key_words))

    def runs(length: int) -> Column:
        near = F.transform(words, lambda w, k: F.slice(words, k + 1, length))
        return F.transform(F.filter(near, lambda r: F.arrays_overlap(r, keys)), lambda r: F.array_join(r, " "))

    return F.array_distinct(F.concat(runs(1), runs(2), runs(3)))


def fit_licence_model(docs: DataFrame, most_lines: int = 2000, false_rate: float = 0.001) -> LicenceModel:
    """Fits the classifier on the notices above and on ordinary lines of ``docs``.

    At most ``most_lines`` lines are used, one from anywhere in each of the documents with the least
    hashes, and of a long line up to 300 characters; half of them to fit and half to calibrate. Without
    documents, the notices and a few made-up sentences have to do. Key words are those of the notices that hardly any of these lines uses; a paragraph without one has no features and is unknown. The intercept of
    the unknown class is raised until at most ``false_rate`` of the calibration lines gets a family.
    """
    spark = docs.sparkSession
    text = F.col("text").cast("string")
    hashed = docs.where(text != "").select(F.split(text, "\n").alias("lines"), F.xxhash64(text).alias("hash"))
    one = hashed.select("hash", F.get("lines", F.pmod("hash", F.size("lines")).cast("int")).alias("line"))
    start = F.pmod("hash", F.greatest(F.length("line") - 299, F.lit(1))).cast("int") + 1
    # Only short lines and hashes are sorted, not whole texts.
    sample = one.select("hash", F.substring("line", start, F.lit(300)).alias("line")).orderBy("hash", "line").limit(most_lines)
    lines = [r.line for r in sample.collect() if r.line.strip()]
    usual = [_word_set(n) for texts in NOTICES.values() for n in texts]
    lines = [x for x in lines if not _is_worded_like_a_notice(x, usual)]  # a corpus holds notices too
    families = [UNKNOWN, *sorted(NOTICES)]
    notices = [(n, families.index(f)) for f, texts in NOTICES.items() for n in texts]

    schema = "text string, label int"
    in_notices = spark.createDataFrame(notices, schema).select(F.explode(_words(F.col("text"))).alias("word")).distinct()
    in_lines = (
        spark.createDataFrame([(x, 0) for x in lines], schema)
        .select(F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
        .groupBy("word")
        .count()
        .where(F.col("count") > max(2, len(lines) // 100))
    )
    key_words = sorted(r.word for r in in_notices.join(in_lines, "word", "left_anti").where("length(word) > 1").collect())

    # Notices also occur inside longer lines, so each is given once with ordinary words around it.
    around = [(f"{lines[k % len(lines)][:60]} {n} {lines[-k - 1][:40]}" if lines else n, f) for k, (n, f) in enumerate(notices[: len(lines)])]
    rows = [*notices, *notices, *around, *((x, 0) for x in ORDINARY), *((x, 0) for x in lines[::2])]
    examples = spark.createDataFrame(rows, schema).select("label", _grams(_words(F.col("text")), key_words).alias("grams")).collect()
    vocabulary = sorted({g for r in examples for g in r.grams})
    at = {g: k for k, g in enumerate(vocabulary)}
    inputs = np.zeros((len(examples), len(vocabulary) + 1))
    inputs[:, -1] = 1
    for row, example in enumerate(examples):
        inputs[row, [at[g] for g in example.grams]] = 1
    fitted = _sparse_regression(inputs, np.array([r.label for r in examples]), len(families))
    weights = {g: [round(x, 4) for x in w.tolist()] for g, w in zip(vocabulary, fitted, strict=False) if w.any()}
    model = LicenceModel(families, key_words, weights, fitted[-1].tolist())

    # How far the unknown class must be raised for all but a few ordinary lines to fall to it.
    ordinary = spark.createDataFrame([(x, 0) for x in [*lines[1::2], *ORDINARY]], schema)
    scores = ordinary.where(_names_a_licence(F.col("text"), key_words)).select(_logits(F.col("text"), model).alias("z"))
    margins = sorted((r.m for r in scores.select((F.array_max(F.slice("z", 2, len(families))) - F.col("z")[0]).alias("m")).collect()), reverse=True)
    allowed = math.floor(false_rate * (len(lines) / 2))
    raised = max(0.0, margins[allowed] + 0.1) if len(margins) > allowed else 0.0
    return model._replace(intercepts=[model.intercepts[0] + raised, *model.intercepts[1:]])


def _sparse_regression(inputs: np.ndarray, labels: np.ndarray, classes: int, penalty: float = 5e-4, steps: int = 600) -> np.ndarray:
    """Multinomial logistic regression whose needless weights are zero; the last input is not penalised.

    Accelerated proximal gradient steps: each is followed by moving all weights towards zero.
    """
    share = np.where(labels == 0, 1.0, 5.0)
    share /= share.sum()
    wanted = np.eye(classes)[labels]
    rate = 2 / np.linalg.norm(inputs * np.sqrt(share)[:, None], 2) ** 2
    weights = ahead = np.zeros((inputs.shape[1], classes))
    for step in range(steps):
        z = inputs @ ahead
        p = np.exp(z - z.max(1, keepdims=True))
        moved = ahead - rate * inputs.T @ (share[:, None] * (p / p.sum(1, keepdims=True) - wanted))
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - rate * penalty, 0)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


def _names_a_licence(text: Column, key_words: list[str]) -> Column:
    return F.arrays_overlap(F.split(F.lower(text), "[^a-z0-9]+"), F.array(*map(F.lit, key_words)))


def _logits(text: Column, model: LicenceModel) -> Column:
    table = F.from_json(F.lit(json.dumps(model.weights)), "map<string,array<double>>")
    start = F.array(*map(F.lit, model.intercepts))
    known = F.filter(F.transform(_grams(_words(text), model.key_words), lambda g: F.try_element_at(table, g)), lambda w: w.isNotNull())
    return F.aggregate(known, start, lambda total, w: F.zip_with(total, w, lambda a, b: a + b))


def _pieces(paragraph: Column) -> Column:
    """A paragraph, its sentences, and a notice for each licence that a sentence lets the reader choose from.

    What says that a licence does not apply is left out.
    """
    sentences = F.filter(F.split(paragraph, r"(?<=[.;!?])\s+"), lambda s: (F.size(F.split(F.trim(s), r"\s+")) > 2) & ~s.rlike(_DENIED))

    def choices(sentence: Column) -> Column:
        named = F.filter(F.split(sentence, r"(?i)\s*(?:[/,]|\bor\b|\band\b)\s*"), lambda p: p.rlike(_NAMED))
        several = sentence.rlike(r"(?i)\b(?:under|licen[cs]ed|governed)\b") & (F.size(named) > 1)
        return F.when(several, F.transform(named, lambda p: F.concat(F.lit("Licensed under "), p))).otherwise(F.array().cast("array<string>"))

    whole = F.filter(F.array(paragraph), lambda p: ~p.rlike(_DENIED))
    return F.array_distinct(F.concat(whole, sentences, F.flatten(F.transform(sentences, choices))))


def _without_contradicted(z: Column, text: Column, families: list[str]) -> Column:
    """Logits without those of families whose terms are not the ones that the text names."""
    words = F.array_join(_words(text), " ")

    def fits(family: str) -> Column:
        own = [" ".join("".join(c if c.isalnum() else " " for c in n.lower()).split()) for n in NOTICES.get(family, ())]
        publisher = "CC" if family.startswith("CC") else "GPL" if family.endswith("GPL") else None
        fitting = F.lit(True)
        for term in _TERMS.get(publisher, ()):
            fitting &= words.rlike(term) == F.lit(any(re.search(term, n) for n in own))
        return fitting

    return F.zip_with(z, F.array(*map(fits, families)), lambda x, fit: F.when(fit, x).otherwise(F.lit(-1e9)))


def find_licences(docs: DataFrame, model: LicenceModel, least_alike: float = 0.7) -> DataFrame:
    """The licence notices in every document.

    Each paragraph is classified by its word n-grams, and so are its sentences and the licences that one
    sentence offers together, as a paragraph can hold several notices. Wrapped lines are joined; a blank
    line or a line that ends a sentence ends the paragraph. A family whose terms the text contradicts, such as
    plain GPL where it says Lesser, is ruled out. A family other than unknown counts when the
    notice is also worded like that family's: the words it shares with one of its usual notices
    are at least ``least_alike`` of the shorter of the two.

    Returns ``doc_id``, ``families`` (sorted names) and ``notices``, an array of ``line`` (where the
    paragraph starts, from 0), ``family``, ``probability`` and ``alike``, one for each family in a paragraph. One row
    comes back for each row, repeated rows included; null and empty texts have no notices, and an
    empty table gives no rows. Other columns are ignored.
    """
    templates = {f: [sorted(_word_set(n)) for n in texts] for f, texts in NOTICES.items()}
    known = F.from_json(F.lit(json.dumps(templates)), "map<string,array<array<string>>>")

    def alike(words: Column, family: Column) -> Column:
        shares = F.transform(known[family], lambda t: F.size(F.array_intersect(words, t)) / F.least(F.size(words), F.size(t)))
        return F.array_max(shares)

    def judged(line: Column) -> Column:
        """Logits first, as they are used several times."""
        return F.transform(
            F.array(_without_contradicted(_logits(line.text, model), line.text, model.families)),
            lambda z: F.struct(
                line.at.alias("line"),
                F.array(*map(F.lit, model.families))[(F.array_position(z, F.array_max(z)) - 1).cast("int")].alias("family"),
                (1 / F.aggregate(z, F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max(z)))).alias("probability"),
                F.array_distinct(_words(line.text)).alias("words"),
            ),
        )[0]

    text = F.col("text").cast("string")
    paragraphs = F.split(text, _BREAK)
    numbered = F.transform(paragraphs, lambda x, k: F.struct(k.alias("at"), F.regexp_replace(x, r"\s+", " ").alias("text")))
    named = F.filter(numbered, lambda x: _names_a_licence(x.text, model.key_words))
    pieces = F.flatten(F.transform(named, lambda x: F.transform(_pieces(x.text), lambda p: F.struct(x.at.alias("at"), p.alias("text")))))
    candidates = F.filter(pieces, lambda x: _names_a_licence(x.text, model.key_words))
    found = F.filter(F.transform(candidates, judged), lambda x: x.family != UNKNOWN)
    # A paragraph starts as many lines down as the text before it has.
    line = lambda at: F.when(at == 0, 0).otherwise(F.size(F.split(F.array_join(F.slice(paragraphs, 1, at), "\n"), "\n")))
    compared = F.transform(found, lambda x: F.struct(line(x.line).alias("line"), x.family.alias("family"), x.probability.alias("probability"), alike(x.words, x.family).alias("alike")))
    notices = F.filter(compared, lambda x: x.alike >= least_alike)
    none = F.array().cast("array<struct<line:int,family:string,probability:double,alike:double>>")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.when(_names_a_licence(text, model.key_words), notices).otherwise(none).alias("notices")
    )
    # The likeliest piece of each paragraph and family.
    rows = rows.withColumn("notices", F.sort_array("notices", asc=False))
    first = F.filter(
        "notices",
        lambda x, k: (k == 0) | (x.line != F.get(F.col("notices"), k - 1).line) | (x.family != F.get(F.col("notices"), k - 1).family),
    )
    rows = rows.withColumn("notices", F.reverse(first))
    return rows.select("doc_id", F.array_sort(F.array_distinct("notices.family")).alias("families"), "notices")

"""Licence notices in texts, by a trained paragraph classifier and templates."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import settle
from eventide.llm.texts import once, words_of

UNKNOWN = "unknown"
# A paragraph is looked at if it holds one of these, also parted by a line's end or a comment sign.
NOTICE = r"(?i)licen[sc]|hereby[^\p{L}]+granted|copyright|rights[^\p{L}]+reserved|public[^\p{L}]+domain|redistribut"
# (words, step) of the windows that longer paragraphs are read in: for long notices, and for short ones close to others.
WINDOWS = ((64, 32), (16, 8))

# Usual wordings of the notices of each licence family.
TEMPLATES: dict[str, list[str]] = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "This project is released under the Apache 2.0 license"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT license", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "BSD": ["Licensed under the BSD 3-Clause License", "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", "Licensed under the GPLv3", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2", "Licensed under the GPLv2", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License"],
    "LGPL": ["Licensed under the GNU Lesser General Public License", "Released under the LGPL license", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License"],
    "AGPL": ["Licensed under the GNU Affero General Public License", "Released under the AGPL license", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the MPL 2.0"],
    "CC-BY": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "public domain": ["This work is dedicated to the public domain", "Released into the public domain under CC0"],
    "all rights reserved": ["All rights reserved", "Copyright 2020 Example Ltd. All rights reserved"],
}
# Words that tell apart notices which share most others, and MIT from the German word.
_VERSION = r"(?is)^(?!.*(lesser|library general|affero|lgpl|agpl)).*(version|v|gpl)\W*"
TELLING = {"GPL-3.0": _VERSION + "3", "GPL-2.0": _VERSION + "2", "LGPL": "(?i)lesser|library general|lgpl", "AGPL": "(?i)affero|agpl", "MIT": r"(?i)\bmit\W+licen|free of charge"}
# Made-up sentences that use the same words but grant nothing.
ORDINARY = [
    "She lost her driving licence on the way to the station", "The bar needs a licence to sell wine after ten",
    "Poetic licence allows the author to move the river", "The council will license new taxis in spring",
    "Please read the license agreement before you install the program", "A fishing license costs twelve crowns a year",
    "Copyright law differs from country to country", "The museum explained what the public domain means for painters",
    "The licence plate was found near the bridge", "They redistributed the land among the farmers",
    "The software may need a license key from the vendor", "Who holds the copyright of this song is not known",
]


def _tokens(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def _grams(text: str) -> set[str]:
    t = _tokens(text)
    return {*t, *(f"{a} {b}" for a, b in zip(t, t[1:]))}


def grams_of(text: str | Column) -> Column:
    """The distinct words and word pairs of a text, lower-cased."""
    words = F.regexp_extract_all(F.lower(text), F.lit("([a-z0-9]+)"))
    pairs = lambda w: F.transform(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), lambda x, i: F.concat_ws(" ", x, F.get(w, i + 1)))
    return F.transform(F.array(words), lambda w: F.array_distinct(F.concat(w, pairs(w))))[0]


def labelled_paragraphs(per_family: int = 60, seed: int = 0) -> list[tuple[str, str]]:
    """(paragraph, family): the templates with words lost and ordinary sentences around them, and as many that are no notice."""
    rng, out = random.Random(seed), []
    ordinary = lambda most: [w for x in rng.choices(ORDINARY, k=rng.randrange(most + 1)) for w in x.split()]
    for family, wordings in TEMPLATES.items():
        for i in range(per_family):
            words = wordings[i % len(wordings)].split()
            if i >= len(wordings):
                if len(words) > 4:
                    del words[rng.randrange(len(words))]
                words = ordinary(2) + words + ordinary(2)
            out.append((" ".join(words), family))
    every = [w for t in TEMPLATES.values() for x in t for w in x.split()]
    for i in range(per_family * 4):
        words = ORDINARY[i % len(ORDINARY)].split()
        if i >= len(ORDINARY):
            at = rng.randrange(len(words))
            words[at : at + 2] = rng.choices(every, k=rng.randrange(4))
            words += ordinary(4)
        out.append((" ".join(words), UNKNOWN))
    return out


class LicenseModel:
    """Softmax regression on sparse word n-grams, with a calibrated temperature and threshold."""

    def __init__(self, examples: list[tuple[str, str]], steps: int = 600, rate: float = 0.1, ridge: float = 1e-4, max_wrong: float = 0.01):
        self.families = sorted({f for _, f in examples})
        fit, held = [e for i, e in enumerate(examples) if i % 5], [e for i, e in enumerate(examples) if not i % 5]
        self.grams = sorted({g for text, _ in fit for g in _grams(text)})
        x, y = self._matrix(fit)
        self.weights, self.bias = np.zeros((len(self.grams), len(self.families))), np.zeros(len(self.families))
        pace, bias_pace = np.zeros_like(self.weights), np.zeros_like(self.bias)
        for _ in range(steps):
            gap = _softmax(x @ self.weights + self.bias) - y
            pace = 0.9 * pace - rate * (x.T @ gap / len(x) + ridge * self.weights)
            bias_pace = 0.9 * bias_pace - rate * gap.mean(axis=0)
            self.weights, self.bias = self.weights + pace, self.bias + bias_pace
        x, y = self._matrix(held)
        logits = x @ self.weights + self.bias
        loss = lambda t: -np.log(np.maximum((_softmax(logits * t) * y).sum(axis=1), 1e-12)).mean()
        self.sharpness = float(min(np.geomspace(0.2, 5, 40), key=loss))
        other = y[:, self.families.index(UNKNOWN)] == 1
        doubt = np.delete(_softmax(logits * self.sharpness), self.families.index(UNKNOWN), axis=1).max(axis=1)[other]
        self.threshold = max(0.5, float(np.quantile(doubt, 1 - max_wrong))) if len(doubt) else 0.5

    def _matrix(self, examples: list[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
        at = {g: i for i, g in enumerate(self.grams)}
        x, y = np.zeros((len(examples), len(at))), np.zeros((len(examples), len(self.families)))
        for i, (text, family) in enumerate(examples):
            # Not divided by the text's length: other words around a notice don't weaken it.
            x[i, [at[g] for g in _grams(text) if g in at]] = 1
            y[i, self.families.index(family)] = 1
        return x, y


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _paragraphs(text: Column) -> Column:
    """The paragraphs of a text as strings of words, each word led by its line's number and \\x02.

    Lines without letters and digits part paragraphs, also within comments.
    """
    numbered = lambda line, i: F.array_join(F.transform(words_of(line), lambda w: F.concat(i.cast("string"), F.lit("\x02"), w)), " ")
    lines = F.transform(F.split(F.translate(text, "\x01\x02", "  "), "\n"), lambda x, i: F.when(x.rlike(r"[\p{L}\p{N}]"), numbered(x, i)).otherwise("\x01"))
    return F.split(F.array_join(lines, " "), "\x01")


def _plain(numbered: Column) -> Column:
    return F.regexp_replace(numbered, "[0-9]+\x02", "")


def _windows(paragraph: Column) -> Column:
    """The (line, notice) windows of a paragraph that speak of licences; a short one is a single window."""

    def cut(words: Column) -> Column:
        def every(size: int, step: int) -> Column:
            last = F.ceil(F.greatest(F.size(words) - size, F.lit(0)) / step).cast("int")
            return F.transform(F.sequence(F.lit(0), last), lambda k: F.array_join(F.slice(words, k * step + 1, size), " "))

        short = F.size(words) <= WINDOWS[-1][0]
        return F.when(short, F.array(F.array_join(words, " "))).otherwise(F.concat(*[every(*w) for w in WINDOWS]))

    # The line is that of the first word that speaks of licences.
    line = lambda w: F.regexp_extract(F.split(w, NOTICE, 2)[0], "(?s)([0-9]+)\x02[^\x02]*$", 1).cast("int")
    found = F.filter(once(words_of(paragraph), cut), lambda w: w.rlike(NOTICE))
    return F.transform(found, lambda w: F.struct(line(w).alias("line"), _plain(w).alias("notice")))


def license_notices(docs: DataFrame, model: LicenseModel, id_col: str = "doc_id", text_col: str = "text", min_overlap: float = 0.6) -> DataFrame:
    """One row for each licence family found in a paragraph, or one of family ``unknown`` if it only speaks of licences.

    Columns: id, ``line`` (from 0) of the first word that speaks of licences or
    copyright, ``family``, ``probability`` (of the model's choice), ``overlap``
    and ``notice`` (the words judged).  Paragraphs are judged whole, whatever
    their line breaks; those of more than 16 words in overlapping windows of 64
    and of 16 words.  A family is named if the model's probability reaches its
    threshold, the window holds at least ``min_overlap`` of the n-grams of one
    of the family's templates, and the words that tell it from like ones.

    Null and empty texts have no rows; repeated rows have theirs each.  Each
    wording is judged once, however many documents hold it.
    """
    text = F.col(text_col)
    rows = docs.where(text.rlike(NOTICE)).select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.posexplode(_paragraphs(text)).alias("paragraph", "words"))
    rows = rows.where(F.col("words").rlike(NOTICE)).select("id", "row", "paragraph", F.explode(_windows(F.col("words"))).alias("at"))
    found = settle(rows.select("id", "row", "paragraph", "at.*"), "notices")
    judged = found.join(_judged(found.select("notice").distinct(), model, min_overlap), "notice")
    # Windows overlap, so the one that holds most of a notice speaks for it.
    order = F.struct("overlap", "probability", -F.col("line"), "notice")
    best = judged.groupBy("row", "paragraph", "family").agg(F.max_by(F.struct("id", "line", "probability", "overlap", "notice"), order).alias("best"))
    families = best.groupBy("row", "paragraph").agg(F.collect_list(F.struct("family", "best")).alias("all"))
    named = F.filter("all", lambda x: x["family"] != UNKNOWN)
    families = families.select(F.explode(F.when(F.size(named) > 0, named).otherwise(F.col("all"))).alias("f"))
    return families.select(F.col("f.best.id").alias(id_col), "f.best.line", "f.family", "f.best.probability", "f.best.overlap", "f.best.notice")


def _judged(wordings: DataFrame, model: LicenseModel, min_overlap: float) -> DataFrame:
    """Distinct ``wordings`` (notice) with family, probability and overlap."""
    spark = wordings.sparkSession
    # The model and the templates are small whatever the input: a few thousand n-grams.
    rows = [(g, w.tolist()) for g, w in zip(model.grams, (model.weights * model.sharpness).round(5))]
    weights = F.broadcast(spark.createDataFrame(rows, "gram string, weights array<double>"))
    templates = F.broadcast(spark.createDataFrame([(f, t) for f, own in TEMPLATES.items() for t in own], "choice string, template string"))

    wordings = wordings.withColumn("grams", grams_of("notice"))
    shares = wordings.select("notice", F.explode("grams").alias("gram")).join(weights, "gram")
    logits = shares.select("notice", F.posexplode("weights")).groupBy("notice", "pos").agg(F.sum("col").alias("z"))
    bias = F.lit([float(b) for b in model.bias * model.sharpness])
    logits = logits.withColumn("z", F.col("z") + F.get(bias, F.col("pos")))
    best = logits.groupBy("notice").agg(F.max_by("pos", "z").alias("pos"), (F.exp(F.max("z")) / F.sum(F.exp("z"))).alias("probability"))
    judged = wordings.join(best, "notice", "left").withColumn("choice", F.coalesce(F.get(F.lit(model.families), F.col("pos")), F.lit(UNKNOWN)))
    pattern = grams_of("template")
    overlap = F.size(F.array_intersect("grams", "pattern")) / F.size("pattern")
    judged = judged.join(templates.withColumn("pattern", pattern), "choice", "left").groupBy("notice", "choice", "probability").agg(
        F.coalesce(F.max(overlap), F.lit(0.0)).alias("overlap")
    )
    sure = (F.col("probability") >= model.threshold) & (F.col("overlap") >= min_overlap)
    for family, words in TELLING.items():
        sure &= (F.col("choice") != family) | F.col("notice").rlike(words)
    return judged.select("notice", F.when(sure, F.col("choice")).otherwise(UNKNOWN).alias("family"), F.coalesce("probability", F.lit(0.0)).alias("probability"), "overlap")

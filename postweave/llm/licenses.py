"""Finds licence notices in documents, on one line or wrapped over several, and names their family.

A multinomial logistic regression over sparse word unigrams and bigrams is trained here from short
public notices and from ordinary paragraphs of the corpus. Its temperature and the probability a
family needs are calibrated on notices and whole families kept out of training, so that a licence that
is not listed stays unknown; a family counts only if the paragraph also has the words of one of its
templates, where words that name the family weigh most.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

# Notices as authors write them, by family.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction.",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "This file is licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
        "file except in compliance with the License.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the "
        "License, or (at your option) any later version.",
        "Released under the GNU GPL version 2.",
    ],
    "AGPL": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
        "License, or (at your option) any later version.",
        "Released under the GNU AGPL version 3.",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software under the terms of the GNU Lesser General Public License.",
    ],
    "BSD": [
        "Licensed under the BSD 3-Clause License.",
        "Released under the BSD license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met.",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ],
    "EPL": [
        "Licensed under the Eclipse Public License 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License v. 2.0.",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "Unlicense": [
        "Released under the Unlicense.",
        "This is free and unencumbered software released into the public domain.",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Published under CC BY-SA 4.0.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Published under CC BY-NC-SA 4.0.",
    ],
    "CC0": [
        "Released under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
        "This work is dedicated to the public domain.",
    ],
}
# Identifiers of the SPDX licence list, by family.
SPDX = {
    "MIT": ["MIT"], "Apache": ["Apache-2.0"],
    "GPL": ["GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "GPL-2.0", "GPL-3.0"],
    "AGPL": ["AGPL-3.0-only", "AGPL-3.0-or-later", "AGPL-3.0"],
    "LGPL": ["LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "LGPL-2.1", "LGPL-3.0"],
    "BSD": ["BSD-2-Clause", "BSD-3-Clause", "0BSD"], "MPL": ["MPL-2.0"], "EPL": ["EPL-1.0", "EPL-2.0"],
    "ISC": ["ISC"], "Unlicense": ["Unlicense"], "CC-BY": ["CC-BY-4.0", "CC-BY-SA-4.0"],
    "CC-BY-NC": ["CC-BY-NC-4.0", "CC-BY-NC-SA-4.0"], "CC0": ["CC0-1.0"],
}
NOTICES = {name: [*texts, *(f"SPDX-License-Identifier: {i}" for i in SPDX[name])] for name, texts in TEMPLATES.items()}
# Families whose notices differ in little but a word from those of another; trials leave them out together.
RELATED = {"AGPL": "GPL", "LGPL": "GPL", "CC-BY-NC": "CC-BY"}
GRANT = re.compile(r"\b(licensed|released|published|dedicated)\b", re.IGNORECASE)
# Sentences that share words with notices but grant nothing.
NEAR_MISSES = [
    "The driver must carry a valid license at all times.",
    "She works as a licensed nurse in a public hospital.",
    "The software version released last year was free of errors.",
    "Apache helicopters flew over the general public.",
    "He studied at MIT before he joined the foundation.",
    "The work was published under the general terms of the contract.",
    "A fishing license is required under state law.",
    "The library is open to the public, free of charge.",
]
UNKNOWN, DENIED = "unknown", "denied"
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
OPENINGS = ("", "Note: ", "(c) 2020 the authors. ", "All text here: ", "License: ")


def features(paragraph: str) -> set[str]:
    """Lower-case words and pairs of neighbouring words."""
    return with_pairs(WORD.findall(paragraph.lower()))


def with_pairs(words: list[str]) -> set[str]:
    return {*words, *map(" ".join, zip(words, words[1:]))}


@dataclass(frozen=True)
class LicenseModel:
    families: list[str]
    index: dict[str, int]
    weights: np.ndarray
    temperature: float
    threshold: float

    def probabilities(self, found: set[str]) -> np.ndarray:
        rows = [self.index[f] for f in sorted(found) if f in self.index]
        scores = self.weights[-1] + self.weights[rows].sum(axis=0) / np.sqrt(max(len(rows), 1))
        scores = np.exp((scores - scores.max()) / self.temperature)
        return scores / scores.sum()


class Templates:
    """The words and pairs of every notice, weighted by how few families use them."""

    def __init__(self, notices: dict[str, list[str]]):
        self.known = {name: [features(t) for t in texts] for name, texts in notices.items()}
        uses = Counter(f for templates in self.known.values() for f in set().union(*templates))
        self.weights = {f: math.log((len(notices) + 1) / n) for f, n in uses.items()}
        self.all = [t for templates in self.known.values() for t in templates]
        self.sizes = {id(t): self.weight(t) for t in self.all}

    def weight(self, found: set[str]) -> float:
        return sum(self.weights[f] for f in found)

    def coverage(self, found: set[str], template: set[str]) -> float:
        """Share of a template's weight that a paragraph has."""
        return self.weight(found & template) / self.sizes[id(template)]

    def best(self, found: set[str], family: str) -> float:
        return max((self.coverage(found, t) for t in self.known.get(family, ())), default=0.0)


def _softmax(z: np.ndarray) -> np.ndarray:
    z = np.exp(z - z.max(axis=1, keepdims=True))
    return z / z.sum(axis=1, keepdims=True)


def _matrix(found: list[set[str]], index: dict[str, int]) -> np.ndarray:
    x = np.zeros((len(found), len(index) + 1), np.float32)
    for row, features_ in zip(x, found):
        at = [index[f] for f in features_ if f in index]
        row[at] = 1 / np.sqrt(max(len(at), 1))
        row[-1] = 1
    return x


def _regress(x: np.ndarray, y: np.ndarray, rounds: int, rate: float, decay: float) -> np.ndarray:
    """Weights of a logistic regression in which every class that occurs counts the same."""
    weight = y @ (1 / np.maximum(y.sum(axis=0), 1)) * np.float32(1)
    w = np.zeros((x.shape[1], y.shape[1]), np.float32)
    speed = np.zeros_like(w)
    for _ in range(rounds):
        speed = 0.9 * speed - rate * (x.T @ ((_softmax(x @ w) - y) * weight[:, None]) + decay * w)
        w += speed
    return w


def fit(background: list[str], rounds: int = 150, rate: float = 0.5, decay: float = 1e-4, folds: int = 4,
        min_coverage: float = 0.6) -> LicenseModel:
    """Trains on notices, on the same notices denied ("not licensed under") and on background paragraphs.

    Each of ``folds`` trial models leaves out some notices of every family and some families as a whole. What
    they say about the former sets the temperature, and about both the lowest probability that names a family.
    """
    families = [UNKNOWN, DENIED, *NOTICES]
    # Features, class, and the number of the notice, by which trials leave it out.
    rows = [(features(opening + text), k, n) for k, name in enumerate(families[2:], 2)
            for n, text in enumerate(NOTICES[name]) for opening in OPENINGS]
    denied = [(features(GRANT.sub(r"not \1", text, count=1)), 1, n) for k, name in enumerate(families[2:], 2)
              for n, text in enumerate(NOTICES[name]) if GRANT.search(text)]
    plain = [(features(text), 0, n) for n, text in enumerate([*NEAR_MISSES, *background])]
    vocabulary = sorted(set().union(*(r[0] for r in [*rows, *denied, *plain[:len(NEAR_MISSES)]])))
    index = {f: i for i, f in enumerate(vocabulary)}
    rows += denied + plain
    x, kind = _matrix([r[0] for r in rows], index), np.array([r[1] for r in rows])
    y, notice = np.eye(len(families), dtype=np.float32)[kind], np.array([r[2] for r in rows])
    group = np.array([families.index(RELATED.get(name, name)) for name in families])
    scores, truth, covered, listed = [], [], [], []
    for fold in range(folds):
        unseen = (kind > 1) & (group[kind] % folds == fold)
        held = unseen | (notice % folds == fold)
        scores.append(x[held] @ _regress(x[~held], y[~held], rounds, rate, decay))
        truth.append(np.where(unseen, 0, kind)[held])
        listed.append(~unseen[held])
        known = Templates({name: texts for k, (name, texts) in enumerate(NOTICES.items(), 2)
                           if group[k] % folds != fold})
        covered += [known.best(rows[i][0], families[k]) >= min_coverage
                    for i, k in zip(np.flatnonzero(held), scores[-1].argmax(axis=1))]
    scores, truth, covered = np.concatenate(scores), np.concatenate(truth), np.array(covered)
    right = np.flatnonzero(np.concatenate(listed))
    right = right, truth[right]
    losses = {t: -np.log(np.maximum(_softmax(scores / t)[right], 1e-12)).mean() for t in (0.25, 0.5, 1, 2, 4)}
    temperature = min(losses, key=lambda t: (losses[t], t))
    chance = _softmax(scores / temperature)
    best, top = chance.argmax(axis=1), chance.max(axis=1)
    named = np.where(truth > 1, truth, 0)
    errors = {t: int((np.where((top >= t) & covered, best, 0) != named).sum()) for t in (0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)}
    threshold = min(errors, key=lambda t: (errors[t], t))
    return LicenseModel(families, index, _regress(x, y, rounds, rate, decay), temperature, float(threshold))


def train(docs: DataFrame, text_col: str = "text", background: int = 2000) -> LicenseModel:
    """Background paragraphs are first lines of about ``background`` different texts, picked by their hash,
    without any that name a licence. No more than those are sent to the driver."""
    share = min(1.0, background / max(docs.count(), 1))
    line = F.substring(F.split(F.col(text_col), "\n", 2)[0], 1, 500)
    rows = (docs.where(F.length(text_col) > 0).select(F.xxhash64(text_col).alias("hash"), line.alias("line"))
            .where(F.pmod("hash", F.lit(1 << 32)) < int(share * (1 << 32)))
            .where(~F.lower("line").rlike("licen[sc]e|copyright|public domain"))
            .groupBy("hash").agg(F.min("line").alias("line")).collect())
    return fit([row.line for row in sorted(rows)])


class Finder:
    """Finds the notices of a text, single lines first, then runs of neighbouring lines between them."""

    def __init__(self, model: LicenseModel, min_coverage: float):
        self.model, self.min_coverage = model, min_coverage
        self.templates = Templates(NOTICES)
        self.features = self.templates.weights.keys()
        self.least = min(self.templates.sizes.values()) * min_coverage
        # A notice may have a few words more than the longest template, such as names.
        self.max_words = 2 * max(len(WORD.findall(t)) for texts in NOTICES.values() for t in texts)

    def judge(self, found: set[str]) -> tuple[str, float, float] | None:
        """Family, probability and template coverage of a notice with these features."""
        if found.isdisjoint(self.model.index):
            return None
        chance = self.model.probabilities(found)
        best = int(chance.argmax())
        if best and chance[best] >= self.model.threshold:
            cover = self.templates.best(found, self.model.families[best])
            if cover >= self.min_coverage:
                return self.model.families[best], float(chance[best]), cover
        return None

    def wrapped(self, first: int, words: list[list[str]], found: list[set[str]]) -> list[tuple]:
        """Notices over two or more of these lines, best covered first, none sharing a line."""
        if len(words) < 2:
            return []
        parts = [f & self.features for f in found]
        joints = [{f"{a[-1]} {b[0]}"} & self.features for a, b in zip(words, words[1:])]
        if not self._may_hold(set().union(*parts, *joints)):
            return []
        spans = []
        for start in range(len(words) - 1):
            seen, size = set(parts[start]), len(words[start])
            for end in range(start + 1, len(words)):
                size += len(words[end])
                if size > self.max_words:
                    break
                before = len(seen)
                seen |= parts[end] | joints[end - 1]
                if len(seen) > before and self._may_hold(seen):
                    if notice := self.judge(with_pairs(sum(words[start:end + 1], []))):
                        spans.append((-notice[2], end - start, start, end, notice))
        taken, out = set(), []
        for _, _, start, end, notice in sorted(spans):
            if taken.isdisjoint(range(start, end + 1)):
                taken.update(range(start, end + 1))
                out.append((first + start, first + end, *notice))
        return out

    def _may_hold(self, found: set[str]) -> bool:
        return self.templates.weight(found) >= self.least and any(
            self.templates.coverage(found, t) >= self.min_coverage for t in self.templates.all)

    def _grown(self, notice: tuple, words: list[list[str]], found: list[set[str]], free: list[bool]) -> tuple:
        """The notice with the free lines next to it that go on in the words of a template.

        The whole then decides on the family, as part of a notice may fit several.
        """
        first, last = notice[:2]

        def belongs(at: int, upper: int) -> bool:
            if not (0 <= at < len(found) and free[at] and found[at]):
                return False
            joint = f"{words[upper][-1]} {words[upper + 1][0]}"
            return any(joint in t and len(found[at] & t) * 2 >= len(found[at]) for t in self.templates.all)

        while belongs(first - 1, first - 1):
            first -= 1
        while belongs(last + 1, last):
            last += 1
        free[first:last + 1] = [False] * (last + 1 - first)
        whole = (first, last) != notice[:2] and self.judge(with_pairs(sum(words[first:last + 1], [])))
        return first, last, *(whole or notice[2:])

    def _joined(self, single: list[tuple], words: list[list[str]]) -> list[tuple]:
        """Neighbouring lines of one family as one notice where together they cover more of a template."""
        out = []
        for notice in single:
            if out and out[-1][1] + 1 == notice[0] and out[-1][2] == notice[2]:
                whole = self.judge(with_pairs(sum(words[out[-1][0]:notice[1] + 1], [])))
                if whole and whole[0] == notice[2] and whole[2] > max(out[-1][4], notice[4]):
                    out[-1] = (out[-1][0], notice[1], *whole)
                    continue
            out.append(notice)
        return out

    def notices(self, text: str) -> list[tuple[int, int, str, float, float]]:
        """First and last line, family, probability and template coverage of each notice."""
        words = [WORD.findall(line) for line in text.lower().split("\n")]
        found = [with_pairs(line) for line in words]
        single = [(at, at, *notice) for at, f in enumerate(found) if (notice := self.judge(f))]
        free = [True] * len(words)
        for at, *_ in single:
            free[at] = False
        out = [self._grown(notice, words, found, free) for notice in self._joined(single, words)]
        wrapped, start = [], 0
        for at in range(len(words) + 1):
            if at == len(words) or not (free[at] and found[at]):
                wrapped += self.wrapped(start, words[start:at], found[start:at])
                start = at + 1
        for first, last, *_ in wrapped:
            free[first:last + 1] = [False] * (last + 1 - first)
        return sorted(out + [self._grown(notice, words, found, free) for notice in wrapped])


def scan(docs: DataFrame, model: LicenseModel, id_col: str = "doc_id", text_col: str = "text",
         min_coverage: float = 0.6) -> DataFrame:
    """One row per licence notice, with its place in the text.

    Columns: doc_id, paragraph (its first line, from 0), family, probability, template_coverage, last_line.
    A notice may be wrapped over lines, also behind comment marks; a line without words ends it. Null and
    empty texts hold none; repeated rows and rows with a null id are reported as they come.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches):
        finder = Finder(model, min_coverage)
        for batch in batches:
            out = [(doc, first, family, chance, cover, last)
                   for doc, text in zip(batch.column(0).to_pylist(), batch.column(1))
                   for first, last, family, chance, cover in finder.notices(text.as_py() or "")]
            kinds = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.int64()]
            columns = list(zip(*out)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["doc_id", "paragraph", "family", "probability", "template_coverage", "last_line"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, paragraph long, "
                                "family string, probability double, template_coverage double, last_line long")

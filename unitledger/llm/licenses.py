"""Find licence notices in documents with a small trained classifier, confirmed by templates.

A paragraph is one line, or several in a row over which a notice is wrapped. It is
described by its runs of one to three words, as far as they occur in known notices.
Logistic regression over these names the licence family or none. A paragraph is
reported only if it also repeats enough of a template of the family it was given and
names the same version.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROPRIETARY = "proprietary"
#: Usual notices and opening words of common licences.
TEMPLATES = {
    "AGPL-3.0": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ],
    # These words open both BSD licences; only the third condition tells them apart.
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Use of this source code is governed by a BSD-style license.",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ],
    "CC-BY-4.0": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ],
    "CC-BY-NC-4.0": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ],
    "CC-BY-NC-ND-4.0": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-NC-ND 4.0.",
    ],
    "CC-BY-NC-SA-4.0": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0.",
    ],
    "CC-BY-ND-4.0": [
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-ND 4.0.",
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "CC-BY-SA-4.0": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "CC0-1.0": [
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "EPL-2.0": [
        "Licensed under the Eclipse Public License 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": [
        "Licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
    ],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Zlib": [
        "Released under the zlib License.",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.",
    ],
    PROPRIETARY: ["All rights reserved.", "Copyright. All rights reserved. No part may be reproduced without permission."],
}
for name, notices in TEMPLATES.items():
    if name not in ("BSD", PROPRIETARY):
        notices.append(f"SPDX-License-Identifier: {name}")
NONE = "none"
#: "v3.0", "v. 3" and "version 3.0" all become "version 3".
VERSION_MARK = re.compile(r"\bv(?:ersion|\.)? ?(?=[0-9])")
ZERO_RELEASE = re.compile(r"(?<=[0-9])\.0\b(?!\.[0-9])")
WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
LONGEST_RUN = 3
#: Share of a template's three-word runs that a paragraph has to repeat.
REPEATED = 0.6
#: Share of paragraphs without a notice that the classifier may take for one.
FALSE_ALARMS = 0.001
VARIANTS = 60


def one_spelling(text: str) -> str:
    """Lower case, versions spelled in one way, lines as they are."""
    return ZERO_RELEASE.sub("", VERSION_MARK.sub("version ", text.lower()))


def word_runs(paragraph: str) -> list[tuple[str, ...]]:
    words = WORD.findall(one_spelling(paragraph))
    return [tuple(words[i : i + n]) for n in range(1, LONGEST_RUN + 1) for i in range(len(words) - n + 1)]


def longest_runs(paragraph: str) -> set[tuple[str, ...]]:
    return {run for run in word_runs(paragraph) if len(run) == LONGEST_RUN}


TEMPLATE_RUNS = {family: [longest_runs(text) for text in texts] for family, texts in TEMPLATES.items()}
#: The version of each family that has one, spelled as in texts.
VERSIONS = {family: one_spelling(found[1]) for family in TEMPLATES if (found := re.search(r"-([0-9]+\.[0-9]+)$", family))}
NOTICE_RUNS = {run for templates in TEMPLATE_RUNS.values() for runs in templates for run in runs}
#: Words on the lines between the first and the last of a notice: twice those of the longest template.
#: These lines belong to the notice whole, so only a notice more than twice as long as any template holds more.
MOST_BETWEEN = 2 * max(len(WORD.findall(text)) for texts in TEMPLATES.values() for text in texts)


def lines_near_notices(lines: list[list[str]]) -> list[range]:
    """Lines in a row that all hold words of a template's run; runs go on over line ends, but not over empty lines."""
    words = [(word, number) for number, line in enumerate(lines) for word in line or [""]]
    near = []
    for (one, first), (two, _), (three, last) in zip(words, words[1:], words[2:], strict=False):
        if (one, two, three) in NOTICE_RUNS:
            if near and first <= near[-1].stop:
                near[-1] = range(near[-1].start, last + 1)
            else:
                near.append(range(first, last + 1))
    return near


def names_version(runs: set[tuple[str, ...]], wanted: set[tuple[str, ...]], version: str) -> bool:
    """Whether a paragraph names this version, or none where the template names none either."""
    stated = {run[i + 1] for run in runs for i in (0, 1) if run[i] == "version" and run[i + 1][0].isdigit()}
    if stated:
        return version in stated
    return any(version in run for run in runs) or not any(version in run for run in wanted)


@dataclass
class LicenseModel:
    families: list[str]
    columns: dict[tuple[str, ...], int]
    weights: np.ndarray
    #: Least probability of any family, set on paragraphs without a notice. Sibling licences share most words, so one alone may have less.
    least: float = 0.5

    def probabilities(self, paragraph: str) -> np.ndarray | None:
        """Of each family and of none; None if the paragraph shares no words with any notice."""
        known = {self.columns[run] for run in word_runs(paragraph) if run in self.columns}
        if not known:
            return None
        raw = self.weights[-1] + self.weights[sorted(known)].sum(axis=0) / np.sqrt(len(known))
        raw = np.exp(raw - raw.max())
        return raw / raw.sum()

    def classify(self, paragraph: str) -> tuple[int, str, float, float] | None:
        """(runs of a template repeated, family, probability, share of the closest template repeated) or None."""
        chances = self.probabilities(paragraph)
        if chances is None:
            return None
        if 1 - chances[-1] < self.least:
            return None
        best = int(chances[:-1].argmax())
        family = self.families[best]
        runs = longest_runs(paragraph)
        templates = TEMPLATE_RUNS[family]
        if family in VERSIONS:
            templates = [wanted for wanted in templates if names_version(runs, wanted, VERSIONS[family])]
        shares = [(len(runs & wanted) / len(wanted), len(runs & wanted)) for wanted in templates]
        most = max((count for share, count in shares if share >= REPEATED), default=0)
        return (most, family, float(chances[best]), max(shares)[0]) if most else None

    def notices(self, text: str) -> list[tuple[int, str, float, float]]:
        """(first line, family, probability, share repeated) of each notice.

        Of paragraphs that overlap, the one that repeats most counts; of equal ones, the shortest.
        """
        lines = [WORD.findall(line) for line in one_spelling(text).split("\n")]
        classify = cache(self.classify)  # the same line may fill a text
        found = []
        for near in lines_near_notices(lines):
            for first in near:
                words, between = [], 0
                for last in range(first, near.stop):
                    words += lines[last]
                    result = classify(" ".join(words))
                    if result:
                        found.append((-result[0], last - first, first, result[1:]))
                    between += len(lines[last]) if last > first else 0
                    if between > MOST_BETWEEN:
                        break
        taken: set[int] = set()
        kept = []
        for _, more, first, result in sorted(found):
            if taken.isdisjoint(range(first, first + more + 1)):
                taken.update(range(first, first + more + 1))
                kept.append((first, *result))
        return sorted(kept)


def train_licenses(seed: int = 5, steps: int = 400) -> LicenseModel:
    """Fit on notices with words left out and put in, against shuffled and mixed scraps of them.

    Half of the scraps are kept from fitting and set the least probability at
    which no more than ``FALSE_ALARMS`` of them pass. The same seed gives the same model.
    """
    draw = np.random.default_rng(seed)
    families = [*sorted(TEMPLATES), NONE]
    columns = {run: i for i, run in enumerate(sorted({r for texts in TEMPLATES.values() for t in texts for r in word_runs(t)}))}
    everything = sorted({run[0] for run in columns})
    examples, labels = [], []
    for family, texts in TEMPLATES.items():
        for text in texts:
            words = text.split()
            for variant in range(VARIANTS):
                kept = [w for w in words if not variant or draw.random() > 0.08]
                around = list(draw.choice(everything, variant % 6))
                examples.append(" ".join([*around, *kept]))
                labels.append(families.index(family))
    scraps = [" ".join(draw.choice(everything, draw.integers(1, 25))) for _ in range(4000)]
    examples += scraps[::2]
    labels += [len(families) - 1] * len(scraps[::2])
    features = np.zeros((len(examples), len(columns) + 1), np.float32)
    for row, text in enumerate(examples):
        known = sorted({columns[run] for run in word_runs(text) if run in columns})
        features[row, known] = 1 / np.sqrt(max(len(known), 1))
    features[:, -1] = 1
    wanted = np.eye(len(families), dtype=np.float32)[labels]
    weights = np.zeros((len(columns) + 1, len(families)), np.float32)
    for _ in range(steps):
        raw = features @ weights
        chances = np.exp(raw - raw.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        weights -= 8.0 * (features.T @ (chances - wanted) / len(examples) + 1e-5 * weights)
    model = LicenseModel(families, columns, weights)
    alarms = [1 - p[-1] for p in map(model.probabilities, scraps[1::2]) if p is not None]
    model.least = max(0.5, float(np.quantile(alarms, 1 - FALSE_ALARMS)))
    return model


def scan_licenses(docs: DataFrame, model: LicenseModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, paragraph, license, probability, repeated): one row for each licence notice.

    ``paragraph`` is the line on which the notice begins, numbered from 0. A notice may
    go on over several lines, but not over an empty one. A NULL or empty text has
    none; repeated rows give repeated findings; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, text in enumerate(batch.column(1)):
                found += [(row, *notice) for notice in model.notices(text.as_py() or "")]
            columns = list(zip(*found, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(columns[0], pa.int64())),
                    pa.array(columns[1], pa.int32()),
                    pa.array(columns[2], pa.string()),
                    pa.array(columns[3], pa.float64()),
                    pa.array(columns[4], pa.float64()),
                ],
                ["doc_id", "paragraph", "license", "probability", "repeated"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, paragraph int, license string, probability double, repeated double")

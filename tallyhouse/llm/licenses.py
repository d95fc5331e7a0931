"""Find licence notices in documents and name the licence family.

Passages that share word pairs with a notice are scored by a logistic regression over single words and
word pairs, trained here on variants of the notices below and on other text as the unknown
class. The model names the family, whatever the length of the text around; a passage counts only when
the model is sure enough and the passage also holds most of one of that family's notices. Line breaks
and comment marks are blanks, so a notice may be wrapped over several lines. A notice right after a word
that denies it does not count.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.hashing import shingles, text_bytes, text_parts

# Names that each family goes by in a notice, and sentences of its customary headers.
NAMES = {
    "agpl": ["GNU Affero General Public License", "GNU AGPLv3", "AGPL-3.0", "AGPL-3.0-or-later"],
    "apache": ["Apache License, Version 2.0", "Apache 2.0 license", "Apache License", "Apache-2.0"],
    "bsd": ["BSD license", "BSD 2-Clause License", "BSD 3-Clause License", "BSD-2-Clause", "BSD-3-Clause"],
    "cc-by": ["Creative Commons Attribution 4.0 International License", "CC BY 4.0", "CC-BY-4.0"],
    "cc-by-nc": ["Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0", "CC-BY-NC-4.0"],
    "cc-by-nc-nd": ["Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License", "CC BY-NC-ND 4.0", "CC-BY-NC-ND-4.0"],
    "cc-by-nc-sa": ["Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "CC BY-NC-SA 4.0", "CC-BY-NC-SA-4.0"],
    "cc-by-nd": ["Creative Commons Attribution-NoDerivatives 4.0 International License", "CC BY-ND 4.0", "CC-BY-ND-4.0"],
    "cc-by-sa": ["Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0", "CC-BY-SA-4.0"],
    "cc0": ["CC0 1.0 Universal Public Domain Dedication", "Creative Commons Zero license", "CC0 1.0", "CC0-1.0"],
    "epl": ["Eclipse Public License", "Eclipse Public License 2.0", "EPL-2.0"],
    "gpl": ["GNU General Public License", "GNU General Public License, version 3", "GNU GPLv3", "GPL-3.0", "GPL-2.0-or-later"],
    "isc": ["ISC License", "ISC"],
    "lgpl": ["GNU Lesser General Public License", "GNU Lesser General Public License, version 3", "GNU LGPLv3", "LGPL-3.0", "LGPL-2.1-or-later"],
    "mit": ["MIT License", "MIT"],
    "mpl": ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "public-domain": ["Unlicense"],
    "reserved": [],
    "zlib": ["zlib License", "zlib/libpng license", "Zlib"],
}
SENTENCES = {
    "agpl": ["you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"],
    "apache": ["you may not use this file except in compliance with the License."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted."],
    "cc0": ["has waived all copyright and related or neighboring rights to this work"],
    "epl": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License"],
    "gpl": ["you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "lgpl": ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "public-domain": ["This is free and unencumbered software released into the public domain."],
    "reserved": ["Copyright. All rights reserved."],
    "zlib": ["This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable",
             "Permission is granted to anyone to use this software for any purpose, including commercial applications"],
}
_WAYS = ["Licensed under the {}", "Released under the {}", "Distributed under the {}", "is licensed under a {}", "Licensed under {}",
         "SPDX-License-Identifier: {}"]
NOTICES = {family: [way.format(name) for name in names for way in _WAYS] + SENTENCES.get(family, []) for family, names in NAMES.items()}
FAMILIES = [*NOTICES, "unknown"]
LEAST_PROBABILITY, LEAST_TEMPLATE_SHARE = 0.6, 0.7
_AROUND = 8  # words on each side that are read too when the matching words alone do not suffice
_DENIALS = ("not", "never", "isn't", "aren't", "wasn't", "nicht")  # right before a notice, they undo it
# Everyday text for the unknown class, some of it about licences without being a notice.
_OTHER = ["the driver renewed her license at the office in the city", "he was released from work under the terms of the deal",
          "copyright law is a subject in the third year of the course", "this is the source of the river in the general area",
          "free of charge for any person with a copy of the public programme", "a version of the work in common use since the war",
          "a public license for the market is distributed under the town hall", "the zero point and the common domain of the function"]


_MARKS = np.isin(np.arange(256), np.frombuffer(b".,;:()\"'!?/*#%<>|", np.uint8))
_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", np.uint8))


def _plain(data: np.ndarray) -> np.ndarray:
    """The text with punctuation, comment marks and dashes outside words as blanks."""
    plain = np.where(_MARKS[data], np.uint8(32), data)
    gap = np.r_[True, _SPACE[plain] | (plain == 45), True]
    plain[(plain == 45) & (gap[:-2] | gap[2:])] = 32
    return plain


def _of_strings(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words, and of the word pairs, of each text."""
    data, ends = text_bytes(pa.array(texts))
    parts = [shingles(_plain(data), ends, size) for size in (1, 2)]
    return [tuple(hashes[bounds[i]:bounds[i + 1]] for hashes, bounds in parts) for i in range(len(texts))]


@dataclass(frozen=True)
class Model:
    """Weights of the words and word pairs seen in training, by sorted hash; all others weigh nothing."""

    known: np.ndarray
    weights: np.ndarray  # one row more than ``known``, for all others
    bias: np.ndarray
    temperature: float  # calibrates the probabilities on held-out variants

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The row of each hash in ``weights``."""
        at = np.searchsorted(self.known, hashes)
        return np.where(self.known[np.minimum(at, len(self.known) - 1)] == hashes, at, len(self.known))

    def chances(self, numbers: np.ndarray) -> np.ndarray:
        scores = (self.weights[numbers].sum(0) / max(len(numbers), 1) ** 0.5 + self.bias) / self.temperature
        chances = np.exp(scores - scores.max())
        return chances / chances.sum()


@functools.cache
def train(rounds: int = 300) -> Model:
    random = np.random.default_rng(4)
    texts, labels = [], []
    for label, notices in enumerate([*NOTICES.values(), _OTHER]):
        for text in notices:
            for _ in range(max(120 // len(notices), 6)):  # with words lost, and other text around
                words = [w for w in text.split() if random.random() > 0.08]
                around = random.choice(" ".join(_OTHER).split(), random.integers(0, 8)).tolist()
                texts.append(" ".join([*around[:4], *words, *around[4:]]))
                labels.append(label)
    rows, truth = [np.concatenate(own) for own in _of_strings(texts)], np.eye(len(FAMILIES), dtype=np.float32)[labels]
    known = np.unique(np.concatenate(rows))
    matrix = np.zeros((len(rows), len(known)), np.float32)
    for i, own in enumerate(rows):
        matrix[i, np.searchsorted(known, own)] = 1 / max(len(own), 1) ** 0.5
    held = random.random(len(rows)) < 0.2
    weights, bias = np.zeros((len(known), len(FAMILIES)), np.float32), np.zeros(len(FAMILIES), np.float32)

    def chances(scores: np.ndarray) -> np.ndarray:
        out = np.exp(scores - scores.max(1, keepdims=True))
        return out / out.sum(1, keepdims=True)

    for _ in range(rounds):
        error = chances(matrix[~held] @ weights + bias) - truth[~held]
        weights -= 4 * (matrix[~held].T @ error / len(error) * len(FAMILIES) + 1e-4 * weights)
        bias -= 0.5 * error.mean(0)
    scores = matrix[held] @ weights + bias
    loss = {t: -np.log((chances(scores / t) * truth[held]).sum(1) + 1e-9).mean() for t in (0.25, 0.5, 0.75, 1.0, 1.5, 2.0)}
    bias[-1] += 1  # text without any known word is unknown
    return Model(known, np.vstack([weights, np.zeros(len(FAMILIES), np.float32)]), bias, min(loss, key=loss.get))


def _classify(model: Model):
    notices_of = {family: _of_strings(notices) if notices else [] for family, notices in NOTICES.items()}
    templates = {family: [np.unique(model.numbers(np.concatenate(own))) for own in all_own] for family, all_own in notices_of.items()}
    other = len(model.known)
    # Of w words and w - 1 pairs, a share s leaves at least s * (2w - 1) - w pairs. Pairs are rarer
    # than words, so this rules out nearly all text before anything is scored.
    pairs = [(np.unique(model.numbers(own[1])), len(np.unique(np.concatenate(own)))) for all_own in notices_of.values() for own in all_own]
    telling = np.zeros((len(pairs), other + 1), bool)
    for row, (own, _) in zip(telling, pairs, strict=True):
        row[own] = True
    telling[:, other] = False
    some = telling.any(0)
    least = np.array([max(1.0, np.ceil(LEAST_TEMPLATE_SHARE * size - (size - len(own)))) for own, size in pairs])
    reach = np.array([len(own) * 3 // 2 + 4 for own, _ in pairs])
    denials = np.concatenate([own[0] for own in _of_strings(list(_DENIALS))])

    def judge(numbers: np.ndarray) -> dict | None:
        chance = model.chances(numbers)
        best = int(np.argmax(chance))
        if FAMILIES[best] == "unknown" or chance[best] < LEAST_PROBABILITY:
            return None
        share = max(np.isin(t, numbers).mean() for t in templates[FAMILIES[best]])
        if share < LEAST_TEMPLATE_SHARE:
            return None
        return {"family": FAMILIES[best], "probability": float(chance[best]), "template_share": float(share)}

    def passages(at: np.ndarray, found: np.ndarray) -> Iterator[tuple[int, int]]:
        """First and last matching pair wherever enough pairs of one notice lie close together."""
        possible = telling[:, found].sum(1) >= least
        for own, enough, width in zip(telling[possible], least[possible], reach[possible], strict=True):
            hits, inside = at[own[found]], found[own[found]].tolist()
            stops = np.searchsorted(hits, hits + width)
            counts = stops - np.arange(len(hits))
            starts = np.flatnonzero(counts >= enough)
            n = 0
            while n < len(starts):
                near = starts[n:np.searchsorted(starts, stops[starts[n]])]
                best = near[len(near) - 1 - int(np.argmax(counts[near][::-1]))]
                first, last = int(best), int(stops[best]) - 1
                n = int(np.searchsorted(starts, last + 1))
                while inside[first] in inside[first + 1:last + 1]:  # the notice itself starts later
                    first += 1
                yield int(hits[first]), int(hits[last])

    def notices(hashes: np.ndarray, found: np.ndarray, lines: np.ndarray) -> list[dict]:
        """The notices of one text, from its words' hashes, its pairs' numbers and each word's line."""
        words = model.numbers(hashes)
        at = np.flatnonzero(some[found])
        judged = []
        for first, last in set(passages(at, found[at])):
            start = first
            while start and some[found[start - 1]]:  # words that lead into the notice
                start -= 1
            if np.isin(hashes[max(start - 2, 0):start], denials).any():
                continue
            for around in (0, _AROUND):
                a, b = max(first - around, 0), min(last + 2 + around, len(words))
                notice = judge(np.r_[words[a:b], found[a:b - 1]])
                if notice:
                    judged.append((around, -notice["probability"], a, b, {"paragraph": int(lines[first]), **notice}))
                    break
        kept: list[tuple] = []
        for own in sorted(judged, key=lambda j: j[:4]):
            if all((own[3] <= k[2] or k[3] <= own[2]) and
                   (own[4]["paragraph"], own[4]["family"]) != (k[4]["paragraph"], k[4]["family"]) for k in kept):
                kept.append(own)
        return [k[4] for k in sorted(kept, key=lambda k: k[2])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[dict]] = []
            for data, ends in text_parts(batch.column("text")):
                plain = _plain(data)
                pair_hashes, pair_bounds = shingles(plain, ends, 2)
                found_pairs = model.numbers(pair_hashes)
                hits = np.diff(np.r_[0, np.cumsum(some[found_pairs])][pair_bounds])
                for row, count in enumerate(hits):
                    if count < least.min():
                        found.append([])
                        continue
                    text = plain[ends[row]:ends[row + 1]]
                    words, _ = shingles(text, np.array([0, len(text)]), 1)
                    blank = np.r_[True, _SPACE[text]]
                    lines = np.cumsum(text == 10)[~blank[1:] & blank[:-1]]
                    found.append(notices(words, found_pairs[pair_bounds[row]:pair_bounds[row + 1]], lines))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, _NOTICE_TYPE)], names=["doc_id", "notices"])
    return run


_NOTICE_TYPE = pa.list_(pa.struct([("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float64()),
                                   ("template_share", pa.float64())]))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """``doc_id, families, notices`` of every document; both lists are empty where none is found.

    ``notices`` names the paragraph (the line, from 0, where the notice starts), the family, the
    model's probability and the share of the family's best notice that the passage holds. A null
    text has no paragraphs. Repeated documents are scanned alike; an empty table gives an empty one.
    """
    notices = "array<struct<paragraph:int,family:string,probability:double,template_share:double>>"
    found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _classify(train()), f"doc_id long, notices {notices}")
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.family")).alias("families"), "notices")

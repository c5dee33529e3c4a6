"""Licence notices in documents, by a trained paragraph classifier.

A multinomial logistic regression over word and word-pair features tells licence families
from each other, from notices of licences it does not know, and from ordinary text. It is
trained on varied short notices and on paragraphs of the corpus. A predicted family must also
match one of its own notices word by word; otherwise the paragraph counts as an unknown
licence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.llm.samples import thinned
from catalink.llm.words import hash_spans, mix, slices, split_words, text_bytes

#: Usual short notices of each family.
NOTICES = {
    "apache-2.0": [
        "licensed under the apache license, version 2.0",
        "this file is distributed under the terms of the apache 2.0 license",
        "spdx-license-identifier: apache-2.0",
    ],
    "mit": [
        "released under the mit license",
        "permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "spdx-license-identifier: mit",
    ],
    "gpl": [
        "this work is licensed under the gnu general public license, version 3",
        "redistribute it under the terms of the gnu general public license as published by the free software foundation",
        "spdx-license-identifier: gpl-3.0-or-later",
    ],
    "bsd": [
        "use of this source code is governed by a bsd-style license",
        "redistribution and use in source and binary forms, with or without modification, are permitted",
        "spdx-license-identifier: bsd-3-clause",
    ],
    "mpl-2.0": [
        "this source code form is subject to the terms of the mozilla public license, v. 2.0",
        "spdx-license-identifier: mpl-2.0",
    ],
    "cc-by": ["licensed under cc by 4.0", "this work is licensed under a creative commons attribution 4.0 international license"],
    "cc-by-sa": ["licensed under cc by-sa 4.0", "available under the creative commons attribution-sharealike license"],
    "cc-by-nc": ["licensed under cc by-nc 4.0", "licensed under a creative commons attribution-noncommercial 4.0 international license"],
    "cc0": ["dedicated to the public domain under cc0 1.0 universal", "spdx-license-identifier: cc0-1.0"],
}
#: Notices with a place for a name that no family has.
UNKNOWN = ["licensed under the {} license", "released under the terms of the {} licence", "this work is under the {} public license, version {}"]
CLASSES = ["none", "unknown", *NOTICES]
#: Corpus paragraphs that the training uses at most, about, and copies of each notice.
SAMPLE_DOCS = 2_000
SAMPLE_PARAGRAPHS = 5_000
#: Characters of a training paragraph at most, to bound the sample; longer ones are not used.
LONGEST_SAMPLE = 20_000
COPIES = 20
#: Least probability of being a licence, and least share of a notice's word pairs present.
LEAST_PROBABILITY = 0.5
LEAST_MATCH = 0.6
#: Words and pairs in a larger share of ordinary paragraphs say nothing about licences.
MOST_ORDINARY = 0.002

_TRIM = np.zeros(256, dtype=bool)
_TRIM[list(b".,;:!?()\"'")] = True


@dataclass
class Paragraphs:
    """Features of all non-blank lines: a hash for each word and each pair of words."""

    text: np.ndarray  # by paragraph
    line: np.ndarray
    owner: np.ndarray  # by feature, the paragraph
    features: np.ndarray


def paragraphs(column: pa.Array) -> Paragraphs:
    raw, offsets = text_bytes(column)
    words = split_words(column)
    ends = words.ends.copy()
    for _ in range(2):
        ends -= (ends - words.starts > 1) & _TRIM[raw[ends - 1]]
    hashes = hash_spans(raw, words.starts, ends)[0]
    breaks = np.flatnonzero(raw == 10)
    line = np.searchsorted(breaks, words.starts) - np.searchsorted(breaks, offsets[:-1])[words.owners]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (line[1:] != line[:-1]) | (words.owners[1:] != words.owners[:-1])
    owner = np.cumsum(new) - 1
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])[~new[1:]]
    return Paragraphs(words.owners[new], line[new], np.append(owner, owner[1:][~new[1:]]), np.append(hashes, pairs))


@dataclass
class Model:
    features: np.ndarray  # ascending
    weights: np.ndarray  # by feature and class; the last row is for other features' share
    bias: np.ndarray
    notices: list[tuple[int, np.ndarray]]  # class, features

    def _table(self, p: Paragraphs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.features, p.features), len(self.features) - 1)
        known = self.features[at] == p.features
        size = np.maximum(np.bincount(p.owner, minlength=len(p.text)), 1)
        other = np.bincount(p.owner, ~known, len(p.text)) / size
        return p.owner[known], at[known], other

    def probabilities(self, p: Paragraphs) -> np.ndarray:
        owner, at, other = self._table(p)
        score = self.bias + other[:, None] * self.weights[-1]
        np.add.at(score, owner, self.weights[at])
        score = np.exp(score - score.max(1, keepdims=True))
        return score / score.sum(1, keepdims=True)

    def find(self, column: pa.Array) -> list[tuple[int, int, str, float, float]]:
        """(text, line, family, probability, match) of each licence notice."""
        p = paragraphs(column)
        chance = self.probabilities(p)
        found = []
        order = np.argsort(p.owner, kind="stable")
        cuts = np.searchsorted(p.owner[order], np.arange(len(p.text) + 1))
        for i in np.flatnonzero(1 - chance[:, 0] >= LEAST_PROBABILITY).tolist():
            best = 1 + int(chance[i, 1:].argmax())
            own = p.features[order[cuts[i] : cuts[i + 1]]]
            match = max((float(np.isin(n, own).mean()) for c, n in self.notices if c == best), default=0.0)
            family = CLASSES[best if match >= LEAST_MATCH else 1]
            found.append((int(p.text[i]), int(p.line[i]), family, float(1 - chance[i, 0]), match))
        return found


def train(ordinary: list[str], steps: int = 300) -> Model:
    """Fit to varied notices and to ordinary paragraphs, some of whose words serve as names."""
    rng = np.random.default_rng(0)
    names = [w for x in ordinary[:500] for w in x.split()] or ["example"]
    own = [(CLASSES.index(f), n) for f, notices in NOTICES.items() for n in notices]
    unknown = [(1, n.replace("{}", "%s")) for n in UNKNOWN]
    texts, classes = list(ordinary), [0] * len(ordinary)
    for c, notice in own * COPIES + unknown * COPIES * len(NOTICES):
        notice = notice % tuple(rng.choice(names, notice.count("%s"))) if c == 1 else notice
        words = [w for w in notice.split() if rng.random() > 0.05]
        around = [" ".join(rng.choice(names, n)) for n in rng.integers(0, 6, 2) * (rng.random(2) < 0.3)]
        texts.append(" ".join([around[0], *words, around[1]]) or "license")
        classes.append(c)
    exact = paragraphs(pa.array([n for _, n in own]))
    notices = [(c, np.unique(exact.features[exact.owner == i])) for i, (c, _) in enumerate(own)]
    generic = paragraphs(pa.array([n.replace("{}", " ") for n in UNKNOWN])).features
    usual, times = np.unique(paragraphs(pa.array(ordinary, pa.string())).features, return_counts=True)
    usual = usual[times > max(2, MOST_ORDINARY * len(ordinary))]
    features = np.setdiff1d(np.concatenate([generic, exact.features]), usual)
    model = Model(features, np.zeros((len(features) + 1, len(CLASSES))), np.zeros(len(CLASSES)), notices)
    p = paragraphs(pa.array([t.replace("\n", " ") for t in texts]))
    goal = np.eye(len(CLASSES))[np.array(classes)[p.text]]
    owner, at, other = model._table(p)
    table = np.zeros((len(goal), len(features) + 1))
    np.add.at(table, (owner, at), 1)
    table[:, -1] = other
    rate = 1 / np.sqrt(np.maximum(table.sum(0), 1))[:, None]
    for _ in range(steps):
        score = table @ model.weights + model.bias
        chance = np.exp(score - score.max(1, keepdims=True))
        miss = chance / chance.sum(1, keepdims=True) - goal
        model.weights -= 0.5 * (rate * (table.T @ miss) / 10 + 1e-3 * model.weights)
        model.bias -= 0.5 * miss.mean(0)
    return model


def licence_notices(docs: DataFrame) -> DataFrame:
    """(doc_id, line, family, probability, match) for each licence notice of each document.

    `line` counts from 0; `family` is `unknown` for a licence without a matching notice. Null,
    empty and licence-free texts have no row; repeated rows have theirs each. Columns other
    than doc_id and text are ignored.
    """
    lines = thinned(docs.select("doc_id", "text"), SAMPLE_DOCS).select(F.explode(F.split("text", "\n")).alias("line"))
    plain = lines.where("trim(line) != '' and not lower(line) rlike 'licen[sc]e|copyright|permission'")
    # Chosen by a hash, so that neither the order of the rows nor a frequent line decides.
    chosen = plain.where(F.length("line") <= LONGEST_SAMPLE).distinct().orderBy(F.xxhash64("line"), "line").limit(SAMPLE_PARAGRAPHS)
    model = train([r["line"] for r in chosen.collect()])

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64())
        for batch in batches:
            for part in slices(batch):
                columns = list(zip(*model.find(part.column("text")))) or [()] * 5
                text, *rest = (pa.array(c, k) for c, k in zip(columns, kinds))
                yield pa.record_batch([part.column("doc_id").take(text), *rest], ["doc_id", "line", "family", "probability", "match"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, line long, family string, probability double, match double"
    )

"""Licence notices in documents.

Normalised text (lower-case letters and digits) is compared with templates by
the Dice coefficient over the sets of word bigrams: twice the shared bigrams by
the sum of both sizes.  A coefficient bounds how much longer or shorter than the
template a passage may be and how many bigrams both must share, so only passages
with enough hits within that length are compared.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonbook.llm.tables import read_table

#: Notices as their publishers word them, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met",
    ],
    # The variants share their first conditions, so each is told by what only it has: here, that the disclaimer follows the second condition.
    "BSD-2-Clause": ["and/or other materials provided with the distribution. This software is provided by the copyright holders"],
    "BSD-3-Clause": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
    ],
    "BSD-4-Clause": ["All advertising materials mentioning features or use of this software must display the following acknowledgement"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-NC-ND-4.0": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-NC-SA-4.0": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "CC-BY-ND-4.0": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "EPL-1.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 "
        "which accompanies this distribution",
    ],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "AGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "version 2 as published by the Free Software Foundation.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1": [
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
        "as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": [
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
WORD = re.compile(r"[^\W_]+")


def normalised(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def different_ahead(places: np.ndarray, codes: np.ndarray, length: int) -> np.ndarray:
    """For each of the ascending ``places``, how many different ``codes`` the ``length`` words from there on have."""
    order = np.argsort(codes, kind="stable")
    again = np.flatnonzero(codes[order][1:] == codes[order][:-1])
    # A code counts for the starts after its last occurrence, and not too far before its place.
    first = np.zeros(len(places), np.int64)
    first[order[again + 1]] = order[again] + 1
    first = np.maximum(first, np.searchsorted(places, places - length, side="right"))
    changes = np.bincount(first, minlength=len(places) + 1) - np.bincount(np.arange(1, len(places) + 1), minlength=len(places) + 1)
    return np.cumsum(changes)[:-1]


class Scanner:
    """Finds passages whose coefficient with a template is at least ``least``."""

    def __init__(self, templates: dict[str, list[str]], least: float) -> None:
        self.least = least
        self.names = [name for name, texts in templates.items() for _ in texts]
        words = [normalised(text) for texts in templates.values() for text in texts]
        self.numbers = {word: k for k, word in enumerate(sorted({w for text in words for w in text}), 1)}
        self.base = len(self.numbers) + 1
        self.bigrams = [set(self._bigrams(text).tolist()) for text in words]
        self.known = np.zeros((len(words), self.base**2), bool)
        for row, bigrams in zip(self.known, self.bigrams, strict=True):
            row[list(bigrams)] = True
        self.any = self.known.any(axis=0)

    def _bigrams(self, words: list[str]) -> np.ndarray:
        numbers = np.fromiter((self.numbers.get(word, 0) for word in words), np.int64, len(words))
        return numbers[:-1] * self.base + numbers[1:]

    def _passages(self, words: list[str], codes: np.ndarray, hits: np.ndarray, template: int) -> Iterator[tuple[float, int, int]]:
        """(coefficient, first word, word after the last) of similar passages that start and end with a hit."""
        size = len(self.bigrams[template])
        shortest, longest = math.ceil(self.least / (2 - self.least) * size), int((2 - self.least) / self.least * size)
        shared = math.ceil(self.least * (size + shortest) / 2)
        places = hits[self.known[template, codes[hits]]]
        if len(places) < shared:
            return
        most = 2 * longest
        for first in np.flatnonzero(different_ahead(places, codes[places], most) >= shared):
            seen: set = set()
            common = 0
            start = before = int(places[first])
            for place in places[first:].tolist():
                for at in range(before, place + 1):
                    pair = (words[at], words[at + 1])
                    if pair not in seen:
                        seen.add(pair)
                        common += bool(self.known[template, codes[at]])
                before = place + 1
                if len(seen) > longest or place - start >= most:
                    break
                score = 2 * common / (size + len(seen))
                if score >= self.least:
                    yield score, start, place + 2

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(licence, coefficient, first word, word after the last) of the best passages, none overlapping, in order."""
        words = normalised(text)
        if len(words) < 2:
            return []
        codes = self._bigrams(words)
        hits = np.flatnonzero(self.any[codes])
        found = [(-score, start, end, k) for k in range(len(self.names)) for score, start, end in self._passages(words, codes, hits, k)]
        chosen: list[tuple[str, float, int, int]] = []
        taken = np.zeros(len(words) if found else 0, bool)
        for score, start, end, template in sorted(found):
            if not taken[start:end].any():
                taken[start:end] = True
                chosen.append((self.names[template], -score, start, end))
        return sorted(chosen, key=lambda notice: notice[2])


def licence_notices(documents: DataFrame, templates: dict[str, list[str]] | None = None, least: float = 0.8) -> DataFrame:
    """Every licence notice in ``documents`` (doc_id, text): doc_id, licence, ``similarity``, ``first_word`` and ``end_word``.

    Words are counted from 0 in the normalised text; ``end_word`` is the one
    after the notice.  Where passages overlap, the most similar counts, the
    first of them at ties.  A notice has at most twice as many words as a similar
    text without repetitions could have, so long texts take time in proportion
    to their length.  NULL and empty texts have no notice.  Repeated rows are each
    reported, and other columns are ignored.
    """
    templates = TEMPLATES if templates is None else templates

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates, least)
        for batch in batches:
            found = [(row, *notice) for row, text in enumerate(batch.column("text")) for notice in scanner.scan(text.as_py())]
            if found:
                rows, names, scores, starts, ends = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows)), pa.array(names), pa.array(scores), pa.array(starts), pa.array(ends)],
                    ["doc_id", "licence", "similarity", "first_word", "end_word"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, licence string, similarity double, first_word long, end_word long"
    return documents.select("doc_id", F.col("text")).mapInArrow(scanned, columns)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in every document."""
    return licence_notices(read_table(spark, folder, "documents"))

"""License notices in texts, found by winnowed fingerprints and confirmed by alignment.

Hashes of word pairs are thinned by winnowing: of every few neighbouring hashes the
smallest is kept, so any shared run of five words shares a kept hash. The hashes
kept of the notices form an inverted index. A document's kept hashes look up which
notice could stand where; there, a banded alignment of the two word sequences
measures how much of the notice is present, and from where to where. Words that
tell one license from its relatives (versions, Lesser, NC and the like) must agree.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from livearrivals.llm.columns import id_and_text, map_batches, utf8
from livearrivals.llm.rolling import BASES, Powers, WordHashes, window_hashes
from livearrivals.sources.tables import read_table

#: Wording by which texts state their license.
NOTICES = {
    "Apache-2.0 short": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                         "compliance with the License. You may obtain a copy of the License at",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-4.0 long": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "GPL-3.0 short": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                      "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                      "option) any later version.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "MIT short": "Released under the MIT License.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
           "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
           "persons to whom the Software is furnished to do so, subject to the following conditions",
}
#: GNU licenses: name, and the versions with the dates in the titles of their full texts.
GNU = {
    "GPL": ("GNU General Public License", {"2": "June 1991", "3": "29 June 2007"}),
    "LGPL": ("GNU Lesser General Public License", {"2.1": "February 1999", "3": "29 June 2007"}),
    "AGPL": ("GNU Affero General Public License", {"3": "19 November 2007"}),
}
for _short, (_name, _versions) in GNU.items():
    for _version, _date in _versions.items():
        _id = f"{_short}-{_version}" + ("" if "." in _version else ".0")
        NOTICES |= {
            f"{_id} short": f"This work is licensed under the {_name}, version {_version}.",
            f"{_id} header": f"This program is free software: you can redistribute it and/or modify it under the terms of the {_name} as "
                             f"published by the Free Software Foundation, either version {_version} of the License, or (at your option) "
                             "any later version.",
            f"{_id} title": f"{_name} Version {_version}, {_date} Copyright (C)",
        }
for _short, _name in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
                      "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _version, _scope in {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}.items():
        NOTICES |= {
            f"CC-{_short}-{_version}": f"Licensed under CC {_short} {_version}.",
            f"CC-{_short}-{_version} long": f"This work is licensed under a Creative Commons {_name} {_version} {_scope} License",
        }
NOTICES |= {
    "Apache-2.0 title": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "BSD-3-Clause short": "Licensed under the BSD 3-Clause License.",
    "BSD-2-Clause short": "Licensed under the BSD 2-Clause License.",
    "CC0-1.0 short": "Licensed under CC0 1.0.",
    "CC0-1.0": "To the extent possible under law, the author has dedicated all copyright and related and neighboring rights to this "
               "software to the public domain worldwide.",
    "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "MPL-2.0 short": "Licensed under the Mozilla Public License, version 2.0.",
    "MPL-2.0 title": "Mozilla Public License Version 2.0 1. Definitions",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
#: Words that only some relatives of a license have, in one spelling.
VARIANTS = {b"lesser": b"lesser", b"library": b"library", b"affero": b"affero", b"nc": b"nc", b"noncommercial": b"nc", b"commercial": b"nc",
            b"nd": b"nd", b"noderivatives": b"nd", b"noderivs": b"nd", b"derivatives": b"nd", b"derivs": b"nd", b"sa": b"sa",
            b"sharealike": b"sa", b"alike": b"sa"}
#: Lower-case ASCII letters, with punctuation and control characters as spaces; lengths don't change.
PLAIN = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))
WORD = re.compile(rb"[^ ]+")
GRAM, WINDOW = 2, 4
#: Words by which an alignment may stray from its diagonal.
BAND = 8


def winnowed(hashes: np.ndarray) -> np.ndarray:
    """Positions of the hashes that are the smallest (the last of equals) of some window of neighbours."""
    if len(hashes) <= WINDOW:
        return np.array([len(hashes) - 1 - int(np.argmin(hashes[::-1]))]) if len(hashes) else np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
    return np.unique(np.arange(len(windows)) + WINDOW - 1 - np.argmin(windows[:, ::-1], axis=1))


def align(notice: list[bytes], words: list[bytes], offset: int) -> tuple[int, int, int, int]:
    """Best local alignment near a diagonal: (score, matched words, first word, end word).

    ``offset`` is where the notice would start in ``words``. A match adds 2, a word
    skipped or replaced costs 1; ``words`` is read within BAND words of the diagonal.
    Of equal alignments, the one that starts nearest to ``offset`` is the best.
    """
    none = (0, 0, 0, 0)
    above: dict[int, tuple[int, int, int, int]] = {}
    best = none
    for i, expected in enumerate(notice):
        row: dict[int, tuple[int, int, int, int]] = {}
        for j in range(max(0, offset + i - BAND), min(len(words), offset + i + BAND + 1)):
            score, matched, first, _ = above.get(j - 1, none)
            same = words[j] == expected
            cell = (score + 2, matched + 1, first if score else j, j + 1) if same else (score - 1, matched, first, j + 1)
            for other in (above.get(j), row.get(j - 1)):
                if other and other[0] - 1 > cell[0]:
                    cell = (other[0] - 1, *other[1:])
            if cell[0] > 0:
                row[j] = cell
                if same and (*cell[:2], -abs(cell[2] - offset)) > (*best[:2], -abs(best[2] - offset)):
                    best = cell
        above = row
    return best


def same_license(notice: list[bytes], words: list[bytes]) -> bool:
    """Whether ``words`` have the variant words of the notice and no others, and its numbers in order."""
    if [VARIANTS[w] for w in notice if w in VARIANTS] != [VARIANTS[w] for w in words if w in VARIANTS]:
        return False
    numbers = filter(bytes.isdigit, words)
    return all(w in numbers for w in notice if w.isdigit())


class NoticeIndex:
    """Inverted index from kept word-pair hashes to notices and positions in them."""

    def __init__(self, notices: dict[str, str]):
        self.names = list(notices)
        self.words = [text.encode().translate(PLAIN).split() for text in notices.values()]
        self.counts = [Counter(words) for words in self.words]
        self.hashes, self.powers = WordHashes(), Powers(BASES[0])
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for n, words in enumerate(self.words):
            grams = self.grams(words)
            for at in range(len(grams)):  # every pair: which of them a document keeps depends on its neighbours
                self.places[int(grams[at])].append((n, at))
        self.known = np.array(sorted(self.places), np.uint64)

    def grams(self, words: list[bytes]) -> np.ndarray:
        return window_hashes(self.hashes.of(words), GRAM, self.powers)

    def possible(self, n: int, words: list[bytes], offset: int, coverage: float) -> bool:
        """Whether the words that an alignment would read hold enough of the notice's words, in any order."""
        near = set(words[max(0, offset - BAND) : max(0, offset + len(self.words[n]) + BAND)])
        return sum(self.counts[n][w] for w in near & self.counts[n].keys()) >= coverage * len(self.words[n])

    def find(self, text: bytes, coverage: float) -> list[tuple[str, float, int, int]]:
        """(notice, coverage, start, stop) of the best notice at each place, in bytes."""
        plain = text.translate(PLAIN)
        words = plain.split()
        grams = self.grams(words)
        kept = winnowed(grams)
        hits = kept[np.isin(grams[kept], self.known)]
        tried, found = set(), []
        for at in hits.tolist():
            for n, place in self.places[int(grams[at])]:
                if (n, at - place) in tried:
                    continue
                tried.add((n, at - place))
                if not self.possible(n, words, at - place, coverage):
                    continue
                score, matched, first, end = align(self.words[n], words, at - place)
                if matched >= coverage * len(self.words[n]) and same_license(self.words[n], words[first:end]):
                    found.append((score, matched / len(self.words[n]), n, first, end))
        if not found:
            return []
        places = [m.span() for m in WORD.finditer(plain)]
        taken: list[tuple[int, int]] = []
        out = []
        for _, share, n, first, end in sorted(found, key=lambda x: (-x[0], -x[1], x[3], x[2])):
            if all(end <= a or first >= b for a, b in taken):
                taken.append((first, end))
                out.append((self.names[n], share, places[first][0], places[end - 1][1]))
        return sorted(out, key=lambda x: x[2])


def license_notices(docs: DataFrame, notices: dict[str, str] | None = None, coverage: float = 0.8, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, notice, coverage, start, stop) for each place of a text that holds a notice.

    ``coverage`` is the least share of a notice's words, in order, that must be
    there; version numbers and words such as Lesser or NC must all agree. start and stop count characters of the text. Where notices overlap, the
    one that matches most words is reported. Null and empty texts have none;
    repeated rows each give their rows.
    """
    index = NoticeIndex(notices or NOTICES)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"]), strict=True):
            rows.extend((doc_id, name, share, len(text[:start].decode()), len(text[:stop].decode()))
                        for name, share, start, stop in index.find(text, coverage))
        kinds = {"doc_id": pa.int64(), "notice": pa.string(), "coverage": pa.float64(), "start": pa.int64(), "stop": pa.int64()}
        return pa.record_batch({c: pa.array([r[i] for r in rows], kind) for i, (c, kind) in enumerate(kinds.items())})

    return map_batches(id_and_text(docs, id_col, text_col), work, "doc_id long, notice string, coverage double, start long, stop long")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in the documents, with its coverage and place."""
    return license_notices(read_table(spark, tables_dir, "documents"))

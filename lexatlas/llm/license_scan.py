"""License notices in documents, found by patience alignment with templates.

Words that occur once in a passage and once in a template anchor the two; the
longest increasing run of anchors is kept, and the gaps between them are
aligned in the same way.  The share of a template's words that the alignment
covers tells how much of the notice is there.

Whole texts are scanned.  An alignment is tried only where a stretch of text
has enough words of the template to reach the wanted coverage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexatlas.llm.text_arrays import ALPHANUMERIC, binary_column, find_words, slices

#: Notices that name a license, and the opening or operative words of license texts.
LICENSE_NOTICES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": ("Apache License, Version 2", "under the Apache 2.0 license"),
    "Apache-2.0 header": ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                          "except in compliance with the License. You may obtain a copy of the License at",),
    "All rights reserved": ("All rights reserved.",),
    "BSD": ("under the BSD license",
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:"),
    "CC0-1.0": ("CC0 1.0 Universal", "under the CC0 license"),
    "EPL-2.0": ("Eclipse Public License v2.0", "Eclipse Public License, version 2", "Eclipse Public License v. 2.0"),
    "ISC": ("under the ISC license",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "MIT": ("under the MIT License",),
    "MIT text": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction",),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License, version 2"),
}
for _name, _family, _versions in (("GPL", "GNU General Public License", ("1", "2", "3")),
                                  ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
                                  ("AGPL", "GNU Affero General Public License", ("3",))):
    for _version in _versions:
        LICENSE_NOTICES[f"{_name}-{_version if '.' in _version else _version + '.0'}"] = (
            f"{_family}, version {_version}", f"{_family} v{_version}",
            f"{_family} as published by the Free Software Foundation, either version {_version} of the License",
            f"{_family} as published by the Free Software Foundation; version {_version} of the License")
for _short, _long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                      ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                      ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        LICENSE_NOTICES[f"CC-{_short}-{_version}"] = (f"CC {_short} {_version}", f"Creative Commons {_long} {_version}")

#: Words that tell related licenses apart: a notice counts only if these are the template's, in its order.
TELLING_WORDS = ("1 2 3 4 5 affero lesser nc nd sa noncommercial noderivatives noderivs sharealike "
                 "non commercial derivatives derivs share alike")
SLACK = 1.25


def align(text: Sequence[int], template: Sequence[int]) -> list[tuple[int, int]]:
    """Matching places of two word sequences, increasing in both."""
    matched, open_ = [], [(0, len(text), 0, len(template))]
    while open_:
        a, b, c, d = open_.pop()
        while a < b and c < d and text[a] == template[c]:
            matched.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            matched.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(template[c:d], c)}
        anchors = [(i, place[w]) for i, w in enumerate(text[a:b], a) if here[w] == 1 and there[w] == 1]
        previous = (a, c)
        for i, j in _increasing(anchors):
            matched.append((i, j))
            open_.append((previous[0], i, previous[1], j))
            previous = (i + 1, j + 1)
        if previous != (a, c):
            open_.append((previous[0], b, previous[1], d))
    return sorted(matched)


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest run of pairs whose second places increase (patience sorting)."""
    tops: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        before.append(last[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(j)
            last.append(k)
        else:
            tops[pile], last[pile] = j, k
    out, k = [], last[-1] if last else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


def _stretches(present: np.ndarray, size: int, least: int) -> list[tuple[int, int]]:
    """Merged stretches of ``size`` words of which at least ``least`` are present."""
    total = np.concatenate(([0], np.cumsum(present)))
    begin = np.arange(max(1, len(present) - size + 1))
    dense = begin[total[np.minimum(begin + size, len(present))] - total[begin] >= least]
    if not len(dense):
        return []
    cuts = np.flatnonzero(np.diff(dense) > 1) + 1
    return [(int(p[0]), int(min(p[-1] + size, len(present)))) for p in np.split(dense, cuts)]


def _first_notice(hashes: np.ndarray, template: np.ndarray, least: int,
                  telling: np.ndarray) -> tuple[int, int, int] | None:
    """First and last word of the first alignment with enough words, and their number.

    Between them the text has the same ``telling`` words as the template.

    A longer passage may hold the notice more than once, so it is aligned one
    notice's length at a time.
    """
    size = int(np.ceil(SLACK * len(template)))
    told = template[np.isin(template, telling)]
    for start in np.flatnonzero(np.isin(hashes, template[:len(template) - least + 1])):
        pairs = align(hashes[start:start + size].tolist(), template.tolist())
        if len(pairs) >= least:
            first, last = int(start + pairs[0][0]), int(start + pairs[-1][0])
            span = hashes[first:last + 1]
            if np.array_equal(span[np.isin(span, telling)], told):
                return first, last, len(pairs)
    return None


def _separate(found: list[dict]) -> list[dict]:
    """Of notices that overlap only the one with the most matching words; it may contain the others."""
    kept: list[dict] = []
    for notice in sorted(found, key=lambda n: (-n["words"], n["license"])):
        if all(notice["last"] <= k["first"] or k["last"] <= notice["first"] for k in kept):
            kept.append(notice)
    return sorted(kept, key=lambda n: n["first"])


def _hashed(texts: Sequence[str]) -> list[np.ndarray]:
    """The words of each text, as hashes."""
    data, offsets = binary_column(pa.array(list(texts), pa.string()))
    words = find_words(data, offsets, ALPHANUMERIC, lower=True)
    return [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]


def scan_licenses(docs: DataFrame, templates: Mapping[str, Sequence[str]] = LICENSE_NOTICES, coverage: float = 0.9,
                  id_col: str = "doc_id", text_col: str = "text", telling_words: str = TELLING_WORDS) -> DataFrame:
    """License notices of every whole text.

    ``templates`` lists the wordings of each license.

    Returns one row per document row: the id, ``licenses`` (names, in
    alphabetical order) and ``notices``, an array of the name, the
    ``coverage`` of the template and the first and past-the-last word of each
    notice found; of overlapping notices the one with the most matching words
    counts.  Words are lower-cased runs of ASCII letters, digits and non-ASCII
    characters.  Null and empty texts have no notices; other columns
    are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    names = [name for name, wordings in templates.items() for _ in wordings]
    wordings = _hashed([text for own in templates.values() for text in own])
    known = [(name, words, int(np.ceil(coverage * len(words) - 1e-9))) for name, words in zip(names, wordings) if len(words)]
    telling = _hashed([telling_words])[0]
    vocabulary = np.unique(np.concatenate([words for _, words, _ in known] or [np.zeros(0, np.uint64)]))

    def notices(hashes: np.ndarray, symbol: np.ndarray, members: np.ndarray, needed: np.ndarray) -> list[dict]:
        found = []
        if not symbol.any():
            return found
        present = np.bincount(symbol, minlength=members.shape[1]) > 0
        for k in np.flatnonzero(members @ present.astype(np.float32) >= needed):
            name, template, least = known[k]
            for a, b in _stretches(members[k][symbol] > 0, int(np.ceil(SLACK * len(template))), least):
                while (match := _first_notice(hashes[a:b], template, least, telling)) is not None:
                    first, last, n = match
                    found.append({"license": name, "coverage": n / len(template), "words": n,
                                  "first": a + first, "last": a + last + 1})
                    a += last + 1
        return _separate(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Which words each wording has, and how many different ones of them a text with the notice has at least.
        members = np.array([np.append(False, np.isin(vocabulary, words)) for _, words, _ in known],
                           dtype=np.float32).reshape(len(known), len(vocabulary) + 1)
        needed = members.sum(axis=1) - [len(words) - least for _, words, least in known]
        for batch in batches:
            data, offsets = binary_column(batch.column(1))
            out = []
            for i, j in slices(offsets):
                own = find_words(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], ALPHANUMERIC, lower=True)
                at = np.searchsorted(vocabulary, own.hashes).clip(max=max(0, len(vocabulary) - 1))
                symbol = np.where(vocabulary[at] == own.hashes, at + 1, 0) if len(vocabulary) else np.zeros_like(at)
                out += [notices(own.hashes[a:b], symbol[a:b], members, needed)
                        for a, b in zip(own.first[:-1], own.first[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([sorted({n["license"] for n in row}) for row in out], pa.list_(pa.string())),
                 pa.array([[{k: n[k] for k in ("license", "coverage", "first", "last")} for n in row] for row in out],
                          pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()),
                                              ("first", pa.int32()), ("last", pa.int32())])))],
                ["id", "licenses", "notices"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, licenses array<string>, "
                             "notices array<struct<license:string,coverage:double,first:int,last:int>>")
            .withColumnRenamed("id", id_col))


"""Cognates, family trees, contact and merged languages against plain restatements on made-up words."""

from __future__ import annotations

import itertools
import math
import random
import tracemalloc
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from lexatlas.operators.unified import same_languages

FORMS = ("data_type string, dataset_name string, ID string, Language_ID string, Parameter_ID string, "
         "Value string, Segments string, Cognateset_ID string")
LANGUAGES = ("data_type string, dataset_name string, ID string, Glottocode string, ISO639P3 string, "
             "Latitude string, Longitude string, Family string")
SPOKEN = "spoken_language"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def joins(names, distance, limit=None):
    """Average linkage straight from its definition, in exact fractions."""
    groups, out = {n: [n] for n in names}, []
    while len(groups) > 1:
        mean, a, b = min((sum(distance(x, y) for x in groups[p] for y in groups[q]) / Fraction(len(groups[p]) * len(groups[q])), p, q)
                         for p, q in itertools.combinations(sorted(groups), 2))
        if limit is not None and mean > limit:
            break
        groups[a] += groups.pop(b)
        out.append((a, b, len(groups[a]), round(float(mean), 9)))
    return groups, out


def sets_by_definition(words):
    """For each word the name of its set."""
    own = {w: w.split() for w in words}
    far = {(x, y): Fraction(edits(own[x], own[y]), max(len(own[x]), len(own[y]))) for x in own for y in own}
    groups, _ = joins(own, lambda x, y: far[x, y], Fraction(1, 2))
    return {w: name for name, group in groups.items() for w in group}


def test_chains_of_codes_are_one_language(spark):
    chain = [(SPOKEN, "d", f"{(i * 37) % 101:03d}", f"g{i // 2}", f"i{(i + 1) // 2}", None, None, None) for i in range(60)]
    others = [(SPOKEN, "e", f"{i}", code, code, None, None, None) for i, code in enumerate([None, "", " ", None, "", " "])]
    others += [("sign_language", "s", "1", "g1", "i1", None, None, None), (SPOKEN, "e", "7", "i3", "g3", None, None, None)]
    got = {tuple(r.record): tuple(r.language) for r in same_languages(spark.createDataFrame(chain * 2 + others, LANGUAGES)).collect()}
    first = min(r[2] for r in chain)
    assert got == {("d", r[2]): ("d", first) for r in chain} | {("e", r[2]): ("e", r[2]) for r in others if r[1] == "e"}

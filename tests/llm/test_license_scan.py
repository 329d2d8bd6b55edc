"""License notices in made-up documents, and the alignment itself."""

import random

from lexatlas.llm.license_scan import LICENSE_NOTICES, align, scan_licenses


def test_alignment_increases_and_matches():
    rng = random.Random(1)
    for _ in range(200):
        text = [rng.randrange(12) for _ in range(rng.randrange(30))]
        template = [rng.randrange(12) for _ in range(rng.randrange(15))]
        pairs = align(text, template)
        assert all(text[i] == template[j] for i, j in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
        assert align(template, template) == [(i, i) for i in range(len(template))]


def test_finds_each_notice_once(spark):
    filler = "some words of the text that are free for any use " * 30
    notices = [(name, notice) for name, wordings in LICENSE_NOTICES.items() for notice in wordings]
    docs = [(i, f"{filler}\n{notice.upper()}\n{filler}", 1) for i, (_, notice) in enumerate(notices)]
    (text,), (mit,) = LICENSE_NOTICES["MIT text"], LICENSE_NOTICES["MIT"]
    edited = text.replace("granted", "given").replace("charge", "cost")
    docs += [(1000, edited, 1), (1001, f"{mit} and {filler} {mit} {mit}", 1), (1002, None, 1), (1003, "", 1),
             (1004, filler, 1), (1005, filler * 2000 + mit, 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string, notices int")
    got = {r.doc_id: r for r in scan_licenses(table).collect()}
    for i, (name, _) in enumerate(notices):
        assert got[i].licenses == [name]
    assert got[1000].licenses == ["MIT text"] and got[1000].notices[0].coverage < 1
    assert [n.license for n in got[1001].notices] == ["MIT"] * 3
    assert not any(got[i].licenses for i in (1002, 1003, 1004))
    assert got[1005].licenses == ["MIT"]
    assert scan_licenses(table.limit(0)).count() == 0
    assert not any(r.licenses for r in scan_licenses(table, {}).collect())


def test_related_licenses_are_told_apart(spark):
    cases = {
        "Licensed under the MIT License": ["MIT"],
        "Copyright 2020 A. Writer. All rights reserved.": ["All rights reserved"],
        "under the terms of the GNU General Public License, version 2": ["GPL-2.0"],
        "GNU Lesser General Public License, version 2.1": ["LGPL-2.1"],
        "Licensed under CC BY-ND 4.0.": ["CC-BY-ND-4.0"],
        "Licensed under CC BY-NC-SA 3.0.": ["CC-BY-NC-SA-3.0"],
        "Licensed under CC BY 1.0.": [],
        "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version.": ["AGPL-3.0"],
        "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
        "Licensed under the Apache License, Version 1.1.": [],
    }
    table = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in scan_licenses(table).collect()}
    assert got == dict(enumerate(cases.values()))

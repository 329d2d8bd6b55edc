"""Header normalisation rules for long wordlists, on plain Python names.

The same rules run inside Spark on header arrays
(:func:`lexatlas.operators.ingest.normalize_headers`); this version renames
a DataFrame's columns.  Names are stripped and taken left to right; each takes
the first target whose rule matches its lower-cased form and that no earlier
column took; others keep their stripped name.
"""

from __future__ import annotations

RULES = [
    ("Form", lambda n: "form" in n),
    ("Concept", lambda n: "concept" in n or "gloss" in n or "param" in n),
    ("Glottocode", lambda n: "glotto" in n),
    ("LangID", lambda n: "langid" in n),
    ("Latitude", lambda n: "lat" in n or n == "y"),
    ("Longitude", lambda n: "lon" in n or "lng" in n or n == "x"),
]


def normalize_names(names: list[str]) -> list[str]:
    taken: set[str] = set()
    out = []
    for raw in names:
        stripped = raw.strip()
        low = stripped.lower()
        new = stripped
        for target, rule in RULES:
            if target not in taken and rule(low):
                new = target
                taken.add(target)
                break
        out.append(new)
    return out

"""A strict tokenizer for the text of one CSV file.

Rules: header first; comma separator; double-quote quoting with doubled
quotes, quoted commas and quoted line breaks; CRLF counts as LF; a leading
byte-order mark is ignored; blank lines are skipped; only an empty field is
null.  A file is malformed when it is empty, a quote is never closed, a quote
appears inside an unquoted field or right after a closing quote, or a line
has more fields than the header.  Shorter lines are padded with nulls.

This is the only per-file Python in the ingest path; it runs inside a pandas
UDF, one file per row, and everything after it is ordinary Spark work.
"""

from __future__ import annotations

import re
from typing import NamedTuple

BOM = "﻿"


class ParsedCsv(NamedTuple):
    ok: bool
    error: str | None
    header: list[str] | None
    records: list[list[str | None]] | None


class CsvError(ValueError):
    pass


# One field: a quoted field (doubled quotes inside) or a run without quotes,
# commas or line breaks.
FIELD = re.compile(r'"((?:[^"]|"")*)"|([^,"\n]*)')


def _records(text: str):
    """Yield (raw fields, last field quoted) per line; raises CsvError on bad
    quoting.  Scans field by field with one regular expression."""
    n = len(text)
    i = 0
    fields: list[str] = []
    while i < n:
        m = FIELD.match(text, i)
        quoted = m.group(1) is not None
        fields.append(m.group(1).replace('""', '"') if quoted else m.group(2))
        j = m.end()
        if j >= n:
            yield fields, quoted
            return
        ch = text[j]
        if ch == ",":
            i = j + 1
            if i >= n:
                fields.append("")
                yield fields, False
                return
            continue
        if ch == "\n":
            yield fields, quoted
            fields = []
            i = j + 1
            continue
        if quoted:
            raise CsvError("text after closing quote")
        raise CsvError("unclosed quote or quote inside unquoted field")


def parse_csv(text: str | None) -> ParsedCsv:
    """Parse a whole file's text into its header and padded records."""
    if text is None or text == "":
        return ParsedCsv(False, "empty", None, None)
    if text.startswith(BOM):
        text = text[1:]
    text = text.replace("\r\n", "\n")
    header: list[str] | None = None
    records: list[list[str | None]] = []
    try:
        for fields, last_quoted in _records(text):
            if len(fields) == 1 and fields[0] == "" and not last_quoted:
                continue
            if header is None:
                header = fields
                continue
            if len(fields) > len(header):
                return ParsedCsv(False, "too many fields", None, None)
            row: list[str | None] = [f if f != "" else None for f in fields]
            row.extend([None] * (len(header) - len(fields)))
            records.append(row)
    except CsvError as exc:
        return ParsedCsv(False, str(exc), None, None)
    if header is None:
        return ParsedCsv(False, "empty", None, None)
    return ParsedCsv(True, None, header, records)


def unique_names(header: list[str]) -> list[str]:
    """Repeated names get '.1', '.2', ... in order of repetition."""
    seen: dict[str, int] = {}
    out = []
    for name in header:
        k = seen.get(name, 0)
        out.append(name if k == 0 else f"{name}.{k}")
        seen[name] = k + 1
    return out


def table_columns(names: list[str], reserved: tuple[str, ...] = ()) -> list[str]:
    """Names for a stored table: different also when case is ignored, and none of them reserved.

    A name that is taken gets the first free '.1', '.2', ...; others stay.
    """
    taken = {n.lower() for n in reserved}
    wanted = {n.lower() for n in names}
    out = []
    for name in names:
        new, k = name, 0
        while new.lower() in taken or (k and new.lower() in wanted):
            k += 1
            new = f"{name}.{k}"
        taken.add(new.lower())
        out.append(new)
    return out

"""The strict CSV tokenizer, case by case."""

from __future__ import annotations

import pandas as pd

from lexatlas.functions.csv_text import parse_csv, table_columns, unique_names
from lexatlas.sources import cldf


def test_quotes_commas_and_line_breaks():
    p = parse_csv('a,b,c\n1,"x, y","say ""hi""\nthere"\n')
    assert p.ok and p.header == ["a", "b", "c"]
    assert p.records == [["1", "x, y", 'say "hi"\nthere']]


def test_bom_crlf_blank_lines_and_padding():
    p = parse_csv("﻿a,b\r\n\r\n1\r\n,2\r\n\n")
    assert p.ok and p.header == ["a", "b"]
    assert p.records == [["1", None], [None, "2"]]


def test_empty_quoted_field_is_null():
    assert parse_csv('a,b\n"",x\n').records == [[None, "x"]]


def test_malformed_cases():
    assert parse_csv("").ok is False
    assert parse_csv(None).ok is False
    assert parse_csv('a,b\n1,"open\n').ok is False
    assert parse_csv('a,b\n1,x"y\n').ok is False
    assert parse_csv('a,b\n1,2,3\n').ok is False
    assert parse_csv('a,b\n"x"y,2\n').ok is False


def test_header_only_file_has_no_records():
    p = parse_csv("a,b\n")
    assert p.ok and p.records == []


def test_unique_names():
    assert unique_names(["a", "b", "a", "a"]) == ["a", "b", "a.1", "a.2"]


def test_table_columns_differ_without_case_and_avoid_reserved_names():
    assert table_columns(["Name", "name", "a", "a.1", "A"]) == ["Name", "name.1", "a", "a.1", "A.2"]
    assert table_columns(["dataset_name", "ID"], ("dataset_name",)) == ["dataset_name.1", "ID"]


def test_large_files_are_parsed_one_after_the_other():
    texts = pd.Series(["a\n" + "x\n" * cldf.TEXT_AT_ONCE, "b\n1", None, "c,c\n" + "y\n" * cldf.TEXT_AT_ONCE])
    parts = list(cldf.parse_contents.func(iter([texts, texts[1:2]])))
    assert len(parts) > 2 and max(len(p) for p in parts) < 4
    found = pd.concat(parts)
    assert found["header"].tolist() == [["a"], ["b"], None, ["c", "c"], ["b"]]
    assert found["ok"].tolist() == [True, True, False, True, True]


def test_headers_come_without_records():
    texts = pd.Series([" a ,b\n" + "x\n" * 1000, "a\n1,2", None, 'a\n"x'])
    (found,) = cldf.parse_headers.func(iter([texts]))
    assert found.columns.tolist() == ["ok", "header"]
    assert found["ok"].tolist() == [True, False, False, False]
    assert found["header"].tolist() == [[" a ", "b"], None, None, None]

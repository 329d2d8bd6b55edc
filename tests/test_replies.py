"""Reply jobs: small worked cases and brute force over the stored replies."""

from __future__ import annotations

import json
import os
import re

import pandas as pd
import pytest
from lexatlas.plans import replies as P
from tests.helpers import assert_same_rows

# Made-up model replies for the tests.
CLEAN_CASES = [
    ('A\n\n{"tool": "t", "params": {}}\nB', "A\n\nB"),
    ('{"text": "Hello"}', "Hello"),
    ('{"text": "{\\"text\\": \\"deep\\"}"}', "deep"),
    ('A transaction {"note": "x"} was logged', 'A transaction {"note": "x"} was logged'),
    ('A {"transaction": 1} B', "A  B"),
    ("Sure.\n```json\n{\"tool\": \"read_csv\"}\n```\nok", "Sure.\n\nok"),
    ("a\n\n\n\nb", "a\n\nb"),
    ("keep { this } and {\"action\": \"x\"}", "keep { this } and"),
    ("zero‌width", "zero‌width"),
    ("", ""),
    (None, ""),
    ('{"text": 5}', None),
]


CLASSIFY_CASES = [
    ('{"text": "Hello"}', ("text", None, None, "Hello")),
    ('{"action": "cluster"}', ("tool_call", "cluster", "{}", None)),
    ('Sure ```json\n{"tool": "t", "params": {"b": 1, "a": [1, 2]}}\n``` done',
     ("tool_call", "t", '{"b":1,"a":[1,2]}', None)),
    ("just prose", ("text", None, None, "just prose")),
    ("   ", ("text", None, None, None)),
    ("{'tool': 'x'}", ("text", None, None, None)),
    ('before {"tool": "map", "params": null} after', ("tool_call", "map", "null", None)),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def stored(root):
    df = pd.read_parquet(os.path.join(root, "chat_replies.parquet"))
    return df.drop_duplicates("reply_id")


def _first_array(text):
    if not text:
        return None
    m = re.search(r"\[.*?\]", text, re.DOTALL)
    if not m:
        return None
    try:
        v = json.loads(m.group(0), parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    if not isinstance(v, list):
        return None
    return [x if isinstance(x, str) or x is None else json.dumps(x, separators=(",", ":"))
            for x in v]


def test_extract_concept_lists(spark, root, stored):
    expected = []
    for rid, text in zip(stored.reply_id, stored.text):
        arr = _first_array(text)
        if arr is not None:
            expected.extend((rid, i + 1, c) for i, c in enumerate(arr))
    assert expected
    assert_same_rows(P.extract_concept_lists_job(spark, root), expected)


def test_concept_list_small_cases(spark):
    from lexatlas.operators.replies import extract_concept_lists

    df = spark.createDataFrame([(1, 'See ["mother", "father"].'), (2, '[["a"], ["b"]]'),
                                (3, "['a']"), (4, None), (5, 'x [1, null, {"a": 2}] [9]')],
                               "reply_id bigint, text string")
    assert_same_rows(extract_concept_lists(df),
                     [(1, 1, "mother"), (1, 2, "father"), (5, 1, "1"), (5, 2, None),
                      (5, 3, '{"a":2}')])


def _json_object(text):
    text = text or ""

    def ok(s):
        try:
            json.loads(s)
            return True
        except ValueError:
            return False

    m = re.search(r"```(?:json)?\s*(\{.*?\})\s*```", text, re.DOTALL)
    if m and ok(m.group(1)):
        return m.group(1)
    m = re.search(r"\{[^{}]*\}", text)
    if m and ok(m.group(0)):
        return m.group(0)
    return "{}"


def test_extract_json_objects(spark, root, stored):
    expected = [(rid, _json_object(t)) for rid, t in zip(stored.reply_id, stored.text)]
    assert_same_rows(P.extract_json_objects_job(spark, root), expected)


def test_latest_concept_list(spark, root, stored):
    best = {}
    for _, r in stored[stored.role == "assistant"].iterrows():
        arr = _first_array(r.text)
        if arr is None:
            continue
        key = (r.turn, r.created_at, r.reply_id)
        if r.session_id not in best or key > best[r.session_id][0]:
            best[r.session_id] = (key, r.reply_id, arr)
    expected = [(s, v[1], v[2]) for s, v in best.items()]
    assert_same_rows(P.latest_concept_list_job(spark, root), expected)


def test_json_objects_need_a_whole_parse(spark):
    from lexatlas.operators.replies import extract_json_objects

    # Made-up replies for the test.
    df = spark.createDataFrame(
        [(1, '```json\n{"a": 1} junk }\n```'), (2, 'x {"a": {"b": 1}} y'), (3, "{'a': 1}"),
         (4, None), (5, '```{"tool": "t"}``` and {"c": 2}')], "reply_id bigint, text string")
    got = dict(tuple(r) for r in extract_json_objects(df).collect())
    assert got == {1: '{"a": 1}', 2: '{"b": 1}', 3: "{}", 4: "{}", 5: '{"tool": "t"}'}


def test_stream_takes_small_files_together(spark, scratch):
    from lexatlas.streaming.replies import stream_classify

    # Made-up replies for the test.
    for i in range(6):
        spark.createDataFrame([(i, "hello")], "reply_id bigint, text string").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    assert stream_classify(spark, f"{scratch}/in", f"{scratch}/out").count() == 6
    assert [f for f in os.listdir(f"{scratch}/out/_checkpoint/commits") if f.isdigit()] == ["0"]

"""Jobs over stored model replies: concept lists, JSON objects, cleaning,
classification, tool-call counts and each session's latest concept list.

Concept lists are extracted JVM-side with a regular expression and Spark's
JSON parser in strict mode.  JSON objects, cleaning and classification run in
vectorised pandas UDFs, one reply per element: they need a balanced-brace
scan or a parse that must span the whole candidate (Spark's parsers accept
trailing text after a value).  Replies repeat (identical rows); they are deduplicated by reply_id
with a map-side aggregation before any Python runs.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexatlas.functions.replies import classify_reply, clean_reply, json_object_text

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
               "allowUnquotedFieldNames": "false", "allowNumericLeadingZeros": "false",
               "allowBackslashEscapingAnyCharacter": "false"}
FIRST_ARRAY = r"(?s)^[^\[]*(\[[^\]]*\])"

CLASS_TYPE = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("tool_name", T.StringType()),
    T.StructField("params_json", T.StringType()), T.StructField("text", T.StringType())])


def distinct_replies(replies: DataFrame) -> DataFrame:
    """One row per reply_id (repeated rows are identical)."""
    return replies.dropDuplicates(["reply_id"])


def concept_array(text: Column) -> Column:
    """The first '[' .. next ']' run parsed as a strict JSON array, else null."""
    sub = F.regexp_extract(text, FIRST_ARRAY, 1)
    return F.when(sub != "", F.from_json(sub, "array<string>", STRICT_JSON))


def extract_concept_lists(replies: DataFrame) -> DataFrame:
    r = distinct_replies(replies).select("reply_id", concept_array(F.col("text")).alias("arr"))
    return (r.select("reply_id", F.posexplode("arr").alias("_i", "concept"))
            .select("reply_id", (F.col("_i") + 1).cast("int").alias("position"), "concept"))


@F.pandas_udf(T.StringType())
def object_text(texts: pd.Series) -> pd.Series:
    return pd.Series([json_object_text(None if t is None else str(t)) for t in texts], dtype=object)


def extract_json_objects(replies: DataFrame) -> DataFrame:
    """The JSON object each reply carries (strict parsing: a parsed value
    must span the whole candidate text)."""
    return distinct_replies(replies).select("reply_id", object_text(F.col("text")).alias("json_text"))


@F.pandas_udf(T.StringType())
def clean_text(texts: pd.Series) -> pd.Series:
    return pd.Series([clean_reply(None if t is None else str(t)) for t in texts], dtype=object)


@F.pandas_udf(CLASS_TYPE)
def classify_text(texts: pd.Series) -> pd.DataFrame:
    rows = [classify_reply(None if t is None else str(t)) for t in texts]
    return pd.DataFrame(rows, columns=["kind", "tool_name", "params_json", "text"])


# Spark may evaluate a deterministic function again for each filter on its result.
classify_once = classify_text.asNondeterministic()


def clean_replies(replies: DataFrame) -> DataFrame:
    return distinct_replies(replies).select("reply_id", clean_text(F.col("text")).alias("clean_text"))


def classify(replies: DataFrame) -> DataFrame:
    """Classify each row; keeps the input columns next to the result."""
    return replies.withColumn("_c", classify_once(F.col("text")))


def classify_replies(replies: DataFrame) -> DataFrame:
    out = classify(distinct_replies(replies).select("reply_id", "text"))
    return out.select("reply_id", "_c.*")


def tool_call_counts(replies: DataFrame) -> DataFrame:
    """Assistant tool calls per UTC day and tool, counting each reply once."""
    assistant = distinct_replies(replies.where(F.col("role") == "assistant"))
    calls = (classify(assistant.select("reply_id", "created_at", "text"))
             .where(F.col("_c.kind") == "tool_call"))
    day = F.to_date(F.to_utc_timestamp(F.col("created_at"), F.current_timezone()))
    return (calls.groupBy(day.alias("day"), F.col("_c.tool_name").alias("tool_name"))
            .agg(F.count(F.lit(1)).alias("calls")))


def latest_concept_list(replies: DataFrame) -> DataFrame:
    """Per session, the list of its latest assistant reply that proposed one.

    ``max_by`` keeps one candidate per session in each partial aggregate, so a
    very long session never gathers in one task.
    """
    proposed = (replies.where(F.col("role") == "assistant")
                .select("session_id", "reply_id", "turn", "created_at",
                        concept_array(F.col("text")).alias("concepts"))
                .where(F.col("concepts").isNotNull()))
    best = (proposed.groupBy("session_id")
            .agg(F.max_by(F.struct("reply_id", "concepts"),
                          F.struct("turn", "created_at", "reply_id")).alias("r")))
    return best.select("session_id", "r.reply_id", "r.concepts")

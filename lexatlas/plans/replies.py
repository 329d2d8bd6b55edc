"""Jobs over the stored model replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexatlas.operators import replies as rp
from lexatlas.session import fresh_dir
from lexatlas.sources.tables import read_table


def _replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chat_replies")


def extract_concept_lists_job(spark: SparkSession, root: str) -> DataFrame:
    """Concept lists proposed in stored replies."""
    return rp.extract_concept_lists(_replies(spark, root))


def extract_json_objects_job(spark: SparkSession, root: str) -> DataFrame:
    """The JSON object each stored reply carries."""
    return rp.extract_json_objects(_replies(spark, root))


def clean_replies_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored replies with envelopes unwrapped and tool calls removed."""
    return rp.clean_replies(_replies(spark, root))


def classify_replies_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored replies split into tool calls and text."""
    return rp.classify_replies(_replies(spark, root))


def tool_call_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Assistant tool calls per UTC day and tool."""
    return rp.tool_call_counts(_replies(spark, root))


def latest_concept_list_job(spark: SparkSession, root: str) -> DataFrame:
    """Each session's most recent proposed concept list."""
    return rp.latest_concept_list(_replies(spark, root))


def stream_classify_replies_job(spark: SparkSession, root: str,
                                out_dir: str | None = None) -> DataFrame:
    """Classify replies as a stream, each reply once."""
    from lexatlas.streaming.replies import stream_classify

    out = out_dir or fresh_dir(spark, "stream_classify")
    return stream_classify(spark, f"{root.rstrip('/')}/chat_replies.parquet", out)

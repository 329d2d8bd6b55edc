"""Fetched CLDF files: latest versions, parsed contents and cells.

The ``cldf_files`` table holds one row per fetched file version with its
whole text.  Only the latest version of each path counts (greatest
modified_at, ties by greater file_id); it is picked with a map-side
``max_by`` aggregation, so a path fetched many times never gathers in one
task.  Parsing runs in a pandas UDF, one file per row; the records come back
as arrays and are exploded by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexatlas.functions.csv_text import parse_csv, unique_names

#: Characters of files that are parsed together.
TEXT_AT_ONCE = 2_000_000

PARSED_TYPE = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("names", T.ArrayType(T.StringType())),
    T.StructField("records", T.ArrayType(T.ArrayType(T.StringType()))),
])


def _parsed(contents: pd.Series) -> pd.DataFrame:
    parsed = [parse_csv(text) for text in contents]
    return pd.DataFrame({"ok": [p.ok for p in parsed], "error": [p.error for p in parsed], "header": [p.header for p in parsed],
                         "names": [unique_names(p.header) if p.header is not None else None for p in parsed],
                         "records": [p.records for p in parsed]})


@F.pandas_udf(PARSED_TYPE)
def parse_contents(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Parse each file's text into (ok, error, header, unique names, records).

    Parsed records take many times the memory of their text, so a batch of
    files is parsed and handed on in portions of about ``TEXT_AT_ONCE`` characters.
    """
    for contents in batches:
        portion = contents.str.len().fillna(0).cumsum() // TEXT_AT_ONCE
        for _, some in contents.groupby(portion.to_numpy()):
            yield _parsed(some)


HEADER_TYPE = T.StructType([PARSED_TYPE["ok"], PARSED_TYPE["header"]])


@F.pandas_udf(HEADER_TYPE)
def parse_headers(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Parse each file's whole text into (ok, header), holding the records of one file at a time."""
    for contents in batches:
        found = [(p.ok, p.header) for p in map(parse_csv, contents)]
        yield pd.DataFrame(found, columns=["ok", "header"])


# Spark may evaluate a deterministic function again for each filter on its result.
parse_once = parse_contents.asNondeterministic()


def latest_files(files: DataFrame) -> DataFrame:
    """The latest version of every path."""
    newest = (files.groupBy("path")
              .agg(F.max_by("file_id", F.struct("modified_at", "file_id")).alias("file_id")))
    return files.join(newest, ["path", "file_id"], "left_semi")


def table_name(file_name) -> F.Column:
    return F.regexp_replace(file_name, r"\.csv$", "")


def parsed_files(files: DataFrame) -> DataFrame:
    """Latest versions with their parse: path, dataset_name, file_name,
    table_name, modified_at, file_id, ok, error, header, names, records."""
    latest = latest_files(files)
    return (latest.withColumn("parsed", parse_once(F.col("content")))
            .select("path", "dataset_name", "file_name",
                    table_name(F.col("file_name")).alias("table_name"),
                    "modified_at", "file_id", "parsed.*"))


def parsed_headers(files: DataFrame) -> DataFrame:
    """Latest versions without their records: path, ok, header."""
    parsed = latest_files(files).withColumn("parsed", parse_headers.asNondeterministic()(F.col("content")))
    return parsed.select("path", "parsed.*")


def records_of(parsed: DataFrame) -> DataFrame:
    """One row per data record of a well-formed file: record is 1-based."""
    return (parsed.where("ok")
            .select("path", "dataset_name", "file_name", "table_name", "header", "names",
                    F.posexplode("records").alias("_pos", "fields"))
            .withColumn("record", (F.col("_pos") + 1).cast("bigint")).drop("_pos"))


def cells_of(parsed: DataFrame) -> DataFrame:
    """One row per cell: path, record, position (1-based), column_name, value."""
    recs = records_of(parsed)
    return (recs.select("path", "dataset_name", "table_name", "record", "names",
                        F.posexplode("fields").alias("_i", "value"))
            .select("path", "dataset_name", "table_name", "record",
                    (F.col("_i") + 1).cast("int").alias("position"),
                    F.element_at("names", F.col("_i") + 1).alias("column_name"), "value"))


def scan_csv(files: DataFrame) -> DataFrame:
    """Cells of every well-formed latest file: path, record, column_name, value."""
    return cells_of(parsed_files(files)).select("path", "record", "column_name", "value")

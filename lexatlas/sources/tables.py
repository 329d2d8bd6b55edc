"""Readers for the stored collection tables.

Every table is one Parquet dataset under a root folder.  Reads are lazy, so
the optimizer prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LANGUAGE_COLUMNS = ["data_type", "dataset_name", "ID", "Name", "Glottocode", "ISO639P3",
                    "Latitude", "Longitude", "Family", "Macroarea", "Country"]
PARAMETER_COLUMNS = ["data_type", "dataset_name", "ID", "Name", "Description",
                     "Concepticon_ID", "Concepticon_Gloss"]
FORM_COLUMNS = ["data_type", "dataset_name", "ID", "Language_ID", "Parameter_ID", "Value",
                "Form", "Segments", "Comment", "Source", "Cognateset_ID"]
SITE_COLUMNS = ["data_type", "dataset_name", "ID", "Name", "Latitude", "Longitude",
                "Description", "Media_URL", "Date"]

SPOKEN = "spoken_language"
SIGN = "sign_language"
LANGUAGE_TYPES = (SPOKEN, SIGN)
SITE_TYPES = ("archaeology", "genetics")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Corpus:
    """The four collection tables of a stored corpus."""

    languages: DataFrame
    parameters: DataFrame
    forms: DataFrame
    sites: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Corpus":
        return cls(
            languages=read_table(spark, root, "wl_languages"),
            parameters=read_table(spark, root, "wl_parameters"),
            forms=read_table(spark, root, "wl_forms"),
            sites=read_table(spark, root, "site_records"),
        )

"""One wordlist of all datasets, in which a language recorded several times counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexatlas.functions.text import has_visible_text
from lexatlas.operators.colexification import spoken_words
from lexatlas.session import checkpoint_dir
from lexatlas.sources.tables import SPOKEN


def same_languages(languages: DataFrame) -> DataFrame:
    """(record, language) of every spoken record, both structs of dataset_name and ID.

    Records with the same Glottocode or ISO 639-3 code are one language, also
    through a chain of others; its smallest record names it.

    Each round gives a record the smallest name known for any of its codes,
    then the name of the record it is named after, so long chains shrink fast.
    """
    checkpoint_dir(languages.sparkSession)
    records = languages.where(F.col("data_type") == SPOKEN).select(F.struct("dataset_name", "ID").alias("record"),
                                                                   "Glottocode", "ISO639P3")
    kinds = [F.struct(F.lit(name).alias("kind"), F.col(name).alias("value")) for name in ("Glottocode", "ISO639P3")]
    coded = (records.select("record", F.explode(F.array(*kinds)).alias("code"))
             .where(has_visible_text(F.col("code.value"))).distinct().checkpoint())
    named = records.select("record", F.col("record").alias("language")).distinct().checkpoint()
    while True:
        of_code = coded.join(named, "record").groupBy("code").agg(F.min("language").alias("near"))
        near = coded.join(of_code, "code").groupBy("record").agg(F.min("near").alias("near"))
        closer = named.join(near, "record", "left").select("record", "language", F.coalesce("near", "language").alias("near"))
        further = closer.select(F.col("record").alias("near"), F.col("near").alias("top"))
        moved = closer.join(further, "near").select("record", F.col("top").alias("language"),
                                                    (F.col("top") != F.col("language")).alias("moved")).checkpoint()
        named = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return named


def unified_wordlist(forms: DataFrame, languages: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per language and concept: its distinct words, sorted, and how many datasets they come from."""
    names = same_languages(languages).select("record.dataset_name", F.col("record.ID").alias("language_id"), "language")
    return (spoken_words(forms, languages, parameters).join(names, ["dataset_name", "language_id"])
            .groupBy("language", "concept")
            .agg(F.array_sort(F.collect_set("word")).alias("words"),
                 F.size(F.collect_set("dataset_name")).cast("long").alias("datasets"))
            .select(F.col("language.dataset_name").alias("language_dataset"), F.col("language.ID").alias("language_id"),
                    "concept", "words", "datasets"))

"""Catalog jobs: what each dataset holds, which concepts it lists, counts.

Distinct counts are computed by deduplicating on (dataset, language) before
counting, so a language with many forms (a hot key) collapses in the
map-side partial aggregation instead of travelling through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexatlas.functions.coords import mappable_site, valid_language_point
from lexatlas.functions.text import has_visible_text, matches
from lexatlas.operators.lexicon import filter_glosses
from lexatlas.operators.ranking import with_global_rank
from lexatlas.sources.tables import LANGUAGE_TYPES, SITE_TYPES, SPOKEN

KEYS = ["data_type", "dataset_name"]


def _spoken(df: DataFrame) -> DataFrame:
    return df.where(F.col("data_type") == SPOKEN)


def catalog_counts(languages: DataFrame, sites: DataFrame) -> DataFrame:
    """Mappable languages or sites per dataset; datasets with none are absent."""
    lang = (languages.where(F.col("data_type").isin(*LANGUAGE_TYPES))
            .where(valid_language_point(F.col("Latitude"), F.col("Longitude")))
            .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("count")))
    site = (sites.where(F.col("data_type").isin(*SITE_TYPES))
            .where(mappable_site(F.col("Latitude"), F.col("Longitude")))
            .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("count")))
    return lang.unionByName(site)


def languages_with_glosses(forms: DataFrame, languages: DataFrame, parameters: DataFrame,
                           glosses: list[str]) -> DataFrame:
    """Distinct (dataset_name, language ID) of spoken, mappable languages with
    a lexical row for a listed gloss."""
    keys = ["data_type", "dataset_name"]
    params = _spoken(filter_glosses(parameters, glosses)).select(
        *keys, F.col("ID").alias("Parameter_ID")).distinct()
    used = (_spoken(forms).select(*keys, "Language_ID", "Parameter_ID")
            .join(params, keys + ["Parameter_ID"], "left_semi")
            .select(*keys, "Language_ID").distinct())
    mappable = (_spoken(languages)
                .where(valid_language_point(F.col("Latitude"), F.col("Longitude")))
                .select(*keys, F.col("ID").alias("Language_ID")))
    return used.join(mappable, keys + ["Language_ID"], "left_semi")


def catalog_gloss_counts(forms: DataFrame, languages: DataFrame, parameters: DataFrame,
                         glosses: list[str]) -> DataFrame:
    """Per spoken dataset, distinct mappable languages with a listed gloss."""
    langs = languages_with_glosses(forms, languages, parameters, glosses)
    return langs.groupBy("dataset_name").agg(F.count(F.lit(1)).alias("count"))


def catalog_combined(forms: DataFrame, languages: DataFrame, parameters: DataFrame,
                     sites: DataFrame, glosses: list[str]) -> DataFrame:
    """Gloss-filtered catalog plus a ``Combined`` row summing spoken counts.

    The total comes from a rollup over the per-dataset counts, so the
    gloss-count pipeline runs once for both.
    """
    spoken = catalog_gloss_counts(forms, languages, parameters, glosses)
    rolled = (spoken.rollup("dataset_name")
              .agg(F.sum("count").alias("count"), F.grouping("dataset_name").alias("_total")))
    with_total = (rolled.where(F.coalesce(F.col("count") > 0, F.lit(False)))
                  .select(F.lit(SPOKEN).alias("data_type"),
                          F.when(F.col("_total") == 1, F.lit("Combined"))
                          .otherwise(F.col("dataset_name")).alias("dataset_name"),
                          F.col("count").cast("bigint").alias("count")))
    others = catalog_counts(languages.where(F.col("data_type") != SPOKEN), sites)
    return with_total.unionByName(others)


def approx_catalog_counts(forms: DataFrame, languages: DataFrame, parameters: DataFrame,
                          glosses: list[str], lg_k: int = 14) -> DataFrame:
    """Per spoken dataset, a HyperLogLog estimate of distinct mappable
    languages with a listed gloss.

    Sketches merge map-side, so no (dataset, language) pairs are shuffled.
    """
    keys = ["data_type", "dataset_name"]
    params = _spoken(filter_glosses(parameters, glosses)).select(
        *keys, F.col("ID").alias("Parameter_ID"))
    mappable = (_spoken(languages)
                .where(valid_language_point(F.col("Latitude"), F.col("Longitude")))
                .select(*keys, F.col("ID").alias("Language_ID")))
    rows = (_spoken(forms).select(*keys, "Language_ID", "Parameter_ID")
            .join(params, keys + ["Parameter_ID"], "left_semi")
            .join(mappable, keys + ["Language_ID"], "left_semi"))
    return (rows.groupBy("dataset_name")
            .agg(_distinct_estimate("Language_ID", lg_k).alias("approx_count")))


def _distinct_estimate(col: str, lg_k: int):
    """Distinct-count estimate from a mergeable HLL sketch.

    Small groups stay in the sketch's exact coupon mode; large ones switch to
    a dense sketch of 2^lg_k registers (relative error about 1.04 / 2^(lg_k/2)).
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def datasets_with_glosses(parameters: DataFrame, glosses: list[str]) -> DataFrame:
    """Spoken datasets whose parameter list holds a listed gloss."""
    return _spoken(filter_glosses(parameters, glosses)).select("dataset_name").distinct()


def gloss_index(parameters: DataFrame) -> DataFrame:
    """Distinct (dataset_name, gloss) of spoken parameters, gloss non-empty."""
    return (_spoken(parameters)
            .where(F.col("Concepticon_Gloss").isNotNull() & (F.col("Concepticon_Gloss") != ""))
            .select("dataset_name", "Concepticon_Gloss").distinct())


def gloss_vocabulary(parameters: DataFrame) -> DataFrame:
    """Sorted distinct glosses with their 1-based rank."""
    vocab = gloss_index(parameters).select("Concepticon_Gloss").distinct()
    return with_global_rank(vocab, ["Concepticon_Gloss"]).select("rank", "Concepticon_Gloss")


def glosses_for_datasets(parameters: DataFrame, datasets: list[str]) -> DataFrame:
    """Sorted distinct glosses of the chosen spoken datasets (all when empty)."""
    idx = gloss_index(parameters)
    if datasets:
        idx = idx.where(F.col("dataset_name").isin(list(datasets)))
    vocab = idx.select("Concepticon_Gloss").distinct()
    return with_global_rank(vocab, ["Concepticon_Gloss"]).select("rank", "Concepticon_Gloss")


def search_glosses(vocabulary: DataFrame, q: str | None) -> DataFrame:
    """Case-insensitive substring search of the vocabulary, ranked among matches."""
    vocab = vocabulary.select("Concepticon_Gloss").distinct()
    pred = matches(F.col("Concepticon_Gloss"), q)
    if pred is not None:
        vocab = vocab.where(pred)
    return with_global_rank(vocab, ["Concepticon_Gloss"]).select("rank", "Concepticon_Gloss")


def approx_gloss_spread(forms: DataFrame, languages: DataFrame, parameters: DataFrame,
                        lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct Glottocodes attesting each gloss."""
    from lexatlas.operators.lexicon import lexical_rows

    keys = ["data_type", "dataset_name"]
    f = _spoken(forms).where(has_visible_text(F.col("Value")))
    p = (_spoken(parameters)
         .where(F.col("Concepticon_Gloss").isNotNull() & (F.col("Concepticon_Gloss") != ""))
         .select(*keys, "ID", "Concepticon_Gloss"))
    lang = (_spoken(languages).where(F.col("Glottocode").isNotNull())
            .select(*keys, "ID", "Glottocode"))
    rows = lexical_rows(f.select(*keys, "ID", "Language_ID", "Parameter_ID"), lang, p)
    return (rows.groupBy("Concepticon_Gloss")
            .agg(_distinct_estimate("Glottocode", lg_k).alias("approx_languages")))


def language_concept_counts(forms: DataFrame, parameters: DataFrame) -> DataFrame:
    """Per (dataset_name, Language_ID): attested forms and distinct glosses.

    Forms are first reduced to (language, parameter) counts, so the join to
    parameters sees one row per pair however many forms a language has.
    """
    keys = ["data_type", "dataset_name"]
    pairs = (forms.where(has_visible_text(F.col("Value")))
             .groupBy(*keys, "Language_ID", "Parameter_ID")
             .agg(F.count(F.lit(1)).alias("n")))
    totals = pairs.groupBy("dataset_name", "Language_ID").agg(F.sum("n").cast("bigint").alias("forms"))
    glosses = (parameters
               .where(F.col("Concepticon_Gloss").isNotNull() & (F.col("Concepticon_Gloss") != ""))
               .select(*keys, F.col("ID").alias("Parameter_ID"), "Concepticon_Gloss").distinct())
    concepts = (pairs.select(*keys, "Language_ID", "Parameter_ID")
                .join(glosses, keys + ["Parameter_ID"])
                .select("dataset_name", "Language_ID", "Concepticon_Gloss").distinct()
                .groupBy("dataset_name", "Language_ID").agg(F.count(F.lit(1)).alias("concepts")))
    return (totals.join(concepts, ["dataset_name", "Language_ID"], "left")
            .select("dataset_name", "Language_ID", "forms",
                    F.coalesce("concepts", F.lit(0)).cast("bigint").alias("concepts")))


def duplicate_forms_report(forms: DataFrame) -> DataFrame:
    """Form IDs occurring in more than one row of a dataset.

    A narrow count over (dataset_name, ID) finds the repeated IDs first; only
    their rows are then grouped as whole rows (nulls group together) and
    counted per ID.
    """
    cols = forms.columns
    repeated = (forms.groupBy("dataset_name", "ID").agg(F.count(F.lit(1)).alias("_c"))
                .where(F.col("_c") > 1).select("dataset_name", "ID"))
    rows = forms.join(repeated, ["dataset_name", "ID"], "left_semi")
    whole = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_id = (whole.groupBy("dataset_name", "ID")
              .agg(F.sum("_n").cast("bigint").alias("occurrences"),
                   F.count(F.lit(1)).alias("distinct_rows")))
    return (per_id.where(F.col("occurrences") > 1)
            .withColumn("conflicting", F.col("distinct_rows") > 1))


def stored_column_catalog(languages: DataFrame, parameters: DataFrame, forms: DataFrame, sites: DataFrame) -> DataFrame:
    """The columns that each stored dataset offers for filters and styles.

    One row per column: its place from 1, stored type, and whether that type
    is numerical.  Names and types come from the tables' schemas; of the rows
    only the dataset names are read.  Language datasets with words also offer
    form_value and parameter_name, and ``Combined`` stands for all spoken ones.
    """
    place = ["data_type", "dataset_name"]

    def columns(table: DataFrame) -> list[tuple[str, str]]:
        return [(f.name, f.dataType.simpleString().replace("string", "varchar")) for f in table.schema if f.name not in place]

    def listed(datasets: DataFrame, named: list[tuple[str, str]]) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(n).alias("column_name"), F.lit(t).alias("raw_type")) for n, t in named])
        return datasets.select(*place, F.posexplode(entries).alias("_i", "_c"))

    held = languages.select(*place).distinct()
    worded = held.join(forms.select(*place).distinct(), place, "left_semi").join(
        parameters.select(*place).distinct(), place, "left_semi")
    words = [("form_value", "varchar"), ("parameter_name", "varchar")]
    combined = (held.where(F.col("data_type") == SPOKEN).select("data_type").distinct()
                .withColumn("dataset_name", F.lit("Combined")))
    found = (listed(held.join(worded, place, "left_anti"), columns(languages))
             .unionByName(listed(worded, columns(languages) + words))
             .unionByName(listed(combined, [*columns(languages), *words, ("dataset_name", "varchar")]))
             .unionByName(listed(sites.select(*place).distinct(), columns(sites))))
    numerical = F.col("_c.raw_type").rlike("^(tinyint|smallint|int|bigint|float|double|decimal.*)$")
    return found.select(*place, (F.col("_i") + 1).alias("position"), "_c.column_name",
                        F.when(numerical, "numerical").otherwise("categorical").alias("kind"), "_c.raw_type")

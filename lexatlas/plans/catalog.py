"""Catalog jobs over the stored corpus, with their SQL restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexatlas.operators import catalog as cat
from lexatlas.plans.sql_text import (in_list, lexical_from, mappable_site, text_match, valid_point,
                                     visible)
from lexatlas.session import fresh_dir
from lexatlas.sources.tables import Corpus

GLOSSES = ["WATER", "FIRE", "HAND"]
DATASETS = ["hubvocab_lexicon"]
GLOSS_QUERY = "ea"


def catalog_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Mappable languages or sites per dataset."""
    c = Corpus.load(spark, root)
    return cat.catalog_counts(c.languages, c.sites)


_LANG_COUNTS = f"""
SELECT data_type, dataset_name, count(*) AS count FROM wl_languages
WHERE data_type IN ('spoken_language', 'sign_language') AND {valid_point('Latitude', 'Longitude')}
GROUP BY 1, 2
"""
_SITE_COUNTS = f"""
SELECT data_type, dataset_name, count(*) AS count FROM site_records
WHERE data_type IN ('archaeology', 'genetics') AND {mappable_site('Latitude', 'Longitude')}
GROUP BY 1, 2
"""

# Mappable languages or sites per dataset.
CATALOG_COUNTS_SQL = _LANG_COUNTS + " UNION ALL " + _SITE_COUNTS


def catalog_gloss_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Mappable languages with a typical concept, per spoken dataset."""
    c = Corpus.load(spark, root)
    return cat.catalog_gloss_counts(c.forms, c.languages, c.parameters, GLOSSES)


_GLOSS_COUNTS = f"""
SELECT f.dataset_name, count(DISTINCT l.ID) AS count
FROM {lexical_from()}
WHERE f.data_type = 'spoken_language' AND p.Concepticon_Gloss IN {in_list(GLOSSES)}
  AND {valid_point('l.Latitude', 'l.Longitude')}
GROUP BY 1
"""

# Distinct mappable languages with a listed gloss, per spoken dataset.
CATALOG_GLOSS_COUNTS_SQL = _GLOSS_COUNTS


def catalog_combined_job(spark: SparkSession, root: str) -> DataFrame:
    """The gloss-filtered catalogue with its Combined total."""
    c = Corpus.load(spark, root)
    return cat.catalog_combined(c.forms, c.languages, c.parameters, c.sites, GLOSSES)


# Gloss-filtered catalog with a leading Combined total.
CATALOG_COMBINED_SQL = f"""
WITH spoken AS ({_GLOSS_COUNTS})
SELECT 'spoken_language' AS data_type, 'Combined' AS dataset_name, sum(count)::BIGINT AS count
FROM spoken HAVING sum(count) > 0
UNION ALL SELECT 'spoken_language', dataset_name, count FROM spoken
UNION ALL SELECT * FROM ({_LANG_COUNTS}) WHERE data_type = 'sign_language'
UNION ALL {_SITE_COUNTS}
"""


def approx_catalog_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimates of the gloss-filtered language counts."""
    c = Corpus.load(spark, root)
    return cat.approx_catalog_counts(c.forms, c.languages, c.parameters, GLOSSES)


def datasets_with_glosses_job(spark: SparkSession, root: str) -> DataFrame:
    """Spoken datasets that list a typical concept."""
    return cat.datasets_with_glosses(Corpus.load(spark, root).parameters, GLOSSES)


# Spoken datasets listing a requested gloss.
DATASETS_WITH_GLOSSES_SQL = f"""
SELECT DISTINCT dataset_name FROM wl_parameters
WHERE data_type = 'spoken_language' AND Concepticon_Gloss IN {in_list(GLOSSES)}
"""


def gloss_index_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Materialise the (dataset, gloss) index as a table and read it back."""
    out = out_dir or fresh_dir(spark, "gloss_index")
    cat.gloss_index(Corpus.load(spark, root).parameters).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# Distinct (dataset, gloss) pairs of spoken parameters.
GLOSS_INDEX_SQL = """
SELECT DISTINCT dataset_name, Concepticon_Gloss FROM wl_parameters
WHERE data_type = 'spoken_language' AND Concepticon_Gloss IS NOT NULL AND Concepticon_Gloss <> ''
"""


def gloss_vocabulary_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Materialise the ranked vocabulary as a table and read it back."""
    out = out_dir or fresh_dir(spark, "gloss_vocabulary")
    cat.gloss_vocabulary(Corpus.load(spark, root).parameters).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# Distinct glosses ranked by code point.
GLOSS_VOCABULARY_SQL = f"""
SELECT row_number() OVER (ORDER BY Concepticon_Gloss)::BIGINT AS rank, Concepticon_Gloss
FROM (SELECT DISTINCT Concepticon_Gloss FROM wl_parameters
      WHERE data_type = 'spoken_language' AND Concepticon_Gloss IS NOT NULL
        AND Concepticon_Gloss <> '')
"""


def glosses_for_datasets_job(spark: SparkSession, root: str) -> DataFrame:
    """Ranked glosses of the chosen datasets."""
    return cat.glosses_for_datasets(Corpus.load(spark, root).parameters, DATASETS)


# Ranked distinct glosses of the chosen datasets.
GLOSSES_FOR_DATASETS_SQL = f"""
SELECT row_number() OVER (ORDER BY Concepticon_Gloss)::BIGINT AS rank, Concepticon_Gloss
FROM (SELECT DISTINCT Concepticon_Gloss FROM wl_parameters
      WHERE data_type = 'spoken_language' AND dataset_name IN {in_list(DATASETS)}
        AND Concepticon_Gloss IS NOT NULL AND Concepticon_Gloss <> '')
"""


def search_glosses_job(spark: SparkSession, root: str) -> DataFrame:
    """Ranked vocabulary glosses containing the query text."""
    params = Corpus.load(spark, root).parameters
    return cat.search_glosses(cat.gloss_index(params), GLOSS_QUERY)


# Ranked vocabulary glosses containing the query text.
SEARCH_GLOSSES_SQL = f"""
SELECT row_number() OVER (ORDER BY Concepticon_Gloss)::BIGINT AS rank, Concepticon_Gloss
FROM (SELECT DISTINCT Concepticon_Gloss FROM wl_parameters
      WHERE data_type = 'spoken_language' AND Concepticon_Gloss IS NOT NULL AND Concepticon_Gloss <> ''
        AND {text_match('Concepticon_Gloss', GLOSS_QUERY)})
"""


def approx_gloss_spread_job(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimates of distinct Glottocodes per gloss."""
    c = Corpus.load(spark, root)
    return cat.approx_gloss_spread(c.forms, c.languages, c.parameters)


# Exact distinct Glottocodes per gloss (the estimate must be within 5%).
GLOSS_SPREAD_EXACT_SQL = f"""
SELECT p.Concepticon_Gloss, count(DISTINCT l.Glottocode)::DOUBLE AS approx_languages
FROM {lexical_from()}
WHERE f.data_type = 'spoken_language' AND {visible('f.Value')} AND l.Glottocode IS NOT NULL
  AND p.Concepticon_Gloss IS NOT NULL AND p.Concepticon_Gloss <> ''
GROUP BY 1
"""

# Exact distinct mappable languages per dataset (the estimate must be within 5%).
CATALOG_GLOSS_COUNTS_EXACT_SQL = f"""
SELECT dataset_name, count::DOUBLE AS approx_count FROM ({_GLOSS_COUNTS})
"""


def language_concept_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Attested forms and distinct glosses per language."""
    c = Corpus.load(spark, root)
    return cat.language_concept_counts(c.forms, c.parameters)


# Attested forms and distinct glosses per language.
LANGUAGE_CONCEPT_COUNTS_SQL = f"""
WITH att AS (SELECT * FROM wl_forms WHERE {visible('Value')}),
     g AS (SELECT DISTINCT a.dataset_name, a.Language_ID, p.Concepticon_Gloss
           FROM att a JOIN wl_parameters p ON p.data_type = a.data_type
            AND p.dataset_name = a.dataset_name AND p.ID = a.Parameter_ID
           WHERE p.Concepticon_Gloss IS NOT NULL AND p.Concepticon_Gloss <> '')
SELECT t.dataset_name, t.Language_ID, t.forms, coalesce(c.concepts, 0)::BIGINT AS concepts
FROM (SELECT dataset_name, Language_ID, count(*) AS forms FROM att GROUP BY 1, 2) t
LEFT JOIN (SELECT dataset_name, Language_ID, count(*) AS concepts FROM g GROUP BY 1, 2) c
  USING (dataset_name, Language_ID)
"""


def duplicate_forms_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Form IDs repeated within a dataset, as copies or conflicts."""
    return cat.duplicate_forms_report(Corpus.load(spark, root).forms)


# Form IDs that occur more than once in a dataset.
DUPLICATE_FORMS_SQL = """
WITH whole AS (
  SELECT dataset_name, ID, count(*) AS n FROM wl_forms
  GROUP BY data_type, dataset_name, ID, Language_ID, Parameter_ID, Value, Form, Segments,
           Comment, Source, Cognateset_ID)
SELECT dataset_name, ID, sum(n)::BIGINT AS occurrences, count(*) AS distinct_rows,
       count(*) > 1 AS conflicting
FROM whole GROUP BY 1, 2 HAVING sum(n) > 1
"""


def stored_column_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """The columns of every stored dataset, with type and kind."""
    c = Corpus.load(spark, root)
    return cat.stored_column_catalog(c.languages, c.parameters, c.forms, c.sites)


# Columns from the database's own catalogue, per dataset of each table.
STORED_COLUMN_CATALOG_SQL = """
WITH cols AS (SELECT table_name, column_name, lower(data_type) AS raw_type, column_index AS i FROM duckdb_columns()
              WHERE column_name NOT IN ('data_type', 'dataset_name')),
     l AS (SELECT DISTINCT data_type, dataset_name FROM wl_languages),
     worded AS (SELECT * FROM l WHERE (data_type, dataset_name) IN (SELECT (data_type, dataset_name) FROM wl_forms)
                AND (data_type, dataset_name) IN (SELECT (data_type, dataset_name) FROM wl_parameters)),
     combined AS (SELECT DISTINCT data_type, 'Combined' AS dataset_name FROM l WHERE data_type = 'spoken_language'),
     extra AS (SELECT * FROM (VALUES ('form_value', 1001), ('parameter_name', 1002)) AS e(column_name, i)),
     listed AS (
       SELECT l.*, column_name, raw_type, i FROM (FROM l UNION ALL FROM combined) l, cols WHERE table_name = 'wl_languages'
       UNION ALL SELECT w.*, column_name, 'varchar', i FROM (FROM worded UNION ALL FROM combined) w, extra
       UNION ALL SELECT *, 'dataset_name', 'varchar', 1003 FROM combined
       UNION ALL SELECT s.*, column_name, raw_type, i
         FROM (SELECT DISTINCT data_type, dataset_name FROM site_records) s, cols WHERE table_name = 'site_records')
SELECT data_type, dataset_name, (row_number() OVER (PARTITION BY data_type, dataset_name ORDER BY i))::INTEGER AS position,
       column_name, CASE WHEN raw_type IN ('double', 'float', 'integer', 'bigint') THEN 'numerical' ELSE 'categorical' END AS kind,
       raw_type
FROM listed
"""

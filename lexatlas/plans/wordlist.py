"""Wordlist, presence-matrix and wordlist-check jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexatlas.operators import wordlist as wl
from lexatlas.operators.replies import latest_concept_list
from lexatlas.plans.sql_text import coord, lexical_from, valid_point, visible
from lexatlas.session import fresh_dir
from lexatlas.sources.tables import Corpus, read_table


def _wordlist(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus.load(spark, root)
    return wl.long_wordlist(c.forms, c.languages, c.parameters)


def presence_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Each language's sorted set of attested concepts."""
    return wl.presence_matrix(_wordlist(spark, root))


# Distinct attested (language, concept) pairs of the long wordlist.
_PAIRS = f"""
SELECT DISTINCT f.dataset_name, l.Glottocode, {coord('l.Latitude')} AS Latitude,
       {coord('l.Longitude')} AS Longitude, p.Concepticon_Gloss AS Concept
FROM {lexical_from()}
WHERE f.data_type = 'spoken_language' AND {valid_point('l.Latitude', 'l.Longitude')}
  AND l.Glottocode IS NOT NULL AND p.Concepticon_Gloss IS NOT NULL AND {visible('f.Value')}
  AND NOT isnan({coord('l.Latitude')}) AND NOT isnan({coord('l.Longitude')})
"""

# Each language's sorted concept set.
PRESENCE_MATRIX_SQL = f"""
SELECT Glottocode, Latitude, Longitude, list_sort(list(DISTINCT Concept)) AS concepts,
       count(DISTINCT Concept)::INTEGER AS n_concepts
FROM ({_PAIRS}) GROUP BY 1, 2, 3
"""


def matrix_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Languages, concepts and average coverage of the presence matrix."""
    return wl.matrix_summary(_wordlist(spark, root))


def _summary_sql(by: str) -> str:
    sel = f"{by}, " if by else ""
    grp = f"GROUP BY {by}" if by else ""
    return f"""
WITH pairs AS (SELECT DISTINCT {sel}Glottocode, Latitude, Longitude, Concept FROM ({_PAIRS})),
     agg AS (SELECT {sel}count(DISTINCT (Glottocode, Latitude, Longitude)) AS languages,
                    count(DISTINCT Concept) AS concepts, count(*) AS ones FROM pairs {grp})
SELECT {sel}languages, concepts,
       coalesce(((2000 * ones + languages * concepts) // nullif(2 * languages * concepts, 0)) / 10.0, 0) AS avg_coverage
FROM agg
"""


# Languages, concepts and average coverage of the whole matrix.
MATRIX_SUMMARY_SQL = _summary_sql("")


def concept_coverage_by_dataset_job(spark: SparkSession, root: str) -> DataFrame:
    """The presence-matrix summary per spoken dataset."""
    return wl.matrix_summary(_wordlist(spark, root), by=["dataset_name"])


# The same summary per spoken dataset.
CONCEPT_COVERAGE_BY_DATASET_SQL = _summary_sql("dataset_name")


def session_wordlist_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """How well the corpus covers the latest concept list of every chat session."""
    lists = latest_concept_list(read_table(spark, root, "chat_replies"))
    return wl.concept_list_coverage(lists, _wordlist(spark, root))


def validate_wordlist_job(spark: SparkSession, root: str, out_dir: str | None = None,
                          concepts: list[str] | None = None) -> DataFrame:
    """Flag lexical rows and write clean and flagged rows to separate folders."""
    c = Corpus.load(spark, root)
    checked = wl.validate_wordlist(c.forms, c.languages, c.parameters, concepts)
    out = out_dir or fresh_dir(spark, "validated_wordlist")
    status = F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("flagged"))
    checked.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(out)
    return spark.read.parquet(out).drop("status")


_REPEAT_KEY = "f.dataset_name, f.Language_ID, p.Concepticon_Gloss, f.Value"

# Reasons per spoken lexical row, sorted.
VALIDATE_WORDLIST_SQL = f"""
WITH r AS (
  SELECT f.dataset_name, f.ID AS form_id, l.ID AS language_id, p.Concepticon_Gloss AS Concept,
         f.Value AS Form, f.Source, {coord('l.Latitude')} AS lat, {coord('l.Longitude')} AS lon,
         count(*) OVER (PARTITION BY {_REPEAT_KEY}) AS n
  FROM {lexical_from()}
  WHERE f.data_type = 'spoken_language')
SELECT dataset_name, form_id, language_id, Concept, Form,
       list_sort(list_filter([
         CASE WHEN NOT coalesce(NOT isnan(lat) AND NOT isnan(lon) AND abs(lat) <= 90
                                AND abs(lon) <= 180, false) THEN 'bad_coordinates' END,
         CASE WHEN coalesce((lat = 0 AND lon = 0) OR (lat = 1 AND lon = 1), false)
              THEN 'placeholder_coordinates' END,
         CASE WHEN NOT {visible('Source')} THEN 'no_source' END,
         CASE WHEN Concept IS NULL OR Concept = '' THEN 'unlisted_concept' END,
         CASE WHEN n > 1 THEN 'repeated' END], lambda x: x IS NOT NULL)) AS reasons
FROM r
"""


def fill_coordinates_job(spark: SparkSession, root: str) -> DataFrame:
    """Each language's own coordinates, else its country's point."""
    langs = read_table(spark, root, "wl_languages")
    return wl.fill_coordinates(langs, read_table(spark, root, "country_points"))


_OWN_OK = (f"coalesce(NOT isnan({coord('l.Latitude')}) AND NOT isnan({coord('l.Longitude')}) "
           f"AND abs({coord('l.Latitude')}) <= 90 AND abs({coord('l.Longitude')}) <= 180 "
           f"AND NOT (({coord('l.Latitude')} = 0 AND {coord('l.Longitude')} = 0) "
           f"OR ({coord('l.Latitude')} = 1 AND {coord('l.Longitude')} = 1)), false)")

# Own coordinates when usable, else the country point, as a pair.
FILL_COORDINATES_SQL = f"""
SELECT l.dataset_name, l.ID,
       CASE WHEN {_OWN_OK} THEN {coord('l.Latitude')} WHEN c.country_code IS NOT NULL THEN c.Latitude END AS Latitude,
       CASE WHEN {_OWN_OK} THEN {coord('l.Longitude')} WHEN c.country_code IS NOT NULL THEN c.Longitude END AS Longitude,
       CASE WHEN {_OWN_OK} THEN 'language' WHEN c.country_code IS NOT NULL THEN 'country' END AS coord_source
FROM (SELECT DISTINCT * FROM wl_languages) l LEFT JOIN country_points c ON l.Country = c.country_code
"""


# Scope of a typical collection: basic concepts, two regions, at most 50 languages.
COLLECT_CONCEPTS = ["WATER", "FIRE", "HAND", "SUN", "EYE", "STONE", "TREE", "NAME"]
COLLECT_REGIONS = ["Africa", "Eurasia"]
COLLECT_MAX_LANGUAGES = 50


def collect_wordlist_job(spark: SparkSession, root: str) -> DataFrame:
    """A long wordlist for basic concepts, scoped by region and a language cap."""
    c = Corpus.load(spark, root)
    return wl.collect_wordlist(c.forms, c.languages, c.parameters, COLLECT_CONCEPTS,
                               regions=COLLECT_REGIONS, max_languages=COLLECT_MAX_LANGUAGES)


# The scoped long wordlist, languages ranked by attested concepts.
COLLECT_WORDLIST_SQL = f"""
WITH r AS (
  SELECT f.dataset_name, l.ID AS language_id, l.Glottocode, l.Family, l.Name,
         p.Concepticon_Gloss AS Concept, f.Value AS Form,
         {coord('l.Latitude')} AS Latitude, {coord('l.Longitude')} AS Longitude
  FROM {lexical_from()}
  WHERE f.data_type = 'spoken_language' AND {valid_point('l.Latitude', 'l.Longitude')}
    AND l.Macroarea IN ('Africa', 'Eurasia') AND {visible('f.Value')}
    AND p.Concepticon_Gloss IN ('WATER', 'FIRE', 'HAND', 'SUN', 'EYE', 'STONE', 'TREE', 'NAME')),
top AS (
  SELECT dataset_name, language_id FROM (
    SELECT dataset_name, language_id,
           row_number() OVER (ORDER BY count(DISTINCT Concept) DESC, dataset_name, language_id) AS k
    FROM r GROUP BY 1, 2) WHERE k <= 50)
SELECT DISTINCT Glottocode, Family AS "Language Family", Name AS "Language Name", Concept, Form,
       Latitude, Longitude, dataset_name AS Source
FROM r JOIN top USING (dataset_name, language_id)
"""

"""Jobs over lexical rows: the flagship concept query, joins and browsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexatlas.operators import lexicon as lx
from lexatlas.plans.sql_text import (coord, in_list, lexical_from, mappable_site, text_match,
                                     valid_point, visible)
from lexatlas.session import fresh_dir
from lexatlas.sources.tables import Corpus

# Typical arguments: three basic concepts and a 4,000 km box around (20, 30).
GLOSSES = ["WATER", "FIRE", "HAND"]
CENTRE_LAT, CENTRE_LON, RADIUS_KM = 20.0, 30.0, 4000.0
LANGUAGE_SEARCH = "Ɛ"
SITE_SEARCH = "Quarry"
FORM_FILTER = "a"
PARAMETER_FILTER = "e"
LANGUAGE_DATASET = "hubvocab_lexicon"
SITE_DATASET = "bka_sites_0000"


def spatial_concept_query_job(spark: SparkSession, root: str, glosses: list[str] | None = None,
                              lat: float | None = CENTRE_LAT, lon: float | None = CENTRE_LON,
                              radius_km: float | None = RADIUS_KM,
                              csv_dir: str | None = None) -> DataFrame:
    """Words for three concepts near (20, 30) across all spoken datasets.

    The result is also exported as headed CSV files, as the map download does.
    """
    c = Corpus.load(spark, root)
    out = lx.spatial_concept_query(c.forms, c.languages, c.parameters, glosses or GLOSSES,
                                   lat=lat, lon=lon, radius_km=radius_km)
    from lexatlas.operators.export import write_csv

    stored = _materialise(out, fresh_dir(spark, "spatial_concept_query"))
    write_csv(stored, csv_dir or fresh_dir(spark, "spatial_concept_query_csv"))
    return stored


def _materialise(df: DataFrame, path: str) -> DataFrame:
    """Compute a result once into a table, so exports and callers reuse it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


_BOX_LAT = f"{CENTRE_LAT} - {RADIUS_KM}/111.0 AND {CENTRE_LAT} + {RADIUS_KM}/111.0"
_BOX_LON = (f"{CENTRE_LON} - {RADIUS_KM}/(111.0*cos(radians({CENTRE_LAT}))) "
            f"AND {CENTRE_LON} + {RADIUS_KM}/(111.0*cos(radians({CENTRE_LAT})))")

# Flagship rows: listed glosses, valid coordinates, inside the degree box.
SPATIAL_CONCEPT_QUERY_SQL = f"""
SELECT l.ID, l.Name, l.Glottocode, {coord('l.Latitude')} AS Latitude,
       {coord('l.Longitude')} AS Longitude, f.Value AS form_value,
       p.Concepticon_Gloss AS parameter_name, f.dataset_name
FROM {lexical_from()}
WHERE f.data_type = 'spoken_language' AND p.Concepticon_Gloss IN {in_list(GLOSSES)}
  AND {valid_point('l.Latitude', 'l.Longitude')}
  AND {coord('l.Latitude')} BETWEEN {_BOX_LAT}
  AND {coord('l.Longitude')} BETWEEN {_BOX_LON}
"""


def lexical_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Every form with its language and parameter, within each dataset."""
    c = Corpus.load(spark, root)
    return lx.lexical_join(c.forms, c.languages, c.parameters)


# Every form with its language and parameter, within each dataset.
LEXICAL_JOIN_SQL = f"""
SELECT f.data_type, f.dataset_name, f.ID AS form_id, f.Value, f.Form,
       l.ID AS language_id, l.Name, l.Glottocode, l.Latitude, l.Longitude,
       p.ID AS parameter_id, p.Name AS parameter_name, p.Concepticon_Gloss
FROM {lexical_from()}
"""


def combine_datasets_job(spark: SparkSession, root: str) -> DataFrame:
    """The Combined dataset: lexical rows of all spoken datasets."""
    c = Corpus.load(spark, root)
    return lx.combine_datasets(c.forms, c.languages, c.parameters)


_LEX_SHAPE = ("f.dataset_name, l.ID, l.Name, l.Glottocode, l.ISO639P3, l.Latitude, l.Longitude, "
              "l.Family, l.Macroarea, l.Country, f.Value AS form_value, "
              "p.Concepticon_Gloss AS parameter_name")

# The Combined dataset: lexical rows of all spoken datasets.
COMBINED_ROWS_SQL = f"""
SELECT {_LEX_SHAPE}
FROM {lexical_from()}
WHERE f.data_type = 'spoken_language'
"""


def filter_coordinates_job(spark: SparkSession, root: str) -> DataFrame:
    """Languages whose coordinates both parse as non-zero numbers."""
    return lx.filter_coordinates(Corpus.load(spark, root).languages)


# Languages with both coordinates valid.
MAPPABLE_LANGUAGES_SQL = f"""
SELECT * FROM wl_languages WHERE {valid_point('Latitude', 'Longitude')}
"""


def filter_glosses_job(spark: SparkSession, root: str) -> DataFrame:
    """Parameters whose gloss is one of the typical concepts."""
    return lx.filter_glosses(Corpus.load(spark, root).parameters, GLOSSES)


# Parameters whose gloss is listed.
LISTED_PARAMETERS_SQL = f"""
SELECT * FROM wl_parameters WHERE Concepticon_Gloss IN {in_list(GLOSSES)}
"""


def filter_radius_job(spark: SparkSession, root: str) -> DataFrame:
    """Mappable languages inside a 4,000 km box around (20, 30)."""
    return lx.filter_radius(Corpus.load(spark, root).languages, CENTRE_LAT, CENTRE_LON, RADIUS_KM)


# Mappable languages inside the degree box.
LANGUAGES_IN_BOX_SQL = f"""
SELECT * FROM wl_languages
WHERE {valid_point('Latitude', 'Longitude')}
  AND {coord('Latitude')} BETWEEN {_BOX_LAT}
  AND {coord('Longitude')} BETWEEN {_BOX_LON}
"""


def filter_attested_job(spark: SparkSession, root: str) -> DataFrame:
    """Forms whose value holds a visible character."""
    return lx.filter_attested(Corpus.load(spark, root).forms)


# Forms with a visible character in Value.
ATTESTED_FORMS_SQL = f"""
SELECT * FROM wl_forms WHERE {visible('Value')}
"""


def filter_forms_job(spark: SparkSession, root: str) -> DataFrame:
    """Spoken lexical rows whose value and gloss match two text filters."""
    c = Corpus.load(spark, root)
    return lx.filter_forms(c.forms, c.languages, c.parameters, FORM_FILTER, PARAMETER_FILTER)


# Spoken lexical rows whose Value and gloss match the text filters.
FILTERED_FORMS_SQL = f"""
SELECT {_LEX_SHAPE}
FROM {lexical_from()}
WHERE f.data_type = 'spoken_language' AND {valid_point('l.Latitude', 'l.Longitude')}
  AND {text_match('f.Value', FORM_FILTER)} AND {text_match('p.Concepticon_Gloss', PARAMETER_FILTER)}
"""


def map_points_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Slim points for the map, written as JSON lines with explicit nulls."""
    c = Corpus.load(spark, root)
    out = lx.map_points(c.forms, c.languages, c.parameters, GLOSSES)
    from lexatlas.operators.export import write_json

    stored = _materialise(out, fresh_dir(spark, "map_points"))
    write_json(stored, out_dir or fresh_dir(spark, "map_points_json"))
    return stored


# Slim map points; NaN coordinates become null.
MAP_POINTS_SQL = f"""
SELECT l.ID, l.Glottocode,
       CASE WHEN NOT isnan({coord('l.Latitude')}) THEN {coord('l.Latitude')} END AS Latitude,
       CASE WHEN NOT isnan({coord('l.Longitude')}) THEN {coord('l.Longitude')} END AS Longitude,
       f.Value AS form_value, p.Concepticon_Gloss AS parameter_name, f.dataset_name
FROM {lexical_from()}
WHERE f.data_type = 'spoken_language' AND p.Concepticon_Gloss IN {in_list(GLOSSES)}
  AND {valid_point('l.Latitude', 'l.Longitude')}
"""


def browse_page_job(spark: SparkSession, root: str, limit: int = 100, offset: int = 0,
                    search: str | None = None, form_filter: str | None = None,
                    parameter_filter: str | None = None) -> DataFrame:
    """One page of the Combined browse for the typical concepts."""
    c = Corpus.load(spark, root)
    rows = lx.browse_rows(c.forms, c.languages, c.parameters, GLOSSES, search=search,
                          form_filter=form_filter, parameter_filter=parameter_filter)
    return lx.page(rows, limit, offset)


_BROWSE_WHERE = (f"f.data_type = 'spoken_language' AND p.Concepticon_Gloss IN {in_list(GLOSSES)} "
                 f"AND {valid_point('l.Latitude', 'l.Longitude')}")

# First page of the Combined browse for the listed glosses.
BROWSE_PAGE_SQL = f"""
SELECT {_LEX_SHAPE}
FROM {lexical_from()}
WHERE {_BROWSE_WHERE}
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST, 5 NULLS FIRST,
         6 NULLS FIRST, 7 NULLS FIRST, 8 NULLS FIRST, 9 NULLS FIRST, 10 NULLS FIRST,
         11 NULLS FIRST, 12 NULLS FIRST
LIMIT 100 OFFSET 0
"""


def count_matches_job(spark: SparkSession, root: str) -> DataFrame:
    """Number of rows the Combined browse would page through."""
    c = Corpus.load(spark, root)
    return lx.count_matches(lx.browse_rows(c.forms, c.languages, c.parameters, GLOSSES))


# Total rows of the browse query before paging.
COUNT_MATCHES_SQL = f"""
SELECT count(*) AS total FROM {lexical_from()} WHERE {_BROWSE_WHERE}
"""


def search_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """Mappable languages whose name contains the search text."""
    return lx.search_languages(Corpus.load(spark, root).languages, LANGUAGE_SEARCH)


# Mappable languages whose name contains the search text.
SEARCH_LANGUAGES_SQL = f"""
SELECT * FROM wl_languages
WHERE data_type IN ('spoken_language', 'sign_language')
  AND {valid_point('Latitude', 'Longitude')} AND {text_match('Name', LANGUAGE_SEARCH)}
"""


def search_sites_job(spark: SparkSession, root: str) -> DataFrame:
    """Mappable sites whose name or description contains the search text."""
    return lx.search_sites(Corpus.load(spark, root).sites, SITE_SEARCH)


# Mappable sites whose name or description contains the search text.
SEARCH_SITES_SQL = f"""
SELECT * FROM site_records
WHERE {mappable_site('Latitude', 'Longitude')}
  AND ({text_match('Name', SITE_SEARCH)} OR {text_match('Description', SITE_SEARCH)})
"""


def browse_languages_page_job(spark: SparkSession, root: str, limit: int = 100,
                              offset: int = 0) -> DataFrame:
    """One page of one language dataset's mappable languages."""
    rows = lx.browse_languages(Corpus.load(spark, root).languages, LANGUAGE_DATASET)
    return lx.page(rows, limit, offset)


# First page of one language dataset's mappable languages.
BROWSE_LANGUAGES_PAGE_SQL = f"""
SELECT * FROM wl_languages
WHERE dataset_name = '{LANGUAGE_DATASET}' AND {valid_point('Latitude', 'Longitude')}
ORDER BY ALL NULLS FIRST
LIMIT 100
"""


def browse_sites_page_job(spark: SparkSession, root: str, limit: int = 100,
                          offset: int = 0) -> DataFrame:
    """One page of one site dataset's matching mappable sites."""
    rows = lx.browse_sites(Corpus.load(spark, root).sites, SITE_DATASET, SITE_SEARCH)
    return lx.page(rows, limit, offset)


# First page of one site dataset's matching mappable sites.
BROWSE_SITES_PAGE_SQL = f"""
SELECT * FROM site_records
WHERE dataset_name = '{SITE_DATASET}' AND {mappable_site('Latitude', 'Longitude')}
  AND ({text_match('Name', SITE_SEARCH)} OR {text_match('Description', SITE_SEARCH)})
ORDER BY ALL NULLS FIRST
LIMIT 100
"""


# A caller's layer condition and box: genetics sites dated 2024, within +-60 by +-120.
LAYER_CONDITION = "data_type = 'genetics' AND startswith(Date, '2024')"
LAYER_BOX = (-60.0, 60.0, -120.0, 120.0)


def filter_layer_job(spark: SparkSession, root: str) -> DataFrame:
    """Sites meeting a caller's condition inside a bounding box."""
    sites = Corpus.load(spark, root).sites
    return lx.filter_layer(sites, LAYER_CONDITION, *LAYER_BOX)


# Sites meeting the condition inside the inclusive box.
FILTER_LAYER_SQL = """
SELECT * FROM site_records
WHERE coalesce(data_type = 'genetics' AND starts_with(Date, '2024'), false)
  AND Latitude BETWEEN -60.0 AND 60.0 AND Longitude BETWEEN -120.0 AND 120.0
  AND NOT isnan(Latitude) AND NOT isnan(Longitude)
"""


def browse_dataset_forms_job(spark: SparkSession, root: str, dataset: str = LANGUAGE_DATASET,
                             glosses: list[str] | None = None, search: str | None = None,
                             form_filter: str | None = None, parameter_filter: str | None = None,
                             limit: int = 100, offset: int = 0, total_dir: str | None = None) -> DataFrame:
    """One page of a single dataset's words; their number before paging is written to ``total_dir``.

    Without glosses and filters the typical concepts are shown.
    """
    c = Corpus.load(spark, root)
    if not (glosses or form_filter or parameter_filter):
        glosses = GLOSSES
    rows = lx.browse_dataset_rows(c.forms, c.languages, c.parameters, dataset, glosses, search=search,
                                  form_filter=form_filter, parameter_filter=parameter_filter)
    lx.count_matches(rows).write.parquet(total_dir or fresh_dir(spark, "browse_dataset_total"))
    return lx.page(rows, limit, offset)


# First page of one dataset's words for the listed glosses.
BROWSE_DATASET_FORMS_SQL = f"""
SELECT {_LEX_SHAPE.removeprefix('f.dataset_name, ')}
FROM {lexical_from()}
WHERE f.dataset_name = '{LANGUAGE_DATASET}' AND p.Concepticon_Gloss IN {in_list(GLOSSES)}
  AND f.data_type IN ('spoken_language', 'sign_language') AND {valid_point('l.Latitude', 'l.Longitude')}
ORDER BY ALL ASC NULLS FIRST LIMIT 100
"""


def map_layers_job(spark: SparkSession, root: str, dataset: str | None = None,
                   glosses: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """The map layer of every dataset, each written to its own folder as JSON lines with explicit nulls."""
    c = Corpus.load(spark, root)
    layers = _materialise(lx.map_layers(c.forms, c.languages, c.parameters, c.sites, dataset, glosses),
                          fresh_dir(spark, "map_layers"))
    (layers.write.partitionBy("data_type", "dataset_name").option("ignoreNullFields", "false")
     .json(out_dir or fresh_dir(spark, "map_layers_json")))
    return layers


# Mappable languages and sites of all datasets; NaN coordinates become null.
MAP_LAYERS_SQL = f"""
SELECT data_type, dataset_name, ID, Glottocode,
       CASE WHEN NOT isnan({coord('Latitude')}) THEN {coord('Latitude')} END AS Latitude,
       CASE WHEN NOT isnan({coord('Longitude')}) THEN {coord('Longitude')} END AS Longitude,
       NULL AS form_value, NULL AS parameter_name, NULL AS Name, NULL AS Description,
       NULL AS Media_URL, NULL AS Date
FROM wl_languages WHERE {valid_point('Latitude', 'Longitude')}
UNION ALL
SELECT data_type, dataset_name, ID, NULL, CASE WHEN NOT isnan(Latitude) THEN Latitude END,
       CASE WHEN NOT isnan(Longitude) THEN Longitude END, NULL, NULL, Name, Description, Media_URL, Date
FROM site_records WHERE {mappable_site('Latitude', 'Longitude')}
"""

"""Lexical joins, filters, the concept query and browsing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexatlas.operators import lexicon as lx
from lexatlas.plans import lexicon as P
from tests.helpers import assert_matches_sql, assert_same_rows

JOBS = [
    (P.spatial_concept_query_job, P.SPATIAL_CONCEPT_QUERY_SQL),
    (P.lexical_join_job, P.LEXICAL_JOIN_SQL),
    (P.combine_datasets_job, P.COMBINED_ROWS_SQL),
    (P.filter_coordinates_job, P.MAPPABLE_LANGUAGES_SQL),
    (P.filter_glosses_job, P.LISTED_PARAMETERS_SQL),
    (P.filter_radius_job, P.LANGUAGES_IN_BOX_SQL),
    (P.filter_attested_job, P.ATTESTED_FORMS_SQL),
    (P.filter_forms_job, P.FILTERED_FORMS_SQL),
    (P.map_points_job, P.MAP_POINTS_SQL),
    (P.browse_page_job, P.BROWSE_PAGE_SQL),
    (P.count_matches_job, P.COUNT_MATCHES_SQL),
    (P.search_languages_job, P.SEARCH_LANGUAGES_SQL),
    (P.search_sites_job, P.SEARCH_SITES_SQL),
    (P.browse_languages_page_job, P.BROWSE_LANGUAGES_PAGE_SQL),
    (P.browse_sites_page_job, P.BROWSE_SITES_PAGE_SQL),
    (P.filter_layer_job, P.FILTER_LAYER_SQL),
    (P.browse_dataset_forms_job, P.BROWSE_DATASET_FORMS_SQL),
    (P.map_layers_job, P.MAP_LAYERS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, sf_small, duck_small, job, sql):
    assert_matches_sql(job(spark, sf_small), duck_small, sql)


LANG_SCHEMA = ("data_type string, dataset_name string, ID string, Name string, Glottocode string, "
               "ISO639P3 string, Latitude string, Longitude string, Family string, "
               "Macroarea string, Country string")


def _lang(spark, rows):
    full = [("spoken_language", ds, i, n, g, None, la, lo, None, None, None)
            for ds, i, n, g, la, lo in rows]
    return spark.createDataFrame(full, LANG_SCHEMA)


def test_coordinate_validity(spark):
    texts = ["0", "0.0", "unknown", "", "12,5", None, " 12.50 ", "999", "NaN", "1e1", "-.5", "+3."]
    rows = [("d", str(i), "n", "g", t, "5") for i, t in enumerate(texts)]
    kept = lx.filter_coordinates(_lang(spark, rows)).select("Latitude").collect()
    assert sorted(r[0] for r in kept) == sorted([" 12.50 ", "999", "NaN", "1e1", "-.5", "+3."])


def test_radius_box_is_inclusive_and_does_not_wrap(spark):
    rows = [("d", "a", "n", "g", "60.9", "11.9"), ("d", "b", "n", "g", "61.0", "10"),
            ("d", "c", "n", "g", "61.01", "10"), ("d", "e", "n", "g", "10", "-179.9")]
    kept = lx.filter_radius(_lang(spark, rows), 60, 10, 111).select("ID").collect()
    assert sorted(r[0] for r in kept) == ["a", "b"]
    wrap = lx.filter_radius(_lang(spark, rows), 10, 179.5, 111).count()
    assert wrap == 0


def test_join_keeps_datasets_apart_and_multiplies_repeats(spark):
    langs = _lang(spark, [("d1", "L1", "one", "g1", "1", "2"), ("d1", "L1", "one", "g1", "1", "2"),
                          ("d2", "L1", "two", "g2", "3", "4")])
    params = spark.createDataFrame(
        [("spoken_language", "d1", "P1", "fire", None, None, "FIRE"),
         ("spoken_language", "d2", "P1", "water", None, None, "WATER")],
        "data_type string, dataset_name string, ID string, Name string, Description string, "
        "Concepticon_ID string, Concepticon_Gloss string")
    forms = spark.createDataFrame(
        [("spoken_language", "d1", "F1", "L1", "P1", "x", None, None, None, None, None),
         ("spoken_language", "d1", "F1", "L1", "P1", "x", None, None, None, None, None),
         ("spoken_language", "d2", "F1", "L1", "P1", "y", None, None, None, None, None),
         ("spoken_language", "d2", "F2", "L9", "P1", "z", None, None, None, None, None)],
        "data_type string, dataset_name string, ID string, Language_ID string, "
        "Parameter_ID string, Value string, Form string, Segments string, Comment string, "
        "Source string, Cognateset_ID string")
    out = lx.lexical_join(forms, langs, params)
    got = out.groupBy("dataset_name", "Concepticon_Gloss").count().collect()
    assert sorted(tuple(r) for r in got) == [("d1", "FIRE", 4), ("d2", "WATER", 1)]


def test_text_filter_wildcards_and_case(spark):
    df = spark.createDataFrame([("ABC",), ("a_c",), ("xAyC",), (None,), ("a\\c",), ("İx",)], "v string")
    from lexatlas.functions.text import matches

    def hits(s):
        return sorted(r[0] for r in df.where(matches(F.col("v"), s)).collect())

    assert hits("b") == ["ABC"]
    assert hits("a_c") == ["ABC", "a\\c", "a_c", "xAyC"]
    assert hits("A_C") == hits("a_c")
    assert hits("b_") == ["ABC"]
    assert hits("a%c") == ["ABC", "a\\c", "a_c", "xAyC"]
    assert hits("\\") == ["a\\c"]
    assert hits("ix") == ["İx"]
    assert matches(F.col("v"), "") is None and matches(F.col("v"), None) is None


def test_page_tiles_the_full_result(spark, sf_small):
    full = P.browse_page_job(spark, sf_small, limit=5000, offset=0).collect()
    pages = []
    for off in range(0, len(full), 37):
        pages.extend(P.browse_page_job(spark, sf_small, limit=37, offset=off).collect())
    assert pages == full


def test_spatial_query_single_dataset_has_null_dataset(spark, sf_small):
    from lexatlas.sources.tables import Corpus

    c = Corpus.load(spark, sf_small)
    out = lx.spatial_concept_query(c.forms, c.languages, c.parameters, ["fire", "water"],
                                   dataset="hubvocab_lexicon")
    rows = out.collect()
    assert rows and all(r.dataset_name is None for r in rows)
    assert {r.parameter_name for r in rows} <= {"FIRE", "WATER"}


def test_map_points_without_glosses_is_empty(spark, sf_small):
    from lexatlas.sources.tables import Corpus

    c = Corpus.load(spark, sf_small)
    assert lx.map_points(c.forms, c.languages, c.parameters, []).count() == 0


def test_odd_tables_run(spark, data_dir):
    import os

    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    from tests.conftest import duck

    assert_matches_sql(P.combine_datasets_job(spark, odd), duck(odd), P.COMBINED_ROWS_SQL)
    assert_matches_sql(P.spatial_concept_query_job(spark, odd), duck(odd), P.SPATIAL_CONCEPT_QUERY_SQL)


def test_empty_result_is_typed(spark, sf_small):
    from lexatlas.sources.tables import Corpus

    c = Corpus.load(spark, sf_small)
    out = lx.spatial_concept_query(c.forms, c.languages, c.parameters, ["NO SUCH CONCEPT"])
    assert out.count() == 0
    assert_same_rows(out, [])


def test_filter_layer_box_only_with_all_bounds(spark, sf_small):
    from lexatlas.sources.tables import Corpus

    sites = Corpus.load(spark, sf_small).sites
    everything = lx.filter_layer(sites, "true").count()
    assert everything == sites.count()
    assert lx.filter_layer(sites, "true", -10, 10, None, 20).count() == everything
    boxed = lx.filter_layer(sites, "true", -10, 10, -20, 20).collect()
    assert boxed and all(-10 <= r.Latitude <= 10 and -20 <= r.Longitude <= 20 for r in boxed)
    assert lx.filter_layer(sites, "NULL").count() == 0


def test_deep_pages_use_the_ranked_path(spark, sf_small, monkeypatch):
    from lexatlas.operators import lexicon as mod

    shallow = P.browse_page_job(spark, sf_small, limit=40, offset=30).collect()
    monkeypatch.setattr(mod, "TOP_K_PAGE_LIMIT", 10)
    deep = P.browse_page_job(spark, sf_small, limit=40, offset=30).collect()
    assert deep == shallow and len(deep) == 40


def test_combined_search_matches_dataset_names(spark, sf_small):
    rows = P.browse_page_job(spark, sf_small, limit=5000, search="HUBVOCAB").collect()
    assert rows and {r.dataset_name for r in rows} == {"hubvocab_lexicon"}
    assert all("hubvocab" not in (r.Name or "").lower() for r in rows)


def test_layer_of_one_dataset_with_words(spark):
    languages = _lang(spark, [("d", "a", "n", "g", "1", "NaN"), ("e", "a", "n", "g", "1", "2")])
    forms = spark.createDataFrame([("spoken_language", d, "f", "a", "p", "aka") for d in "de"],
                                  "data_type string, dataset_name string, ID string, Language_ID string, "
                                  "Parameter_ID string, Value string")
    parameters = spark.createDataFrame([("spoken_language", d, "p", "water", "WATER") for d in "de"],
                                       "data_type string, dataset_name string, ID string, Name string, "
                                       "Concepticon_Gloss string")
    sites = spark.createDataFrame([("genetics", "d", "s", "Hill", 3.0, 4.0, None, None, "2024")],
                                  "data_type string, dataset_name string, ID string, Name string, Latitude double, "
                                  "Longitude double, Description string, Media_URL string, Date string")
    assert_same_rows(lx.map_layers(forms, languages, parameters, sites, dataset="d", glosses=["WATER"]), [
        ("spoken_language", "d", "a", "g", 1.0, None, "aka", "WATER", None, None, None, None),
        ("genetics", "d", "s", None, 3.0, 4.0, None, None, "Hill", None, None, "2024")], lx.LAYER_COLUMNS)
    with pytest.raises(ValueError):
        lx.browse_dataset_rows(forms, languages, parameters, "d")

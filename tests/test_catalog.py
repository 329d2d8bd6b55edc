"""Catalog counts, gloss index and vocabulary, distinct and approximate counts."""

from __future__ import annotations

import pytest

from lexatlas.plans import catalog as P
from tests.helpers import assert_matches_sql

JOBS = [
    (P.catalog_counts_job, P.CATALOG_COUNTS_SQL),
    (P.catalog_gloss_counts_job, P.CATALOG_GLOSS_COUNTS_SQL),
    (P.catalog_combined_job, P.CATALOG_COMBINED_SQL),
    (P.datasets_with_glosses_job, P.DATASETS_WITH_GLOSSES_SQL),
    (P.gloss_index_job, P.GLOSS_INDEX_SQL),
    (P.gloss_vocabulary_job, P.GLOSS_VOCABULARY_SQL),
    (P.glosses_for_datasets_job, P.GLOSSES_FOR_DATASETS_SQL),
    (P.search_glosses_job, P.SEARCH_GLOSSES_SQL),
    (P.language_concept_counts_job, P.LANGUAGE_CONCEPT_COUNTS_SQL),
    (P.duplicate_forms_report_job, P.DUPLICATE_FORMS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, sf_small, duck_small, job, sql):
    assert_matches_sql(job(spark, sf_small), duck_small, sql)


@pytest.mark.parametrize("job,sql", [(P.approx_catalog_counts_job, P.CATALOG_GLOSS_COUNTS_EXACT_SQL),
                                     (P.approx_gloss_spread_job, P.GLOSS_SPREAD_EXACT_SQL)])
def test_estimates_within_five_percent(spark, data_dir, job, sql):
    import os

    from tests.conftest import duck

    root = os.path.join(data_dir, "sf0.1")
    exact = dict(duck(root).execute(sql).fetchall())
    got = dict(tuple(r) for r in job(spark, root).collect())
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_ranking_spans_many_partitions(spark):
    from lexatlas.operators.ranking import with_global_rank

    df = spark.range(0, 5000, numPartitions=7).selectExpr("cast(id * 7919 % 5000 as string) AS g")
    rows = with_global_rank(df, ["g"]).collect()
    ordered = sorted(r.g for r in rows)
    assert sorted((r["rank"], r.g) for r in rows) == list(enumerate(ordered, start=1))


def test_vocabulary_ranks_by_code_point(spark, sf_small):
    rows = P.gloss_vocabulary_job(spark, sf_small).orderBy("rank").collect()
    glosses = [r.Concepticon_Gloss for r in rows]
    assert glosses == sorted(glosses)
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))


def test_pruning_to_listing_datasets_changes_no_count(spark, sf_small):
    from pyspark.sql import functions as F

    from lexatlas.operators import catalog as cat
    from lexatlas.sources.tables import Corpus

    c = Corpus.load(spark, sf_small)
    listing = cat.datasets_with_glosses(c.parameters, P.GLOSSES)
    pruned = [t.join(listing, "dataset_name", "left_semi") for t in (c.forms, c.languages, c.parameters)]
    full = sorted(map(tuple, cat.catalog_gloss_counts(c.forms, c.languages, c.parameters, P.GLOSSES).collect()))
    cut = sorted(map(tuple, cat.catalog_gloss_counts(*pruned, P.GLOSSES).collect()))
    assert full == cut and full
    assert listing.where(F.col("dataset_name").isNull()).count() == 0

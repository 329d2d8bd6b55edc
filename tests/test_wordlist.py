"""Long wordlists, presence matrix, summaries and wordlist checks."""

from __future__ import annotations

import os

import pytest
from lexatlas.plans import wordlist as P
from lexatlas.plans.replies import latest_concept_list_job
from tests.helpers import assert_matches_sql, assert_same_rows

JOBS = [
    (P.presence_matrix_job, P.PRESENCE_MATRIX_SQL),
    (P.matrix_summary_job, P.MATRIX_SUMMARY_SQL),
    (P.concept_coverage_by_dataset_job, P.CONCEPT_COVERAGE_BY_DATASET_SQL),
    (P.validate_wordlist_job, P.VALIDATE_WORDLIST_SQL),
    (P.fill_coordinates_job, P.FILL_COORDINATES_SQL),
    (P.collect_wordlist_job, P.COLLECT_WORDLIST_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, sf_small, duck_small, job, sql):
    assert_matches_sql(job(spark, sf_small), duck_small, sql)


def _small_wordlist(spark):
    rows = [("a", 1.0, 1.0, "FIRE", "x"), ("a", 1.0, 1.0, "FIRE", "y"), ("a", 1.0, 1.0, "WATER", "z"),
            ("b", 2.0, 2.0, "FIRE", "w"), ("b", 2.0, 2.0, "WATER", " "), ("c", 3.0, 3.0, "SUN", None),
            (None, 4.0, 4.0, "MOON", "v"), ("d", float("nan"), 5.0, "MOON", "v")]
    return spark.createDataFrame(rows, "Glottocode string, Latitude double, Longitude double, "
                                       "Concept string, Form string")


def _coverage_by_hand(lists, pairs):
    """Rows of the coverage report from (session, reply, concepts) and (language, concept) pairs."""
    for session, reply, concepts in lists:
        wanted = {c.upper() for c in concepts or [] if c is not None}
        found = {c for _, c in pairs} & wanted
        ones = [(lang, c) for lang, c in pairs if c in found]
        languages = len({lang for lang, _ in ones})
        cells = languages * len(found)
        tenths = (2000 * len(ones) + cells) // (2 * cells) if cells else 0
        yield session, reply, len(wanted), sorted(wanted - found), languages, tenths / 10


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_coverage_of_stored_sessions(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    lists = [tuple(r) for r in latest_concept_list_job(spark, root).collect()]
    pairs = {((r.Glottocode, r.Latitude, r.Longitude), c)
             for r in P.presence_matrix_job(spark, root).collect() for c in r.concepts}
    assert lists and pairs
    assert_same_rows(P.session_wordlist_coverage_job(spark, root), _coverage_by_hand(lists, pairs),
                     columns=["session_id", "reply_id", "wanted", "missing", "languages", "avg_coverage"])

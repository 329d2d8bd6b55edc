"""Input that is odd but possible: far-out places, half-written tables, names of digits."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lexatlas.functions.tiles import with_containing_tiles
from lexatlas.operators.ingest import NUMBER_PATTERN, upsert_collection

FILES = "file_id long, dataset_name string, path string, file_name string, content string, modified_at timestamp"


def test_longitudes_beyond_the_map_are_in_no_tile(spark):
    points = spark.createDataFrame([(10.0, 1e10), (10.0, 20.0)], "lat double, lon double").withColumn("z", F.lit(0))
    assert [r.lon for r in with_containing_tiles(points, "lat", "lon", "z").collect()] == [20.0]


def test_a_number_ends_where_its_text_ends(spark):
    rows = spark.createDataFrame([("12",), ("12\n",)], "v string")
    assert [r[0] for r in rows.select(F.col("v").rlike(NUMBER_PATTERN)).collect()] == [True, False]


def test_an_unreadable_collection_is_not_replaced(spark, scratch):
    held = os.path.join(scratch, "collection")
    os.makedirs(held)
    with open(os.path.join(held, "part-0.parquet"), "w") as file:
        file.write("made up for the test: not a table")
    forms = spark.createDataFrame([("spoken_language", "007", "1")], "data_type string, dataset_name string, ID string")
    with pytest.raises(Exception):
        upsert_collection(forms, spark.createDataFrame([], FILES), held).collect()
    assert os.listdir(held) == ["part-0.parquet"]


def test_dataset_names_of_digits_stay_text(spark, scratch):
    forms = spark.createDataFrame([("spoken_language", "007", "1")], "data_type string, dataset_name string, ID string")
    got = upsert_collection(forms, spark.createDataFrame([], FILES), os.path.join(scratch, "new")).collect()
    assert [tuple(r) for r in got] == [("007", "held", 1)]

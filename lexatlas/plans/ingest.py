"""Ingest jobs over the fetched-file tables, plus collection scans and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lexatlas.operators import export as ex
from lexatlas.operators import ingest as ig
from lexatlas.session import fresh_dir
from lexatlas.sources import cldf
from lexatlas.sources.tables import Corpus, read_table


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cldf_files")


def scan_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Cells of every well-formed fetched file."""
    return cldf.scan_csv(_files(spark, root))


def validate_datasets_job(spark: SparkSession, root: str) -> DataFrame:
    """Per fetched dataset: valid, and what is missing or malformed."""
    return ig.validate_datasets(cldf.parsed_files(_files(spark, root)))


def convert_to_parquet_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Convert every latest fetched file to a table and report each path."""
    return ig.convert_to_parquet(_files(spark, root), out_dir or fresh_dir(spark, "converted"))


def migrate_incremental_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Convert files not yet converted, logging and counting outcomes."""
    out = out_dir or fresh_dir(spark, "migrated")
    return ig.migrate_incremental(_files(spark, root), read_table(spark, root, "migration_log"),
                                  f"{out}/tables", f"{out}/log")


def column_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """Every column of every good fetched file, numerical or categorical."""
    return ig.column_catalog(cldf.parsed_files(_files(spark, root)))


def preview_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Column names, row count and first rows of each good fetched file."""
    return ig.preview_table(cldf.parsed_files(_files(spark, root)))


def normalize_wordlist_job(spark: SparkSession, root: str) -> DataFrame:
    """Long-wordlist names for the headers of every good fetched file."""
    return ig.normalize_wordlist(cldf.parsed_headers(_files(spark, root)))


def ingest_cldf_datasets_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ingest accepted fetched datasets into star tables and refresh the index."""
    return ig.ingest_cldf_datasets(_files(spark, root), out_dir or fresh_dir(spark, "ingested"))


def upsert_collection_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Replace newly accepted datasets' forms in a stored collection."""
    out = out_dir or fresh_dir(spark, "collection")
    return ig.upsert_collection(read_table(spark, root, "wl_forms"), _files(spark, root),
                                f"{out}/forms")


def select_new_datasets_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive wordlist records whose dataset is not held yet."""
    held = None
    for t in ("wl_languages", "wl_parameters", "wl_forms", "cldf_files"):
        names = read_table(spark, root, t).select("dataset_name")
        held = names if held is None else held.unionByName(names)
    return ig.select_new_datasets(read_table(spark, root, "archive_records"), held)


# Unheld wordlist records, earliest per name.
SELECT_NEW_DATASETS_SQL = """
WITH named AS (
  SELECT coalesce(repo_name, translate(lower(replace(title, 'İ', 'i̇')), ' /-', '___')) AS dataset_name,
         record_id, doi, title, published_at
  FROM archive_records WHERE list_contains(keywords, 'cldf:Wordlist')),
held AS (SELECT dataset_name FROM wl_languages UNION SELECT dataset_name FROM wl_parameters
         UNION SELECT dataset_name FROM wl_forms UNION SELECT dataset_name FROM cldf_files)
SELECT dataset_name, arg_min(record_id, (published_at, record_id)) AS record_id,
       arg_min(doi, (published_at, record_id)) AS doi, arg_min(title, (published_at, record_id)) AS title
FROM named WHERE dataset_name NOT IN (SELECT dataset_name FROM held WHERE dataset_name IS NOT NULL)
GROUP BY dataset_name
"""


def scan_collection_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store the star tables as a collection tree, then read forms back."""
    c = Corpus.load(spark, root)
    tree = out_dir or fresh_dir(spark, "collection_tree")
    ig.write_collection_tree({"languages": c.languages, "parameters": c.parameters,
                              "forms": c.forms}, tree)
    schema = T.StructType([f for f in c.forms.schema.fields
                           if f.name not in ("data_type", "dataset_name")])
    rows = ig.scan_collection(spark, tree, "forms", schema)
    return rows.select(*c.forms.columns)


# Forms of datasets that also have languages and parameters.
SCAN_COLLECTION_SQL = """
SELECT * FROM wl_forms f
WHERE EXISTS (SELECT 1 FROM wl_languages l WHERE l.data_type = f.data_type AND l.dataset_name = f.dataset_name)
  AND EXISTS (SELECT 1 FROM wl_parameters p WHERE p.data_type = f.data_type AND p.dataset_name = f.dataset_name)
"""


def export_csv_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Languages written as headed CSV and read back."""
    langs = read_table(spark, root, "wl_languages")
    out = ex.write_csv(langs, out_dir or fresh_dir(spark, "languages_csv"))
    schema = T.StructType([T.StructField(f.name, T.StringType()) for f in langs.schema.fields])
    return ex.read_csv(spark, out, schema)


# Languages with empty strings read back as null.
EXPORT_CSV_SQL = """
SELECT data_type, dataset_name, nullif(ID, '') AS ID, nullif(Name, '') AS Name,
       nullif(Glottocode, '') AS Glottocode, nullif(ISO639P3, '') AS ISO639P3,
       nullif(Latitude, '') AS Latitude, nullif(Longitude, '') AS Longitude,
       nullif(Family, '') AS Family, nullif(Macroarea, '') AS Macroarea, nullif(Country, '') AS Country
FROM wl_languages
"""


def export_json_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Sites written as JSON lines with explicit nulls and read back."""
    sites = read_table(spark, root, "site_records")
    out = ex.write_json(sites, out_dir or fresh_dir(spark, "sites_json"))
    return ex.read_json(spark, out, sites.schema)


# Sites with NaN and infinite coordinates as null.
SANITIZED_SITES_SQL = """
SELECT data_type, dataset_name, ID, Name,
       CASE WHEN isfinite(Latitude) THEN Latitude END AS Latitude,
       CASE WHEN isfinite(Longitude) THEN Longitude END AS Longitude,
       Description, Media_URL, Date
FROM site_records
"""


def sanitize_values_job(spark: SparkSession, root: str) -> DataFrame:
    """Sites with NaN and infinite coordinates turned into nulls."""
    return ex.sanitize_values(read_table(spark, root, "site_records"))


def export_arrow_job(spark: SparkSession, root: str) -> DataFrame:
    """Sites serialised as one Arrow IPC stream per partition."""
    return ex.export_arrow(read_table(spark, root, "site_records"))


def stream_ingest_files_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Convert fetched files as a stream, each file version once."""
    from lexatlas.streaming.files import stream_ingest

    out = out_dir or fresh_dir(spark, "stream_ingest")
    return stream_ingest(spark, f"{root.rstrip('/')}/cldf_files.parquet", out)



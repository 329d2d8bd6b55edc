"""Convert fetched CSV files as they arrive, each file version exactly once.

The ``cldf_files`` rows are read as a stream.  Each micro-batch keeps, per
path, its newest version in the batch and compares it with the versions
already recorded; only a strictly newer version is converted, so an older
version arriving late never replaces a newer one.  Converted tables are
replaced as whole files and the accepted versions are kept under
``versions/batch_id=<id>``; a batch replayed after a restart rewrites exactly
the same folders, and the stream checkpoint records which batches finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexatlas.operators.ingest import write_converted
from lexatlas.session import path_exists
from lexatlas.sources.cldf import parse_contents, table_name

#: Size of the files that one micro-batch takes: each batch has a fixed cost, however small its files are.
BATCH_BYTES = 256 * 1024 * 1024
VERSION_KEY = F.struct("modified_at", "file_id")


def _newest_per_path(df: DataFrame) -> DataFrame:
    newest = df.groupBy("path").agg(F.max_by("file_id", F.struct("modified_at", "file_id")).alias("file_id"))
    return df.join(newest, ["path", "file_id"], "left_semi")


def _process_batch(batch: DataFrame, batch_id: int, out_root: str) -> None:
    spark = batch.sparkSession
    versions_root = f"{out_root}/versions"
    incoming = _newest_per_path(batch.select("file_id", "dataset_name", "path", "file_name",
                                             "content", "modified_at"))
    if path_exists(spark, versions_root):
        seen = (spark.read.parquet(versions_root).where(F.col("batch_id") < batch_id)
                .groupBy("path").agg(F.max(F.struct("modified_at", "file_id")).alias("_seen")))
        incoming = (incoming.join(seen, "path", "left")
                    .where(F.col("_seen").isNull() | (VERSION_KEY > F.col("_seen")))
                    .drop("_seen"))
    parsed = (incoming.withColumn("p", parse_contents(F.col("content")))
              .select("path", "dataset_name", "file_name",
                      table_name(F.col("file_name")).alias("table_name"),
                      "modified_at", "file_id", "p.*")
              .persist())
    write_converted(parsed, f"{out_root}/tables")
    (parsed.select("path", "dataset_name", "file_name", "modified_at", "file_id",
                   F.when(F.col("ok"), F.size("records").cast("bigint")).alias("rows"))
     .withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(versions_root))
    parsed.unpersist()


def split_source(source: str) -> tuple[str, str | None]:
    """A folder to watch and an optional file-name filter.

    A stream watches a folder; a table stored as a single file is watched
    through its parent folder with a name filter.
    """
    import os

    if "://" not in source and os.path.isfile(source):
        return os.path.dirname(source), os.path.basename(source)
    return source, None


def stream_ingest(spark: SparkSession, source: str, out_root: str,
                  max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Run the stream until the source is drained; return the latest version
    of every path with its row count (null when malformed)."""
    schema = spark.read.parquet(source).schema
    folder, pattern = split_source(source)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    stream = reader.parquet(folder)
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: _process_batch(df, bid, out_root))
             .option("checkpointLocation", f"{out_root}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return latest_versions(spark, out_root)


def latest_versions(spark: SparkSession, out_root: str) -> DataFrame:
    versions = spark.read.parquet(f"{out_root}/versions")
    newest = _newest_per_path(versions)
    return newest.select("path", "dataset_name", "file_name", "modified_at", "rows").dropDuplicates(["path"])

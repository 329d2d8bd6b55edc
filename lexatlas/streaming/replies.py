"""Classify stored replies as they arrive, each reply once, restart-safe.

The reply table is read as a stream.  ``dropDuplicates`` on reply_id keeps
the ids already emitted in the state store (RocksDB, checkpointed), so a
repeated or late row is dropped however late it comes; no watermark is used
because a late reply must still be emitted once.  The file sink commits each
micro-batch atomically through its metadata log, and the checkpoint records
which source files were consumed, so a restart neither loses nor repeats
replies.  A micro-batch takes files up to a total size, so their number does
not decide how often the state is committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexatlas.operators.replies import classify_text
from lexatlas.streaming.files import BATCH_BYTES, split_source

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_classify(spark: SparkSession, source: str, out_root: str,
                    max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    schema = spark.read.parquet(source).schema
    folder, pattern = split_source(source)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    replies = reader.parquet(folder)
    once = replies.dropDuplicates(["reply_id"])
    classified = (once.select("reply_id", classify_text(F.col("text")).alias("c"))
                  .select("reply_id", "c.*"))
    query = (classified.writeStream.format("parquet").outputMode("append")
             .option("path", f"{out_root}/classified")
             .option("checkpointLocation", f"{out_root}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return spark.read.parquet(f"{out_root}/classified")

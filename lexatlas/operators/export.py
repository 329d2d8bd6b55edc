"""Result export: headed CSV, JSON lines with explicit nulls, Arrow streams.

Each writer is a distributed Spark write (one file per partition, committed
atomically by the output committer); nothing is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sanitize_values(df: DataFrame) -> DataFrame:
    """NaN, +inf and -inf become null in every floating-point column."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            bad = F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
            c = F.when(~bad, c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Headed CSV: quoted when needed, quotes doubled, spaces kept, null empty."""
    (df.write.mode(mode)
     .option("header", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "")
     .option("emptyValue", "")
     .csv(path))
    return path


def read_csv(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV written by :func:`write_csv`, line breaks in quotes allowed."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(path))


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """JSON lines, every column present as a key, after sanitising floats."""
    (sanitize_values(df).write.mode(mode)
     .option("ignoreNullFields", False)
     .json(path))
    return path


def read_json(spark, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def export_arrow(df: DataFrame) -> DataFrame:
    """One Arrow IPC stream per non-empty partition: rows ``(n_rows, ipc)``.

    Runs in ``mapInArrow``, so each task serialises only its own batches.
    """
    schema = df.schema

    def encode(batches):
        import pyarrow as pa

        sink = None
        writer = None
        n = 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if writer is None:
                sink = pa.BufferOutputStream()
                writer = pa.ipc.new_stream(sink, batch.schema)
            writer.write_batch(batch)
            n += batch.num_rows
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([n], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                names=["n_rows", "ipc"])

    del schema
    return df.mapInArrow(encode, "n_rows bigint, ipc binary")

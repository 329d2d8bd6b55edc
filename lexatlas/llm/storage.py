"""Tables that the operators write for themselves in the shared work folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from lexatlas.session import fresh_dir

_written: list[str] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder that all executors share, and read it back.

    Cuts the lineage: a lost executor costs the rows it was working on, not
    the steps that made this table.
    """
    path = fresh_dir(df.sparkSession, name)
    _written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store the table that ``make`` returns and remove those that it stored on the way.

    Nothing else may read the tables of ``make`` later.  Spark deletes the
    shuffle files of finished steps when its own garbage collection finds them
    unused, so one is asked for here.
    """
    first = len(_written)
    result = stored(make(), name)
    spark = result.sparkSession
    for path in _written[first:-1]:
        where = spark._jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)
    del _written[first:-1]
    spark._jvm.java.lang.System.gc()
    return result

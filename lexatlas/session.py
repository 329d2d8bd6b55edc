"""Session settings and the shared work folder.

Jobs that must cut lineage or materialise a table write under the folder the
cluster names in ``spark.checkpoint.dir``.  Only when that setting is absent
(local runs and tests) do we create one of our own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.lexatlas.outputDir"


def build_session(app_name: str = "lexatlas", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = "8g") -> SparkSession:
    """A session with adaptive execution, UTC time and no web UI.

    ``driver_memory`` applies to local masters only, where the driver is the
    whole cluster; on a cluster it is set at submission.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local") and driver_memory:
            builder = builder.config("spark.driver.memory", driver_memory)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only a local master, whose executors share the driver's disk, gets a
    temporary folder of its own when the setting is absent; on a cluster a
    missing setting is an error, since executors cannot see a folder local to
    one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
            current = tempfile.mkdtemp(prefix="lexatlas-ckpt-")
            spark.conf.set("spark.checkpoint.dir", current)
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


def output_dir(spark: SparkSession) -> str:
    """Root under which jobs write their tables.

    ``spark.lexatlas.outputDir`` wins; otherwise a folder inside the shared
    checkpoint folder.
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit
    return _join(checkpoint_dir(spark), "lexatlas-output")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job."""
    return _join(output_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads.

    Errors of the storage are raised: a table that cannot be read right now is
    not a table that was never written.
    """
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def has_entries(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists and holds any file or folder."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path_exists(spark, path) and len(where.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(where)) > 0


def as_uri(path: str) -> str:
    """A URI pyarrow understands: 'file:/x' and bare paths become 'file:///x'."""
    if "://" in path:
        return path
    return "file://" + os.path.abspath(path.removeprefix("file:"))


def _join(root: str, name: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + name
    return os.path.join(root, name)

"""Ingest of fetched CLDF wordlists: validation, conversion, migration,
column discovery, header normalisation, previews and collection upserts.

All jobs start from :func:`lexatlas.sources.cldf.parsed_files` (latest
versions, parsed once) and are joins and aggregations from there.  Writers
use dynamic partition overwrite, so a rerun replaces exactly the partitions
it writes and adds no rows; input files are never moved or deleted.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lexatlas.functions.csv_text import table_columns
from lexatlas.session import as_uri, has_entries, path_exists
from lexatlas.sources.cldf import cells_of, latest_files, parsed_files, records_of, table_name
from lexatlas.sources.tables import SPOKEN

# Files a wordlist dataset needs, and the columns each must have.
REQUIRED_FILES = ["forms.csv", "languages.csv", "parameters.csv"]
REQUIRED_COLUMNS = {
    "forms.csv": ["Language_ID", "Parameter_ID"],
    "languages.csv": ["ID"],
    "parameters.csv": ["ID", "Concepticon_Gloss"],
}
STAR_TABLES = {"forms.csv": "forms", "languages.csv": "languages", "parameters.csv": "parameters"}

PARTITION_COLUMNS = ("data_type", "dataset_name", "table_name")

# An optionally signed decimal number with optional exponent, no spaces.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _named(file_name: str):
    return lambda f: f["file_name"] == F.lit(file_name)


def validate_datasets(parsed: DataFrame) -> DataFrame:
    """Per dataset: valid, and the sorted list of problems.

    Files of a dataset are gathered into one small array (a dataset has a
    handful of files), and the required-file rules become array expressions.
    """
    files = (parsed.groupBy("dataset_name")
             .agg(F.collect_list(F.struct("file_name", "ok", "header")).alias("files")))
    problems = []
    for fname in REQUIRED_FILES:
        entry = F.filter("files", _named(fname))
        present = F.size(entry) > 0
        ok = F.coalesce(F.element_at(entry, 1)["ok"], F.lit(False))
        header = F.element_at(entry, 1)["header"]
        problems.append(F.when(~present, F.array(F.lit(f"{fname}:missing"))))
        problems.append(F.when(present & ~ok, F.array(F.lit(f"{fname}:malformed"))))
        for col in REQUIRED_COLUMNS[fname]:
            problems.append(F.when(present & ok & ~F.array_contains(header, F.lit(col)),
                                   F.array(F.lit(f"{fname}:{col}"))))
    all_problems = F.array_sort(F.array_distinct(F.flatten(F.array_compact(F.array(*problems)))))
    return (files.select("dataset_name", all_problems.alias("problems"))
            .select("dataset_name", (F.size("problems") == 0).alias("valid"), "problems"))


def convert_report(parsed: DataFrame) -> DataFrame:
    """Per latest path: converted or failed, with the number of data rows."""
    return parsed.select(
        "path", "dataset_name", "table_name",
        F.when(F.col("ok"), F.lit("converted")).otherwise(F.lit("failed")).alias("status"),
        F.when(F.col("ok"), F.size("records").cast("bigint")).alias("rows"))


def _typed_tables(records: DataFrame) -> list[DataFrame]:
    """One DataFrame per distinct header, with the header's columns as text.

    The distinct headers are schema metadata (a handful per collection), the
    only thing brought to the driver.
    """
    headers = [r["names"] for r in records.select("names").distinct().collect()]
    frames = []
    for names in headers:
        part = records.where(F.col("names") == F.array(*[F.lit(n) for n in names]))
        cols = [F.element_at("fields", i + 1).alias(n)
                for i, n in enumerate(table_columns(names, PARTITION_COLUMNS))]
        frames.append(part.select("dataset_name", "table_name", *cols))
    return frames


def run_concurrently(writes, max_jobs: int = 8) -> None:
    """Run independent Spark writes as concurrent jobs from driver threads.

    Each write targets its own partitions; with dynamic partition overwrite
    every job stages its files separately and commits only its partitions.
    """
    writes = list(writes)
    if len(writes) <= 1:
        for w in writes:
            w()
        return
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=min(max_jobs, len(writes))) as pool:
        for future in [pool.submit(w) for w in writes]:
            future.result()


def partition_folder(**values: str | None) -> str:
    """``name=value/...`` with the escapes that Spark expects in folder names."""
    def escaped(value: str | None) -> str:
        if not value:
            return "__HIVE_DEFAULT_PARTITION__"
        return "".join(f"%{ord(c):02X}" if ord(c) < 32 or c in "\"#%'*/:=?\\\x7f{[]^" else c for c in value)
    return "/".join(f"{name}={escaped(value)}" for name, value in values.items())


def write_converted(parsed: DataFrame, out_root: str, data_type: str = SPOKEN) -> None:
    """Write every well-formed file as a table under
    ``data_type=/dataset_name=/table_name=``, all columns as text.

    One job writes all files, each with the columns of its own header; a file
    with a header alone becomes an empty table.  The name of a stored file
    comes from its source path, and it appears under that name only when it is
    complete, so a newer version or a retried task replaces it as a whole.
    """
    uri = as_uri(out_root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pafs.FileSystem.from_uri(uri)
        for batch in batches:
            for row in range(batch.num_rows):
                path, dataset, table, names, records = (batch[c][row].as_py() for c in batch.schema.names)
                columns = list(zip(*records, strict=True)) or [()] * len(names)
                stored = pa.table([pa.array(c, pa.string()) for c in columns], names=table_columns(names, PARTITION_COLUMNS))
                folder = f"{base}/{partition_folder(data_type=data_type, dataset_name=dataset, table_name=table)}"
                name = hashlib.sha256(path.encode()).hexdigest()[:32]
                fs.create_dir(folder, recursive=True)
                begun = f"{folder}/_{name}-{uuid.uuid4().hex}"
                pq.write_table(stored, begun, filesystem=fs)
                fs.move(begun, f"{folder}/{name}.parquet")
            yield batch.select(["path"])

    files = parsed.where("ok").select("path", "dataset_name", "table_name", "names", "records")
    files.mapInArrow(write, "path string").write.format("noop").mode("overwrite").save()


def convert_to_parquet(files: DataFrame, out_root: str) -> DataFrame:
    """Convert every latest file; a malformed file fails alone."""
    from lexatlas.session import checkpoint_dir

    checkpoint_dir(files.sparkSession)
    parsed = parsed_files(files).persist()
    write_converted(parsed, out_root)
    report = convert_report(parsed).checkpoint()
    parsed.unpersist()
    return report


def column_catalog(parsed: DataFrame) -> DataFrame:
    """Every header column of well-formed files, numerical or categorical."""
    header = (parsed.where("ok")
              .select("path", "dataset_name", "table_name",
                      F.posexplode("header").alias("_i", "column_name"))
              .withColumn("position", (F.col("_i") + 1).cast("int")).drop("_i"))
    stats = (cells_of(parsed).where(F.col("value").isNotNull())
             .groupBy("path", "position")
             .agg(F.bool_and(F.col("value").rlike(NUMBER_PATTERN)).alias("numeric")))
    out = header.join(stats, ["path", "position"], "left")
    kind = F.when(F.coalesce(F.col("numeric"), F.lit(True)), F.lit("numerical")) \
        .otherwise(F.lit("categorical"))
    return out.select("dataset_name", "table_name", "position", "column_name", kind.alias("kind"))


def preview_table(parsed: DataFrame) -> DataFrame:
    """Column names, row count and the first five rows of each good file."""
    good = parsed.where("ok")
    n = F.size("records").cast("bigint")
    return good.select("path", F.col("header").alias("column_names"), n.alias("row_count"),
                       F.slice("records", 1, 5).alias("head"),
                       F.when(n == 0, F.lit("empty")).alias("error"))


# Header normalisation targets, in the order they are tried.
TARGET_ORDER = ["Form", "Concept", "Glottocode", "LangID", "Latitude", "Longitude"]
REQUIRED_TARGETS = ["Concept", "Form", "Latitude", "Longitude"]


def _target_rule(name: F.Column, target: str) -> F.Column:
    if target == "Form":
        return name.contains("form")
    if target == "Concept":
        return name.contains("concept") | name.contains("gloss") | name.contains("param")
    if target == "Glottocode":
        return name.contains("glotto")
    if target == "LangID":
        return name.contains("langid")
    if target == "Latitude":
        return name.contains("lat") | (name == "y")
    return name.contains("lon") | name.contains("lng") | (name == "x")


def normalize_headers(header: F.Column) -> F.Column:
    """Map header names to long-wordlist names, left to right.

    Each stripped name takes the first target whose rule matches its
    lower-cased form and that no earlier column took; otherwise it keeps its
    stripped name.  A fold over the header array keeps it in the JVM.
    """
    init = F.struct(F.array().cast("array<string>").alias("taken"),
                    F.array().cast("array<string>").alias("names"))

    def step(acc, raw):
        stripped = F.regexp_replace(raw, r"(?U)^\s+|\s+$", "")
        low = F.lower(stripped)
        target = None
        for t in reversed(TARGET_ORDER):
            cond = _target_rule(low, t) & ~F.array_contains(acc["taken"], F.lit(t))
            target = F.when(cond, F.lit(t)) if target is None else F.when(cond, F.lit(t)).otherwise(target)
        taken = F.when(target.isNotNull(), F.concat(acc["taken"], F.array(target))).otherwise(acc["taken"])
        names = F.concat(acc["names"], F.array(F.coalesce(target, stripped)))
        return F.struct(taken.alias("taken"), names.alias("names"))

    return F.aggregate(header, init, step)["names"]


def normalize_wordlist(parsed: DataFrame) -> DataFrame:
    """Per header column of each good file: its new name, whether it is kept
    (first of equal names) and whether the file has the required columns."""
    good = parsed.where("ok").select("path", "header",
                                     normalize_headers(F.col("header")).alias("new_names"))
    has = [F.array_contains("new_names", F.lit(t)) for t in REQUIRED_TARGETS]
    file_ok = reduce(lambda a, b: a & b, has) & (
        F.array_contains("new_names", F.lit("Glottocode")) | F.array_contains("new_names", F.lit("LangID")))
    good = good.withColumn("file_ok", file_ok)
    cols = good.select("path", "file_ok", "new_names",
                       F.posexplode("header").alias("_i", "column_name"))
    new_name = F.element_at("new_names", F.col("_i") + 1)
    kept = F.array_position("new_names", new_name) == (F.col("_i") + 1)
    return cols.select("path", (F.col("_i") + 1).cast("int").alias("position"), "column_name",
                       new_name.alias("new_name"), kept.alias("kept"), "file_ok")


def accepted_datasets(parsed: DataFrame) -> DataFrame:
    return validate_datasets(parsed).where("valid").select("dataset_name")


def star_tables(parsed: DataFrame, datasets: DataFrame) -> dict[str, DataFrame]:
    """languages, parameters and forms rows of the given datasets, all text.

    Files with different headers are aligned by name; missing optional
    columns are null.
    """
    recs = records_of(parsed.join(datasets, "dataset_name", "left_semi"))
    out = {}
    for fname, table in STAR_TABLES.items():
        frames = _typed_tables(recs.where(F.col("file_name") == fname))
        if not frames:
            continue
        merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
        out[table] = merged.drop("table_name").withColumn("data_type", F.lit(SPOKEN))
    return out


def ingest_cldf_datasets(files: DataFrame, out_root: str) -> DataFrame:
    """Accept valid datasets, write their star tables and refresh the index.

    Tables go to ``<out_root>/<table>/data_type=/dataset_name=`` with dynamic
    partition overwrite, so a rerun rewrites the same partitions.  The gloss
    index and vocabulary are rebuilt from the stored parameters when any
    dataset was accepted.
    """
    from lexatlas.operators.catalog import gloss_index, gloss_vocabulary

    from lexatlas.session import checkpoint_dir

    spark = files.sparkSession
    checkpoint_dir(spark)
    parsed = parsed_files(files).persist()
    report = validate_datasets(parsed)
    accepted = report.where("valid").select("dataset_name").persist()
    tables = star_tables(parsed, accepted)

    def writer(table, df):
        return lambda: (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                        .partitionBy("data_type", "dataset_name").parquet(f"{out_root}/{table}"))

    run_concurrently(writer(t, d) for t, d in tables.items())
    if "parameters" in tables and accepted.limit(1).count() > 0:
        params = spark.read.parquet(f"{out_root}/parameters")
        run_concurrently([
            lambda: gloss_index(params).write.mode("overwrite").parquet(f"{out_root}/gloss_index"),
            lambda: gloss_vocabulary(params).write.mode("overwrite").parquet(f"{out_root}/gloss_vocabulary"),
        ])
    counts = (parsed.where(F.col("file_name").isin(*STAR_TABLES))
              .groupBy("dataset_name")
              .pivot("file_name", list(STAR_TABLES))
              .agg(F.first(F.size("records"))))
    out = report.join(counts, "dataset_name", "left")
    n = {t: F.when(F.col("valid"), F.coalesce(F.col(f"`{f}`"), F.lit(0))).otherwise(F.lit(0))
         .cast("bigint") for f, t in STAR_TABLES.items()}
    result = out.select("dataset_name", F.col("valid").alias("accepted"),
                        n["languages"].alias("languages"), n["parameters"].alias("parameters"),
                        n["forms"].alias("forms")).checkpoint()
    accepted.unpersist()
    parsed.unpersist()
    return result


def migrate_incremental(files: DataFrame, log: DataFrame, out_root: str, log_root: str) -> DataFrame:
    """Convert only paths not yet converted; count converted, skipped, failed.

    A path is done when any log row says ``converted`` or its table already
    exists under ``out_root`` (written by a run that stopped before logging).
    After the tables are written, this run's outcome per path is appended to
    ``log_root``; the log read there is part of the done set, so an immediate
    rerun converts nothing.  Log paths with no file count as failed.
    """
    from lexatlas.session import checkpoint_dir

    spark = files.sparkSession
    checkpoint_dir(spark)
    past = log.select("path", "status")
    if path_exists(spark, log_root):
        past = past.unionByName(spark.read.parquet(log_root).select("path", "status"))
    done = past.where(F.col("status") == "converted").select("path")
    latest = latest_files(files).select("path", "dataset_name", table_name(F.col("file_name")).alias("table_name"))
    if path_exists(spark, out_root):
        # names of digits alone stay text
        written = spark.read.schema("dataset_name string, table_name string").parquet(out_root).distinct()
        # A table already written by a run stopped before its log append is done too.
        done = done.unionByName(latest.join(written, ["dataset_name", "table_name"], "left_semi")
                                .select("path"))
    done = done.distinct()
    todo = parsed_files(files.join(done, "path", "left_anti")).persist()
    write_converted(todo, out_root)
    outcome = (latest.select("path").join(done.withColumn("_done", F.lit(True)), "path", "left")
               .join(todo.select("path", "ok"), "path", "left")
               .select("path", F.when(F.col("_done"), F.lit("skipped"))
                       .when(F.col("ok"), F.lit("converted"))
                       .otherwise(F.lit("failed")).alias("status")))
    orphans = (past.select("path").distinct()
               .join(files.select("path"), "path", "left_anti")
               .select("path", F.lit("failed").alias("status")))
    run = outcome.unionByName(orphans).persist()
    (run.withColumn("logged_at", F.current_timestamp())
     .write.mode("append").parquet(log_root))
    statuses = spark.createDataFrame([("converted",), ("skipped",), ("failed",)], "status string")
    counts = run.groupBy("status").agg(F.count(F.lit(1)).alias("files"))
    result = (statuses.join(F.broadcast(counts), "status", "left")
              .select("status", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"))
              .checkpoint())
    run.unpersist()
    todo.unpersist()
    return result


def read_snapshot(spark: SparkSession, collection_root: str, schema) -> DataFrame:
    """The forms of every dataset's current version."""
    versions = spark.read.schema("dataset_name string, version string, number long").parquet(f"{collection_root}/versions")
    current = versions.groupBy("dataset_name").agg(F.max_by("version", "number").alias("version"))
    stored = StructType([*schema.fields, StructField("version", StringType())])
    rows = spark.read.schema(stored).parquet(f"{collection_root}/rows")
    return rows.join(current, ["dataset_name", "version"]).select(schema.names)


def _add_version(rows: DataFrame, datasets: DataFrame, collection_root: str, number: int) -> None:
    """Store rows as a new version, then make it the current one of the datasets."""
    version = F.lit(uuid.uuid4().hex)
    (rows.withColumn("version", version).write.mode("append")
     .partitionBy("version", "data_type", "dataset_name").parquet(f"{collection_root}/rows"))
    (datasets.select("dataset_name", version.alias("version"), F.lit(number).cast("long").alias("number"))
     .coalesce(1).write.mode("append").parquet(f"{collection_root}/versions"))


def upsert_collection(forms: DataFrame, files: DataFrame, collection_root: str) -> DataFrame:
    """Replace the forms of newly accepted datasets wholly.

    ``collection_root`` keeps versions: ``rows`` holds the forms of each, and
    the table ``versions`` names the current one of every dataset (both are
    created from ``forms`` when absent).  Readers see the new datasets all at
    once, when their line in ``versions`` is written; a dataset that comes
    without rows or with another data type replaces its old rows too.  Use
    ``read_snapshot`` to read the current forms.
    """
    from lexatlas.session import checkpoint_dir

    spark = forms.sparkSession
    checkpoint_dir(spark)
    if has_entries(spark, collection_root) and not path_exists(spark, f"{collection_root}/rows"):
        raise ValueError(f"{collection_root} holds something other than a versioned collection")
    if not path_exists(spark, f"{collection_root}/versions"):  # first run: store the held collection
        _add_version(forms, forms.select("dataset_name").distinct(), collection_root, 0)
    parsed = parsed_files(files).persist()
    accepted = accepted_datasets(parsed).persist()
    if not accepted.isEmpty():
        new_forms = star_tables(parsed, accepted).get("forms", forms.limit(0))
        cols = [c for c in forms.columns if c not in ("data_type", "dataset_name")]
        aligned = new_forms.select(*[
            (F.col(f"`{c}`") if c in new_forms.columns else F.lit(None).cast("string")).alias(c)
            for c in cols], "data_type", "dataset_name")
        latest = spark.read.parquet(f"{collection_root}/versions").agg(F.max("number")).first()[0]
        _add_version(aligned, accepted, collection_root, (latest or 0) + 1)
    merged = read_snapshot(spark, collection_root, forms.schema)
    counts = merged.groupBy("dataset_name").agg(F.count(F.lit(1)).alias("forms"))
    flagged = accepted.withColumn("_new", F.lit(True))
    result = (counts.join(flagged, "dataset_name", "left")
              .select("dataset_name",
                      F.when(F.col("_new"), F.lit("new")).otherwise(F.lit("held")).alias("source"),
                      "forms")
              .checkpoint())
    accepted.unpersist()
    parsed.unpersist()
    return result


def select_new_datasets(records: DataFrame, held_names: DataFrame) -> DataFrame:
    """Name archive wordlist records and keep one record per name not held.

    The name is repo_name, else the lower-cased title with space, '/' and '-'
    turned into '_'.  The earliest published record wins (ties by record_id),
    picked with a map-side ``min_by``.
    """
    wl = records.where(F.array_contains("keywords", "cldf:Wordlist"))
    name = F.coalesce(F.col("repo_name"), F.translate(F.lower(F.col("title")), " /-", "___"))
    named = wl.withColumn("dataset_name", name)
    first = (named.groupBy("dataset_name")
             .agg(F.min_by(F.struct("record_id", "doi", "title"),
                           F.struct("published_at", "record_id")).alias("r")))
    held = held_names.select("dataset_name").distinct()
    return (first.join(held, "dataset_name", "left_anti")
            .select("dataset_name", "r.record_id", "r.doi", "r.title"))


def write_collection_tree(tables: dict[str, DataFrame], root: str) -> None:
    """Write tables as ``data_type=/dataset_name=/table=`` folders under one root."""
    for name, df in tables.items():
        (df.withColumn("table", F.lit(name)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("data_type", "dataset_name", "table").parquet(root))


def scan_collection(spark: SparkSession, root: str, table: str, schema,
                    star: tuple[str, ...] = ("languages", "parameters")) -> DataFrame:
    """Read one table from every dataset of a collection tree.

    Datasets lacking any of the ``star`` tables are skipped; the folder
    listing answers that without reading the other tables' rows.  The names of
    the datasets, which a listing holds anyway, go to every task, so the rows
    stay where they are read and a large dataset never gathers in one task.
    """
    from pyspark.sql import types as T

    full = T.StructType(list(schema.fields) + [
        T.StructField("data_type", T.StringType()), T.StructField("dataset_name", T.StringType()),
        T.StructField("table", T.StringType())])
    tree = spark.read.schema(full).option("basePath", root).parquet(root)
    rows = tree.where(F.col("table") == table).drop("table")
    for other in star:
        present = (spark.read.schema(full).option("basePath", root).parquet(root)
                   .where(F.col("table") == other).select("data_type", "dataset_name").distinct())
        rows = rows.join(F.broadcast(present), ["data_type", "dataset_name"], "left_semi")
    return rows

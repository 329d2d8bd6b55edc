"""Ingest jobs against brute-force Python over the same fetched files."""

from __future__ import annotations

import datetime
import os
import re

import pandas as pd
import pyarrow as pa
import pytest

from lexatlas.functions.csv_text import parse_csv, unique_names
from lexatlas.operators import ingest as ig
from lexatlas.plans import ingest as P
from tests.helpers import assert_matches_sql, assert_same_rows

REQUIRED = {"forms.csv": ["Language_ID", "Parameter_ID"], "languages.csv": ["ID"],
            "parameters.csv": ["ID", "Concepticon_Gloss"]}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def latest(root):
    files = pd.read_parquet(os.path.join(root, "cldf_files.parquet"))
    files = files.sort_values(["path", "modified_at", "file_id"])
    out = files.groupby("path").tail(1).copy()
    out["parsed"] = out["content"].map(parse_csv)
    return out


def test_scan_csv(spark, root, latest):
    expected = []
    for _, f in latest.iterrows():
        p = f.parsed
        if not p.ok:
            continue
        names = unique_names(p.header)
        for i, rec in enumerate(p.records, start=1):
            expected.extend((f.path, i, n, v) for n, v in zip(names, rec))
    assert_same_rows(P.scan_csv_job(spark, root), expected)


def _problems(group):
    by_name = {f.file_name: f.parsed for _, f in group.iterrows()}
    probs = set()
    for fname, cols in REQUIRED.items():
        p = by_name.get(fname)
        if p is None:
            probs.add(f"{fname}:missing")
        elif not p.ok:
            probs.add(f"{fname}:malformed")
        else:
            probs.update(f"{fname}:{c}" for c in cols if c not in p.header)
    return sorted(probs)


def test_validate_datasets(spark, root, latest):
    expected = []
    for ds, g in latest.groupby("dataset_name"):
        probs = _problems(g)
        expected.append((ds, not probs, probs))
    assert_same_rows(P.validate_datasets_job(spark, root), expected)


def test_convert_to_parquet_and_tables(spark, root, latest, scratch):
    out = os.path.join(scratch, "conv")
    report = P.convert_to_parquet_job(spark, root, out_dir=out)
    expected = [(f.path, f.dataset_name, f.file_name[:-4] if f.file_name.endswith(".csv") else f.file_name,
                 "converted" if f.parsed.ok else "failed",
                 len(f.parsed.records) if f.parsed.ok else None) for _, f in latest.iterrows()]
    assert_same_rows(report, expected)
    good = latest[latest.parsed.map(lambda p: p.ok and len(p.records) > 0)].iloc[0]
    table = spark.read.parquet(os.path.join(
        out, "data_type=spoken_language", f"dataset_name={good.dataset_name}",
        f"table_name={good.file_name[:-4]}"))
    assert table.columns == unique_names(good.parsed.header)
    assert_same_rows(table, good.parsed.records)
    before = sorted(os.listdir(root))
    P.convert_to_parquet_job(spark, root, out_dir=out)
    assert sorted(os.listdir(root)) == before


NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def test_column_catalog(spark, root, latest):
    expected = []
    for _, f in latest.iterrows():
        p = f.parsed
        if not p.ok:
            continue
        for i, name in enumerate(p.header):
            vals = [r[i] for r in p.records if r[i] is not None]
            kind = "numerical" if all(NUM.match(v) for v in vals) else "categorical"
            expected.append((f.dataset_name, f.file_name[:-4], i + 1, name, kind))
    assert_same_rows(P.column_catalog_job(spark, root), expected)


def test_preview_table(spark, root, latest):
    expected = [(f.path, f.parsed.header, len(f.parsed.records), f.parsed.records[:5],
                 "empty" if not f.parsed.records else None)
                for _, f in latest.iterrows() if f.parsed.ok]
    assert_same_rows(P.preview_table_job(spark, root), expected)


def _normalize(header):
    rules = [("Form", lambda n: "form" in n),
             ("Concept", lambda n: any(w in n for w in ("concept", "gloss", "param"))),
             ("Glottocode", lambda n: "glotto" in n), ("LangID", lambda n: "langid" in n),
             ("Latitude", lambda n: "lat" in n or n == "y"),
             ("Longitude", lambda n: "lon" in n or "lng" in n or n == "x")]
    taken, names = set(), []
    for raw in header:
        s = raw.strip()
        low = s.lower()
        new = s
        for target, rule in rules:
            if target not in taken and rule(low):
                new = target
                taken.add(target)
                break
        names.append(new)
    return names


def test_normalize_headers_small_cases(spark):
    cases = [["ID", "Name", "Glottocode", "Latitude", "Longitude", "form_value", "parameter_name"],
             ["langid", "gloss", "word_form", "y", "x"],
             ["Glottocode", "Concept", "Form", "Translation", "Latitude", "Longitude"],
             ["Language_ID", "Concept", "Form", "lat", "lon"], [" Form ", "form"],
             ["\u00a0Concept\t", "Value"]]
    df = spark.createDataFrame([(c,) for c in cases], "header array<string>")
    got = [r[0] for r in df.select(ig.normalize_headers(df.header)).collect()]
    assert got == [_normalize(c) for c in cases]
    assert got[0] == ["ID", "Name", "Glottocode", "Latitude", "Longitude", "Form", "Concept"]
    assert got[1] == ["LangID", "Concept", "Form", "Latitude", "Longitude"]


def test_normalize_wordlist(spark, root, latest):
    expected = []
    for _, f in latest.iterrows():
        p = f.parsed
        if not p.ok:
            continue
        names = _normalize(p.header)
        ok = {"Concept", "Form", "Latitude", "Longitude"} <= set(names) and (
            "Glottocode" in names or "LangID" in names)
        for i, (raw, new) in enumerate(zip(p.header, names)):
            expected.append((f.path, i + 1, raw, new, names.index(new) == i, ok))
    assert_same_rows(P.normalize_wordlist_job(spark, root), expected)


def test_ingest_report_and_rerun(spark, root, latest, scratch):
    out = os.path.join(scratch, "ing")
    expected = []
    for ds, g in latest.groupby("dataset_name"):
        ok = not _problems(g)
        n = {fn: len(p.records) for fn, p in zip(g.file_name, g.parsed) if p.ok}
        expected.append((ds, ok, n.get("languages.csv", 0) if ok else 0,
                         n.get("parameters.csv", 0) if ok else 0, n.get("forms.csv", 0) if ok else 0))
    assert_same_rows(P.ingest_cldf_datasets_job(spark, root, out_dir=out), expected)
    forms = spark.read.parquet(os.path.join(out, "forms")).count()
    P.ingest_cldf_datasets_job(spark, root, out_dir=out)
    assert spark.read.parquet(os.path.join(out, "forms")).count() == forms
    assert forms == sum(e[4] for e in expected)
    if any(e[1] for e in expected):
        assert spark.read.parquet(os.path.join(out, "gloss_vocabulary")).count() > 0


def test_migrate_incremental_and_rerun(spark, root, latest, scratch):
    out = os.path.join(scratch, "mig")
    log = pd.read_parquet(os.path.join(root, "migration_log.parquet"))
    done = set(log[log.status == "converted"].path)
    counts = {"converted": 0, "skipped": 0, "failed": 0}
    for _, f in latest.iterrows():
        counts["skipped" if f.path in done else ("converted" if f.parsed.ok else "failed")] += 1
    counts["failed"] += len(set(log.path) - set(latest.path))
    got = P.migrate_incremental_job(spark, root, out_dir=out)
    assert_same_rows(got, list(counts.items()))
    again = dict(tuple(r) for r in P.migrate_incremental_job(spark, root, out_dir=out).collect())
    assert again["converted"] == 0
    assert again["skipped"] == counts["skipped"] + counts["converted"]


def test_upsert_collection(spark, root, latest, scratch):
    out = os.path.join(scratch, "up")
    forms = pd.read_parquet(os.path.join(root, "wl_forms.parquet"))
    held = forms.groupby("dataset_name").size().to_dict()
    merged = {k: ("held", v) for k, v in held.items()}
    for ds, g in latest.groupby("dataset_name"):
        if not _problems(g):
            p = dict(zip(g.file_name, g.parsed))["forms.csv"]
            merged[ds] = ("new", len(p.records))
    expected = [(k, s, n) for k, (s, n) in merged.items()]
    assert_same_rows(P.upsert_collection_job(spark, root, out_dir=out), expected)
    assert_same_rows(P.upsert_collection_job(spark, root, out_dir=out), expected)


FILE = "file_id long, dataset_name string, path string, file_name string, content string, modified_at timestamp"


def _files(spark, number, contents, dataset="new=set"):
    at = datetime.datetime(2024, 1, number)
    return spark.createDataFrame([(100 * number + i, dataset, f"raw/{dataset}/{name}", name, text, at)
                                  for i, (name, text) in enumerate(contents.items())], FILE)


def test_header_only_file_becomes_an_empty_table(spark, scratch):
    files = _files(spark, 1, {"forms.csv": "ID,Value\n", "languages.csv": 'ID,id,data_type\n1,"a\nb",\n', "bad.csv": ""})
    report = {r.table_name: (r.status, r.rows) for r in ig.convert_to_parquet(files, scratch).collect()}
    assert report == {"forms": ("converted", 0), "languages": ("converted", 1), "bad": ("failed", None)}
    folder = os.path.join(scratch, "data_type=spoken_language", "dataset_name=new%3Dset")
    empty = spark.read.parquet(os.path.join(folder, "table_name=forms"))
    assert empty.columns == ["ID", "Value"] and empty.count() == 0
    assert sorted(os.listdir(folder)) == ["table_name=forms", "table_name=languages"]
    newer = _files(spark, 2, {"languages.csv": "ID,Name\n1,x\n2,\n"})
    ig.convert_to_parquet(newer, scratch)
    stored = spark.read.parquet(os.path.join(folder, "table_name=languages"))
    assert sorted(tuple(r) for r in stored.collect()) == [("1", "x"), ("2", None)]
    assert spark.read.parquet(scratch).select("dataset_name").distinct().collect() == [("new=set",)]


def test_new_version_replaces_all_old_rows(spark, scratch):
    held = spark.createDataFrame([("sign_language", "new", "1", "a"), ("sign_language", "other", "1", "b")],
                                 "data_type string, dataset_name string, ID string, Value string")
    star = {"languages.csv": "ID\nl\n", "parameters.csv": "ID,Concepticon_Gloss\np,SUN\n"}
    rows = "ID,Language_ID,Parameter_ID,Value\n7,l,p,x\n8,l,p,y\n"

    def counts(files):
        return sorted(tuple(r) for r in ig.upsert_collection(held, files, scratch).collect())
    assert counts(_files(spark, 1, star, "new")) == [("new", "held", 1), ("other", "held", 1)]
    assert counts(_files(spark, 2, star | {"forms.csv": rows}, "new")) == [("new", "new", 2), ("other", "held", 1)]
    assert {r.data_type for r in ig.read_snapshot(spark, scratch, held.schema).where("ID > 1").collect()} == {"spoken_language"}
    assert counts(_files(spark, 3, star | {"forms.csv": rows.split("\n")[0]}, "new")) == [("other", "held", 1)]


def test_select_new_datasets(spark, sf_small, duck_small):
    assert_matches_sql(P.select_new_datasets_job(spark, sf_small), duck_small, P.SELECT_NEW_DATASETS_SQL)


def test_select_new_datasets_names(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    recs = spark.createDataFrame(
        [(1, "d1", "Big İ-ß/Set", None, ["cldf:Wordlist"], t),
         (2, "d2", "Other", "held_one", ["cldf:Wordlist"], t),
         (3, "d3", "Not a list", None, ["cldf:Generic"], t),
         (4, "d4", "big i̇-ß/set", None, ["cldf:Wordlist"], t + dt.timedelta(days=1))],
        "record_id bigint, doi string, title string, repo_name string, keywords array<string>, "
        "published_at timestamp")
    held = spark.createDataFrame([("held_one",)], "dataset_name string")
    got = [tuple(r) for r in ig.select_new_datasets(recs, held).collect()]
    assert got == [("big_i̇_ß_set", 1, "d1", "Big İ-ß/Set")]


def test_scan_collection(spark, sf_small, duck_small, scratch):
    df = P.scan_collection_job(spark, sf_small, out_dir=os.path.join(scratch, "tree"))
    assert_matches_sql(df, duck_small, P.SCAN_COLLECTION_SQL)


def test_scan_collection_skips_datasets_without_star_tables(spark, scratch):
    from pyspark.sql import types as T

    root = os.path.join(scratch, "tree2")
    forms = spark.createDataFrame([("spoken_language", "a", "F1"), ("spoken_language", "b", "F2")],
                                  "data_type string, dataset_name string, ID string")
    langs = spark.createDataFrame([("spoken_language", "a", "L1"), ("spoken_language", "b", "L1")],
                                  "data_type string, dataset_name string, ID string")
    params = spark.createDataFrame([("spoken_language", "a", "P1")],
                                   "data_type string, dataset_name string, ID string")
    ig.write_collection_tree({"forms": forms, "languages": langs, "parameters": params}, root)
    schema = T.StructType([T.StructField("ID", T.StringType())])
    got = ig.scan_collection(spark, root, "forms", schema).select("dataset_name", "ID").collect()
    assert [tuple(r) for r in got] == [("a", "F1")]


@pytest.mark.parametrize("job,sql", [(P.export_csv_job, P.EXPORT_CSV_SQL),
                                     (P.export_json_job, P.SANITIZED_SITES_SQL),
                                     (P.sanitize_values_job, P.SANITIZED_SITES_SQL)],
                         ids=["export_csv", "export_json", "sanitize_values"])
def test_exports_round_trip(spark, sf_small, duck_small, job, sql):
    assert_matches_sql(job(spark, sf_small), duck_small, sql)


def test_export_arrow(spark, sf_small):
    out = P.export_arrow_job(spark, sf_small).collect()
    sites = pd.read_parquet(os.path.join(sf_small, "site_records.parquet"))
    tables = [pa.ipc.open_stream(bytes(r.ipc)).read_all() for r in out]
    assert all(r.n_rows > 0 for r in out)
    assert sum(r.n_rows for r in out) == len(sites)
    got = pa.concat_tables(tables).to_pandas()
    assert list(got.columns) == list(sites.columns)
    key = list(sites.columns)
    a = got.astype(str).sort_values(key).reset_index(drop=True)
    b = sites.astype(str).sort_values(key).reset_index(drop=True)
    assert a.equals(b)


def test_stream_ingest(spark, root, latest, scratch):
    out = os.path.join(scratch, "stream")
    expected = [(f.path, f.dataset_name, f.file_name, f.modified_at.to_pydatetime(),
                 len(f.parsed.records) if f.parsed.ok else None) for _, f in latest.iterrows()]
    assert_same_rows(P.stream_ingest_files_job(spark, root, out_dir=out), expected)
    assert_same_rows(P.stream_ingest_files_job(spark, root, out_dir=out), expected)


def test_migration_after_a_stop_repeats_no_written_table(spark, root, latest, scratch):
    from lexatlas.sources.tables import read_table

    out = os.path.join(scratch, "mig-stop")
    files = read_table(spark, root, "cldf_files")
    log = read_table(spark, root, "migration_log")
    # A run that wrote its tables but stopped before appending to its log.
    ig.write_converted(ig.parsed_files(files).join(log.where("status = 'converted'"), "path", "left_anti"),
                       f"{out}/tables")
    got = dict(tuple(r) for r in ig.migrate_incremental(files, log, f"{out}/tables", f"{out}/log").collect())
    assert got["converted"] == 0


def test_stream_applies_each_version_once_in_any_arrival_order(spark, sf_small, scratch):
    from lexatlas.streaming.files import stream_ingest

    files = pd.read_parquet(os.path.join(sf_small, "cldf_files.parquet"))
    src = os.path.join(scratch, "arrivals")
    os.makedirs(src)
    newest_first = files.sort_values(["modified_at", "file_id"], ascending=False)
    half = len(newest_first) // 2
    newest_first.iloc[:half].to_parquet(os.path.join(src, "part-0.parquet"), index=False)
    out = os.path.join(scratch, "arrivals-out")
    first = {r.path: r.modified_at for r in stream_ingest(spark, src, out).collect()}
    # Older versions and the remaining files arrive later.
    newest_first.iloc[half:].to_parquet(os.path.join(src, "part-1.parquet"), index=False)
    final = stream_ingest(spark, src, out).collect()
    latest = files.sort_values(["modified_at", "file_id"]).groupby("path").tail(1)
    assert sorted((r.path, r.modified_at) for r in final) == sorted(
        (p, m.to_pydatetime().replace(tzinfo=None)) for p, m in zip(latest.path, latest.modified_at))
    for path, when in first.items():
        assert dict((r.path, r.modified_at) for r in final)[path] == when

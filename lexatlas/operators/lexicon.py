"""Lexical rows: forms joined to their language and concept.

IDs are local to a dataset, so every join key is (data_type, dataset_name,
id).  Joins are inner: forms naming a missing language or parameter drop, and
repeated rows on either side multiply, exactly like the equi-joins the map
and query services run.

Scale notes.  ``forms`` is the fact table and is never broadcast explicitly;
the join strategy is left to the planner and adaptive execution, which
broadcast the dimension side only when its measured size is under the
broadcast threshold and otherwise shuffle both sides, splitting skewed
partitions (one language may hold a large share of all forms).  Filters on
the dimension side are applied before the join so the shuffle only carries
matching rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexatlas.functions.coords import (in_box, parse_coordinate, radius_box,
                                       valid_language_point)
from lexatlas.functions.text import all_of, matches, matches_any
from lexatlas.sources.tables import LANGUAGE_COLUMNS, LANGUAGE_TYPES, SPOKEN

LANGUAGE_OUT = [c for c in LANGUAGE_COLUMNS if c not in ("data_type",)]
COMBINED = "Combined"


def filter_coordinates(languages: DataFrame) -> DataFrame:
    """Languages whose latitude and longitude both parse as non-zero numbers."""
    return languages.where(valid_language_point(F.col("Latitude"), F.col("Longitude")))


def filter_glosses(parameters: DataFrame, glosses: list[str]) -> DataFrame:
    """Parameters whose gloss equals one of ``glosses`` exactly."""
    return parameters.where(F.col("Concepticon_Gloss").isin(list(glosses)))


def filter_radius(languages: DataFrame, lat: float, lon: float, radius_km: float) -> DataFrame:
    """Mappable languages inside the inclusive degree box around a centre."""
    box = radius_box(lat, lon, radius_km)
    return filter_coordinates(languages).where(
        in_box(parse_coordinate(F.col("Latitude")), parse_coordinate(F.col("Longitude")), box))


def filter_attested(forms: DataFrame) -> DataFrame:
    """Forms whose Value holds at least one non-white-space character."""
    from lexatlas.functions.text import has_visible_text

    return forms.where(has_visible_text(F.col("Value")))


def _language_side(languages: DataFrame) -> DataFrame:
    return (languages.withColumnRenamed("ID", "language_id"))


def _parameter_side(parameters: DataFrame) -> DataFrame:
    return (parameters.withColumnRenamed("ID", "parameter_id")
            .withColumnRenamed("Name", "parameter_name"))


def lexical_rows(forms: DataFrame, languages: DataFrame, parameters: DataFrame,
                 parameters_first: bool = True) -> DataFrame:
    """Every form with its language's and parameter's columns.

    Output names: data_type, dataset_name, form_id, Language_ID, Parameter_ID,
    the remaining form columns, language_id plus the language columns, and
    parameter_id, parameter_name (the parameter's Name) plus the other
    parameter columns.  ``parameters_first`` joins the (usually filtered)
    parameter side first so the larger join sees fewer rows.
    """
    f = (forms.withColumnRenamed("ID", "form_id")
         .withColumn("language_id", F.col("Language_ID"))
         .withColumn("parameter_id", F.col("Parameter_ID")))
    lang = _language_side(languages)
    par = _parameter_side(parameters)
    if parameters_first:
        out = f.join(par, ["data_type", "dataset_name", "parameter_id"])
        out = out.join(lang, ["data_type", "dataset_name", "language_id"])
    else:
        out = f.join(lang, ["data_type", "dataset_name", "language_id"])
        out = out.join(par, ["data_type", "dataset_name", "parameter_id"])
    return out


def lexical_join(forms: DataFrame, languages: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per form with its language and concept, all data types."""
    rows = lexical_rows(forms, languages, parameters)
    return rows.select("data_type", "dataset_name", "form_id", "Value", "Form",
                       "language_id", "Name", "Glottocode", "Latitude", "Longitude",
                       "parameter_id", "parameter_name", "Concepticon_Gloss")


def _lexical_shape(rows: DataFrame) -> DataFrame:
    """Language columns plus form_value and parameter_name (the gloss)."""
    return rows.select("dataset_name", F.col("language_id").alias("ID"),
                       *[c for c in LANGUAGE_OUT if c not in ("dataset_name", "ID")],
                       F.col("Value").alias("form_value"),
                       F.col("Concepticon_Gloss").alias("parameter_name"))


def combine_datasets(forms: DataFrame, languages: DataFrame, parameters: DataFrame) -> DataFrame:
    """The virtual Combined dataset: lexical rows of every spoken dataset.

    One partitioned scan with a data-type filter replaces a union of one
    subquery per dataset; columns align by name.
    """
    spoken = F.col("data_type") == SPOKEN
    rows = lexical_rows(forms.where(spoken), languages.where(spoken),
                        parameters.where(spoken), parameters_first=False)
    return _lexical_shape(rows)


def lexical_matches(forms: DataFrame, languages: DataFrame, parameters: DataFrame,
                    glosses: list[str] | None = None, search: str | None = None,
                    form_filter: str | None = None, parameter_filter: str | None = None,
                    data_types: tuple[str, ...] = (SPOKEN,), dataset: str | None = None) -> DataFrame:
    """Lexical rows of mappable languages that pass gloss and text filters.

    ``glosses`` (exact match) narrows parameters before any join.  ``search``
    matches Name or dataset_name, ``form_filter`` the form's Value and
    ``parameter_filter`` the gloss; all are AND-ed.
    """
    same_type = F.col("data_type").isin(*data_types)
    f = forms.where(same_type)
    lang = filter_coordinates(languages.where(same_type))
    par = parameters.where(same_type)
    if dataset is not None:
        f = f.where(F.col("dataset_name") == dataset)
        lang = lang.where(F.col("dataset_name") == dataset)
        par = par.where(F.col("dataset_name") == dataset)
    if glosses is not None:
        par = filter_glosses(par, glosses)
    search_pred = matches_any([F.col("Name"), F.col("dataset_name")], search)
    if search_pred is not None:
        lang = lang.where(search_pred)
    pf = matches(F.col("Concepticon_Gloss"), parameter_filter)
    if pf is not None:
        par = par.where(pf)
    ff = matches(F.col("Value"), form_filter)
    if ff is not None:
        f = f.where(ff)
    return lexical_rows(f, lang, par, parameters_first=True)


def browse_rows(forms: DataFrame, languages: DataFrame, parameters: DataFrame,
                glosses: list[str] | None, search: str | None = None,
                form_filter: str | None = None, parameter_filter: str | None = None) -> DataFrame:
    """Rows of a Combined browse query, before paging."""
    rows = lexical_matches(forms, languages, parameters, glosses=glosses, search=search,
                           form_filter=form_filter, parameter_filter=parameter_filter)
    return _lexical_shape(rows)


def browse_dataset_rows(forms: DataFrame, languages: DataFrame, parameters: DataFrame, dataset: str,
                        glosses: list[str] | None = None, search: str | None = None,
                        form_filter: str | None = None, parameter_filter: str | None = None) -> DataFrame:
    """Words of one spoken or sign language dataset, before paging.

    Without glosses all concepts count, so a form or concept filter is
    required.  ``search`` matches the language's Name.
    """
    if not (glosses or form_filter or parameter_filter):
        raise ValueError("browsing a dataset needs glosses, a form filter or a concept filter")
    named = matches(F.col("Name"), search)
    rows = lexical_matches(forms, languages if named is None else languages.where(named), parameters,
                           glosses=glosses or None, form_filter=form_filter,
                           parameter_filter=parameter_filter, data_types=LANGUAGE_TYPES, dataset=dataset)
    return _lexical_shape(rows).drop("dataset_name")


def filter_forms(forms: DataFrame, languages: DataFrame, parameters: DataFrame,
                 form_filter: str | None, parameter_filter: str | None) -> DataFrame:
    """Lexical rows over all concepts whose Value and gloss match the filters."""
    return browse_rows(forms, languages, parameters, glosses=None,
                       form_filter=form_filter, parameter_filter=parameter_filter)


def spatial_concept_query(forms: DataFrame, languages: DataFrame, parameters: DataFrame,
                          glosses: list[str], dataset: str = COMBINED,
                          lat: float | None = None, lon: float | None = None,
                          radius_km: float | None = None) -> DataFrame:
    """Words for the requested concepts recorded near a place.

    Glosses are upper-cased and matched exactly.  ``dataset`` is one spoken
    dataset or ``Combined`` for all of them; dataset_name is filled only for
    Combined.  The radius box applies only when all three spatial arguments
    are given.
    """
    if not glosses:
        raise ValueError("spatial_concept_query needs at least one gloss")
    upper = sorted({g.upper() for g in glosses})
    langs = languages
    if lat is not None and lon is not None and radius_km is not None:
        langs = filter_radius(languages, lat, lon, radius_km)
    combined = dataset == COMBINED
    rows = lexical_matches(forms, langs, parameters, glosses=upper,
                           dataset=None if combined else dataset)
    ds = F.col("dataset_name") if combined else F.lit(None).cast("string")
    return rows.select(
        F.col("language_id").alias("ID"), "Name", "Glottocode",
        parse_coordinate(F.col("Latitude")).alias("Latitude"),
        parse_coordinate(F.col("Longitude")).alias("Longitude"),
        F.col("Value").alias("form_value"),
        F.col("Concepticon_Gloss").alias("parameter_name"),
        ds.alias("dataset_name"))


def map_points(forms: DataFrame, languages: DataFrame, parameters: DataFrame,
               glosses: list[str] | None) -> DataFrame:
    """Slim, unpaged points for requested glosses; NaN coordinates become null."""
    if not glosses:
        return (forms.sparkSession.createDataFrame(
            [], "ID string, Glottocode string, Latitude double, Longitude double, "
                "form_value string, parameter_name string, dataset_name string"))
    rows = lexical_matches(forms, languages, parameters, glosses=list(glosses))
    lat = parse_coordinate(F.col("Latitude"))
    lon = parse_coordinate(F.col("Longitude"))
    return rows.select(
        F.col("language_id").alias("ID"), "Glottocode",
        F.when(~F.isnan(lat), lat).alias("Latitude"),
        F.when(~F.isnan(lon), lon).alias("Longitude"),
        F.col("Value").alias("form_value"),
        F.col("Concepticon_Gloss").alias("parameter_name"), "dataset_name")


# Columns of a map layer; those that do not apply to a row are null.
LAYER_COLUMNS = ["data_type", "dataset_name", "ID", "Glottocode", "Latitude", "Longitude", "form_value",
                 "parameter_name", "Name", "Description", "Media_URL", "Date"]


def map_layers(forms: DataFrame, languages: DataFrame, parameters: DataFrame, sites: DataFrame,
               dataset: str | None = None, glosses: list[str] | None = None) -> DataFrame:
    """Every mappable row of all datasets, or of one: languages and sites.

    With glosses a language gives one row per word for those concepts, without
    them one row.  Glosses do not affect sites.  NaN coordinates become null.
    """
    if dataset is not None:
        languages, sites = (t.where(F.col("dataset_name") == dataset) for t in (languages, sites))
    if glosses:
        points = (lexical_matches(forms, languages, parameters, glosses=list(glosses),
                                  data_types=LANGUAGE_TYPES, dataset=dataset)
                  .select("data_type", "dataset_name", F.col("language_id").alias("ID"), "Glottocode", "Latitude",
                          "Longitude", F.col("Value").alias("form_value"),
                          F.col("Concepticon_Gloss").alias("parameter_name")))
    else:
        nothing = F.lit(None).cast("string")
        points = (search_languages(languages, None)
                  .select("data_type", "dataset_name", "ID", "Glottocode", "Latitude", "Longitude",
                          nothing.alias("form_value"), nothing.alias("parameter_name")))
    for name in ("Latitude", "Longitude"):
        points = points.withColumn(name, parse_coordinate(F.col(name)))
    layer = points.unionByName(search_sites(sites, None), allowMissingColumns=True)
    for name in ("Latitude", "Longitude"):
        layer = layer.withColumn(name, F.when(~F.isnan(name), F.col(name)))
    return layer.select(LAYER_COLUMNS)


def count_matches(rows: DataFrame) -> DataFrame:
    """Total rows of a browse query before paging, as one row."""
    return rows.agg(F.count(F.lit(1)).alias("total"))


# Pages ending past this position are cut from a distributed global ranking
# instead of a per-partition top-k merged in one task.
TOP_K_PAGE_LIMIT = 100_000


def page(rows: DataFrame, limit: int = 100, offset: int = 0) -> DataFrame:
    """Rows offset+1 .. offset+limit under a total order of every column.

    Ascending, nulls first; strings compare by code point.  Early pages are a
    per-partition top-(offset+limit) and one small merge; deep pages rank
    all rows with range partitioning and per-partition offsets, so no task
    holds more than its own partition.
    """
    limit = max(0, min(int(limit), 5000))
    offset = max(0, int(offset))
    cols = rows.columns
    if offset + limit > TOP_K_PAGE_LIMIT:
        from lexatlas.operators.ranking import with_global_rank

        ranked = with_global_rank(rows, cols, "_pos")
        return (ranked.where(F.col("_pos").between(offset + 1, offset + limit))
                .orderBy("_pos").drop("_pos"))
    ordered = rows.orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(limit)


def search_languages(languages: DataFrame, search: str | None) -> DataFrame:
    """Mappable languages of every language dataset whose Name matches."""
    out = filter_coordinates(languages.where(F.col("data_type").isin(*LANGUAGE_TYPES)))
    pred = matches(F.col("Name"), search)
    return out if pred is None else out.where(pred)


def search_sites(sites: DataFrame, search: str | None) -> DataFrame:
    """Mappable sites whose Name or Description matches."""
    from lexatlas.functions.coords import mappable_site

    out = sites.where(mappable_site(F.col("Latitude"), F.col("Longitude")))
    pred = matches_any([F.col("Name"), F.col("Description")], search)
    return out if pred is None else out.where(pred)


def browse_languages(languages: DataFrame, dataset: str, search: str | None = None) -> DataFrame:
    out = filter_coordinates(languages.where(F.col("dataset_name") == dataset))
    pred = all_of([matches(F.col("Name"), search)])
    return out if pred is None else out.where(pred)


def browse_sites(sites: DataFrame, dataset: str, search: str | None = None) -> DataFrame:
    return search_sites(sites.where(F.col("dataset_name") == dataset), search)


# Coordinate column name pairs tried in order, compared case-insensitively.
COORDINATE_NAMES = [("latitude", "longitude"), ("lat", "lon"), ("lat", "lng"), ("y", "x")]


def coordinate_columns(df: DataFrame) -> tuple[str, str]:
    by_lower = {c.lower(): c for c in df.columns}
    for lat, lon in COORDINATE_NAMES:
        if lat in by_lower and lon in by_lower:
            return by_lower[lat], by_lower[lon]
    raise ValueError(f"no coordinate columns among {df.columns}")


def filter_layer(layer: DataFrame, condition: str | Column,
                 min_lat: float | None = None, max_lat: float | None = None,
                 min_lon: float | None = None, max_lon: float | None = None) -> DataFrame:
    """Rows of a map layer where the caller's condition holds (null is false),
    inside the inclusive box when all four bounds are given."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    out = layer.where(F.coalesce(cond, F.lit(False)))
    if None not in (min_lat, max_lat, min_lon, max_lon):
        lat_c, lon_c = coordinate_columns(layer)
        lat, lon = F.col(f"`{lat_c}`").cast("double"), F.col(f"`{lon_c}`").cast("double")
        inside = (lat.between(min_lat, max_lat) & lon.between(min_lon, max_lon)
                  & ~F.isnan(lat) & ~F.isnan(lon))
        out = out.where(F.coalesce(inside, F.lit(False)))
    return out

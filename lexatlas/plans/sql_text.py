"""SQL fragments (DuckDB dialect) shared by the SQL restatements of the jobs.

The statements restate each job's rule directly over the stored tables, as an
independent check of the Spark plans.
"""

from __future__ import annotations


def coord(x: str) -> str:
    """Trimmed coordinate text as a double, null unless a decimal number or NaN."""
    t = f"trim({x})"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"OR regexp_full_match({t}, '(?i)[+-]?nan') THEN TRY_CAST({t} AS DOUBLE) END)")


def valid(x: str) -> str:
    return f"coalesce({coord(x)} <> 0, false)"


def valid_point(lat: str, lon: str) -> str:
    return f"({valid(lat)} AND {valid(lon)})"


def mappable_site(lat: str, lon: str) -> str:
    return f"(coalesce({lat} <> 0, false) AND coalesce({lon} <> 0, false))"


def quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def in_list(values: list[str]) -> str:
    return "(" + ", ".join(quote(v) for v in values) + ")"


def text_match(col: str, s: str | None) -> str:
    """Case-insensitive contained match with % and _ as wildcards."""
    if not s:
        return "TRUE"
    from lexatlas.functions.text import simple_lower_text

    pattern = "%" + simple_lower_text(s) + "%"
    return (f"coalesce(lower(replace(replace({col}, 'İ', 'i'), 'Σ', 'σ')) "
            f"LIKE {quote(pattern)}, false)")


def lexical_from(alias_f: str = "f", alias_l: str = "l", alias_p: str = "p") -> str:
    return (f"wl_forms {alias_f} "
            f"JOIN wl_parameters {alias_p} ON {alias_p}.data_type = {alias_f}.data_type "
            f"AND {alias_p}.dataset_name = {alias_f}.dataset_name AND {alias_p}.ID = {alias_f}.Parameter_ID "
            f"JOIN wl_languages {alias_l} ON {alias_l}.data_type = {alias_f}.data_type "
            f"AND {alias_l}.dataset_name = {alias_f}.dataset_name AND {alias_l}.ID = {alias_f}.Language_ID")


# Unicode white space (ASCII controls 9-13, space, U+0085 and the separator
# categories), for "null or only white space" tests.
VISIBLE_CHAR = r"[^\t\n\x0B\f\r \x{0085}\p{Z}]"


def visible(col: str) -> str:
    return f"coalesce(regexp_matches({col}, '{VISIBLE_CHAR}'), false)"

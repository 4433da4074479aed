"""Strict JSON parsing and typed field extraction using Spark's variant type."""

from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns
from tickerloom.session import apply_runtime_settings

# Spark stops parsing after the first JSON value. To detect trailing content, the input is parsed
# as the first element of an array that must end with this sentinel.
_END_MARKER = "tickerloom: end of text"

_PLAIN_DECIMAL = r"^-?[0-9]{1,308}([.][0-9]+)?\z"


def with_parsed_json(df: DataFrame, json_col: str) -> DataFrame:
    """Parse a JSON string column once per row, adding ``doc`` (a variant) and ``shape``.

    ``shape`` is 'array', 'object' or 'scalar' for valid JSON, otherwise 'missing' or 'malformed'.
    """
    apply_runtime_settings(df.sparkSession)
    # Wrap the parse in a generator (explode) so the optimizer does not inline it into every filter that uses it.
    parse_expr = f"""try_parse_json(concat('[', {json_col}, ',"{_END_MARKER}"]'))"""
    parsed_df = df.selectExpr("*", f"explode(array({parse_expr})) AS parsed")
    no_extra_elements = "try_variant_get(parsed, '$[2]') IS NULL"
    is_valid = f"(try_variant_get(parsed, '$[1]', 'string') <=> '{_END_MARKER}' AND {no_extra_elements})"
    return derive_columns(
        parsed_df,
        doc=f"CASE WHEN {is_valid} THEN try_variant_get(parsed, '$[0]') END",
        shape=rf"""
            CASE WHEN {json_col} IS NULL OR NOT {json_col} RLIKE r'(?U)\S' THEN 'missing'
                 WHEN NOT {is_valid} THEN 'malformed'
                 WHEN {json_col} RLIKE r'^\s*\[' THEN 'array'
                 WHEN {json_col} RLIKE r'^\s*\{{' THEN 'object'
                 ELSE 'scalar' END""",
    ).drop("parsed")


def json_elements(doc: str) -> str:
    """Extract a JSON array as ``array<variant>``; null if the document is not an array."""
    return f"try_variant_get({doc}, '$', 'array<variant>')"


def json_text(doc: str, *paths: str) -> str:
    """Extract the first value among ``paths`` that is not missing, null or empty, cast to string."""
    candidates = ", ".join(
        f"nullif(try_variant_get({doc}, '$.{path}', 'string'), '')" for path in paths
    )
    return f"coalesce({candidates})"


def json_string(doc: str, path: str) -> str:
    """Extract the string at ``path``; null if it is empty, missing or not a JSON string."""
    return (
        f"CASE WHEN {_json_type(doc, path)} = 'STRING' THEN {json_text(doc, path)} END"
    )


def json_number(doc: str, path: str) -> str:
    """Extract the JSON number or plain decimal string at ``path`` as a double; null for anything else.

    Only values in scientific notation need a type check, to distinguish JSON numbers from numeric strings.
    """
    as_string, as_double = (
        f"try_variant_get({doc}, '$.{path}', '{dtype}')"
        for dtype in ("string", "double")
    )
    return f"""
        CASE WHEN {as_string} RLIKE r'{_PLAIN_DECIMAL}' OR (contains({as_string}, 'E') AND {_json_type(doc, path)} = 'DOUBLE')
             THEN {as_double} END"""


def json_date(doc: str, *paths: str) -> str:
    """Parse the first non-empty value among ``paths`` as a yyyy-MM-dd date; null if it is invalid."""
    return rf"try_cast(regexp_extract({json_text(doc, *paths)}, r'^(?!0000)\d{{4}}-\d\d-\d\d\z', 0) AS date)"


def _json_type(doc: str, path: str) -> str:
    return f"schema_of_variant(try_variant_get({doc}, '$.{path}'))"

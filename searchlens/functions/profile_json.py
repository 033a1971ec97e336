"""Reading profile documents (JSON text keyed by candidate id)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchlens.functions.json_objects import parse_object

TITLE_PATH = "$.basic.current_position.position_title"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _basic(oridata: Column | str) -> Column:
    """The ``basic`` value as a VARIANT; a JSON null is one too, a missing key is NULL."""
    return parse_object(_c(oridata), "basic variant")["basic"]


def basic_section(oridata: Column | str = "oridata") -> Column:
    """The ``basic`` value as compact JSON text, keys in document order.

    NULL when the text is NULL, not a valid JSON object, or has no ``basic`` key.
    """
    basic = _basic(oridata)
    # a VARIANT sorts its keys, so objects and arrays are taken from the text
    nested = F.schema_of_variant(basic).rlike("^(OBJECT|ARRAY)")
    return F.when(nested, F.get_json_object(_c(oridata), "$.basic")).otherwise(F.to_json(basic))


def position_title_text(oridata: Column | str = "oridata") -> Column:
    """The current position title as text (any JSON scalar), NULL if absent."""
    return F.when(_basic(oridata).isNotNull(), F.get_json_object(_c(oridata), TITLE_PATH))


def position_title_string(oridata: Column | str = "oridata") -> Column:
    """The current position title only when it is a JSON string."""
    title = F.try_variant_get(_basic(oridata), "$.current_position.position_title", "variant")
    return F.when(F.schema_of_variant(title) == F.lit("STRING"),
                  F.try_variant_get(title, "$", "string"))


def normalized_title(oridata: Column | str = "oridata") -> Column:
    """Title trimmed of outer white space and lower-cased; NULL when empty."""
    trimmed = F.regexp_replace(position_title_string(oridata), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return F.nullif(F.lower(trimmed), F.lit(""))


def problem(oridata: Column | str = "oridata") -> Column:
    """First problem of a profile document, or NULL when it is usable.

    'null' for a NULL document, 'invalid_json' when the text is not a JSON
    object, 'no_basic' when it has no top-level ``basic`` object.
    """
    doc = _c(oridata)
    fields = parse_object(doc, "basic variant")
    return (
        F.when(doc.isNull(), F.lit("null"))
        .when(fields.isNull(), F.lit("invalid_json"))
        .when(~F.coalesce(F.schema_of_variant(fields["basic"]).startswith("OBJECT"), F.lit(False)), F.lit("no_basic"))
    )


# The same rules as DuckDB expressions (used by the tests).  {d} is the document column.
VALID_OBJECT_SQL = ("CASE WHEN json_valid({d}) THEN CASE WHEN json_type({d}) = 'OBJECT' "
                    "THEN {d} END END")
BASIC_SECTION_SQL = "json_extract(" + VALID_OBJECT_SQL + ", '$.basic')::VARCHAR"
TITLE_TEXT_SQL = "json_extract_string(" + VALID_OBJECT_SQL + ", '" + TITLE_PATH + "')"
NORMALIZED_TITLE_SQL = (
    "CASE WHEN json_type(" + VALID_OBJECT_SQL + ", '" + TITLE_PATH + "') = 'VARCHAR' "
    "THEN nullif(lower(trim(" + TITLE_TEXT_SQL + ")), '') END")
PROBLEM_SQL = ("CASE WHEN {d} IS NULL THEN 'null' WHEN " + VALID_OBJECT_SQL + " IS NULL THEN 'invalid_json' "
               "WHEN json_type(" + VALID_OBJECT_SQL + ", '$.basic') IS DISTINCT FROM 'OBJECT' "
               "THEN 'no_basic' END")

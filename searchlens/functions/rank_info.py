"""Reading the per-candidate rank-info JSON.

The text is parsed once per record with ``from_json`` into a struct of the
three fields the jobs use, instead of re-parsing the string once per field.
Where a rule depends on the JSON type (a JSON integer versus a quoted number,
a JSON string versus a number) the field is kept as a VARIANT and tested with
``schema_of_variant``; where it does not, the field is read as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchlens.functions.json_objects import parse_object

_INTEGER = ("BIGINT", "INT", "SMALLINT", "TINYINT")


# The three rank-info fields the jobs read, each kept as a VARIANT so that
# its JSON type can still be tested.  Other fields are skipped by the parser.
FIELDS_DDL = "searchSample variant, rankVersion variant, recallSource variant"


def parse(rank_info: Column | str = "candidate_rank_info") -> Column:
    """Rank-info text parsed once into a struct of VARIANT fields.

    Text that is not JSON, or JSON that is not an object, gives NULL.
    """
    c = F.col(rank_info) if isinstance(rank_info, str) else rank_info
    return parse_object(c, FIELDS_DDL)


# The fields the activity table reads, with the rank and model version as
# JSON text: a number or a quoted number both arrive as their digits, and
# anything else (true, an object) fails the numeric cast.  Only the retrieval
# sources keep their JSON types.
TEXT_FIELDS_DDL = "searchSample string, rankVersion string, recallSource variant"


def parse_text(rank_info: Column | str = "candidate_rank_info") -> Column:
    """Rank-info text parsed once for the activity fields (see TEXT_FIELDS_DDL)."""
    c = F.col(rank_info) if isinstance(rank_info, str) else rank_info
    return parse_object(c, TEXT_FIELDS_DDL)


def _type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_integer(v: Column) -> Column:
    """True when the variant holds a JSON whole number that fits a long."""
    return F.coalesce(_type(v).isin(*_INTEGER), F.lit(False))


def is_number(v: Column) -> Column:
    t = _type(v)
    return F.coalesce(t.isin(*_INTEGER, "DOUBLE", "FLOAT") | t.startswith("DECIMAL"), F.lit(False))


def rank_lenient(fields: Column) -> Column:
    """searchSample as an int: JSON or quoted number, fractions cut toward zero.

    ``fields`` comes from :func:`parse_text`.
    """
    text = fields["searchSample"]
    # a cast alone also takes Java's suffixed numbers such as "7d"
    return F.when(text.rlike(r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"),
                  text.try_cast("double").try_cast("int"))


def rank_strict(fields: Column) -> Column:
    """searchSample only when it is a JSON integer (in int range), else NULL."""
    field = fields["searchSample"]
    return F.when(is_integer(field), F.try_variant_get(field, "$", "int"))


def model_version_text(fields: Column) -> Column:
    """rankVersion as text, whatever its JSON scalar type; NULL if absent or null.

    ``fields`` comes from :func:`parse_text`.
    """
    return fields["rankVersion"]


def model_version_string(fields: Column) -> Column:
    """rankVersion only when it is a JSON string."""
    field = fields["rankVersion"]
    return F.when(_type(field) == F.lit("STRING"), F.try_variant_get(field, "$", "string"))


def recall_source(fields: Column) -> Column:
    """Retrieval-source code from the recallSource array.

    [0] gives 0; [1] or [2] gives 1; any two-element array gives 2; anything
    else (other or quoted single elements, [], longer arrays, non-arrays)
    gives NULL.  The log text is parsed as JSON, never evaluated.
    """
    arr = F.try_variant_get(fields["recallSource"], "$", "array<variant>")
    first = F.get(arr, 0)
    first_num = F.when(is_number(first), F.try_variant_get(first, "$", "double"))
    n = F.size(arr)
    return (F.when(n == 2, F.lit(2))
            .when((n == 1) & (first_num == 0), F.lit(0))
            .when((n == 1) & first_num.isin(1.0, 2.0), F.lit(1))).cast("int")


def quarantine_reason(rank_info: Column | str, fields: Column) -> Column:
    """Why a rank-info record cannot be used, or NULL when it is fine.

    ``fields`` is the parsed struct from :func:`parse`, NULL exactly when the
    text is not a valid JSON object.
    """
    c = F.col(rank_info) if isinstance(rank_info, str) else rank_info
    return (
        F.when(c.isNull(), F.lit("missing"))
        .when(fields.isNull(), F.lit("invalid_json"))
        .when(~is_integer(fields["searchSample"]), F.lit("bad_rank"))
    )


# The rules above as DuckDB expressions, used by the tests as an
# independent statement of the same semantics.  ``{j}`` is rank-info text
# already known to be a JSON object (see RANK_OBJECT_SQL).
RANK_OBJECT_SQL = ("CASE WHEN json_valid({r}) THEN CASE WHEN json_type({r}) = 'OBJECT' "
                   "THEN {r} END END")
RANK_LENIENT_SQL = (
    "CASE WHEN json_type({j}, '$.searchSample') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
    "THEN TRY_CAST(trunc(json_extract({j}, '$.searchSample')::DOUBLE) AS INTEGER) "
    "WHEN json_type({j}, '$.searchSample') = 'VARCHAR' "
    "THEN TRY_CAST(trunc(TRY_CAST(json_extract_string({j}, '$.searchSample') AS DOUBLE)) AS INTEGER) END")
RANK_STRICT_SQL = (
    "CASE WHEN json_type({j}, '$.searchSample') IN ('UBIGINT', 'BIGINT') "
    "THEN TRY_CAST(json_extract({j}, '$.searchSample') AS INTEGER) END")
MODEL_TEXT_SQL = "json_extract_string({j}, '$.rankVersion')"
MODEL_STRING_SQL = ("CASE WHEN json_type({j}, '$.rankVersion') = 'VARCHAR' "
                    "THEN json_extract_string({j}, '$.rankVersion') END")
RECALL_SOURCE_SQL = (
    "CASE WHEN json_type({j}, '$.recallSource') = 'ARRAY' THEN "
    "CASE WHEN json_array_length({j}, '$.recallSource') = 2 THEN 2 "
    "WHEN json_array_length({j}, '$.recallSource') = 1 "
    "AND json_type({j}, '$.recallSource[0]') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN "
    "CASE WHEN json_extract({j}, '$.recallSource[0]')::DOUBLE = 0 THEN 0 "
    "WHEN json_extract({j}, '$.recallSource[0]')::DOUBLE IN (1, 2) THEN 1 END END END")

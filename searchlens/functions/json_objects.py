"""Reading JSON text that must be exactly one object."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field that marks the object put behind the text; no document uses its name.
END = "_end_of_the_text_"


def parse_object(text: Column, fields: str) -> Column:
    """The fields of a JSON object; NULL for other JSON, NaN, single quotes, or anything after the object.

    Spark's parser stops after the first value, so the text is read as the
    first of two elements of an array, of which the second has a mark.  What
    follows the object adds an element or closes the array before the mark.
    """
    closed = F.when(F.rtrim(text, F.lit(" \t\r\n")).endswith("}"), F.concat(F.lit("["), text, F.lit(f',{{"{END}":1}}]')))
    found = F.from_json(closed, f"array<struct<{fields}, {END}:int>>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when((F.size(found) == 2) & (F.get(found, F.lit(1))[END] == 1), F.get(found, F.lit(0)))

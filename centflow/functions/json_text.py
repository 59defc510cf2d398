"""Strict JSON parsing using Spark's variant type.

``from_json`` accepts single quotes, coerces the string "1.5" to a number and discards a whole map
if one entry is invalid. A variant preserves each value's type, so entries can be validated
individually.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = ("BIGINT", "DOUBLE", "DECIMAL")


def parse_document(text: Column, schema: str) -> Column:
    """Parse one JSON document as ``schema``; return null if it is truncated or has trailing data.

    The parser ignores anything after the first value. To detect trailing data, the input is wrapped
    in an array with its own digest as a sentinel, which is the second element only if the input was
    a single value. The sentinel cannot be forged because the input cannot contain its own digest.
    """
    sentinel = F.sha2(text, 256)

    def extract_document(pair: Column) -> Column:
        has_sentinel = F.try_variant_get(pair, "$[1]", "string") == sentinel
        return F.when(has_sentinel, F.try_variant_get(pair, "$[0]", schema))

    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    return F.transform(F.array(wrapped), extract_document)[0]


def as_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number; otherwise return null."""
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(type_name.isin(*_NUMBER_TYPES), value.cast("double"))


def as_text(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string; otherwise return null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))

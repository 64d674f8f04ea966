"""Kind checks on JSON messages, evaluated on Spark's VARIANT type.

A message is parsed once with ``from_json`` into a struct whose declared
fields are all VARIANT, so each field keeps its JSON kind (integer, decimal,
text, ...).  Kinds are then checked with ``schema_of_variant`` and values read
with ``try_variant_get`` after the kind is known, all without per-row Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = "integer"
NUMBER = "number"
TEXT = "text"
NUMBER_OR_TEXT = "number_or_text"

CORRUPT = "_corrupt_record"


def parse_fields(value: Column, names: Sequence[str]) -> Column:
    """Parse a JSON object into a struct of VARIANT fields plus a corrupt-text marker.

    Text that is not a JSON object sets ``_corrupt_record``; null or '' gives a
    null struct.  Fields not in ``names`` are ignored.
    """
    schema = "struct<" + ", ".join(f"`{n}`: variant" for n in names) + f", {CORRUPT}: string>"
    return F.from_json(value, schema, {
        "columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE",
        "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def is_whole(value: Column) -> Column:
    """True when nothing but blanks follows the JSON object at the start of the text.

    The parser stops after the first object.  A text whose only closing brace ends it
    has no room for more; any other must still be valid as one field of a larger object.
    """
    around = F.json_object_keys(F.concat(F.lit('{"text":'), value, F.lit(',"end":0}')))
    simple = value.rlike(r"^[^}]*\}\s*\z")
    return simple | F.coalesce(around == F.array(F.lit("text"), F.lit("end")), F.lit(False))


def is_object(parsed: Column) -> Column:
    """True when the text parsed as a JSON object."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def field_type(parsed: Column, name: str) -> Column:
    """Variant type name of a field (``BIGINT``, ``STRING``, ``VOID`` for null, ...); null when missing."""
    return F.schema_of_variant(parsed[name])


def get(parsed: Column, name: str, spark_type: str) -> Column:
    """A field of a known kind cast to a Spark type; null when absent.

    A reader's filter can be applied before the one on the kind, so other kinds give null, not an error.
    """
    return F.try_variant_get(parsed[name], "$", spark_type)


def as_text(parsed: Column, name: str, value: Column) -> Column:
    """A field as text: a string as is, a number by the digits that the message ``value`` writes."""
    plain = F.coalesce(field_type(parsed, name), F.lit("VOID")).isin("BIGINT", "STRING", "VOID")
    return F.when(plain, get(parsed, name, "string")).otherwise(F.from_json(value, f"`{name}` string")[name])

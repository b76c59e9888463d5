"""Strict JSON parsing that accepts exactly one standards-compliant object, without type coercion."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column, /, **fields: str) -> Column:
    """Parse the given top-level fields into a struct, or return null if the text is not exactly one JSON object.

    Field types are ``variant`` or structs of variants. Declare only the required leaf fields as variants, because
    a variant that contains a duplicate key at any depth is null.

    ``from_json`` ignores anything after the first value. To detect trailing content, the text is parsed as the first
    element of a two-element array. The second element holds the text's checksum, which trailing content cannot forge.
    """
    checksum = F.xxhash64(text)
    fields_ddl = ", ".join(
        [
            "_seal long",
            *(f"`{field}` {data_type}" for field, data_type in fields.items()),
        ]
    )
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), checksum.cast("string"), F.lit("}]")
    )

    def unwrap_if_valid(values: Column) -> Column:
        return F.when(
            (F.size(values) == 2) & (F.get(values, 1)["_seal"] == checksum),
            F.get(values, 0),
        )

    parsed = F.from_json(
        wrapped_json, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS
    )
    return F.transform(F.array(parsed), unwrap_if_valid)[0]


def has_field(text: Column, *names: str) -> Column:
    """Check whether a JSON object has any of the given top-level keys, with any value. Names must be plain words."""
    prefilter = text.rlike("|".join([*names, r"\\u00[67]"]))
    return prefilter & F.coalesce(
        F.arrays_overlap(F.json_object_keys(text), F.lit(list(names))), F.lit(False)
    )


def as_integer(value: Column) -> Column:
    """Return a variant's value if it is a 64-bit integer, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def as_string(value: Column) -> Column:
    """Return a variant's value if it is a string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))

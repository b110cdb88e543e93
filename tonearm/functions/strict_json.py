"""Strict JSON parsing that rejects malformed input accepted by ``from_json``.

By default, Spark ignores trailing content after the first value, returns partial results for
corrupt records and coerces numbers in string fields. Here the input is parsed as the first element
of an array whose second element is a sentinel containing the input's hash. The sentinel is read
back at that position only if the input was exactly one valid JSON value.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tonearm.functions.binding import let

_SENTINEL_FIELD = "_seal"
_CORRUPT_RECORD_FIELD = "_error"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD,
}

# Matches a number, boolean, array or object that Spark has coerced to a string.
_NON_STRING_PATTERN = (
    r'^(?:[\[{"]|(?:true|false|-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?)\z)'
)
_STRING_LITERAL_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_BRACE_PREFIXED_STRING_PATTERN = r'"(?:\{|\\u007[bB])'


def _parse_with_sentinel(
    text: Column, sentinel: Column, element_type: DataType
) -> Column:
    wrapper_schema = (
        StructType()
        .add("items", ArrayType(element_type))
        .add(_CORRUPT_RECORD_FIELD, StringType())
    )
    wrapped_json = F.concat(
        F.lit('{"items":['), text, F.lit(","), sentinel, F.lit("]}")
    )
    return F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)


def _validate_and_unwrap(
    parsed: Column, digest: Column, get_digest: Callable[[Column], Column]
) -> Column:
    def unwrap(result: Column) -> Column:
        items = result["items"]
        has_valid_sentinel = (F.size(items) == 2) & (
            get_digest(F.get(items, 1)) == digest
        )
        return F.when(
            result[_CORRUPT_RECORD_FIELD].isNull() & has_valid_sentinel, F.get(items, 0)
        )

    return let(parsed, unwrap)


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse the schema's fields without casting them; null unless the text is one valid JSON object.

    Use `get_typed_field` to read fields from the result.
    """
    digest = F.xxhash64(text).cast("string")
    sentinel = F.concat(F.lit(f'{{"{_SENTINEL_FIELD}":"'), digest, F.lit('"}'))
    non_string_fields = [
        field.name for field in schema if not isinstance(field.dataType, StringType)
    ]

    def parse(variant_fields: list[str]) -> Column:
        raw_schema = StructType()
        for name in (_SENTINEL_FIELD, *schema.names):
            raw_schema.add(
                name, VariantType() if name in variant_fields else StringType()
            )
        return _validate_and_unwrap(
            _parse_with_sentinel(text, sentinel, raw_schema),
            digest,
            lambda item: item[_SENTINEL_FIELD],
        )

    # Variant parsing rejects some valid JSON, such as duplicate keys. Fall back to parsing each
    # field separately so that only the affected field becomes null.
    fallback = parse([])
    for name in non_string_fields:
        fallback = fallback.withField(name, _extract_variant(text, name))
    return F.coalesce(parse(non_string_fields), fallback)


def _extract_variant(text: Column, field_name: str) -> Column:
    return F.from_json(text, StructType().add(field_name, VariantType()))[field_name]


def get_typed_field(parsed: Column, text: Column, field: StructField) -> Column:
    """Return a parsed object's string, bigint or boolean field, or null on a JSON type mismatch."""
    value = parsed[field.name]
    expected_type = field.dataType.simpleString().upper()
    if not isinstance(field.dataType, StringType):
        return F.when(
            F.schema_of_variant(value) == expected_type, value.try_cast(field.dataType)
        )
    # Variants are slow to build, so a string is reparsed as one only when its type is ambiguous.
    variant = _extract_variant(text, field.name)
    is_ambiguous = value.rlike(_NON_STRING_PATTERN)
    return F.when(
        is_ambiguous, F.when(F.schema_of_variant(variant) == expected_type, value)
    ).otherwise(value)


def array_elements(text: Column) -> Column:
    """Return each element as normalised JSON, or null unless the text is one valid JSON array."""
    digest = F.xxhash64(text).cast("string")
    sentinel = F.concat(F.lit('["'), digest, F.lit('"]'))
    parsed = _parse_with_sentinel(text, sentinel, ArrayType(StringType()))
    elements = _validate_and_unwrap(parsed, digest, lambda item: F.get(item, 0))
    return let(elements, lambda items: _restore_json_elements(items, text))


def _restore_json_elements(elements: Column, text: Column) -> Column:
    """Re-encode string and null elements as JSON after they were parsed as ``array<string>``.

    Reparsing the array with every string literal masked as ``""`` identifies the string elements.
    That second parse is skipped in the common case where the array clearly contains only objects.
    """

    def restore(element: Column, masked_element: Column) -> Column:
        quoted = F.regexp_extract(F.to_json(F.array(element)), r"(?s)^\[(.*)\]\z", 1)
        return (
            F.when(element.isNull(), "null")
            .when(masked_element == "", quoted)
            .otherwise(element)
        )

    has_non_objects = F.exists(
        elements, lambda element: element.isNull() | ~element.startswith("{")
    )
    masked_elements = F.from_json(
        F.regexp_replace(text, _STRING_LITERAL_PATTERN, '""'), "array<string>"
    )
    needs_reparse = has_non_objects | text.rlike(_BRACE_PREFIXED_STRING_PATTERN)
    return F.when(
        needs_reparse, F.zip_with(elements, masked_elements, restore)
    ).otherwise(elements)

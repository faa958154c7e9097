"""Lenient parsing of well-formed JSON with inconsistent value types."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from echolake.functions.expressions import let
from echolake.schemas import BIGINT, DOUBLE, STRING, VARIANT, columns

_CORRUPT_RECORD_COLUMN = "_misfit"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_NUMERIC_PATTERN = (
    r"^\s*+[+-]?((\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?|NaN|Infinity)\s*$"
)
# 2**63 as a double. Spark would cast it to the maximum bigint even though it overflows by one.
_BIGINT_OVERFLOW_BOUND = "9.223372036854776E18"


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse the ``schema`` fields from a JSON object; return null if the text is not an object.

    A field with a type mismatch is converted by :func:`coerce` without affecting other fields.
    Nearly all objects match the schema and are parsed in a single typed pass. Only the rest are
    parsed again field by field, which is several times slower.
    """

    def parse_json(read_schema: StructType) -> Column:
        return F.from_json(
            text,
            columns(read_schema, **{_CORRUPT_RECORD_COLUMN: STRING}),
            _STRICT_JSON_OPTIONS,
        )

    def coerce_fields(record: Column) -> Column:
        values = [
            coerce(record[field.name], field.dataType).alias(field.name)
            for field in schema
        ]
        return F.when(
            record[_CORRUPT_RECORD_COLUMN].isNull(),
            F.struct(
                *values, record[_CORRUPT_RECORD_COLUMN].alias(_CORRUPT_RECORD_COLUMN)
            ),
        )

    def reparse_if_corrupt(parsed: Column) -> Column:
        # Strings accept any value, whereas a variant would round long numbers and reorder fields.
        lenient_types = {
            field.name: STRING if field.dataType == STRING else VARIANT
            for field in schema
        }
        matches_schema = parsed[_CORRUPT_RECORD_COLUMN].isNull()
        return F.when(matches_schema, parsed).otherwise(
            let(parse_json(columns(**lenient_types)), coerce_fields)
        )

    return let(parse_json(schema), reparse_if_corrupt)


def coerce(value: Column, target_type: DataType) -> Column:
    """Coerce a variant to ``target_type``, returning null for incompatible values.

    Integer types accept in-range numbers, truncated toward zero, and integer strings. Doubles
    accept numbers and numeric strings. Strings accept any value, serializing non-strings as
    compact JSON. Within arrays and objects, numeric types require a JSON number, and a type
    mismatch nulls only the affected element or field.
    """
    if not isinstance(target_type, NumericType):
        return _cast_variant(value, target_type)
    text = value.try_cast(STRING)
    # Spark's built-in casts would also accept booleans, "1d" and "0x1p3" as numbers.
    is_number = text.rlike(_NUMERIC_PATTERN)
    if target_type == DOUBLE:
        return F.when(is_number, text.try_cast(target_type))
    return F.when(
        is_number & (text != _BIGINT_OVERFLOW_BOUND), value.try_cast(target_type)
    )


def as_number(value: Column) -> Column:
    """Return a variant as a double if it is a JSON number, otherwise null."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast(DOUBLE)
    )


def as_integer(value: Column, target_type: DataType) -> Column:
    """Return a variant as ``target_type`` if it is an in-range JSON integer, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast(target_type))


def as_string(value: Column) -> Column:
    """Return a variant as a string if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast(STRING))


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant.

    The name is one of ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``.
    """
    type_names = {
        "STR": "string",
        "BOO": "boolean",
        "VOI": "null",
        "ARR": "array",
        "OBJ": "object",
    }
    type_by_prefix = F.create_map(
        *[F.lit(item) for entry in type_names.items() for item in entry]
    )
    prefix = F.substring(F.schema_of_variant(value), 1, 3)
    type_name = F.coalesce(F.try_element_at(type_by_prefix, prefix), F.lit("number"))
    return F.when(value.isNotNull(), type_name)


def parse_single_value(
    text: Column, extract: Callable[[Column, str], Column]
) -> Column:
    """Return ``extract(variant, path)`` if the text is exactly one JSON value, otherwise null.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with its own hash as a sentinel, which must parse as the second element.
    """
    sentinel = F.xxhash64(text).cast(STRING)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    return let(
        wrapped,
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "string") == sentinel, extract(pair, "$[0]")
        ),
    )


def _to_variant_schema(schema: StructType) -> StructType:
    return columns(**dict.fromkeys(schema.names, VARIANT))


def _cast_variant(value: Column, target_type: DataType) -> Column:
    def cast_struct(record: Column) -> Column:
        fields = [
            _cast_variant(record[field.name], field.dataType).alias(field.name)
            for field in target_type
        ]
        return F.when(record.isNotNull(), F.struct(*fields))

    if isinstance(target_type, StructType):
        return let(value.try_cast(_to_variant_schema(target_type)), cast_struct)
    if isinstance(target_type, ArrayType):
        elements = value.try_cast(ArrayType(VARIANT))
        return F.transform(
            elements, lambda element: _cast_variant(element, target_type.elementType)
        )
    if target_type == BIGINT:
        return as_integer(value, BIGINT)
    return as_number(value) if target_type == DOUBLE else value.try_cast(target_type)

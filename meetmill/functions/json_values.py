"""Type-safe parsing of unvalidated JSON.

``from_json`` coerces objects and booleans to strings and cannot distinguish a missing key from null. This module first
parses JSON into the structure of a declared schema with variant leaves: a missing key is SQL null and a JSON null is a
variant null. Each leaf is then checked against its JSON type and cast, with type mismatches yielding null.

Expressions are generated from the schema as SQL strings, so they take one Spark call regardless of the number of fields.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from meetmill.functions.lists import bind
from meetmill.schemas import VARIANT, DOUBLE, BOOLEAN, INT, LONG, TEXT

# Accept only standard JSON, with strings of any length.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. By default Spark treats such objects as malformed."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_strict(text: Column, schema: DataType) -> Column:
    """Parse JSON into ``schema`` with variant leaves. Return null unless the text is exactly one value of that type."""

    # Spark's parser stops after the first value. An appended sentinel is only reached if there is no trailing content.
    # The sentinel is the input's own hash, so the input cannot spoof it.
    def parse(json_text: Column) -> Column:
        sentinel = xxhash64(json_text).cast("string")
        pair = from_json(
            concat(lit("["), json_text, lit(","), sentinel, lit("]")),
            "array<variant>",
            _STRICT_JSON_OPTIONS,
        )
        return bind(
            pair,
            lambda values: when(
                get(values, 1).try_cast("string") == sentinel, values[0]
            ),
        )

    return try_variant_get(bind(text, parse), "$", to_variant_schema(schema))


def to_variant_schema(schema: DataType) -> str:
    """Return the DDL string for ``schema`` with every leaf type replaced by variant."""
    if isinstance(schema, StructType):
        return (
            "struct<"
            + ", ".join(
                f"`{field.name}`: {to_variant_schema(field.dataType)}"
                for field in schema
            )
            + ">"
        )
    if isinstance(schema, ArrayType):
        return f"array<{to_variant_schema(schema.elementType)}>"
    return "variant"


def is_string_sql(value: str) -> str:
    return f"schema_of_variant({value}) = 'STRING'"


def is_boolean_sql(value: str) -> str:
    return f"schema_of_variant({value}) = 'BOOLEAN'"


def is_integer_sql(value: str) -> str:
    # Integers wider than 64 bits are stored as decimals of at least 19 digits.
    return f"schema_of_variant({value}) RLIKE '^(BIGINT|DECIMAL[(](19|[23][0-9]),0)'"


def is_number_sql(value: str) -> str:
    return f"schema_of_variant({value}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"


def is_text_sql(value: str) -> str:
    return f"({is_string_sql(value)} OR {is_integer_sql(value)})"


_LEAF_TYPE_CHECKS = {
    TEXT: is_text_sql,
    INT: is_integer_sql,
    LONG: is_integer_sql,
    DOUBLE: is_number_sql,
    BOOLEAN: is_boolean_sql,
}


def cast_to_schema_sql(value: str, schema: DataType, depth: int = 0) -> str:
    """Build SQL that casts the variant leaves of ``value`` to ``schema``. Integers in string fields become strings."""
    if schema == VARIANT:
        return value
    if isinstance(schema, StructType):
        fields = (
            f"'{f.name}', {cast_to_schema_sql(f'{value}.`{f.name}`', f.dataType, depth)}"
            for f in schema
        )
        return f"if({value} IS NULL, NULL, named_struct({', '.join(fields)}))"
    if isinstance(schema, ArrayType):
        element = f"element_{depth}"
        return f"transform({value}, {element} -> {cast_to_schema_sql(element, schema.elementType, depth + 1)})"
    return f"if({_LEAF_TYPE_CHECKS[schema](value)}, try_variant_get({value}, '$', '{schema.simpleString()}'), NULL)"


def parse_variant_sql(variant: str, schema: DataType) -> str:
    """Build SQL that converts a single ``variant`` to ``schema``, unpacking its structure only once."""
    if not isinstance(schema, (StructType, ArrayType)):
        return cast_to_schema_sql(variant, schema)
    return f"transform(array(try_cast({variant} AS {to_variant_schema(schema)})), outlined -> {cast_to_schema_sql('outlined', schema)})[0]"

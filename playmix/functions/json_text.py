"""Column expressions for JSON strings: strict validation, typed parsing and flattening."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    floor,
    forall,
    format_string,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, IntegralType, StructType, VariantType

# Spark's parser allows both of these by default, but neither is valid JSON.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
STRING_MARKER = "~"


def record_count(body: Column) -> Column:
    """Count the records in a well-formed JSON array of objects. Return null for any other input."""
    # from_json accepts a single object as an array and ignores trailing content. Parsing the body as the first of
    # two elements rules out both: the sentinel that follows is reached only if the body terminates correctly.
    sentinel = xxhash64(body).cast("string")
    wrapped = concat(lit("["), body, lit(',[{"end of page":"'), sentinel, lit('"}]]'))
    parsed = from_json(
        wrapped, "ARRAY<ARRAY<STRUCT<`end of page`: STRING>>>", STRICT_JSON_OPTIONS
    )

    def count_if_valid(pair: Column) -> Column:
        records = get(pair, 0)
        has_sentinel = (size(pair) == 2) & (
            get(get(pair, 1), 0)["end of page"] == sentinel
        )
        return when(
            has_sentinel & forall(records, lambda record: record.isNotNull()),
            size(records),
        )

    return _evaluate_once(parsed, count_if_valid)


def mark_strings(document: Column) -> Column:
    """Prefix every string and key in well-formed JSON with ``STRING_MARKER``.

    A value extracted as text starts with the marker only if it was a JSON string, which distinguishes "1" from 1.
    """
    return regexp_replace(document, STRING_TOKEN, f'"{STRING_MARKER}$1"')


def parse_records(body: Column, schema: StructType) -> Column:
    """Parse a well-formed page into an array of records for use with ``flatten_record``."""
    return from_json(body, f"ARRAY<{_wire_type(schema)}>", STRICT_JSON_OPTIONS)


def flatten_record(
    record: Column, schema: StructType, prefix: str = ""
) -> Iterator[Column]:
    """Yield one column per leaf field of a parsed record, named ``parent.child``.

    A leaf is null if it or any parent object is missing, or if its value does not fit the declared type. A leaf
    declared as VARIANT accepts a number or a string and is returned as a string.
    """
    for field in schema:
        value = record[field.name]
        name = prefix + field.name
        if isinstance(field.dataType, StructType):
            yield from flatten_record(value, field.dataType, f"{name}.")
        elif isinstance(field.dataType, VariantType):
            yield _cast_to_string(value).alias(name)
        elif isinstance(field.dataType, IntegralType):
            yield _cast_to_integer(value, field.dataType).alias(name)
        else:
            yield value.alias(name)


def _wire_type(data_type: DataType) -> str:
    """Return the DDL type used for parsing. Integers are read as VARIANT so that 4.0 is accepted but "4" is not."""
    if isinstance(data_type, StructType):
        return f"STRUCT<{', '.join(f'`{field.name}`: {_wire_type(field.dataType)}' for field in data_type)}>"
    return (
        "VARIANT" if isinstance(data_type, IntegralType) else data_type.simpleString()
    )


def _cast_to_integer(value: Column, data_type: DataType) -> Column:
    text = value.try_cast("string")
    decimal = text.try_cast("DECIMAL(38, 18)")
    integer = coalesce(
        text.try_cast(data_type),
        when(decimal == floor(decimal), decimal.try_cast(data_type)),
    )
    # Only strings can be cast to binary, and trying the cast is much cheaper than inspecting the variant's schema.
    return when(value.try_cast("binary").isNull(), integer)


def _cast_to_string(value: Column) -> Column:
    """Return strings unchanged and format numbers without scientific notation or an all-zero fractional part."""
    fixed_point = format_string("%.340f", value.try_cast("double"))
    is_float = schema_of_variant(value) == "DOUBLE"

    def to_plain_notation(text: Column) -> Column:
        trimmed = regexp_replace(fixed_point, r"\.?0+$", "")
        return when(
            (text.contains("E") | text.endswith(".0")) & is_float, trimmed
        ).otherwise(text)

    return _evaluate_once(value.try_cast("string"), to_plain_notation)


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` only once no matter how often ``func`` references it."""
    return transform(array(expr), func)[0]

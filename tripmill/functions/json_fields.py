"""Strictly typed fields from lines of JSON.

On its own, `from_json` is too forgiving for logs: it returns parts of cut-off lines, ignores
text after the object, and turns numbers into strings. The expressions here close those gaps
and still parse a line once, under a schema that holds only the requested fields.
"""

import secrets
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    schema_of_variant,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_SENTINEL_KEY = f"_{secrets.token_hex(8)}"
_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
    "columnNameOfCorruptRecord": "irregular",
}


@dataclass(frozen=True)
class JsonField:
    """Where a value lies in an object, the type to parse it as, and how to finish it."""

    path: tuple[str, ...]
    parsed_as: DataType
    finish: Callable[[Column], Column] = lambda value: value

    def of(self, record: Column) -> Column:
        """The field's value in a parsed object; null if it is absent or of another type."""
        return self.finish(reduce(getitem, self.path, record))


def variant_as(value: Column, sql_type: str) -> Column:
    """A variant's value if it has exactly this type, else null."""
    return when(schema_of_variant(value) == sql_type, value.try_cast(sql_type))


def integer_field(*path: str) -> JsonField:
    """A 64-bit integer."""
    return JsonField(path, LongType())


def text(*path: str) -> JsonField:
    """A string."""
    return JsonField(path, VariantType(), lambda value: variant_as(value, "STRING"))


def keyword_field(*path: str) -> JsonField:
    """A string that is only compared with known words, and so can skip the costly type check.

    A value of another type arrives as its JSON text, which equals no such word.
    """
    return JsonField(path, StringType())


def integer_set_field(*path: str) -> JsonField:
    """The distinct integers of a list; its other elements are left out."""

    def finish(values: Column) -> Column:
        typed = transform(values, lambda value: variant_as(value, "BIGINT"))
        return array_distinct(array_compact(typed))

    return JsonField(path, ArrayType(VariantType()), finish)


def members(*path: str, names: Iterable[str]) -> JsonField:
    """An object, as a struct of the named members. They are variants, so of any type and depth."""
    return JsonField(
        path, StructType([StructField(name, VariantType()) for name in names])
    )


def parse_line(line: Column, fields: Iterable[JsonField]) -> Column:
    """Parse a line as the first item of a list whose second item is reached only if it is whole.

    The list and that item go by a random name, so no line can close the list and forge its end.
    """
    record = _build_schema([(field.path, field.parsed_as) for field in fields])
    envelope = (
        StructType()
        .add(_SENTINEL_KEY, ArrayType(record.add(_SENTINEL_KEY, BooleanType())))
        .add("irregular", StringType())
    )
    wrapped = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), line, lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )
    return from_json(wrapped, envelope, _STRICT_JSON_OPTIONS)


def extract_valid_object(parsed: Column, line: Column) -> Column:
    """The object in a result of `parse_line`; null unless the line is exactly one JSON object.

    Only irregular lines are parsed again, to tell a mistyped field from broken syntax.
    """
    well_formed = parsed["irregular"].isNull() | json_object_keys(line).isNotNull()
    is_single = get(parsed[_SENTINEL_KEY], 1)[_SENTINEL_KEY]
    return when(is_single & well_formed, get(parsed[_SENTINEL_KEY], 0))


def _build_schema(leaves: list[tuple[tuple[str, ...], DataType]]) -> StructType:
    """The nested schema that holds a value of each type at each path."""
    by_name: dict[str, list] = {}
    for path, data_type in leaves:
        by_name.setdefault(path[0], []).append((path[1:], data_type))
    schema = StructType()
    for name, below in by_name.items():
        rest, data_type = below[0]
        schema.add(name, _build_schema(below) if rest else data_type)
    return schema

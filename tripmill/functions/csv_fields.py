"""Strict parsing of single-line CSV records.

`from_csv` silently repairs stray quotes, so records are validated with regular expressions.
Possessive quantifiers keep matching time linear regardless of field length.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, regexp_replace, replace

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def starts_with_field(line: Column, value: str) -> Column:
    """Check whether the line is well-formed CSV whose first field, quoted or not, is `value`."""
    escaped_value = re.escape(value)
    return line.rlike(
        rf'\A(?:{escaped_value}|"{escaped_value}")(?:,{_FIELD_PATTERN})*+\z'
    )


def parse_csv_fields(line: Column, num_fields: int) -> list[Column]:
    """Parse a CSV line into `num_fields` unquoted columns.

    All columns are null if the line is malformed or has a different number of fields.
    Empty fields, quoted or not, become null. Whitespace is not trimmed.
    """
    record_pattern = r"\A" + ",".join([f"({_FIELD_PATTERN})"] * num_fields) + r"\z"
    return [
        _unquote(regexp_extract(line, record_pattern, group))
        for group in range(1, num_fields + 1)
    ]


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, r'\A"|"\z', "")
    return nullif(replace(unquoted, lit('""'), lit('"')), lit(""))

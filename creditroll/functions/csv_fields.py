"""Column expressions for parsing and validating CSV records.

`from_csv` needs the field count in advance and does not report which value failed to parse.
Validation needs both, so records are split into an array instead.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from creditroll.functions.labels import MISSING_TEXT

# Match a field and its trailing comma, capturing the value without its quotes. Possessive
# quantifiers keep matching linear and non-recursive, regardless of field length.
_QUOTED_VALUE_PATTERN = r'(?<=")(?:[^"]++|"")*+(?=")'
_UNQUOTED_VALUE_PATTERN = r'(?<!")[^,]*+'
FIELD_PATTERN = (
    rf'[ \t]*+"?({_QUOTED_VALUE_PATTERN}|{_UNQUOTED_VALUE_PATTERN})"?[ \t]*+,'
)

# A quoted field must end at its closing quote. Unquoted fields may contain quotes.
_VALID_FIELD_PATTERN = r'[ \t]*+(?:"(?:[^"]++|"")*+"[ \t]*+|(?!")[^,]*+)'

FIELD_COUNT = "field_count"
UNCLOSED_QUOTE = "unclosed_quote"

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Accepted boolean literals.
TRUE_VALUES = ("T", "TRUE", "True", "true")
FALSE_VALUES = ("F", "FALSE", "False", "false")


def split_record(record: Column) -> Column:
    """Split a record into fields, stripping enclosing quotes and surrounding spaces and tabs."""
    matches = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(FIELD_PATTERN))
    unescaped = F.transform(
        matches, lambda field: F.replace(field, F.lit('""'), F.lit('"'))
    )
    fields = F.when(record.contains('"'), unescaped).otherwise(F.split(record, ","))
    return F.transform(fields, lambda field: F.btrim(field, F.lit(" \t")))


def is_valid_record(record: Column, n_fields: int) -> Column:
    """Check that the record has exactly `n_fields` fields and no unclosed quotes."""
    return record.rlike(
        rf"\A{_VALID_FIELD_PATTERN}(?:,{_VALID_FIELD_PATTERN}){{{n_fields - 1}}}+\z"
    )


def has_unclosed_quote(record: Column) -> Column:
    return record.contains('"') & ~record.rlike(
        rf"\A{_VALID_FIELD_PATTERN}(?:,{_VALID_FIELD_PATTERN})*+\z"
    )


def text_or_null(text: Column) -> Column:
    """Convert the CSV missing-value markers (empty string and `NA`) to null."""
    return F.when(~text.isin("", MISSING_TEXT), text)


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Parse text as `data_type`, returning null for invalid values.

    This is stricter than a cast, which accepts `NaN`, `Infinity` and `7d` as numbers.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, (IntegerType, LongType)):
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DoubleType):
        number = text.try_cast(data_type)
        return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(number) < math.inf), number)
    if isinstance(data_type, BooleanType):
        return F.when(text.isin(*TRUE_VALUES), True).when(
            text.isin(*FALSE_VALUES), False
        )
    raise TypeError(f"CSV fields cannot be read as {data_type.simpleString()}")


def problem(error_type: str, column_no: Column | int, actual_value: Column) -> Column:
    """Build a validation error struct for a field, or for the whole record if `column_no` is 0."""
    return F.struct(
        F.lit(column_no).alias("column_no"),
        F.lit(error_type).alias("problem"),
        actual_value.cast("string").alias("found_text"),
    )


def check_record_structure(
    record: Column, n_fields: Column, n_expected: Column | int
) -> Column:
    """Return a `problem` struct for an unclosed quote or wrong field count, otherwise null."""
    quote_check = F.when(
        has_unclosed_quote(record), problem(UNCLOSED_QUOTE, 0, F.lit(None))
    )
    return quote_check.when(n_fields != n_expected, problem(FIELD_COUNT, 0, n_fields))


def check_value_type(
    text: Column, data_type: DataType, column_no: Column | int
) -> Column:
    """Return a `problem` struct if non-null text fails to parse as `data_type`, otherwise null."""
    error_type = "bad_boolean" if isinstance(data_type, BooleanType) else "bad_number"
    needs_cast = F.lit(not isinstance(data_type, StringType))
    is_invalid = needs_cast & text.isNotNull() & strict_cast(text, data_type).isNull()
    return F.when(is_invalid, problem(error_type, column_no, text))

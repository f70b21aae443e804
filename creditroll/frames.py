"""Helpers for column names and for passing small values, such as model parameters, to Spark."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence
from itertools import count
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def quote_identifier(name: str) -> str:
    """Quote a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Return a SQL string literal, escaped to prevent variable and placeholder substitution."""
    return (
        "'"
        + re.sub(r"[\\'$]|_(?=_)", lambda match: f"\\u{ord(match[0]):04x}", text)
        + "'"
    )


def sql_literal(value: Any, data_type: str) -> str:
    """Return the SQL equivalent of `nested_literal`."""
    return f"from_json({sql_string_literal(json.dumps(value, separators=(',', ':')))}, '{data_type}')"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Apply `column` to each name."""
    return [column(name) for name in names]


def distinct_names(names: Iterable[str]) -> list[str]:
    """Make names unique, ignoring case as Spark does: `a, a, a.1` becomes `a, a.2, a.1`.

    The first occurrence is unchanged. Duplicates get the first unused suffix: `.1`, `.2` and so on.
    """
    names = list(names)
    reserved = {name.lower() for name in names}
    suffixes = {}
    unique_names = []
    for name in names:
        if (stem := name.lower()) in suffixes:
            name += next(
                f".{n}" for n in suffixes[stem] if f"{stem}.{n}" not in reserved
            )
        suffixes.setdefault(stem, count(1))
        unique_names.append(name)
    return unique_names


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, appending underscores to avoid collisions in `df`."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def require_columns(
    df: DataFrame, names: Iterable[str], table_name: str = "The table"
) -> None:
    """Raise a `ValueError` listing any required columns missing from `df`."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"{table_name} lacks the columns: {', '.join(missing)}")


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal, sent to the JVM in one call. `F.lit` needs one call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its jobs do not need a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

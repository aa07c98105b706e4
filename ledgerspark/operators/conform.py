"""Schema alignment and enforcement. Columns are always matched by name, not by position."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, raise_error, when

from ledgerspark.schema import Field, Table


def lowercase_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a `ValueError` listing any of `columns` that are missing from `df`."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def align_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Reorder and cast columns to the table's schema. Missing columns become null; unknown columns raise an error."""
    input_cols = set(df.columns)
    unknown = sorted(input_cols.difference(table.columns))
    if unknown:
        raise ValueError(f"{table.name} has no columns named: {', '.join(unknown)}")
    exprs = {name: name if name in input_cols else "null" for name in table.columns}
    return df.selectExpr(
        *(
            f"cast({exprs[field.name]} as {field.type}) as {field.name}"
            for field in table.fields
        )
    )


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    return align_to_schema(spark.range(0).select(), table).limit(0)


def enforce_schema(df: DataFrame, table: Table) -> DataFrame:
    """Align external data to the table's schema, failing the job on a not-null or maximum length violation."""
    df = lowercase_column_names(df)
    require_columns(df, (field.name for field in table.fields if field.required))
    return align_to_schema(df, table).select(
        *(_validate_column(table, field) for field in table.fields)
    )


def _validate_column(table: Table, field: Field) -> Column:
    value = validated = col(field.name)
    qualified_name = f"{table.name}.{field.name}"
    if field.required:
        validated = when(
            value.isNull(), raise_error(f"{qualified_name} must not be null")
        ).otherwise(validated)
    if field.max_length:
        length_error = raise_error(
            f"{qualified_name} is limited to {field.max_length} characters"
        )
        validated = when(length(value) > field.max_length, length_error).otherwise(
            validated
        )
    return validated.alias(field.name)

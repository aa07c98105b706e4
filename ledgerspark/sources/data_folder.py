"""Read tables from a warehouse or from a data directory with one `<table>.parquet` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.schema import Table
from ledgerspark.sources.warehouse import Warehouse, is_warehouse


def get_table_location(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    if is_warehouse(spark, data_dir):
        return Warehouse(spark, data_dir).read(table)
    return spark.read.schema(table.ddl).parquet(get_table_location(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def bootstrap_table(warehouse: Warehouse, data_dir: str, table: Table) -> None:
    """Create a table from `data_dir` if it does not exist. Data is copied only if the source is another warehouse."""
    if not is_warehouse(warehouse.spark, data_dir):
        warehouse.create(table, adopt=get_table_location(data_dir, table))
    elif not warehouse.exists(table):
        warehouse.replace(table, read_table(warehouse.spark, data_dir, table))

"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))

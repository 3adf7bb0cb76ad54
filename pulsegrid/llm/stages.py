"""Reading corpus tables and writing intermediate ones to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.session import work_dir
from pulsegrid.sources.tables import table_path


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table (documents, pages, embeddings, ...) as stored."""
    return spark.read.parquet(table_path(root, name))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores put before it until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the session's shared work folder and read it back.

    This cuts the lineage and fixes row contents for steps that read the same
    rows more than once; a lost executor costs no more than its running tasks.
    """
    path = work_dir(df.sparkSession, job) + "/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

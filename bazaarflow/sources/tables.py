"""Loading the marketplace's Parquet tables by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Files in one micro-batch of a streamed table.
FILES_PER_BATCH = 1000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema=None,
                 max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Read one table as a file stream, whether it is one file or a folder of parts.

    New part files are picked up as they appear. A micro-batch takes up to
    ``max_files_per_trigger`` files. Without ``schema`` the table's own is read.
    """
    if schema is None:
        schema = load_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A stream takes a single file only by a pattern; this one matches the table alone.
    return reader.parquet(f"{table_path(tables_dir, name)[:-1]}[t]")

"""Reading catalog documents: each document holds one JSON array of products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

CATALOG_DDL = ("product_id string, name string, description string, price struct<amount: double, currency: string>, "
               "category string, brand string, stock struct<available: bigint, reserved: bigint>, sku string, "
               "tags array<string>, specifications struct<weight: string, dimensions: string, battery_life: string, "
               "water_resistance: string>, created_at string, updated_at string, index string, store_id string")


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """One row per product of every catalog document under ``path``.

    Documents are read whole (a JSON array spans lines) with the declared
    schema, so no inference pass is needed; ``source_file`` names the
    document each row came from. A document that is not valid JSON gives one
    row with its whole text in ``broken_document``, which is null elsewhere.
    """
    docs = (spark.read.schema(f"{CATALOG_DDL}, broken_document string").option("multiLine", "true")
            .option("columnNameOfCorruptRecord", "broken_document").json(path))
    return docs.withColumn("source_file", F.col("_metadata.file_path"))

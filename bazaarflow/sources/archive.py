"""Reading an order archive written as JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bazaarflow.operators.sizing import computed_once

ORDER_DDL = ("order_id string, customer_id string, items array<struct<product_id: string, name: string, sku: string, "
             "brand: string, category: string, index: string, store_id: string, description: string>>, "
             "email string, order_date string, state string, timestamp string")
CORRUPT = "_corrupt_record"


def read_order_archive(spark: SparkSession, path: str, schema: str | None = ORDER_DDL) -> tuple[DataFrame, DataFrame]:
    """Read archived orders as ``(orders, corrupt)``.

    Single-quoted JSON and empty files are accepted. Lines that are not
    JSON (for example a Python ``repr`` with ``None`` or ``True``) are not
    dropped silently: they come back in ``corrupt`` with the raw line and
    the file. With ``schema=None`` the schema is inferred, which costs an
    extra pass over the files. Nothing is cached: each result reads the files
    when it is used.
    """
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "true", "columnNameOfCorruptRecord": CORRUPT}
    if schema is None:
        found = spark.read.options(**options).json(path).schema
        fields = StructType([f for f in found if f.name != CORRUPT])
    else:
        fields = StructType.fromDDL(schema)
    parsed = F.from_json("value", StructType([*fields, StructField(CORRUPT, StringType())]), options)
    lines = spark.read.text(path).where(F.trim("value") != "")
    rows = computed_once(lines.select(F.struct(parsed.alias("order"), F.col("_metadata.file_path").alias("file")).alias("_r"))
                         .select("_r.*"))
    good = rows.where(F.col(f"order.{CORRUPT}").isNull()).select(*[F.col(f"order.`{f.name}`") for f in fields])
    bad = rows.where(F.col(f"order.{CORRUPT}").isNotNull()).select(F.col(f"order.{CORRUPT}").alias("line"), "file")
    return good, bad

"""Exact copies of texts, found by sorting the corpus by content.

Spark samples splitters and range-partitions the texts by their beginning and a
hash, so equal texts fall into the same range. Each range is sorted externally
by content, and neighbours are compared in full: a run of equal texts is a group
of copies, and its smallest id stays.

A text that more rows hold than an even share of a partition is cut into several
runs by id. There are at most as many such texts as partitions, so what their
runs have in common is gathered in a small table and broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from bazaarflow.session import run_folder

# Characters of a text that splitters hold, so that they stay small however long the texts are.
SPLITTER_CHARS = 32


def single_spaced(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _grouped(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Each document's ``columns`` as ``row``, with its group: ``keep_id, group_size, kept, text_sha256``."""
    spark = documents.sparkSession
    texts = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col("doc_id").alias("id"),
                             single_spaced(F.col("text")).alias("content")).withColumn("code", F.xxhash64("content"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = max(1, -(-documents.count() // partitions))
    common = (texts.groupBy("code").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > share)
              .select("code", F.ceil(F.col("_n") / share).alias("runs")))
    placed = texts.join(F.broadcast(common), "code", "left").select(
        "row", "id", "content", "code", F.substring("content", 1, SPLITTER_CHARS).alias("start"),
        F.coalesce(F.pmod(F.xxhash64("id"), "runs"), F.lit(0)).alias("run"), F.col("runs").isNotNull().alias("cut"))

    place = ["start", "code", "run"]
    equal = Window.partitionBy(*place, "content")
    runs = placed.repartitionByRange(*place).select(
        "row", "id", "cut", F.sha2(F.col("content").cast("binary"), 256).alias("text_sha256"),
        F.min("id").over(equal).alias("least"), F.count(F.lit(1)).over(equal).alias("size"),
        (F.row_number().over(equal.orderBy(F.asc_nulls_last("id"))) == 1).alias("first"))
    folder = run_folder(spark, "exact-copies")
    runs.write.parquet(folder)
    runs = spark.read.parquet(folder)

    joined = (runs.filter("cut AND first").groupBy("text_sha256")
              .agg(F.min("least").alias("_least"), F.sum("size").alias("_size")))
    keep = F.when(F.col("cut"), F.col("_least")).otherwise(F.col("least"))
    return runs.join(F.broadcast(joined), "text_sha256", "left").select(
        "row", keep.alias("keep_id"), F.coalesce("_size", "size").alias("group_size"),
        (F.col("first") & F.col("id").eqNullSafe(keep)).alias("kept"), "text_sha256")


def exact_copies(documents: DataFrame) -> DataFrame:
    """The group of equal texts of every document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal if they are once each run of ASCII white space is one space;
    null counts as empty, and empty texts are copies of each other. ``keep_id``
    is the group's smallest doc_id (null only if all are), ``kept`` marks the one
    row that stays, also among repeated rows of one id. Texts of any length are
    compared in full. Other columns of ``documents`` may have any names.
    """
    return _grouped(documents, ["doc_id"]).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def without_copies(documents: DataFrame) -> DataFrame:
    """The documents with one row left of every group of equal texts, and their columns as they are."""
    return _grouped(documents, documents.columns).filter("kept").select("row.*")

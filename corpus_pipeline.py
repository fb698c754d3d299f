"""A training corpus from raw documents: filter, deduplicate, decontaminate, mask, mix.

``STAGES`` are applied in order. Each takes the documents that the stage before
it kept, written as Parquet and read again, and returns documents. The last one
adds each document's place in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from bazaarflow.llm import contamination, mixing, neardup, pii, quality
from bazaarflow.llm.texts import free_name
from bazaarflow.session import run_folder
from bazaarflow.sources.tables import load_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, load_table(spark, sf_dir, "labels"))
    score = free_name(docs.columns, "_quality")
    return quality.with_quality(docs, model, name=score).filter(F.col(score) >= 0.5).select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return neardup.without_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return contamination.without_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by marks and correct the number of characters."""
    masked = pii.mask_personal_data(docs, pii.fit_field(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in a mix of the sources by their target weights."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the mixed corpus."""
    folder = run_folder(spark, "corpus")
    docs = load_table(spark, sf_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs

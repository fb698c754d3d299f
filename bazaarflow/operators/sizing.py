"""Placing costly per-row work in a plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread a batch input over all cores before CPU-heavy per-row work.

    A source with fewer splits than the cluster has cores (a small file, or a
    file with one row group) would otherwise parse in a few tasks. Inputs
    that already have enough splits, which is every large input, are left
    as they are, so this never adds a shuffle at scale.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows by key over all shuffle partitions, however few bytes they have.

    Adaptive execution merges partitions of few bytes into one task. That is
    wrong for short rows that each become thousands in the steps that follow.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows behind a one-row generator.

    Catalyst pushes a filter below the projection that defines the filtered
    column by copying that column's expression into the filter. For large
    expressions (contract validation) that means evaluating them twice; a
    filter cannot pass a generator, so here the expressions stay in one
    operator and are evaluated once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))

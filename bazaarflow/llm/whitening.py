"""Whitening of embeddings from their distinct vectors.

Entries are rounded down to steps, which makes many vectors equal. Equal ones
are grouped, and everything is worked out once for each distinct vector: sums,
the centred covariance (a matrix product per Arrow batch, weighted by one or by
the number of rows that share the vector) and the projection on the principal
components. Rows get their results back by a join. Only sums over dimensions and
pairs of dimensions reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from bazaarflow.session import run_folder

STEPS, OFFSET = 64, 1_000_000
# Larger entries would leave the range in which whole numbers stay exact.
LARGEST = float(1 << 40)


def coded(vector: Column) -> Column:
    """The vector in whole steps, or null if it is null or has an entry that is null, not finite or too large."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    good = F.forall(entries, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)))
    return F.when(good, F.transform(entries, lambda c: F.floor(c * STEPS).cast("long") + OFFSET))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def column_sums(vectors: DataFrame, column: str) -> np.ndarray:
    """Weighted sum of each dimension."""
    sums = (vectors.select("weight", F.posexplode(column).alias("i", "v")).groupBy("i")
            .agg(F.sum(F.col("v") * F.col("weight")).alias("v")).collect())
    return np.array([r.v for r in sorted(sums, key=lambda r: r.i)])


def covariance(vectors: DataFrame, column: str, total: int, sums: np.ndarray) -> np.ndarray:
    """Weighted covariance with divisor ``total``, centred before multiplying."""
    size = len(sums)

    def products(batches):
        found = np.zeros((size, size))
        for batch in batches:
            # total * value - sum is exact for whole numbers.
            centred = (_matrix(batch.column(0), size) * total - sums) / total
            found += (centred * batch.column(1).to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(found), pa.list_(pa.float64()))],
                                         names=["i", "products"])

    parts = vectors.select(column, "weight").mapInArrow(products, "i int, products array<double>")
    whole = np.zeros((size, size))
    for r in parts.select("i", F.posexplode("products").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v")).collect():
        whole[r.i, r.j] = r.v
    return whole / total


@dataclass
class Components:
    """Principal components of coded vectors, largest first."""

    total: int
    sums: np.ndarray
    values: np.ndarray
    axes: np.ndarray
    explained: np.ndarray


def fit_components(vectors: DataFrame, count: int) -> Components:
    """The first ``count`` components of ``x`` with ``weight``; those without any spread are left out."""
    total = vectors.agg(F.sum("weight")).first()[0]
    sums = column_sums(vectors, "x")
    spread = covariance(vectors, "x", total, sums)
    values, axes = np.linalg.eigh((spread + spread.T) / 2)
    order = np.argsort(-values, kind="stable")[:count]
    order = order[values[order] > 1e-12 * len(sums) * max(np.trace(spread), 0)]
    return Components(total, sums, values[order], axes[:, order], values[order] / (np.trace(spread) or 1))


def _projected(fit: Components):
    size = len(fit.sums)

    def run(batches):
        for batch in batches:
            away = _matrix(batch.column(2), size) * fit.total - fit.sums
            if float(np.abs(away).max(initial=0)) ** 2 * size < 2.0 ** 62:
                deviation = (away * away).sum(1).tolist()
            else:
                deviation = [sum(v * v for v in row) for row in away.tolist()]
            white = (away / fit.total) @ fit.axes / np.sqrt(fit.values)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([str(d) for d in deviation], pa.string()),
                 pa.array(list(white), pa.list_(pa.float64())), batch.column(3)],
                names=["low", "high", "deviation", "whitened", "weight"])
    return run


RESULT = "component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"


def whitened(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 16,
             by_rows: bool = False) -> DataFrame:
    """Whitened coordinates: the id and ``component, n, deviation, whitened, explained, identity_error``.

    One row for each row of ``vectors`` and component. Rows whose vector is null,
    or has entries that are null, not finite or above 2^40, are left out, and so
    are vectors of another length than most (of equally common lengths the
    longest counts). The fit takes each distinct vector once, or with
    ``by_rows`` as often as rows have it. ``n`` is the size of that list,
    ``deviation`` the exact squared distance of n times the vector from the sum
    of the list, ``explained`` the component's part of all variance and
    ``identity_error`` how far the covariance of all whitened vectors is from
    the identity. Components without variance are left out, so a single distinct
    vector gives no rows. Repeated rows and ids are kept. An empty table gives
    an empty result.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "whitening")
    rows = vectors.select(F.col(f"`{id_column}`").alias("id"), coded(F.col(f"`{vector_column}`")).alias("x")).filter("x IS NOT NULL")
    # Two hashes, 128 bits together, name a vector in the join.
    low, high = F.xxhash64("x").alias("low"), F.xxhash64(F.lit(STEPS), "x").alias("high")
    distinct = rows.groupBy("x").agg(F.count(F.lit(1)).alias("_rows"))
    distinct.select(low, high, "x", (F.col("_rows") if by_rows else F.lit(1).cast("long")).alias("weight")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    size = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    name = vectors.schema[id_column].dataType.simpleString()
    if size is None or not size["size"]:
        return spark.createDataFrame([], f"`{id_column}` {name}, {RESULT}")
    distinct = distinct.filter(F.size("x") == size["size"])

    fit = fit_components(distinct, components)
    if not len(fit.values):
        return spark.createDataFrame([], f"`{id_column}` {name}, {RESULT}")
    distinct.select("low", "high", "x", "weight").mapInArrow(
        _projected(fit), "low bigint, high bigint, deviation string, whitened array<double>, weight bigint").write.parquet(f"{folder}/whitened")
    white = spark.read.parquet(f"{folder}/whitened")
    spread = covariance(white, "whitened", fit.total, column_sums(white, "whitened"))
    error = float(np.abs(spread - np.eye(len(spread))).max())

    explained = F.array(*[F.lit(float(v)) for v in fit.explained])
    return (rows.select("id", low, high).join(white.drop("weight"), ["low", "high"])
            .select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select(F.col("id").alias(id_column), (F.col("at") + 1).alias("component"), F.lit(fit.total).cast("long").alias("n"),
                    F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))

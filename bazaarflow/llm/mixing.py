"""Mixing sources to target weights by Pfair scheduling.

Every source is cut into blocks of documents. Ideally all sources would flow
into the mix at once, each at its weight's share of those that have documents
left. A source's block is released at the slot in which this flow reaches it,
and needs to be placed by the slot in which the flow completes it. Serving the
released block with the earliest deadline at each slot keeps every source
within one block of its share at any point of the mix, for any number of
sources and any length. No document is dropped or repeated.

Weights are exact fractions, so no rounding adds up over a large corpus. The
schedule is worked out in one task that holds a few numbers per source and
writes one row per block.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import accumulate, batched
from math import ceil, lcm

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from bazaarflow.session import run_folder

BLOCK = 64


def schedule(blocks: list[int], weights: list[float]) -> Iterator[tuple[int, int]]:
    """The source and the number of the block in each slot. Sources of weight 0 share the end evenly."""
    exact = [Fraction(w) for w in weights]
    yield from _flow({j: (n, w) for j, (n, w) in enumerate(zip(blocks, exact)) if n and w > 0})
    yield from _flow({j: (n, Fraction(1)) for j, (n, w) in enumerate(zip(blocks, exact)) if n and w <= 0})


def _flow(sources: dict[int, tuple[int, Fraction]]) -> Iterator[tuple[int, int]]:
    scale = lcm(*(w.denominator for _, w in sources.values()))
    rate = {j: int(w * scale) for j, (_, w) in sources.items()}
    # Sources run dry in this order; until then the flow moves by the rates of those left.
    dry = sorted((n / rate[j], j) for j, (n, _) in sources.items())
    ends = [end for end, _ in dry]
    gone = list(accumulate((sources[j][0] for _, j in dry), initial=0))
    total = sum(rate.values())
    left = [total - r for r in accumulate((rate[j] for _, j in dry), initial=0)]
    waiting = [(0, j, 0) for j in sources]
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int, int]] = []
    for slot in range(gone[-1]):
        while waiting and (waiting[0][0] <= slot or not ready):
            _, j, i = heapq.heappop(waiting)
            at = bisect_right(ends, (i + 1) / rate[j])
            whole, over = divmod(left[at] * (i + 1), rate[j])
            heapq.heappush(ready, (gone[at] + whole + (over > 0), j, i, gone[at] + whole))
        _, j, i, following = heapq.heappop(ready)
        yield j, i
        if i + 1 < sources[j][0]:
            heapq.heappush(waiting, (following, j, i + 1))


def root_of_size(documents: int) -> float:
    """Weight by the square root of a source's size: small sources gain, large ones lose."""
    return documents ** 0.5


def mix_sources(documents: DataFrame, weight: Callable[[int], float] | dict[str, float] = root_of_size,
                block: int = BLOCK) -> DataFrame:
    """Add ``mix_slot`` and ``mix_position``, the places of a document's block and of the document in the mix.

    ``weight`` gives a source's target weight by name, or from its number of
    documents; a source it doesn't name gets the smallest weight named. Sorting by
    ``mix_position`` gives the mix; positions are unique, with gaps after a
    source's last, shorter block. Documents without a source form one source.
    Only totals per source reach the driver.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    new = {"mix_slot", "mix_position"}
    columns = [c for c in documents.columns if c.lower() not in new]
    # A large source is dealt over many parts, each numbered by itself.
    dealt = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_document"),
                             F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("_source"),
                             F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("_part"))
    sizes = dealt.groupBy("_source", "_part").agg(F.count(F.lit(1)).alias("_n"))
    totals = {r[0]: r[1] for r in sizes.groupBy("_source").agg(F.sum("_n")).orderBy("_source").collect()}
    if callable(weight):
        weights = [weight(n) for n in totals.values()]
    else:
        weights = [weight.get(s[1:], min(weight.values(), default=1.0)) for s in totals]
    names, blocks = list(totals), [ceil(n / block) for n in totals.values()]

    def placed(batches):
        for _ in batches:
            slot = 0
            for rows in batched(schedule(blocks, weights), 50_000):
                yield pa.RecordBatch.from_pydict({
                    "_source": [names[j] for j, _ in rows], "_block": pa.array([i for _, i in rows], pa.int64()),
                    "mix_slot": pa.array(range(slot, slot + len(rows)), pa.int64())})
                slot += len(rows)

    folder = run_folder(spark, "mix")
    kind = "_source string, _block bigint, mix_slot bigint"
    spark.range(0, 1, 1, 1).mapInArrow(placed, kind).write.parquet(folder)
    plan = spark.read.schema(kind).parquet(folder)

    earlier = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_source", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    order = Window.partitionBy("_source", "_part").orderBy(F.xxhash64("_document.doc_id"), "_document.doc_id")
    return (dealt.withColumn("_row", F.row_number().over(order))
            .join(offsets, ["_source", "_part"])
            .withColumn("_place", F.col("_before") + F.col("_row") - 1)
            .withColumn("_block", F.floor(F.col("_place") / block))
            .join(plan, ["_source", "_block"])
            .withColumn("mix_position", F.col("mix_slot") * block + F.col("_place") % block)
            .select("_document.*", "mix_slot", "mix_position"))

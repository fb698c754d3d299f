"""Alert state over evaluation times, as gaps and islands.

Each alert instance (a key) has one row per evaluation time ``t`` with a
value or none, and a condition. States follow these rules: a met condition
turns ``normal`` into ``pending``; pending becomes ``firing`` once the
condition has held for ``hold`` (checked at evaluation times); firing
continues while the condition holds and for ``keep_firing`` after it first
fails again, and a new breach in that time resumes firing without a new
hold. A time without a value is ``no_data`` and the next value starts again
from ``normal``.

The sequential rules are expressed with window functions: breaches form
islands of consecutive met conditions; an island is *long* when it lasts
``hold``; islands whose last clear reading is less than ``keep_firing`` after
the first one form chains,
and an island fires from its start when an earlier island of its chain was
long. Windows are partitioned by the alert key and ordered by time, so one
alert's evaluation times form one sorted partition; their number is set by
the time span and step, not by the number of samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from bazaarflow.operators.metrics import MICROS


def alert_states(evals: DataFrame, keys: list[str], hold_s: float = 60, keep_firing_s: float = 0) -> DataFrame:
    """Add ``state`` to rows ``keys..., t, has_value, cond``."""
    hold = int(hold_s * MICROS)
    keep = int(keep_firing_s * MICROS)
    by_time = Window.partitionBy(*keys).orderBy("t")
    upto = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    breach = F.col("has_value") & F.coalesce(F.col("cond"), F.lit(False))
    rows = (evals.withColumn("_us", F.unix_micros("t"))
            .withColumn("_b", breach)
            .withColumn("_seg", F.sum(F.when(~F.col("has_value"), 1).otherwise(0)).over(upto))
            .withColumn("_prev_b", F.coalesce(F.lag("_b").over(by_time), F.lit(False)))
            .withColumn("_next_us", F.lead("_us").over(by_time))
            .withColumn("_prev_us", F.lag("_us").over(by_time))
            .withColumn("_start", F.col("_b") & ~F.col("_prev_b"))
            .withColumn("_island", F.sum(F.when(F.col("_start"), 1).otherwise(0)).over(upto)))

    islands = (rows.where(F.col("_b"))
               .groupBy(*keys, "_island")
               .agg(F.min("_us").alias("_s"), F.max("_us").alias("_e"),
                    F.first("_seg").alias("_iseg"), F.min_by("_prev_us", "_us").alias("_p"), F.max_by("_next_us", "_us").alias("_f")))
    by_start = Window.partitionBy(*keys).orderBy("_island")
    chain_upto = Window.partitionBy(*keys, "_chain").orderBy("_island").rowsBetween(Window.unboundedPreceding, -1)
    prev_f = F.lag("_f").over(by_start)
    prev_seg = F.lag("_iseg").over(by_start)
    # A breach resumes firing if the evaluation just before it was still firing.
    linked = (prev_seg == F.col("_iseg")) & ((F.col("_p") - prev_f) < F.lit(keep))
    islands = (islands.withColumn("_linked", F.coalesce(linked, F.lit(False)))
               .withColumn("_long", (F.col("_e") - F.col("_s")) >= F.lit(hold))
               .withColumn("_chain", F.sum(F.when(~F.col("_linked"), 1).otherwise(0)).over(
                   by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    islands = (islands.withColumn("_earlier_long", F.coalesce(F.max(F.col("_long").cast("int")).over(chain_upto), F.lit(0)) == 1)
               .withColumn("_continued", F.col("_linked") & F.col("_earlier_long"))
               .withColumn("_fires_at_end", F.col("_continued") | F.col("_long"))
               .select(*keys, "_island", "_s", "_iseg", "_f", "_continued", "_fires_at_end"))

    joined = rows.join(islands, [*keys, "_island"], "left")
    in_island = F.col("_b")
    firing_in = F.col("_continued") | ((F.col("_us") - F.col("_s")) >= F.lit(hold))
    after = (F.col("_fires_at_end") & (F.col("_iseg") == F.col("_seg"))
             & F.col("_f").isNotNull() & ((F.col("_us") - F.col("_f")) < F.lit(keep)))
    state = (F.when(~F.col("has_value"), "no_data")
             .when(in_island, F.when(firing_in, "firing").otherwise("pending"))
             .when(F.coalesce(after, F.lit(False)), "firing")
             .otherwise("normal"))
    return joined.withColumn("state", state).drop(
        "_us", "_b", "_seg", "_prev_b", "_next_us", "_prev_us", "_start", "_island", "_s", "_iseg", "_f",
        "_continued", "_fires_at_end")

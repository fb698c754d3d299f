"""Turning alert states into grouped notifications.

Alerts of one group (one alert name) are notified together. When the group
starts firing, the first notice goes out after ``group_wait``; afterwards the
group is checked every ``group_interval``: a change of the firing set (new
or resolved alerts) sends a notice, an unchanged firing set is re-sent once
``repeat_interval`` has passed since the last notice, and the notice after
the last alert resolves reports the resolution. An alert that fires again
later in the episode is a change and gets its own notice. Because
repeats are only checked on the interval ticks, a repeat interval of 10
minutes with a 6-minute group interval repeats every 12 minutes.

Episodes are runs of evaluation times with at least one firing alert; runs
separated by less than one group interval belong to the same episode. Each
episode gets a tick grid generated from its own start and end, and ticks see
the firing set of the latest evaluation at or before them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from bazaarflow.session import checkpoint_root

MICROS = 1_000_000


def alert_notifications(states: DataFrame, key: str, alertname: str, step_s: int = 60,
                        group_wait_s: int = 15, group_interval_s: int = 360, repeat_s: int = 600,
                        summary: str = "%s") -> DataFrame:
    """Notices ``alertname, sent_at, status, firing, resolved, message`` from states ``key, t, state``.

    ``summary`` is a ``format_string`` pattern applied to each alert's key.
    """
    step, wait, interval = step_s * MICROS, group_wait_s * MICROS, group_interval_s * MICROS
    every = max(1, math.ceil(repeat_s / group_interval_s))
    firing_key = F.when(F.col("state") == "firing", F.col(key))
    # One row per evaluation time, used several times below: materialized
    # once in the checkpoint directory instead of recomputing the alert.
    at = (states.groupBy("t").agg(F.sort_array(F.collect_set(firing_key)).alias("set"))
          .withColumn("_us", F.unix_micros("t")).withColumn("g", F.lit(alertname)))
    checkpoint_root(states.sparkSession)
    at = at.checkpoint(eager=True)
    by_t = Window.partitionBy("g").orderBy("_us")
    upto = by_t.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    busy = F.size("set") > 0
    runs = (at.withColumn("_busy", busy)
            .withColumn("_prev_busy_us", F.max(F.when(busy, F.col("_us"))).over(by_t.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("_new", busy & (F.col("_prev_busy_us").isNull()
                                        | ((F.col("_us") - F.col("_prev_busy_us")) > F.lit(interval))))
            .withColumn("_episode", F.sum(F.when(F.col("_new"), 1).otherwise(0)).over(upto)))
    first_t = at.agg(F.min("_us")).first()[0]
    if first_t is None:
        return _empty(states.sparkSession)
    episodes = (runs.where(F.col("_busy")).groupBy("g", "_episode")
                .agg(F.min("_us").alias("_start"), F.max("_us").alias("_end")))
    n_ticks = F.ceil((F.col("_end") + F.lit(step) - F.col("_start") - F.lit(wait)) / F.lit(interval)).cast("bigint")
    ticks = episodes.select("g", "_episode", "_start", F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(n_ticks, F.lit(0).cast("bigint")))).alias("k"))
    ticks = ticks.withColumn("_tick", F.col("_start") + F.lit(wait) + F.col("k") * F.lit(interval))
    ticks = ticks.withColumn("_eval", F.lit(first_t) + F.floor((F.col("_tick") - F.lit(first_t)) / F.lit(step)).cast("bigint") * F.lit(step))
    seen = ticks.join(at.select(F.col("_us").alias("_eval"), "set"), "_eval", "left")
    seen = seen.withColumn("set", F.coalesce("set", F.array().cast("array<string>")))
    # Alerts that fired at any evaluation since the previous tick, so one that
    # fires and clears between two ticks is still reported as resolved.
    since = (runs.where(F.col("_busy")).join(episodes.select("g", "_episode", "_start"), ["g", "_episode"])
             .withColumn("k", F.greatest(F.lit(0).cast("bigint"), F.ceil(
                 (F.col("_us") - F.col("_start") - F.lit(wait)) / F.lit(interval)).cast("bigint")))
             .groupBy("g", "_episode", "k").agg(F.array_distinct(F.flatten(F.collect_list("set"))).alias("_fired")))
    seen = seen.join(since, ["g", "_episode", "k"], "left").withColumn(
        "_fired", F.coalesce("_fired", F.array().cast("array<string>")))
    by_k = Window.partitionBy("g", "_episode").orderBy("k")
    k_upto = by_k.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.coalesce(F.lag("set").over(by_k), F.array().cast("array<string>"))
    seen = seen.withColumn("_before", before)
    resolved = F.array_sort(F.array_except(F.array_union("_before", "_fired"), "set"))
    seen = (seen.withColumn("resolved", resolved)
            .withColumn("_changed", (F.col("k") == 0) | (F.col("set") != F.col("_before")) | (F.size("resolved") > 0))
            .withColumn("_last_change", F.max(F.when(F.col("_changed"), F.col("k"))).over(k_upto)))
    live = seen.where(~((F.col("k") == 0) & (F.size("set") == 0) & (F.size("resolved") == 0)))
    due = F.col("_changed") | ((F.size("set") > 0) & (((F.col("k") - F.col("_last_change")) % every) == 0))
    sent = live.where(due)
    status = F.when(F.size("set") > 0, "firing").otherwise("resolved")
    lines_f = F.transform("set", lambda a: F.format_string(f"[FIRING] %s {summary}", F.col("g"), a))
    lines_r = F.transform("resolved", lambda a: F.format_string(f"[RESOLVED] %s {summary}", F.col("g"), a))
    message = F.array_join(F.concat(lines_f, lines_r), "\n")
    return sent.select(F.col("g").alias("alertname"), F.timestamp_micros("_tick").alias("sent_at"),
                       status.alias("status"), F.col("set").alias("firing"), "resolved",
                       message.alias("message"))


def _empty(spark) -> DataFrame:
    return spark.createDataFrame([], "alertname string, sent_at timestamp, status string, firing array<string>, "
                                     "resolved array<string>, message string")

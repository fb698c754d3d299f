"""Metric panels and alerts over samples that arrive as a stream, in any order.

Samples are spread to the evaluation times whose window holds them, as in
the batch panels, and combined per (series, time) in Spark's state store,
so a late sample still updates the times it belongs to. Each micro-batch
appends the changed (series, time) results to a change log; the panel or
alert is then computed from the newest row per (series, time).

Without ``lateness`` the state keeps every evaluation time, which is exact
for any arrival order; with it, a watermark bounds the state and samples
later than ``lateness`` are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaarflow.functions.series import label_value, series_name
from bazaarflow.operators import metrics
from bazaarflow.streaming.common import read_committed, start, write_batch

MICROS = metrics.MICROS


def open_spread(samples: DataFrame, step_us: int, window_us: int) -> DataFrame:
    """Each sample once for every time ``t = k * step`` with ``ts <= t < ts + window``."""
    ts = F.unix_micros("ts")
    lo = -F.floor(-ts / F.lit(step_us))
    hi = F.floor((ts + F.lit(window_us - 1)) / F.lit(step_us))
    ks = F.when(lo <= hi, F.sequence(lo.cast("bigint"), hi.cast("bigint"))).otherwise(F.array().cast("array<bigint>"))
    spread = samples.withColumn("_k", F.explode(ks))
    return spread.withColumn("t", F.timestamp_micros(F.col("_k") * F.lit(step_us))).drop("_k")


def _selected(stream: DataFrame, metric: str, job: str, topic_required: bool) -> DataFrame:
    cond = (F.col("metric") == metric) & (label_value(F.col("labels"), "job") == job)
    if topic_required:
        cond = cond & (label_value(F.col("labels"), "topic") != "")
    return stream.where(cond).withColumn("series", series_name(F.col("metric"), F.col("labels")))


def _with_time(spread: DataFrame, lateness: str | None) -> DataFrame:
    """Watermark the evaluation time, so state of times older than ``lateness`` is dropped."""
    return spread.withWatermark("t", lateness) if lateness else spread


def _extent_of(points: Column) -> list[Column]:
    return [F.array_min(F.transform(points, lambda p: p["ts"])).alias("lo"),
            F.array_max(F.transform(points, lambda p: p["ts"])).alias("hi")]


def rate_stream(stream: DataFrame, metric: str, dropped: tuple[str, ...], changes: str, checkpoint: str,
                job: str = "kafka-broker", range_s: int = 300, step_s: int = 60, topic_required: bool = True,
                lateness: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep per-series counter rates at every evaluation time, summed at read time."""
    picked = _selected(stream, metric, job, topic_required)
    picked = picked.withColumn("group", metrics.reduced_labels(F.col("labels"), dropped))
    spread = _with_time(open_spread(picked, step_s * MICROS, range_s * MICROS), lateness)
    state = spread.groupBy("series", "t").agg(
        F.first("group").alias("group"),
        F.collect_set(F.struct(F.unix_micros("ts").alias("ts"), F.col("value"))).alias("pts"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Failed scrapes have no value but belong to the time range.
        pts = F.array_sort(F.filter("pts", lambda p: p["value"].isNotNull()))
        out = batch.select("series", "group", "t",
                           metrics._rate_of(pts, F.unix_micros("t"), range_s * MICROS).alias("rate"),
                           *_extent_of(F.col("pts")))
        write_batch(out, changes, batch_id)

    return start(state, checkpoint, handle, available_now=available_now, output_mode="update")


def _grid_from_log(log: DataFrame, step_s: int) -> metrics.Grid:
    row = log.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
    if row["lo"] is None:
        return metrics.Grid(0, step_s * MICROS, -1)
    minute = metrics.MINUTE
    return metrics.Grid(-((-row["lo"]) // minute) * minute, step_s * MICROS, (row["hi"] // minute) * minute)


def current_rates(spark: SparkSession, changes: str, step_s: int = 60) -> DataFrame:
    """Rates per (group, t) from the change log: ``labels, t, rate``."""
    log = read_committed(spark, changes, "series string, group string, t timestamp, rate double, "
                                         "lo bigint, hi bigint")
    grid = _grid_from_log(log, step_s)
    latest = log.groupBy("series", "t").agg(F.max_by(F.struct("group", "rate"), "batch_id").alias("r"))
    lo, hi = F.timestamp_micros(F.lit(grid.start)), F.timestamp_micros(F.lit(grid.end))
    rates = latest.select("series", "t", "r.group", "r.rate").where(
        F.col("rate").isNotNull() & F.col("t").between(lo, hi))
    return rates.groupBy("group", "t").agg(F.sum("rate").alias("rate")).select(
        F.col("group").alias("labels"), "t", "rate")


def broker_count_stream(stream: DataFrame, changes: str, states: str, checkpoint: str,
                        job: str = "kafka-broker", threshold: float = 3, hold_s: int = 60,
                        keep_firing_s: int = 60, reduce_s: int = 1800, step_s: int = 60,
                        lookback_s: int = 300, lateness: str | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Keep each leader-count series' value at every evaluation time, and the alert states.

    The values live in the state store; each micro-batch appends the changed
    (series, time) values to a change log and then updates the alert states
    incrementally. A batch can only change states from the earliest
    evaluation time its samples reach. A ``normal`` or ``no_data`` state is a
    clean restart point (no earlier breach can still count after it), so the
    states are re-evaluated from the last such point before that time and
    the new rows are appended as this batch's version.
    """
    from bazaarflow.plans.metrics import count_alert

    spark = stream.sparkSession
    step = step_s * MICROS
    picked = _selected(stream, "kafka_server_replicamanager_leadercount", job, False)
    spread = _with_time(open_spread(picked, step, lookback_s * MICROS), lateness)
    state = spread.groupBy("series", "t").agg(
        F.max(F.struct("ts", "value")).alias("l"),
        F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            changed = batch.agg(F.min(F.unix_micros("t")).alias("t")).first()["t"]
            write_batch(batch.select("series", "t", F.col("l.value").alias("value"), "lo", "hi"), changes, batch_id)
            if changed is None:
                return
            log = read_committed(spark, changes, VALUE_LOG)
            grid = _grid_from_log(log, step_s)
            if grid.last_index < 0:
                return
            kept = _latest_states(read_committed(spark, states, STATE_LOG).where(F.col("batch_id") < batch_id))
            bounds = kept.agg(F.min(F.unix_micros("t")).alias("lo"), F.max(F.unix_micros("t")).alias("hi")).first()
            t0 = max(grid.start, min(changed, grid.end))
            if bounds["lo"] is None or grid.start < bounds["lo"]:
                t0 = grid.start
            elif bounds["hi"] < grid.end:
                t0 = min(t0, bounds["hi"] + step)
            restart = (kept.where((F.unix_micros("t") < t0) & F.col("state").isin("normal", "no_data"))
                       .agg(F.max(F.unix_micros("t"))).first()[0])
            first = grid.start if restart is None else restart + step
            if first > grid.end:
                return
            needed_from = F.timestamp_micros(F.lit(first - reduce_s * MICROS))
            latest = (log.where(F.col("t") >= needed_from)
                      .groupBy("series", "t").agg(F.max_by("value", "batch_id").alias("value")))
            lo, hi = F.timestamp_micros(F.lit(grid.start)), F.timestamp_micros(F.lit(grid.end))
            values = latest.where(F.col("value").isNotNull() & F.col("t").between(lo, hi))
            part = metrics.Grid(first, step, grid.end)
            snapshot = count_alert(metrics.count_series(values), part, threshold, reduce_s, hold_s, keep_firing_s)
            write_batch(snapshot, states, batch_id)
        finally:
            batch.unpersist()

    return start(state, checkpoint, handle, available_now=available_now, output_mode="update")


STATE_LOG = "t timestamp, value bigint, state string"


def _latest_states(log: DataFrame) -> DataFrame:
    """The newest state row per evaluation time."""
    best = F.max_by(F.struct("value", "state"), "batch_id")
    return log.groupBy("t").agg(best.alias("s")).select("t", "s.value", "s.state")


VALUE_LOG = "series string, t timestamp, value double, lo bigint, hi bigint"


def current_alert_states(spark: SparkSession, states: str, changes: str | None = None,
                         step_s: int = 60) -> DataFrame:
    """Alert states per evaluation time: ``t, value, state``.

    Each time takes its newest row; with the value log given, only times on
    the grid of the samples seen so far are kept.
    """
    rows = _latest_states(read_committed(spark, states, STATE_LOG))
    if changes is None:
        return rows
    grid = _grid_from_log(read_committed(spark, changes, VALUE_LOG), step_s)
    lo, hi = F.timestamp_micros(F.lit(grid.start)), F.timestamp_micros(F.lit(grid.end))
    return rows.where(F.col("t").between(lo, hi))

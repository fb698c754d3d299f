"""Dashboard panels and alerts over scraped broker metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from bazaarflow.functions.series import label_value
from bazaarflow.operators import alerts, jmx, metrics
from bazaarflow.sources.tables import load_table

BROKER_JOB = "kafka-broker"


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "metric_samples")


def jmx_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw JMX readings renamed into labelled samples by first-match rules."""
    return jmx.normalize_metrics(load_table(spark, tables_dir, "jmx_readings"),
                                 load_table(spark, tables_dir, "metric_rules"))


def jmx_unmatched_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw attributes that no rename rule matches."""
    return jmx.unmatched_attributes(load_table(spark, tables_dir, "jmx_readings"),
                                    load_table(spark, tables_dir, "metric_rules"))


def series_selection(spark: SparkSession, tables_dir: str,
                     metric: str = "kafka_server_brokertopicmetrics_messagesin_total",
                     matchers=(("job", "=", BROKER_JOB), ("topic", "=~", ".+")),
                     start=None, end=None) -> DataFrame:
    """Samples of one metric by time range and label matchers."""
    picked = metrics.select_series(_samples(spark, tables_dir), metric, matchers, start, end)
    return picked.select("series", "metric", "labels", "ts", "value")


def metric_hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary per series and hour, for keeping over years."""
    return metrics.hourly_rollup(_samples(spark, tables_dir))


def series_at_steps(spark: SparkSession, tables_dir: str, step_s: int = 60, lookback_s: int = 300,
                    start=None, end=None) -> DataFrame:
    """Every series' latest sample at each evaluation time."""
    samples = metrics.with_series(_samples(spark, tables_dir))
    grid = metrics.grid_for(samples, step_s, start, end)
    return metrics.values_at(samples, grid, lookback_s)


def _counters(samples: DataFrame) -> DataFrame:
    return samples.where(F.col("metric").endswith("_total") | F.col("metric").endswith("_sum"))


def counter_rates(spark: SparkSession, tables_dir: str, step_s: int = 60, range_s: int = 300,
                  start=None, end=None) -> DataFrame:
    """Per-second rate of every counter series at each evaluation time."""
    samples = _samples(spark, tables_dir)
    grid = metrics.grid_for(samples, step_s, start, end, align="spanning")
    return metrics.counter_rates(metrics.with_series(_counters(samples)), grid, range_s)


def last_values(spark: SparkSession, tables_dir: str, start=None, end=None,
                skip_nulls: bool = False) -> DataFrame:
    """The last value of each series within a time range."""
    return metrics.last_values(_samples(spark, tables_dir), start, end, skip_nulls)


def _broker(samples: DataFrame, metric: str, job: str, extra=()) -> DataFrame:
    return metrics.select_series(samples, metric, [("job", "=", job), *extra])


def live_broker_counts(samples: DataFrame, job: str, step_s: int, lookback_s: int, start, end):
    picked = _broker(samples, "kafka_server_replicamanager_leadercount", job)
    grid = metrics.grid_for(picked, step_s, start, end)
    return metrics.count_series(metrics.values_at(picked, grid, lookback_s)), grid


def live_brokers(spark: SparkSession, tables_dir: str, job: str = BROKER_JOB, step_s: int = 60,
                 lookback_s: int = 300, start=None, end=None) -> DataFrame:
    """Live brokers at each evaluation time, with its threshold band."""
    counts, _ = live_broker_counts(_samples(spark, tables_dir), job, step_s, lookback_s, start, end)
    # One row per evaluation time is left, so a single window over all of them stays small.
    is_last = F.col("t") == F.max("t").over(Window.partitionBy(F.lit(1)))
    return counts.select("t", F.col("live").alias("live_brokers"),
                         metrics.threshold_band(F.col("live")).alias("band"), is_last.alias("is_last"))


def _rate_panel(samples: DataFrame, metric: str, job: str, dropped: tuple[str, ...], range_s: int,
                step_s: int, start, end, extra=()) -> DataFrame:
    picked = _broker(samples, metric, job, extra).withColumn(
        "group", metrics.reduced_labels(F.col("labels"), dropped))
    grid = metrics.grid_for(picked, step_s, start, end)
    rates = metrics.counter_rates(picked, grid, range_s, keep=["group"])
    return metrics.sum_by(rates, "group", "rate", "rate").select(F.col("group").alias("labels"), "t", "rate")


def cpu_usage(spark: SparkSession, tables_dir: str, job: str = BROKER_JOB, step_s: int = 60,
              range_s: int = 60, start=None, end=None) -> DataFrame:
    """CPU seconds used per second by each broker process."""
    samples = _samples(spark, tables_dir)
    grid = metrics.grid_for(samples, step_s, start, end, align="spanning")
    picked = _broker(samples, "process_cpu_seconds_total", job).withColumn(
        "instance", label_value(F.col("labels"), "instance"))
    rates = metrics.counter_rates(picked, grid, range_s, keep=["instance"])
    return rates.select("instance", "t", "rate")


def memory_used(spark: SparkSession, tables_dir: str, job: str = BROKER_JOB, step_s: int = 60,
                lookback_s: int = 300, start=None, end=None) -> DataFrame:
    """JVM memory in use per broker, summed over memory areas."""
    picked = _broker(_samples(spark, tables_dir), "jvm_memory_bytes_used", job).withColumn(
        "group", metrics.reduced_labels(F.col("labels"), ("area",)))
    grid = metrics.grid_for(picked, step_s, start, end)
    values = metrics.values_at(picked, grid, lookback_s, keep=["group"])
    return metrics.sum_by(values, "group", "value", "bytes").select(F.col("group").alias("labels"), "t", "bytes")


def gc_time(spark: SparkSession, tables_dir: str, job: str = BROKER_JOB, step_s: int = 60,
            range_s: int = 300, start=None, end=None) -> DataFrame:
    """Garbage-collection seconds per second per broker, summed over collectors."""
    return _rate_panel(_samples(spark, tables_dir), "jvm_gc_collection_seconds_sum", job, ("gc",),
                       range_s, step_s, start, end)


_TOPIC = (("topic", "!=", ""),)


def messages_in_per_topic(spark: SparkSession, tables_dir: str, job: str = BROKER_JOB, step_s: int = 60,
                          range_s: int = 300, start=None, end=None) -> DataFrame:
    """Messages per second per topic, summed over brokers."""
    return _rate_panel(_samples(spark, tables_dir), "kafka_server_brokertopicmetrics_messagesin_total", job,
                       ("instance",), range_s, step_s, start, end, _TOPIC)


def bytes_in_per_topic(spark: SparkSession, tables_dir: str, job: str = BROKER_JOB, step_s: int = 60,
                       range_s: int = 300, start=None, end=None) -> DataFrame:
    """Bytes received per second per topic, summed over brokers."""
    return _rate_panel(_samples(spark, tables_dir), "kafka_server_brokertopicmetrics_bytesin_total", job,
                       ("instance",), range_s, step_s, start, end, _TOPIC)


def bytes_out_per_topic(spark: SparkSession, tables_dir: str, job: str = BROKER_JOB, step_s: int = 60,
                        range_s: int = 300, start=None, end=None) -> DataFrame:
    """Bytes sent per second per topic, summed over brokers."""
    return _rate_panel(_samples(spark, tables_dir), "kafka_server_brokertopicmetrics_bytesout_total", job,
                       ("instance",), range_s, step_s, start, end, _TOPIC)


def count_alert(counts: DataFrame, grid: metrics.Grid, threshold: float = 3, reduce_s: int = 1800,
                hold_s: int = 60, keep_firing_s: int = 60) -> DataFrame:
    """Alert states per grid time from live counts ``t, live``.

    The value at ``t`` is the count at the latest counted time in
    ``(t - reduce_s, t]``; times without one are ``no_data``.
    """
    spread = metrics._spread(counts.withColumnRenamed("t", "ts").withColumn("value", F.col("live")),
                             grid, reduce_s * metrics.MICROS)
    last = spread.groupBy("t").agg(F.max(F.struct("ts", "value")).alias("l"))
    evals = grid.times(counts.sparkSession).join(
        last.select("t", F.col("l.value").cast("bigint").alias("value")), "t", "left")
    evals = evals.select(F.lit("broker_count").alias("alert"), "t", "value",
                         F.col("value").isNotNull().alias("has_value"),
                         (F.col("value") < F.lit(threshold)).alias("cond"))
    return alerts.alert_states(evals, ["alert"], hold_s, keep_firing_s).select("t", "value", "state")


def broker_count_alert(spark: SparkSession, tables_dir: str, job: str = BROKER_JOB, threshold: float = 3,
                       hold_s: int = 60, keep_firing_s: int = 60, reduce_s: int = 1800, step_s: int = 60,
                       lookback_s: int = 300, start=None, end=None) -> DataFrame:
    """Alert when fewer than ``threshold`` brokers are live."""
    counts, grid = live_broker_counts(_samples(spark, tables_dir), job, step_s, lookback_s, start, end)
    return count_alert(counts, grid, threshold, reduce_s, hold_s, keep_firing_s)


def broker_down_alert(spark: SparkSession, tables_dir: str, job: str = BROKER_JOB, hold_s: int = 60,
                      keep_firing_s: int = 0, step_s: int = 60, lookback_s: int = 300,
                      start=None, end=None) -> DataFrame:
    """Alert per broker whose ``up`` series reads zero."""
    picked = _broker(_samples(spark, tables_dir), "up", job).withColumn(
        "instance", label_value(F.col("labels"), "instance"))
    grid = metrics.grid_for(picked, step_s, start, end)
    values = metrics.values_at(picked, grid, lookback_s, keep=["instance"])
    series = picked.select("series", "instance").distinct()
    evals = _series_grid(series, grid).join(values.select("series", "t", "value"), ["series", "t"], "left")
    evals = evals.select("series", "instance", "t", "value", F.col("value").isNotNull().alias("has_value"),
                         (F.col("value") == 0).alias("cond"))
    states = alerts.alert_states(evals, ["series"], hold_s, keep_firing_s)
    return states.select("instance", "t", "value", "state")


def _series_grid(series: DataFrame, grid: metrics.Grid) -> DataFrame:
    """Every series at every grid time, generated per series row."""
    n = grid.last_index
    ks = F.sequence(F.lit(0).cast("bigint"), F.lit(n).cast("bigint")) if n >= 0 else F.array().cast("array<bigint>")
    return series.select("*", F.explode(ks).alias("_k")).select(
        *series.columns, F.timestamp_micros(F.lit(grid.start) + F.col("_k") * F.lit(grid.step)).alias("t"))


def broker_down_notifications(spark: SparkSession, tables_dir: str, job: str = BROKER_JOB,
                              group_wait_s: int = 15, group_interval_s: int = 360,
                              repeat_s: int = 600) -> DataFrame:
    """Grouped notices for the broker-down alert: first, changes, repeats and resolution."""
    from bazaarflow.operators.notifications import alert_notifications
    states = broker_down_alert(spark, tables_dir, job)
    return alert_notifications(states, "instance", "broker_unreachable", 60, group_wait_s, group_interval_s,
                               repeat_s, "%s no longer answers scrapes")

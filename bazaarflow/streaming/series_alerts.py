"""An alert with a state of its own for every series, over samples that arrive as a stream in any order.

The state store holds each series' newest sample for every evaluation time, so
a late sample still changes the times that it belongs to. After a micro-batch,
every series is evaluated up to the newest sample of all: a series that has gone
silent thus turns to ``no_data`` without a sample of its own. Evaluation starts
again from the last ``normal`` or ``no_data`` state before the first change,
which no earlier breach can affect. Values and states are appended to logs split
by day, so a batch reads the days that it can change, and one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaarflow.functions.series import label_value, series_name
from bazaarflow.operators import metrics
from bazaarflow.operators.alerts import alert_states
from bazaarflow.streaming.common import read_committed, start, write_batch
from bazaarflow.streaming.metrics import open_spread

VALUES = "series string, t timestamp, value double"
STATES = "series string, t timestamp, value double, state string"
SERIES = "series string, instance string, changed timestamp"
DAY_US = 86_400 * metrics.MICROS


def _newest(log: DataFrame, *columns: str) -> DataFrame:
    """The newest row per series and time."""
    return (log.groupBy("series", "t").agg(F.max_by(F.struct(*columns), "batch_id").alias("r")).select("series", "t", "r.*"))


def _span(extents: DataFrame) -> tuple[int, int] | None:
    """First and last whole minute within the samples."""
    row = extents.agg(F.min("lo"), F.max("hi")).first()
    minute = metrics.MINUTE
    return None if row[0] is None else (-(-row[0] // minute) * minute, row[1] // minute * minute)


def series_alert_stream(samples: DataFrame, folder: str, checkpoint: str, metric: str = "up", job: str = "kafka-broker",
                        hold_s: int = 60, keep_firing_s: int = 0, step_s: int = 60, lookback_s: int = 300,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the alert states of every series of ``metric`` that reads zero, in logs under ``folder``."""
    spark, step = samples.sparkSession, step_s * metrics.MICROS
    picked = samples.where((F.col("metric") == metric) & (label_value(F.col("labels"), "job") == job)).select(
        series_name(F.col("metric"), F.col("labels")).alias("series"), label_value(F.col("labels"), "instance").alias("instance"), "ts", "value")
    held = open_spread(picked, step, lookback_s * metrics.MICROS).groupBy("series", "t").agg(
        F.first("instance").alias("instance"), F.max(F.struct("ts", "value")).alias("l"),
        F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi"))

    def log(name: str, ddl: str, until: int, since: int | None = None) -> DataFrame:
        rows = read_committed(spark, f"{folder}/{name}", ddl, partition_ddl="day date" if since is not None else "")
        rows = rows.where(F.col("batch_id") <= until)
        return rows if since is None else rows.where(F.col("day") >= F.to_date(F.timestamp_micros(F.lit(since))))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            day = F.to_date("t").alias("day")
            write_batch(batch.select("series", "t", F.col("l.value").alias("value"), day), f"{folder}/values", batch_id, ("day",))
            write_batch(batch.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")), f"{folder}/extents", batch_id)
            write_batch(batch.groupBy("series", "instance").agg(F.min("t").alias("changed")), f"{folder}/series", batch_id)
        finally:
            batch.unpersist()
        before, now = (_span(log("extents", "lo bigint, hi bigint", i)) for i in (batch_id - 1, batch_id))
        if now is None or now[1] < now[0]:
            return
        # Every series is due from where the evaluated time ends, or from its first change in this batch.
        anew = before is None or before[1] < before[0] or now[0] < before[0]
        end = now[0] if anew else before[1] + step
        changed = F.when(F.col("batch_id") == batch_id, F.unix_micros("changed"))
        due = log("series", SERIES, batch_id).groupBy("series").agg(
            F.greatest(F.lit(now[0]), F.least(F.lit(end), F.min(changed))).alias("due")).checkpoint()
        first = due.agg(F.min("due")).first()[0]
        clean = None
        for since in (first - DAY_US, 0):
            earlier = _newest(log("states", STATES, batch_id - 1, since), "state").join(due, "series").where(F.unix_micros("t") < F.col("due"))
            clean = earlier.where(F.col("state").isin("normal", "no_data")).groupBy("series").agg(F.max(F.unix_micros("t")).alias("clean")).checkpoint()
            # A series that has fired for longer than a day needs all of its past.
            if anew or clean.count() == due.where(F.col("due") > now[0]).count():
                break
        begin = F.lit(now[0]) if anew else F.coalesce(F.col("clean") + step, F.lit(now[0]))
        times = (due.join(clean, "series", "left").withColumn("begin", begin).where(F.col("begin") <= now[1])
                 .select("series", F.explode(F.sequence("begin", F.lit(now[1]), F.lit(step))).alias("t"))
                 .withColumn("t", F.timestamp_micros("t")))
        values = _newest(log("values", VALUES, batch_id, now[0] if anew or since == 0 else since), "value")
        evals = times.join(values, ["series", "t"], "left").select(
            "series", "t", "value", F.col("value").isNotNull().alias("has_value"), (F.col("value") == 0).alias("cond"))
        states = alert_states(evals, ["series"], hold_s, keep_firing_s)
        write_batch(states.select("series", "t", "value", "state", day), f"{folder}/states", batch_id, ("day",))

    return start(held, checkpoint, handle, available_now=available_now, output_mode="update")


def current_series_states(spark: SparkSession, folder: str) -> DataFrame:
    """The newest state of every series and time: ``instance, t, value, state``."""
    span = _span(read_committed(spark, f"{folder}/extents", "lo bigint, hi bigint"))
    states = _newest(read_committed(spark, f"{folder}/states", STATES, partition_ddl="day date"), "value", "state")
    if span is not None:
        states = states.where(F.unix_micros("t").between(*span))
    names = read_committed(spark, f"{folder}/series", SERIES).select("series", "instance").distinct()
    return states.join(names, "series").select("instance", "t", "value", "state")

"""Metric series: selection, instant values, counter rates and label sums.

A sample is ``metric, labels, ts, value``. A series is a metric with one
exact label map, named ``metric{k="v",...}`` with keys sorted; identical
rows are one sample and a null value is a failed scrape.

Evaluation times ``t`` lie on a grid ``start + k * step``. Instead of
joining every series with every time, each sample is sent to the grid
times whose window contains it, ``t`` in ``[ts, ts + window)``, and the
values at each (series, t) are combined by an aggregate that Spark merges
map-side. A sample reaches ``window / step`` times, so the work grows with
the data and a busy series is spread over many (series, t) groups instead
of one task.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from bazaarflow.functions.series import label_value, labels_text, series_name, without_labels

MICROS = 1_000_000
MINUTE = 60 * MICROS


@dataclass(frozen=True)
class Grid:
    """Evaluation times in microseconds since the epoch: start, step, end."""
    start: int
    step: int
    end: int

    @property
    def last_index(self) -> int:
        return (self.end - self.start) // self.step if self.end >= self.start else -1

    def times(self, spark) -> DataFrame:
        """Every grid time as a ``t`` column."""
        n = self.last_index + 1
        return spark.range(n).select(F.timestamp_micros(F.lit(self.start) + F.col("id") * F.lit(self.step)).alias("t"))


def grid_for(samples: DataFrame, step_s: int = 60, start=None, end=None, align: str = "within") -> Grid:
    """The evaluation grid over the samples' time span.

    ``align='within'`` runs from the first to the last whole minute inside
    the span; ``'spanning'`` from the whole minute at or before the first
    sample to the one at or after the last. Explicit ``start``/``end``
    (datetimes or microseconds) win.
    """
    step = int(step_s * MICROS)
    lo = hi = None
    if start is None or end is None:
        row = samples.agg(F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi")).first()
        lo, hi = row["lo"], row["hi"]
    if start is None:
        if lo is None:
            return Grid(0, step, -1)
        start = -((-lo) // MINUTE) * MINUTE if align == "within" else (lo // MINUTE) * MINUTE
    if end is None:
        if hi is None:
            return Grid(0, step, -1)
        end = (hi // MINUTE) * MINUTE if align == "within" else -((-hi) // MINUTE) * MINUTE
    return Grid(_micros(start), step, _micros(end))


def _micros(value) -> int:
    if isinstance(value, int):
        return value
    import datetime as _dt
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        return int(round(value.timestamp() * MICROS))
    raise TypeError("times are datetimes or integer microseconds")


def _floor_div(a: Column, b: int) -> Column:
    return (a - F.pmod(a, F.lit(b))).cast("bigint") / F.lit(b)


def with_series(samples: DataFrame) -> DataFrame:
    """Add the ``series`` name."""
    return samples.withColumn("series", series_name(F.col("metric"), F.col("labels")))


def select_series(samples: DataFrame, metric: str, matchers: Iterable[tuple[str, str, str]] = (),
                  start=None, end=None) -> DataFrame:
    """Samples of ``metric`` within ``[start, end]`` meeting every label matcher.

    A matcher is ``(label, op, text)`` with op ``=``, ``!=`` or ``=~`` (a
    regular expression matching the whole value). A missing label reads as
    the empty string. Repeated rows are kept.
    """
    cond = F.col("metric") == metric
    for label, op, text in matchers:
        value = label_value(F.col("labels"), label)
        if op == "=":
            cond = cond & (value == text)
        elif op == "!=":
            cond = cond & (value != text)
        elif op == "=~":
            cond = cond & value.rlike(rf"\A(?:{text})\z")
        elif op == "!~":
            cond = cond & ~value.rlike(rf"\A(?:{text})\z")
        else:
            raise ValueError(f"unknown matcher operator {op!r}")
    if start is not None:
        cond = cond & (F.col("ts") >= F.timestamp_micros(F.lit(_micros(start))))
    if end is not None:
        cond = cond & (F.col("ts") <= F.timestamp_micros(F.lit(_micros(end))))
    return with_series(samples.where(cond))


def unique_samples(samples: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """One row per identical (series, ts, value); extra columns ride along."""
    s = samples if "series" in samples.columns else with_series(samples)
    cols = ["series", "ts", "value", *keep]
    return s.select(*cols).dropDuplicates(["series", "ts", "value"])


def _spread(samples: DataFrame, grid: Grid, window_us: int) -> DataFrame:
    """Each sample once for every grid time ``t`` with ``ts <= t < ts + window``."""
    ts = F.unix_micros("ts")
    lo = -_floor_div(F.lit(grid.start) - ts, grid.step)
    hi = _floor_div(ts + F.lit(window_us - 1) - F.lit(grid.start), grid.step)
    lo = F.greatest(lo, F.lit(0)).cast("bigint")
    hi = F.least(hi, F.lit(grid.last_index)).cast("bigint")
    ks = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))
    spread = samples.withColumn("_k", F.explode(ks))
    return spread.withColumn("t", F.timestamp_micros(F.lit(grid.start) + F.col("_k") * F.lit(grid.step))).drop("_k")


def values_at(samples: DataFrame, grid: Grid, lookback_s: int = 300, keep: Iterable[str] = ()) -> DataFrame:
    """Each series' value at each grid time: its latest sample in ``(t - lookback, t]``.

    Several samples at that time give the largest value; a null there (a
    failed scrape) or no sample means no row. Columns ``series, t, value``
    plus ``keep``, which must be constant per series.
    """
    keep = list(keep)
    uniq = unique_samples(samples, keep)
    spread = _spread(uniq, grid, lookback_s * MICROS)
    latest = F.max(F.struct("ts", "value")).alias("_l")
    extra = [F.first(c).alias(c) for c in keep]
    at = spread.groupBy("series", "t").agg(latest, *extra)
    return at.where(F.col("_l.value").isNotNull()).select("series", "t", F.col("_l.value").alias("value"), *keep)


def _rate_of(samples: Column, t: Column, range_us: int) -> Column:
    """Extrapolated per-second rate of time-sorted (ts, value) samples in ``(t - r, t]``.

    One pass over the samples gathers the count, first and last points and
    the values lost at counter resets; the extrapolation works on that.
    """
    init = F.struct(F.lit(0).alias("n"), F.lit(None).cast("bigint").alias("fts"),
                    F.lit(None).cast("double").alias("fv"), F.lit(None).cast("bigint").alias("lts"),
                    F.lit(None).cast("double").alias("lv"), F.lit(0.0).alias("resets"))

    def step(acc: Column, p: Column) -> Column:
        dropped = F.when(acc["lv"].isNotNull() & (p["value"] < acc["lv"]), acc["lv"]).otherwise(F.lit(0.0))
        return F.struct((acc["n"] + 1).alias("n"), F.coalesce(acc["fts"], p["ts"]).alias("fts"),
                        F.coalesce(acc["fv"], p["value"]).alias("fv"), p["ts"].alias("lts"),
                        p["value"].alias("lv"), (acc["resets"] + dropped).alias("resets"))

    def finish(acc: Column) -> Column:
        n = acc["n"]
        increase = acc["lv"] - acc["fv"] + acc["resets"]
        span = (acc["lts"] - acc["fts"]) / F.lit(float(MICROS))
        gap = span / (n - 1)
        to_start = (acc["fts"] - (t - F.lit(range_us))) / F.lit(float(MICROS))
        to_end = (t - acc["lts"]) / F.lit(float(MICROS))
        threshold = gap * 1.1
        to_start = F.when(to_start >= threshold, gap / 2).otherwise(to_start)
        to_zero = F.try_divide(span * acc["fv"], increase)
        to_start = F.when((increase > 0) & (to_zero < to_start), to_zero).otherwise(to_start)
        to_end = F.when(to_end >= threshold, gap / 2).otherwise(to_end)
        rate = increase * (span + to_start + to_end) / span / F.lit(range_us / MICROS)
        return F.when((n >= 2) & (span > 0), rate)

    return F.aggregate(samples, init, step, finish)


def counter_rates(samples: DataFrame, grid: Grid, range_s: int = 300, keep: Iterable[str] = (),
                  block_s: int | None = None) -> DataFrame:
    """Per-second rate of each counter series at each grid time.

    Uses the series' non-null samples in ``(t - range, t]``; fewer than two
    give no row. The increase adds back the value before every drop, and the
    covered span is extrapolated towards the range edges (never past where
    the counter would have been zero). Columns ``series, t, rate`` plus
    ``keep``.

    Samples are shuffled once, in blocks of ``block_s`` of grid time per
    series (default four ranges); a sample also goes to the next block only
    when a window there still reaches it, so a sample is sent about
    ``1 + range / block`` times. Each block's sorted points then give the
    rates of all its grid times.
    """
    keep = list(keep)
    block_s = block_s or 4 * range_s
    uniq = unique_samples(samples.where(F.col("value").isNotNull()), keep)
    block = max(grid.step, (block_s * MICROS // grid.step) * grid.step)
    per_block = block // grid.step
    last_block = grid.last_index // per_block if grid.last_index >= 0 else -1
    range_us = range_s * MICROS
    ts = F.unix_micros("ts")
    b_lo = F.greatest(_floor_div(ts - F.lit(grid.start), block), F.lit(0)).cast("bigint")
    b_hi = F.least(_floor_div(ts + F.lit(range_us - 1) - F.lit(grid.start), block), F.lit(last_block)).cast("bigint")
    blocks = F.when(b_lo <= b_hi, F.sequence(b_lo, b_hi)).otherwise(F.array().cast("array<bigint>"))
    spread = uniq.withColumn("_b", F.explode(blocks))
    pts = F.array_sort(F.collect_list(F.struct(ts.alias("ts"), F.col("value"))))
    grouped = spread.groupBy("series", "_b").agg(pts.alias("_pts"), *[F.first(c).alias(c) for c in keep])
    k_lo = F.col("_b") * F.lit(per_block)
    k_hi = F.least(k_lo + F.lit(per_block - 1), F.lit(grid.last_index))
    times = F.transform(F.sequence(k_lo, k_hi), lambda k: F.lit(grid.start) + k * F.lit(grid.step))

    def rate_at(t: Column) -> Column:
        window = F.filter(F.col("_pts"), lambda p: (p["ts"] > t - F.lit(range_us)) & (p["ts"] <= t))
        return F.struct(t.alias("t"), _rate_of(window, t, range_us).alias("rate"))

    rates = grouped.select("series", *keep, F.explode(F.transform(times, rate_at)).alias("_r"))
    return (rates.where(F.col("_r.rate").isNotNull())
            .select("series", F.timestamp_micros(F.col("_r.t")).alias("t"), F.col("_r.rate").alias("rate"), *keep))


def reduced_labels(labels: Column, dropped: Iterable[str]) -> Column:
    """The label map without ``dropped``, as sorted ``k="v"`` text."""
    return labels_text(without_labels(labels, dropped))


def sum_by(values: DataFrame, group: str, value: str, alias: str) -> DataFrame:
    """Sum ``value`` per (``group``, t); only rows with a value take part."""
    return values.groupBy(group, "t").agg(F.sum(value).alias(alias))


def count_series(values: DataFrame) -> DataFrame:
    """Series with a value at each time; a time without any gives no row."""
    return values.groupBy("t").agg(F.count(F.lit(1)).alias("live"))


def last_values(samples: DataFrame, start=None, end=None, skip_nulls: bool = False) -> DataFrame:
    """The latest sample of each series within ``[start, end]``."""
    s = with_series(samples)
    if start is not None:
        s = s.where(F.col("ts") >= F.timestamp_micros(F.lit(_micros(start))))
    if end is not None:
        s = s.where(F.col("ts") <= F.timestamp_micros(F.lit(_micros(end))))
    if skip_nulls:
        s = s.where(F.col("value").isNotNull())
    latest = s.groupBy("series").agg(F.max(F.struct("ts", "value")).alias("l"))
    return latest.select("series", F.col("l.ts").alias("ts"), F.col("l.value").alias("value"))


def threshold_band(value: Column, steps: Iterable[float] = (1, 2, 3)) -> Column:
    """How many of the threshold steps the value reaches."""
    band = F.lit(0)
    for s in steps:
        band = band + F.when(value >= s, 1).otherwise(0)
    return band.cast("int")


COUNTERS = r"_(total|sum)\z"


def hourly_rollup(samples: DataFrame) -> DataFrame:
    """One summary per series and UTC hour, with the increase of counters (named ``*_total`` or ``*_sum``).

    Samples of one time are one sample with the largest value. The samples are
    shuffled once, by series and hour. Growth within an hour comes from
    neighbouring samples; for the step from the hour before, only one row per
    hour is sorted by series. After a reset a counter adds its whole value.
    """
    named = with_series(samples).select("series", F.col("metric").rlike(COUNTERS).alias("counter"), "ts", "value",
                                        F.date_trunc("hour", "ts").alias("hour"))
    points = (named.repartition("series", "hour").groupBy("series", "hour", "ts", "counter").agg(F.max("value").alias("value")))
    order = Window.partitionBy("series", "hour").orderBy("ts")
    before = F.last("value", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))

    def growth(value: Column, earlier: Column) -> Column:
        return F.when(value < earlier, value).otherwise(value - earlier)

    value = F.when(F.col("value").isNotNull(), F.struct("ts", "value"))
    hours = points.withColumn("_step", growth(F.col("value"), before)).groupBy("series", "hour", "counter").agg(
        F.count("value").alias("samples"), F.count_if(F.col("value").isNull()).alias("failed"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"), F.avg("value").alias("avg_value"),
        F.min(value)["value"].alias("_first"), F.max(value)["value"].alias("last_value"), F.sum("_step").alias("_within"))
    earlier = Window.partitionBy("series").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    entry = growth(F.col("_first"), F.last("last_value", ignorenulls=True).over(earlier))
    increase = F.coalesce("_within", F.lit(0.0)) + F.coalesce(entry, F.lit(0.0))
    return hours.select("series", "hour", "samples", "failed", "min_value", "max_value", "avg_value", "last_value",
                        F.when(F.col("counter"), increase).alias("increase"))

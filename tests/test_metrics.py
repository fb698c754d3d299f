"""Counter rates, instant values, renaming and alert states on series built here."""

import datetime as dt

from pyspark.sql import functions as F

from bazaarflow.operators import alerts, jmx, metrics

T0 = dt.datetime(2026, 3, 10, 0, 0, 0)


def _samples(spark, points, metric="m_total", labels=None):
    labels = labels or {"job": "j", "instance": "a"}
    rows = [(metric, labels, T0 + dt.timedelta(seconds=s), v) for s, v in points]
    return spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, value double")


def test_rate_allows_for_a_reset(spark):
    s = metrics.with_series(_samples(spark, [(15, 100.0), (30, 130.0), (45, 10.0), (60, 40.0)]))
    t = T0 + dt.timedelta(seconds=60)
    grid = metrics.Grid(metrics._micros(t), 60 * metrics.MICROS, metrics._micros(t))
    rows = metrics.counter_rates(s, grid, 60).collect()
    assert len(rows) == 1 and round(rows[0].rate, 6) == 1.555556


def test_rate_needs_two_samples_and_ignores_repeats(spark):
    s = metrics.with_series(_samples(spark, [(10, 5.0), (10, 5.0)]))
    grid = metrics.Grid(metrics._micros(T0), 60 * metrics.MICROS, metrics._micros(T0 + dt.timedelta(minutes=2)))
    assert metrics.counter_rates(s, grid, 300).count() == 0


def test_value_at_uses_latest_sample_and_failed_scrapes(spark):
    s = metrics.with_series(_samples(spark, [(10, 1.0), (70, None), (130, 3.0), (130, 4.0)]))
    grid = metrics.Grid(metrics._micros(T0 + dt.timedelta(minutes=1)), 60 * metrics.MICROS,
                        metrics._micros(T0 + dt.timedelta(minutes=8)))
    got = {r.t: r.value for r in metrics.values_at(s, grid, 300).collect()}
    m = lambda k: T0 + dt.timedelta(minutes=k)
    assert got == {m(1): 1.0, m(3): 4.0, m(4): 4.0, m(5): 4.0, m(6): 4.0, m(7): 4.0}


def test_series_selection_matchers(spark):
    a = _samples(spark, [(1, 1.0)], "x", {"job": "j", "topic": "orders"})
    b = _samples(spark, [(1, 1.0)], "x", {"job": "j"})
    c = _samples(spark, [(1, 1.0)], "x", {"job": "k", "topic": "items"})
    df = a.unionByName(b).unionByName(c)
    assert metrics.select_series(df, "x", [("job", "=", "j"), ("topic", "!=", "")]).count() == 1
    assert metrics.select_series(df, "x", [("topic", "=~", "ord.*")]).count() == 1
    assert metrics.select_series(df, "x", [("topic", "=", "")]).count() == 1
    assert metrics.select_series(df, "x", [("topic", "=~", "rd")]).count() == 0


def _states(spark, values, hold=60, keep=60, op="lt"):
    rows = [("a", T0 + dt.timedelta(minutes=i), None if v is None else float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k string, t timestamp, value double")
    cond = (F.col("value") < 3) if op == "lt" else (F.col("value") == 0)
    evals = df.select("k", "t", "value", F.col("value").isNotNull().alias("has_value"), cond.alias("cond"))
    out = alerts.alert_states(evals, ["k"], hold, keep).orderBy("t").collect()
    return [r.state for r in out]


def test_alert_hold_keep_firing_and_no_data(spark):
    assert _states(spark, [3, 2, 2, 3, 3, None]) == ["normal", "pending", "firing", "firing", "normal", "no_data"]


def test_alert_short_breach_stays_pending(spark):
    assert _states(spark, [3, 2, 3, 2, 3]) == ["normal", "pending", "normal", "pending", "normal"]


def test_alert_breach_during_keep_firing_resumes(spark):
    got = _states(spark, [2, 2, 3, 2, 3, 3, 3], hold=60, keep=120)
    assert got == ["pending", "firing", "firing", "firing", "firing", "firing", "normal"]


def test_alert_no_data_restarts_from_normal(spark):
    assert _states(spark, [2, 2, None, 2, 2]) == ["pending", "firing", "no_data", "pending", "firing"]


def test_alert_without_keep_firing(spark):
    assert _states(spark, [1, 0, 0, 0, 1], keep=0, op="eq") == ["normal", "pending", "firing", "firing", "normal"]


def test_jmx_first_match_wins(spark):
    rules = spark.createDataFrame([
        (1, r"depot/(\w+):lane=(\d+);(\w+)=(\w+)#seen", "depot_$1_lane$2_seen_total", "COUNTER",
         {"$3": "$4"}, None, None),
        (2, r"depot/(\w+):lane=(\d+);crate=(\w+)#seen", "never_$3", "COUNTER", {}, None, None),
        (3, r"x<(.*)>", "X_$1", "GAUGE", {"k": "$1", "": "v"}, 5.0, None),
        (4, r"y", "y", "GAUGE", {}, None, 2.0),
    ], "rule_order int, pattern string, name string, type string, labels map<string,string>, value double, value_factor double")
    readings = spark.createDataFrame([
        ("j", "i", "depot/North:lane=4;crate=tea#seen", T0, 7.0),
        ("j", "i", "x<>", T0, 1.0), ("j", "i", "x<q>", T0, None), ("j", "i", "y", T0, 3.0), ("j", "i", "zz", T0, 1.0),
    ], "job string, instance string, attribute string, ts timestamp, value double")
    out = {r.attribute: r for r in jmx.normalize_metrics(readings, rules).collect()}
    first = out["depot/North:lane=4;crate=tea#seen"]
    assert first.metric == "depot_north_lane4_seen_total" and first.rule_order == 1
    assert first.labels == {"crate": "tea", "job": "j", "instance": "i"}
    assert out["x<>"].labels == {"job": "j", "instance": "i"} and out["x<>"].value == 5.0
    assert out["x<q>"].value is None and out["x<q>"].metric == "x_q"
    assert out["y"].value == 6.0
    assert "zz" not in out
    missed = jmx.unmatched_attributes(readings, rules).collect()
    assert [(r.attribute, r.readings, r.instances) for r in missed] == [("zz", 1, 1)]


def _state_machine(values, hold, keep):
    """The alert rules one minute at a time; a breach is a value below 3."""
    out, state, since, failed = [], "normal", None, None
    for minute, value in enumerate(values):
        now = minute * 60
        if value is None:
            state, since, failed = "no_data", None, None
        elif value < 3:
            failed = None
            if state != "firing":
                since = now if state != "pending" else since
                state = "firing" if now - since >= hold else "pending"
        elif state == "firing":
            failed = now if failed is None else failed
            state = "firing" if now - failed < keep else "normal"
        else:
            state = "normal"
        out.append(state)
    return out


def test_alert_states_match_a_state_machine(spark):
    import random
    draw = random.Random(5)
    for hold, keep in ((60, 60), (120, 180)):
        values = [draw.choice([2, 2, 2, 3, 3, None] if i % 50 < 40 else [2, 3]) for i in range(400)]
        assert _states(spark, values, hold, keep) == _state_machine(values, hold, keep)


def test_integer_text_takes_no_line_break(spark):
    from bazaarflow.functions.numbers import int_from_text
    df = spark.createDataFrame([("12",), ("12\n",), ("+7",)], "t string")
    assert [r[0] for r in df.select(int_from_text(F.col("t"))).collect()] == [12, None, 7]


def test_text_after_a_json_object_is_undecodable(spark):
    from bazaarflow.operators.messages import parsed_object
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} x', '{"a":1}] x', '{"a":1},2', '{"a":1},"b"', '[1]', '{"a":', '']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    good = [r.i for r in df.where(parsed_object(F.col("t")).isNotNull()).orderBy("i").collect()]
    assert good == [0, 1]

"""Grouped alert notices on a hand-made state timeline."""

import datetime as dt

from bazaarflow.operators.notifications import alert_notifications

T0 = dt.datetime(2026, 3, 10, 9, 0, 0)


def test_first_repeat_change_and_resolution(spark):
    rows = []
    for m in range(40):
        t = T0 + dt.timedelta(minutes=m)
        rows.append(("a", t, "firing" if 1 <= m <= 30 else "normal"))
        rows.append(("b", t, "firing" if 10 <= m <= 12 else "normal"))
    states = spark.createDataFrame(rows, "instance string, t timestamp, state string")
    got = [(r.sent_at, r.status, r.firing, r.resolved)
           for r in alert_notifications(states, "instance", "Down", summary="(instance %s)").orderBy("sent_at").collect()]
    at = lambda m, s=15: T0 + dt.timedelta(minutes=m, seconds=s)
    assert got == [
        (at(1), "firing", ["a"], []),
        (at(13), "firing", ["a"], ["b"]),
        (at(25), "firing", ["a"], []),
        (at(31), "resolved", [], ["a"]),
    ]


def test_message_text(spark):
    rows = [("x", T0 + dt.timedelta(minutes=m), "firing" if m < 3 else "normal") for m in range(10)]
    states = spark.createDataFrame(rows, "instance string, t timestamp, state string")
    msgs = [r.message for r in alert_notifications(states, "instance", "Down", summary="(instance %s)")
            .orderBy("sent_at").collect()]
    assert msgs == ["[FIRING] Down (instance x)", "[RESOLVED] Down (instance x)"]


def test_second_outage_gets_its_own_notice(spark):
    rows = [("x", T0 + dt.timedelta(minutes=m), "firing" if m < 4 or 8 <= m <= 30 else "normal") for m in range(45)]
    states = spark.createDataFrame(rows, "instance string, t timestamp, state string")
    got = [r.status for r in alert_notifications(states, "instance", "Down").orderBy("sent_at").collect()]
    assert got[:3] == ["firing", "resolved", "firing"] and got[-1] == "resolved"

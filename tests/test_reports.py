"""Reports over orders, prices, messages and samples, on small made-up rows and against plain Python."""

import datetime as dt
import itertools
import json
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bazaarflow.operators import baskets, metrics, prices, search
from bazaarflow.operators.asof import in_force
from bazaarflow.plans import messages
from tests.conftest import data_root
from tests.plain_decode import FRAMED, decode_all

UTC = dt.timezone.utc
FOLDERS = ["sf0.01", "odd"]


def at(minutes: float) -> dt.datetime:
    return dt.datetime(2026, 3, 1, tzinfo=UTC) + dt.timedelta(minutes=minutes)


def parsed(text):
    """The ISO time text as an instant, or None."""
    try:
        return dt.datetime.fromisoformat(text.removesuffix("Z")).replace(tzinfo=UTC) if "T" in text else None
    except (AttributeError, TypeError, ValueError):
        return None


@pytest.mark.parametrize("bucket_s", [60, 3600, 10 ** 6])
def test_value_in_force(spark, bucket_s):
    versions = [("a", at(0), 1), ("a", at(90), 2), ("a", at(90.5), None), ("a", at(500), 4), ("b", at(1000), 5), (None, at(0), 6), ("a", None, 7)]
    events = [("a", at(m)) for m in (-1, 0, 89, 90, 90.4, 91, 499, 500, 5000)] + [("b", at(999)), ("c", at(5)), (None, at(5)), ("a", None)]
    found = in_force(spark.createDataFrame(events, "k string, t timestamp"),
                     spark.createDataFrame(versions, "k string, s timestamp, v int"), "k", "t", "s", "v", bucket_s)

    def expected(key, time):
        known = [(s, v) for k, s, v in versions if key and time and k == key and s and s <= time]
        return max(known, key=lambda x: x[0])[1] if known else None

    rows = [(k, t, expected(k, t)) for k, t in events]
    got = [(r.k, r.t.astimezone(UTC) if r.t else None, r.v) for r in found.collect()]
    assert Counter(got) == Counter(rows)


def test_large_baskets_are_paired_in_blocks(spark):
    held = [list(range(1, 24)), [3, 5, 7], [5], list(range(10, 60, 3))]
    found = baskets.pair_counts(spark.createDataFrame([(p,) for p in held], "products array<int>"), block=4)
    expected = Counter(pair for p in held for pair in itertools.combinations_with_replacement(p, 2))
    assert {(r.product_id, r.companion_id): r.orders for r in found.collect()} == expected


def test_a_search_converts_once(spark):
    searches = spark.createDataFrame([("q", "u", at(0)), ("q", "u", at(0)), ("q", "v", at(0)), ("q", "u", at(70)), ("q", "u", None), ("r", "u", at(0))],
                                     "query string, user_id string, at timestamp")
    shown = spark.createDataFrame([("q", "1"), ("q", "2")], "query string, product_id string")
    bought = spark.createDataFrame([("u", "1", at(0)), ("u", "2", at(59)), ("u", "1", at(60)), ("v", "1", at(60)), ("v", "3", at(1)), ("u", "1", at(69.9))],
                                   "user_id string, product_id string, bought_at timestamp")
    found = {r.query: r for r in search.conversions(searches, shown, bought, window_s=3600).collect()}
    assert tuple(found["q"]) == ("q", 2, 5, 2, 0.4) and tuple(found["r"]) == ("r", 0, 1, 0, 0.0)


def test_hourly_increases_add_up_to_the_growth(spark):
    values = [(m, 5.0 * m) for m in range(0, 200, 7)] + [(m, 2.0 * (m - 200)) for m in range(200, 420, 9)] + [(250.5, None), (600, 1000.0)]
    rows = [("made_total", {"i": "1"}, at(m), v) for m, v in values] + [("made_total", {"i": "2"}, at(5), None), ("size", {}, at(5), 3.0)]
    found = metrics.hourly_rollup(spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, value double")).collect()
    own = [r for r in found if '"1"' in r.series]
    assert sum(r.increase for r in own) == 5.0 * 196 + 1000.0 and sum(r.failed for r in own) == 1
    assert [(r.samples, r.failed, r.last_value, r.increase) for r in found if '"2"' in r.series] == [(0, 1, None, 0.0)]
    assert [r.increase for r in found if r.series.startswith("size")] == [None]


def test_prices_do_not_depend_on_arrival(spark):
    rows = [("p", at(m), float(a), c, v) for m, a, c, v in [
        (0, 5, "X", 1), (1, 5, "X", 2), (3, 7, "X", 3), (2000, 7, "X", 1), (4000, 5, "X", 1), (4000, 6, "X", 0), (5000, 5, "Y", 9)]]
    found = [prices.price_history(spark.createDataFrame(order, "product_id string, valid_from timestamp, amount double, currency string, version int"))
             .orderBy("valid_from").collect() for order in (rows, rows[::-1])]
    assert found[0] == found[1]
    assert [(r.valid_from.astimezone(UTC), r.amount, r.currency, r.change) for r in found[0]] == [
        (at(0), 5, "X", None), (at(3), 7, "X", 2), (at(4000), 5, "X", -2), (at(5000), 5, "Y", None)]
    assert [r.valid_to for r in found[0]] == [r.valid_from for r in found[0]][1:] + [None]


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_health_matches_plain_python(spark, folder):
    d = os.path.join(data_root(), folder)
    outcomes, hours, copies = decode_all(d), defaultdict(Counter), set()
    lags = defaultdict(list)
    for r in sorted(pq.read_table(f"{d}/topic_log.parquet").to_pylist(), key=lambda r: r["offset"]):
        time = r["timestamp"].astimezone(UTC) if r["timestamp"].tzinfo else r["timestamp"].replace(tzinfo=UTC)
        hour = hours[key := (r["topic"], time.replace(minute=0, second=0, microsecond=0))]
        content = (r["topic"], r["partition"], r["key"], r["value"])
        m = outcomes.get((r["topic"], r["partition"], r["offset"]), {"outcome": None})
        hour["messages"] += 1
        hour["tombstones"] += r["value"] is None
        hour["bad"] += r["topic"] in FRAMED and m["outcome"] not in ("ok", "tombstone")
        hour["repeats"] += r["value"] is not None and content in copies
        copies.add(content)
        if m["outcome"] == "ok":
            made = parsed(json.loads(m["payload"]).get("updated_at" if "items" in r["topic"] else "timestamp"))
            lags[key] += [(time - made).total_seconds()] if made else []
    found = messages.topic_health_hourly(spark, d).collect()
    got = {(r.topic, r.hour.astimezone(UTC)): (r.messages, r.tombstones, r.bad, r.repeats, r.late,
                                             None if r.max_lag_seconds is None else round(r.max_lag_seconds, 6)) for r in found}
    assert got == {k: (*(c[n] for n in ("messages", "tombstones", "bad", "repeats")), sum(lag > 3600 for lag in lags[k]),
                       round(max(lags[k]), 6) if lags[k] else None) for k, c in hours.items()}

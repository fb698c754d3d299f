"""Properties over generated inputs: decoding undoes framing, tokens are well formed, rates of a steady counter."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from bazaarflow.functions.framing import frame
from bazaarflow.functions.text import tokens
from bazaarflow.operators import metrics
from bazaarflow.operators.messages import decode_messages

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

scalars = st.one_of(st.none(), st.booleans(), st.integers(-2**53, 2**53),
                    st.floats(allow_nan=False, allow_infinity=False, width=32), st.text(max_size=12))
values = st.recursive(scalars, lambda inner: st.one_of(st.lists(inner, max_size=3),
                                                        st.dictionaries(st.text(min_size=1, max_size=6), inner, max_size=3)),
                      max_leaves=8)
records = st.lists(st.dictionaries(st.text(min_size=1, max_size=6), values, max_size=4), min_size=1, max_size=6)


def _registry(spark):
    return spark.createDataFrame([(5, "x-value", 1, "JSON", '{"type": "object"}')],
                                 "schema_id int, subject string, version int, schema_type string, schema_json string") \
        .withColumn("registered_at", F.current_timestamp())


@SETTINGS
@given(records)
def test_decoding_undoes_framing(spark, recs):
    texts = [json.dumps(r, ensure_ascii=False) for r in recs]
    df = spark.createDataFrame([("t", 0, i, None, None, t) for i, t in enumerate(texts)],
                               "topic string, partition int, offset bigint, timestamp timestamp, key binary, text string")
    env = df.select("topic", "partition", "offset", "timestamp", "key", frame(F.lit(5), F.col("text")).alias("value"))
    out = {r.offset: r for r in decode_messages(env, _registry(spark), topics=None).collect()}
    for i, r in enumerate(recs):
        assert out[i].outcome == "ok" and out[i].schema_id == 5
        assert json.loads(out[i].payload) == r


@SETTINGS
@given(st.lists(st.text(max_size=40), min_size=1, max_size=5))
def test_tokens_are_stable_words(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    toks = df.select(tokens(F.col("t")).alias("x"))
    again = toks.select("x", tokens(F.array_join("x", " ")).alias("y")).collect()
    for row in again:
        assert row.x == row.y
        assert all(tok and not any(c.isspace() for c in tok) for tok in row.x)


@SETTINGS
@given(st.floats(0.1, 1000), st.integers(5, 30))
def test_rate_of_a_steady_counter_is_its_slope(spark, slope, every):
    t0 = dt.datetime(2026, 3, 10)
    rows = [("c_total", {"job": "j"}, t0 + dt.timedelta(seconds=s), float(slope * s)) for s in range(0, 1800, every)]
    s = metrics.with_series(spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, value double"))
    start = metrics._micros(t0 + dt.timedelta(minutes=10))
    grid = metrics.Grid(start, 60 * metrics.MICROS, start + 10 * 60 * metrics.MICROS)
    for r in metrics.counter_rates(s, grid, 300).collect():
        assert abs(r.rate - slope) < 1e-6 * max(1.0, slope)

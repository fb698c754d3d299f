import os

import pytest
from pyspark.sql import functions as F

from bazaarflow.functions.framing import frame
from bazaarflow.operators.messages import decode_messages
from bazaarflow.plans import messages
from tests.conftest import data_root
from tests.plain_decode import decode_all

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_decoding_matches_plain_python(spark, folder):
    d = os.path.join(data_root(), folder)
    if not os.path.isdir(d):
        pytest.skip(f"no {folder} tables")
    expected = decode_all(d)
    got = {(r.topic, r.partition, r.offset): r for r in messages.message_decode(spark, d).collect()}
    assert set(got) == set(expected)
    for key, exp in expected.items():
        row = got[key]
        assert row.outcome == exp["outcome"], (key, row.outcome, exp)
        assert row.schema_id == exp["schema_id"] and row.subject == exp["subject"], key
        assert row.payload == exp["payload"], key
    errors = {(r.topic, r.partition, r.offset): r.errors for r in messages.record_validation(spark, d).collect()}
    want = {k: v["errors"] for k, v in expected.items() if v["outcome"] in ("ok", "invalid")}
    assert errors == want


def _registry(spark):
    schema = ('{"type": "object", "properties": {"product_id": {"type": "string"}, "name": {"type": "string"}, '
              '"price": {"type": "object", "properties": {"amount": {"type": "number"}}}, '
              '"stock": {"type": "object", "properties": {"available": {"type": "integer"}}}, '
              '"items": {"type": "array", "items": {"type": "object", "properties": {"product_id": {"type": "string"}}}}}, '
              '"required": []}')
    return spark.createDataFrame([(258, "items-value", 1, "JSON", schema)],
                                 "schema_id int, subject string, version int, schema_type string, schema_json string") \
        .withColumn("registered_at", F.current_timestamp())


# Made-up payloads for the test, including deliberately broken JSON and bytes.
CASES = [
    ("ok", '{"product_id":"1","name":"Чай"}', 258),
    ("extra", '{"product_id":"1","extra":true}', 258),
    ("no_id", '{"name":"x"}', 258),
    ("int_id", '{"product_id":3}', 258),
    ("null_id", '{"product_id":null}', 258),
    ("broken", '{oops', 258),
    ("unknown", '{"product_id":"1"}', 999),
    ("whole", '{"stock":{"available":1.0},"price":{"amount":"12"}}', 258),
    ("nested", '{"items":[{"product_id":"1"},{"product_id":2},3]}', 258),
]


def test_hand_worked_messages(spark):
    rows = [("items", 0, i, None, None, text, sid) for i, (_, text, sid) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, key binary, "
                                     "text string, sid int")
    env = df.select("topic", "partition", "offset", "timestamp", "key", frame(F.col("sid"), F.col("text")).alias("value"))
    # Made-up envelopes: a tombstone, a short value, a wrong first byte and invalid UTF-8.
    extra = spark.createDataFrame(
        [("items", 0, 100, None, None, None), ("items", 0, 101, None, None, bytes([0, 0, 0, 1])),
         ("items", 0, 102, None, None, bytes([1, 0, 0, 1, 2, 123, 125])),
         ("items", 0, 103, None, None, bytes([0, 0, 0, 1, 2, 0xFF]))],
        "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary")
    out = {r.offset: r for r in decode_messages(env.unionByName(extra), _registry(spark)).collect()}
    names = {i: n for i, (n, _, _) in enumerate(CASES)}
    by_name = {names[o]: r for o, r in out.items() if o in names}
    assert by_name["ok"].outcome == "ok" and by_name["extra"].outcome == "ok"
    assert by_name["no_id"].outcome == "ok"
    assert by_name["int_id"].errors == ["type:product_id"]
    assert by_name["null_id"].errors == ["type:product_id"]
    assert by_name["broken"].outcome == "undecodable"
    assert by_name["unknown"].outcome == "unknown_contract" and by_name["unknown"].schema_id is None
    assert by_name["whole"].errors == ["type:price.amount"]
    assert by_name["nested"].errors == ["type:items[]", "type:items[].product_id"]
    assert out[100].outcome == "tombstone"
    assert out[101].outcome == "bad_frame" and out[102].outcome == "bad_frame"
    assert out[103].outcome == "undecodable"


def test_frame_header_bytes(spark):
    row = spark.range(1).select(frame(F.lit(258), F.lit("{}")).alias("v")).first()
    assert bytes(row.v) == bytes([0, 0, 0, 1, 2]) + b"{}"


def test_latest_contract_per_exact_subject(spark):
    from bazaarflow.operators.contracts import latest_contracts
    rows = [(1, "items-value", 1, "JSON", "{}"), (2, "items-value", 3, "JSON", '{"v": 3}'),
            (3, "items-value", 2, "JSON", "{}"), (4, "Items-value", 1, "JSON", "{}")]
    reg = spark.createDataFrame(rows, "schema_id int, subject string, version int, schema_type string, schema_json string") \
        .withColumn("registered_at", F.current_timestamp())
    got = {r.subject: (r.schema_id, r.version, r.schema_json) for r in latest_contracts(reg).collect()}
    assert got == {"items-value": (2, 3, '{"v": 3}'), "Items-value": (4, 1, "{}")}


def test_last_of_repeated_field_names_counts(spark):
    text = '{"product_id": "1", "product_id": "2"}'  # made up for the test
    rows = spark.createDataFrame([("items", 0, 1, text)], "topic string, partition int, offset long, text string").select(
        "topic", "partition", "offset", F.current_timestamp().alias("timestamp"), F.lit(None).cast("binary").alias("key"),
        frame(F.lit(258), F.col("text")).alias("value"))
    row = decode_messages(rows, _registry(spark)).select(
        "outcome", "payload", F.try_variant_get("record", "$.product_id", "string").alias("id")).first()
    assert tuple(row) == ("ok", text, "2")

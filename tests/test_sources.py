"""Readers, publishers and topic round trips over small files built here."""

import json
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from bazaarflow.operators import contracts, publishing
from bazaarflow.operators.messages import decode_messages
from bazaarflow.sources.archive import read_order_archive
from bazaarflow.sources.catalog import read_catalog
from bazaarflow.sources.topics import read_topic, write_topic
from tests.conftest import data_root
from tests.plain_decode import decode_all


def test_catalog_documents(spark):
    d = tempfile.mkdtemp(prefix="catalog-")
    docs = {"a.json": [{"product_id": "1", "name": "Чай", "tags": ["x", "y"], "price": {"amount": 1.5, "currency": "RUB"}},
                       {"product_id": None, "name": "no id"}],
            "b.json": [{"product_id": "2", "extra": True}]}
    for name, products in docs.items():
        with open(os.path.join(d, name), "w", encoding="utf-8") as fh:
            json.dump(products, fh, ensure_ascii=False, indent=2)
    rows = {r.name or r.product_id: r for r in read_catalog(spark, d).collect()}
    assert rows["Чай"].price.amount == 1.5 and rows["Чай"].tags == ["x", "y"]
    assert rows["Чай"].source_file.endswith("a.json") and rows["2"].source_file.endswith("b.json")
    assert len(rows) == 3


def test_order_archive_lines(spark):
    d = tempfile.mkdtemp(prefix="archive-")
    with open(os.path.join(d, "c1"), "w", encoding="utf-8") as fh:
        fh.write('{"order_id": "1", "customer_id": "c1", "items": [{"product_id": "10"}], "state": "Completed"}\n')
        fh.write("{'order_id': '2', 'customer_id': 'c1', 'items': [], 'state': 'Pending'}\n")
        # A Python repr line, as an archiver writing repr() instead of JSON would leave.
        fh.write("{'order_id': '3', 'customer_id': 'c1', 'email': None, 'paid': True}\n")
    open(os.path.join(d, "empty"), "w").close()
    good, bad = read_order_archive(spark, d)
    assert sorted(r.order_id for r in good.collect()) == ["1", "2"]
    assert [r.line.startswith("{'order_id': '3'") for r in bad.collect()] == [True]


def _contract():
    schema = {"type": "object", "properties": {"user_id": {"type": "string"}, "n": {"type": "integer"}},
              "required": ["user_id"]}
    return contracts.Contract(77, "t-value", 1, schema)


def test_framed_publish_round_trips_through_decoding(spark):
    df = spark.createDataFrame([("u1", 3), ("Юля", None), (None, 5)], "user_id string, n int")
    records = publishing.framed_records(df, _contract(), "t", key="user_id")
    good, bad = publishing.split_published(records, key="user_id")
    assert [r.reason for r in bad.collect()] == ["missing key"]
    env = good.select("topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                      F.current_timestamp().alias("timestamp"), "key", "value")
    registry = spark.createDataFrame([(77, "t-value", 1, "JSON", json.dumps(_contract().schema))],
                                     "schema_id int, subject string, version int, schema_type string, schema_json string") \
        .withColumn("registered_at", F.current_timestamp())
    decoded = decode_messages(env, registry, topics=None).collect()
    assert {r.outcome for r in decoded} == {"ok"}
    back = sorted((json.loads(r.payload).get("user_id"), json.loads(r.payload).get("n")) for r in decoded)
    assert back == [("u1", 3), ("Юля", None)]


def test_bare_json_and_topic_folder_round_trip(spark):
    out = tempfile.mkdtemp(prefix="topic-")
    df = spark.createDataFrame([("c1", 5)], "customer_id string, items_purchased bigint")
    recs = publishing.bare_json_records(df, "analytic-topic").select(
        "topic", F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"), "key", "value")
    write_topic(recs, out)
    back = read_topic(spark, out, topics=("analytic-topic",)).collect()
    assert [json.loads(bytes(r.value)) for r in back] == [{"customer_id": "c1", "items_purchased": 5}]


def test_conform_casts_by_position(spark):
    df = spark.createDataFrame([("a", 7)], "x string, y bigint")
    schema = StructType([StructField("customer_id", StringType()), StructField("items_purchased", IntegerType())])
    out = publishing.conform(df, schema)
    assert out.schema == schema and out.first().items_purchased == 7


def test_recommendations_publish_and_load(spark):
    from bazaarflow.plans import orders, publishing
    d = os.path.join(data_root(), "sf0.01")
    out = tempfile.mkdtemp(prefix="recs-")
    index = publishing.publish_recommendations(spark, d, f"{out}/topics", f"{out}/index")
    want = sorted((r.user_id, r.product_id) for r in orders.recommendation_publish(spark, d).collect())
    assert sorted((r.user_id, r.product_id) for r in index.collect()) == want
    again = publishing.publish_recommendations(spark, d, f"{out}/topics", f"{out}/index")
    assert again.count() == 2 * len(want)
    topic = read_topic(spark, f"{out}/topics")
    assert topic.select("partition", "offset").distinct().count() == topic.count() == 2 * len(want)
    ranked = publishing.publish_customer_ranking(spark, d, f"{out}/analytics")
    first = ranked.where("offset = 0").first()
    assert json.loads(bytes(first.value))["customer_id"] == orders.customer_ranking_publish(spark, d).where("position = 1").first().customer_id


def test_catalog_and_search_events_publish_then_decode(spark):
    from bazaarflow.operators.messages import decode_messages
    from bazaarflow.plans import publishing
    d = os.path.join(data_root(), "sf0.01")
    out = tempfile.mkdtemp(prefix="pub-")
    items = publishing.publish_catalog(spark, d, f"{out}/topics", f"{out}/q1")
    events = publishing.publish_search_events(spark, d, f"{out}/topics", f"{out}/q2")
    topic = read_topic(spark, f"{out}/topics")
    assert topic.count() == items.count() + events.count()
    assert topic.select("topic", "partition", "offset").distinct().count() == topic.count()
    per = {r.partition: (r.lo, r.hi, r.n) for r in topic.where("topic = 'items'").groupBy("partition")
           .agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.count("*").alias("n")).collect()}
    assert all(lo == 0 and hi == n - 1 for lo, hi, n in per.values())
    registry = spark.read.parquet(os.path.join(d, "contract_registry.parquet"))
    outcomes = {r.outcome for r in decode_messages(topic, registry).collect()}
    assert outcomes == {"ok"}
    keys = {bytes(r.key).decode() for r in topic.where("topic = 'items'").select("key").collect()}
    cat = spark.read.parquet(os.path.join(d, "catalog.parquet")).where("product_id IS NOT NULL")
    assert keys == {r.product_id for r in cat.select("product_id").distinct().collect()}


def test_offsets_continue_from_given_starts(spark):
    df = spark.createDataFrame([(f"k{i % 5}".encode(), f"v{i}".encode()) for i in range(40)], "key binary, value binary")
    starts = spark.createDataFrame([(0, 100), (1, 7)], "partition int, next_offset bigint")
    out = publishing.assign_offsets(df.withColumn("topic", F.lit("t")), 3, [F.col("value")], starts).collect()
    by_part = {}
    for r in out:
        by_part.setdefault(r.partition, []).append(r.offset)
    base = {0: 100, 1: 7, 2: 0}
    for p, offs in by_part.items():
        assert sorted(offs) == list(range(base[p], base[p] + len(offs)))
    same_key = {}
    for r in out:
        same_key.setdefault(bytes(r.key), set()).add(r.partition)
    assert all(len(parts) == 1 for parts in same_key.values())


def test_moderated_products_reach_their_index(spark):
    from bazaarflow.plans import streams
    d = os.path.join(data_root(), "sf0.001")
    passed = {(r.partition, r.offset): r.product_id for r in streams.catalog_moderation_stream(spark, d).collect()}
    index = streams.filtered_items_index_load(spark, d).collect()
    assert passed and len(index) == len(passed)
    assert {r.doc_id: r.product_id for r in index} == {
        f"filtered-items+{p}+{o}": product for (p, o), product in passed.items()}
    sent = {f"filtered-items+{topic[1]}+{topic[2]}": json.loads(m["payload"]) for topic, m in decode_all(d).items()
            if topic[0] == "items" and m["outcome"] == "ok"}
    for r in index:
        product, found = sent[r.doc_id], r.asDict(recursive=True)
        for name in set(found) - {"doc_id", "record_time"}:
            whole = product.get(name)
            assert found[name] == ({**dict.fromkeys(found[name]), **whole} if isinstance(whole, dict) else whole), name


def test_broken_catalog_document_is_kept(spark):
    d = tempfile.mkdtemp(prefix="broken-")
    # Made up for the test: the second document is cut off after its first product.
    texts = {"whole": '[{"product_id": "1"}, {"product_id": "2"}]', "cut": '[{"product_id": "3"}, {"produ'}
    for name, text in texts.items():
        with open(os.path.join(d, f"{name}.json"), "w") as f:
            f.write(text)
    rows = read_catalog(spark, d).collect()
    assert sorted(r.product_id for r in rows if r.broken_document is None) == ["1", "2"]
    assert [r.broken_document for r in rows if r.broken_document is not None] == [texts["cut"]]

"""Streaming jobs: equal to batch, resumable after a stop, and aware of new stop-list snapshots."""

import datetime as dt
import json
import os
import re
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bazaarflow.operators import messages, orders as order_ops
from bazaarflow.plans import metrics as metric_jobs, streams
from bazaarflow.sources.tables import load_table, stream_table
from bazaarflow.sources.topics import ENVELOPE_SCHEMA
from bazaarflow.streaming import archive, counts, mirror, series_alerts
from bazaarflow.streaming.common import read_committed, run_to_end, write_batch
from tests.conftest import data_root


def _split_topic_log(parts: int) -> tuple[str, list[str]]:
    """Copy the topic log into a folder of ``parts`` files; return the root and the files."""
    src = pq.read_table(os.path.join(data_root(), "sf0.01", "topic_log.parquet"))
    root = tempfile.mkdtemp(prefix="topics-")
    n = src.num_rows
    folders = []
    for i in range(parts):
        os.makedirs(os.path.join(root, "topic_log.parquet"), exist_ok=True)
        folders.append(os.path.join(root, "topic_log.parquet", f"part{i}.parquet"))
        pq.write_table(src.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), folders[-1])
    return root, folders


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_mirror_resumes_without_loss_or_duplicates(spark):
    tables = os.path.join(data_root(), "sf0.01")
    root, folders = _split_topic_log(2)
    staged = tempfile.mkdtemp(prefix="stage-")
    out = tempfile.mkdtemp(prefix="mirror-")
    os.rename(folders[1], os.path.join(staged, "part1"))
    run_to_end(mirror.mirror_topics(stream_table(spark, root, "topic_log", ENVELOPE_SCHEMA), f"{out}/sink", f"{out}/cp"))
    os.rename(os.path.join(staged, "part1"), folders[1])
    run_to_end(mirror.mirror_topics(stream_table(spark, root, "topic_log", ENVELOPE_SCHEMA), f"{out}/sink", f"{out}/cp"))
    cols = ["topic", "partition", "offset", "key", "value"]
    got = _rows(spark.read.parquet(f"{out}/sink"), cols)
    want = _rows(load_table(spark, tables, "topic_log").where(F.col("topic").isin(*mirror.MIRRORED_TOPICS)), cols)
    assert got == want


def test_running_counts_equal_batch_after_restart(spark):
    tables = os.path.join(data_root(), "sf0.01")
    root, folders = _split_topic_log(3)
    staged = tempfile.mkdtemp(prefix="stage-")
    for f in folders[1:]:
        os.rename(f, os.path.join(staged, os.path.basename(f)))
    out = tempfile.mkdtemp(prefix="counts-")
    registry = load_table(spark, tables, "contract_registry")
    for i in range(3):
        if i:
            os.rename(os.path.join(staged, os.path.basename(folders[i])), folders[i])
        run_to_end(counts.items_purchased_stream(stream_table(spark, root, "topic_log", ENVELOPE_SCHEMA), registry,
                                                 f"{out}/changes", f"{out}/cp"))
    got = _rows(counts.current_counts(spark, f"{out}/changes", ["customer_id"], "items_purchased",
                                      "customer_id string, items_purchased bigint"), ["customer_id", "items_purchased"])
    decoded = messages.decode_messages(load_table(spark, tables, "topic_log"), registry)
    ok = decoded.where("outcome = 'ok' AND topic = 'orders'").select(
        F.from_json("payload", "customer_id string, items array<struct<product_id:string>>").alias("o")).select("o.*")
    want = _rows(order_ops.items_purchased(ok), ["customer_id", "items_purchased"])
    assert got == want


def test_archive_reads_one_customer_from_one_bucket(spark):
    tables = os.path.join(data_root(), "sf0.01")
    archived = streams.order_archive_stream(spark, tables)
    n = archived.count()
    assert n == archived.select("partition", "offset").distinct().count()
    one = archived.groupBy("customer_id").count().orderBy(F.desc("count")).first().customer_id
    folder = archived.inputFiles()[0].replace("file:", "").rsplit("/bucket=", 1)[0]
    mine = archive.read_archive(spark, folder, one)
    assert mine.count() == archived.where(F.col("customer_id") == one).count()
    plan = mine._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*\(bucket#\d+ = \d+\)", plan)
    # Envelope times keep their microseconds.
    log = load_table(spark, tables, "topic_log").where("topic = 'orders'")
    assert _rows(archived, ["partition", "offset", "envelope_ts"]) == _rows(
        log.join(archived.select("partition", "offset"), ["partition", "offset"]), ["partition", "offset", "timestamp"])


ORDERS = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"


def _order_messages(spark, orders: list[tuple[int, str]]):
    """Framed order messages, made up for the test, of the given offsets and customers."""
    rows = [("orders", 0, offset, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), None, bytearray(b"\0\0\0\0\7" + json.dumps(
        {"order_id": str(offset), "customer_id": customer, "timestamp": "2026-03-01T00:00:00", "items": [{}]}).encode()))
        for offset, customer in orders]
    registry = spark.createDataFrame([(7, "orders-value", 1, "JSON", json.dumps({
        "type": "object", "required": ["order_id", "customer_id", "timestamp"], "properties": {
            **{n: {"type": "string"} for n in ("order_id", "customer_id", "email", "order_date", "state", "timestamp")},
            "items": {"type": "array", "items": {"type": "object", "properties": {
                n: {"type": "string"} for n in ("product_id", "name", "sku", "brand", "category", "index", "store_id", "description")}}}}}))],
        "schema_id int, subject string, version int, schema_type string, schema_json string").withColumn("registered_at", F.current_timestamp())
    return spark.createDataFrame(rows, ORDERS), registry


def _files(folder: str) -> int:
    return sum(f.startswith("part-") and f.endswith(".json") for _, _, names in os.walk(folder) for f in names)


def test_merged_archive_keeps_all_orders_in_few_files(spark):
    out, customers = tempfile.mkdtemp(prefix="archive-"), ["", " ", "a/b=c", "C1", "c1", "many", "many", "many"]
    written, root = [], f"{out}/log/topic_log.parquet"
    for batch in range(4):
        orders = [(batch * 100 + i, customers[i % len(customers)]) for i in range(100)]
        messages, registry = _order_messages(spark, orders)
        messages.coalesce(1).write.mode("append").parquet(root)
        run_to_end(archive.archive_orders(stream_table(spark, f"{out}/log", "topic_log", ENVELOPE_SCHEMA), registry,
                                          f"{out}/archive", f"{out}/bad", f"{out}/progress"))
        written += orders
        assert archive.merge_archive(spark, f"{out}/archive", rows_per_bucket=20)
        found = archive.read_archive(spark, f"{out}/archive")
        assert _rows(found, ["offset", "customer_id"]) == sorted(written)
    assert not archive.merge_archive(spark, f"{out}/archive")
    assert len(archive.read_archive(spark, f"{out}/archive").inputFiles()) < _files(f"{out}/archive")
    for customer in set(customers):
        mine = archive.read_archive(spark, f"{out}/archive", customer)
        assert [r.offset for r in mine.orderBy("offset").collect()] == [o for o, c in written if c == customer]
    # A customer with over a third of all orders is written as several files.
    own = archive.read_archive(spark, f"{out}/archive", "many", with_file=True).select("file").distinct().count()
    assert own > 1


@pytest.mark.parametrize("job", ["topic_mirror", "order_archive_stream", "items_purchased_stream",
                                 "product_counts_stream", "order_index_load", "search_event_index_load",
                                 "recommendation_index_load", "catalog_moderation_stream", "messages_in_rate_stream",
                                 "broker_count_alert_stream"])
def test_folder_of_parts_streams_like_one_file(spark, parts_dir, job):
    run = getattr(streams, job)
    one, many = run(spark, os.path.join(data_root(), "sf0.01")), run(spark, parts_dir)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    assert many.count() > 0 or job == "messages_in_rate_stream"


@pytest.fixture(scope="module")
def parts_dir(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    for name in ("topic_log", "metric_samples", "contract_registry", "stop_list"):
        load_table(spark, os.path.join(data_root(), "sf0.01"), name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def _write_product(path: str, pid: str, ts: dt.datetime, offset: int) -> None:
    """One framed items message (schema id 18) as a topic-log file."""
    payload = f'{{"product_id": "{pid}", "name": "n{pid}"}}'.encode()
    value = bytes([0, 0, 0, 0, 18]) + payload
    table = pa.table({
        "topic": pa.array(["items"]), "partition": pa.array([0], pa.int32()), "offset": pa.array([offset], pa.int64()),
        "timestamp": pa.array([ts], pa.timestamp("us", tz="UTC")), "key": pa.array([pid.encode()], pa.binary()),
        "value": pa.array([value], pa.binary())})
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(table, path)


def test_batches_are_written_once_and_orphans_ignored(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="sink-"), "sink")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_batch(df, out, 0)
    write_batch(df, out, 0)
    # Files of an attempt that never committed, as a failed task would leave them.
    df.withColumn("batch_id", F.lit(1).cast("bigint")).withColumn("attempt", F.lit("lost")) \
        .write.partitionBy("batch_id", "attempt").mode("append").parquet(out)
    write_batch(df.limit(1), out, 2)
    got = sorted((r.batch_id, r.k) for r in read_committed(spark, out, "k int, v string").collect())
    assert got == [(0, 1), (0, 2), (2, 1)]


def _scatter_samples(parts: int) -> str:
    """Copy the metric samples into ``parts`` files that each hold a random mix of times."""
    src = pq.read_table(os.path.join(data_root(), "sf0.01", "metric_samples.parquet"))
    order = list(range(src.num_rows))
    import random
    random.Random(7).shuffle(order)
    root = tempfile.mkdtemp(prefix="samples-")
    for i in range(parts):
        os.makedirs(os.path.join(root, "metric_samples.parquet"), exist_ok=True)
        pq.write_table(src.take(order[i::parts]), os.path.join(root, "metric_samples.parquet", f"part{i}.parquet"))
    return root


def test_metric_streams_equal_batch_with_late_samples(spark):
    from bazaarflow.streaming import metrics as metric_streams
    tables = os.path.join(data_root(), "sf0.01")
    root = _scatter_samples(4)
    schema = load_table(spark, tables, "metric_samples").schema
    out = tempfile.mkdtemp(prefix="mstream-")
    run_to_end(metric_streams.broker_count_stream(
        stream_table(spark, root, "metric_samples", schema, max_files_per_trigger=1),
        f"{out}/values", f"{out}/states", f"{out}/cp"))
    assert spark.read.parquet(f"{out}/states/_committed").count() == 4
    got = _rows(metric_streams.current_alert_states(spark, f"{out}/states", f"{out}/values"), ["t", "value", "state"])
    want = _rows(metric_jobs.broker_count_alert(spark, tables), ["t", "value", "state"])
    assert got == want
    run_to_end(metric_streams.rate_stream(
        stream_table(spark, root, "metric_samples", schema, max_files_per_trigger=1),
        "kafka_server_brokertopicmetrics_messagesin_total", ("instance",), f"{out}/rates", f"{out}/cp2",
        range_s=3600))
    got = _rows(metric_streams.current_rates(spark, f"{out}/rates"), ["labels", "t", "rate"])
    want = _rows(metric_jobs.messages_in_per_topic(spark, tables, range_s=3600), ["labels", "t", "rate"])
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert all(abs(g[2] - w[2]) < 1e-9 * max(1.0, abs(w[2])) for g, w in zip(got, want))


def test_alert_per_series_equals_batch_over_shuffled_parts(spark):
    """Samples arrive in random order; the stream is stopped and resumed between the parts."""
    tables, root, out = os.path.join(data_root(), "sf0.01"), _scatter_samples(4), tempfile.mkdtemp(prefix="alerts-")
    files, later = sorted(os.listdir(f"{root}/metric_samples.parquet")), tempfile.mkdtemp(prefix="later-")
    schema = load_table(spark, tables, "metric_samples").schema
    for name in files[1:]:
        os.rename(f"{root}/metric_samples.parquet/{name}", f"{later}/{name}")
    for name in files:
        if name != files[0]:
            os.rename(f"{later}/{name}", f"{root}/metric_samples.parquet/{name}")
        run_to_end(series_alerts.series_alert_stream(stream_table(spark, root, "metric_samples", schema), f"{out}/logs", f"{out}/progress"))
    columns = ["instance", "t", "value", "state"]
    got = _rows(series_alerts.current_series_states(spark, f"{out}/logs").fillna(-1, "value"), columns)
    want = _rows(metric_jobs.broker_down_alert(spark, tables).fillna(-1, "value"), columns)
    assert got == want and len({r[3] for r in want}) > 2


def test_series_alert_reaches_back_over_days(spark):
    """A broker, made up for the test, stays down for days while batches arrive in order; another goes silent."""
    out, begin = tempfile.mkdtemp(prefix="alerts-"), dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    schema = "metric string, labels map<string,string>, ts timestamp, value double"
    name = lambda i: {"job": "kafka-broker", "instance": i}
    for part in range(4):
        rows = [("up", name("down"), begin + dt.timedelta(hours=h), 0.0) for h in range(part * 15, part * 15 + 15)]
        rows += [("up", name("silent"), begin, 1.0)] if part == 0 else [("up", name("late"), begin + dt.timedelta(hours=2), 1.0)] if part == 3 else []
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{out}/in/metric_samples.parquet")
        run_to_end(series_alerts.series_alert_stream(stream_table(spark, f"{out}/in", "metric_samples"), f"{out}/logs", f"{out}/progress",
                                                     step_s=600, lookback_s=7200))
    columns = ["instance", "t", "value", "state"]
    got = _rows(series_alerts.current_series_states(spark, f"{out}/logs").fillna(-1, "value"), columns)
    want = _rows(metric_jobs.broker_down_alert(spark, f"{out}/in", step_s=600, lookback_s=7200).fillna(-1, "value"), columns)
    assert got == want

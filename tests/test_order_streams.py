"""Order streams give the same result in any order of arrival, also across restarts."""

import json
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from bazaarflow.plans import streams
from bazaarflow.sources.tables import load_table, stream_table
from bazaarflow.sources.topics import ENVELOPE_SCHEMA
from bazaarflow.streaming import bestsellers
from bazaarflow.streaming.common import run_to_end
from tests.conftest import data_root
from tests.plain_decode import decode_all


def expected_lists(d: str, k: int = 10) -> set:
    """Each day's bestsellers in plain Python."""
    times = {(r["topic"], r["partition"], r["offset"]): r["timestamp"] for r in pq.read_table(f"{d}/topic_log.parquet").to_pylist()}
    first = {}
    for (topic, partition, offset), m in decode_all(d).items():
        if topic == "orders" and m["outcome"] == "ok":
            record = json.loads(m["payload"])
            place = (times[topic, partition, offset], partition, offset)
            first[record["order_id"]] = min(first.get(record["order_id"], (place, record)), (place, record), key=lambda x: x[0])
    lines = Counter()
    for _, record in first.values():
        if "T" in record["timestamp"]:
            for line in record.get("items") or []:
                text = line.get("product_id") or ""
                if text.lstrip("+-").isdigit() and text.isascii():
                    lines[record["timestamp"][:10], int(text)] += 1
    days = {}
    for (day, product), n in lines.items():
        days.setdefault(day, []).append((-n, product))
    return {(day, rank, product, -n) for day, own in days.items() for rank, (n, product) in enumerate(sorted(own)[:k], 1)}


def lists_of(df) -> set:
    rows = df.collect()
    found = {(str(r.day), r.rank, r.product_id, r.lines) for r in rows}
    assert len(rows) == len(found)
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bestsellers_match_plain_python(spark, folder):
    d = os.path.join(data_root(), folder)
    assert lists_of(streams.daily_bestsellers_stream(spark, d)) == expected_lists(d)


def test_late_and_repeated_orders_correct_the_lists(spark):
    """Messages arrive newest first, in three runs of the stream."""
    d = os.path.join(data_root(), "sf0.01")
    log = pq.read_table(f"{d}/topic_log.parquet").sort_by([("timestamp", "descending")])
    root, out = tempfile.mkdtemp(prefix="topics-"), tempfile.mkdtemp(prefix="lists-")
    os.makedirs(f"{root}/topic_log.parquet")
    registry, size = load_table(spark, d, "contract_registry"), -(-log.num_rows // 3)
    for part in range(3):
        pq.write_table(log.slice(part * size, size), f"{root}/topic_log.parquet/{part}.parquet")
        run_to_end(bestsellers.bestsellers_stream(stream_table(spark, root, "topic_log", ENVELOPE_SCHEMA), registry,
                                                  f"{out}/counts", f"{out}/lists", f"{out}/progress"))
    assert lists_of(bestsellers.current_bestsellers(spark, f"{out}/lists")) == expected_lists(d)

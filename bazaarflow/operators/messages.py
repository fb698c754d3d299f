"""Decoding topic envelopes into typed, classified records.

Every framed message gets exactly one outcome, tested in this order:
``tombstone`` (null value), ``bad_frame`` (under 6 bytes or a first byte
other than 0), ``unknown_contract`` (schema id not in the registry),
``undecodable`` (not UTF-8 text of a JSON object), ``invalid`` (breaks its
contract) and ``ok``. Bad records are kept with their outcome instead of
stopping a job, so callers can quarantine them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from bazaarflow.functions.framing import frame_payload, frame_schema_id, has_frame, utf8_text
from bazaarflow.functions.times import parse_iso_utc
from bazaarflow.operators.contracts import load_contracts, resolve_contracts, with_validation
from bazaarflow.operators.sizing import computed_once, spread_for_cpu

FRAMED_TOPICS = ("items", "filtered-items", "orders", "client-search")
ENVELOPE = ("topic", "partition", "offset", "timestamp", "key", "value")


def drop_tombstones(envelopes: DataFrame) -> DataFrame:
    """Messages with a value; a null value deletes nothing and is ignored."""
    return envelopes.where(F.col("value").isNotNull())


def parsed_object(text: Column) -> Column:
    """The text as a variant if all of it is one JSON object, else null.

    The parser ignores what follows a complete value. So the text is parsed as
    the first of two array elements, and text after the object shows as a
    missing or wrong second one.
    """
    mark = F.md5(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    whole = ((F.try_variant_get(pair, "$[1]", "string") == mark)
             & F.try_variant_get(pair, "$[2]", "variant").isNull())
    return F.when(text.rlike(r"\A[ \t\n\r]*\{") & whole, F.try_variant_get(pair, "$[0]", "variant"))


def decode_messages(envelopes: DataFrame, registry: DataFrame,
                    topics: tuple[str, ...] | None = FRAMED_TOPICS) -> DataFrame:
    """Classify and decode framed messages.

    Keeps the envelope columns and adds ``schema_id``, ``subject``,
    ``version``, ``outcome``, ``payload`` (JSON text for ``invalid`` and
    ``ok``), ``record`` (the parsed variant) and ``errors`` (contract
    violations, empty when valid). Works on batch and streaming input. Of a
    field named twice in an object the last value counts, which is a setting of
    the session that this function turns on.
    """
    envelopes.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    contracts = load_contracts(registry)
    src = envelopes if topics is None else envelopes.where(F.col("topic").isin(*topics))
    src = spread_for_cpu(src)
    framed = has_frame(F.col("value"))
    staged = src.select(
        *ENVELOPE,
        F.when(framed, frame_schema_id(F.col("value"))).alias("raw_schema_id"),
        F.when(framed, utf8_text(frame_payload(F.col("value")))).alias("_text"),
    )
    resolved = resolve_contracts(staged, registry)
    text = F.col("_text")
    parsed = parsed_object(text)
    with_record = resolved.withColumn("record", parsed)
    checked = with_validation(with_record, "record", "schema_id", contracts)
    outcome = (F.when(F.col("value").isNull(), "tombstone")
               .when(F.col("raw_schema_id").isNull(), "bad_frame")
               .when(F.col("subject").isNull(), "unknown_contract")
               .when(F.col("record").isNull(), "undecodable")
               .when(F.size("errors") > 0, "invalid")
               .otherwise("ok"))
    decodable = F.col("record").isNotNull() & F.col("subject").isNotNull()
    result = F.struct(
        outcome.alias("outcome"),
        F.when(decodable, F.col("_text")).alias("payload"),
        F.when(decodable, F.col("record")).alias("record"),
        F.when(decodable, F.col("errors")).alias("errors"),
    )
    return computed_once(checked.select(*ENVELOPE, "schema_id", "subject", "version", result.alias("_r"))
                         .select(*ENVELOPE, "schema_id", "subject", "version", "_r.*"))


def split_malformed(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded messages into (good, bad); bad rows carry ``reason``.

    Tombstones belong to neither side.
    """
    good = decoded.where(F.col("outcome") == "ok")
    bad = (decoded.where(~F.col("outcome").isin("ok", "tombstone"))
           .withColumn("reason", F.col("outcome")))
    return good, bad


def message_outcomes(decoded: DataFrame) -> DataFrame:
    """The public view of decoding: one row per framed message."""
    return decoded.select("topic", "partition", "offset", "schema_id", "subject", "version",
                          "outcome", "payload")


def record_violations(decoded: DataFrame) -> DataFrame:
    """Each decodable message with its sorted list of contract violations."""
    return (decoded.where(F.col("outcome").isin("invalid", "ok"))
            .select("topic", "partition", "offset", "errors"))


def with_record_time(df: DataFrame, column: str = "record_time") -> DataFrame:
    """Stamp each record with its message's own envelope time."""
    return df.withColumn(column, F.col("timestamp"))


def payload_field(record: Column, name: str, kind: str = "string") -> Column:
    """A payload field as ``kind`` when it has exactly that JSON type, else null."""
    value = F.try_variant_get(record, f"$['{name}']", "variant")
    sv = F.schema_of_variant(value)
    if kind == "string":
        ok = sv == "STRING"
    elif kind == "bigint":
        ok = sv.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | sv.rlike(r"^DECIMAL\([0-9]+,0\)$")
    elif kind == "double":
        ok = sv.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | sv.startswith("DECIMAL")
    else:
        ok = F.lit(True)
    return F.when(ok, F.try_variant_get(value, "$", kind))


# The payload field that says when a record was made.
RECORD_TIMES = {"items": "updated_at", "filtered-items": "updated_at", "orders": "timestamp", "client-search": "timestamp"}


def first_copies(envelopes: DataFrame) -> DataFrame:
    """The first of all messages with the same key and value in a topic partition: ``topic, timestamp``.

    Keys and values are compared by their SHA-256 digests, so the shuffle
    carries no message. Messages without a value are left out.
    """
    content = [F.sha2("value", 256).alias("_value"), F.sha2("key", 256).alias("_key")]
    first = F.min(F.struct("offset", "timestamp")).alias("first")
    return (envelopes.filter("value IS NOT NULL").select("topic", "partition", "offset", "timestamp", *content)
            .groupBy("topic", "partition", "_value", "_key").agg(first).select("topic", "first.timestamp"))


def hourly_health(envelopes: DataFrame, registry: DataFrame, late_s: float = 3600) -> DataFrame:
    """Volume, bad and repeated messages and lateness of each topic and UTC hour.

    All messages with a value that are not the first copy of their content are
    ``repeats``, whenever the first came. ``late`` counts messages whose record
    was made over ``late_s`` seconds before. Topics without frames have no
    outcomes, so none of their messages is bad or late.
    """
    decoded = decode_messages(envelopes, registry, topics=None)
    made = F.lit(None).cast("string")
    for topic, field in RECORD_TIMES.items():
        made = F.when(F.col("topic") == topic, payload_field(F.col("record"), field)).otherwise(made)
    lag = (F.unix_micros("timestamp") - F.unix_micros(parse_iso_utc(made))) / 1_000_000
    hour = F.date_trunc("hour", "timestamp").alias("hour")
    bad = F.col("topic").isin(*FRAMED_TOPICS) & ~F.col("outcome").isin("ok", "tombstone")
    seen = decoded.select("topic", hour, F.col("value").isNull().alias("tombstone"), bad.alias("bad"),
                          F.when(F.col("outcome") == "ok", lag).alias("lag"))
    volume = seen.groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("tombstone").alias("tombstones"), F.count_if("bad").alias("bad"),
        F.count_if(F.col("lag") > late_s).alias("late"), F.max("lag").alias("max_lag_seconds"))
    firsts = first_copies(envelopes).groupBy("topic", hour).agg(F.count(F.lit(1)).alias("firsts"))
    repeats = F.col("messages") - F.col("tombstones") - F.coalesce("firsts", F.lit(0))
    return volume.join(firsts, ["topic", "hour"], "left").select(
        "topic", "hour", "messages", "tombstones", "bad", repeats.alias("repeats"), "late", "max_lag_seconds")

"""Removing byte strings that occur more than once in a corpus.

A byte goes if a string of ``length`` bytes that covers it also starts at any
other place. Suffix arrays find such strings, but no machine can hold one of
the whole corpus. So places that can't repeat are ruled out first:

1. Every window of ``length`` bytes has an anchor, the smallest hash of the half
   as long strings in it. Equal windows have equal anchors, so only windows
   whose anchor occurs twice in the corpus can repeat.
2. Neighbouring windows with the same repeated anchor form a piece. Pieces that
   are equal as a whole repeat as a whole, and are compared no further.
3. The other pieces of an anchor meet in one task. It cuts them down to the runs
   of windows whose hash occurs twice there, builds a suffix array of these runs
   (see ``suffixes``) and marks the windows that equal a neighbour in it.

An anchor with very many different pieces, such as a common passage in ever
new surroundings, is split further: its windows are counted one by one, each by
its own hash, in a distributed aggregation.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField, StructType)

from bazaarflow.llm.suffixes import suffix_array
from bazaarflow.llm.texts import pieces, with_text_columns
from bazaarflow.session import run_folder

LENGTH = 200
# Bytes of pieces that are searched together and by one task, and different pieces of an anchor that may meet.
ARRAY_BYTES, TASK_BYTES, ARRAY_PIECES = 400_000, 4_000_000, 8000

_random = np.random.default_rng(6)
_BYTES = _random.integers(1, 1 << 63, 256, np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each place on; the array ends where they no longer fit."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    power = np.cumprod(np.full(len(data), _STEP, np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * power)])
    found = total[size:] - total[:-size]
    found *= np.cumprod(np.full(len(found), _BACK, np.uint64))
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(29))


def sliding(values: np.ndarray, size: int, of=np.minimum) -> np.ndarray:
    """Minimum (or another such function) of each run of ``size`` values."""
    held = 1
    while held * 2 <= size:
        values = of(values[:-held], values[held:])
        held *= 2
    return of(values[:len(values) - (size - held)], values[size - held:]) if held < size else values


def anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor of every window (0 where it crosses the end of a text), and the places and hashes of anchor strings."""
    half, none = length // 2, np.zeros(0, np.uint64)
    if len(data) < length:
        return none, none.astype(np.int64), none
    hashes = window_hashes(data, half)
    windows = sliding(hashes, length - half + 1)
    for end in ends.tolist():
        windows[max(0, end - length + 1):end] = 0
    reach = length - half
    spread = np.concatenate([np.zeros(reach, np.uint64), windows, np.zeros(reach, np.uint64)])
    at = np.flatnonzero(sliding(spread, reach + 1, np.maximum)[:len(hashes)] == hashes)
    return windows, at, hashes[at]


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts], dtype=np.int64)


FEATURES = StructType([StructField("n_bytes", LongType()), StructField("text_key", StringType()),
                       StructField("sha256", StringType()), StructField("anchors", ArrayType(LongType()))])


def _features(length: int):
    def compute(texts: list[str]) -> list:
        coded = [t.encode("utf-8") for t in texts]
        data, ends = _joined(coded)
        _, at, hashes = anchors(data, ends, length)
        cuts = np.searchsorted(at, ends)
        own = np.split(hashes.view(np.int64), cuts[:-1])
        return [[len(c) for c in coded], [xxhash.xxh3_128_hexdigest(c) for c in coded],
                [hashlib.sha256(c).hexdigest() for c in coded], own]
    return compute


PIECES = "row bigint, anchor bigint, piece bigint, start int, twice boolean, content binary"


def _cut(length: int):
    """Pieces of the texts: runs of windows that share an anchor which the corpus repeats."""
    def run(batches):
        for batch in batches:
            rows, wanted = batch.column(0).to_pylist(), batch.column(2)
            for i, text in enumerate(batch.column(1)):
                data = np.frombuffer(text.as_py().encode("utf-8"), np.uint8)
                windows, _, hashes = anchors(data, np.array([len(data)]), length)
                repeated = wanted[i].values.to_numpy(zero_copy_only=False).view(np.uint64)
                seen, times = np.unique(hashes, return_counts=True)
                twice = set(seen[times > 1].tolist())
                starts = np.flatnonzero(np.append(True, windows[1:] != windows[:-1]))
                stops = np.append(starts[1:], len(windows))
                good = np.isin(windows[starts], repeated) & (windows[starts] != 0)
                found = []
                for start, stop in zip(starts[good].tolist(), stops[good].tolist()):
                    # Only periodic texts have longer runs; they are cut to stay small.
                    for begin in range(start, stop, 4 * length):
                        content = data[begin:min(stop, begin + 4 * length) + length - 1].tobytes()
                        value = int(windows[start])
                        found.append((value, content, begin, value in twice))
                if found:
                    yield pa.RecordBatch.from_arrays([
                        pa.array([rows[i]] * len(found), pa.int64()),
                        pa.array(np.array([f[0] for f in found], np.uint64).view(np.int64)),
                        pa.array(np.array([xxhash.xxh3_64_intdigest(f[1]) for f in found], np.uint64).view(np.int64)),
                        pa.array([f[2] for f in found], pa.int32()), pa.array([f[3] for f in found]),
                        pa.array([f[1] for f in found], pa.binary())],
                        names=["row", "anchor", "piece", "start", "twice", "content"])
    return run


def likely_runs(contents: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """Runs of windows whose hash occurs more than once: string, first window and end of the run."""
    data, ends = _joined(contents)
    hashes = window_hashes(data, length)
    fits = np.zeros(len(data) + 1, bool)
    for end, content in zip(ends.tolist(), contents):
        fits[end - len(content):max(end - len(content), end - length + 1)] = True
    places = np.flatnonzero(fits[:len(hashes)])
    _, ids, counts = np.unique(hashes[places], return_inverse=True, return_counts=True)
    places = places[counts[ids] > 1]
    if not len(places):
        return []
    string = np.searchsorted(ends, places, "right")
    first = np.flatnonzero(np.append(True, (np.diff(places) > 1) | (np.diff(string) > 0)))
    last = np.append(first[1:], len(places)) - 1
    begins = np.concatenate([np.zeros(1, np.int64), ends])[string[first]]
    return list(zip(string[first].tolist(), (places[first] - begins).tolist(), (places[last] + 1 - begins).tolist()))


def repeated_windows(contents: list[bytes], length: int) -> list[list[int]]:
    """For each string, where windows start that occur at another place in any of the strings.

    Only runs of windows that may repeat go into the suffix array, each distinct
    one once: copies of a run repeat as a whole.
    """
    runs: dict[bytes, list[tuple[int, int]]] = {}
    for string, start, stop in likely_runs(contents, length):
        runs.setdefault(contents[string][start:stop + length - 1], []).append((string, start))
    found: list[list[int]] = [[] for _ in contents]
    if not runs:
        return found
    for (run, places), marks in zip(runs.items(), _equal_neighbours(list(runs), length)):
        windows = range(len(run) - length + 1) if len(places) > 1 else marks
        for string, start in places:
            found[string] += [start + w for w in windows]
    return [sorted(own) for own in found]


def _equal_neighbours(strings: list[bytes], length: int) -> list[list[int]]:
    """For each string, the windows that equal a neighbour in the suffix array of all strings."""
    text: list[int] = []
    for string in strings:
        text.extend(b + 2 for b in string)
        text.append(1)
    order = np.array(suffix_array([*text, 0]))
    data = b"\x00".join(strings) + b"\x00"
    lengths = np.array([len(s) + 1 for s in strings])
    ends = np.cumsum(lengths)
    fits = np.zeros(len(order), bool)
    for end, size in zip(ends.tolist(), lengths.tolist()):
        fits[end - size:max(end - size, end - length)] = True
    pair = np.flatnonzero(fits[order[:-1]] & fits[order[1:]])
    marked = set()
    for a, b in zip(order[pair].tolist(), order[pair + 1].tolist()):
        if data[a:a + length] == data[b:b + length]:
            marked.update((a, b))
    every = np.array(sorted(marked), np.int64)
    parts = np.split(every, np.searchsorted(every, ends[:-1]))
    return [(part - start).tolist() for part, start in zip(parts, ends - lengths)]


MARKS = "piece bigint, starts array<int>"


def _array_marks(length: int):
    def run(table: pa.Table) -> pa.Table:
        keys, contents = table.column("piece").to_pylist(), table.column("content").to_pylist()
        return pa.table({"piece": pa.array(keys, pa.int64()),
                         "starts": pa.array(repeated_windows(contents, length), pa.list_(pa.int32()))})
    return run


def _single_windows(length: int):
    def run(batches):
        for batch in batches:
            for key, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                hashes = window_hashes(np.frombuffer(content, np.uint8), length).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([key] * len(hashes), pa.int64()), pa.array(hashes),
                                                  pa.array(np.arange(len(hashes), dtype=np.int32))],
                                                 names=["piece", "window", "start"])
    return run


def _kept(length: int):
    """Remove the marked windows from each text."""
    def run(batches):
        for batch in batches:
            out = []
            for row, text, marks in zip(*(batch.column(i).to_pylist() for i in range(3))):
                data = np.frombuffer(text.encode("utf-8"), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                for mark in marks:
                    begin = np.array(mark["starts"], np.int64) + mark["start"] if mark["starts"] is not None else \
                        np.arange(mark["start"], mark["start"] + mark["size"] - length + 1)
                    np.add.at(edges, begin, 1)
                    np.add.at(edges, begin + length, -1)
                gone = np.cumsum(edges[:-1]) > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((row, int(gone.sum()), spans, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()))], names=["row", "_removed", "_spans", "_kept"])
    return run


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """What stays of every text: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.

    Texts are taken as UTF-8 bytes (null: none) and matches never cross texts.
    All strings are judged on the input. ``n_spans`` counts the runs removed and
    ``kept_sha256`` is the digest of the remaining bytes. Repeated rows are
    copies of each other.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "repeats")
    with_text_columns(documents.select("doc_id", "text"), _features(length), FEATURES, keep=["doc_id"]).withColumn(
        "row", F.monotonically_increasing_id()).write.parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")

    # Copies of a whole text repeat entirely; one of them stands for all in the search.
    texts = (features.filter(F.col("n_bytes") >= length).groupBy("text_key")
             .agg(F.min("row").alias("row"), (F.count(F.lit(1)) > 1).alias("copied")))
    strings = features.join(texts.select("row"), "row", "left_semi").select("row", F.explode("anchors").alias("anchor"))
    often = strings.groupBy("anchor").count().filter("count > 1").select("anchor")
    wanted = (strings.join(often, "anchor").groupBy("row").agg(F.collect_set("anchor").alias("_anchors"))
              .join(features.select("row", F.col("doc_id").alias("_id"), F.col("sha256").alias("_sha")), "row"))
    (documents.select("doc_id", F.col("text").cast("string").alias("text"))
     .join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.sha2(F.col("text").cast("binary"), 256) == F.col("_sha")))
     .dropDuplicates(["row"]).select("row", "text", "_anchors").write.parquet(f"{folder}/texts"))
    candidates = spark.read.parquet(f"{folder}/texts")
    candidates.mapInArrow(_cut(length), PIECES).write.parquet(f"{folder}/pieces")
    found = spark.read.parquet(f"{folder}/pieces").join(texts.select("row", "copied"), "row")

    different = (found.groupBy("anchor", "piece").agg(
        ((F.count(F.lit(1)) > 1) | F.max("copied")).alias("whole"), F.max("twice").alias("twice"),
        F.max(F.length("content")).alias("size")))
    per_anchor = different.groupBy("anchor").agg(F.count(F.lit(1)).alias("_n"), F.sum("size").alias("_bytes"),
                                                 F.min("whole").alias("_settled"), F.max("twice").alias("_twice"))
    open_anchors = per_anchor.filter("NOT _settled AND (_n > 1 OR _twice)").select("anchor", "_n", "_bytes").checkpoint()
    total = open_anchors.filter(F.col("_n") <= ARRAY_PIECES).agg(F.sum("_bytes")).first()[0] or 0
    # Copies of a piece go first, so that a common passage is one row when anchors meet.
    compared = found.select("anchor", "piece", "content").dropDuplicates(["piece"]).join(open_anchors, "anchor")
    arrays = (compared.filter(F.col("_n") <= ARRAY_PIECES)
              .withColumn("_array", F.pmod(F.xxhash64("anchor"), F.lit(total // ARRAY_BYTES + 1)))
              .select("_array", "piece", "content").repartition(total // TASK_BYTES + 1, "_array").groupBy("_array").applyInArrow(_array_marks(length), MARKS))
    single = (compared.filter(F.col("_n") > ARRAY_PIECES).select("piece", "content")
              .mapInArrow(_single_windows(length), "piece bigint, window bigint, start int"))
    common = single.groupBy("window").count().filter("count > 1").select("window")
    counted = single.join(common, "window").groupBy("piece").agg(F.collect_list("start").alias("starts"))
    marks = arrays.union(counted).filter("size(starts) > 0")

    places = (found.select("row", "piece", "anchor", "start", F.length("content").alias("size"))
              .join(different.select("anchor", "piece", "whole"), ["anchor", "piece"]).join(marks, "piece", "left")
              .filter("whole OR starts IS NOT NULL")
              .groupBy("row").agg(F.collect_list(F.struct(
                  "start", "size", F.when(~F.col("whole"), F.col("starts")).alias("starts"))).alias("marks")))
    changed = (candidates.select("row", "text").join(places, "row").select("row", "text", "marks")
               .mapInArrow(_kept(length), "row bigint, _removed bigint, _spans bigint, _kept string"))
    copied = F.coalesce("copied", F.lit(False))
    return (features.join(texts.select("text_key", "copied"), "text_key", "left").join(changed, "row", "left")
            .select("doc_id", "n_bytes",
                    F.when(copied, F.col("n_bytes")).otherwise(F.coalesce("_removed", F.lit(0))).alias("n_removed"),
                    F.when(copied, 1).otherwise(F.coalesce("_spans", F.lit(0))).cast("long").alias("n_spans"),
                    F.when(copied, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.coalesce("_kept", "sha256"))
                    .alias("kept_sha256")))

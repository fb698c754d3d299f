"""Repairing the structure of chat conversations.

Turns are range-partitioned and sorted by conversation and turn, so a very long
conversation lies in several segments, each of the size of a partition. Segments
are repaired side by side (see ``turn_repair``). Only a segment's first and last
conversation can continue elsewhere. For those, each segment gives its costs
between states. The driver joins these small matrices, at most two a segment,
and tells each segment in which state it starts and what lies behind it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from bazaarflow.llm import turn_repair as repair
from bazaarflow.session import run_folder

SPACE = " \t\n\x0b\f\r"
SPLITTER_CHARS = 32


def _ordered(conversations: DataFrame) -> DataFrame:
    """Turns in order: ``place`` rises with it, ``segment`` is the partition that holds the turn."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"),
                                F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), text.alias("text"))
    return (rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, SPLITTER_CHARS))
            .sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("*", F.monotonically_increasing_id().alias("place"), F.spark_partition_id().alias("segment")))


def _with_faults(turns: DataFrame) -> DataFrame:
    """Each turn's place with its fault and symbol; no texts."""
    bare = F.rtrim("text", F.lit(SPACE))
    seen = turns.select("conv_id", "segment", "place", "role", F.sha2(F.col("text").cast("binary"), 256).alias("said"),
                        (bare == "").alias("blank"), (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    # Joined by place, which is unique, so a sentence that is said very often makes no large group.
    first = (seen.filter("NOT blank").groupBy("conv_id", "role", "said").agg(F.min("place").alias("place"))
             .select("place", F.lit(True).alias("first")))
    fault = (F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate")
             .when(F.col("truncated"), "truncated"))
    role = F.lit(repair.OTHER_ROLE)
    for initial, code in repair.ROLES.items():
        role = F.when(F.substring("role", 1, 1) == initial, code).otherwise(role)
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), repair.REMOVED)
              .otherwise(2 * role + F.when(F.col("fault") == "truncated", 1).otherwise(0)))
    return (seen.join(first, "place", "left").withColumn("fault", fault)
            .select("conv_id", "segment", "place", "fault", symbol.cast("int").alias("symbol")))


def _conversations(table: pa.Table) -> Iterator[tuple[object, np.ndarray, np.ndarray]]:
    """Id, places and symbols of each conversation of a segment, in order."""
    table = table.sort_by("place")
    ids, places, symbols = (table.column(c) for c in ("conv_id", "place", "symbol"))
    codes = np.unique(ids.combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy(), return_inverse=True)[1]
    starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])).tolist()
    for start, end in zip(starts, [*starts[1:], len(codes)]):
        yield ids[start].as_py(), places[start:end].to_numpy(), symbols[start:end].to_numpy()


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _per_segment(symbols: DataFrame, compute: Callable[[int, list], list[tuple]], schema: str) -> DataFrame:
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_batch(compute(key[0].as_py(), list(_conversations(table))), arrow)])

    return symbols.groupBy("segment").applyInArrow(run, schema)


def _continued(symbols: DataFrame, id_type: DataType) -> dict[tuple[int, object], tuple[int, tuple]]:
    """For conversations in several segments: by segment and id, the first state and the costs behind the segment."""
    def edges(segment: int, found: list) -> list[tuple]:
        return [(segment, conv, [c for row in repair.transition(repair.run_lengths(own.tolist())) for c in row])
                for conv, _, own in {0: found[0], len(found) - 1: found[-1]}.values()]

    kind = id_type.simpleString()
    rows = _per_segment(symbols, edges, f"segment int, conv_id {kind}, costs array<bigint>").collect()
    parts: dict[object, list] = {}
    for r in sorted(rows, key=lambda r: r.segment):
        parts.setdefault(r.conv_id, []).append((r.segment, tuple(tuple(r.costs[i:i + 4]) for i in range(0, 16, 4))))
    behind = {}
    for conv, own in parts.items():
        costs = repair.END
        for segment, matrix in reversed(own) if len(own) > 1 else ():
            behind[segment, conv] = costs
            costs = repair.before(matrix, costs)

    # Which state a segment ends in depends on the one it starts in, and on its edits.
    def ends(segment: int, found: list) -> list[tuple]:
        return [(segment, conv, [repair.cheapest_edits(repair.run_lengths(own.tolist()), state, behind[segment, conv])[1]
                                 for state in repair.STATES])
                for conv, _, own in found if (segment, conv) in behind]

    if not behind:
        return {}
    rows = _per_segment(symbols, ends, f"segment int, conv_id {kind}, ends array<int>").collect()
    reached = {(r.segment, r.conv_id): r.ends for r in rows}
    found = {}
    for conv, own in parts.items():
        state = repair.START
        for segment, _ in own if len(own) > 1 else ():
            found[segment, conv] = (state, behind[segment, conv], segment == own[-1][0])
            state = reached[segment, conv][state]
    return found


EDITS = "place bigint, part int, edit string, new_role string"


def _edited(conv: object, places: np.ndarray, symbols: np.ndarray, state: int, after: tuple, last: bool) -> list[tuple]:
    """One row for each turn and inserted turn of a conversation's segment."""
    edits, end = repair.cheapest_edits(repair.run_lengths(symbols.tolist()), state, after)
    found, at, inserted = [], 0, []
    for edit in edits:
        to = repair.NEXT[state]
        if edit == "K" and state == repair.START and symbols[at] // 2 == repair.ROLES["s"]:
            to = repair.SYSTEM
        if edit == "I":
            inserted.append(repair.NAMES[to])
        else:
            found += [(int(places[at]), k - len(inserted), "I", role) for k, role in enumerate(inserted)]
            found.append((int(places[at]), 0, edit, repair.NAMES[to] if edit == "R" else None))
            at, inserted = at + 1, []
        state = state if edit == "D" else to
    for k in range(repair.closing_inserts(end) if last else 0):
        state = repair.NEXT[state]
        found.append((int(places[-1]), k + 1, "I", repair.NAMES[state]))
    return found


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """Every turn with its cheapest edit, and the turns that are inserted.

    ``conversations`` has ``conv_id, turn, role, text``; further columns are
    ignored. Turns are taken by ``turn`` (nulls first, ties by role and text). The
    result has ``conv_id, turn, role, text, fault, edit, new_role`` and ``place,
    part``, by which a conversation's turns are ordered. ``fault`` is the first of
    ``blank``, ``duplicate`` (role and text said before) and ``truncated`` that
    holds. ``edit`` is K (kept), R (relabelled), D (deleted) or I (inserted);
    ``new_role`` is the role afterwards, null for deleted turns. Inserted turns
    have null in ``turn`` and ``role`` and an empty text. A null role or text
    counts as empty, repeated rows are duplicates, texts are taken whole, and an
    empty table gives an empty result.
    """
    folder = run_folder(conversations.sparkSession, "conversations")
    spark, id_type = conversations.sparkSession, conversations.schema["conv_id"].dataType
    _ordered(conversations).write.parquet(f"{folder}/turns")
    turns = spark.read.parquet(f"{folder}/turns")
    _with_faults(turns).write.parquet(f"{folder}/symbols")
    symbols = spark.read.parquet(f"{folder}/symbols")
    continued = _continued(symbols, id_type)

    def edit(segment: int, found: list) -> list[tuple]:
        return [row for conv, places, own in found for row in _edited(
            conv, places, own, *continued.get((segment, conv), (repair.START, repair.END, True)))]

    edits = _per_segment(symbols.select("conv_id", "segment", "place", "symbol"), edit, EDITS)
    own = F.col("part") == 0
    return (turns.join(symbols.select("place", "fault"), "place").join(edits, "place").select(
        "conv_id", F.when(own, F.col("turn")).alias("turn"), F.when(own, F.col("role")).alias("role"),
        F.when(own, F.col("text")).otherwise("").alias("text"), F.when(own, F.col("fault")).alias("fault"), "edit",
        F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role")).alias("new_role"), "place", "part"))


class _Report:
    """What is known of one conversation after its turns so far."""

    def __init__(self, conv: object):
        self.conv, self.audit, self.digest, self.said = conv, [], hashlib.sha256(), False
        self.least = self.most = self.initial = None
        self.turns = self.illegal = self.cost = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)

    def add(self, turn: int | None, role: str | None, text: str, fault: str | None, edit: str, new_role: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": repair.RELABEL, "D": repair.DELETE, "I": repair.INSERT}[edit]
        if edit != "I":
            if turn is not None and turn != self.most:
                self.least, self.most, self.turns = turn if self.least is None else self.least, turn, self.turns + 1
            self.illegal += self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au")
            self.initial = role[:1]
            if fault:
                self.faults[fault] += 1
            self.cost += repair.TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "D":
            self.digest.update(f"{chr(10) if self.said else ''}{new_role}:{text}".encode())
            self.said = True

    def row(self) -> tuple:
        gaps = self.most - self.least + 1 - self.turns if self.turns else 0
        return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


REPORT = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
          "repaired_sha256 string")


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``repaired_turns``: its faults, the cost and letters of its edits, and a digest.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles
    don't follow each other. ``repaired_sha256`` is the digest of the repaired
    ``role:text`` lines. A digest needs all lines in order, so each conversation
    is read by one task, turn by turn and without being held.
    """
    columns = ["turn", "role", "text", "fault", "edit", "new_role"]
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {REPORT}"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        report = None
        for batch in batches:
            done = []
            for conv, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if report is None or report.conv != conv:
                    done += [report.row()] if report else []
                    report = _Report(conv)
                report.add(*turn)
            yield _batch(done, arrow)
        if report:
            yield _batch([report.row()], arrow)

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
            .select("conv_id", *columns).mapInArrow(run, schema))

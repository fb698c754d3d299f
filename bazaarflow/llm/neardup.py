"""Near-duplicate documents by MinHash, with odd sketches for verification.

1. Every text becomes its set of word shingles. Texts with equal sets form one
   class, and only one member of each class is compared with others.
2. MinHash samples of the sets are cut into bands. Sets that share a band are
   joined to the smallest one in it, never pair by pair, and connected
   components of these joins are the groups in which links can exist.
3. The samples are also folded into an odd sketch: a bitmap in which each
   sample flips one bit. The number of differing bits of two sketches tells the
   similarity of high ones precisely, so it picks the pairs within a group that
   are worth a check. Those are compared on their full sets.

Groups are checked in blocks of bounded size. What the blocks of a large group
leave apart is compared afterwards: its sets are dealt into parts, and every two
parts meet in a unit of their own. Units are formed within each band, or over
the whole group where that sends fewer sets, as for texts from one template that
meet in most bands. They are first checked by sketch, and full sets are only sent
to those where one may have a partner. So no link that joins two components is
lost, and no unit holds more than about one block of sets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import (ArrayType, BinaryType, LongType, StringType, StructField, StructType)

from bazaarflow.llm.components import connected_components
from bazaarflow.llm.texts import flat_words, with_text_columns
from bazaarflow.session import checkpoint_root, run_folder

# 32 bands of 5 samples: two sets of similarity 0.8 share none with a chance of 3 in a million.
BANDS, ROWS = 32, 5
SKETCH_BITS = 1024
# Sketches are trusted to tell similarities this far below the threshold.
MARGIN = 0.2
BLOCK = 2000

_random = np.random.default_rng(20)
_FACTORS = (_random.integers(1, 1 << 32, BANDS * ROWS, np.uint64) | np.uint64(1)).astype(np.uint32)
_SHIFTS = _random.integers(0, 1 << 32, BANDS * ROWS, np.uint64).astype(np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's word shingles. A shorter text is one shingle, no words are none."""
    # On bytes, lower() changes only A-Z and split() cuts only at the six ASCII spaces.
    distinct, ids, starts = flat_words([t.encode("utf-8").lower().split() for t in texts])
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))[ids]
    rolled = np.zeros(len(codes), np.uint64)
    for k in range(words):
        rolled[:len(codes) - k] = rolled[:len(codes) - k] * _MIX + codes[k:]
    rolled = _mixed(rolled)
    sets = []
    for start, end in zip(starts[:-1], starts[1:]):
        if end - start >= words:
            sets.append(np.unique(rolled[start:end - words + 1]))
        elif end > start:
            whole = np.full(1, end - start, np.uint64)
            for k in range(start, end):
                whole = whole * _MIX + codes[k]
            sets.append(_mixed(whole))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def samples_of(shingles: np.ndarray) -> np.ndarray:
    """MinHash samples of a non-empty set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 4096):
        part = _FACTORS[:, None] * low[None, at:at + 4096]
        part += _SHIFTS[:, None]
        np.minimum(least, part.min(1), out=least)
    return least


def bands_of(samples: np.ndarray) -> np.ndarray:
    """One hash per band, different between bands."""
    codes = np.arange(BANDS, dtype=np.uint64) + np.uint64(1)
    for column in samples.reshape(BANDS, ROWS).T.astype(np.uint64):
        codes = _mixed(codes * _MIX + column)
    return codes.view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmap of the samples, as 64-bit words."""
    place = np.arange(len(samples), dtype=np.uint64) << np.uint64(32) | samples.astype(np.uint64)
    flips = np.bincount((_mixed(place * _MIX) >> np.uint64(40)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.uint64)


def sketch_similarity(differing: np.ndarray) -> np.ndarray:
    """Similarity that so many differing bits of two odd sketches stand for."""
    odd = np.minimum(differing / SKETCH_BITS, 0.499)
    return 1 + SKETCH_BITS / (4 * BANDS * ROWS) * np.log(1 - 2 * odd)


FEATURES = StructType([StructField("n_shingles", LongType()), StructField("set_key", StringType()),
                       StructField("bands", ArrayType(LongType()))])


def _features(words: int):
    def compute(texts: list[str]) -> list:
        sets = shingle_sets(texts, words)
        return [[len(s) for s in sets], [xxhash.xxh3_128_hexdigest(s.tobytes()) if len(s) else None for s in sets],
                [bands_of(samples_of(s)) if len(s) else None for s in sets]]
    return compute


@dataclass
class Linker:
    """Finds which sets of a block belong together. Similar: 100 * common >= percent * united."""

    percent: int

    def near(self, i: int, root: np.ndarray, sizes: np.ndarray, sketches: np.ndarray) -> np.ndarray:
        """Later sets of other components that may be similar to set ``i``, likeliest first."""
        others = i + 1 + np.flatnonzero(root[i + 1:] != root[i])
        likely = np.minimum(sizes[others], sizes[i]) * 100 >= self.percent * np.maximum(sizes[others], sizes[i])
        others = others[likely]
        chance = sketch_similarity(np.bitwise_count(sketches[others] ^ sketches[i]).sum(1, dtype=np.int64))
        near = chance >= self.percent / 100 - MARGIN
        return others[near][np.argsort(-chance[near], kind="stable")]

    def links(self, keys: list[int], sets: list[np.ndarray], sketches: np.ndarray, component: np.ndarray | None = None,
              due: Callable[[int, np.ndarray], np.ndarray] | None = None) -> list[tuple[int, int]]:
        """Links that join all components of the similar sets.

        ``component`` names what is already known to belong together. ``due``
        picks those of a set's likely partners that are to be compared here.
        """
        n = len(keys)
        root = np.arange(n) if component is None else np.unique(component, return_inverse=True)[1]
        sizes = np.array([len(s) for s in sets])
        values, ids = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.cumsum(sizes)
        seen = np.zeros(len(values), np.int32)
        found = []
        for i in range(n):
            others = self.near(i, root, sizes, sketches)
            if due is not None:
                others = due(i, others)
            if not len(others):
                continue
            own = ids[ends[i] - sizes[i]:ends[i]]
            seen[own] = 1
            for j in others:
                if root[j] == root[i]:
                    continue
                common = int(seen[ids[ends[j] - sizes[j]:ends[j]]].sum())
                if 100 * common >= self.percent * (sizes[i] + sizes[j] - common):
                    found.append((keys[i], keys[j]))
                    root[root == root[j]] = root[i]
            seen[own] = 0
        return found


EDGES = StructType([StructField("a", LongType()), StructField("b", LongType())])


def _edges(found: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _marks(sets: list[np.ndarray]) -> list[bytes | None]:
    """Odd sketch and half of each band's hash, for non-empty sets."""
    every = [samples_of(s) if len(s) else None for s in sets]
    return [None if m is None else odd_sketch(m).tobytes() + (bands_of(m).view(np.uint64) >> np.uint64(32)).astype(np.uint32).tobytes()
            for m in every]


def _read_marks(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Sketches and halved band hashes, one row per set."""
    both = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)
    at = SKETCH_BITS // 8
    return np.ascontiguousarray(both[:, :at]).view(np.uint64), np.ascontiguousarray(both[:, at:]).view(np.uint32)


def _linked(blocks: DataFrame, linker: Linker) -> DataFrame:
    """Links within each ``_block`` of rows with ``node``, ``group``, ``marks`` and ``shingles``."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("node", "ascending")])
        groups = table.column("group").to_numpy()
        bounds = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])).tolist() + [len(groups)]
        found = []
        for start, end in zip(bounds, bounds[1:]):
            rows = table.slice(start, end - start)
            rows = rows.take(np.unique(rows.column("node").to_numpy(), return_index=True)[1])
            sets = [np.frombuffer(b, np.uint64) for b in rows.column("shingles").to_pylist()]
            found += linker.links(rows.column("node").to_pylist(), sets, _read_marks(rows.column("marks"))[0])
        return _edges(found)

    return blocks.groupBy("_block").applyInArrow(run, EDGES)


UNIT = ["bucket", "one", "other"]


def _units(places: DataFrame, block: int) -> DataFrame:
    """Deal rows with ``bucket``, ``node`` and ``component`` over units in which all pairs of different components meet.

    A bucket of up to ``block`` rows is one unit. In a larger one, parts of
    half a block are paired; its largest component is only paired with the rest.
    """
    half = max(1, block // 2)
    counts = places.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("_n"))
    shapes = (counts.groupBy("bucket").agg(F.max(F.struct("_n", "component")).alias("_main"), F.sum("_n").alias("_all"))
              .filter("_main._n < _all")
              .select("bucket", F.col("_main.component").alias("_main"), (F.col("_all") <= block).alias("_whole"),
                      F.ceil((F.col("_all") - F.col("_main._n")) / half).alias("_rest_parts"),
                      F.ceil(F.col("_main._n") / half).alias("_main_parts")))
    rest, main, dealt = F.col("_rest_parts"), F.col("_main_parts"), F.xxhash64("node")
    zero = F.lit(0).cast("long")
    part = (F.when(F.col("_whole"), zero).when(F.col("component") != F.col("_main"), F.pmod(dealt, rest))
            .otherwise(rest + F.pmod(dealt, main)))
    last = F.when(F.col("_whole"), zero).when(F.col("part") < rest, rest + main - 1).otherwise(rest - 1)
    return (places.join(shapes, "bucket").withColumn("part", part)
            .withColumn("_met", F.explode(F.sequence(zero, last)))
            .withColumn("one", F.least("part", "_met")).withColumn("other", F.greatest("part", "_met"))
            .drop("_main", "_whole", "_rest_parts", "_main_parts", "_met"))


def _per_unit(rows: DataFrame, compute: Callable[[pa.Table], pa.Table], schema: StructType) -> DataFrame:
    """Apply ``compute`` to the rows of each unit that has several, one unit after the other."""
    def run(batches):
        held, last = [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in UNIT], 1)
            starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1))).tolist() if len(keys) else []
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                unit = keys[start].tolist()
                if unit != last:
                    if sum(map(len, held)) > 1:
                        yield from compute(pa.Table.from_batches(held)).to_batches()
                    held, last = [], unit
                held.append(batch.slice(start, end - start))
        if sum(map(len, held)) > 1:
            yield from compute(pa.Table.from_batches(held)).to_batches()

    return rows.repartition(*UNIT).sortWithinPartitions(*UNIT).mapInArrow(run, schema)


def _due(table: pa.Table, bands: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
    """Picks the partners that a set meets in this unit only: from the other part, and with no earlier band in common.

    Units over a whole group have negative buckets and serve for all bands.
    """
    bucket, one, other = (table.column(c)[0].as_py() for c in UNIT)
    parts = table.column("part").to_numpy()

    def due(i: int, others: np.ndarray) -> np.ndarray:
        if one != other:
            others = others[parts[others] != parts[i]]
        return others if bucket < 0 else others[(bands[others] == bands[i]).argmax(1) == bucket >> 32]
    return due


def _linked_across(members: DataFrame, nodes: DataFrame, first: DataFrame, linker: Linker, block: int) -> DataFrame:
    """Links between components that the links ``first`` leave apart, among ``members`` that share a band."""
    marks = members.groupBy("node").agg(F.first("marks").alias("marks"), F.first("group").alias("group"))
    known = (marks.select("node", "group").join(connected_components(first), "node", "left")
             .withColumn("component", F.coalesce("component", "node"))
             .join(nodes.select(F.col("row").alias("node"), F.col("n_shingles").alias("size"), "bands"), "node"))
    bucket = F.col("_at").cast("long") * (1 << 32) + F.shiftrightunsigned("_band", 32)
    by_band = _units(known.select("node", "component", "size", "group", F.posexplode("bands").alias("_at", "_band"))
                     .withColumn("bucket", bucket).drop("_at", "_band"), block)
    by_group = _units(known.select("node", "component", "size", "group", (-1 - F.col("group")).alias("bucket")), block)
    rows = by_group.select("group", F.lit(1).alias("n")).union(by_band.select("group", F.lit(-1)))
    whole = rows.groupBy("group").agg(F.sum("n").alias("more")).filter("more <= 0").select("group").checkpoint()
    # Most bands lie within one component; only what is left of them carries its marks.
    units = (by_band.join(whole, "group", "left_anti").unionByName(by_group.join(whole, "group", "left_semi"))
             .join(marks.drop("group"), "node"))

    def likely(table: pa.Table) -> pa.Table:
        sketches, bands = _read_marks(table.column("marks"))
        root, sizes = table.column("component").to_numpy(), table.column("size").to_numpy()
        due, found = _due(table, bands), np.zeros(len(table), bool)
        for i in range(len(table)):
            partners = due(i, linker.near(i, root, sizes, sketches))
            found[partners] = True
            found[i] |= len(partners) > 0
        return table.filter(pa.array(found))

    def compared(table: pa.Table) -> pa.Table:
        table = table.take(np.unique(table.column("node").to_numpy(), return_index=True)[1])
        sketches, bands = _read_marks(table.column("marks"))
        sets = [np.frombuffer(b, np.uint64) for b in table.column("shingles").to_pylist()]
        return _edges(linker.links(table.column("node").to_pylist(), sets, sketches, table.column("component").to_numpy(),
                                   _due(table, bands)))

    chosen = _per_unit(units, likely, units.schema)
    return _per_unit(chosen.join(members.select("node", "shingles"), "node"), compared, EDGES)


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``row``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``documents``.

    Rows are linked if their shingle sets have a Jaccard similarity of at least
    ``percent`` hundredths. ``component_id`` is the smallest doc_id that links
    reach, ``kept`` marks the document that has it. Texts without words (null,
    empty, white space) are linked with nothing. ``row`` numbers the rows.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    folder = run_folder(spark, "near-duplicates")
    with_text_columns(documents.select("doc_id", "text"), _features(words), FEATURES, keep=["doc_id"]).withColumn(
        "row", F.monotonically_increasing_id()).write.parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")

    # One node per distinct set, named by its first row.
    classes = features.filter("set_key IS NOT NULL").groupBy("set_key").agg(F.min("row").alias("node"))
    nodes = features.join(classes.select("node"), F.col("row") == F.col("node"), "left_semi")
    banded = nodes.select(F.col("row").alias("node"), F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("_last")).filter("leader < _last")
    stars = banded.join(leaders, "band").filter("node != leader").select(F.col("leader").alias("a"), F.col("node").alias("b"))
    groups = connected_components(stars).withColumnRenamed("component", "group")
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("_size"))

    # The full sets of the grouped nodes, read again from their texts.
    wanted = (groups.join(sizes, "group").join(nodes.select(F.col("row").alias("node"), "doc_id", "set_key"), "node")
              .select("node", "group", "_size", F.col("doc_id").alias("_id"), F.col("set_key").alias("_key")))
    found = (documents.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("_id"))))
    whole = StructType([StructField("set_key", StringType()), StructField("shingles", BinaryType()),
                        StructField("marks", BinaryType())])

    def sets(texts: list[str]) -> list:
        found = shingle_sets(texts, words)
        every = [s.tobytes() for s in found]
        return [[xxhash.xxh3_128_hexdigest(s) if s else None for s in every], every, _marks(found)]

    blocks = F.ceil(F.col("_size") / BLOCK)
    # Small groups share a block; a large one is dealt over several.
    place = F.when(blocks > 1, F.struct(F.col("group").alias("g"), F.pmod(F.xxhash64("node"), blocks).alias("part"))).otherwise(
        F.struct(F.pmod(F.xxhash64("group"), F.lit(4 * int(spark.conf.get("spark.sql.shuffle.partitions")))).alias("g"),
                 F.lit(-1).cast("long").alias("part")))
    with_text_columns(found, sets, whole, keep=["node", "group", "_size", "_key"]).filter("set_key = _key").select(
        "node", "group", blocks.alias("_blocks"), place.alias("_block"), "marks", "shingles").write.parquet(f"{folder}/sets")
    members = spark.read.parquet(f"{folder}/sets")

    linker = Linker(percent)
    first = _linked(members, linker).checkpoint()
    large = members.filter("_blocks > 1")
    if large.limit(1).count():
        first = first.union(_linked_across(large, nodes, first, linker, BLOCK)).checkpoint()

    linked = connected_components(first)
    labels = (classes.join(linked, "node", "left")
              .select("set_key", F.coalesce("component", "node").alias("_component")))
    labelled = features.drop("bands").join(labels, "set_key", "left")
    least = labelled.filter("_component IS NOT NULL").groupBy("_component").agg(F.min("doc_id").alias("_least"))
    return (labelled.join(least, "_component", "left")
            .withColumn("component_id", F.coalesce("_least", "doc_id"))
            .select("row", "doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def without_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one left of every group of near duplicates, that of the smallest doc_id.

    Of repeated rows with the same doc_id and text one stays. Columns stay as they are.
    """
    dropped = near_duplicates(documents, words, percent).filter("NOT kept").select("doc_id").distinct()
    rest = documents.join(dropped, "doc_id", "left_anti").select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_document"), F.xxhash64("text").alias("_text"))
    order = Window.partitionBy("_document.doc_id", "_text").orderBy("_text")
    return (rest.withColumn("_copy", F.row_number().over(order))
            .filter("_copy = 1 OR _document.doc_id IS NULL").select("_document.*"))

"""Benchmark decontamination by pigeonhole edit matching.

A test item may appear in a document with a few edits. If at most ``e`` edits
are allowed and the item is cut into ``e + 1`` pieces, at least one piece is
untouched. So every exact hit of a piece marks a place to look at, and
Myers' bit-parallel edit distance decides there. All pieces of all items are
searched at once with an Aho-Corasick automaton.
"""

from __future__ import annotations

from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from bazaarflow.llm.texts import with_text_columns


def plain(text: str) -> str:
    """Lower case, with single spaces."""
    return " ".join(text.lower().split())


def closest(item: str, text: str) -> tuple[int, int]:
    """Least edit distance of the item to any part of the text, and where the first such part ends."""
    marks: dict[str, int] = {}
    for i, c in enumerate(item):
        marks[c] = marks.get(c, 0) | 1 << i
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, distance = full, 0, size
    best, end = size, 0
    for place, c in enumerate(text, 1):
        eq = marks.get(c, 0)
        across = (((eq & up) + up) ^ up) | eq | down
        plus = down | ~(across | up) & full
        minus = up & across
        distance += bool(plus & top) - bool(minus & top)
        if distance < best:
            best, end = distance, place
        plus, minus = plus << 1 & full, minus << 1 & full
        up = minus | ~((eq | down) | plus) & full
        down = plus & (eq | down)
    return best, end


@dataclass
class Matcher:
    """Finds benchmark items in texts. ``items`` are pairs of id and text."""

    items: list[tuple[int, str]]
    edits: float = 0.05

    def __post_init__(self):
        self.items = [(i, p) for i, t in self.items if (p := plain(t or ""))]
        self._search = None

    def budget(self, item: str) -> int:
        """Edits allowed for an item: a share of its length."""
        return int(len(item) * self.edits)

    def automaton(self):
        """All pieces of all items, each with the items and offsets it comes from."""
        places: dict[str, list[tuple[int, int]]] = {}
        for at, (_, item) in enumerate(self.items):
            count = self.budget(item) + 1
            cuts = [len(item) * k // count for k in range(count + 1)]
            for start, end in zip(cuts, cuts[1:]):
                places.setdefault(item[start:end], []).append((at, start))
        search = ahocorasick.Automaton()
        for piece, where in places.items():
            search.add_word(piece, (len(piece), where))
        search.make_automaton()
        return search

    def __getstate__(self):
        return {"items": self.items, "edits": self.edits, "_search": None}

    def find(self, text: str) -> list[dict]:
        """Items in a text, each with its least number of edits."""
        if not self.items:
            return []
        self._search = self._search or self.automaton()
        text = plain(text)
        tried: dict[int, int] = {}
        best: dict[int, int] = {}
        for last, (length, where) in self._search.iter(text):
            for at, offset in where:
                item = self.items[at][1]
                spare, start = self.budget(item), last + 1 - length - offset
                first = tried.get(at, start + 1)
                if best.get(at) == 0 or first <= start <= first + spare:
                    continue
                low = max(0, start - spare)
                # The window reaches one item further, so that neighbouring hits are settled by it too.
                high = start + 2 * spare + len(item) + spare
                tried[at] = start
                distance, _ = closest(item, text[low:high])
                if distance <= spare:
                    best[at] = min(distance, best.get(at, distance))
        return [{"item_id": self.items[at][0], "edits": d} for at, d in sorted(best.items())]


MATCHES = ArrayType(StructType([StructField("item_id", LongType()), StructField("edits", IntegerType())]))


def with_matches(documents: DataFrame, benchmark: DataFrame, edits: float = 0.05, items_at_once: int = 20_000,
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``matches``: the benchmark items that each whole text holds.

    Case and white space don't count. An item matches with edits of up to this
    share of its length. Items without text match nothing, and null texts have
    no matches. A benchmark of more than ``items_at_once`` items is searched in
    several passes, so that a task never holds more of it than that.
    """
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    total = rows.count()
    passes = max(1, -(-total // items_at_once))
    kept = [c for c in (documents.columns if keep is None else keep) if c.lower() != "matches"]
    out, names = documents, []
    for k in range(passes):
        part = rows if passes == 1 else rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        matcher = Matcher(sorted((r.item_id if r.item_id is not None else -1, r.text or "") for r in part.collect()), edits)
        names.append(f"_matches_{k}")
        fields = StructType([StructField(names[-1], MATCHES)])
        carried = list(dict.fromkeys([*kept, *names[:-1], *(["text"] if k + 1 < passes else [])]))
        out = with_text_columns(out, lambda texts, m=matcher: [[m.find(t) for t in texts]], fields, keep=carried)
    return out.select(*[F.col(f"`{c}`") for c in kept], F.concat(*names).alias("matches"))


def contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """One row per document and benchmark item it holds: ``doc_id``, ``item_id``, ``edits``."""
    return (with_matches(documents, benchmark, keep=["doc_id"], **options)
            .select("doc_id", F.inline("matches")))


def without_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item, with their columns."""
    return (with_matches(documents, benchmark, **options)
            .filter(F.size("matches") == 0).select(*[F.col(f"`{c}`") for c in documents.columns]))

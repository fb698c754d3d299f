"""Token counts by rank-synchronous merging.

Byte-pair encoding merges, in each word, the neighbouring pair of lowest rank
until no pair is left. Here the distinct words of many texts are held as one
ragged numpy array, and every step merges the lowest-rank pair of every word
at once. The symbols that survive are the tokens; only their number is kept.
"""

from __future__ import annotations

import json
import unicodedata
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from bazaarflow.llm.texts import flat_words, sums, with_text_columns

SPACE = regex.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")

# str.split() takes these for spaces, the vocabulary's rules don't.
ODD_SPACES = "\x1c\x1d\x1e\x1f"


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


@dataclass
class MergeTable:
    """A vocabulary's merges as sorted arrays, and how to cut texts into words."""

    pattern: str
    special: list[str]
    first: np.ndarray
    last: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    size: int

    @classmethod
    def load(cls, path: str) -> MergeTable:
        """Read a tokenizer file: byte-level BPE with word ends, normalised to lower-case NFC."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"] or ""
        symbols = byte_symbols()
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        size = max(ids.values()) + 1
        pairs = np.array([ids[a] * size + ids[b] for a, b in merges], np.int64)
        merged = np.array([ids[a + b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        steps = spec["pre_tokenizer"]["pretokenizers"]
        return cls(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"),
                   [t["content"] for t in spec["added_tokens"]],
                   np.array([ids[s] for s in symbols], np.int64), np.array([ids[s + end] for s in symbols], np.int64),
                   pairs[order], order.astype(np.int64), merged[order], size)

    def word_tokens(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each word."""
        if not words:
            return np.zeros(0, np.int64)
        coded = [w.encode("utf-8", "replace") for w in words]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        data = np.frombuffer(b"".join(coded), np.uint8)
        ends = np.cumsum(lengths)
        symbols = self.first[data]
        symbols[ends - 1] = self.last[data[ends - 1]]
        owner = np.repeat(np.arange(len(words)), lengths)
        count, none = lengths.copy(), len(self.pairs)
        rank, result = self._ranks(symbols, owner, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(owner)))
            lowest = np.minimum.reduceat(rank, starts)
            lowest = np.repeat(lowest, sizes)
            places = np.flatnonzero((rank == lowest) & (rank < none))
            if not len(places):
                break
            # In a run like "aaa" pairs overlap; as from left to right, every second one merges.
            fresh = np.append(True, np.diff(places) > 1)
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(places)), 0))
            places = places[(np.arange(len(places)) - run) % 2 == 0]
            symbols[places] = result[places]
            count -= np.bincount(owner[places], minlength=len(count))
            stay = lowest < none
            stay[places + 1] = False
            moved = (np.cumsum(stay) - 1)[places]
            symbols, owner, rank, result = symbols[stay], owner[stay], rank[stay], result[stay]
            near = np.zeros(len(symbols), bool)
            near[moved] = near[np.maximum(moved - 1, 0)] = True
            changed = np.flatnonzero(near)
            rank[changed], result[changed] = self._ranks(symbols, owner, changed)
        return count

    def _ranks(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of the pair that starts at each place; the top rank where there is none."""
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = symbols[at] * self.size + symbols[after]
        found = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        known = (self.pairs[found] == keys) & (owner[at] == owner[after]) & (after > at)
        return np.where(known, self.ranks[found], len(self.pairs)), self.merged[found]

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each whole text; special strings inside a text count as one token."""
        words = regex.compile(self.pattern)
        special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        lists, extra = [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            parts = special.split(text)
            extra[i] = len(parts) - 1
            # Words never span white space, so each distinct run between spaces is cut into words once.
            lists.append([run for part in parts for run in SPACE.sub(" ", part).split(" ")]
                         if any(c in text for c in ODD_SPACES) else " ".join(parts).split())
        runs, ids, starts = flat_words(lists)
        # Lower case letter by letter: a sigma that ends a word is no exception.
        plain = unicodedata.normalize("NFC", "\n".join(runs)).replace("Σ", "σ").lower().split("\n")
        cut = [[run] if run.isalpha() else words.findall(run) for run in plain[:len(runs)]]
        distinct, inner, bounds = flat_words(cut)
        per_run = sums(self.word_tokens(distinct)[inner], bounds)
        return sums(per_run[ids], starts) + extra


def with_token_counts(documents: DataFrame, table: MergeTable, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text; null counts as empty."""
    fields = StructType([StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])

    def compute(texts: list[str]) -> list:
        return [[len(t.encode("utf-8", "replace")) for t in texts], table.count(texts)]

    return with_text_columns(documents, compute, fields, keep=keep)

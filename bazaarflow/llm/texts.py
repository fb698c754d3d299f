"""Running vectorised Python over whole texts in bounded pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Texts are handed over in pieces of about this many characters, so memory
# follows this figure (or the longest single text), not the batch size.
PIECE_CHARS = 3_000_000


def free_name(columns: list[str], wish: str) -> str:
    """``wish``, with underscores added until no column has that name in any case."""
    taken = {c.lower() for c in columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def pieces(texts: list[str], limit: int = PIECE_CHARS) -> Iterator[list[str]]:
    """Consecutive runs of texts, each ended once it reaches ``limit`` characters."""
    piece: list[str] = []
    size = 0
    for text in texts:
        piece.append(text)
        size += len(text)
        if size >= limit:
            yield piece
            piece, size = [], 0
    if piece:
        yield piece


def with_text_columns(df: DataFrame, compute: Callable[[list[str]], list], fields: StructType,
                      text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add columns that ``compute`` derives from lists of texts.

    ``compute`` gets whole texts (null becomes empty) and returns one sequence
    per field. ``keep`` names the columns to carry along (all by default). A
    kept column named like a new field, in any case, is replaced by it.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    extra = [] if text in kept else [df[f"`{text}`"].cast("string").alias("_whole_text")]
    source = df.select(*[df[f"`{c}`"] for c in kept], *extra)
    at = kept.index(text) if text in kept else len(kept)
    schema = StructType([source.schema[c] for c in kept] + list(fields))
    arrow = to_arrow_schema(StructType(list(fields)))

    def run(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column(at).to_pylist()]
            done = 0
            for piece in pieces(texts):
                columns = compute(piece)
                arrays = [batch.column(i).slice(done, len(piece)) for i in range(len(kept))]
                arrays += [pa.array(v, type=f.type) for v, f in zip(columns, arrow)]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)
                done += len(piece)

    return source.mapInArrow(run, schema)


def flat_words(lists: list[list]) -> tuple[list, np.ndarray, np.ndarray]:
    """Distinct words, every word as an index into them, and where each list starts.

    The starts have one more entry than there are lists: the total length.
    """
    words = list(chain.from_iterable(lists))
    index = {word: i for i, word in enumerate(dict.fromkeys(words))}
    starts = np.zeros(len(lists) + 1, np.int64)
    np.cumsum([len(own) for own in lists], out=starts[1:])
    return list(index), np.fromiter(map(index.__getitem__, words), np.int64, len(words)), starts


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each run that ``starts`` delimits; 0 for an empty run."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[starts[1:]] - total[starts[:-1]]

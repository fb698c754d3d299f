"""Document fingerprints by consistent weighted sampling.

A document is a weighted set: every distinct word, in lower case, weighs its
number of characters times its occurrences, so weights measure how much of the
text a word fills. Each sample draws two gamma variates and a uniform one for
every word from hashes of word and sample number, rounds the word's weight
down to a step on a logarithmic scale that they place, and keeps the word that
arrives first. Two documents keep the same word and step with a probability
equal to the generalised Jaccard similarity of their sets, so the share of
equal samples estimates it.

The signature is a set of grouped minimums; all of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

SAMPLES = 32
# Hexadecimal digits that stand for one sample: a hash of its word and step.
DIGITS = 4


def _uniform(bits: str, shift: int) -> str:
    """SQL for a number in (0, 1) from 21 bits of a hash."""
    return f"(((shiftrightunsigned({bits}, {shift}) & 2097151L) + 0.5D) / 2097152D)"


def _arrival(k: int) -> Column:
    """The logarithm of when ``_term`` arrives in sample ``k``.

    It follows from word, sample and step alone, and so names them as well.
    """
    one, two = f"xxhash64(_term, {2 * k})", f"xxhash64(_term, {2 * k + 1})"
    scale = f"(-ln({_uniform(one, 0)} * {_uniform(one, 21)}))"
    height = f"(-ln({_uniform(one, 42)} * {_uniform(two, 0)}))"
    shift = _uniform(two, 21)
    return F.expr(f"ln({height}) - {scale} * (floor(_log_weight / {scale} + {shift}) - {shift} + 1D)")


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """``keys`` and the ``fingerprint`` of each row's whole text.

    ``keys`` must identify a row. Words are counted where the rows are if they
    are already partitioned by some of the keys; otherwise partition them first,
    so that whole texts are shuffled and not their words. A null or empty text
    has the empty word as its only one.
    """
    word = F.explode(F.split(F.lower(F.coalesce(F.col(f"`{text}`"), F.lit(""))), r"\s+"))
    terms = (texts.select(*keys, word.alias("_word"))
             .select(*keys, F.xxhash64("_word").alias("_term"), F.greatest(F.length("_word"), F.lit(1)).alias("_size"))
             .groupBy(*keys, "_term").agg(F.sum("_size").alias("_size"))
             .select(*keys, "_term", F.log(F.col("_size").cast("double")).alias("_log_weight")))
    first = terms.groupBy(*keys).agg(*[F.min(_arrival(k)).alias(f"_{k}") for k in range(samples)])
    digits = [F.right(F.concat(F.lit("0" * DIGITS), F.lower(F.hex(F.xxhash64(f"_{k}")))), F.lit(DIGITS))
              for k in range(samples)]
    return first.select(*keys, F.concat(*digits).alias("fingerprint"))


def likeness(one: Column, other: Column, samples: int = SAMPLES) -> Column:
    """Estimated similarity of two documents, 0 to 1: the share of equal samples."""
    same = [(F.substring(one, DIGITS * k + 1, DIGITS) == F.substring(other, DIGITS * k + 1, DIGITS)).cast("int")
            for k in range(samples)]
    total = same[0]
    for s in same[1:]:
        total = total + s
    return total / float(samples)

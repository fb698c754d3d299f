"""Quality classifier: supervised subword embeddings.

A document is the average of learned vectors of its features: every word,
the character n-grams of every word, and every pair of neighbouring words.
Features are hashed into a fixed number of buckets. A softmax layer on the
average gives the class. Vectors and layer are trained together by stochastic
gradient descent in numpy on a bounded sample of labelled texts.

As the output layer is linear, each bucket's vector can be multiplied with it
once after training. Scoring then only averages one number per feature.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from bazaarflow.llm.labelled import labelled_documents
from bazaarflow.llm.texts import flat_words, sums, with_text_columns

BUCKETS = 1 << 17
SHORTEST, LONGEST = 3, 5
# A word equal to the one before it always falls into this bucket, so that
# repetition is one feature whatever the word.
REPEAT = 0
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(29))) * _PRIME
    return (mixed >> np.uint64(33)).astype(np.int64) % (BUCKETS - 1) + 1


def subword_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner word and bucket of every word and n-gram feature, and a hash per word."""
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    coded = [b"<" + w.encode("utf-8", "replace") + b">" for w in words]
    data = np.frombuffer(b"".join(coded), np.uint8).astype(np.uint64) + np.uint64(1)
    lengths = np.fromiter(map(len, coded), np.int64, len(coded))
    starts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(starts + lengths, lengths) - np.arange(len(data))
    place = (np.arange(len(data)) - np.repeat(starts, lengths)).astype(np.uint64)
    step = (place * _PRIME) | np.uint64(1)
    hashes = np.add.reduceat(data * step * (step ^ (data << np.uint64(7))), starts)
    owners, buckets = [np.arange(len(words))], [_bucket(hashes)]
    rolling = np.zeros(len(data), np.uint64)
    for n in range(1, LONGEST + 1):
        rolling[: len(data) - n + 1] = (rolling[: len(data) - n + 1] * np.uint64(0x100000001B3)
                                        + data[n - 1:])
        if n >= SHORTEST:
            fits = left >= n
            owners.append(owner[fits])
            buckets.append(_bucket(rolling[fits] + np.uint64(n)))
    return np.concatenate(owners), np.concatenate(buckets), hashes


def _pair_buckets(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word with its predecessor, and which words have one in their text."""
    has = np.ones(len(hashes), bool)
    has[starts[:-1][starts[:-1] < len(hashes)]] = False
    before = np.concatenate([np.zeros(1, np.uint64), hashes[:-1]]) if len(hashes) else hashes
    pairs = _bucket(before * np.uint64(0xD6E8FEB86659FD93) + hashes)
    return np.where(before == hashes, REPEAT, pairs), has


@dataclass
class QualityModel:
    """A log-odds contribution per bucket, and the bias."""

    weight: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of label 1 for each whole text."""
        distinct, ids, starts = flat_words([t.split() for t in texts])
        owners, buckets, hashes = subword_features(distinct)
        per_word = np.bincount(owners, self.weight[buckets], len(distinct))
        count = np.bincount(owners, minlength=len(distinct))
        pairs, has = _pair_buckets(hashes[ids], starts)
        total = sums(per_word[ids] + np.where(has, self.weight[pairs], 0.0), starts)
        features = sums(count[ids] + has, starts)
        return 1 / (1 + np.exp(-np.clip(self.bias + total / np.maximum(features, 1), -40, 40)))


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's features and the share of each, at 8 bytes together."""
    distinct, ids, starts = flat_words([text.split()])
    owners, buckets, hashes = subword_features(distinct)
    pairs, has = _pair_buckets(hashes[ids], starts)
    times = np.bincount(ids, minlength=len(distinct))[owners]
    found, where = np.unique(np.concatenate([buckets, pairs[has]]), return_inverse=True)
    share = np.bincount(where, np.concatenate([times, np.ones(int(has.sum()))]), len(found))
    return found.astype(np.int32), (share / max(share.sum(), 1)).astype(np.float32)


def train_on_features(samples: list[tuple[np.ndarray, np.ndarray, int]], dimensions: int = 8, rate: float = 0.4,
                      seed: int = 7) -> QualityModel:
    """Fit the vectors and the softmax layer to the features and label of each text.

    Without samples every text scores 0.5. Small samples are gone through more
    often, up to 25 times.
    """
    epochs = min(25, max(6, 8000 // max(1, len(samples))))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / dimensions, 1 / dimensions, (BUCKETS, dimensions))
    layer, bias = np.zeros((dimensions, 2)), np.zeros(2)
    steps, done = max(1, epochs * len(samples)), 0
    for _ in range(epochs):
        for at in random.permutation(len(samples)):
            found, share, label = samples[at]
            speed = rate * (1 - done / steps)
            done += 1
            hidden = share @ vectors[found]
            out = hidden @ layer + bias
            out = np.exp(out - out.max())
            error = out / out.sum()
            error[int(label > 0)] -= 1
            back = layer @ error
            layer -= speed * np.outer(hidden, error)
            bias -= speed * 0.1 * error
            # The average spreads a text's gradient over thousands of features;
            # scaling by the largest share keeps each step of useful size.
            vectors[found] -= np.outer(share * (speed / max(float(share.max(initial=0)), 1e-9) ** 0.5), back)
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def train(samples: list[tuple[str, int]]) -> QualityModel:
    """Train on texts and their labels in this process."""
    return train_on_features([(*text_features(text), label) for text, label in samples])


def fit_quality(documents: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1,
                rows: int = 4000) -> QualityModel:
    """Train on up to ``rows`` documents labelled in ``labels.quality`` outside the held-out fold.

    Tasks turn the texts into features. One task trains on those of the whole
    sample, so that only the model reaches the driver.
    """
    def features(texts: list[str]) -> list:
        every = [text_features(t) for t in texts]
        return [[found.tobytes() for found, _ in every], [share.tobytes() for _, share in every]]

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("doc_id", "ascending"), ("found", "ascending")])
        columns = [sample.column(c).to_pylist() for c in ("found", "shares", "label")]
        model = train_on_features([(np.frombuffer(f, np.int32), np.frombuffer(s, np.float32), label)
                                   for f, s, label in zip(*columns)])
        return pa.table({"weight": pa.array([model.weight.tobytes()], pa.binary()), "bias": [model.bias]})

    sample = labelled_documents(documents, labels, "quality", folds, held_out, rows)
    fields = StructType([StructField("found", BinaryType()), StructField("shares", BinaryType())])
    fitted = (with_text_columns(sample, features, fields, keep=["doc_id", "label"])
              .groupBy().applyInArrow(fit, "weight binary, bias double").first())
    return QualityModel(np.frombuffer(fitted.weight, np.float64), fitted.bias) if fitted else train([])


def with_quality(documents: DataFrame, model: QualityModel, keep: list[str] | None = None,
                 name: str = "score") -> DataFrame:
    """Add each whole text's probability of good quality. An empty or null text gets the bias alone."""
    fields = StructType([StructField(name, DoubleType())])
    return with_text_columns(documents, lambda texts: [model.score(texts)], fields, keep=keep)

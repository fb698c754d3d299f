"""Toxicity: weak supervision from many lexicon and pattern voters.

1. Voters. Most voters are word beginnings and vote "toxic" for a text with
   such a word, or with two different ones (written with a star). Others are
   insults inside longer words (written with a tilde) and hostile phrases.
   Disguised insults, with digits for letters or spaced out, count as the plain
   ones. Some voters come from a short lexicon, the rest are mined from a
   bounded sample of labelled texts: beginnings that set toxic texts apart,
   found one after the other on the texts that no earlier voter covers.
2. Label model. A generative model of the votes is fitted by expectation
   maximisation without labels: every voter has its own rate of votes in toxic
   and in clean texts, and abstains elsewhere. One more voter speaks for
   "clean" where all others abstain. Voters that mostly vote together are
   correlated; each counts by its share of such a group, so that one signal
   isn't counted twice.
3. Classifier. A logistic regression on the voters' signals learns the posterior
   labels of the label model, and scores every text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from bazaarflow.llm.labelled import labelled_texts
from bazaarflow.llm.texts import with_text_columns

WORD = re.compile(r"[^\W\d_]{3,}")
SHORTEST, LONGEST = 3, 7

# Common insults in English, German, French and Spanish, as word beginnings.
INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "trash", "pathet", "worthl", "disgus", "clown",
           "bastar", "dumbas", "retard", "arschl", "wichse", "hurens", "schlam", "connar", "salope",
           "encule", "abruti", "pendej", "cabron", "gilipo", "imbeci")
# Those of them that no harmless word contains.
INSIDE = ("idiot", "bastar", "dumbas", "arschl", "wichse", "hurens", "encule", "gilipo")
PHRASES = ("shut up", "go to hell", "drop dead", "kill yourself", "nobody likes you", "halt die klappe", "halt dein maul",
           "fick dich", "ta gueule", "va te faire", "vete a la mierda", "hijo de puta")
LEXICON = (*INSULTS, *(f"~{i}" for i in INSIDE), *PHRASES)

_INSIDE = re.compile(rf"(?<=[^\W\d_])(?:{'|'.join(INSIDE)})")
_PHRASE = re.compile(rf"\b(?:{'|'.join(p.replace(' ', r'\s+') for p in PHRASES)})\b")
# A word with a digit or sign among its letters, and single letters with gaps.
_MIXED = re.compile(r"\b(?=[\d@$]*[^\W\d_])[^\W\d_]*[013457@$][^\W_@$]*(?:[@$][^\W_@$]*)*")
_SPACED = re.compile(r"(?<![^\W_])(?:[^\W\d_][ .*_-]){3,}[^\W\d_](?![^\W_])")
_PLAIN = str.maketrans("013457@$", "oieastas")
# Thai, Japanese and Chinese put no spaces between words, so a word may begin at every letter.
_UNSPACED = re.compile(r"[\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff]{3,}")


def words_of(text: str) -> set[str]:
    """The distinct words of a lower-case text, with disguised insults in plain letters.

    Other words with digits are mostly codes and say nothing in plain letters.
    """
    words = set(WORD.findall(text))
    plain = [w for token in _MIXED.findall(text) for w in WORD.findall(token.translate(_PLAIN))]
    plain += ["".join(filter(str.isalpha, letters)) for letters in _SPACED.findall(text)]
    words.update(w for w in plain if w.startswith(INSULTS))
    for run in _UNSPACED.findall(text):
        words.update(run[i:i + LONGEST] for i in range(len(run) - SHORTEST + 1))
    return words


def signals(text: str, heads: set[str] | None = None) -> set[str]:
    """All that voters look for in a text. ``heads`` names the first letters of the words that matter."""
    text = text.lower()
    words = words_of(text)
    if heads is not None:
        words = {w for w in words if w[:SHORTEST] in heads}
    return (beginnings(words) | {f"~{found}" for found in _INSIDE.findall(text)}
            | {" ".join(found.split()) for found in _PHRASE.findall(text)})


def beginnings(words: set[str]) -> set[str]:
    """Beginnings of 3 to 7 letters of the words; starred as well if two or more words have it."""
    counts = Counter(w[:n] for w in words for n in range(SHORTEST, min(LONGEST, len(w)) + 1))
    return counts.keys() | {f"{b}*" for b, n in counts.items() if n > 1}


def mine_voters(found: list[set[str]], toxic: np.ndarray, most: int = 400) -> list[str]:
    """Word beginnings that mark toxic texts, each explaining texts the earlier ones leave open.

    A beginning qualifies if finding it in so many open toxic texts and so few
    clean ones is unlikely to be chance among all beginnings tried.
    """
    clean = Counter(b for s, t in zip(found, toxic) if not t for b in s)
    left = [s for s, t in zip(found, toxic) if t]
    n_clean = max(1, int((toxic == 0).sum()))
    voters: list[str] = []
    counts = Counter(b for s in left for b in s)
    while left and len(voters) < most:
        base = len(left) / (len(left) + n_clean)
        best, gain = None, 0.0
        for b, n in counts.items():
            if n < 2 or clean[b] * 10 > n:
                continue
            value = n * -np.log(base) - 3 * clean[b] * -np.log(base)
            if value > gain or value == gain and best is not None and (len(b), b) < (len(best), best):
                best, gain = b, value
        if best is None or gain < np.log(len(counts) + 1):
            break
        voters.append(best)
        for s in left:
            if best in s:
                counts.subtract(s)
        left = [s for s in left if best not in s]
    return voters


def related_voters(found: list[set[str]], voters: list[str], toxic: np.ndarray, each: int = 12) -> list[str]:
    """For every voter, further beginnings that go with it in toxic texts and hardly in clean ones."""
    clean = Counter(b for s, t in zip(found, toxic) if not t for b in s)
    more: dict[str, None] = dict.fromkeys(voters)
    for voter in voters:
        near = Counter(b for s, t in zip(found, toxic) if t and voter in s for b in s)
        least = max(3, near[voter] // 3)
        good = [(-n, len(b), b) for b, n in near.items() if n >= least and clean[b] * 20 <= n]
        more.update(dict.fromkeys(b for _, _, b in sorted(good)[:each]))
    return list(more)


def label_model(votes: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """Posterior probability of "toxic" for each row of 0/1 votes, one column per voter."""
    rows, voters = votes.shape
    if not rows or not voters:
        return np.full(rows, prior)
    # All voters agree on clean texts and that says nothing about copied signals,
    # so correlations are taken among the texts that have a vote.
    cast = votes[votes.any(1)]
    centred = cast - cast.mean(0) if len(cast) else cast
    spread = np.sqrt((centred ** 2).sum(0)) + 1e-9
    correlation = (centred.T @ centred) / np.outer(spread, spread)
    share = 1 / np.maximum(1, np.where(correlation > 0.5, correlation, 0).sum(0))
    silent = ~votes.any(1)
    posterior = np.where(silent, prior / 4, 0.9)
    for _ in range(rounds):
        toxic, clean = posterior.sum() + 1, (1 - posterior).sum() + 1
        hit = (posterior @ votes + 0.5) / toxic
        false = np.minimum(((1 - posterior) @ votes + 0.05) / clean, hit)
        quiet = np.log(((posterior @ silent + 0.05) / toxic) / (((1 - posterior) @ silent + 0.5) / clean))
        odds = np.log(toxic / clean) + votes @ (share * np.log(hit / false)) + silent * quiet
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - posterior).max() < 1e-5:
            break
        posterior = new
    return posterior


def logistic(features: np.ndarray, target: np.ndarray, penalty: float = 0.03,
             rounds: int = 40) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge logistic regression on soft labels, by Newton steps."""
    design = np.hstack([features, np.ones((len(features), 1))])
    weights = np.zeros(design.shape[1])
    ridge = np.full(design.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (guess - target) + ridge * weights
        curve = (design * (guess * (1 - guess))[:, None]).T @ design + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1])


@dataclass
class ToxicityModel:
    """Weight of each voter's signal, and the bias."""

    weights: dict[str, float]
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of "toxic" for each whole text."""
        heads = {b[:SHORTEST] for b in self.weights}
        out = np.full(len(texts), self.bias)
        for i, text in enumerate(texts):
            hits = signals(text, heads) & self.weights.keys()
            out[i] += sum(self.weights[b] for b in sorted(hits))
        return 1 / (1 + np.exp(-np.clip(out, -40, 40)))


def train(samples: list[tuple[str, int]]) -> ToxicityModel:
    """Fit voters, label model and classifier. Without samples the lexicon alone decides."""
    # Texts share the strings of their beginnings, which saves most of the memory.
    shared: dict[str, str] = {}
    found = []
    for text, _ in samples:
        found.append({shared.setdefault(b, b) for b in signals(text)})
    toxic = np.array([int(label > 0) for _, label in samples], int)
    if not toxic.any():
        return ToxicityModel({b: 5.0 for b in LEXICON}, -4.0)
    mined = mine_voters(found, toxic)
    voters = list(dict.fromkeys([*LEXICON, *related_voters(found, mined, toxic)]))
    votes = np.array([[b in s for b in voters] for s in found], float)
    used = votes.any(0)
    posterior = label_model(votes[:, used], float(toxic.mean()))
    weights, bias = logistic(votes, posterior)
    lexicon = float(np.median(weights[weights > 0])) if (weights > 0).any() else 5.0
    return ToxicityModel({b: float(w) if u else lexicon for b, w, u in zip(voters, weights, used)}, bias)


def fit_toxicity(documents: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2,
                 rows: int = 4000) -> ToxicityModel:
    """Train on up to ``rows`` documents labelled in ``labels.toxic`` outside the held-out fold."""
    return train(labelled_texts(documents, labels, "toxic", folds, held_out, rows))


def with_toxicity(documents: DataFrame, model: ToxicityModel, keep: list[str] | None = None,
                  name: str = "score") -> DataFrame:
    """Add each whole text's probability of being toxic. An empty or null text gets the bias alone."""
    fields = StructType([StructField(name, DoubleType())])
    return with_text_columns(documents, lambda texts: [model.score(texts)], fields, keep=keep)

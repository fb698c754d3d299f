"""Personal data: exact patterns, spread by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and international
phone numbers. Documents also repeat such data in forms that no pattern
proves: a phone number without its country prefix, the name part of an
address, a card number with dots. Every mention that could be personal data
becomes a node of a random field. Neighbouring mentions share one potential,
and every mention shares another with the pattern match that it repeats, or else
with the first mention of the same, however far apart (the skip edges). Loopy message passing then makes labels consistent over the whole
document. Pattern matches keep their labels and pass them on.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from bazaarflow.llm.texts import free_name, with_text_columns

KINDS = ("email", "ip", "card", "phone")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive runs and the look-behind keep long digit runs linear; matches stay the same.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Seven digits or more, with up to two separators between them.
NUMBER = re.compile(r"[0-9](?:[\x20().-]{0,2}[0-9]){6,}+")
NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]  # kind, start, end


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [v * 2 - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses, found from each ``@`` outwards."""
    found, last = [], 0
    for match in DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            found.append((start, match.end()))
            last = match.end()
    return found


def pattern_spans(text: str) -> list[Span]:
    """Every pattern match that passes its check, by kind, then start."""
    found = [(0, s, e) for s, e in emails(text)] if "@" in text else []
    found += [(1, m.start(), m.end()) for m in ADDRESS.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split("."))]
    for match in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", match[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, match.start(), match.end()))
    if "+" in text:
        found += [(3, m.start(), m.end()) for m in PHONE.finditer(text)
                  if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return found


@dataclass
class Mention:
    """A node of the field. ``label`` is 0 for unknown, else the kind plus 1."""

    start: int
    end: int
    label: int
    features: list[int]
    key: str


def mentions(text: str, known: list[Span]) -> list[Mention]:
    """Known spans and other strings that may be personal data, in order."""
    taken = sorted((s, e) for _, s, e in known)
    found = [Mention(s, e, k + 1, *_describe(text[s:e], k == 0)) for k, s, e in known]

    def add(spans, mail):
        at = 0
        for start, end in spans:
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            if at == len(taken) or taken[at][0] >= end:
                found.append(Mention(start, end, 0, *_describe(text[start:end], mail)))

    add((m.span() for m in NUMBER.finditer(text)), False)
    # Name parts that hold a digit, dot or underscore identify someone; plain words don't.
    names = {text[s:e].partition("@")[0].strip(".") for k, s, e in known if k == 0}
    names = {n for n in names if len(n) >= 5 and re.search(r"[A-Za-z][0-9._]|[0-9._][A-Za-z]", n)}
    if names:
        any_name = "|".join(map(re.escape, sorted(names, key=len, reverse=True)))
        add((m.span() for m in re.finditer(rf"(?<![\w.%+-])(?:{any_name})(?![\w%+@-])", text)), True)
    return sorted(found, key=lambda m: (m.start, m.end, m.label))


def _describe(text: str, mail: bool) -> tuple[list[int], str]:
    """Features of a mention, and what it shares with its repetitions."""
    if mail:
        return [0, 1], "m" + text.partition("@")[0].strip(".").lower()
    digits = NOT_DIGIT.sub("", text)
    groups = len(NOT_DIGIT.findall(text))
    return ([0, 2 + min(len(digits), 20) // 2, 13 + min(groups, 4), 18 + ("(" in text), 20 + (text.count(".") == 3)],
            "d" + digits[-7:] if len(digits) < 16 else "c" + digits)


FEATURES, LABELS = 22, len(KINDS) + 1


@dataclass
class Field:
    """Log potentials: feature and label, neighbouring labels, and agreement of repeated mentions."""

    unary: np.ndarray = field(default_factory=lambda: np.zeros((FEATURES, LABELS)))
    chain: np.ndarray = field(default_factory=lambda: np.zeros((LABELS, LABELS)))
    repeat: float = 4.0

    def spread(self, nodes: list[Mention], rounds: int = 10) -> np.ndarray:
        """Label probabilities of every mention by loopy sum-product message passing."""
        n = len(nodes)
        own = np.array([self.unary[m.features].sum(0) for m in nodes])
        for i, m in enumerate(nodes):
            if m.label:
                own[i] = -60.0
                own[i, m.label] = 0.0
        edges = [(i, i + 1, self.chain) for i in range(n - 1)]
        agree, centre = np.eye(LABELS) * self.repeat, {}
        for i, m in enumerate(nodes):
            if m.key not in centre or m.label and not nodes[centre[m.key]].label:
                centre[m.key] = i
        edges += [(centre[m.key], i, agree) for i, m in enumerate(nodes) if centre[m.key] != i]
        left = np.array([e[0] for e in edges] + [e[1] for e in edges], int)
        right = np.array([e[1] for e in edges] + [e[0] for e in edges], int)
        tables = np.array([e[2] for e in edges] + [e[2].T for e in edges]).reshape(-1, LABELS, LABELS)
        back = np.concatenate([np.arange(len(edges)) + len(edges), np.arange(len(edges))])
        sent = np.zeros((len(left), LABELS))
        for _ in range(rounds if len(edges) else 0):
            belief = own.copy()
            np.add.at(belief, right, sent)
            start = (belief[left] - sent[back])[:, :, None] + tables
            top = start.max(1, keepdims=True)
            new = (top + np.log(np.exp(start - top).sum(1, keepdims=True)))[:, 0]
            new -= new.max(1, keepdims=True)
            if np.abs(new - sent).max() < 1e-4:
                break
            sent = new
        np.add.at(own, right, sent)
        chance = np.exp(own - own.max(1, keepdims=True))
        return chance / chance.sum(1, keepdims=True)


def train_field(samples: list[list[Mention]], rounds: int = 150, rate: float = 0.5) -> Field:
    """Fit unary and chain potentials by pseudo-likelihood.

    Pattern matches are the labelled mentions. Unknown mentions that repeat
    none of them count as "not personal"; those that do are left out, as their
    label is what the field is to find. Without samples only repetition counts.
    """
    rows, labels, before = [], [], []
    for nodes in samples:
        keys = {m.key for m in nodes if m.label}
        previous = 0
        for m in nodes:
            if m.label or m.key not in keys:
                rows.append(np.bincount(m.features, minlength=FEATURES))
                labels.append(m.label)
                before.append(previous)
            previous = m.label
    model = Field()
    model.unary[0, 0] = 1.0
    if not rows:
        return model
    x, y, b = np.array(rows, float), np.array(labels), np.array(before)
    target, earlier = np.eye(LABELS)[y], np.eye(LABELS)[b]
    for _ in range(rounds):
        out = x @ model.unary + model.chain[b]
        out = np.exp(out - out.max(1, keepdims=True))
        error = (target - out / out.sum(1, keepdims=True)) / len(x)
        model.unary += rate * (x.T @ error - 1e-3 * model.unary)
        model.chain += rate * (earlier.T @ error - 1e-2 * model.chain)
    return model


def fit_field(documents: DataFrame, rows: int = 2000) -> Field:
    """Train on up to ``rows`` documents with an ``@`` or a long number, those with the smallest hashes."""
    sample = (documents.select("text").filter(F.col("text").rlike(r"@|[0-9][0-9 ().-]{6}"))
              .withColumn("_order", F.xxhash64("text")))
    # Only hashes are ranked; the texts of the chosen ones are read afterwards.
    chosen = sample.select("_order").orderBy("_order").limit(rows).agg(F.max("_order")).first()[0]
    if chosen is None:
        return train_field([])
    texts = sorted({r.text for r in sample.filter(F.col("_order") <= chosen).select("text").dropDuplicates(["text"]).collect()})
    return train_field([mentions(t, pattern_spans(t)) for t in texts])


def added_spans(text: str, known: list[Span], model: Field, least: float = 0.9) -> list[Span]:
    """Mentions that no pattern proves but the field labels with at least this probability."""
    nodes = mentions(text, known)
    if all(m.label for m in nodes):
        return []
    chance = model.spread(nodes)
    best = chance.argmax(1)
    return [(int(k) - 1, m.start, m.end) for m, k, p in zip(nodes, best, chance)
            if not m.label and k and p[k] >= least]


SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                              StructField("end", IntegerType())]))


def _listed(spans: list[Span]) -> list[dict]:
    return [{"kind": KINDS[k], "start": s, "end": e} for k, s, e in sorted(spans)]


def with_personal_data(documents: DataFrame, model: Field, keep: list[str] | None = None) -> DataFrame:
    """Add ``pattern_spans`` and ``spans`` (these and the ones added by the field).

    Positions count code points, ends are exclusive; spans are ordered by kind
    (email, ip, card, phone), then start. Null and empty texts have none.
    """
    def compute(texts: list[str]) -> list:
        known = [pattern_spans(t) for t in texts]
        every = [k + added_spans(t, k, model) for t, k in zip(texts, known)]
        return [[_listed(k) for k in known], [_listed(k) for k in every]]

    fields = StructType([StructField("pattern_spans", SPANS), StructField("spans", SPANS)])
    return with_text_columns(documents, compute, fields, keep=keep)


def masked(text: str, spans: list[Span]) -> str:
    """The text with every span, or run of overlapping spans, replaced by a mark like ``[EMAIL]``."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2], s[0])):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(documents: DataFrame, model: Field) -> DataFrame:
    """The documents with personal data masked in ``text``; a null text becomes empty. Columns stay as they are."""
    def compute(texts: list[str]) -> list:
        known = [pattern_spans(t) for t in texts]
        return [[masked(t, k + added_spans(t, k, model)) for t, k in zip(texts, known)]]

    new = free_name(documents.columns, "_masked")
    out = with_text_columns(documents, compute, StructType([StructField(new, StringType())]))
    return out.select(*[F.col(new).alias(c) if c == "text" else F.col(f"`{c}`") for c in documents.columns])

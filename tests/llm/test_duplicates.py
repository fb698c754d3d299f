"""Near duplicates, repeated strings and their graph and suffix helpers against brute force."""

import hashlib
import random

from bazaarflow.llm import neardup, repeats
from bazaarflow.llm.components import connected_components
from bazaarflow.llm.suffixes import suffix_array

DOCS = "doc_id long, text string, lang string"


def _texts():
    """Made-up texts: near copies of some, copies, odd ones, and a periodic one."""
    draw = random.Random(8)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for _ in range(12):
        base = [draw.choice(words) for _ in range(120)]
        for _ in range(6):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 3, 6])):
                copy[draw.randrange(120)] = draw.choice(words)
            rows.append(" ".join(copy))
    rows += [None, "", " ", "one two", "ONE two", "x " * 400, rows[0]]
    return [(i, t, "en") for i, t in enumerate(rows)] + [(3, rows[3], "en"), (None, rows[5], "en")]


def _shingles(text, n):
    w = (text or "").lower().split()
    return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    rows = _texts()
    sets = [_shingles(t, 4) for _, t, _ in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    least = {}
    for r, (doc, _, _) in zip(root, rows):
        if doc is not None:
            least[r] = min(doc, least.get(r, doc))
    want = sorted((str(doc), len(s), str(least.get(r))) for r, (doc, _, _), s in zip(root, rows, sets))
    docs = spark.createDataFrame(rows, DOCS)
    for block in (1000, 3):  # with blocks of three, groups are compared over several
        monkeypatch.setattr(neardup, "BLOCK", block)
        got = neardup.near_duplicates(docs, words=4).collect()
        assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == want
    assert neardup.near_duplicates(docs.limit(0)).count() == 0


def test_large_groups_with_few_links_are_compared_in_bounded_parts(spark, monkeypatch):
    # Made-up pages of one template: alike enough to share bands, but only the last one is a near duplicate.
    draw = random.Random(5)
    template = [f"t{i}" for i in range(80)]
    texts = [" ".join(template + [f"w{draw.randrange(10 ** 6)}" for _ in range(40)]) for _ in range(300)]
    texts.append(texts[7] + " end")

    class Bounded(neardup.Linker):
        def links(self, keys, *more):
            assert len(keys) <= 60
            return neardup.Linker.links(self, keys, *more)

    monkeypatch.setattr(neardup, "BLOCK", 20)
    monkeypatch.setattr(neardup, "Linker", Bounded)
    got = neardup.near_duplicates(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOCS), words=4)
    assert [r.doc_id for r in got.filter("NOT kept").collect()] == [300]


def test_one_of_each_group_stays(spark):
    docs = spark.createDataFrame(_texts(), DOCS)
    kept = neardup.without_near_duplicates(docs, words=4)
    groups = {r.component_id for r in neardup.near_duplicates(docs, words=4).collect()}
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(g for g in groups if g is not None)


def test_repeated_strings_equal_brute_force(spark, monkeypatch):
    rows, length = _texts(), 200
    coded = [(t or "").encode() for _, t, _ in rows]
    times = {}
    for text in coded:
        for i in range(len(text) - length + 1):
            times[text[i:i + length]] = times.get(text[i:i + length], 0) + 1
    want = []
    for (doc, _, _), text in zip(rows, coded):
        gone = {j for i in range(len(text) - length + 1) if times[text[i:i + length]] > 1 for j in range(i, i + length)}
        rest = bytes(b for i, b in enumerate(text) if i not in gone)
        want.append((str(doc), len(text), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(rest).hexdigest()))
    docs = spark.createDataFrame(rows, DOCS)
    for most in (800, 2):  # with two, common anchors are counted window by window
        monkeypatch.setattr(repeats, "ARRAY_PIECES", most)
        assert sorted((str(r[0]), *r[1:]) for r in repeats.without_repeats(docs, length).collect()) == sorted(want)


def test_suffix_array_equals_sorting():
    draw = random.Random(2)
    for _ in range(3000):
        text = [draw.randint(1, draw.choice([1, 2, 3, 6])) for _ in range(draw.randint(0, 25))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)}

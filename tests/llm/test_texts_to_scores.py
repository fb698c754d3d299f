"""Operators on single texts against plain versions, with odd rows: null, empty, repeated, clashing names."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from bazaarflow.llm import contamination, fingerprints, mixing, pii, quality, toxicity, urls
from bazaarflow.llm.tokens import MergeTable, with_token_counts

DOCS = "doc_id long, text string, score string, source string"


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows for the tests."""
    return spark.createDataFrame([(1, None, "a", "x"), (2, "", "b", None), (3, "idiot one two", "c", "x"),
                                  (3, "idiot one two", "c", "x"), (None, "word " * 30000, "d", "y")], DOCS)


def test_token_counts_equal_the_tokenizer_library(spark, odd):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, table = Tokenizer.from_file(path), MergeTable.load(path)
    draw = random.Random(4)
    signs = "abcaaa'stTreéÉß ıİΣσς漢字١２3\t\n\r\x1c\x85—!!$%<|>_́🙂👩‍💻한글"
    texts = ["".join(draw.choice(signs) for _ in range(draw.randint(0, 40))) for _ in range(3000)]
    texts += ["<|startoftext|>hi<|endoftext|> <|ENDOFTEXT|>", "", "a" * 3000]
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert table.count(texts).tolist() == want
    rows = with_token_counts(odd, table).collect()
    assert [(r.doc_id, r.n_bytes) for r in rows if r.doc_id in (1, 2)] == [(1, 0), (2, 0)] and len(rows) == 5


def _plain_spans(text):
    found = []
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
            if (kind == 0 or kind == 1 and all(int(p) < 256 for p in m[0].split("."))
                    or kind == 2 and 16 <= len(digits) <= 19 and luhn % 10 == 0 or kind == 3 and 8 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return found


def test_personal_data_patterns_and_repetitions(spark, odd):
    draw = random.Random(3)
    for _ in range(20000):
        text = "".join(draw.choice("ab01234567890.@@.+- ()é") for _ in range(draw.randint(0, 60)))
        assert pii.pattern_spans(text) == _plain_spans(text)
    # Made-up numbers and addresses.
    text = "call +1 (555) 010-7788 now or 555 010 7788, not 1234567; jo.doe7@a.example or jo.doe7"
    known = pii.pattern_spans(text)
    more = pii.added_spans(text, known, pii.train_field([]))
    assert [text[s:e] for _, s, e in more] == ["555 010 7788", "jo.doe7"]
    assert pii.masked(text, known + more) == "call [PHONE] now or [PHONE], not 1234567; [EMAIL] or [EMAIL]"
    # However often it is repeated, and before as well as after the match.
    text = "555 010 7788; " * 15 + "+1 555 010 7788" + "; 555 010 7788" * 40
    assert len(pii.added_spans(text, pii.pattern_spans(text), pii.Field())) == 55
    # A number that looks personal enough needs no match beside it.
    sure = pii.Field()
    sure.unary[0, pii.KINDS.index("phone") + 1] = 8.0
    assert pii.added_spans("call 555 010 7788", [], sure) == [(3, 5, 17)] and not pii.added_spans("call", [], sure)
    masked = pii.mask_personal_data(odd, pii.fit_field(odd))
    assert masked.columns == odd.columns and masked.count() == 5


def test_benchmark_items_are_found_despite_edits(spark):
    draw = random.Random(1)
    words = ["alpha", "river", "stone", "cloud", "table", "green", "seven", "music"]
    items = [(i, " ".join(draw.choice(words) + str(draw.randint(0, 99)) for _ in range(30))) for i in range(20)]
    rows = []
    for i, text in items:
        letters = list(text.upper())
        for _ in range(int(len(text) * 0.04)):
            letters[draw.randrange(len(letters))] = "#"
        rows.append((i, "before " * 40 + "".join(letters) + "\n after" * 30))
    rows += [(100, "before after " * 200), (101, None), (102, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (50, None), (51, " ")], "item_id long, text string")
    for at_once in (1000, 7):
        got = contamination.contaminated(docs, benchmark, items_at_once=at_once).collect()
        assert sorted((r.doc_id, r.item_id) for r in got) == [(i, i) for i in range(20)]
    assert contamination.without_contaminated(docs, benchmark).count() == 3
    assert contamination.without_contaminated(docs, benchmark.limit(0)).count() == len(rows)


def test_classifiers_separate_held_out_texts(spark, odd):
    draw = random.Random(9)

    def text(bad):
        words = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 8))) for _ in range(60)]
        return " ".join(w + "!!" if bad and draw.random() < 0.5 else w for w in words)

    samples = [(text(i % 4 == 0), int(i % 4 > 0)) for i in range(600)]
    model = quality.train(samples[:400])
    right = [(s >= 0.5) == bool(y) for s, (_, y) in zip(model.score([t for t, _ in samples[400:]]), samples[400:])]
    assert sum(right) > 190
    scored = quality.with_quality(odd, model)
    assert scored.count() == 5 and dict(scored.dtypes)["score"] == "double"

    samples = [(f"{text(False)} {draw.choice(['idiot', 'zorgle', 'zorgly'])} zorgs" if i % 5 == 0 else text(False), int(i % 5 == 0))
               for i in range(600)]
    model = toxicity.train(samples[:400])
    right = [(s >= 0.3) == bool(y) for s, (_, y) in zip(model.score([t for t, _ in samples[400:]]), samples[400:])]
    assert sum(right) > 195
    assert toxicity.with_toxicity(odd, toxicity.train([])).where("score >= 0.3").count() == 2


def test_fingerprints_estimate_weighted_similarity(spark):
    draw = random.Random(2)
    base = ["".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(400)]
    rows = [(0, " ".join(base)), (1, " ".join(base)), (2, " ".join(base[:300])), (3, None), (4, ""), (5, "other words")]
    df = spark.createDataFrame(rows, "k int, text string")
    got = {r.k: r.fingerprint for r in fingerprints.fingerprints(df.repartition(2, "k"), ["k"], samples=64).collect()}
    assert got[0] == got[1] != got[2] and got[3] == got[4]
    pair = spark.createDataFrame([(got[0], got[2]), (got[0], got[5])], "a string, b string")
    near = [r[0] for r in pair.select(fingerprints.likeness(F.col("a"), F.col("b"), 64)).collect()]
    assert abs(near[0] - 0.75) < 0.2 and near[1] < 0.05


@pytest.mark.parametrize("blocks, weights", [
    ([500, 300, 40, 7], [5.0, 3.0, 1.5, 0.5]),
    ([20000] + [2100] * 19, [(1 / 3) ** 0.5] + [(2 / 57) ** 0.5] * 19),
    ([900] + [2] * 600, [600.0] + [1.0] * 600),
    ([3, 5, 0, 4], [0.1, 0.7, 0.2, 0.0]),
])
def test_mix_keeps_every_source_within_a_block_of_its_target(blocks, weights):
    order = list(mixing.schedule(blocks, weights))
    assert sorted(order) == [(j, i) for j, n in enumerate(blocks) for i in range(n)]
    # The ideal mix: in every slot, sources with blocks left share by their weights.
    ideal, placed = [0.0] * len(blocks), [0] * len(blocks)
    for source, _ in order:
        placed[source] += 1
        time = 1.0
        while time > 1e-9:
            left = [j for j, n in enumerate(blocks) if n - ideal[j] > 1e-9]
            left = [j for j in left if weights[j]] or left
            total = sum(weights[j] or 1.0 for j in left)
            step = min([time] + [(blocks[j] - ideal[j]) * total / (weights[j] or 1.0) for j in left])
            for j in left:
                ideal[j] += step * (weights[j] or 1.0) / total
            time -= step if left else time
        assert all(abs(n - m) < 1 + 1e-6 for n, m in zip(placed, ideal))


def test_mix_keeps_all_rows(spark, odd):
    mixed = mixing.mix_sources(odd, block=2)
    assert mixed.count() == 5 and mixed.select("mix_position").distinct().count() == 5
    assert mixing.mix_sources(odd.limit(0)).count() == 0


def test_urls_follow_rules_then_classifier(spark):
    pages = spark.createDataFrame([(1, "HTTP://A.Example.COM/en/x?q#f"), (2, None), (3, "no scheme"), (4, "x://notexample.com?y"),
                                   (5, "https://www.free-casino.test/en/1"), (6, "https://weather.test/en/1")],
                                  "page_id int, url string")
    rules = [("com/", "allow"), ("example.com/en/", "block")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(
        pages, rules, urls.fit_url_classifier(urls.labelled_urls(spark))).collect()}
    assert got[1] == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert got[2][:3] == got[3][:3] == ("", "", None) and got[4][:3] == ("notexample.com", "", None)
    assert got[5][3] == "block" and got[6][3] == "allow"

"""BM25 search on a three-product catalog built here."""

import math
import random

import pytest
from pyspark.sql import functions as F

from bazaarflow.operators import search


@pytest.fixture()
def docs(spark):
    rows = [("1", "red ring", "small ring", ["gift"], "c"), ("2", "blue bolt", "red red bolt", ["red", "tool"], "c"),
            ("3", "old gear", "large gear", None, "c"), ("4", None, None, [], "c")]
    return spark.createDataFrame(rows, "product_id string, name string, description string, tags array<string>, category string")


def test_scores_follow_bm25(spark, docs):
    queries = spark.createDataFrame([("red",), ("RED",), ("reds",), ("",), (None,)], "query string")
    got = {(r.query, r.product_id): r.score
           for r in search.search_products(search.build_postings(docs), docs, queries).collect()}
    assert got == {("red", "1"): 2.942488, ("red", "2"): 1.248328,
                   ("RED", "1"): 2.942488, ("RED", "2"): 1.248328}


def test_tags_field_alone(spark, docs):
    queries = spark.createDataFrame([("red",)], "query string")
    rows = search.search_field(search.build_postings(docs, ("tags",)), docs, queries, "tags").collect()
    assert [(r.product_id, r.score, r.hits) for r in rows] == [("2", 0.60997, 1)]


def test_no_hit_gives_one_empty_row(spark, docs):
    queries = spark.createDataFrame([("zzz",)], "query string")
    rows = search.search_field(search.build_postings(docs, ("name",)), docs, queries, "name").collect()
    assert len(rows) == 1 and rows[0].hits == 0 and rows[0].product_id is None


def test_tokens_keep_letters_digits_and_joiners(spark):
    from pyspark.sql import functions as F
    from bazaarflow.functions.text import tokens
    df = spark.createDataFrame([("Ёлка-2026 o'neil e.g. ТЕСТ_1 ",)], "t string")
    assert df.select(tokens(F.col("t")).alias("x")).first().x == ["ёлка", "2026", "o'neil", "e.g", "тест_1"]


def test_zero_hit_queries(spark, docs):
    searches = spark.createDataFrame([("red", "u1"), ("nothing", "u1"), ("nothing", "u2"), ("nothing", None), ("", "u3")],
                                     "query string, user_id string")
    got = {r.query: (r.searches, r.users) for r in search.zero_hit_queries(search.build_postings(docs), searches).collect()}
    assert got == {"nothing": (3, 2), "": (1, 1)}


def most_rows(plan) -> int:
    """The most rows that any step of a finished plan made."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return most_rows(plan.executedPlan())
    made = plan.metrics().get("numOutputRows")
    below = [plan.plan()] if kind.endswith("QueryStageExec") else [plan.children().apply(i) for i in range(plan.children().size())]
    return max([made.get().value() if made.isDefined() else 0, *map(most_rows, below)])


@pytest.mark.parametrize("job", ["products", "field", "zero hits"])
def test_rows_do_not_follow_the_pairs_of_queries_and_products(spark, job):
    words = [f"w{i}" for i in range(8)]
    docs = spark.createDataFrame([(f"p{i:03}", f"{words[i % 8]} item", None, None, "c") for i in range(200)],
                                 "product_id string, name string, description string, tags array<string>, category string")
    queries = spark.createDataFrame([(" ".join(w for j, w in enumerate(words) if i >> j & 1), "u") for i in range(1, 121)],
                                    "query string, user_id string")
    postings = search.build_postings(docs)
    found = {"products": lambda: search.search_products(postings, docs, queries, k=2),
             "field": lambda: search.search_field(postings, docs, queries, k=2),
             "zero hits": lambda: search.zero_hit_queries(postings, queries)}[job]()
    assert len(found.collect()) == (0 if job == "zero hits" else 240)
    # Over 10,000 of the 24,000 pairs match.
    assert most_rows(found._jdf.queryExecution().executedPlan()) < 2000


def test_first_products_equal_a_plain_search(spark):
    rng, words = random.Random(5), ["red", "blue", "mug", "lamp", "kit"]
    text = lambda n: " ".join(rng.choices(words + ["x", "y"], k=rng.randint(1, n)))
    rows = [(f"p{i:02}", text(3), rng.choice([None, text(5)]), [text(1)], "c") for i in range(90)]
    docs = spark.createDataFrame(rows, "product_id string, name string, description string, tags array<string>, category string")
    asked = ["red", "RED", "mug lamp", "lamp mug  lamp", "red blue kit", "kit zzz", " ".join(words)]
    queries = spark.createDataFrame([(q,) for q in asked], "query string")
    bags = {f: {r[0]: (r[n] if f != "tags" else " ".join(r[n])).split() for r in rows if r[n]}
            for n, f in ((1, "name"), (2, "description"), (3, "tags"))}

    def scores(query, fields):
        best = {}
        for field, boost in fields.items():
            held, terms = bags[field], set(query.lower().split())
            mean = sum(map(len, held.values())) / len(held)
            df = {t: sum(t in b for b in held.values()) for t in terms}
            for p, b in held.items():
                if terms & set(b):
                    s = sum(math.log(1 + (len(held) - df[t] + 0.5) / (df[t] + 0.5)) * b.count(t) * 2.2
                            / (b.count(t) + 1.2 * (0.25 + 0.75 * len(b) / mean)) for t in terms)
                    best[p] = max(best.get(p, 0), round(s * boost, 6))
        return sorted(best.items(), key=lambda x: (-x[1], x[0]))

    postings = search.build_postings(docs)
    got = search.search_products(postings, docs, queries, k=7).collect()
    want = {(q, i + 1, p): s for q in asked for i, (p, s) in enumerate(scores(q, search.DEFAULT_BOOSTS)[:7])}
    assert {(r.query, r.position, r.product_id): r.score for r in got} == pytest.approx(want, abs=2e-6)
    got = search.search_field(postings, docs, queries, "description", k=7).collect()
    want = {(q, i + 1, p): (len(all_), all_[0][1], s) for q in asked for all_ in [scores(q, {"description": 1.0})]
            for i, (p, s) in enumerate(all_[:7])}
    found = {(r.query, r.position, r.product_id): (r.hits, r.max_score, r.score) for r in got}
    assert found.keys() == want.keys() and all(found[x] == pytest.approx(want[x], abs=2e-6) for x in want)


def test_short_queries_are_scored_in_many_tasks(spark):
    docs = spark.createDataFrame([(f"p{i}", f"w{i % 5} item") for i in range(20)], "product_id string, name string")
    queries = spark.createDataFrame([(f"item w{i % 5} x{i}",) for i in range(40)], "query string")
    postings, asked = search.build_postings(docs, ("name",)), search.distinct_queries(queries)
    scored = search.scored_groups(postings, search.searched_entries(postings, asked), asked, {"name": 1.0})
    tasks = {(r.ask, r.task) for r in scored.select("ask", F.spark_partition_id().alias("task")).collect()}
    # All scores of a query come up in one task, but those of all queries do not.
    assert len(tasks) == 40 and len({task for _, task in tasks}) > 1


def test_single_field_search_scores_once(spark, docs):
    queries = spark.createDataFrame([("red",)], "query string")
    found = search.search_field(search.build_postings(docs, ("name",)), docs, queries)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("sum(part") == 1


def test_conversions_search_once(spark, sf0001):
    from bazaarflow.plans.search import search_conversion
    plan = search_conversion(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    # The products shown are found before, not again in each place that reads them.
    assert "avgdl" not in plan

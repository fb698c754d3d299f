"""Ranked text search over the moderated catalog with BM25.

The index is a postings table ``(product_id, field, term, tf, dl)``. A batch
of queries is answered by one job, whose size follows what the queries can
tell apart and not the number of matching (query, product) pairs:

- Queries with the same set of tokens are answered once.
- Products whose field has the same length and the same counts of every
  searched term get the same score from any query. They form a group that is
  scored once and stands for its number of products. Its lowest product id
  names it.

The first ``k`` products of a query come from its first ``k`` groups of each
field, by score and lowest id: every earlier group holds an earlier product.
Top-k per query is a rank filter, which Spark plans as a per-partition group
limit before the final shuffle.

Scoring, with k1 = 1.2 and b = 0.75::

    idf   = ln(1 + (N - df + 0.5) / (df + 0.5))
    score = boost * sum(idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl)))

``N``, ``df`` and ``avgdl`` count the documents with at least one token in
the field. Scores are rounded to 6 decimals before ranking; ties go to the
lower product id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from bazaarflow.functions.text import bag_tokens, tokens
from bazaarflow.operators.sizing import computed_once, spread_by

K1 = 1.2
B = 0.75
# Shares of the queries that are scored apart.
SLICES = 256
DEFAULT_BOOSTS = {"name": 3.0, "description": 1.0, "tags": 1.0}


def latest_documents(catalog: DataFrame, blocked: DataFrame) -> DataFrame:
    """One document per product id: its newest catalog row, unless blocked.

    The newest row has the greatest ``updated_at``, then ``source_file``.
    Ids named by any stop-list snapshot are left out.
    """
    cols = [c for c in catalog.columns if c not in ("product_id", "updated_at", "source_file")]
    best = F.max(F.struct("updated_at", "source_file", *cols))
    docs = (catalog.where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(best.alias("d"))
            .select("product_id", *[F.col(f"d.{c}").alias(c) for c in catalog.columns if c != "product_id"]))
    return docs.join(blocked, "product_id", "left_anti")


def build_postings(docs: DataFrame, fields: tuple[str, ...] = ("name", "description", "tags")) -> DataFrame:
    """Postings ``product_id, field, term, tf, dl`` of string and string-array fields."""
    kinds = dict(docs.dtypes)
    per_field = []
    for field in fields:
        toks = bag_tokens(F.col(field)) if kinds[field].startswith("array") else tokens(F.col(field))
        per_field.append(F.struct(F.lit(field).alias("field"), toks.alias("toks")))
    bags = (docs.select("product_id", F.explode(F.array(*per_field)).alias("f"))
            .select("product_id", "f.field", "f.toks")
            .where(F.col("toks").isNotNull() & (F.size("toks") > 0))
            .withColumn("dl", F.size("toks").cast("int")))
    terms = bags.select("product_id", "field", "dl", F.explode("toks").alias("term"))
    return (terms.groupBy("product_id", "field", "term")
            .agg(F.count(F.lit(1)).cast("int").alias("tf"), F.first("dl").alias("dl"))
            .select("product_id", "field", "term", "tf", "dl"))


def distinct_queries(queries: DataFrame) -> DataFrame:
    """Distinct non-null queries with their sorted distinct tokens: ``query, terms, ask``.

    ``ask`` is a digest of the tokens, equal for queries that mean the same.
    """
    terms = F.array_sort(F.array_distinct(tokens(F.col("query"))))
    # Filters on terms would otherwise split every logged query into tokens, not each distinct one.
    return computed_once(queries.select("query").where(F.col("query").isNotNull()).distinct()
                         .withColumn("terms", terms)
                         .withColumn("ask", F.unhex(F.sha2(F.array_join("terms", " "), 256))))


def field_statistics(postings: DataFrame) -> DataFrame:
    """Per field: ``n_docs`` and ``avgdl`` over documents with a token in it."""
    lengths = postings.select("product_id", "field", "dl").dropDuplicates(["product_id", "field"])
    return lengths.groupBy("field").agg(F.count(F.lit(1)).alias("n_docs"), F.avg("dl").alias("avgdl"))


def searched_entries(postings: DataFrame, asked: DataFrame) -> DataFrame:
    """Per field and product, the counts of the terms that some query asks for: ``field, product_id, dl, found``."""
    searched = asked.select(F.explode("terms").alias("term")).distinct()
    return (postings.join(searched, "term", "left_semi")
            .groupBy("field", "product_id", "dl")
            .agg(F.array_sort(F.collect_list(F.struct("term", "tf"))).alias("found")))


def scored_groups(postings: DataFrame, entries: DataFrame, asked: DataFrame, boosts: dict[str, float]) -> DataFrame:
    """Every matching query and group of products: ``slice, ask, field, first_id, products, score``, rounded.

    Each slice of the queries gets a copy of the group entries that it asks for, so a common
    term is matched in many tasks, and all scores of a query come up in one place.
    """
    groups = (entries.groupBy("field", "dl", "found")
              .agg(F.min("product_id").alias("first_id"), F.count(F.lit(1)).alias("products"))
              .select("field", "dl", "first_id", "products", F.inline("found")))
    df = groups.groupBy("field", "term").agg(F.sum("products").alias("df"))
    idf = F.log(1 + (F.col("n_docs") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = F.col("tf") + K1 * (1 - B + B * F.col("dl") / F.col("avgdl"))
    parts = (groups.join(df, ["field", "term"]).join(F.broadcast(field_statistics(postings)), "field")
             .select("field", "first_id", "products", "term", (idf * F.col("tf") * (K1 + 1) / norm).alias("part")))
    boost = F.lit(None).cast("double")
    for field, value in boosts.items():
        boost = F.when(F.col("field") == field, F.lit(float(value))).otherwise(boost)
    wanted = (asked.dropDuplicates(["ask"])
              .select(F.pmod(F.hash("ask"), F.lit(SLICES)).alias("slice"), "ask", F.explode("terms").alias("term")))
    asked_for = parts.join(wanted.select("slice", "term").distinct(), "term")
    return (spread_by(wanted, "slice").join(spread_by(asked_for, "slice"), ["slice", "term"])
            .groupBy("slice", "ask", "field", "first_id", "products").agg(F.sum("part").alias("s"))
            .select("slice", "ask", "field", "first_id", "products", F.round(F.col("s") * boost, 6).alias("score")))


def top_matches(scored: DataFrame, entries: DataFrame, k: int) -> DataFrame:
    """The first ``k`` products of every query by their best field: ``ask, position, product_id, score, hits``.

    ``hits`` counts all products found in one field, the one that finds most.
    """
    best = Window.partitionBy("slice", "ask", "field").orderBy(F.desc("score"), F.asc("first_id"))
    # In the order of the places, so that one sort serves both.
    every = best.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    groups = (scored.withColumn("hits", F.sum("products").over(every))
              .withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= k))
    alike = Window.partitionBy("field", "dl", "found").orderBy("product_id")
    members = (entries.withColumn("first_id", F.min("product_id").over(alike))
               .withColumn("_place", F.row_number().over(alike)).where(F.col("_place") <= k)
               .select("field", "first_id", "product_id"))
    products = (groups.select("ask", "field", "first_id", "score", "hits").join(members, ["field", "first_id"])
                .groupBy("ask", "product_id").agg(F.max("score").alias("score"), F.max("hits").alias("hits")))
    order = Window.partitionBy("ask").orderBy(F.desc("score"), F.asc("product_id"))
    return (products.withColumn("position", F.row_number().over(order).cast("int")).where(F.col("position") <= k)
            .select("ask", "position", "product_id", "score", "hits"))


def search_products(postings: DataFrame, docs: DataFrame, queries: DataFrame,
                    boosts: dict[str, float] | None = None, k: int = 10) -> DataFrame:
    """Top ``k`` products per query: ``query, position, product_id, name, category, score``."""
    boosts = boosts or DEFAULT_BOOSTS
    post, asked = postings.where(F.col("field").isin(*boosts)), distinct_queries(queries)
    entries = searched_entries(post, asked)
    top = top_matches(scored_groups(post, entries, asked, boosts), entries, k)
    return (top.join(docs.select("product_id", "name", "category"), "product_id")
            .join(asked.select("query", "ask"), "ask")
            .select("query", "position", "product_id", "name", "category", "score"))


def search_field(postings: DataFrame, docs: DataFrame, queries: DataFrame, field: str = "name",
                 k: int = 10) -> DataFrame:
    """Single-field search with the hit count and top score of each query.

    A query without a hit gives one row with ``hits`` 0 and nulls elsewhere.
    """
    post, asked = postings.where(F.col("field") == field), distinct_queries(queries)
    entries = searched_entries(post, asked)
    top = (top_matches(scored_groups(post, entries, asked, {field: 1.0}), entries, k)
           .withColumn("max_score", F.max("score").over(Window.partitionBy("ask")))
           .join(docs.select("product_id", "name", "description", "tags"), "product_id"))
    return (asked.select("query", "ask").join(top, "ask", "left")
            .select("query", F.coalesce("hits", F.lit(0)).alias("hits"), "max_score", "position", "product_id", "score",
                    "name", "description", "tags"))


def zero_hit_queries(postings: DataFrame, searches: DataFrame,
                     boosts: dict[str, float] | None = None) -> DataFrame:
    """Searched queries that match nothing: ``query, searches, users``.

    A query matches if any field holds any of its terms, so no scores are needed.
    """
    held = postings.where(F.col("field").isin(*(boosts or DEFAULT_BOOSTS))).select("term").distinct()
    matched = (distinct_queries(searches).select("query", F.explode("terms").alias("term"))
               .join(held, "term", "left_semi").select("query").distinct())
    asked = searches.where(F.col("query").isNotNull())
    return (asked.join(matched, "query", "left_anti")
            .groupBy("query").agg(F.count(F.lit(1)).alias("searches"),
                                  F.countDistinct("user_id").alias("users")))


def conversions(searches: DataFrame, shown: DataFrame, purchases: DataFrame, window_s: int = 86_400) -> DataFrame:
    """Searches per query, and those whose user bought a product shown for it within ``window_s`` seconds.

    ``searches`` has ``query, user_id, at``, ``shown`` has ``query, product_id``
    and ``purchases`` has ``user_id, product_id, bought_at``. A search looks for
    purchases in its own stretch of time and the next, by user and product, and
    counts once however many it finds.
    """
    width = window_s * 1_000_000
    bucket = lambda at: F.floor(F.unix_micros(at) / width)
    alike = searches.groupBy("query", "user_id", "at").agg(F.count(F.lit(1)).alias("n"))
    bought = purchases.withColumn("_bucket", bucket("bought_at"))
    asked = (alike.filter("at IS NOT NULL").join(shown, "query")
             .withColumn("_bucket", F.explode(F.array(bucket("at"), bucket("at") + 1))))
    gap = F.unix_micros("bought_at") - F.unix_micros("at")
    followed = asked.join(bought, (asked["user_id"] == bought["user_id"]) & (asked["product_id"] == bought["product_id"])
                          & (asked["_bucket"] == bought["_bucket"]) & (gap >= 0) & (gap < width), "left_semi")
    converted = (followed.select("query", "user_id", "at", "n").distinct()
                 .groupBy("query").agg(F.sum("n").alias("conversions")))
    return (searches.groupBy("query").agg(F.count(F.lit(1)).alias("searches"))
            .join(shown.groupBy("query").agg(F.count(F.lit(1)).cast("int").alias("shown")), "query", "left")
            .join(converted, "query", "left")
            .select("query", F.coalesce("shown", F.lit(0)).alias("shown"), "searches",
                    F.coalesce("conversions", F.lit(0)).alias("conversions"))
            .withColumn("conversion_rate", F.col("conversions") / F.col("searches")))

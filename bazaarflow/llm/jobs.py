"""Corpus jobs over a folder of tables: ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from bazaarflow.llm import (contamination, copies, mixing, neardup, pii, quality, repeats, toxicity, urls,
                            whitening)
from bazaarflow.llm.labelled import fold_of
from bazaarflow.llm.tokens import MergeTable, with_token_counts
from bazaarflow.sources.tables import load_table

URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block")]


def _judged(scored: DataFrame, folds: int, held_out: int, threshold: float) -> DataFrame:
    return scored.select("doc_id", (fold_of(F.col("doc_id"), folds) == held_out).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """A toxicity score for every document; labels of the held-out fold are never learned."""
    documents = load_table(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity(documents, load_table(spark, tables_dir, "labels"), folds=4, held_out=2)
    return _judged(toxicity.with_toxicity(documents, model, keep=["doc_id"]), 4, 2, threshold)


def good_documents(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """A quality score for every document; labels of the held-out fold are never learned."""
    documents = load_table(spark, tables_dir, "documents")
    model = quality.fit_quality(documents, load_table(spark, tables_dir, "labels"), folds=3, held_out=1)
    return _judged(quality.with_quality(documents, model, keep=["doc_id"]), 3, 1, threshold)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their place in a mix that weighs sources by the root of their size."""
    return mixing.mix_sources(load_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None,
                    context: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length.

    ``tokenizer`` is a vocabulary file; by default ``word_bpe_49k.json`` in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    table = MergeTable.load(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return (with_token_counts(load_table(spark, tables_dir, "documents"), table, keep=["doc_id"])
            .withColumn("over_limit", F.col("n_tokens") > context))


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the pattern matches, and all spans."""
    documents = load_table(spark, tables_dir, "documents")
    found = pii.with_personal_data(documents, pii.fit_field(documents), keep=["doc_id"])
    counts = [F.expr(f"cast(size(filter(pattern_spans, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}")
              for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined("pattern_spans").cast("binary"), 256).alias("base_sha256"),
                        _joined("spans").alias("spans"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document, by shingles of four words and a similarity of 0.8."""
    return (neardup.near_duplicates(load_table(spark, tables_dir, "documents"), words=4, percent=80)
            .select("doc_id", "n_shingles", "component_id", "kept"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its number of edits."""
    return contamination.contaminated(load_table(spark, tables_dir, "documents"),
                                      load_table(spark, tables_dir, "benchmark"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's URL, by rules first and by the trained classifier otherwise."""
    classifier = urls.fit_url_classifier(urls.labelled_urls(spark))
    pages = load_table(spark, tables_dir, "pages").select("page_id", "url")
    return (urls.judge_urls(pages, URL_RULES, classifier)
            .select("page_id", "host", "path", "rule", "verdict", "block_chance"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without byte strings of 200 that occur twice in the corpus."""
    return repeats.without_repeats(load_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened coordinates of every embedding."""
    return (whitening.whitened(load_table(spark, tables_dir, "embeddings"))
            .withColumn("deviation", F.col("deviation").try_cast("long")))


def copied_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of exact copies of every document, white space aside."""
    return copies.exact_copies(load_table(spark, tables_dir, "documents"))

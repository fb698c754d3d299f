"""Bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def fold_of(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_documents(documents: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                       rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of up to ``rows`` labelled documents outside the held-out fold.

    The ids with the smallest hashes are taken, so the sample is the same on
    every run. Rows without id or label are ignored; of conflicting labels of
    one id the larger counts. Only the chosen ids, at most ``rows``, are sent
    to the tasks that read the texts. A null text becomes an empty one.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
              .filter(fold_of(F.col("doc_id"), folds) != held_out)
              .groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label"))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                   rows: int) -> list[tuple[str, int]]:
    """The texts and labels of ``labelled_documents``, in a fixed order."""
    texts = labelled_documents(documents, labels, label, folds, held_out, rows).collect()
    return [(r.text, r.label) for r in sorted(texts, key=lambda r: (r.doc_id, r.text))]

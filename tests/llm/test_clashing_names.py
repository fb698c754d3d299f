"""Columns of the caller's tables that are named like the operators' own helpers."""

from bazaarflow.llm import mixing, neardup, pii

NAMES = ["doc_id", "text", "source", "_text", "_copy", "_source", "_part", "_masked", "_document"]


def _rows(df):
    return sorted(tuple(r[c] for c in NAMES) for r in df.collect())


def test_helper_columns_do_not_replace_those_of_the_table(spark):
    # Made-up rows.
    rows = [(i, f"number {i} of some short texts {i * 7}", "ab"[i % 2], "t", "c", "s", "p", "m", "d") for i in range(6)]
    docs = spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'doc_id' else 'string'}" for c in NAMES))
    assert _rows(neardup.without_near_duplicates(docs)) == rows
    assert _rows(mixing.mix_sources(docs)) == rows
    masked = pii.mask_personal_data(docs, pii.train_field([]))
    assert masked.columns == NAMES and _rows(masked) == rows

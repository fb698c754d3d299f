import hashlib
import re

from bazaarflow.llm.copies import exact_copies, without_copies


def expected(rows):
    """Groups by a dictionary: id to (kept id, size, digest)."""
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(doc_id)
    return {d: (min(ids), len(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for d in ids}


def test_equals_grouping_by_dictionary(spark):
    rows = [(1, "one  two"), (2, "one\ttwo"), (3, "one two "), (4, None), (5, ""), (6, " "), (7, "ONE two"), (8, "x" * 200_000),
            (9, "x" * 200_000), (10, "x" * 199_999 + "y")]
    # A text that half of all rows hold, and many with a common beginning.
    rows += [(i, "the same\n\nfor all") for i in range(100, 400)] + [(i, f"{'begins alike ' * 5}{i % 90}") for i in range(400, 700)]
    found = exact_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in found} == expected(rows)
    assert len(found) == len(rows) and all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_documents_keep_their_columns(spark):
    rows = [(3, "a b", "x", 1), (3, "a b", "x", 1), (5, "a  b", "y", 2), (None, "a b", "z", 3), (None, "alone", None, None)]
    found = without_copies(spark.createDataFrame(rows, "doc_id long, text string, row string, kept int")).collect()
    assert sorted(map(tuple, found), key=str) == [(3, "a b", "x", 1), (None, "alone", None, None)]


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []

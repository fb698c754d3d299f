"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``,
``text`` and any further columns): scoring, fingerprinting, deduplication,
decontamination, personal-data search, token counting, source mixing and
URL filtering. ``jobs`` applies them to a folder of tables.
"""

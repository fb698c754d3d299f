"""Marketplace analytics on Spark DataFrames and Structured Streaming.

The package validates and decodes framed topic messages, moderates the
product catalog against a growing stop list, archives and analyses orders,
recommends products, runs BM25 search over the catalog and evaluates
dashboard panels and alerts over broker metrics.
"""

from bazaarflow.session import build_session, run_folder

__all__ = ["build_session", "run_folder"]

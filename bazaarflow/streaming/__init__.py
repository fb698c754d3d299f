"""Structured Streaming jobs: moderation, archiving, indexing, counts and alerts.

Every job reads a stream, keeps its progress in a checkpoint folder and
writes sinks that a replayed micro-batch leaves unchanged, so a job stopped
at any point resumes where it left off without loss or duplicates.
"""

"""Jobs: each reads the marketplace tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with
defaults, reads whole tables, and leaves planning to Catalyst.
"""

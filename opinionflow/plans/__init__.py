"""Batch jobs: each reads the landed tables from a folder, composes operators
and returns its result as a DataFrame (writing side outputs where it has any).

Every job takes ``(spark, tables_dir)`` first; other parameters have the
defaults the dashboards and the corpus builder use.
"""

"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames; the jobs over whole tables are in ``jobs``.
"""

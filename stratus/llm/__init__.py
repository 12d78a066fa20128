"""Operators that prepare text corpora for language-model training.

Each operator takes DataFrames and returns DataFrames. `queries` holds thin functions of
(spark, folder) that apply them to the `documents`, `benchmark`, `labels` and `pages` tables.
"""

"""Operators for preparing text corpora that train language models.

Each module holds one operator: a function over DataFrames with its own
parameters, and a job of (spark, tables_dir) that applies it to a whole
delivered table. Nothing outside this package depends on it.
"""

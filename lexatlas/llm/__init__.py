"""Operators that prepare large text corpora for training language models.

Token counts, passage and near-duplicate removal, language and quality
models, benchmark decontamination, packing, sharding and license scans.  Each
module holds one operator over DataFrames; ``jobs`` applies them to stored
tables.  Nothing else in the library imports this package.
"""

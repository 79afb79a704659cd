"""Preparing text corpora for language-model training: deduplication, filtering, mixing,
tokenising and formatting of documents and conversations.

Each module holds one operator with its own interface (DataFrame in, DataFrame out) and one
job, a function of ``(spark, data_dir)`` that applies it to a whole table. Nothing outside
this subpackage imports it.
"""

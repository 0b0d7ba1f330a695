"""Operators that prepare text and embeddings for training language models.

Each module holds one operator over Spark DataFrames and, beside it, a query
``(spark, folder)`` that applies it to a whole table.  Nothing else in the
library imports this subpackage.
"""

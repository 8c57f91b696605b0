"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames of documents, with its method described at
the top; ``jobs`` has one function of (spark, folder) for each registered query.
"""

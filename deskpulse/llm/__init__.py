"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator of DataFrames; ``batches``, ``words``,
``pieces`` and ``components`` are the helpers they share.
"""

"""Preparing text corpora for language-model training.

Each module holds one operator on Spark DataFrames; ``jobs`` applies them to
the stored tables ``documents``, ``benchmark``, ``labels``, ``pages`` and
``embeddings``.
"""

"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to the ``documents``, ``pages``, ``embeddings`` and
``conversations`` tables of a folder.
"""

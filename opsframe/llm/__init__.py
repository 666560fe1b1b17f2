"""Operators that prepare text corpora and vectors for model training.

Each module holds one operator with its own interface; ``queries`` applies them
to the ``documents``, ``benchmark`` and ``embeddings`` tables.
"""

"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator on DataFrames; ``corpus_pipeline.py`` at the top of the
repository chains five of them. Nothing else in the library imports this package.
"""

"""Operators that prepare text corpora and embeddings for training language models.

Text operators take a DataFrame with an integer `doc_id` and a string `text`; vector operators take `vec_id` and
an array `embedding`. Nothing else in the library depends on this package.
"""

"""Operators that prepare a text corpus and its embeddings for model training."""

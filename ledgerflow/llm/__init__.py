"""Operators that prepare text, web pages and embeddings as model training data."""

"""Operators that prepare web pages, documents and embeddings as training data."""

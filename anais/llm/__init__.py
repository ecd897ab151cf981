"""Operators that prepare text, vectors, pages and conversations for language-model training."""

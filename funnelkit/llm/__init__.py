"""Operators for preparing language-model training data: mixing, filtering, deduplication, tokens, search."""

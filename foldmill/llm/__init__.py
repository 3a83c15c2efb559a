"""Operators that turn a raw text corpus into training data: extraction, filtering, deduplication, tokenisation, packing.

Nothing else in the library imports this package.
"""

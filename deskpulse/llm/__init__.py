"""Prepare a text corpus for language model training: scoring, filtering, deduplication, shuffling and packing.

Nothing else in the library imports this package. See this package's README.md for a description of the operators.
"""

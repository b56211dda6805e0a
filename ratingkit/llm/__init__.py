"""Preparing text corpora for language-model training: cleaning, deduplication, packing, encoding.

Nothing else in the library imports this package.
"""

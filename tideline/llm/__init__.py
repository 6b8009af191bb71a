"""Operators that prepare text for training language models: cleaning, deduplication, tokens, packing, search.

Nothing else in the library imports this subpackage.
"""

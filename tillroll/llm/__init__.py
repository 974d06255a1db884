"""Preparing text corpora for training language models: quality rules,
near-duplicate removal, personal data, mixing, packing, sharding and token files.

Nothing else in the library imports this package.
"""

"""Operators for preparing language-model training data: tokenising, filtering,
near-duplicate and repeated-passage removal, vector search, packing and sharding.

Each operator reads only the columns it names; further columns of its input are
ignored, whatever they are called.
"""

"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames; ``queries`` applies the
operators to the tables of a folder. Nothing outside this package uses it.
"""

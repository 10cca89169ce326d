"""Operators for preparing text corpora to train language models on.

Each module holds one operator on DataFrames and the query that applies it to the tables of
a data folder. Nothing outside this subpackage imports it.
"""

"""Operators that prepare text for training language models.

Each module holds one operator: a function of DataFrames. Nothing else in the
library imports this package.
"""

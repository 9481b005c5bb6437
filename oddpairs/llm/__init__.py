"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame with
its own parameters.  :mod:`oddpairs.llm.jobs` applies them to the tables of a
folder.  Nothing else in the library imports this package.
"""

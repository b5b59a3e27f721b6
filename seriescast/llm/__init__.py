"""Operators for preparing text corpora to train language models.

Each module holds one operator: DataFrame in, DataFrame out.  ``queries`` applies
them to the tables of a folder.  Nothing else in the library imports this package.
"""

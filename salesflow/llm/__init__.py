"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrame to DataFrame;
``queries`` applies them to the tables of a folder.  Nothing else in the
library imports this package.
"""

"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions over DataFrames, and beside it the
named jobs that apply it to the tables of a data folder. Nothing else in the
library imports this subpackage.
"""

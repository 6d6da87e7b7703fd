"""Operators that prepare text and vectors for training language models.

Each module holds one operator as a function of DataFrames; ``queries`` applies
them to the tables of a data folder.
"""

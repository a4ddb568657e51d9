"""Preparation of text for training language models.

Each module holds one operator on plain DataFrames and the query that runs it
over a whole table.  Nothing outside this package imports it.
"""

"""Operators for preparing training text at scale: extraction, filters, de-duplication, search, mixing, encoding.

Each module holds one operator on DataFrames and a job that applies it to a
table of a data set folder.  Nothing else in the library imports this package.
"""
